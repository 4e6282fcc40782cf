"""Language-model scores from a log-frequency Bloom filter.

The filter holds the counts of all words and word pairs of the training texts. A count is stored by its order of magnitude: an entry of
count c is put in once for each level 1 to 1 + log2(c), and a reader asks level by level until one is missing. Slices of the filter are
built where the counts of their hash range are summed; put together they are broadcast to the workers that score texts. The filter
takes about 1.3 bytes per distinct pair and grows with the training texts, so its errors stay as rare. Beyond ``MOST_FILTER_BYTES`` it
isn't broadcast: blocks of texts send the hashes that they ask for to the stored slices and get the answers back, with the same scores.

A pair's probability mixes how often the word follows its predecessor with how often it occurs at all; the share of each is chosen on
all training texts, with a text's own occurrences taken off the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.text import hash_pieces, kept, mixed, parts, texts_of, words_of
from immolake.session import ship_package

#: Probes per entry, and filter bits per entry for about 3 % of false positives.
PROBES, ENTRY_BITS = 5, 7.3
#: The largest filter that is broadcast.
MOST_FILTER_BYTES = 1 << 29
#: Counts summed in one task, at about this many tokens of text; tokens gathered before a task sends its counts.
RANGE_TOKENS, FLUSH_TOKENS = 1_000_000, 1_000_000
#: The most frequent words, whose exact counts (for the base score) and levels every worker holds; those of the rest are looked up.
COMMON_WORDS = 1_000_000
#: Shares of the pair model to choose from.
SHARES = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)

END = np.uint64(0x5DEECE66D1234567)
_PAIR, _LEVEL = np.uint64(0xD6E8FEB86659FD93), 0xA0761D6478BD642F
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by END, and where each text starts."""
    data, starts, ends, first = words_of(texts_of(part))
    hashes = hash_pieces(_LOWER[data], starts, ends)
    return np.insert(hashes, first[1:], END), first[:-1] + np.arange(part.num_rows)


def pairs(stream: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; a text's first word follows END."""
    return mixed(np.concatenate([[END], stream[:-1]]) * _PAIR + stream)


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[edge], np.diff(edge, append=len(keys)) if counts is None else np.add.reduceat(counts[order], edge)


def _level_hash(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    h = mixed(keys + np.uint64(level * _LEVEL % (1 << 64)))
    return h >> np.uint64(32), h & np.uint64(0xFFFFFFFF) | np.uint64(1)


def filter_slice(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits, in bytes, that hold these keys at the levels of their counts."""
    level = 1 + np.log2(np.maximum(counts, 1)).astype(np.int64)
    size = 8 * max(8, int(level.sum() * ENTRY_BITS / 8))
    bits = np.zeros(size, bool)
    for j in range(1, int(level.max(initial=0)) + 1):
        a, b = _level_hash(keys[level >= j], j)
        for k in range(PROBES):
            bits[(a + np.uint64(k) * b) % np.uint64(size)] = True
    return np.packbits(bits)


@dataclass
class Filter:
    """One or more slices of the filter."""

    bits: np.ndarray
    offsets: np.ndarray  # in bytes, by range

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Per key the highest level that the filter holds: 0 for an unseen one, else 1 + log2 of the count, rounded down."""
        part = key_range(keys, len(self.offsets) - 1)
        start = self.offsets[part].astype(np.uint64) * np.uint64(8)
        size = np.diff(self.offsets)[part].astype(np.uint64) * np.uint64(8)
        level, at, j = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(at):
            j += 1
            a, b = _level_hash(keys[at], j)
            base, length = start[at], size[at]
            for k in range(PROBES):
                place = base + (a + np.uint64(k) * b) % length
                there = (self.bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1
                at, a, b, base, length = at[there], a[there], b[there], base[there], length[there]
            level[at] = j
        return level


@dataclass
class Model:
    """What a worker needs to score texts; ``filter`` is None if it is too large to be sent."""

    filter: Filter | None
    common: np.ndarray  # hashes of frequent words, sorted
    common_counts: np.ndarray
    common_levels: np.ndarray | None  # what the filter answers for them; None if it is too large to be sent
    tokens: int
    distinct: int
    once: int

    def exact(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per token the count of a common word, and whether it is one."""
        if not len(self.common):
            return np.zeros(len(stream), np.int64), np.zeros(len(stream), bool)
        place = np.minimum(np.searchsorted(self.common, stream), len(self.common) - 1)
        found = self.common[place] == stream
        return np.where(found, self.common_counts[place], 0), found

    def asked(self, stream: np.ndarray, common: np.ndarray) -> np.ndarray:
        """What to look up in the filter: the words whose level isn't known, then all pairs."""
        return np.concatenate([stream if self.common_levels is None else stream[~common], pairs(stream)])

    def all_levels(self, stream: np.ndarray, common: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """The filter's levels of all words, then of all pairs, given those of what is ``asked``."""
        if self.common_levels is None or not len(self.common):
            return asked
        words = self.common_levels[np.minimum(np.searchsorted(self.common, stream), len(self.common) - 1)]
        rare = np.flatnonzero(~common)
        words[rare] = asked[: len(rare)]
        return np.concatenate([words, asked[len(rare) :]])

    def chances(self, level: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token by itself and after the one before it; ``own`` is taken off each count first.

        Every count is the least that its level allows, but a predecessor's is the most, so the words that follow it add up to 1 at most.
        All unseen words together have the share of words that were seen once.
        """
        n = len(level) // 2
        seen = np.maximum(np.where(level > 0, 1 << np.maximum(level - 1, 0), 0) - own, 0)
        unseen = max(self.once, 1) / (self.tokens + 2)
        alone = np.where(seen[:n] > 0, (1 - unseen) * seen[:n] / max(self.tokens, 1), unseen)
        most = np.maximum((1 << level[:n]) - 1 - own, 1)
        before = np.concatenate([most[-1:], most[:-1]])  # the first word follows an end, which is also the last token
        return alone, np.minimum(seen[n:] / before, 1.0)

    def scores(self, stream: np.ndarray, first: np.ndarray, levels: Callable[[np.ndarray], np.ndarray]) -> list[pa.Array]:
        """Per text the columns of ``SCORES``; ``levels`` looks up hashes in the filter."""
        count, common = self.exact(stream)
        level = self.all_levels(stream, common, levels(self.asked(stream, common)))
        by_text = lambda values: np.add.reduceat(values, first)

        def by_share(own: int) -> pa.Array:
            alone, after = self.chances(level, own)
            totals = np.stack([by_text(np.log10(s * after + (1 - s) * alone)) for s in SHARES], 1)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * len(SHARES)), pa.array(totals.ravel()))

        rare = np.flatnonzero(~common)
        edge = np.searchsorted(rare, np.append(first, len(stream)))
        return [
            pa.array(np.diff(first, append=len(stream))),
            pa.array(by_text(common.astype(np.int64))),
            pa.array(by_text(np.log10(count + 1.0))),
            by_share(0),
            by_share(1),
            pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), pa.array(stream[rare].view(np.int64))),
        ]


#: Tokens, common ones, their summed logs, the score under each of SHARES, the same without the text's own counts, and the other words.
SCORES = {"n_tokens": "long", "known": "long", "logs": "double", "by_share": "array<double>", "tried": "array<double>", "rare": "array<long>"}
SCORED = ", ".join(["doc_id long, held_out boolean", *(f"{name} {kind}" for name, kind in SCORES.items())])


def key_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def counted(docs: DataFrame, ranges: int) -> DataFrame:
    """Word counts and the filter's slice for each of the hash ranges: part, words, counts, bits (arrays as bytes)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def sent() -> pa.RecordBatch:
            rows = []
            for kind, keys in enumerate((np.concatenate(held), np.concatenate([pairs(h) for h in held]))):
                keys, counts = summed(keys)
                edge = np.searchsorted(key_range(keys, ranges), np.arange(ranges + 1))
                rows += [(r, kind, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for r, (a, b) in enumerate(zip(edge[:-1], edge[1:])) if b > a]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["part", "kind", "keys", "counts"])

        for part in parts(batches):
            held.append(tokens(part)[0])
            n += len(held[-1])
            if n >= FLUSH_TOKENS:
                yield sent()
                held, n = [], 0
        if held:
            yield sent()

    def merge(group: pa.Table) -> pa.Table:
        by_kind = []
        for kind in (0, 1):
            rows = [(k, c) for i, k, c in zip(*(group[c].to_pylist() for c in ("kind", "keys", "counts"))) if i == kind]
            keys = np.concatenate([np.frombuffer(k, np.uint64) for k, _ in rows])
            by_kind.append(summed(keys, np.concatenate([np.frombuffer(c, np.uint32) for _, c in rows]).astype(np.int64)))
        (words, counts), (both, both_counts) = by_kind
        bits = filter_slice(np.concatenate([words, both]), np.concatenate([counts, both_counts]))
        return pa.table({"part": group["part"][:1], "words": [words.tobytes()], "counts": [counts.tobytes()], "bits": [bits.tobytes()]})

    rows = docs.select("text").mapInArrow(count, "part int, kind int, keys binary, counts binary")
    return rows.groupBy("part").applyInArrow(merge, "part int, words binary, counts binary, bits binary")


def train(docs: DataFrame) -> tuple[Model, DataFrame, DataFrame, int]:
    """The model of all texts of ``docs``, the exact word counts (word, a hash, and n), the filter's slices (part, bits) and their number."""
    spark = docs.sparkSession
    ship_package(spark)
    octets = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(16, round(octets / 6 / RANGE_TOKENS))
    slices = kept(spark, counted(docs, ranges), "language-model")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch["words"].to_pylist(), batch["counts"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words, np.int64)), pa.array(np.frombuffer(counts, np.int64))], ["word", "n"])

    words = slices.select("words", "counts").mapInArrow(unpacked, "word long, n long")
    sizes = sorted(((r.n, r["count"]) for r in words.groupBy("n").count().collect()), reverse=True)  # as many as different counts
    common, least = 0, 1 << 62
    for n, many in sizes:
        if common + many > COMMON_WORDS:
            break
        common, least = common + many, n
    table = words.where(F.col("n") >= least).toArrow()
    hashes, counts = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    total = sum(n * many for n, many in sizes)
    slices = slices.select("part", "bits")
    whole = None
    if (slices.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) <= MOST_FILTER_BYTES:
        bits = [np.zeros(8, np.uint8)] * ranges
        for r in slices.toLocalIterator():
            bits[r.part] = np.frombuffer(r.bits, np.uint8)
        whole = Filter(np.concatenate(bits), np.cumsum([0, *map(len, bits)]))
    hashes = hashes[order]
    levels = whole.levels(hashes) if whole else None
    return Model(whole, hashes, counts[order], levels, total, sum(m for _, m in sizes), dict(sizes).get(1, 0)), words, slices, ranges


def scores_by_range(docs: DataFrame, shared: Broadcast, slices: DataFrame, ranges: int) -> DataFrame:
    """``SCORED`` for all ``docs``, with a filter that stays in its slices.

    Texts are taken in blocks. A block asks each slice once for every different hash in its range; as ranges follow the order of hashes,
    the answers put together by range are those for the block's hashes in order.
    """
    spark = docs.sparkSession
    names = ["block", "doc_id", "held_out", "words", "part", "keys"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, block = [], 0, 0

        def questions() -> pa.RecordBatch:
            keys = np.unique(np.concatenate(held))
            edge = np.searchsorted(key_range(keys, ranges), np.arange(ranges + 1))
            some = np.flatnonzero(np.diff(edge))
            values = pa.array([keys[edge[r] : edge[r + 1]].tobytes() for r in some], pa.binary())
            none = [pa.nulls(len(some), kind) for kind in (pa.int64(), pa.bool_(), pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block)), *none, pa.array(some.astype(np.int32)), values], names)

        for part in parts(batches):
            stream, first = tokens(part)
            held.append(np.unique(shared.value.asked(stream, shared.value.exact(stream)[1])))
            n += len(stream)
            words = pa.array([w.tobytes() for w in np.split(stream, first[1:])], pa.binary())
            none = [pa.nulls(len(first), kind) for kind in (pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), block)), part["doc_id"], part["held_out"], words, *none], names)
            if n >= FLUSH_TOKENS:
                yield questions()
                held, n, block = [], 0, block + 1
        if held:
            yield questions()

    def answer(questions: pa.Table, held: pa.Table) -> pa.Table:
        bits = np.frombuffer(held["bits"][0].as_py(), np.uint8) if held.num_rows else np.zeros(8, np.uint8)
        one = Filter(bits, np.array([0, len(bits)]))
        keys = questions["keys"].to_pylist() if questions.num_rows else []
        levels = pa.array([one.levels(np.frombuffer(k, np.uint64)).astype(np.uint8).tobytes() for k in keys], pa.binary())
        block, part = (questions[c] if keys else pa.array([], kind) for c, kind in (("block", pa.int64()), ("part", pa.int32())))
        return pa.table({"block": block, "part": part, "levels": levels})

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        model, words = shared.value, texts["words"].to_pylist()
        stream = np.frombuffer(b"".join(words), np.uint64)
        first = np.cumsum([0, *(len(w) // 8 for w in words[:-1])])
        keys = np.unique(model.asked(stream, model.exact(stream)[1]))
        levels = np.frombuffer(b"".join(answers.sort_by("part")["levels"].to_pylist()), np.uint8).astype(np.int64)
        columns = model.scores(stream, first, lambda asked: levels[np.searchsorted(keys, asked)])
        return pa.table([texts["doc_id"], texts["held_out"], *columns], ["doc_id", "held_out", *SCORES])

    blocks = docs.mapInArrow(ask, "block long, doc_id long, held_out boolean, words binary, part int, keys binary")
    blocks = kept(spark, blocks.withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")), "blocks")
    questions = blocks.where("part is not null").select("block", "part", "keys").groupBy("part")
    answers = questions.cogroup(slices.groupBy("part")).applyInArrow(answer, "block long, part int, levels binary")
    texts = blocks.where("part is null").select("block", "doc_id", "held_out", "words").groupBy("block")
    return texts.cogroup(answers.groupBy("block")).applyInArrow(finish, SCORED)


def best_share(scored: DataFrame) -> int:
    """Which of ``SHARES`` makes the texts likeliest without their own occurrences."""
    totals = scored.agg(*[F.sum(F.col("tried")[k]) for k in range(len(SHARES))]).first()
    return max(range(len(SHARES)), key=lambda k: totals[k] or 0.0)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` (doc_id, text), learned from those that aren't ``held_out``.

    Returns per row doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score (single
    words, one added to each exact count) and score (the filter's). A null text is empty and has its end alone; unknown words are one
    class in both models. Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, words, slices, ranges = train(docs.where("not held_out"))
    size, distinct, is_whole = model.tokens, model.distinct, model.filter is not None
    shared = spark.sparkContext.broadcast(model)
    del model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part in parts(batches):
            columns = m.scores(*tokens(part), m.filter.levels)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["held_out"], *columns], ["doc_id", "held_out", *SCORES])

    scored = docs.mapInArrow(run, SCORED) if is_whole else scores_by_range(docs, shared, slices, ranges)
    scored = kept(spark, scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    share = best_share(scored.where(~F.col("held_out")))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    total = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    each = float(np.log10(size + distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"), (total - F.col("n_tokens") * each).alias("base_score"),
        F.col("by_share")[share].alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of ``documents`` scored by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
