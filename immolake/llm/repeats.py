"""Passages that repeat across documents, found with an FM-index per shard and cut from all but the first.

A window is 50 words. Each window is filed under its anchor, the smallest hash among its runs of eight words, so equal windows have equal
anchors whatever surrounds them. Only stretches whose anchor occurs in more than one document go on. They are dealt to shards by anchor;
a stretch that many documents share goes there once, with the smallest id.

An anchor with more different stretches than a shard should hold, such as a run of a notice that stands in many otherwise different texts,
is heavy. Its stretches are spread over all shards and cut into windows, which are matched by their own hashes instead of an index.

A shard is indexed by its Burrows-Wheeler transform in a wavelet matrix. Its symbols stand for ten words each, so a window is found in
five steps of backward search, done for all windows at once. The rows found for a window give every document that has it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.llm.text import hash_pieces, kept, mixed, parts, texts_of, words_of
from immolake.session import ship_package

WINDOW, ANCHOR_WORDS, UNIT = 50, 8, 10
#: Words indexed in one shard, about, and the most that one anchor's different stretches may bring to it.
SHARD_WORDS = 500_000
#: Different stretches that a task gathers before it sends them on.
FLUSH_STRETCHES = 100_000
#: Bits of the broadcast map of shared anchors: 16 for each, up to 64 MB; beyond it more stretches go to shards in vain.
MOST_MAP_BITS = 29

_NEXT = 0x9E3779B97F4A7C15


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words (a short run at the end repeats the last ones' zeros)."""
    out, size, factor = words, 1, _NEXT
    total, done = np.zeros(len(words), np.uint64), 0
    ahead = lambda a, n: np.concatenate([a[n:], np.zeros(min(n, len(a)), a.dtype)])
    while length:
        if length & 1:  # powers of two, put together from the left
            total = total * np.uint64(factor) + ahead(out, done)
            done += size
        length >>= 1
        if length:
            out = out * np.uint64(factor) + ahead(out, size)
            factor, size = factor * factor % (1 << 64), 2 * size
    return mixed(total)


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each word."""
    low, span, need = run_hashes(words, ANCHOR_WORDS), 1, WINDOW - ANCHOR_WORDS + 1
    ahead = lambda n: np.concatenate([low[n:], np.full(min(n, len(low)), np.uint64(2**64 - 1))])
    while 2 * span <= need:
        low = np.minimum(low, ahead(span))
        span *= 2
    return np.minimum(low, ahead(need - span)) if need > span else low


def stretches(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor, text number, first window's start and the number of windows."""
    anchors = window_anchors(words)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.flatnonzero(np.arange(len(words)) + WINDOW <= first[owner + 1]) if len(words) else np.zeros(0, np.int64)
    anchors, owner = anchors[start], owner[start]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])])) if len(start) else start
    return anchors[new], owner[new], start[new], np.diff(new, append=len(start))


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once; a bit per symbol and level plus block sums."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        self.start = np.zeros(int(symbols.max()) + 1, np.int64)
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        first = np.flatnonzero(np.diff(symbols, prepend=-1))  # equal symbols are together now
        self.start[symbols[first]] = first

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        at = upto
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1 == 1, zeros + ones, at - ones)
        return at - self.start[symbol]


class FmIndex:
    """An FM-index that finds patterns of up to ``WINDOW // UNIT`` symbols: suffixes are sorted that far."""

    def __init__(self, text: np.ndarray):
        n, rank, span = len(text), text.astype(np.int64), 1
        while span < WINDOW // UNIT:
            bits = int(rank.max() + 1).bit_length()
            several = min(63 // bits, -(-(WINDOW // UNIT) // span))  # ranks that one sorting key holds
            key = rank + 1
            for k in range(span, several * span, span):
                key = key << bits | np.concatenate([rank[k:] + 1, np.zeros(min(k, n), np.int64)])
            order = np.argsort(key)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
            span *= several
        self.order = order
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last = WaveletMatrix(text[order - 1], max(1, int(text.max()).bit_length()))

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the sorted suffixes that begin with each pattern, a row of symbols."""
        low, high = self.below[patterns[:, -1]], self.below[patterns[:, -1] + 1]
        for symbol in patterns[:, -2::-1].T:
            low, high = self.below[symbol] + self.last.rank(symbol, low), self.below[symbol] + self.last.rank(symbol, high)
        return low, high


def first_documents(snippets: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """For every window of the snippets in turn, the smallest document that has it in this shard."""
    words = np.concatenate(snippets).astype(np.uint64)
    sizes = np.array([len(s) for s in snippets])
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(words)) - np.repeat(begin, sizes)
    owner = np.repeat(np.arange(len(snippets)), sizes)
    size = sizes[owner]
    unit = np.unique(run_hashes(words, UNIT), return_inverse=True)[1] + 1
    unit[place > size - UNIT] = 0  # runs past the end stand for the end itself and are never searched
    turn = place % UNIT  # a snippet's symbols are put by turn, so that a symbol's follower is the one ten words on
    text = np.zeros(len(words) + 1, np.int64)
    text[begin[owner] + turn * (size // UNIT) + np.minimum(turn, size % UNIT) + place // UNIT] = unit
    index = FmIndex(text)
    start = np.flatnonzero(place <= size - WINDOW)
    smallest = docs[owner[start]]
    of_row = docs[np.append(owner, 0)[index.order]]
    again = np.bincount(unit) > 1
    searched = np.flatnonzero(np.logical_and.reduce([again[unit[start + k]] for k in range(0, WINDOW, UNIT)]))  # others occur once
    for i in range(0, len(searched), 1 << 18):
        some = searched[i : i + (1 << 18)]
        low, high = index.find(np.stack([unit[start[some] + k] for k in range(0, WINDOW, UNIT)], 1))
        each, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(each), np.int64)
        ends[which] = high
        smallest[some] = np.minimum.reduceat(np.append(of_row, 0), np.stack([each, ends], 1).ravel())[::2][which]
    return smallest


def name_of(values: list[bytes]) -> pa.Array:
    """A 64-bit name for each stretch of words; with its anchor, it stands for the stretch."""
    from xxhash import xxh64_digest

    return pa.array(np.frombuffer(b"".join(map(xxh64_digest, values)), np.int64))


def window_hashes(snippets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the snippets in turn: its snippet's number, its place there and a hash of its words."""
    sizes = np.array([len(s) for s in snippets])
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(snippets)), sizes - WINDOW + 1)
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return owner, place, run_hashes(np.concatenate(snippets).astype(np.uint64), WINDOW)[begin[owner] + place]


def heavy_anchors(found: DataFrame, anchors: DataFrame) -> np.ndarray:
    """Anchors whose different stretches have over ``SHARD_WORDS`` words, in order; few, as each could fill a shard.

    ``found`` has anchor, snippet and size of all stretches, ``anchors`` the words of all stretches of each anchor, equal ones too.
    """
    most = anchors.where(F.col("words") > SHARD_WORDS).select("anchor")
    different = found.join(F.broadcast(most), "anchor").select("anchor", "snippet", "size").distinct()
    heavy = different.groupBy("anchor").agg(F.sum("size").alias("words")).where(F.col("words") > SHARD_WORDS)
    return np.sort(heavy.select("anchor").toArrow()["anchor"].to_numpy())


def matched_windows(windows: DataFrame) -> DataFrame:
    """Runs of windows with one smallest document: anchor, snippet, first, upto, smallest. ``windows`` has window, a hash, instead of upto."""
    spark = windows.sparkSession
    least = windows.groupBy("anchor", "window").agg(F.min("smallest").alias("least"), F.max("smallest").alias("most"))
    least = kept(spark, least.where("least < most").drop("most"), "windows")
    windows = windows.join(least, ["anchor", "window"], "left").withColumn("smallest", F.coalesce("least", "smallest"))
    runs = ["anchor", "snippet", "smallest"]
    windows = windows.withColumn("run", F.col("first") - F.row_number().over(Window.partitionBy(runs).orderBy("first")))
    runs = windows.groupBy(*runs, "run").agg(F.min("first").alias("first"), (F.max("first") + WINDOW).alias("upto"))
    return runs.select("anchor", "snippet", "first", "upto", "smallest")


def anchor_map(anchors: DataFrame) -> np.ndarray:
    """A bitmap of the leading bits of all ``anchor`` values."""
    bits = min(MOST_MAP_BITS, max(16, math.ceil(math.log2(16 * anchors.count() + 1))))
    place = anchors.select(F.shiftrightunsigned("anchor", 64 - bits).alias("place"))
    pages = place.groupBy(F.shiftright("place", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << 15) - 1)).alias("bits"))
    out = np.zeros(1 << bits - 3, np.uint8)
    for page, held in pages.toLocalIterator():
        out[page << 12 : page + 1 << 12] = np.frombuffer(held, np.uint8)
    return out


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of words to cut: doc, text_hash, first, upto (word numbers). ``docs`` has doc, text_hash and text."""
    spark = docs.sparkSession

    def hashed(part: pa.RecordBatch) -> tuple:
        data, starts, ends, first = words_of(texts_of(part))
        words = hash_pieces(data, starts, ends) >> np.uint64(32)
        return words, stretches(words, first), first

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            _, (anchor, owner, _, many), _ = hashed(part)
            columns = [pa.array(anchor.view(np.int64)), part["doc"].take(pa.array(owner)), pa.array(many + WINDOW - 1)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "size"])

    seen = docs.select("doc", "text").mapInArrow(anchors, "anchor long, doc long, size long").groupBy("anchor")
    seen = seen.agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.sum("size").alias("words"))
    seen = kept(spark, seen.where("a < b").select("anchor", "words"), "anchors")
    shared = spark.sparkContext.broadcast(anchor_map(seen))

    def shared_stretches(part: pa.RecordBatch) -> tuple:
        bits = shared.value
        words, (anchor, owner, start, many), first = hashed(part)
        place = anchor >> np.uint64(64 - (len(bits).bit_length() + 2))
        some = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
        anchor, owner, start, many = anchor[some].view(np.int64), owner[some], start[some], many[some]
        raw = words.astype(np.uint32).tobytes()
        return anchor, owner, start - first[owner], [raw[4 * a : 4 * (a + n + WINDOW - 1)] for a, n in zip(start.tolist(), many.tolist())]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            anchor, owner, start, values = shared_stretches(part)
            names = ["anchor", "doc", "text_hash", "start", "snippet", "size"]
            owner, size = pa.array(owner), pa.array([len(v) // 4 for v in values], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(anchor), part["doc"].take(owner), part["text_hash"].take(owner), pa.array(start), name_of(values), size], names)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bytes], int] = {}

        def sent() -> pa.RecordBatch:
            anchor, values = zip(*held)
            spread = pa.array(name_of(values).to_numpy(), mask=~np.isin(anchor, heavy.value))
            columns = [pa.array(anchor, pa.int64()), pa.array(values, pa.binary()), pa.array(held.values(), pa.int64()), spread]
            return pa.RecordBatch.from_arrays(columns, ["anchor", "words", "doc", "spread"])

        for part in parts(batches):
            anchor, owner, _, values = shared_stretches(part)
            docs = part["doc"].to_numpy()[owner]
            for key, doc in zip(zip(anchor.tolist(), values), docs.tolist()):
                held[key] = min(doc, held.get(key, doc))
            if len(held) >= FLUSH_STRETCHES:
                yield sent()
                held = {}
        if held:
            yield sent()

    found = kept(spark, docs.mapInArrow(places, "anchor long, doc long, text_hash long, start long, snippet long, size long"), "stretches")
    heavy = spark.sparkContext.broadcast(heavy_anchors(found, seen))
    shards = max(1, math.ceil(found.count() * WINDOW / SHARD_WORDS))
    once = docs.select("doc", "text").mapInArrow(contents, "anchor long, words binary, doc long, spread long")

    def match(shard: pa.Table) -> pa.Table:
        shard = shard.group_by(["anchor", "words", "spread"]).aggregate([("doc", "min")])
        alone = shard["spread"].is_valid()
        done = [f(some) for f, some in ((index, shard.filter(pc.invert(alone))), (windows, shard.filter(alone))) if some.num_rows]
        return pa.concat_tables([t.select(["anchor", "snippet", "first", "upto", "smallest", "window"]) for t in done])

    def windows(shard: pa.Table) -> pa.Table:
        owner, place, window = window_hashes([np.frombuffer(w, np.uint32) for w in shard["words"].to_pylist()])
        of = pa.array(owner)
        columns = {"anchor": shard["anchor"].take(of), "snippet": shard["spread"].take(of), "smallest": shard["doc_min"].take(of)}
        return pa.table(columns | {"first": place, "upto": place + WINDOW, "window": window.view(np.int64)})

    def index(shard: pa.Table) -> pa.Table:
        values = shard["words"].to_pylist()
        words = [np.frombuffer(w, np.uint32) for w in values]
        smallest = first_documents(words, shard["doc_min"].to_numpy())
        owner = np.repeat(np.arange(len(words)), [len(w) - WINDOW + 1 for w in words])
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        new = np.flatnonzero(np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1])]))
        many, of = np.diff(new, append=len(owner)), pa.array(owner[new])
        columns = {"anchor": shard["anchor"].take(of), "snippet": name_of(values).take(of)}
        return pa.table(columns | {"first": place[new], "upto": place[new] + many + WINDOW - 1, "smallest": smallest[new], "window": pa.nulls(len(new), pa.int64())})

    once = once.withColumn("shard", F.pmod(F.xxhash64("anchor", "spread"), F.lit(shards)))
    known = once.groupBy("shard").applyInArrow(match, "anchor long, snippet long, first long, upto long, smallest long, window long")
    known = kept(spark, known, "matches")
    if len(heavy.value):
        known = known.where("window is null").drop("window").unionByName(matched_windows(known.where("window is not null").drop("upto")))
    cut = found.join(known, ["anchor", "snippet"]).where("smallest < doc")
    return cut.select("doc", "text_hash", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("upto")).alias("upto"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and ``text`` with the words that stay, joined by spaces.

    A word goes if a window around it also occurs in a document with a smaller doc_id. A null text is empty; texts under 50 words stay
    whole. A row without an id counts as the last; rows with one id don't shorten each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    last = F.lit((1 << 63) - 1)
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), F.xxhash64("text").alias("text_hash"))
    cuts = repeated_stretches(docs.select("doc", "text_hash", "text"))
    cuts = kept(spark, cuts.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("first", "upto")).alias("cuts")), "cuts")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            rows = []
            for text, cuts in zip(texts_of(part), part["cuts"].to_pylist()):
                words = text.split()  # bytes: at ASCII white space
                edge = np.zeros(len(words) + 1, np.int64)
                for cut in cuts or ():
                    edge[cut["first"]] += 1
                    edge[cut["upto"]] -= 1
                stay = np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist() if cuts else range(len(words))
                rows.append((len(words), len(words) - len(stay), b" ".join([words[k] for k in stay] if cuts else words)))
            n, gone, text = zip(*rows)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    whole = docs.join(cuts, ["doc", "text_hash"], "left").select("doc_id", "text", "cuts")
    return whole.mapInArrow(apply, "doc_id long, n_words long, n_removed long, text string")


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the passages that earlier ones have: word counts and a digest of what stays."""
    cut = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
