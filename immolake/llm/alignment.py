"""Alignment of two tokenizers: which tokens of one cover the bytes of which tokens of the other.

Both tokenizers cut the same bytes, so the ends of their tokens are two sorted lists, and merging them gives every overlap. The merge is
divided along its path: for each multiple of ``PIECE`` merged ends, a binary search on that diagonal finds how many come from either list.
Pieces then have equal work and need nothing from each other; each emits its overlaps and the ends that both tokenizers share. Between
shared ends lie groups of tokens with the same bytes; those that reach over a piece's border close when the pieces' shared ends are joined.

Overlapping ids are counted over the whole corpus first. The commonest pairs are then broadcast, up to a fixed number; the others are
joined, so every count is exact. Texts are tokenised once; both steps read the stored ids, which take less room than the overlaps would.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.text import kept, parts
from immolake.session import ship_package

#: Merged token ends handled at once.
PIECE = 1 << 16
#: Pairs of ids that are broadcast (17 bytes each).
COMMON_PAIRS = 4_000_000
#: Overlaps gathered in a task before they are counted.
COUNTED_AT_ONCE = 4_000_000
#: How ids are stored; a vocabulary over 65,536 entries fails when its ids are.
IDS = np.dtype("<u2")

#: How the byte-level vocabulary cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside Latin scripts and their punctuation, whose kind (letter, number or neither) may depend on the Unicode version.
UNUSUAL = re.compile(r"[^\x00-\u024f\u2010-\u2027\u2030-\u205e\u20ac]")
#: The longest word for the encoder whose time grows with its square.
LONG_WORD = 200

_TOKENIZERS: dict[int, "TwoTokenizers"] = {}


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentence piece: <0xHH> is one byte, U+2581 a space."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class TwoTokenizers:
    """A byte-level tokenizer (A) and a sentence-piece model (B), which both get a space before each text."""

    def __init__(self, a: str, b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b)
        character = byte_characters()
        vocabulary = {i: bytes(character.get(c, 0) for c in entry) for entry, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.fast_a = Encoding("a", pat_str=PATTERN, mergeable_ranks={v: i for i, v in vocabulary.items()}, special_tokens={})

    @classmethod
    def of(cls, a: str, b: bytes) -> "TwoTokenizers":
        """The tokenizers of this process, kept from task to task."""
        key = hash((a, b))
        if key not in _TOKENIZERS:
            _TOKENIZERS.clear()
            _TOKENIZERS[key] = cls(a, b)
        return _TOKENIZERS[key]

    def encode_a(self, text: str) -> list[int]:
        """Ids by A of a space and the text. Usual texts go through a faster encoder of the same vocabulary."""
        if UNUSUAL.search(text) or max(map(len, text.split()), default=0) > LONG_WORD:
            return self.a.encode(" " + text, add_special_tokens=False).ids
        return self.fast_a.encode_ordinary(" " + text)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Per text its ids by A and by B; none if it is null, empty or not given back by both."""
        texts = [t or "" for t in texts]
        for text, a, b in zip(texts, map(self.encode_a, texts), self.b.encode(texts, num_threads=1)):
            whole = b" " + text.encode()
            same = text and all(b"".join(map(table.__getitem__, ids)) == whole for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            yield (a, b) if same else ([], [])


def diagonals(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted lists so that each piece of their merge has about ``piece`` elements; equal elements stay together."""
    total = len(a) + len(b)
    d = np.append(np.arange(0, total, piece), total)
    low, high = np.maximum(d - len(b), 0), np.minimum(d, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        mid = (low[open_] + high[open_]) // 2
        first = a[mid] <= b[d[open_] - mid - 1]
        low[open_] = np.where(first, mid + 1, low[open_])
        high[open_] = np.where(first, high[open_], mid)
    i, j = low, d - low
    inside = np.flatnonzero((i > 0) & (j < len(b)))
    j[inside] += a[i[inside] - 1] == b[j[inside]]
    return i, j


def merge_piece(a: np.ndarray, b: np.ndarray, i: int, i_end: int, j: int, j_end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps that end in one piece of the merge, as places in ``a`` and ``b``, and which of them end both tokens."""
    some_a, some_b = a[i:i_end], b[j:j_end]
    at_a = j + np.searchsorted(some_b, some_a)  # the B token that holds the last byte of each A token
    at_b = i + np.searchsorted(some_a, some_b)
    both = np.zeros(len(some_a), bool)
    held = at_a < j_end
    both[held] = b[at_a[held]] == some_a[held]
    alone = np.ones(len(some_b), bool)
    alone[at_a[both] - j] = False
    left = np.concatenate([np.arange(i, i_end), at_b[alone]])
    right = np.concatenate([at_a, np.flatnonzero(alone) + j])
    order = np.argsort(left + right, kind="stable")  # along the merge path both places only grow
    return left[order], right[order], np.concatenate([both, np.zeros(int(alone.sum()), bool)])[order]


def merged(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of two tokenisations of the same bytes, given their tokens' ends: places in both, and whether both tokens end."""
    i, j = diagonals(a, b, piece)
    found = [merge_piece(a, b, *x) for x in zip(i, i[1:], j, j[1:])]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))


class Vocabularies:
    """What aligning needs to know of both tokenizers: the bytes that each id stands for, and how an id is written in a list of groups."""

    def __init__(self, two: TwoTokenizers):
        self.sizes = [np.array([len(x) for x in table], np.int64) for table in (two.a_bytes, two.b_bytes)]
        ids = [str(i).encode() for i in range(max(map(len, self.sizes)))]
        self.names = np.array([i + mark for mark in (b",", b"|", b";") for i in ids], object)


class Aligned:
    """The overlaps of two tokenisations (binary columns ``a`` and ``b``) of some texts."""

    def __init__(self, words: Vocabularies, part: pa.RecordBatch):
        coded = [part[c].to_pylist() for c in "ab"]
        self.ids = [np.frombuffer(b"".join(c), IDS).astype(np.int64) for c in coded]
        #: Per text, the number of tokens before it, by A and by B.
        self.before = [np.cumsum([0, *(len(x) // IDS.itemsize for x in c)]) for c in coded]
        ends = [np.cumsum(size[i]) for size, i in zip(words.sizes, self.ids)]
        self.left, self.right, self.shared = merged(*ends)
        #: Per text, the number of overlaps before it.
        self.first = np.searchsorted(self.left, self.before[0])
        self.pairs = (self.ids[0][self.left] << 32) | self.ids[1][self.right]
        self.names = words.names

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text the sum of a value of each overlap."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.first])

    def groups(self) -> list[bytes]:
        """Per text its groups: ids by A, ``|``, ids by B, with ``,`` between ids and ``;`` between groups."""
        last = [self.left[self.shared], self.right[self.shared]]  # the last token of each group
        sizes = [np.diff(x, prepend=-1) for x in last]
        n = len(self.names) // 3
        names = np.empty(len(self.ids[0]) + len(self.ids[1]), np.int64)
        marks = [np.zeros(len(i), np.int64) for i in self.ids]
        marks[0][last[0]], marks[1][last[1]] = n, 2 * n
        before_a = np.repeat(np.concatenate([[0], last[1] + 1])[: len(sizes[0])], sizes[0])
        names[np.arange(len(self.ids[0])) + before_a] = self.ids[0] + marks[0]
        names[np.arange(len(self.ids[1])) + np.repeat(last[0] + 1, sizes[1])] = self.ids[1] + marks[1]
        written, at = self.names[names].tolist(), (self.before[0] + self.before[1]).tolist()
        return [b"".join(written[x:y])[:-1] for x, y in zip(at, at[1:])]


def tokenised(docs: DataFrame, a: str, b: str) -> tuple[DataFrame, Broadcast]:
    """The token ids of every row of ``docs`` by the tokenizers in two files, as a stored table (row, doc_id, a, b), and the vocabularies."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(a, encoding="utf-8") as f, open(b, "rb") as g:
        files = f.read(), g.read()
    sent = spark.sparkContext.broadcast(files)  # a few MB whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        two = TwoTokenizers.of(*sent.value)
        for part in parts(batches):
            coded = zip(*([np.array(ids, IDS).tobytes() for ids in both] for both in two.encode(part["text"].to_pylist())))
            yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], *(pa.array(x, pa.binary()) for x in coded)], names=["row", "doc_id", "a", "b"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = kept(spark, rows.mapInArrow(run, f"row long, doc_id {kind}, a binary, b binary"), "tokens")
    return tokens, spark.sparkContext.broadcast(Vocabularies(TwoTokenizers(*files)))


def pair_counts(tokens: DataFrame, words: Broadcast) -> DataFrame:
    """How often each pair of ids overlaps in all texts: pair (A's id * 2**32 + B's), n, and best: no pair with the same B id has more."""
    spark = tokens.sparkSession

    def counted(some: list[np.ndarray]) -> pa.RecordBatch:
        found = pc.value_counts(pa.array(np.concatenate(some)))
        return pa.RecordBatch.from_arrays([found.field(0), found.field(1)], names=["pair", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, n = [], 0
        for part in parts(batches, column="a"):
            some.append(Aligned(words.value, part).pairs)
            n += len(some[-1])
            if n > COUNTED_AT_ONCE:
                yield counted(some)
                some, n = [], 0
        if some:
            yield counted(some)

    counts = kept(spark, tokens.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    most = counts.groupBy(b_id).agg(F.max("n").alias("most"))
    return kept(spark, counts.select("*", b_id).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")


def common_pairs(counts: DataFrame, most: int = COMMON_PAIRS) -> pa.Table:
    """The commonest pairs, about ``most`` at the utmost, in order of ``pair``."""
    n = counts.count()
    least = 0 if n <= most else counts.approxQuantile("n", [1 - most / n], 0.001)[0]
    return counts.where(F.col("n") > least).toArrow().sort_by("pair")


def aligned_tokens(tokens: DataFrame, words: Broadcast, common: pa.Table) -> DataFrame:
    """Per row of ``tokens``: row, doc_id, n_a, n_b, n_groups, n_links, groups (as text), and n_best and count_sum over the overlaps whose
    pair is in ``common``; rare holds the other overlaps' pairs, for ``with_rare_pairs``."""
    table = tokens.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = table.value
        for part in parts(batches, column="a"):
            found = Aligned(words.value, part)
            coded = pa.array(found.pairs).dictionary_encode()
            which, own = coded.indices.to_numpy(), coded.dictionary.to_numpy()
            at = np.minimum(np.searchsorted(pair, own), max(len(pair) - 1, 0))
            known = pair[at] == own if len(pair) else np.zeros(len(own), bool)
            count, top = (np.where(known, x[at] if len(pair) else 0, 0)[which] for x in (n, best))
            missing = ~known[which]
            rare = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *found.sums(missing)]), pa.int32()), pa.array(found.pairs[missing]))
            sizes = [np.diff(x) for x in (*found.before, found.first)]
            columns = [sizes[0], sizes[1], found.sums(found.shared), sizes[2], found.sums(top), found.sums(count)]
            groups = pa.array(found.groups(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], *map(pa.array, columns), groups, rare], names=names)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in names[2:8])
    return tokens.mapInArrow(run, f"row long, doc_id {kind}, {counts}, groups string, rare array<long>")


def with_rare_pairs(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds the counts of the pairs in ``rare`` to n_best and count_sum, and drops row and rare."""
    aligned = kept(aligned.sparkSession, aligned, "aligned")
    rare = aligned.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
    sums = rare.join(counts, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"))
    found = aligned.join(sums, "row", "left")
    for total, more in (("count_sum", "more"), ("n_best", "more_best")):
        found = found.withColumn(total, F.col(total) + F.coalesce(more, F.lit(0)))
    return found.drop("row", "rare", "more", "more_best")


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every one of ``documents`` aligned by a byte-level tokenizer and a sentence-piece model in the folder that TOKENIZER_DIR names.

    Null and empty texts, and those that a tokenizer doesn't give back, have no tokens. Repeated rows each count.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokens, words = tokenised(docs, *files)
    counts = pair_counts(tokens, words)
    found = aligned_tokens(tokens, words, common_pairs(counts))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = with_rare_pairs(found.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest, "rare"), counts)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
