"""Near-duplicates by SimHash: fingerprints of word shingles, linked where few bits differ.

The join walks a binary trie of the fingerprints against itself: node pairs go down together, each pair carries the number of bits in
which it differs, and a pair beyond the error budget is dropped with all that hangs below it. To spread the work, the trie is built
once per block of bits, rotated to the front: fingerprints within the budget agree on a block at least, so only pairs that share a
block's bits are walked. Texts that are linked already aren't compared again, so large groups of copies cost no more than their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.components import components
from immolake.llm.text import kept, parts, texts_of
from immolake.session import ship_package

SHINGLE_WORDS = 4
MOST_BITS = 4
#: Node pairs compared at once.
FRONTIER = 1 << 18


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if over half the shingles' XXH64 (seed 42) have it; 0 for a text without words."""
    from xxhash import xxh64_digest

    tokens = text.lower().split()  # bytes: ASCII letters and white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts, n = [0, *ends[:-1].tolist()], max(1, len(tokens) - words + 1)
    stops = (ends - 1).tolist()[-n:]
    digests = b"".join([xxh64_digest(joined[a:b], 42) for a, b in zip(starts, stops)])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the ``carry`` columns (longs) and the SimHash ``bits`` (as a signed long) of each whole text; a null text is empty."""
    ship_package(docs.sparkSession)
    names = ["doc_id", *carry, "bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            bits = np.array([simhash(t, words) for t in texts_of(part)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(part[n] for n in names[:-1]), pa.array(bits)], names)

    rows = docs.select(*[F.col(n).cast("long").alias(n) for n in names[:-1]], "text")
    return rows.mapInArrow(run, ", ".join(f"`{n}` long" for n in names))


def _smallest(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels after joining a's and b's groups: the smallest member of each group."""
    while True:
        x, y = parent[a], parent[b]
        if (x == y).all():
            return parent
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def trie_links(keys: np.ndarray, fixed: np.ndarray, most: int) -> np.ndarray:
    """A label per key: keys joined by chains of pairs that share ``fixed`` and differ in ``most`` bits or fewer get the same one.

    Keys are 64-bit values, sorted within equal, adjacent ``fixed``. A trie node is a run of keys with the same leading bits.
    """
    label = np.arange(len(keys))
    edge = np.flatnonzero(np.diff(fixed, prepend=fixed[:1] - 1)) if len(keys) else label
    roots = np.stack([edge, np.append(edge[1:], len(keys))], 1)
    roots = roots[roots[:, 1] - roots[:, 0] > 1]
    pairs = np.concatenate([roots, roots, np.zeros((len(roots), 2), np.int64)], 1)  # two runs, the next bit's depth, bits that differ
    todo = [pairs[i : i + FRONTIER] for i in range(0, len(pairs), FRONTIER)]
    last_same = np.arange(1, len(keys) + 1)
    while todo:
        pairs = todo.pop()
        a, a_end, b, b_end, depth, wrong = pairs.T
        one_group = (last_same[a] >= a_end) & (last_same[b] >= b_end) & (label[a] == label[b])
        pairs = pairs[~one_group]
        a, a_end, b, b_end, depth, wrong = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(keys[x] ^ keys[y]) <= most
        if near.any():
            label = _smallest(label, x[near], y[near])
            change = np.append(np.flatnonzero(np.diff(label)) + 1, len(keys))
            last_same = change[np.searchsorted(change, np.arange(len(keys)), "right")]
        pairs = pairs[~single]
        if not len(pairs):
            continue
        a, a_end, b, b_end, depth, wrong = pairs.T
        bit = np.uint64(1) << (63 - depth).astype(np.uint64)
        a_mid, b_mid = _split(keys, a, a_end, bit), _split(keys, b, b_end, bit)
        same = a == b
        below = [
            np.stack([a, a_mid, b, b_mid, depth + 1, wrong], 1),
            np.stack([a_mid, a_end, b_mid, b_end, depth + 1, wrong], 1),
            np.stack([a, a_mid, b_mid, b_end, depth + 1, wrong + 1], 1),
            np.stack([a_mid, a_end, b, b_mid, depth + 1, wrong + 1], 1)[~same],
        ]
        pairs = np.concatenate(below)
        full = (pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2]) & (pairs[:, 5] <= most)
        alone = (pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] - pairs[:, 0] == 1)
        pairs = pairs[full & ~alone]
        todo += [pairs[i : i + FRONTIER] for i in range(0, len(pairs), FRONTIER)]
    return label


def _split(keys: np.ndarray, start: np.ndarray, end: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Per run of keys with the same bits above ``bit``, where those with that bit set begin (a binary search in all runs at once)."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        mid = (low + high) >> 1
        is_set = (keys[np.minimum(mid, len(keys) - 1)] & bit) != 0
        high = np.where(open_ & is_set, mid, high)
        low = np.where(open_ & ~is_set, mid + 1, low)
    return low


def near_links(nodes: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links a, b between ids of ``nodes`` (id, bits; distinct bits): enough to connect all whose bits differ in ``most`` or fewer."""
    blocks = most + 1
    width = -(-64 // blocks)
    spark = nodes.sparkSession
    ship_package(spark)
    left = lambda k: F.shiftleft("bits", k * width).bitwiseOR(F.shiftrightunsigned("bits", 64 - k * width)) if k else F.col("bits")
    turned = F.explode(F.array(*[F.struct(F.lit(k).alias("block"), left(k).alias("key"), F.lit(min(width, 64 - k * width)).alias("fixed")) for k in range(blocks)]))
    rows = nodes.select("id", turned.alias("t")).select("id", "t.*")
    rows = rows.withColumn("shared", F.expr("shiftrightunsigned(key, 64 - fixed)"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, "block", "shared").sortWithinPartitions("block", "shared", "key").select("id", "block", "key", "shared")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_keys(batches):
            keys = t["key"].to_numpy().view(np.uint64)
            label = trie_links(keys, t["block"].to_numpy().astype(np.int64) << 48 | t["shared"].to_numpy(), most)
            moved = np.flatnonzero(label != np.arange(len(label)))
            ids = t["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def whole_keys(batches: Iterator[pa.RecordBatch], least: int = 100_000) -> Iterator[pa.Table]:
    """Sorted batches gathered into tables that never part rows with the same block and shared bits."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if sum(b.num_rows for b in held) >= least:
            key = (held[-1]["block"][-1], held[-1]["shared"][-1])
            same = (batch["block"].to_numpy() == key[0].as_py()) & (batch["shared"].to_numpy() == key[1].as_py())
            n = int(same.sum())
            if n < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, n)]).combine_chunks()
                held, batch = [], batch.slice(n)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS, carry: tuple[str, ...] = ()) -> DataFrame:
    """A row per row of ``docs``: doc_id, ``carry``, its SimHash ``bits``, and component_id, the smallest doc_id that links reach.

    Equal fingerprints, those of texts without words too, are linked. A row without an id gets the component of its fingerprint, or
    none. Columns beside doc_id and text aren't read.
    """
    spark = docs.sparkSession
    marked = kept(spark, fingerprints(docs, words, carry), "simhash")
    nodes = kept(spark, marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "simhash-nodes")
    groups = components(near_links(nodes.where("id is not null"), most)).withColumnRenamed("node", "id")
    groups = nodes.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "bits").select("doc_id", *carry, "bits", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` with their fingerprints in hexadecimal and the group of near copies that each belongs to."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
