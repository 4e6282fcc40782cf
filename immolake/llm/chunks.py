"""Document fingerprints from content-defined chunks.

A text is cut where a gear hash of its last eight bytes meets a mask, so the cuts move with the text: an insertion changes the
chunks around it and no others. Cuts are normalised: a strict mask up to the usual size and a loose one after it keep sizes close
together. The fingerprint is the set of chunk digests with their lengths; the share of chunk bytes that two fingerprints have in
common, of the smaller one, measures containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.text import hash_pieces, parts, texts_of
from immolake.session import ship_package

#: Chunk sizes in bytes: the least (not under the eight bytes of the gear hash), the usual, and the most (at most 255).
LEAST, USUAL, MOST = 8, 20, 64
#: Of the gear hash's top bits, how many must be zero for a cut before and after the usual size.
STRICT_BITS, LOOSE_BITS = 6, 3

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_KEY = np.uint64((1 << 48) - 1)


def cut_points(data: np.ndarray) -> np.ndarray:
    """For every position, where a chunk that starts there ends (text ends aside)."""
    n = len(data)
    gear = _GEAR[data]
    for span in (1, 2, 4):  # after these, each value covers eight bytes
        gear[span:] += gear[:-span] << np.uint32(span)
    place = np.arange(n, dtype=np.int32)

    def next_hit(bits: int) -> np.ndarray:
        hit = np.where(gear >> np.uint32(32 - bits) == 0, place, np.int32(n + MOST))
        return np.concatenate([np.minimum.accumulate(hit[::-1])[::-1], np.full(MOST, n + MOST, np.int32)])

    early = next_hit(STRICT_BITS)[LEAST - 1 : LEAST - 1 + n]
    late = np.minimum(next_hit(LOOSE_BITS)[USUAL - 1 : USUAL - 1 + n] + 1, place + MOST)
    return np.where(early < place + USUAL - 1, early + 1, late)


def chunk_keys(texts: list[bytes]) -> np.ndarray:
    """Sorted distinct keys of all chunks: text number (16 bits), digest (40 bits), length (8 bits). At most 65,536 texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    nxt = cut_points(data)
    end = np.cumsum([len(t) for t in texts])
    at, owner = end - [len(t) for t in texts], np.arange(len(texts))
    starts, owners = [], []
    while True:
        open_ = at < end[owner]
        at, owner = at[open_], owner[open_]
        if not len(at):
            break
        starts.append(at)
        owners.append(owner)
        at = nxt[at].astype(np.int64)
    start, owner = np.concatenate(starts), np.concatenate(owners)
    order = np.argsort(start)
    start, owner = start[order], owner[order]
    stop = np.append(start[1:], len(data))
    digest = hash_pieces(data, start, stop) >> np.uint64(24)
    return np.unique(owner.astype(np.uint64) << np.uint64(48) | digest << np.uint64(8) | (stop - start).astype(np.uint64))


def printed(keys: np.ndarray, n: int) -> list[str]:
    """Each text's fingerprint: twelve hex digits for each distinct chunk (digest, then length), in order; empty for an empty text."""
    edge = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(48)) * 12
    digits = keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()
    return [digits[a:b] for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]


def containment(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For n text pairs with equal numbers in both key sets: bytes in common chunks over the smaller text's chunk bytes.

    Two empty texts are alike (1); an empty text and any other aren't (0).
    """
    weight = lambda keys: np.bincount((keys >> np.uint64(48)).astype(np.int64), (keys & np.uint64(255)).astype(float), n)[:n]
    less = np.minimum(weight(a), weight(b))
    both = weight(np.intersect1d(a, b, assume_unique=True))
    return np.where(less > 0, both / np.maximum(less, 1), np.maximum(weight(a), weight(b)) == 0).astype(float)


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and the fingerprint of its whole text.

    A null text counts as empty; an empty text has an empty fingerprint. Repeated rows give repeated results, equal texts equal
    fingerprints. Other columns aren't read, whatever their names.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            texts = texts_of(part)
            yield pa.RecordBatch.from_arrays([part[id_col], pa.array(printed(chunk_keys(texts), len(texts)), pa.string())], [id_col, "fingerprint"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, fingerprint string")


def with_follower(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in ranges of doc_id that are sorted inside tasks, each ended by a copy of the row that follows it.

    Adds ``ahead``: 1 for such a copy. The first document follows the last. Each text moves once; range bounds are quantiles of the
    ids, as many as there are shuffle partitions times four. Rows without an id come first.
    """
    from pyspark.ml.feature import Bucketizer

    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    docs = docs.select("doc_id", "text", place.alias("place"))
    shares = [k / (4 * tasks) for k in range(4 * tasks)]
    bounds = docs.agg(F.min("place"), F.percentile_approx("place", shares, 100_000)).first()
    bounds = sorted({bounds[0], *(bounds[1] or [])} - {None}) or [0.0]
    ranges = Bucketizer(splits=[float("-inf"), *bounds[1:], float("inf")], inputCol="place", outputCol="range") if len(bounds) > 1 else None
    docs = ranges.transform(docs) if ranges else docs.withColumn("range", F.lit(0.0))
    own = F.struct(F.col("range"), F.lit(0).alias("ahead"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(float(len(bounds)))).alias("range"), F.lit(1).alias("ahead"))
    starts = F.col("place") == F.element_at(F.array(*map(F.lit, bounds)), F.col("range").cast("int") + 1)
    dealt = docs.select("doc_id", "text", F.explode(F.when(starts, F.array(own, before)).otherwise(F.array(own))).alias("to"))
    dealt = dealt.select("doc_id", "text", "to.range", "to.ahead")
    return dealt.repartition(tasks, "range").sortWithinPartitions("range", "ahead", "doc_id", "text").drop("range")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited form of each, with the likeness of both and of each text to its follower.

    The edited text has its last quarter of characters replaced by the first as many of the next document by ``doc_id`` (the first
    one follows the last). Rows with one id are ordered by text, rows without an id come first.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        last = None
        for part in parts(batches):
            rows = pa.Table.from_batches([part] if last is None else [last, part]).combine_chunks().to_batches()[0]
            last = rows.slice(rows.num_rows - 1)
            texts = texts_of(rows)
            plain = [t.decode("utf-8", "replace") for t in texts]
            n = len(texts) - 1
            if not n:
                continue
            edited = [(t[: len(t) - len(t) // 4] + after[: len(t) // 4]).encode() for t, after in zip(plain, plain[1:])]
            own, new = chunk_keys(texts), chunk_keys(edited)
            following = own[np.searchsorted(own, np.uint64(1 << 48)) :] - np.uint64(1 << 48)
            own = own[: np.searchsorted(own, np.uint64(n << 48))]
            out = pa.table(
                {
                    "doc_id": rows["doc_id"][:n],
                    "n_chars": pa.array([len(t) for t in plain[:n]], pa.int64()),
                    "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
                    "fingerprint": pa.array(printed(own, n), pa.string()),
                    "edited_fingerprint": pa.array(printed(new, n), pa.string()),
                    "near_edited": containment(own, new, n),
                    "near_next": containment(own, following, n),
                }
            )
            yield from out.filter(pa.compute.equal(rows["ahead"][:n], 0)).to_batches()

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_follower(docs).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of ``documents`` and how far they recognise an edited text, beside an unrelated one."""
    return edit_likeness(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
