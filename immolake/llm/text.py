"""Shared helpers: text batches of bounded size, words and their hashes as arrays, small tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from immolake.session import new_work_dir

#: Text bytes handled at once inside a task; arrays with a few words per byte stay small.
PART_BYTES = 1 << 19

#: The characters that separate words: space and the control characters 9 to 13.
WHITE = b" \t\n\x0b\x0c\r"
IS_WHITE = np.isin(np.arange(256), list(WHITE))

_ODD = np.uint64(0x9E3779B97F4A7C13)
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def parts(batches: Iterator[pa.RecordBatch], limit: int = PART_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` bytes of ``column`` each (and under 65,536 rows)."""
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
            run = np.cumsum(np.maximum(size.astype(np.int64), limit >> 14)) // limit
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]):
                yield batch.slice(a, b - a)


def texts_of(part: pa.RecordBatch) -> list[bytes]:
    """The texts as UTF-8; a null text is empty."""
    return pc.fill_null(part["text"].cast(pa.binary()), b"").to_pylist()


def power_table(n: int) -> np.ndarray:
    """Powers 0 to n-1 of an odd number, modulo 2**64."""
    out = np.full(max(n, 1), _ODD)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit values with all bits stirred (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece ``data[start:end]``; pieces are in order, apart or adjacent, none empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum()), dtype=np.int64) - np.repeat(first, sizes)
    inside = data[np.repeat(starts, sizes) + place]
    values = _BYTE[inside] * power_table(int(sizes.max()))[place]
    return mixed(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts: the joined bytes, each word's start and end in them, and per text the number of words before it."""
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    white = IS_WHITE[data]
    edge = np.flatnonzero(np.diff(white, prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return data, starts, ends, np.searchsorted(starts, first)


def kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared folder and read back: a result that several steps use and that outlives any executor."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_model(spark: SparkSession, model):
    """A fitted Spark ML model saved to the shared folder and loaded without its training summary.

    The summary holds the session, which can't be sent to tasks once it has observed a write.
    """
    path = new_work_dir(spark, "model")
    model.save(path)
    return type(model).load(path)
