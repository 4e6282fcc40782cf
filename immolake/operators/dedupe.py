"""Deduplication and keep-one-row-per-key operators.

All of them are written so that Spark can trim rows before the shuffle: a
``row_number() == 1`` filter becomes a partial ``WindowGroupLimit`` on the map
side, so a key holding a third of all rows still sends only one row per map
task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Each key's first row in the given order (ties: any of the tied rows)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Each key's row with the greatest ``ts``; NULL keys group like any value."""
    return first_per_key(df, keys, [F.col(ts).desc_nulls_last()])


def latest_capture_per_url(pages: DataFrame) -> DataFrame:
    """Each URL's latest capture (greatest ``fetched_at``), successful or not."""
    return latest_per_key(pages, ["url"], "fetched_at")


def latest_capture_keys(pages: DataFrame) -> DataFrame:
    """``url``, ``fetched_at`` and ``status`` of each URL's latest capture; no HTML is moved."""
    return latest_capture_per_url(pages.select("url", "status", "fetched_at"))


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Fails when two rows share a non-NULL key. Runs before anything is written."""
    nn = F.lit(True)
    for k in keys:
        nn = nn & F.col(k).isNotNull()
    dup = df.where(nn).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} holds key {tuple(dup[0][k] for k in keys)} {dup[0]['count']} times")
