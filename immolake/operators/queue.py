"""Refresh queues: provider routing, staleness and batch selection.

Providers are configuration records (a handful of rows, one per listing site).
They are read once on the driver and turned into column expressions, so routing
a listing to its providers is a codegen'd ``LIKE`` test inside the scan's stage
rather than a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.session import midnight_cutoff

# More providers than this is not configuration any more.
MAX_PROVIDERS = 1000


@dataclass(frozen=True)
class Provider:
    """Settings of one listing provider."""

    provider: str
    link_pattern: str
    batch_size: int
    staleness_days: int | None
    extractor: str
    tag: str | None
    class_name: str | None
    path: str | None
    attribute: str | None
    image_table: str | None


def load_providers(providers: DataFrame) -> list[Provider]:
    """Provider settings, sorted by name; fails on an oversized settings table."""
    rows = providers.limit(MAX_PROVIDERS + 1).collect()
    if len(rows) > MAX_PROVIDERS:
        raise ValueError(f"more than {MAX_PROVIDERS} providers: not a settings table")
    out = [Provider(**{f: r[f] for f in Provider.__dataclass_fields__}) for r in rows]
    return sorted(out, key=lambda p: p.provider)


def matching_providers(link: Column | str, providers: Sequence[Provider]) -> Column:
    """Array of the names of every provider whose pattern the link matches (SQL LIKE), by name."""
    c = F.col(link) if isinstance(link, str) else link
    if not providers:
        return F.array().cast("array<string>")
    arr = F.array(*[F.when(c.like(p.link_pattern), F.lit(p.provider)) for p in providers])
    return F.filter(arr, lambda x: x.isNotNull())


def first_matching_provider(link: Column | str, providers: Sequence[Provider], other: str = "other") -> Column:
    """The first provider (by name) whose pattern the link matches, else ``other``."""
    c = F.col(link) if isinstance(link, str) else link
    out = F.lit(other)
    for p in reversed(list(providers)):
        out = F.when(c.like(p.link_pattern), F.lit(p.provider)).otherwise(out)
    return out


def provider_setting(name_col: Column | str, providers: Sequence[Provider], field: str) -> Column:
    """A provider's setting looked up by name, as a CASE expression."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    out = F.lit(None)
    for p in providers:
        out = F.when(c == p.provider, F.lit(getattr(p, field))).otherwise(out)
    return out


def is_due(ts: Column | str, as_of: dt.datetime | str, days: int | None) -> Column:
    """Never refreshed, or refreshed before midnight UTC of as_of's date minus ``days``.

    ``days`` None means no staleness test: every row is due.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if days is None:
        return F.lit(True)
    return c.isNull() | (c < F.lit(midnight_cutoff(as_of, days)))


def due_by_setting(ts: Column | str, days: Column, as_of: dt.datetime | str, known_days: Sequence[int | None]) -> Column:
    """``is_due`` with the staleness days taken from a column holding one of ``known_days``."""
    out = F.lit(True)
    for d in sorted({x for x in known_days if x is not None}):
        out = F.when(days == F.lit(d), is_due(ts, as_of, d)).otherwise(out)
    return out


def ranked_batches(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    limit: Column | int,
    max_limit: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``limit`` rows per group in ``order``, numbered from 1.

    The literal bound ``max_limit`` lets Spark keep only that many rows per group
    on each map task before the shuffle, so a provider holding most listings
    never sends them all to one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    lim = F.lit(limit) if isinstance(limit, int) else limit
    return (
        df.withColumn(rank, F.row_number().over(w))
        .where((F.col(rank) <= F.lit(max_limit)) & (F.col(rank) <= lim))
    )
