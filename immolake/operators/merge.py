"""Upserts written as DataFrame plans.

These give the result of ``MERGE INTO target USING source ON keys WHEN MATCHED
[AND cond] THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *`` as a new
DataFrame, so the caller can write it as a new load of the table. Keys are
compared with ``=``: a NULL key never matches and is inserted again. Whole rows
are taken from one side, NULLs included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.operators.dedupe import assert_unique_keys

MatchCondition = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_when: MatchCondition | None = None,
    check_unique: bool = True,
    small_source: bool = False,
) -> DataFrame:
    """Rows of ``target`` after upserting ``source`` on ``keys``.

    ``update_when(t, s)`` restricts which matched rows are replaced; ``t`` and
    ``s`` return a target or a source column by name. With ``check_unique`` the
    job fails, before anything is written, when the source holds a non-NULL key
    twice. By default both sides are shuffled by key in one full outer join. With
    ``small_source`` (a persisted or stored batch, far smaller than the target)
    the target is joined to the source from its own side, so that Spark can
    broadcast the source by its measured size and leave the target where it lies.
    """
    cols = target.columns
    source = source.select(*cols)
    if check_unique:
        assert_unique_keys(source, keys, "merge source")
    # A NULL key never matches: such rows bypass the join (they would all meet in one task).
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    passthrough = target.where(~keyed).unionByName(source.where(~keyed))
    target, source = target.where(keyed), source.where(keyed)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")

    def tc(name: str) -> Column:
        return F.col(f"t.`{name}`")

    def sc(name: str) -> Column:
        return F.col(f"s.`{name}`")

    cond = None
    for k in keys:
        c = tc(k) == sc(k)
        cond = c if cond is None else cond & c
    matched = F.col("t._in_t").isNotNull() & F.col("s._in_s").isNotNull()
    replace = matched if update_when is None else matched & F.coalesce(update_when(tc, sc), F.lit(False))

    if small_source:
        kept = t.join(s, cond, "left").select(*[F.when(replace, sc(c)).otherwise(tc(c)).alias(c) for c in cols])
        hit = t.join(s, cond, "inner").select(*[sc(k).alias(k) for k in keys]).distinct()
        new = source.join(hit, list(keys), "left_anti").select(*cols)
        return kept.unionByName(new).unionByName(passthrough)

    j = t.join(s, cond, "full_outer")
    take_source = F.col("t._in_t").isNull() | replace
    merged = j.select(*[F.when(take_source, sc(c)).otherwise(tc(c)).alias(c) for c in cols])
    return merged.unionByName(passthrough)


def replay_newer_only(
    runs: DataFrame,
    key: str,
    version: str,
    order: str,
    existing: DataFrame | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Folds per-run upserts with a newer-only condition into one plan.

    ``version`` is compared as it is, or as a date where ``date_format`` says how
    to read it (text that isn't such a date counts as NULL).

    ``runs`` holds each run's source rows, ordered by ``order``; each run holds a
    key at most once. Applying the runs one by one, inserting new keys and
    replacing a row only when its ``version`` is strictly less than the source's
    (NULL on either side keeps it), leaves per key: its first row if that row's
    version is NULL, else the earliest row carrying the greatest version. That is
    computed here with windows over one shuffle by ``key``, instead of one table
    rewrite per run. ``existing`` rows, when given, come before every run.
    """
    cols = runs.drop(order).columns
    runs = runs.select(*cols, order).withColumn("_seed", F.lit(1))
    if existing is not None:
        seed = existing.select(*cols).withColumn(order, F.lit(None).cast(runs.schema[order].dataType))
        runs = seed.withColumn("_seed", F.lit(0)).unionByName(runs)
    w = Window.partitionBy(key)
    ordered = Window.partitionBy(key).orderBy(F.col("_seed"), F.col(order))
    value = F.try_to_date(F.col(version), date_format) if date_format else F.col(version)
    df = (
        runs.withColumn("_first_v", F.first(value).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("_max_v", F.max(value).over(w))
        .withColumn("_rn", F.row_number().over(ordered))
    )
    keep = F.when(F.col("_first_v").isNull(), F.col("_rn") == 1).otherwise(value == F.col("_max_v"))
    picked = df.where(keep)
    pw = Window.partitionBy(key).orderBy(F.col("_rn"))
    return picked.withColumn("_pick", F.row_number().over(pw)).where(F.col("_pick") == 1).select(*cols)


def replay_latest(runs: DataFrame, key: str, order: str) -> DataFrame:
    """Folds per-run whole-row upserts by ``key``: each key keeps its row from the latest run."""
    cols = runs.drop(order).columns
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows that remain after ``DELETE ... WHERE condition``; rows whose condition is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))
