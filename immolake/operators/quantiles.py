"""Exact medians that never gather a whole group in one task.

Spark's exact ``median`` merges every distinct value of a group in one task's
memory, which a group holding a third of all rows cannot afford. Here the
values are first counted per (group, value) with map-side combining, then
sorted by range partitioning, which splits even the largest group over many
tasks. Each task sums its counts per group; those sums (one row per task and
group) give every task the number of values of its groups that sort before
it, so each (group, value) learns its rank interval without any task seeing
a whole group. The one or two middle ranks of each group are then picked out
and averaged, as ``median`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.session import new_work_dir


def _sliced(df: DataFrame, by: Sequence) -> DataFrame:
    """The rows in sorted slices, written once, with each row's slice number as ``_p``.

    Slice bounds come from a sample, so a plan that computes them twice could
    number rows differently in its two branches; both read the written table.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *by).withColumn("_p", F.spark_partition_id())
    path = new_work_dir(spark, "slices")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def exact_median(
    df: DataFrame, groups: Sequence[str], value: str, out: str = "median", count: str | None = None, mean: str | None = None
) -> DataFrame:
    """Per group, the middle value, or the mean of the two middle values for an even count.

    NULL values are ignored; a group with no value gets no row. ``count`` and ``mean``
    name further columns, for the number of a group's values and their mean.
    """
    g = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count("*").alias("_c"))
    ranged = _sliced(counts, [*g, value])
    per_task = ranged.groupBy("_p", *g).agg(F.sum("_c").alias("_t"), F.sum(F.col(value) * F.col("_c")).alias("_s"))
    group = Window.partitionBy(*g)
    before = group.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("_t").over(group)
    # One more row, without a value, opens each slice of a group. It brings the group's
    # figures and counts for the values in earlier slices, so the rows need no join.
    openings = per_task.select(
        "_p", *g, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_c"), n.alias("_n"), (F.sum("_s").over(group) / n).alias("_mean")
    )
    rows = ranged.unionByName(openings, allowMissingColumns=True)
    running = Window.partitionBy("_p", *g).orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = rows.select(
        *g, value, "_c", F.sum("_c").over(running).alias("_hi"), F.first("_n").over(running).alias("_n"), F.first("_mean").over(running).alias("_mean")
    ).where(F.col(value).isNotNull())
    # 0-based middle ranks: (n-1) div 2 and n div 2 (equal for an odd count).
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)
    lo = F.col("_hi") - F.col("_c")
    hit1 = (lo <= k1) & (k1 < F.col("_hi"))
    hit2 = (lo <= k2) & (k2 < F.col("_hi"))
    picked = spans.where(hit1 | hit2).select(
        *g,
        F.when(hit1, F.col(value)).alias("_v1"),
        F.when(hit2, F.col(value)).alias("_v2"),
        "_n",
        "_mean",
    )
    further = [F.max(c).alias(name) for c, name in (("_n", count), ("_mean", mean)) if name]
    return picked.groupBy(*g).agg(((F.max("_v1") + F.max("_v2")) / 2).alias(out), *further)


def group_ranks(df: DataFrame, groups: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    """Adds each row's 1-based rank within its group in ``order`` (ties broken by the order
    columns, which should make rows unique), without gathering a group in one task.

    Rows are range-partitioned by (group, order); each task numbers its slice, and
    the slice sizes give every task the count of earlier rows of its groups.
    """
    g = list(groups)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _sliced(df, [*[F.col(c) for c in g], *cols])
    local = Window.partitionBy("_p", *g).orderBy(*cols)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    sizes = numbered.groupBy("_p", *g).agg(F.max("_local").alias("_t"))
    before = Window.partitionBy(*g).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", *g, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    a, b = numbered.alias("a"), offsets.alias("b")
    cond = F.col("a._p") == F.col("b._p")
    for c in g:
        cond = cond & F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`"))
    keep = [F.col(f"a.`{c}`").alias(c) for c in df.columns]
    return a.join(b, cond).select(*keep, (F.col("b._off") + F.col("a._local")).alias(name))
