"""One run over landed sales files: raw, quarantine, cleaned and monthly price tables, with a report per file.

A run first works out what its files add and stores that in a folder of its own, with the load that each table stood at. The tables are then
written one after the other from this folder. A run that was stopped is started again under its name: it reads the stored rows, leaves the
tables that have their new load, and writes the others, so no file is skipped or loaded twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.operators.dedupe import assert_unique_keys
from immolake.plans.refresh import _committed
from immolake.plans.sales import followed_sales, keyed_sales, price_per_m2_monthly, typed_sales, unreadable_lines
from immolake.schemas import SALES_COLUMNS
from immolake.session import UTC, new_work_dir
from immolake.sources.store import APPEND, Warehouse
from immolake.sources.tables import read_input

RAW, QUARANTINE, CLEANED, MONTHLY, RUNS = TABLES = (
    ("bronze", "dvf_file"), ("bronze", "sales_quarantine"), ("silver", "dvf_table"), ("gold", "price_per_m2_monthly"), ("bronze", "sales_runs")
)


def placed_sales(lines: DataFrame, known: DataFrame | None) -> DataFrame:
    """Distinct typed sales of the files: the files that hold each, and ``new_in``, the first of them by name, or NULL if the table has it.

    Lines go to their sale's task as they are. Few lines are copies, so grouping them where they are read would only fill those
    tasks' memory with whole lines and spill it. The table's rows have no file and come first.
    """
    rows = typed_sales(lines, ("source_file",))
    if known is not None:
        rows = rows.unionByName(known.select(*SALES_COLUMNS, F.lit(None).cast("string").alias("source_file")))
    by_file = Window.partitionBy(*SALES_COLUMNS).orderBy(F.col("source_file").asc_nulls_first())
    every = by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    files, position = F.collect_set("source_file").over(every), F.row_number().over(by_file)
    sales = rows.select(*SALES_COLUMNS, files.alias("files"), F.col("source_file").alias("new_in"), position.alias("position"))
    return sales.where((F.col("position") == 1) & (F.size("files") > 0)).drop("position")


def file_report(lines: DataFrame, unreadable: DataFrame, sales: DataFrame) -> DataFrame:
    """Per file: its lines, those with an unreadable value, its new and known sales, and the new ones that the cleaned table takes."""
    counted = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    bad = unreadable.groupBy("source_file").agg(F.sum("n_lines").alias("n_unreadable"))
    held = sales.select("new_in", F.explode("files").alias("source_file")).groupBy("source_file").agg(
        F.count_if(F.col("source_file").eqNullSafe(F.col("new_in"))).alias("n_new"), F.count(F.lit(1)).alias("n")
    )
    cleaned = followed_sales(sales).where("new_in is not null").groupBy(F.col("new_in").alias("source_file")).agg(F.count(F.lit(1)).alias("n_cleaned"))
    report = counted.join(bad, "source_file", "left").join(held, "source_file", "left").join(cleaned, "source_file", "left").fillna(0)
    return report.select("source_file", "n_lines", "n_unreadable", "n_new", (F.col("n") - F.col("n_new")).alias("n_known"), "n_cleaned")


def load_sales_run(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, run_id: str) -> DataFrame:
    """Loads the files' lines into the four tables and the run log, and returns the report.

    Fails before it writes any table when distinct followed sales, of these or earlier files, share a ``dvf_id``.
    """
    wh, folder = warehouse, f"{warehouse.root}/_sales_runs/{run_id}"

    def once(name: str, rows) -> DataFrame:
        if not _committed(spark, f"{folder}/{name}"):
            rows().write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    loads = once("loads", lambda: spark.createDataFrame([(*t, wh.current_load(*t) or 0) for t in TABLES], "db string, name string, load_id int").coalesce(1))
    before = {(r.db, r.name): r.load_id for r in loads.collect()}
    earlier = lambda table: wh.read(*table, before[table]) if before[table] else None

    sales = once("sales", lambda: placed_sales(lines, earlier(RAW)))
    unreadable = once("unreadable", lambda: unreadable_lines(lines))
    report = once("report", lambda: file_report(lines, unreadable, sales))
    new = sales.where("new_in is not null").select(*SALES_COLUMNS)
    cleaned = keyed_sales(followed_sales(new), dt.datetime.now(UTC))
    keys = cleaned.select("dvf_id")
    if earlier(CLEANED) is not None:
        keys = keys.unionByName(earlier(CLEANED).select("dvf_id"))
    if (wh.current_load(*CLEANED) or 0) == before[CLEANED]:
        assert_unique_keys(keys, ["dvf_id"], "cleaned sales table")

    def quarantine() -> DataFrame:
        kept = earlier(QUARANTINE)
        return unreadable if kept is None else kept.join(report.select("source_file"), "source_file", "left_anti").unionByName(unreadable)

    steps = {
        RAW: (APPEND, lambda: new),
        QUARANTINE: ("overwrite", quarantine),
        CLEANED: (APPEND, lambda: cleaned),
        MONTHLY: ("overwrite", lambda: price_per_m2_monthly(wh.read(*RAW))),
        RUNS: (APPEND, lambda: report.select(F.lit(run_id).alias("run_id"), "*")),
    }
    for table, (operation, rows) in steps.items():
        if (wh.current_load(*table) or 0) == before[table]:
            wh.write_load(*table, rows(), operation, load_id=before[table] + 1)
        else:
            wh.register_state(*table, wh.current_load(*table))
    return report


def sales_run_load(spark: SparkSession, folder: str, warehouse: Warehouse | None = None, run_id: str | None = None) -> DataFrame:
    """Loads the landed sales files end to end; give a stopped run's ``run_id`` to finish it."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "sales"))
    return load_sales_run(spark, read_input(spark, folder, "sale_rows"), wh, run_id or uuid.uuid4().hex[:12])

