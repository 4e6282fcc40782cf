"""Table maintenance: full replacement, appends, reads as of a load, restore, history,
catalog inventory and compaction, over the load-based table store."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from immolake.sources.store import Warehouse

INVENTORY_SCHEMA = StructType([StructField("namespace", StringType()), StructField("table_name", StringType())])
COMPACTION_SCHEMA = StructType(
    [
        StructField("namespace", StringType()),
        StructField("table_name", StringType()),
        StructField("rows_before", LongType()),
        StructField("rows_after", LongType()),
        StructField("files_before", LongType()),
        StructField("files_after", LongType()),
    ]
)
# Target size of a compacted data file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def overwrite_table(wh: Warehouse, db: str, table: str, df: DataFrame) -> DataFrame:
    """Replaces a table's rows and schema with the distinct input as a new load and registers it.

    The new load is written to its own folder before the catalog name is moved to
    it, so the old load (which the input may read) is never overwritten.
    """
    wh.write_load(db, table, df.distinct(), "overwrite", register=True)
    return wh.spark.table(f"`{db}`.`{table}`")


def append_runs(wh: Warehouse, db: str, table: str, df: DataFrame, run_col: str) -> list[int]:
    """Appends each run's distinct rows as its own load, in run order; duplicates across runs stay."""
    return wh.append_batches(db, table, df, run_col)


def read_as_of(wh: Warehouse, db: str, table: str, load_id: int) -> DataFrame:
    """The table as it was right after load ``load_id``; fails when that load does not exist."""
    return wh.read(db, table, load_id)


def restore_table(wh: Warehouse, db: str, table: str, load_id: int) -> DataFrame:
    """Makes load ``load_id``'s state current again as a new 'restore' load; history stays readable."""
    wh.restore(db, table, load_id)
    return wh.read(db, table)


def load_history(wh: Warehouse, db: str, table: str) -> DataFrame:
    """The table's loads: id, time, operation and row count after the load, newest first."""
    return wh.history(db, table)


def catalog_tables(spark: SparkSession) -> list[tuple[str, str]]:
    """(namespace, table) of every table of every database, temporary views excluded, lower-case."""
    out = []
    for db in spark.catalog.listDatabases():
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary or t.tableType == "TEMPORARY":
                continue
            out.append((db.name.lower(), t.name.lower()))
    return sorted(set(out))


def catalog_inventory(spark: SparkSession) -> DataFrame:
    """Every catalog table as a DataFrame of (namespace, table_name)."""
    return spark.createDataFrame(catalog_tables(spark), INVENTORY_SCHEMA)


def _bytes_of(spark: SparkSession, paths: list[str], summary: bool) -> int:
    """Total size of files, or of folders (one content summary per folder) when ``summary``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in paths:
        p = jvm.org.apache.hadoop.fs.Path(f)
        fs = p.getFileSystem(conf)
        total += fs.getContentSummary(p).getLength() if summary else fs.getFileStatus(p).getLen()
    return total


def compact_table(
    wh: Warehouse, db: str, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> tuple[str, str, int, int, int, int]:
    """Rewrites one catalog table into fewer, larger files as a new 'compact' load and re-registers it."""
    spark = wh.spark
    owned = wh.exists(db, table)
    df = wh.read(db, table) if owned else spark.table(f"`{db}`.`{table}`")
    files = df.inputFiles()
    rows_before = wh.row_count(db, table) if owned else df.count()
    size = _bytes_of(spark, wh.state_paths(db, table), True) if owned else _bytes_of(spark, files, False)
    n = max(1, min(len(files), math.ceil(size / target_bytes)))
    load = wh.write_load(db, table, df, "compact", register=True, num_files=n)
    after = spark.read.parquet(wh.load_dir(db, table, load)).inputFiles()
    return (db, table, rows_before, wh.row_count(db, table, load), len(files), len(after))


def compact_tables(wh: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compacts every table of the catalog inventory; one row of row and file counts per table."""
    rows = [compact_table(wh, db, t, target_bytes) for db, t in catalog_tables(wh.spark)]
    return wh.spark.createDataFrame(rows, COMPACTION_SCHEMA)
