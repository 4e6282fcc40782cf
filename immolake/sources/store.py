"""Tables kept as numbered Parquet loads, with a load history.

Each write of a table is a new folder ``<root>/<db>/<table>/load_id=<n>/``; the
current state is the highest load recorded in the history, so every earlier
state stays readable (read as of a load, restore). The history is a small
Parquet dataset of ``(db, table_name, load_id, loaded_at, operation, row_count)``
rows, appended after each load is fully written, so a job stopped mid-write
leaves the table as it was and its rerun overwrites the unrecorded folder.

History entries are small JSON files written through the Hadoop FileSystem API
under a hidden name and renamed into place, so recording a load runs no Spark job
and a reader never sees a partial entry.

The current load is also registered in the session catalog under ``db.table``.
This is a single-writer job convention over plain Parquet; a cluster whose
catalog has a row-level table format can write the same DataFrames with
``DataFrame.mergeInto`` instead.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# Operation of a load that adds rows to the previous state instead of replacing it.
APPEND = "append"

HISTORY_SCHEMA = StructType(
    [
        StructField("db", StringType()),
        StructField("table_name", StringType()),
        StructField("load_id", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("operation", StringType()),
        StructField("row_count", LongType()),
    ]
)


class Warehouse:
    """Load-numbered Parquet tables below one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._loads: dict[tuple[str, str], int] | None = None
        self._ops: dict[tuple[str, str], dict[int, str]] = {}
        self._counts: dict[tuple[str, str], dict[int, int]] = {}

    # -- layout -----------------------------------------------------------
    def table_dir(self, db: str, table: str) -> str:
        return f"{self.root}/{db}/{table}"

    def load_dir(self, db: str, table: str, load_id: int) -> str:
        return f"{self.table_dir(db, table)}/load_id={int(load_id)}"

    @property
    def history_dir(self) -> str:
        return f"{self.root}/_load_history"

    # -- history ----------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _history_df(self) -> DataFrame | None:
        p, fs = self._fs(self.history_dir)
        if not fs.exists(p):
            return None
        return self.spark.read.schema(HISTORY_SCHEMA).json(self.history_dir)

    def _known_loads(self) -> dict[tuple[str, str], int]:
        if self._loads is None:
            h = self._history_df()
            rows = [] if h is None else h.select("db", "table_name", "load_id", "operation", "row_count").collect()
            self._loads = {}
            for r in rows:
                key = (r["db"], r["table_name"])
                self._ops.setdefault(key, {})[int(r["load_id"])] = r["operation"]
                self._counts.setdefault(key, {})[int(r["load_id"])] = int(r["row_count"])
                self._loads[key] = max(self._loads.get(key, 0), int(r["load_id"]))
        return self._loads

    def _load_paths(self, db: str, table: str, n: int) -> list[str]:
        """Folders holding the table's state after load ``n``: the last full load, then later appends."""
        ops = self._ops.get((db, table), {})
        first = n
        while first > 1 and ops.get(first) == APPEND:
            first -= 1
        return [self.load_dir(db, table, i) for i in range(first, n + 1)]

    def state_paths(self, db: str, table: str, load_id: int | None = None) -> list[str]:
        """Folders holding the table's state after a load (default: the current load)."""
        n = self.current_load(db, table) if load_id is None else int(load_id)
        return self._load_paths(db, table, n)

    def current_load(self, db: str, table: str) -> int | None:
        return self._known_loads().get((db, table))

    def load_before(self, db: str, table: str, n: int) -> int | None:
        """The last recorded load below ``n``."""
        self._known_loads()
        return max((i for i in self._ops.get((db, table), {}) if i < n), default=None)

    def history(self, db: str, table: str) -> DataFrame:
        """Loads of a table, newest first."""
        h = self._history_df()
        if h is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA).drop("db", "table_name")
        return (
            h.where((F.col("db") == db) & (F.col("table_name") == table))
            .select("load_id", "loaded_at", "operation", "row_count")
            .orderBy(F.col("load_id").desc())
        )

    # -- read -------------------------------------------------------------
    def exists(self, db: str, table: str) -> bool:
        return self.current_load(db, table) is not None

    def read(self, db: str, table: str, load_id: int | None = None) -> DataFrame:
        """The table after load ``load_id`` (default: the current load)."""
        n = self.current_load(db, table) if load_id is None else int(load_id)
        cur = self.current_load(db, table)
        if n is None or cur is None or n < 1 or n > cur:
            raise ValueError(f"{db}.{table} has no load {load_id if load_id is not None else '(none)'}")
        return self.spark.read.parquet(*self._load_paths(db, table, n))

    # -- write ------------------------------------------------------------
    def write_load(
        self,
        db: str,
        table: str,
        df: DataFrame,
        operation: str,
        register: bool = True,
        num_files: int | None = None,
        load_id: int | None = None,
        options: dict[str, str] | None = None,
    ) -> int:
        """Writes ``df`` as the table's next load (or as ``load_id``, rewriting it), records it,
        and registers it. ``num_files`` merges the input into at most that many files
        without a shuffle. Returns the load id."""
        n = (self.current_load(db, table) or 0) + 1 if load_id is None else int(load_id)
        path = self.load_dir(db, table, n)
        out = df.coalesce(num_files) if num_files else df
        # The row count is collected by the write job itself (no second pass).
        seen = Observation(f"load_{uuid.uuid4().hex[:8]}")
        out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**(options or {})).parquet(path)
        count = int(seen.get["rows"])
        if operation == APPEND and n > 1:
            count += self.row_count(db, table, n - 1)
        if self._ops.get((db, table), {}).get(n) is None:
            self._record(db, table, [(n, operation, count)])
        if register:
            self.register_state(db, table, n)
        return n

    def register_state(self, db: str, table: str, n: int) -> None:
        """Registers the state after load ``n``: a table over its folder, or a view over a full load and its appends."""
        paths = self._load_paths(db, table, n)
        if len(paths) == 1:
            self.register(db, table, paths[0])
            return
        loads = ",".join(p.rsplit("=", 1)[1] for p in paths)
        self.create_database(db)
        self.unregister(db, table)
        self.spark.sql(f"CREATE VIEW `{db}`.`{table}` AS SELECT * FROM parquet.`{self.table_dir(db, table)}/load_id={{{loads}}}`")

    def unregister(self, db: str, table: str) -> None:
        """Removes the catalog name, a table's or a view's; no file is deleted."""
        try:
            self.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{table}`")
        except Exception:
            self.spark.sql(f"DROP VIEW IF EXISTS `{db}`.`{table}`")

    def append_batches(self, db: str, table: str, df: DataFrame, batch_col: str) -> list[int]:
        """Appends each batch (value of ``batch_col``, in ascending order), made distinct, as its own load.

        All batches are written by one job into their ``load_id=<n>`` folders; a
        rerun rewrites only those folders. Rows are spread over a few tasks per
        batch by a hash of the whole row, so identical rows meet for the
        deduplication and a large batch is not written by a single task.
        Returns the new load ids.
        """
        values = [r[0] for r in df.select(batch_col).distinct().orderBy(batch_col).collect()]
        start = (self.current_load(db, table) or 0) + 1
        ids = {v: start + i for i, v in enumerate(values)}
        if not ids:
            return []
        cols = [c for c in df.columns if c != batch_col]
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        salt = max(1, parts // len(ids))
        mapping = F.create_map(*[x for v, i in ids.items() for x in (F.lit(v), F.lit(i))])
        rows = (
            df.withColumn("load_id", mapping[F.col(batch_col)])
            .withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(salt)))
            .repartition("load_id", "_salt")
            .dropDuplicates([*cols, "load_id", "_salt"])
            .drop(batch_col, "_salt")
            .persist()
        )
        counts = {int(r["load_id"]): int(r["count"]) for r in rows.groupBy("load_id").count().collect()}
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.table_dir(db, table))
        )
        rows.unpersist()
        total = self.row_count(db, table, start - 1) if start > 1 else 0
        entries = []
        for v in values:
            total += counts.get(ids[v], 0)
            entries.append((ids[v], APPEND, total))
        self._record(db, table, entries)
        self.register_state(db, table, entries[-1][0])
        return [ids[v] for v in values]

    def row_count(self, db: str, table: str, n: int | None = None) -> int:
        """Rows in the table right after load ``n`` (default: the current load), from the history."""
        n = self.current_load(db, table) if n is None else n
        return self._counts.get((db, table), {}).get(int(n), 0)

    def _record(self, db: str, table: str, entries: list[tuple[int, str, int]]) -> None:
        now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="milliseconds")
        lines = [
            json.dumps({"db": db, "table_name": table, "load_id": int(n), "loaded_at": now, "operation": op, "row_count": int(c)})
            for n, op, c in entries
        ]
        name = f"{db}.{table}.{entries[0][0]}-{entries[-1][0]}.{uuid.uuid4().hex[:8]}.json"
        tmp, fs = self._fs(f"{self.history_dir}/.{name}.tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(("\n".join(lines) + "\n").encode("utf-8")))
        out.close()
        final, _ = self._fs(f"{self.history_dir}/{name}")
        if not fs.rename(tmp, final):
            raise OSError(f"could not record load history entry {name}")
        for n, op, c in entries:
            self._ops.setdefault((db, table), {})[int(n)] = op
            self._counts.setdefault((db, table), {})[int(n)] = int(c)
            self._known_loads()[(db, table)] = max(self._known_loads().get((db, table), 0), int(n))

    def register(self, db: str, table: str, path: str) -> None:
        """Points the catalog name ``db.table`` at a load folder."""
        self.create_database(db)
        self.unregister(db, table)
        self.spark.sql(f"CREATE TABLE `{db}`.`{table}` USING parquet LOCATION '{path}'")

    def create_database(self, db: str) -> None:
        """Creates a layer database when missing, so a rerun does not fail."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/_catalog/{db}.db'")

    def restore(self, db: str, table: str, load_id: int) -> int:
        """Makes the state after ``load_id`` current again as a new load; earlier loads stay readable."""
        return self.write_load(db, table, self.read(db, table, load_id), "restore")
