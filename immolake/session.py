"""Session helpers: the shared work folder, UTC calendar dates and a local session."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from ``spark.checkpoint.dir``.

    Tables written by jobs, stream checkpoints and lineage cuts live below it, so
    they survive the loss of any executor. When the session names none, a
    folder below ``spark.sql.warehouse.dir`` (the catalog's own shared storage)
    is used and set as the checkpoint folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        wh = spark.conf.get("spark.sql.warehouse.dir", None)
        if not wh:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
        d = f"{wh.rstrip('/')}/_immolake_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to one job run."""
    return f"{shared_dir(spark)}/immolake/{name}-{uuid.uuid4().hex[:12]}"


def utc_date(spark: SparkSession, ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    tz = spark.conf.get("spark.sql.session.timeZone")
    if tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.to_date(c)
    return F.to_date(F.to_utc_timestamp(c, tz))


def utc_month(spark: SparkSession, ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp in UTC."""
    return F.date_format(utc_date(spark, ts), "yyyy-MM")


def as_utc(t: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO text; naive means UTC."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        return t.replace(tzinfo=UTC)
    return t.astimezone(UTC)


def midnight_cutoff(as_of: dt.datetime | str, days: int) -> dt.datetime:
    """Midnight UTC of ``as_of``'s date minus ``days`` days.

    A refresh time strictly before it is stale; a time exactly at it is fresh.
    """
    d = as_utc(as_of).date() - dt.timedelta(days=int(days))
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "immolake",
) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    b = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        # Stream state that outgrows memory stays on the executor's disk.
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (``addPyFile``), once per context.

    Jobs with a Python stage call this, so a session created elsewhere works as
    long as its driver can import the package. The archive is built in the
    shared folder and distributed by Spark.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, dirs, files in os.walk(pkg):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for f in sorted(files):
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    path = f"{shared_dir(spark)}/immolake-pyfiles/immolake-{digest}.zip"
    jvm = sc._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(target):
        tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.part-{os.getpid()}")
        out = fs.create(tmp, True)
        out.write(bytearray(data))
        out.close()
        if not fs.rename(tmp, target) and not fs.exists(target):
            raise OSError(f"could not store {path}")
    sc.addPyFile(str(target.toUri()) if "://" in path else path)
    _SHIPPED.add(id(sc))
