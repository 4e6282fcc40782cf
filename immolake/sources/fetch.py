"""Page fetching and file downloads as Spark jobs.

URLs are partitioned by host, so each host is fetched by one task at a time and
requests to it are spaced by ``min_interval`` seconds; different hosts proceed in
parallel. Every failure becomes a row (status, error), never a failed job.
Fetching has side effects, so write the result to a table before reusing it:
a recomputed plan would fetch again.

The transport is pluggable: any picklable object with ``get(url) -> (status,
bytes | None, error | None)``. The default uses ``urllib`` and supports
``http``, ``https`` and ``file`` URLs.

Every URL is tried, whatever happened to others of its host.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from immolake.functions.columns import url_host
from immolake.session import ship_package


class _HostGate:
    """Per-task spacing of requests to a host."""

    def __init__(self, min_interval: float):
        self.min_interval = min_interval
        self.last: dict[str, float] = {}

    def wait(self, host: str) -> None:
        delay = self.last.get(host, 0.0) + self.min_interval - time.monotonic()
        if delay > 0:
            time.sleep(delay)

    def done(self, host: str, status: int | None) -> None:
        if status is not None:
            self.last[host] = time.monotonic()


def _tasks(df: DataFrame) -> int:
    """Tasks for a transfer. The number is given to Spark, which would otherwise merge small partitions into one task."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class _Storage:
    """Writes files below a root folder of any filesystem pyarrow can open (local, HDFS, S3).

    A file is written under a unique temporary name and then moved to its final
    path, so a retried task never leaves a partial file there.
    """

    def __init__(self, root: str):
        import pyarrow.fs as pafs

        uri = root if "://" in root else "file://" + (root[len("file:") :] if root.startswith("file:") else root)
        self.fs, self.base = pafs.FileSystem.from_uri(uri)
        self.base = self.base.rstrip("/")

    def save(self, path: str, body: bytes) -> None:
        target = f"{self.base}/{path.lstrip('/')}"
        parent = target.rsplit("/", 1)[0]
        self.fs.create_dir(parent, recursive=True)
        tmp = f"{target}.part-{uuid.uuid4().hex}"
        with self.fs.open_output_stream(tmp) as f:
            f.write(body)
        self.fs.move(tmp, target)


class UrllibTransport:
    """HTTP(S) and file transport with request headers and a timeout."""

    def __init__(self, headers: dict[str, str] | None = None, timeout: float = 20.0):
        self.headers = dict(headers or {"User-Agent": "Mozilla/5.0 (compatible; immolake)"})
        self.timeout = timeout

    def get(self, url: str) -> tuple[int | None, bytes | None, str | None]:
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return getattr(r, "status", 200) or 200, r.read(), None
        except urllib.error.HTTPError as e:
            try:
                body = e.read()
            except Exception:
                body = None
            return e.code, body, str(e)
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


FETCH_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("html", StringType()),
        StructField("status", IntegerType()),
        StructField("error", StringType()),
        StructField("fetched_us", LongType()),
    ]
)


def fetch_pages(
    urls: DataFrame,
    transport=None,
    min_interval: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetches every distinct ``url`` of the input: ``url, html, status, error, fetched_at``.

    A host is waited for only after a request that reached it (one with an HTTP
    status); failed name lookups do not slow the batch down. Every URL is tried,
    whatever happened to others of its host.
    """
    ship_package(urls.sparkSession)
    tr = transport or UrllibTransport()
    src = urls.select("url").where(F.col("url").isNotNull()).distinct().withColumn("host", url_host("url"))
    src = src.repartition(partitions or _tasks(src), "host")
    src = src.sortWithinPartitions("host", "url")

    def run(batches):
        gate = _HostGate(min_interval)
        for pdf in batches:
            out = []
            for url, host in zip(pdf["url"], pdf["host"]):
                gate.wait(host)
                status, body, err = tr.get(url)
                gate.done(host, status)
                html = body.decode("utf-8", errors="replace") if body is not None and status is not None else None
                out.append((url, html, status, err, time.time_ns() // 1000))
            if out:
                yield pd.DataFrame.from_records(out, columns=FETCH_SCHEMA.names).astype({"status": "Int32"})

    fetched = src.mapInPandas(run, FETCH_SCHEMA)
    return fetched.select(
        "url", "html", "status", "error", F.timestamp_micros("fetched_us").alias("fetched_at")
    )


DOWNLOAD_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("path", StringType()),
        StructField("status", StringType()),
        StructField("http_status", IntegerType()),
        StructField("n_bytes", LongType()),
        StructField("error", StringType()),
    ]
)


def download_files(
    manifest: DataFrame,
    storage_root: str,
    url_col: str = "url",
    path_col: str = "path",
    transport=None,
    min_interval: float = 0.0,
    skip_values: tuple[str, ...] = ("not available",),
) -> DataFrame:
    """Saves each ``url`` under ``storage_root`` + ``path`` with a status row per file.

    Each (url, path) pair is downloaded once, and the files of one host are spread
    over tasks; ``min_interval`` holds within a task. A file is written to a unique
    temporary name and then moved, so a retried task never leaves a partial
    file at the final path. One failure does not stop the batch. ``storage_root``
    is a shared folder or URI every executor can write (``hdfs://``, ``s3://``,
    a shared mount).
    """
    ship_package(manifest.sparkSession)
    tr = transport or UrllibTransport()
    root = storage_root.rstrip("/")
    src = (
        manifest.select(F.col(url_col).alias("url"), F.col(path_col).alias("path"))
        .where(F.col("url").isNotNull() & F.col("path").isNotNull())
        .distinct()
        .withColumn("host", url_host("url"))
        .repartition(_tasks(manifest), "url", "path")
        .sortWithinPartitions("host", "url", "path")
    )

    def run(batches):
        gate = _HostGate(min_interval)
        store = _Storage(root)
        for pdf in batches:
            out = []
            for url, path, host in zip(pdf["url"], pdf["path"], pdf["host"]):
                if url in skip_values or path in skip_values:
                    out.append((url, path, "skipped", None, 0, None))
                    continue
                gate.wait(host)
                status, body, err = tr.get(url)
                gate.done(host, status)
                if status == 200 and body is not None:
                    try:
                        store.save(path, body)
                        out.append((url, path, "ok", status, len(body), None))
                    except Exception as e:
                        out.append((url, path, "error", status, 0, f"{type(e).__name__}: {e}"))
                else:
                    out.append((url, path, "error", status, 0, err))
            if out:
                yield pd.DataFrame.from_records(out, columns=DOWNLOAD_SCHEMA.names).astype({"http_status": "Int32"})

    return src.mapInPandas(run, DOWNLOAD_SCHEMA)
