"""Page jobs: fetching, fetch monitoring, and listing page elements by class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.columns import url_host
from immolake.operators.dedupe import latest_capture_keys, latest_capture_per_url
from immolake.operators.extract import class_elements, table_cells
from immolake.session import new_work_dir
from immolake.sources.fetch import fetch_pages
from immolake.sources.store import Warehouse
from immolake.sources.tables import read_input

# Elements listed by default: the photo links of the ad pages.
DEFAULT_ELEMENT_TAG = "a"
DEFAULT_ELEMENT_CLASS = "photo-link bg-cover"


def fetch_outcomes(page_captures: DataFrame) -> DataFrame:
    """Per host: URLs fetched, whose latest capture succeeded or failed, URLs retried, last fetch."""
    latest = latest_capture_per_url(page_captures.select("url", "status", "fetched_at")).select(
        "url", (F.coalesce(F.col("status"), F.lit(0)) == 200).alias("ok")
    )
    per_url = page_captures.groupBy("url").agg(
        F.count("*").alias("n_captures"), F.max("fetched_at").alias("last_fetch")
    )
    u = per_url.join(latest, "url").withColumn("host", url_host("url"))
    return u.groupBy("host").agg(
        F.count("*").alias("n_urls"),
        F.count_if("ok").alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.count_if(F.col("n_captures") > 1).alias("n_retried"),
        F.max("last_fetch").alias("last_fetch"),
    )


def page_elements(
    page_captures: DataFrame,
    tag: str = DEFAULT_ELEMENT_TAG,
    class_name: str = DEFAULT_ELEMENT_CLASS,
) -> DataFrame:
    """Markup of every ``tag`` element with the class in each URL's latest successful page, in document order."""
    pages = page_captures.select("url", "html", "status", "fetched_at")
    latest = latest_capture_keys(pages).where(F.col("status") == 200).select("url", "fetched_at")
    ok = pages.where(F.col("status") == 200).select("url", "html", F.unix_micros("fetched_at").alias("fetched_us"))
    els = class_elements(ok, tag, class_name, keep=("url", "fetched_us")).select(
        "url", F.timestamp_micros("fetched_us").alias("fetched_at"), "pos", "markup"
    )
    return els.join(latest, ["url", "fetched_at"], "left_semi")


def latest_page_cells(page_captures: DataFrame) -> DataFrame:
    """The cells of every table in each URL's latest capture, if that one succeeded. Pages are parsed where they lie."""
    latest = latest_capture_keys(page_captures).where(F.col("status") == 200).select("url", F.unix_micros("fetched_at").alias("fetched_us"))
    pages = page_captures.where(F.col("status") == 200).select("url", "html", F.unix_micros("fetched_at").alias("fetched_us"))
    return table_cells(pages, keep=("url", "fetched_us")).join(latest, ["url", "fetched_us"], "left_semi").drop("fetched_us")


# -- jobs over an input folder -------------------------------------------------------


def page_fetch(
    spark: SparkSession,
    folder: str,
    transport=None,
    min_interval: float = 1.0,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fetches every captured URL again, politely per host, and stores the pages as a new load."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "pages"))
    urls = read_input(spark, folder, "page_captures").select("url")
    wh.write_load("bronze", "pages", fetch_pages(urls, transport=transport, min_interval=min_interval), "append", register=False)
    return wh.read("bronze", "pages")


def page_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetcher monitoring per host."""
    return fetch_outcomes(read_input(spark, folder, "page_captures"))


def page_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All HTML tables of the captured pages as rows of cells: the start for any new source."""
    return latest_page_cells(read_input(spark, folder, "page_captures"))


def page_elements_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Photo-link elements of every captured page, in document order."""
    return page_elements(read_input(spark, folder, "page_captures"))


# -- the same results stated in DuckDB SQL over the input tables --------------------

PAGE_FETCH_OUTCOMES_SQL = """
WITH l AS (SELECT url, status FROM (
             SELECT url, status, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM page_captures)
           WHERE rn = 1),
u AS (SELECT url, count(*) AS n_captures, max(fetched_at) AS last_fetch FROM page_captures GROUP BY url)
SELECT lower(regexp_extract(u.url, '://([^/?]*)', 1)) AS host, count(*) AS n_urls,
       count(*) FILTER (WHERE coalesce(l.status, 0) = 200) AS n_ok,
       count(*) FILTER (WHERE coalesce(l.status, 0) <> 200) AS n_failed,
       count(*) FILTER (WHERE n_captures > 1) AS n_retried,
       max(last_fetch) AS last_fetch
FROM u JOIN l ON u.url = l.url GROUP BY 1
"""
