"""Listing jobs: search pages to raw listings, cleaned listings, price history, days on market.

A scrape run is the UTC date of ``update_date_main_table``. A run's batch holds,
per id, the row listed first (smallest page, then row); an id whose first row
has no source link is left out of that batch, even if a later copy has one.
Batches of all runs are folded into the tables in one plan per job, shuffled
once by listing id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.functions.columns import (
    created_date,
    id_from_href,
    lenient_long,
    street,
    text_or_nan,
    town,
)
from immolake.operators.dedupe import assert_unique_keys, first_per_key, latest_capture_keys
from immolake.operators.extract import redirect_links, search_rows
from immolake.operators.merge import replay_latest, replay_newer_only, upsert
from immolake.schemas import LISTING_COLUMNS, NOT_FOUND, SEARCH_HEADER_COLUMNS, SILVER_LISTING_COLUMNS, SITE_ROOT
from immolake.session import new_work_dir, utc_date
from immolake.sources.store import Warehouse
from immolake.sources.tables import read_input

_RUN = "run"
# Order of the current run's batch: after every scrape run already stored.
_CURRENT_RUN_ORDER = 10**9


def with_run(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Adds ``run``, the UTC date of the scrape time."""
    return rows.withColumn(_RUN, utc_date(spark, "update_date_main_table"))


def first_row_per_run(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Per (id, run), the row with the smallest (page_no, row_no).

    Rows are hash-partitioned by id once; this window and every later window or
    aggregation by id reuse that partitioning instead of shuffling again.
    """
    return first_per_key(with_run(spark, listing_rows).repartition("id"), ["id", _RUN], ["page_no", "row_no"])


def run_batches(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Each run's upsert batch: first row per (id, run), omitted when its source link is NULL."""
    return first_row_per_run(spark, listing_rows).where(F.col("source_link").isNotNull())


def clean_listings(spark: SparkSession, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned listing columns: renames, town and street split, creation date."""
    return rows.select(
        "id",
        "prix",
        "m2",
        "prix_m2",
        F.col("vue").alias("seen_update_date"),
        F.col("piec").alias("nb_piece"),
        F.col("titre").alias("description"),
        street("ville").alias("rue"),
        town("ville").alias("ville"),
        created_date(utc_date(spark, "update_date_main_table"), "depuis").alias("created_date"),
        "source_link",
        "link",
        *keep,
    )


def silver_rows(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Distinct cleaned rows of every listing row that has a source link."""
    return clean_listings(spark, listing_rows.where(F.col("source_link").isNotNull())).distinct()


def silver_listings(
    spark: SparkSession, listing_rows: DataFrame, existing: DataFrame | None = None, date_format: str | None = None
) -> DataFrame:
    """The cleaned listing table after replaying every run with the newer-only upsert.

    A listing is replaced only when its last-seen text is strictly greater than
    the stored one, compared as text, or as dates written in ``date_format`` when
    it is given; ties and NULLs keep the stored row.
    """
    batches = clean_listings(spark, run_batches(spark, listing_rows), keep=(_RUN,))
    table = replay_newer_only(batches, "id", "seen_update_date", _RUN, existing, date_format)
    return table.select(*SILVER_LISTING_COLUMNS)


def is_search_page(url: str = "url"):
    return F.col(url).contains("/recherche/")


def is_redirect_page(url: str = "url"):
    return F.col(url).contains("r.php?redirect=")


def parse_search_pages(pages: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """Listing rows of search pages ('/recherche/', page number from ``p=``), one per table row with a link.

    Input: ``url``, ``html``, ``fetched_at``. Output keeps ``url`` and ``fetched_at``.
    """
    search = pages.where(is_search_page()).select(
        "url",
        "html",
        F.regexp_extract("url", r"[?&]p=([0-9]+)", 1).try_cast("int").alias("page_no"),
        F.unix_micros("fetched_at").alias("fetched_us"),
    )
    rows = search_rows(search, keep=("url", "page_no", "fetched_us"))

    def cell(header: str):
        pos = F.array_position("headers", header).cast("int")
        return F.get(F.col("cells"), pos - 1)

    by_name = {v: cell(k) for k, v in SEARCH_HEADER_COLUMNS.items()}
    return rows.select(
        id_from_href("href").alias("id"),
        by_name["vue"].alias("vue"),
        by_name["ville"].alias("ville"),
        by_name["titre"].alias("titre"),
        lenient_long(by_name["prix"]).alias("prix"),
        text_or_nan(by_name["piec"]).alias("piec"),
        text_or_nan(by_name["m2"]).alias("m2"),
        lenient_long(by_name["prix_m2"]).alias("prix_m2"),
        text_or_nan(by_name["depuis"]).alias("depuis"),
        by_name["rendmt_brut"].alias("rendmt_brut"),
        F.concat(F.lit(site_root), F.col("href")).alias("link"),
        F.timestamp_micros("fetched_us").alias("update_date_main_table"),
        "page_no",
        "table_no",
        "row_no",
        "url",
        F.timestamp_micros("fetched_us").alias("fetched_at"),
    ).where(F.col("id").isNotNull())


def parse_redirect_pages(pages: DataFrame) -> DataFrame:
    """Original ad link of each redirect page ('r.php?redirect=<id>'): ``rid``, ``url``, ``fetched_at``, ``source_link``."""
    redirects = pages.where(is_redirect_page()).select(
        "url",
        "html",
        F.regexp_extract("url", r"redirect=([^&#]+)", 1).alias("rid"),
        F.unix_micros("fetched_at").alias("fetched_us"),
    )
    links = redirect_links(redirects, keep=("rid", "url", "fetched_us"), not_found=NOT_FOUND)
    return links.select("rid", "url", F.timestamp_micros("fetched_us").alias("fetched_at"), "source_link")


def assemble_listings(search: DataFrame, links: DataFrame) -> DataFrame:
    """Joins search rows to their redirect links; each id keeps its first row by page number and row,
    then ids without a source link are dropped."""
    links = first_per_key(links.select("rid", "source_link"), ["rid"], [F.col("source_link").asc_nulls_last()])
    joined = search.join(links, search["id"] == links["rid"], "left")
    first = first_per_key(joined, ["id"], ["page_no", "row_no", "url", "table_no"])
    return first.where(F.col("source_link").isNotNull()).select(*LISTING_COLUMNS)


def current_listings(spark: SparkSession, page_captures: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """One listing row per id from the latest successful capture of each search and redirect page.

    Search pages give the rows of every ``table-result`` table that hold a link;
    redirect pages give the original ad link ('Not Found' when their body has no
    script). Each id keeps its first row by page number and row; ids without a
    source link are dropped. Pages are parsed where they are read; only the
    parsed rows of each URL's latest capture are kept, so HTML is never shuffled.
    """
    pages = page_captures.select("url", "html", "status", "fetched_at")
    pages = pages.where(is_search_page() | is_redirect_page())
    latest = latest_capture_keys(pages).where(F.col("status") == 200).select("url", "fetched_at")
    ok = pages.where(F.col("status") == 200)
    search = parse_search_pages(ok, site_root).join(latest, ["url", "fetched_at"], "left_semi")
    links = parse_redirect_pages(ok).join(latest, ["url", "fetched_at"], "left_semi")
    return assemble_listings(search, links)


def bronze_listings(spark: SparkSession, listing_rows: DataFrame, current: DataFrame | None) -> DataFrame:
    """The raw listing table: each id's row from the latest run whose batch held it.

    Earlier runs come from ``listing_rows``; the ``current`` batch is applied last.
    """
    earlier = run_batches(spark, listing_rows).select(
        *LISTING_COLUMNS, F.datediff(F.col(_RUN), F.lit(dt.date(1970, 1, 1))).alias("_order")
    )
    if current is not None:
        earlier = earlier.unionByName(current.select(*LISTING_COLUMNS, F.lit(_CURRENT_RUN_ORDER).alias("_order")))
    return replay_latest(earlier, "id", "_order")


def price_history(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Every asking-price change of each listing between consecutive runs it was seen in."""
    firsts = first_row_per_run(spark, listing_rows).where(F.col("prix").isNotNull())
    w = Window.partitionBy("id").orderBy(_RUN)
    prev = firsts.select("id", _RUN, "update_date_main_table", "prix", F.lag("prix").over(w).alias("old_prix"))
    changed = prev.where(F.col("old_prix").isNotNull() & (F.col("prix") != F.col("old_prix")))
    return changed.select(
        "id",
        F.col("update_date_main_table").alias("changed_at"),
        "old_prix",
        F.col("prix").alias("new_prix"),
        F.try_divide((F.col("prix") - F.col("old_prix")).cast("double"), F.col("old_prix").cast("double")).alias(
            "pct_change"
        ),
    )


def days_on_market(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Per listing: first and last seen, number of runs, creation date and days on market."""
    rows = listing_rows.select(
        "id",
        "update_date_main_table",
        utc_date(spark, "update_date_main_table").alias(_RUN),
        created_date(utc_date(spark, "update_date_main_table"), "depuis").alias("created"),
    )
    g = rows.groupBy("id").agg(
        F.min("update_date_main_table").alias("first_seen"),
        F.max("update_date_main_table").alias("last_seen"),
        F.count_distinct(_RUN).alias("n_runs"),
        F.min("created").alias("created_date"),
    )
    return g.select(
        "id",
        "first_seen",
        "last_seen",
        "n_runs",
        "created_date",
        F.datediff(utc_date(spark, "last_seen"), F.col("created_date")).alias("days_on_market"),
    )


# -- jobs over an input folder -------------------------------------------------------


def listings_page_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows of the current run, from the captured search and redirect pages."""
    return current_listings(spark, read_input(spark, folder, "page_captures"))


def listings_silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows of every scraped listing row that has a source link."""
    return silver_rows(spark, read_input(spark, folder, "listing_rows"))


def listings_silver_merge(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None, date_format: str | None = None
) -> DataFrame:
    """Replays every scrape run into the cleaned listing table and returns the table.

    Last-seen texts are compared as text unless ``date_format`` says how to read them.
    """
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "listings"))
    rows = read_input(spark, folder, "listing_rows")
    existing = wh.read("silver", "main_table") if wh.exists("silver", "main_table") else None
    batches = run_batches(spark, rows)
    # Each run's batch holds an id once by construction; checked before writing.
    assert_unique_keys(batches, ["id", _RUN], "run batch")
    table = silver_listings(spark, rows, existing, date_format)
    wh.write_load("silver", "main_table", table, "merge")
    return wh.read("silver", "main_table")


def listings_bronze_load(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upserts the current run's listings into the stored raw table, or on the first run into one built from earlier runs."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "listings"))
    rows = read_input(spark, folder, "listing_rows")
    current = current_listings(spark, read_input(spark, folder, "page_captures"))
    if current.isEmpty():
        # Nothing to upsert: the table stays as the earlier runs left it.
        if wh.exists("bronze", "listings"):
            return wh.read("bronze", "listings")
        return bronze_listings(spark, rows, None)
    assert_unique_keys(current, ["id"], "current listing batch")
    if wh.exists("bronze", "listings"):
        table = upsert(wh.read("bronze", "listings"), current, ["id"], check_unique=False)
    else:
        table = bronze_listings(spark, rows, current)
    wh.write_load("bronze", "listings", table, "merge")
    return wh.read("bronze", "listings")


def listing_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Asking-price changes between consecutive scrape runs."""
    return price_history(spark, read_input(spark, folder, "listing_rows"))


def listing_days_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: first/last seen, runs seen and days on market per listing."""
    return days_on_market(spark, read_input(spark, folder, "listing_rows"))


# -- the same results stated in DuckDB SQL over the input tables --------------------

_SQL_RUN = "CAST(timezone('UTC', update_date_main_table) AS DATE)"
_SQL_DAYS = "TRY_CAST(trunc(CASE WHEN isnan(TRY_CAST(depuis AS DOUBLE)) THEN 0 ELSE TRY_CAST(depuis AS DOUBLE) END) AS INTEGER)"
SQL_CLEAN_COLUMNS = f"""
id, prix, m2, prix_m2, vue AS seen_update_date, piec AS nb_piece, titre AS description,
CASE WHEN strpos(ville, '(') > 0 THEN substring(replace(ville, ')', ''), strpos(ville, '(') + 1, length(ville)) END AS rue,
split_part(ville, '(', 1) AS ville,
{_SQL_RUN} - {_SQL_DAYS} AS created_date,
source_link, link
"""

LISTINGS_SILVER_CLEAN_SQL = f"SELECT DISTINCT {SQL_CLEAN_COLUMNS} FROM listing_rows WHERE source_link IS NOT NULL"

FIRST_ROW_PER_RUN_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, {_SQL_RUN} AS run, row_number() OVER (PARTITION BY id, {_SQL_RUN} ORDER BY page_no, row_no) AS rn
  FROM listing_rows) WHERE rn = 1
"""

# Newer-only replay: a listing's kept row is its last "record" row, where a record is
# the first row, or (when the first row's text is not NULL) a row whose text exceeds
# every earlier row's text.
LISTINGS_SILVER_MERGE_SQL = f"""
WITH b AS (SELECT * FROM ({FIRST_ROW_PER_RUN_SQL}) f WHERE source_link IS NOT NULL),
c AS (SELECT {SQL_CLEAN_COLUMNS}, run FROM b),
w AS (SELECT *,
        max(seen_update_date) OVER (PARTITION BY id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
        first_value(seen_update_date) OVER (PARTITION BY id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fv,
        row_number() OVER (PARTITION BY id ORDER BY run) AS k
      FROM c),
r AS (SELECT * FROM w WHERE k = 1 OR (fv IS NOT NULL AND seen_update_date > prev_max))
SELECT {", ".join(SILVER_LISTING_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run DESC) AS last FROM r) WHERE last = 1
"""

LISTING_PRICE_HISTORY_SQL = f"""
WITH f AS (SELECT * FROM ({FIRST_ROW_PER_RUN_SQL}) x WHERE prix IS NOT NULL),
l AS (SELECT id, update_date_main_table, prix, lag(prix) OVER (PARTITION BY id ORDER BY run) AS old_prix FROM f)
SELECT id, update_date_main_table AS changed_at, old_prix, prix AS new_prix,
       CAST(prix - old_prix AS DOUBLE) / old_prix AS pct_change
FROM l WHERE old_prix IS NOT NULL AND prix <> old_prix
"""

LISTING_DAYS_ON_MARKET_SQL = f"""
WITH r AS (SELECT id, update_date_main_table, {_SQL_RUN} AS run, {_SQL_RUN} - {_SQL_DAYS} AS created FROM listing_rows)
SELECT id, min(update_date_main_table) AS first_seen, max(update_date_main_table) AS last_seen,
       count(DISTINCT run) AS n_runs, min(created) AS created_date,
       CAST(max(run) - min(created) AS INTEGER) AS days_on_market
FROM r GROUP BY id
"""

LISTING_APPEND_SQL = "SELECT DISTINCT * FROM listing_rows"

# The state after the first 30 runs appended as loads.
LISTING_AS_OF_30_SQL = f"""
SELECT DISTINCT * EXCLUDE (run_no) FROM (
  SELECT *, dense_rank() OVER (ORDER BY {_SQL_RUN}) AS run_no FROM listing_rows) WHERE run_no <= 30
"""
