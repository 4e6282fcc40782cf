"""Freshness: the latest listing, change and image refresh time per listing, and the refresh queues.

Each child table is aggregated per id before it is joined to the listings, so
the joins see one row per id on each side instead of changes x images rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.operators.merge import upsert
from immolake.operators.queue import (
    Provider,
    due_by_setting,
    is_due,
    load_providers,
    matching_providers,
    provider_setting,
    ranked_batches,
)
from immolake.plans.images import CONSOLIDATED_IMAGES_SQL, IMAGES_SILVER_SQL, consolidated_rows, silver_images
from immolake.plans.listings import LISTINGS_SILVER_MERGE_SQL, bronze_listings, current_listings, silver_listings
from immolake.schemas import CHANGE_BATCH_SIZE, CHANGE_STALENESS_DAYS, DEFAULT_AS_OF, NOT_AVAILABLE
from immolake.session import midnight_cutoff, new_work_dir, utc_date
from immolake.sources.store import Warehouse
from immolake.sources.tables import read_input


def freshness(listings: DataFrame, change_rows: DataFrame, images: DataFrame) -> DataFrame:
    """Per listing id: its listing time and the latest change and image refresh times (NULL if none)."""
    ch = change_rows.groupBy("id").agg(F.max("update_date_change").alias("update_date_change"))
    im = images.groupBy("id").agg(F.max("update_date_image").alias("update_date_image"))
    return (
        listings.select("id", "update_date_main_table")
        .join(ch, "id", "left")
        .join(im, "id", "left")
        .select("id", "update_date_main_table", "update_date_change", "update_date_image")
    )


def refresh_times(spark: SparkSession, folder: str) -> DataFrame:
    """Latest change and image refresh time per listing id, from the child tables alone.

    The refresh queues join these to the cleaned listings; every cleaned listing
    is also a raw listing, so this gives the same times as the freshness table
    without reading the current run's pages.
    """
    ch = read_input(spark, folder, "change_rows").groupBy("id").agg(F.max("update_date_change").alias("update_date_change"))
    im = silver_images(read_input(spark, folder, "image_rows")).groupBy("id").agg(
        F.max("update_date_image").alias("update_date_image")
    )
    return ch.join(im, "id", "full_outer").where(F.col("id").isNotNull())


def freshness_from_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The freshness table computed from the input folder (raw listings incl. the current run)."""
    rows = read_input(spark, folder, "listing_rows")
    current = current_listings(spark, read_input(spark, folder, "page_captures"))
    bronze = bronze_listings(spark, rows, current)
    return freshness(bronze, read_input(spark, folder, "change_rows"), silver_images(read_input(spark, folder, "image_rows")))


def image_queue(
    listings: DataFrame,
    fresh: DataFrame,
    providers: list[Provider],
    as_of: dt.datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Per provider, its listings due an image refresh: never refreshed first, then oldest, up to its batch size."""
    if not providers:
        return listings.sparkSession.createDataFrame(
            [], "provider string, rank int, id string, source_link string, update_date_image timestamp"
        )
    j = listings.select("id", "source_link").join(fresh.select("id", "update_date_image"), "id", "left")
    x = j.withColumn("provider", F.explode(matching_providers("source_link", providers)))
    days = provider_setting("provider", providers, "staleness_days")
    due = x.where(due_by_setting("update_date_image", days, as_of, [p.staleness_days for p in providers]))
    order = [F.col("update_date_image").asc_nulls_first(), F.col("id"), F.col("source_link")]
    batch = provider_setting("provider", providers, "batch_size")
    ranked = ranked_batches(due, ["provider"], order, batch, max(p.batch_size for p in providers))
    return ranked.select("provider", F.col("rank").cast("int"), "id", "source_link", "update_date_image")


def change_queue(
    listings: DataFrame,
    fresh: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    batch: int = CHANGE_BATCH_SIZE,
    days: int = CHANGE_STALENESS_DAYS,
) -> DataFrame:
    """Up to ``batch`` listings of any provider due a change-history refresh, ranked from 1."""
    j = listings.select("id", "link").join(fresh.select("id", "update_date_change"), "id", "left")
    due = j.where(is_due("update_date_change", as_of, days))
    order = [F.col("update_date_change").asc_nulls_first(), F.col("id"), F.col("link")]
    top = due.orderBy(*order).limit(batch)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "link", "update_date_change")


def status_report(
    listings: DataFrame,
    fresh: DataFrame,
    providers: list[Provider],
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    change_days: int = CHANGE_STALENESS_DAYS,
) -> DataFrame:
    """Per provider and kind (image, change): listings never refreshed, stale and fresh."""
    j = listings.select("id", "source_link").join(
        fresh.select("id", "update_date_image", "update_date_change"), "id", "left"
    )
    x = j.withColumn("provider", F.explode(matching_providers("source_link", providers)))
    image_days = F.coalesce(provider_setting("provider", providers, "staleness_days"), F.lit(7))
    image_cutoff = F.lit(None).cast("timestamp")
    for d in sorted({p.staleness_days if p.staleness_days is not None else 7 for p in providers}):
        image_cutoff = F.when(image_days == d, F.lit(midnight_cutoff(as_of, d))).otherwise(image_cutoff)
    kinds = F.array(
        F.struct(F.lit("image").alias("kind"), F.col("update_date_image").alias("ts"), image_cutoff.alias("cutoff")),
        F.struct(
            F.lit("change").alias("kind"),
            F.col("update_date_change").alias("ts"),
            F.lit(midnight_cutoff(as_of, change_days)).alias("cutoff"),
        ),
    )
    k = x.select("provider", F.inline(kinds))
    never = F.col("ts").isNull()
    stale = F.col("ts") < F.col("cutoff")
    return k.groupBy("provider", "kind").agg(
        F.count_if(never).alias("n_never"),
        F.count_if(~never & stale).alias("n_stale"),
        F.count_if(~never & ~stale).alias("n_fresh"),
    )


# -- jobs over an input folder -------------------------------------------------------


def freshness_update(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upserts the latest listing, change and image times per listing into the freshness table."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "freshness"))
    source = freshness_from_inputs(spark, folder)
    if wh.exists("silver", "meta_table"):
        source = upsert(wh.read("silver", "meta_table"), source, ["id"])
    wh.write_load("silver", "meta_table", source, "merge")
    return wh.read("silver", "meta_table")


def image_refresh_queue(spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Per provider, the listings due an image refresh, capped at the provider's batch size."""
    providers = load_providers(read_input(spark, folder, "providers"))
    listings = silver_listings(spark, read_input(spark, folder, "listing_rows"))
    return image_queue(listings, refresh_times(spark, folder), providers, as_of)


def changes_refresh_queue(spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Up to 1,000 listings due a change-history refresh."""
    listings = silver_listings(spark, read_input(spark, folder, "listing_rows"))
    return change_queue(listings, refresh_times(spark, folder), as_of)


def freshness_status_report(spark: SparkSession, folder: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Monitoring: never refreshed, stale and fresh listings per provider, for images and changes."""
    providers = load_providers(read_input(spark, folder, "providers"))
    listings = silver_listings(spark, read_input(spark, folder, "listing_rows"))
    return status_report(listings, refresh_times(spark, folder), providers, as_of)


# -- the same results stated in DuckDB SQL over the input tables --------------------
# The cleaned listings come from the scrape runs; image and change times per id come
# from the child tables (the current run's pages add no listing to the cleaned table).


_SQL_FRESH_LISTINGS = f"""
WITH s AS ({LISTINGS_SILVER_MERGE_SQL}),
ch AS (SELECT id, max(update_date_change) AS update_date_change FROM change_rows GROUP BY id),
im AS (SELECT id, max(update_date_image) AS update_date_image FROM ({IMAGES_SILVER_SQL}) i GROUP BY id)
SELECT s.id, s.source_link, s.link, ch.update_date_change, im.update_date_image
FROM s LEFT JOIN ch ON s.id = ch.id LEFT JOIN im ON s.id = im.id
"""

IMAGE_REFRESH_QUEUE_SQL = f"""
WITH j AS ({_SQL_FRESH_LISTINGS}),
m AS (SELECT p.provider, p.batch_size, j.id, j.source_link, j.update_date_image FROM j JOIN providers p ON j.source_link LIKE p.link_pattern
      WHERE p.staleness_days IS NULL OR j.update_date_image IS NULL
         OR j.update_date_image < CAST(CAST(TIMESTAMPTZ '2024-07-03 12:00:00+00' AT TIME ZONE 'UTC' AS DATE) - p.staleness_days AS TIMESTAMP) AT TIME ZONE 'UTC'),
r AS (SELECT *, row_number() OVER (PARTITION BY provider ORDER BY update_date_image ASC NULLS FIRST, id, source_link) AS rank FROM m)
SELECT provider, CAST(rank AS INTEGER) AS rank, id, source_link, update_date_image FROM r WHERE rank <= batch_size
"""

CHANGES_REFRESH_QUEUE_SQL = f"""
WITH j AS ({_SQL_FRESH_LISTINGS}),
d AS (SELECT id, link, update_date_change FROM j
      WHERE update_date_change IS NULL OR update_date_change < TIMESTAMPTZ '2024-06-26 00:00:00+00'),
r AS (SELECT *, row_number() OVER (ORDER BY update_date_change ASC NULLS FIRST, id, link) AS rank FROM d)
SELECT CAST(rank AS INTEGER) AS rank, id, link, update_date_change FROM r WHERE rank <= 1000
"""

FRESHNESS_STATUS_REPORT_SQL = f"""
WITH j AS ({_SQL_FRESH_LISTINGS}),
m AS (SELECT p.provider, coalesce(p.staleness_days, 7) AS days, j.update_date_image, j.update_date_change
      FROM j JOIN providers p ON j.source_link LIKE p.link_pattern),
k AS (SELECT provider, 'image' AS kind, update_date_image AS ts,
             CAST(CAST(TIMESTAMPTZ '2024-07-03 12:00:00+00' AT TIME ZONE 'UTC' AS DATE) - days AS TIMESTAMP) AT TIME ZONE 'UTC' AS cutoff FROM m
      UNION ALL
      SELECT provider, 'change', update_date_change, TIMESTAMPTZ '2024-06-26 00:00:00+00' FROM m)
SELECT provider, kind, count(*) FILTER (WHERE ts IS NULL) AS n_never,
       count(*) FILTER (WHERE ts < cutoff) AS n_stale,
       count(*) FILTER (WHERE ts >= cutoff) AS n_fresh
FROM k GROUP BY provider, kind
"""


def image_coverage(listings: DataFrame, images: DataFrame, providers: list[Provider]) -> DataFrame:
    """Per provider: cleaned listings with at least one real image, with placeholder rows only,
    or with no image row at all, and the share with images."""
    per_id = images.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max((F.col("image_path") != F.lit(NOT_AVAILABLE)).cast("int")).alias("_real")
    )
    x = listings.select("id", "source_link").join(per_id, "id", "left").withColumn(
        "provider", F.explode(matching_providers("source_link", providers))
    )
    g = x.groupBy("provider").agg(
        F.count("*").alias("n_listings"),
        F.count_if(F.col("_real") == 1).alias("n_with_images"),
        F.count_if(F.col("_real") == 0).alias("n_placeholder_only"),
        F.count_if(F.col("_real").isNull()).alias("n_never"),
    )
    return g.withColumn("share_with_images", F.col("n_with_images") / F.col("n_listings"))


def image_coverage_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring: how many of each provider's listings have images, placeholders only, or none."""
    providers = load_providers(read_input(spark, folder, "providers"))
    listings = silver_listings(spark, read_input(spark, folder, "listing_rows"))
    return image_coverage(listings, silver_images(read_input(spark, folder, "image_rows")), providers)


IMAGE_COVERAGE_SQL = f"""
WITH s AS ({LISTINGS_SILVER_MERGE_SQL}),
i AS (SELECT id, max(CASE WHEN image_path <> 'not available' THEN 1 ELSE 0 END) AS real
      FROM ({IMAGES_SILVER_SQL}) x WHERE id IS NOT NULL GROUP BY id),
m AS (SELECT p.provider, i.real FROM s LEFT JOIN i ON s.id = i.id JOIN providers p ON s.source_link LIKE p.link_pattern)
SELECT provider, count(*) AS n_listings, count(*) FILTER (WHERE real = 1) AS n_with_images,
       count(*) FILTER (WHERE real = 0) AS n_placeholder_only, count(*) FILTER (WHERE real IS NULL) AS n_never,
       count(*) FILTER (WHERE real = 1) / count(*) AS share_with_images
FROM m GROUP BY provider
"""


def image_coverage_weekly(listings: DataFrame, images: DataFrame, providers: list[Provider]) -> DataFrame:
    """Per provider and ISO week of image refreshes: listings refreshed, and how many have images, placeholders only or no row by then.

    A listing counts in the week of its first row and of its first real image; running totals over the weeks give the rest.
    """
    week = F.trunc(utc_date(images.sparkSession, "update_date_image"), "week").alias("week")
    real = F.max(F.col("image_path") != NOT_AVAILABLE).alias("real")
    weeks = images.where(F.col("id").isNotNull()).groupBy("id", week).agg(real)
    own = Window.partitionBy("id")
    weeks = weeks.withColumn("first", F.min("week").over(own)).withColumn("first_real", F.min(F.when(F.col("real"), F.col("week"))).over(own))
    listed = listings.select("id", F.explode(matching_providers("source_link", providers)).alias("provider"))
    totals = listed.groupBy("provider").agg(F.count(F.lit(1)).alias("n"))
    found = listed.join(weeks, "id").groupBy("provider", "week").agg(
        F.count(F.lit(1)).alias("n_refreshed"),
        F.count_if(F.col("week") == F.col("first")).alias("new"),
        F.count_if(F.col("week") == F.col("first_real")).alias("new_real"),
    )
    so_far = Window.partitionBy("provider").orderBy("week")
    found = found.withColumn("n_with_images", F.sum("new_real").over(so_far)).withColumn("n_any", F.sum("new").over(so_far)).join(totals, "provider")
    return found.select(
        "provider", "week", "n_refreshed", "n_with_images", (F.col("n_any") - F.col("n_with_images")).alias("n_placeholder_only"),
        (F.col("n") - F.col("n_any")).alias("n_no_row"), (F.col("n_with_images") / F.col("n")).alias("share_with_images"),
    )


def provider_image_coverage_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring: the effect of each week's image refreshes on a provider's coverage."""
    providers = load_providers(read_input(spark, folder, "providers"))
    listings = silver_listings(spark, read_input(spark, folder, "listing_rows"))
    return image_coverage_weekly(listings, consolidated_rows(read_input(spark, folder, "image_rows")), providers)


IMAGE_COVERAGE_WEEKLY_SQL = f"""
WITH i AS (SELECT id, CAST(date_trunc('week', timezone('UTC', update_date_image)) AS DATE) AS week, image_path <> 'not available' AS real
           FROM ({CONSOLIDATED_IMAGES_SQL}) c),
l AS (SELECT p.provider, s.id FROM ({LISTINGS_SILVER_MERGE_SQL}) s JOIN providers p ON s.source_link LIKE p.link_pattern),
w AS (SELECT DISTINCT provider, week FROM l JOIN i USING (id)),
k AS (SELECT w.provider, w.week, l.id, bool_or(i.week = w.week) AS now, bool_or(i.real) AS real
      FROM w JOIN l USING (provider) LEFT JOIN i ON i.id = l.id AND i.week <= w.week GROUP BY ALL)
SELECT provider, week, count(*) FILTER (WHERE now) AS n_refreshed, count(*) FILTER (WHERE real) AS n_with_images,
       count(*) FILTER (WHERE NOT real) AS n_placeholder_only, count(*) FILTER (WHERE real IS NULL) AS n_no_row,
       count(*) FILTER (WHERE real) / count(*) AS share_with_images
FROM k GROUP BY provider, week
"""
