"""Image tables: consolidation of the providers' raw tables, audits, placeholder cleanup, manifests.

Each provider's refresh appends image rows (link, path, time) per listing; a
refresh that finds no image writes one placeholder row. The cleaned table keeps,
per (id, image_link, image_path), the latest refresh; NULL ids never match a key,
so each distinct NULL-id row is kept as it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.columns import image_path
from immolake.operators.dedupe import assert_unique_keys, latest_capture_keys
from immolake.operators.extract import image_links
from immolake.operators.merge import delete_where, upsert
from immolake.operators.queue import Provider, matching_providers, provider_setting
from immolake.schemas import (
    EXCLUDED_IMAGE_IDS,
    EXCLUSION_PROVIDER,
    IMAGE_COLUMNS,
    IMAGE_KEY,
    IMAGE_ROOT,
    IMAGE_TABLES,
    NOT_AVAILABLE,
)
from immolake.session import as_utc, new_work_dir
from immolake.sources.store import Warehouse
from immolake.sources.tables import read_input


def _excluded(excluded_ids: Sequence[str], provider: str) -> Column:
    return (F.col("provider") == provider) & (F.col("id").isNull() | F.col("id").isin(*excluded_ids))


def consolidated_rows(
    image_rows: DataFrame,
    tables: Sequence[str] = IMAGE_TABLES,
    excluded_ids: Sequence[str] = EXCLUDED_IMAGE_IDS,
    exclusion_provider: str = EXCLUSION_PROVIDER,
) -> DataFrame:
    """The providers' tables, each made distinct, one provider's exclusions applied, concatenated."""
    rows = image_rows.select("provider", *IMAGE_COLUMNS).where(F.col("provider").isin(*tables))
    return rows.where(~_excluded(excluded_ids, exclusion_provider)).distinct()


def latest_image_rows(rows: DataFrame) -> DataFrame:
    """Per (id, image_link, image_path) with a non-NULL id, the row with the latest time;
    each distinct NULL-id row once. One aggregation, partially combined before the shuffle."""
    null_ts = F.when(F.col("id").isNull(), F.col("update_date_image")).alias("_null_ts")
    g = rows.groupBy(*IMAGE_KEY, null_ts).agg(F.max("update_date_image").alias("update_date_image"))
    return g.select(*IMAGE_COLUMNS)


def silver_images(
    image_rows: DataFrame,
    excluded_ids: Sequence[str] = EXCLUDED_IMAGE_IDS,
    tables: Sequence[str] = IMAGE_TABLES,
) -> DataFrame:
    """The cleaned image table built from the providers' raw tables."""
    rows = image_rows.select("provider", *IMAGE_COLUMNS).where(F.col("provider").isin(*tables))
    rows = rows.where(~_excluded(excluded_ids, EXCLUSION_PROVIDER))
    return latest_image_rows(rows)


def duplicate_key_audit(image_rows: DataFrame, excluded_ids: Sequence[str] = EXCLUDED_IMAGE_IDS) -> DataFrame:
    """Rows per image key in the consolidated provider rows, most repeated first."""
    rows = consolidated_rows(image_rows, excluded_ids=excluded_ids)
    g = rows.groupBy(*IMAGE_KEY).agg(F.count("*").alias("n_rows"))
    return g.select("id", "n_rows").orderBy(F.col("n_rows").desc(), F.col("id").asc_nulls_last())


def sentinel_delete(
    image_rows: DataFrame,
    ids: Sequence[str] | None = None,
    before: dt.datetime | str = "2024-06-01T00:00:00+00:00",
) -> DataFrame:
    """Rows left after deleting placeholder rows older than ``before`` for the given ids.

    Without ``ids`` every listing is concerned. Rows whose condition is unknown stay.
    """
    cond = (F.col("image_path") == NOT_AVAILABLE) & (F.col("update_date_image") < F.lit(as_utc(before)))
    if ids is not None:
        cond = F.col("id").isin(*ids) & cond
    return delete_where(image_rows, cond)


def with_settings(df: DataFrame, providers: Sequence[Provider]) -> DataFrame:
    """Adds each row's provider extractor settings, looked up by ``provider``."""
    for f in ("extractor", "tag", "class_name", "path", "attribute", "image_table"):
        df = df.withColumn(f, provider_setting("provider", providers, f).cast("string"))
    return df


def parsed_ad_pages(pages: DataFrame, providers: Sequence[Provider]) -> DataFrame:
    """Image URLs of every successful ad-page capture, with the selector of each provider
    whose pattern the page URL matches: ``provider``, ``url``, ``fetched_at``, ``pos``, ``image_link``."""
    ok = pages.where(F.col("status") == 200).withColumn("provider", F.explode(matching_providers("url", providers)))
    ok = with_settings(ok, providers).select(
        "provider", "url", "html", "extractor", "tag", "class_name", "path", "attribute",
        F.unix_micros("fetched_at").alias("fetched_us"),
    )
    links = image_links(ok, keep=("provider", "url", "fetched_us"))
    return links.select("provider", "url", F.timestamp_micros("fetched_us").alias("fetched_at"), "pos", "image_link")


def manifests(
    listings: DataFrame,
    page_captures: DataFrame,
    providers: Sequence[Provider],
    root: str = IMAGE_ROOT,
) -> DataFrame:
    """Image manifest of each listing's latest captured ad page, with its provider's selector.

    ``listings`` holds ``id`` and ``source_link`` (optionally ``provider``). A
    listing whose latest capture is not a success gets no rows; one whose page
    has no image gets a single placeholder row. Images are numbered from 0 per
    listing in document order; ``update_date_image`` is the capture time. Pages
    are parsed where they are read and only small parsed rows are joined.
    """
    routed = listings if "provider" in listings.columns else listings.withColumn(
        "provider", F.explode(matching_providers("source_link", providers))
    )
    routed = routed.select("provider", "id", "source_link")
    pages = page_captures.select("url", "html", "status", "fetched_at")
    latest = latest_capture_keys(pages).where(F.col("status") == 200).select("url", "fetched_at")
    captured = routed.join(latest, routed["source_link"] == latest["url"]).select("provider", "id", "url", "fetched_at")
    parsed = parsed_ad_pages(pages, providers)
    found = captured.join(parsed, ["provider", "url", "fetched_at"]).select(
        "provider",
        "id",
        "image_link",
        image_path(root, "id", "pos").alias("image_path"),
        F.col("fetched_at").alias("update_date_image"),
    )
    missing = captured.join(found.select("provider", "id").distinct(), ["provider", "id"], "left_anti").select(
        "provider",
        "id",
        F.lit(NOT_AVAILABLE).alias("image_link"),
        F.lit(NOT_AVAILABLE).alias("image_path"),
        F.col("fetched_at").alias("update_date_image"),
    )
    return found.unionByName(missing)


def provider_table_rows(image_rows: DataFrame, image_table: str) -> DataFrame:
    """A provider's raw image table, one row per key with the latest time, NULL-id rows once each."""
    return latest_image_rows(image_rows.where(F.col("provider") == image_table))


# -- jobs over an input folder -------------------------------------------------------


def images_silver_merge(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Consolidates the providers' raw image tables into the cleaned image table."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "images"))
    source = silver_images(read_input(spark, folder, "image_rows"))
    assert_unique_keys(source, list(IMAGE_KEY), "image source")
    if wh.exists("silver", "image_table"):
        source = upsert(wh.read("silver", "image_table"), source, list(IMAGE_KEY), check_unique=False)
    wh.write_load("silver", "image_table", source, "merge")
    return wh.read("silver", "image_table")


def image_duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each image key repeats in the consolidated provider rows."""
    return duplicate_key_audit(read_input(spark, folder, "image_rows"))


def image_sentinel_delete(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Deletes old placeholder image rows, writing the table's new state as a new load."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "images"))
    rows = read_input(spark, folder, "image_rows").select("id", "provider", "image_link", "image_path", "update_date_image")
    if not wh.exists("bronze", "image_rows"):
        wh.write_load("bronze", "image_rows", rows, "load", register=False)
    kept = sentinel_delete(wh.read("bronze", "image_rows"))
    wh.write_load("bronze", "image_rows", kept, "delete", register=False)
    return wh.read("bronze", "image_rows")


# -- the same results stated in DuckDB SQL over the input tables --------------------

CONSOLIDATED_IMAGES_SQL = """
SELECT DISTINCT provider, id, image_link, image_path, update_date_image FROM image_rows
WHERE provider IN ('figaro', 'bienici', 'aval')
  AND NOT (provider = 'bienici' AND (id IS NULL OR id IN ('d102114561')))
"""

IMAGES_SILVER_SQL = f"""
WITH c AS ({CONSOLIDATED_IMAGES_SQL})
SELECT id, image_link, image_path, max(update_date_image) AS update_date_image FROM c WHERE id IS NOT NULL
GROUP BY id, image_link, image_path
UNION ALL
SELECT DISTINCT id, image_link, image_path, update_date_image FROM c WHERE id IS NULL
"""

IMAGE_DUPLICATE_KEY_AUDIT_SQL = f"""
SELECT id, count(*) AS n_rows FROM ({CONSOLIDATED_IMAGES_SQL}) c GROUP BY id, image_link, image_path
"""

IMAGE_SENTINEL_DELETE_SQL = """
SELECT id, provider, image_link, image_path, update_date_image FROM image_rows
WHERE NOT coalesce(image_path = 'not available' AND update_date_image < TIMESTAMPTZ '2024-06-01 00:00:00+00', false)
"""
