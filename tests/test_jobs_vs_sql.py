"""Every job that SQL can state, checked against its DuckDB restatement on the sf0.01 tables
and on the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from immolake.plans import addresses, changes, freshness, gold, images, listings, market, pages, sales
from tests.helpers import assert_same, duck

JOBS = [
    ("changes_refresh_queue", freshness.changes_refresh_queue, freshness.CHANGES_REFRESH_QUEUE_SQL),
    ("change_latest_per_key", changes.change_latest_per_key, changes.CHANGE_LATEST_SQL),
    ("change_price_cuts", changes.change_price_cuts, changes.CHANGE_PRICE_CUTS_SQL),
    ("freshness_status_report", freshness.freshness_status_report, freshness.FRESHNESS_STATUS_REPORT_SQL),
    ("page_fetch_outcomes", pages.page_fetch_outcomes, pages.PAGE_FETCH_OUTCOMES_SQL),
    ("image_coverage_by_provider", freshness.image_coverage_by_provider, freshness.IMAGE_COVERAGE_SQL),
    ("image_refresh_queue", freshness.image_refresh_queue, freshness.IMAGE_REFRESH_QUEUE_SQL),
    ("images_silver_merge", images.images_silver_merge, images.IMAGES_SILVER_SQL),
    ("image_duplicate_key_audit", images.image_duplicate_key_audit, images.IMAGE_DUPLICATE_KEY_AUDIT_SQL),
    ("image_sentinel_delete", images.image_sentinel_delete, images.IMAGE_SENTINEL_DELETE_SQL),
    ("listings_silver_clean", listings.listings_silver_clean, listings.LISTINGS_SILVER_CLEAN_SQL),
    ("listings_silver_merge", listings.listings_silver_merge, listings.LISTINGS_SILVER_MERGE_SQL),
    ("listing_price_history", listings.listing_price_history, listings.LISTING_PRICE_HISTORY_SQL),
    ("listing_days_on_market", listings.listing_days_on_market, listings.LISTING_DAYS_ON_MARKET_SQL),
    ("asking_vs_sold_by_town", gold.asking_vs_sold_by_town, gold.ASKING_VS_SOLD_SQL),
    ("price_changes_by_town_month", gold.price_changes_by_town_month, gold.PRICE_CHANGES_BY_TOWN_SQL),
    ("listing_relisted", gold.listing_relisted, gold.LISTING_RELISTED_SQL),
    ("listing_sale_match", gold.listing_sale_match, gold.LISTING_SALE_MATCH_SQL),
    ("listing_same_property", market.listing_same_property, market.LISTING_SAME_PROPERTY_SQL),
    ("listing_stock_weekly", market.listing_stock_weekly, market.LISTING_STOCK_WEEKLY_SQL),
    ("listing_survival_by_town", market.listing_survival_by_town, market.LISTING_SURVIVAL_SQL),
    ("listing_sale_address", addresses.listing_sale_address, addresses.LISTING_SALE_ADDRESS_SQL),
    ("sales_transactions", market.sales_transactions, market.SALES_TRANSACTIONS_SQL),
    ("provider_image_coverage_weekly", freshness.provider_image_coverage_weekly, freshness.IMAGE_COVERAGE_WEEKLY_SQL),
    ("sales_bronze_load", sales.sales_bronze_load, sales.SALES_BRONZE_SQL),
    ("sales_hash_collisions", sales.sales_hash_collisions, sales.SALES_HASH_COLLISIONS_SQL),
    ("sales_business_key", sales.sales_business_key, sales.SALES_BUSINESS_KEY_SQL),
    ("sales_price_per_m2_monthly", sales.sales_price_per_m2_monthly, sales.SALES_PRICE_PER_M2_MONTHLY_SQL),
]


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_dir, name, job, sql):
    for folder in folders(data_dir):
        assert_same(job(spark, folder), duck(folder), sql)
