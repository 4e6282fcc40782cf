"""Properties: results do not depend on the number of shuffle partitions, and repeating
an upsert with unique non-NULL keys changes nothing."""

import os

import pytest

from immolake.operators.merge import upsert
from immolake.plans import gold, images, listings, sales
from immolake.sources.tables import read_input
from tests.helpers import rows_of

JOBS = [
    ("silver_listings", lambda s, f: listings.silver_listings(s, read_input(s, f, "listing_rows"))),
    ("bronze_listings", lambda s, f: listings.bronze_listings(s, read_input(s, f, "listing_rows"), listings.current_listings(s, read_input(s, f, "page_captures")))),
    ("silver_images", lambda s, f: images.silver_images(read_input(s, f, "image_rows"))),
    ("sales_monthly", lambda s, f: sales.price_per_m2_monthly(sales.bronze_sales(read_input(s, f, "sale_rows")))),
    ("relisted", lambda s, f: gold.relistings(s, read_input(s, f, "listing_rows"))),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir, name, job):
    folder = os.path.join(data_dir, "sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of(job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_repeating_an_upsert_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = images.silver_images(read_input(spark, folder, "image_rows")).where("id IS NOT NULL")
    once = upsert(table, table, ["id", "image_link", "image_path"])
    twice = upsert(once, table, ["id", "image_link", "image_path"], small_source=True)
    assert rows_of(once.collect()) == rows_of(table.collect()) == rows_of(twice.collect())
