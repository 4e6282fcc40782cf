"""Refresh over several runs: refreshed listings leave the queue and come back once stale again."""

import datetime as dt
import os

from pyspark.sql import functions as F

from immolake.operators.queue import load_providers
from immolake.plans.freshness import image_queue, refresh_times
from immolake.plans.listings import silver_listings
from immolake.sources.tables import read_input

UTC = dt.timezone.utc


def test_refreshed_listings_leave_the_queue_and_return(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    providers = load_providers(read_input(spark, folder, "providers"))
    listings = silver_listings(spark, read_input(spark, folder, "listing_rows")).cache()
    times = refresh_times(spark, folder).select("id", "update_date_image")
    as_of = dt.datetime(2024, 7, 3, 12, tzinfo=UTC)
    first = image_queue(listings, times, providers, as_of)
    queued = first.select("id").distinct()
    assert queued.count() > 0
    refreshed = times.join(queued.withColumn("now", F.lit(as_of)), "id", "full_outer").select(
        "id", F.coalesce("now", "update_date_image").alias("update_date_image")
    )
    again = image_queue(listings, refreshed, providers, as_of)
    assert again.join(queued, "id").where(F.col("provider") != "logic-immo").count() == 0
    later = image_queue(listings, refreshed, providers, as_of + dt.timedelta(days=8))
    assert queued.join(later.select("id"), "id", "left_anti").count() == 0


class OneImage:
    """Answers every request with the same file."""

    def __init__(self, path):
        self.path = path

    def get(self, url):
        with open(self.path, "rb") as f:
            return 200, f.read(), None
