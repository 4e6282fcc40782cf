"""Job steps: reruns, failures before writing, and empty batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from immolake.operators.dedupe import assert_unique_keys
from immolake.plans.sales import followed_sales, keyed_sales
from immolake.schemas import SALES_COLUMNS
from immolake.sources.store import Warehouse
from tests.helpers import rows_of


def test_distinct_sales_sharing_a_key_stop_the_merge(spark):
    # Made-up rows: two distinct sales whose NULL columns sit in different places hash alike.
    base = {c: None for c in SALES_COLUMNS}
    base.update(date_mutation="03/01/2022", nature_mutation="Vente", valeur_fonciere=185000, commune="ANGERS",
                type_local="Appartement", surface_reelle_bati=62, code_departement="49")
    a = dict(base, no_voie="7", type_voie=None)
    b = dict(base, no_voie=None, type_voie="7")
    schema = ", ".join(f"{c} {'int' if c in ('valeur_fonciere', 'surface_reelle_bati') else 'string'}" for c in SALES_COLUMNS)
    df = spark.createDataFrame([tuple(r[c] for c in SALES_COLUMNS) for r in (a, b)], schema)
    keyed = keyed_sales(followed_sales(df), dt.datetime(2024, 1, 1))
    assert keyed.select("dvf_id").distinct().count() == 1
    with pytest.raises(ValueError):
        assert_unique_keys(keyed, ["dvf_id"], "cleaned sales source")


def test_empty_current_run_writes_nothing(spark, data_dir, work_dir):
    from immolake.plans.listings import bronze_listings, listings_bronze_load
    from immolake.sources.tables import read_input

    source = os.path.join(data_dir, "sf0.001")
    folder = f"{work_dir}/input"
    rows = read_input(spark, source, "listing_rows")
    rows.write.parquet(f"{folder}/listing_rows.parquet")
    pages = read_input(spark, source, "page_captures")
    pages.limit(0).write.parquet(f"{folder}/page_captures.parquet")
    wh = Warehouse(spark, f"{work_dir}/tables")
    out = listings_bronze_load(spark, folder, warehouse=wh)
    assert not wh.exists("bronze", "listings")
    assert rows_of(out.collect()) == rows_of(bronze_listings(spark, rows, None).collect())


def test_raw_listings_of_an_earlier_run_stay(spark, data_dir, work_dir):
    from immolake.plans.listings import listings_bronze_load

    wh = Warehouse(spark, f"{work_dir}/tables")
    source = os.path.join(data_dir, "sf0.001")
    first = listings_bronze_load(spark, source, warehouse=wh)
    gone = first.limit(1).withColumn("id", F.lit("d000000000"))  # made up: a listing that only the stored table has
    wh.write_load("bronze", "listings", first.unionByName(gone), "merge")
    again = listings_bronze_load(spark, source, warehouse=wh)
    assert again.where("id = 'd000000000'").count() == 1
