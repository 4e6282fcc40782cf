"""The run over sales files: its tables equal those of the single jobs, a second run adds nothing, a stopped run is finished."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from immolake.plans import sales, sales_run
from immolake.schemas import SALES_COLUMNS
from immolake.sources.store import Warehouse
from immolake.sources.tables import read_input
from tests.helpers import rows_of


def same(found, wanted):
    assert rows_of(found.select(*wanted.columns).collect()) == rows_of(wanted.collect())


def check_tables(spark, wh, lines):
    bronze = sales.bronze_sales(lines)
    same(spark.table("bronze.dvf_file"), bronze)
    same(wh.read(*sales_run.QUARANTINE), sales.unreadable_lines(lines))
    same(spark.table("silver.dvf_table"), sales.followed_sales(bronze))
    same(spark.table("gold.price_per_m2_monthly"), sales.price_per_m2_monthly(bronze))


def test_run_stopped_and_repeated(spark, data_dir, work_dir, monkeypatch):
    lines = read_input(spark, os.path.join(data_dir, "sf0.001"), "sale_rows")
    write = Warehouse.write_load

    def stops(self, db, table, *args, **kwargs):
        if (db, table) == sales_run.CLEANED:
            raise OSError("stopped")
        return write(self, db, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write_load", stops)
    with pytest.raises(OSError):
        sales_run.load_sales_run(spark, lines, Warehouse(spark, work_dir), "first")
    monkeypatch.setattr(Warehouse, "write_load", write)
    report = sales_run.load_sales_run(spark, lines, Warehouse(spark, work_dir), "first").collect()
    wh = Warehouse(spark, work_dir)
    assert [wh.current_load(*t) for t in sales_run.TABLES] == [1] * 5
    check_tables(spark, wh, lines)

    # The report, recounted by going through the files in name order.
    typed = sales.typed_sales(lines, ("source_file",)).collect()
    seen, wanted = set(), {}
    for name, n_lines in sorted(Counter(r.source_file for r in typed).items()):
        rows = {tuple(r)[: len(SALES_COLUMNS)] for r in typed if r.source_file == name}
        wanted[name] = (n_lines, len(rows - seen), len(rows & seen))
        seen |= rows
    assert {r.source_file: (r.n_lines, r.n_new, r.n_known) for r in report} == wanted
    assert sum(r.n_cleaned for r in report) == wh.read(*sales_run.CLEANED).count()

    again = sales_run.load_sales_run(spark, lines, wh, "second").collect()
    assert all(r.n_new == 0 and r.n_cleaned == 0 for r in again)
    check_tables(spark, wh, lines)
    assert spark.table("bronze.sales_runs").select("run_id").distinct().count() == 2


def test_shared_key_stops_the_run(spark, data_dir, work_dir):
    """A made-up sale whose missing value lies in another column has the same key, since the key skips missing values."""
    row = dict.fromkeys(SALES_COLUMNS) | {"source_file": "a", "valeur_fonciere": "1000,00", "surface_reelle_bati": "10"}
    row |= {"date_mutation": "01/02/2023", "type_local": sales.SALES_PROPERTY_TYPE, "commune": sales.FOLLOWED_TOWNS[0], "type_voie": "RUE"}
    other = row | {"source_file": "b", "type_voie": None, "voie": "RUE"}
    lines = spark.createDataFrame([row, other], ", ".join(f"{c} string" for c in ["source_file", *SALES_COLUMNS]))
    wh = Warehouse(spark, work_dir)
    sales_run.load_sales_run(spark, lines.where(F.col("source_file") == "a"), wh, "a")
    with pytest.raises(ValueError):
        sales_run.load_sales_run(spark, lines, wh, "b")
    assert wh.read(*sales_run.RAW).count() == 1


def made_up_sales(spark, lines):
    """Made-up lines from (file, street, price); the other columns are missing."""
    names = {"source_file": 0, "voie": 1, "valeur_fonciere": 2}
    rows = [tuple(line[names[c]] if c in names else None for c in ["source_file", *SALES_COLUMNS]) for line in lines]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["source_file", *SALES_COLUMNS]))


def test_sales_are_placed_in_their_first_file(spark):
    """Repeated lines, missing values, lines that are equal once typed, and sales that the table has already."""
    lines = made_up_sales(spark, [("b", "x", "1,00"), ("a", "x", "1,40"), ("a", "x", "1,00"), ("b", None, None), ("b", None, None), ("a", "y", "2"), ("c", "y", "2")])
    known = sales.bronze_sales(made_up_sales(spark, [("z", "y", "2"), ("z", "unlisted", "3")]))
    placed = lambda known: {(r.voie, r.valeur_fonciere, tuple(sorted(r.files)), r.new_in) for r in sales_run.placed_sales(lines, known).collect()}
    assert placed(None) == {("x", 1, ("a", "b"), "a"), (None, None, ("b",), "b"), ("y", 2, ("a", "c"), "a")}
    assert placed(known) == {("x", 1, ("a", "b"), "a"), (None, None, ("b",), "b"), ("y", 2, ("a", "c"), None)}
    assert sales_run.placed_sales(lines, known).count() == 3


def test_lines_are_not_gathered_where_they_are_read(spark):
    """Below the shuffle to a sale's task there is no grouping or sort, which would hold and spill whole lines."""
    plan = sales_run.placed_sales(made_up_sales(spark, [("a", "x", "1")]), None)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning")
    assert above.count("Sort [") == 1
    assert "Aggregate" not in below and "Sort [" not in below and "WindowGroupLimit" not in below
