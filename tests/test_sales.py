"""Sales files: reading, typing, filtering and keying, on a small made-up file."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from immolake.plans.sales import bronze_sales, followed_sales, keyed_sales, price_per_m2_monthly, publication_lag, unreadable_lines
from immolake.schemas import SALES_COLUMNS

# Made-up sales lines: two differ only in cents, one blank price, one missing area,
# one house, one title-case town.
LINES = [
    ("03/01/2022", "185000,00", "ANGERS", "Appartement", "62"),
    ("03/01/2022", "185000,40", "ANGERS", "Appartement", "62"),
    ("04/01/2022", "999999,99", "LEVALLOIS-PERRET", "Appartement", "90"),
    ("05/01/2022", "1000000,00", "LEVALLOIS-PERRET", "Appartement", "95"),
    ("06/01/2022", "", "ANGERS", "Appartement", "40"),
    ("07/01/2022", "120000,00", "ANGERS", "Appartement", ""),
    ("08/01/2022", "300000,00", "ANGERS", "Maison", "110"),
    ("09/01/2022", "150000,00", "Angers", "Appartement", "45"),
]
USED = {"date_mutation": 0, "valeur_fonciere": 1, "commune": 2, "type_local": 3, "surface_reelle_bati": 4}


def write_file(folder, name, header, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("|".join(header) + "\n")
        for line in lines:
            f.write("|".join(line) + "\n")


def full_lines():
    out = []
    for line in LINES:
        row = ["Vente" if c == "nature_mutation" else "" for c in SALES_COLUMNS]
        for c, i in USED.items():
            row[SALES_COLUMNS.index(c)] = line[i]
        out.append(row)
    return out


def local(path):
    return path[5:] if path.startswith("file:") else path


def test_second_merge_keeps_rows_and_renews_created_date(spark, data_dir):
    from immolake.plans.sales import sales_silver_merge
    from immolake.session import new_work_dir
    from immolake.sources.store import Warehouse

    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, new_work_dir(spark, "sales-twice"))
    first = {r["dvf_id"]: r for r in sales_silver_merge(spark, folder, wh).collect()}
    second = {r["dvf_id"]: r for r in sales_silver_merge(spark, folder, wh).collect()}
    assert first.keys() == second.keys()
    some = next(iter(first))
    assert second[some]["created_date"] >= first[some]["created_date"]
    assert [c for c in first[some].asDict() if c != "created_date" and first[some][c] != second[some][c]] == []


def made_up_lines(spark, lines):
    """Raw lines from (file, date, price, area); the other columns are missing."""
    names = ["source_file", "date_mutation", "valeur_fonciere", "surface_reelle_bati"]
    rows = spark.createDataFrame(lines, ", ".join(f"{n} string" for n in names))
    return rows.select("source_file", *[F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in SALES_COLUMNS])


def test_unreadable_lines_are_named_and_counted(spark):
    good = ("f", "01/02/2022", "185000,00", " ")
    bad = [("f", "31/02/2022", "1 200,00", "62,5"), ("f", None, None, "40"), ("f", "1/02/2022", "", "40"), ("f", "01/02/2022", "3000000000,00", None)]
    found = unreadable_lines(made_up_lines(spark, [good, *bad, bad[0]]))
    got = {(r["date_mutation"], r["problems"], r["n_lines"]) for r in found.collect()}
    every = "date_mutation,valeur_fonciere,surface_reelle_bati"
    assert got == {("31/02/2022", every, 2), (None, "date_mutation", 1), ("1/02/2022", "date_mutation", 1), ("01/02/2022", "valeur_fonciere", 1)}


def test_a_sale_counts_in_the_first_file_that_lists_it(spark):
    a, b = ("01/02/2020", "1,00", "10"), ("02/02/2020", "2,00", "20")
    lines = [("sales-2021.txt", *a), ("sales-2022.txt", *a), ("sales-2022.txt", *b), ("sales.txt", *b), ("sales-2021.txt", "x", "1", "1")]
    got = sorted(map(tuple, publication_lag(made_up_lines(spark, lines)).collect()))
    assert got == [(2020, 1, 1, 0.5), (2020, 2, 1, 1.0)]


def test_null_safe_keys_tell_shifted_values_apart(spark):
    rows = made_up_lines(spark, [("f", "x", None, None), ("f", None, None, None)]).drop("source_file")
    rows = rows.withColumn("voie", F.when(F.col("date_mutation").isNull(), "x"))
    created = dt.datetime(2024, 1, 1)
    assert keyed_sales(rows, created).select("dvf_id").distinct().count() == 1
    assert keyed_sales(rows, created, null_safe=True).select("dvf_id").distinct().count() == 2


def test_monthly_prices_read_the_sales_once(spark):
    """Count, mean and median come from one pass; a missing town has a count and a mean, but no median."""
    lines = made_up_lines(spark, [("f", f"0{d}/03/2022", str(1000 * d), "10") for d in (1, 2, 6)] + [("f", "x", "1", "1")])
    sold = lines.withColumns({"nature_mutation": F.lit("Vente"), "type_local": F.lit("Maison")})
    towns = [sold.withColumn("commune", F.lit(t).cast("string")) for t in (" Angers", None)]
    found = price_per_m2_monthly(bronze_sales(towns[0].unionByName(towns[1]).unionByName(towns[0])))
    assert set(map(tuple, found.collect())) == {("ANGERS", "Maison", "2022-03", 3, 300.0, 200.0), (None, "Maison", "2022-03", 3, 300.0, None)}
    assert "nature_mutation" not in found._jdf.queryExecution().executedPlan().toString()
