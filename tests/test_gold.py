"""Approximate monitoring figures against exact counts on the sf0.01 and odd tables; asking against sold prices."""

import datetime as dt
import os

from pyspark.sql import functions as F

from immolake.plans import gold
from immolake.plans.gold import listing_distinct_approx
from immolake.plans.sales import sales_price_quantiles_approx
from immolake.schemas import SALES_COLUMNS
from tests.helpers import duck

EXACT_DISTINCT_SQL = """
WITH p AS (SELECT provider, link_pattern FROM providers),
r AS (SELECT l.id, strftime(timezone('UTC', l.update_date_main_table), '%Y-%m') AS month,
        CASE WHEN l.source_link IS NULL OR l.source_link = 'Not Found' THEN 'unknown'
             ELSE coalesce((SELECT min(p.provider) FROM p WHERE l.source_link LIKE p.link_pattern), 'other') END AS provider
      FROM listing_rows l)
SELECT provider, month, count(DISTINCT id) AS n FROM r GROUP BY provider, month
"""

RATIOS_SQL = """
SELECT upper(regexp_replace(commune, '^\\s+|\\s+$', '', 'g')) AS town,
       TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(replace(valeur_fonciere, ',', '.'), '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+))\\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS v,
       TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract(surface_reelle_bati, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+))\\s*$', 1), '') AS DOUBLE)) AS INTEGER) AS s,
       nature_mutation, type_local, date_mutation, no_voie, type_voie, voie, code_postal, commune, code_departement,
       nombre_pieces_principales, surface_terrain, nombre_lots
FROM sale_rows
"""


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    return out + ([odd] if os.path.isdir(odd) else [])


def test_distinct_listings_within_tolerance(spark, data_dir):
    for folder in folders(data_dir):
        exact = {(p, m): n for p, m, n in duck(folder).sql(EXACT_DISTINCT_SQL).fetchall()}
        got = {(r["provider"], r["month"]): r["approx_listings"] for r in listing_distinct_approx(spark, folder).collect()}
        assert got.keys() == exact.keys()
        for k, n in exact.items():
            assert abs(got[k] - n) <= (2 if n < 100 else 0.05 * n), (k, got[k], n)


def test_quartiles_within_one_percent_of_rank(spark, data_dir):
    folder = folders(data_dir)[0]
    con = duck(folder)
    rows = con.sql(
        f"SELECT DISTINCT * FROM ({RATIOS_SQL}) x"
    ).fetchall()
    cols = [c for c in con.sql(f"SELECT * FROM ({RATIOS_SQL}) x LIMIT 0").columns]
    ratios = {}
    for r in rows:
        d = dict(zip(cols, r))
        if d["nature_mutation"] == "Vente" and d["type_local"] == "Appartement" and (d["v"] or 0) > 0 and (d["s"] or 0) > 0:
            ratios.setdefault(d["town"], []).append(d["v"] / d["s"])
    for r in sales_price_quantiles_approx(spark, folder).collect():
        values = sorted(ratios[r["town"]])
        n = len(values)
        assert r["n_sales"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert any(abs(v - x) < 1e-9 for x in values)
            below = sum(1 for x in values if x < v - 1e-9)
            at_or_below = sum(1 for x in values if x <= v + 1e-9)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_asking_prices_meet_only_sales_of_their_months(spark, work_dir, monkeypatch):
    """Made-up listings and sales, with missing towns, a repeated line, a house, an unreadable date and a month without listings."""
    march = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    listings = [("1", "Angers (Centre)", 2000, "10"), ("2", "ANGERS", 4000, "10"), ("3", "Paris", 9000, "10"), ("4", None, 5000, "10"), ("5", "Angers", None, "10")]
    spark.createDataFrame([(*x, march, 1, 1) for x in listings], "id string, ville string, prix long, m2 string, update_date_main_table timestamp, page_no int, row_no int").write.parquet(f"{work_dir}/listing_rows.parquet")
    names = ["date_mutation", "nature_mutation", "valeur_fonciere", "commune", "type_local", "surface_reelle_bati"]
    sold = [("01/03/2024", "1000", "Angers", "Appartement"), ("01/03/2024", "1000", "Angers", "Appartement"), ("02/03/2024", "3000", "ANGERS ", "Appartement")]
    other = [("02/03/2024", "7000", "Angers", "Maison"), ("02/04/2024", "8000", "Angers", "Appartement"), ("x", "1", "Angers", "Appartement"), ("02/03/2024", "6000", None, "Appartement")]
    lines = spark.createDataFrame([(d, "Vente", v, c, t, "10") for d, v, c, t in sold + other], ", ".join(f"{n} string" for n in names))
    missing = {c: F.lit(None).cast("string") for c in ["source_file", *SALES_COLUMNS] if c not in names}
    lines.withColumns(missing).write.parquet(f"{work_dir}/sale_rows.parquet")

    given, monthly = [], gold.price_per_m2_monthly
    monkeypatch.setattr(gold, "price_per_m2_monthly", lambda bronze: given.append(bronze) or monthly(bronze))
    found = {tuple(r) for r in gold.asking_vs_sold_by_town(spark, work_dir).collect()}
    assert found == {("ANGERS", "2024-03", 2, 300.0, 2, 200.0, 0.5), ("PARIS", "2024-03", 1, 900.0, 0, None, None)}
    assert sorted(r.valeur_fonciere for r in given[0].collect()) == [1000, 3000, 6000]
