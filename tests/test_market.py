"""Market tables on small made-up ads and sales."""

import datetime as dt
import os

from pyspark.sql import functions as F
from immolake.plans import market, valuation
from immolake.session import new_work_dir
from immolake.sources.tables import read_input

AD = "id string, vue string, ville string, titre string, prix long, piec string, m2 string, depuis string, update_date_main_table timestamp, page_no int, row_no int"


def ads(spark, rows):
    day = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    full = [(i, "01/03/2024", town, "Appartement", price, rooms, area, "1", day, 1, k) for k, (i, town, price, rooms, area) in enumerate(rows)]
    return spark.createDataFrame(full, AD)


def test_prices_link_in_steps(spark):
    place = "Angers (rue Haute)"
    rows = [("c", place, 100_000, "3", "60"), ("a", " ANGERS (Rue haute )", 102_000, "3.0", "60.0"), ("b", place, 104_040, "3", "60"), ("d", place, 106_121, "3", "60")]
    rows += [("e", place, 100_000, "4", "60"), ("f", "Angers", 100_000, "3", "60"), ("g", place, None, "3", "60"), ("h", place, 100_000, "nan", "60")]
    found = market.same_properties(ads(spark, rows)).collect()
    assert sorted((r.property_id, r.id, r.n_ids) for r in found) == [("a", "a", 3), ("a", "b", 3), ("a", "c", 3)]  # 104,040 to 106,121 is over 2 %


def test_sale_of_several_premises(spark):
    columns = ["date_mutation", "nature_mutation", "valeur_fonciere", "no_voie", "type_voie", "voie", "code_postal", "commune", "code_departement", "type_local"]
    columns += ["surface_reelle_bati", "nombre_pieces_principales", "surface_terrain", "nombre_lots"]
    schema = ", ".join(f"{c} {'int' if c in ('valeur_fonciere', 'surface_reelle_bati') else 'string'}" for c in columns)
    row = lambda price, town, kind, area, no="1": ("02/01/2024", "Vente", price, no, "RUE", "HAUTE", "49000", town, "49", kind, area, "2", None, "1")
    rows = [row(300, "ANGERS", "Appartement", 40), row(300, "Angers ", "Appartement", 40), row(300, "ANGERS", "Maison", 60), row(300, "ANGERS", "Dépendance", 9), row(300, "ANGERS", None, None)]
    rows += [row(500, "ANGERS", "Maison", 50), row(500, "ANGERS", "Local industriel", 50), row(700, "ANGERS", "Maison", None), row(700, "ANGERS", "Maison", 70), row(None, "ANGERS", "Maison", 70)]
    found = market.whole_sales(spark.createDataFrame(rows, schema))
    found = found.select("valeur_fonciere", "n_dwellings", "n_outbuildings", "n_premises", "n_land", "living_area", "price_m2").collect()
    assert sorted(map(tuple, found)) == [(300, 2, 1, 0, 1, 100, 3.0), (500, 1, 0, 1, 0, 50, None), (700, 2, 0, 0, 0, 70, None)]


def test_price_model_learns_streets_and_is_stored(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.range(4000).select(
        F.lit("Maison").alias("type_local"), F.concat(F.lit("T"), F.col("id") % 4).alias("town"), F.concat(F.lit("S"), F.col("id") % 40).alias("street"),
        F.log(20.0 + F.col("id") % 90).alias("size"), F.lit(3.0).alias("rooms"), (-(F.col("id") % 1000) / 365.25).alias("years"),
        (20 + F.col("id") % 90).alias("area"), F.lit(day).alias("sale_date"),
    )
    rows = rows.withColumn("price", F.col("area") * 1000 * (1 + F.substring("street", 2, 2).cast("int") / 20) * F.exp(F.col("years") / 10))
    path = new_work_dir(spark, "test-model")
    valuation.fit(rows, path)
    found = valuation.load(spark, path).estimate(rows)
    assert found.agg(F.max(F.abs(F.col("estimate") / F.col("price") - 1))).first()[0] < 0.05
    unseen = rows.limit(1).withColumn("town", F.lit("new")).withColumn("type_local", F.lit("other"))
    assert valuation.load(spark, path).estimate(unseen).first().estimate > 0


def test_price_model_reads_recorded_lines_once(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    read = spark.sparkContext.accumulator(0)

    def noted(day):
        read.add(1)
        return day

    def counted(session, where, table):
        rows = read_input(session, where, table)
        return rows.withColumn("date_mutation", F.udf(noted).asNondeterministic()("date_mutation")) if table == "sale_rows" else rows

    monkeypatch.setattr(valuation, "read_input", counted)
    assert valuation.sale_price_model(spark, folder).count() > 0
    assert read.value == read_input(spark, folder, "sale_rows").count()
