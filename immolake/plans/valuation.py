"""What a property should sell for: a price model learnt from past sales, tested on newer ones and applied to the current listings.

The price per m² of a street is mostly that of its town, and little of it can be learnt from a street with few sales. So each place (town,
then street) has a level: the mean of its sales, drawn towards the level of the place around it as if that had some sales more. A linear
regression then corrects the level for size, rooms and date. All levels are aggregates that Spark joins to the rows, so the model's
size grows with the number of streets and never passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.columns import street, town_key, trim_ws
from immolake.plans.listings import silver_listings
from immolake.plans.sales import bronze_sales
from immolake.session import new_work_dir
from immolake.sources.store import Warehouse
from immolake.sources.tables import read_input

DEFAULT_SPLIT = dt.date(2024, 1, 1)
TYPES = ("Appartement", "Maison")
#: Places from the widest to the narrowest, and how many sales the place around counts for (0.5 and 1 predict late 2023 best).
PLACES = (("type_local",), ("type_local", "town"), ("type_local", "town", "street"))
PRIOR_SALES = 1
FEATURES = ["level", "size", "rooms", "years"]


def described(type_local: Column, town: Column, place: Column, area: Column, rooms: Column, day: Column, origin: dt.date) -> list[Column]:
    """What the model knows of a property: type, town, street, and its size, rooms and date as numbers (rooms 0 where unknown)."""
    count = rooms.try_cast("double")
    return [
        type_local.alias("type_local"), town.alias("town"), F.upper(trim_ws(place)).alias("street"), F.log(area.cast("double")).alias("size"),
        F.coalesce(F.when(~F.isnan(count), F.least(count, F.lit(20.0))), F.lit(0.0)).alias("rooms"), (F.datediff(day, F.lit(origin)) / 365.25).alias("years"),
    ]


def dated_sales(bronze: DataFrame, origin: dt.date) -> DataFrame:
    """Single sales with a positive price and area and a readable date, with the columns the model knows."""
    rows = bronze.withColumn("sale_date", F.try_to_date("date_mutation", "dd/MM/yyyy")).where(
        (F.col("nature_mutation") == "Vente") & F.col("type_local").isin(*TYPES) & (F.col("valeur_fonciere") > 0)
        & (F.col("surface_reelle_bati") > 0) & F.col("sale_date").isNotNull()
    )
    known = described(
        F.col("type_local"), F.upper(trim_ws("commune")), F.concat_ws(" ", "type_voie", "voie"), F.col("surface_reelle_bati"),
        F.col("nombre_pieces_principales"), F.col("sale_date"), origin,
    )
    return rows.select(*known, "sale_date", F.col("surface_reelle_bati").alias("area"), F.col("valeur_fonciere").alias("price"))


@dataclass
class PriceModel:
    """A table of levels per kind of place, and the regression on them."""

    levels: list[DataFrame]
    regression: PipelineModel
    path: str

    def with_level(self, rows: DataFrame) -> DataFrame:
        """Adds the level of the narrowest place with earlier sales."""
        for k, (keys, table) in enumerate(zip(PLACES, self.levels)):
            rows = rows.join(table.withColumnRenamed("level", f"level_{k}"), list(keys), "left")
        names = [f"level_{k}" for k in reversed(range(len(PLACES)))]
        return rows.withColumn("level", F.coalesce(*names, F.lit(0.0))).drop(*names)

    def estimate(self, rows: DataFrame) -> DataFrame:
        """Adds ``estimate``, the expected price of a property of ``area`` m²; above 0 wherever the size is known."""
        found = self.regression.transform(self.with_level(rows))
        return found.withColumn("estimate", F.exp("prediction") * F.col("area")).drop("features", "prediction")


def place_levels(sales: DataFrame, path: str) -> list[DataFrame]:
    """The mean log price per m² of each type, town and street, each drawn towards the level of the place around it.

    The sales are summed up once, by street, below ``path``; towns and types add up their streets.
    """
    ratio = F.log(F.col("price") / F.col("area"))
    sales.groupBy(*PLACES[-1]).agg(F.sum(ratio).alias("s"), F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/street-sums")
    streets = sales.sparkSession.read.parquet(f"{path}/street-sums")
    tables: list[DataFrame] = []
    for keys in PLACES:
        sums = streets if keys == PLACES[-1] else streets.groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        if tables:
            around = tables[-1].withColumnRenamed("level", "around")
            sums = sums.join(around, [c for c in keys if c in around.columns])
            tables.append(sums.select(*keys, ((F.col("s") + PRIOR_SALES * F.col("around")) / (F.col("n") + PRIOR_SALES)).alias("level")))
        else:
            tables.append(sums.select(*keys, (F.col("s") / F.col("n")).alias("level")))
    return tables


def fit(sales: DataFrame, path: str) -> PriceModel:
    """Learns a model from ``dated_sales`` and stores it below ``path`` for later runs (see ``load``)."""
    spark = sales.sparkSession
    for k, table in enumerate(place_levels(sales, path)):
        table.write.parquet(f"{path}/levels-{k}")
    levels = stored_levels(spark, path)
    rows = PriceModel(levels, None, path).with_level(sales).select(F.log(F.col("price") / F.col("area")).alias("y"), *FEATURES)
    # The regression passes over its rows more than once; kept, their levels are looked up once.
    rows = rows.persist(StorageLevel.DISK_ONLY)
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(labelCol="y", regParam=1e-4, loss="squaredError")]
    Pipeline(stages=stages).fit(rows).save(f"{path}/regression")
    rows.unpersist()
    return load(spark, path)


def stored_levels(spark: SparkSession, path: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{path}/levels-{k}") for k in range(len(PLACES))]


def load(spark: SparkSession, path: str) -> PriceModel:
    """A model that ``fit`` stored."""
    return PriceModel(stored_levels(spark, path), PipelineModel.load(f"{path}/regression"), path)


def listing_values(spark: SparkSession, listings: DataFrame, model: PriceModel, as_of: dt.date, origin: dt.date) -> DataFrame:
    """Each cleaned listing's asking price beside its estimated value; NULL where its type or area isn't known."""
    kind = F.coalesce(*[F.when(F.lower("description").startswith(t.lower()), F.lit(t)) for t in TYPES])
    area = F.col("m2").try_cast("double")
    area = F.when(~F.isnan(area) & (area > 0), area)
    known = described(kind, town_key("ville"), F.col("rue"), area, F.col("nb_piece"), F.lit(as_of), origin)
    rows = listings.select("id", "prix", area.alias("area"), *known)
    usable = F.col("type_local").isNotNull() & F.col("area").isNotNull()
    valued = model.estimate(rows.where(usable)).select("id", "prix", "estimate")
    return valued.unionByName(rows.where(~usable).select("id", "prix", F.lit(None).cast("double").alias("estimate")))


def sale_price_model(spark: SparkSession, folder: str, warehouse: Warehouse | None = None, split: dt.date = DEFAULT_SPLIT) -> DataFrame:
    """Learns prices from the sales before ``split``, values the current listings, and returns the later sales with their estimates."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "valuation"))
    # Every step reads the single sales; stored, the recorded lines are compared with each other once.
    stored = new_work_dir(spark, "single-sales")
    dated_sales(bronze_sales(read_input(spark, folder, "sale_rows")), split).write.parquet(stored)
    sales = spark.read.parquet(stored)
    model = fit(sales.where(F.col("sale_date") < F.lit(split)), new_work_dir(spark, "price-model"))
    later = sales.where(F.col("sale_date") >= F.lit(split))
    listings = silver_listings(spark, read_input(spark, folder, "listing_rows"))
    wh.write_load("gold", "listing_values", listing_values(spark, listings, model, split, split), "overwrite")
    return model.estimate(later).select("town", "type_local", "sale_date", "area", "price", "estimate")
