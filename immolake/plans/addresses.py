"""Finds the recorded sale behind an ad by its address, though ads and sales files spell streets differently."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.plans.market import _LATEST_SQL, _SQL_TOWN, marked_listings
from immolake.plans.sales import SALES_BRONZE_SQL, bronze_sales, sold_ratios
from immolake.session import new_work_dir, utc_date
from immolake.sources.tables import read_input

#: Two spellings are one street if at most one character in this many of the longer one differs.
CHARACTERS_PER_EDIT = 5
#: How much the living area may differ, in m², and how long after the ad was last seen the sale may be dated.
AREA_TOLERANCE = 2
DAYS_TO_SALE = 180


@lru_cache
def accented_letters() -> tuple[str, str]:
    """Every letter that is a letter with accents, and the letters without them."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0x80, 0x10000)}
    plain = {c: p[0] for c, p in parts.items() if len(p) > 1 and all(unicodedata.combining(m) for m in p[1:])}
    return "".join(plain), "".join(plain.values())


def plain_name(name: Column) -> Column:
    """A name in upper case without accents, its letters and digits parted by single spaces; NULL if none are left."""
    letters = F.regexp_replace(F.translate(F.upper(name), *accented_letters()), r"\p{M}+", "")
    return F.nullif(F.trim(F.regexp_replace(letters, r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def rare_pieces(names: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per (town, name) those of its three-character pieces that a close spelling can't all lack: its rarest 60 %.

    A spelling with one edit per five characters keeps at least 2 + 0.4 times the length of the length + 2 pieces. If two names share
    that many, they share one among the rarest ``0.6 * length + 1`` of each.
    """
    order = Window.partitionBy("town", "name").orderBy("n", "piece", "k")
    ranked = names.join(pieces, ["town", "piece", "k"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.floor(F.length("name") * 3 / 5) + 1).select("town", "name", "piece", "k")


def numbered_pieces(names: DataFrame) -> DataFrame:
    """The three-character pieces of each distinct (town, name), its ends padded; ``k`` numbers a piece's repeats within the name."""
    padded = F.concat(F.lit("##"), F.col("name"), F.lit("##"))
    pieces = F.transform(F.sequence(F.lit(1), F.length("name") + 2), lambda i: F.substring(padded, i, F.lit(3)))
    rows = names.select("town", "name", F.explode(pieces).alias("piece")).groupBy("town", "name", "piece").agg(F.count(F.lit(1)).alias("times"))
    return rows.select("town", "name", "piece", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("k"))


def close_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of distinct (town, name) rows of one town with few enough edits: town, name, other, edits.

    Only names that share a rare piece are compared, which misses no pair (see ``rare_pieces``).
    """
    a, b = numbered_pieces(left), numbered_pieces(right)
    counts = a.unionByName(b).groupBy("town", "piece", "k").agg(F.count(F.lit(1)).alias("n"))
    others = rare_pieces(b, counts).withColumnRenamed("name", "other")
    pairs = rare_pieces(a, counts).join(others, ["town", "piece", "k"]).select("town", "name", "other").distinct()
    pairs = pairs.withColumn("edits", F.levenshtein("name", "other"))
    return pairs.where(F.col("edits") * CHARACTERS_PER_EDIT <= F.greatest(F.length("name"), F.length("other")))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once below the shared folder, for plans that read them several times."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sales_behind_ads(spark: SparkSession, listing_rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per ad that a sale fits: how many sales fit, the best one, and how far its price is from the asking price.

    Street names are matched once per town, not once per ad and sale. Ads that are alike in place, area and day share one search, and sales
    of one street, area and day are one row in it, so a hot street costs no more than its days.
    """
    kind = F.when(F.lower("titre").startswith("appartement"), "Appartement").when(F.lower("titre").startswith("maison"), "Maison")
    ads = marked_listings(listing_rows).where((F.col("prix") > 0) & (F.abs("area") < 1e9)).select(
        "id", "prix", plain_name(F.col("town")).alias("town"), plain_name(F.col("street")).alias("name"), kind.alias("type_local"), "area",
        utc_date(spark, "last_seen").alias("last_seen"),
    )
    marks = ["town", "name", "type_local", "area", "last_seen"]
    ads = stored(ads.dropna(subset=marks), "ads")

    sold = sold_ratios(bronze, keep=("date_mutation", "type_voie", "voie", "valeur_fonciere", "surface_reelle_bati")).where("month is not null")
    short = plain_name(F.col("voie"))
    street = ["town", "short", "long"]
    sales = sold.select(
        plain_name(F.col("town")).alias("town"), short.alias("short"), F.concat_ws(" ", plain_name(F.col("type_voie")), short).alias("long"),
        "type_local", F.col("surface_reelle_bati").alias("sale_area"), F.try_to_date("date_mutation", "dd/MM/yyyy").alias("sale_date"),
        F.col("valeur_fonciere").alias("price"),
    ).dropna(subset=["town", "short"])
    sales = sales.groupBy(*street, "type_local", "sale_area", "sale_date").agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("sale_price"))
    sales = stored(sales, "street-sales")

    streets = sales.join(ads.select("town").distinct(), "town", "left_semi").select(*street).distinct()
    streets = streets.select(*street, F.explode(F.array_distinct(F.array("short", "long"))).alias("other"))
    names = close_names(ads.select("town", "name").distinct(), streets.select("town", F.col("other").alias("name")).distinct())
    same = names.join(streets, ["town", "other"]).groupBy("name", *street).agg(F.min("edits").alias("edits"))

    half_year = lambda day: F.floor(F.unix_date(day) / (DAYS_TO_SALE + 1))
    areas = F.sequence(F.ceil(F.col("area") - AREA_TOLERANCE).cast("int"), F.floor(F.col("area") + AREA_TOLERANCE).cast("int"))
    searches = ads.select(*marks).distinct().join(same, ["town", "name"]).withColumn("sale_area", F.explode(areas))
    searches = searches.withColumn("period", F.explode(F.array(half_year("last_seen"), half_year("last_seen") + 1)))
    days = F.datediff("sale_date", "last_seen")
    fits = searches.join(sales.withColumn("period", half_year("sale_date")), [*street, "type_local", "sale_area", "period"]).where(days.between(0, DAYS_TO_SALE))
    best = F.struct("edits", F.abs(F.col("sale_area") - F.col("area")).alias("difference"), "sale_date", "sale_price", "sale_area")
    found = fits.groupBy(*marks).agg(F.sum("n").alias("n_sales"), F.min(best).alias("best"))
    return ads.join(found, marks).select(
        "id", "prix", "last_seen", "n_sales", "best.edits", "best.sale_date", "best.sale_price", "best.sale_area",
        (F.col("best.sale_price") / F.col("prix") - 1).alias("gap"),
    )


def listing_sale_address(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: the sale behind each ad, found by its address, with asking and sold price."""
    return sales_behind_ads(spark, read_input(spark, folder, "listing_rows"), bronze_sales(read_input(spark, folder, "sale_rows")))


# -- the same result stated in DuckDB SQL over the input tables, comparing every ad with every sale of its town ------------


def _sql_plain(name: str) -> str:
    return f"nullif(trim(regexp_replace(strip_accents(upper({name})), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')), '')"


LISTING_SALE_ADDRESS_SQL = f"""
WITH a AS (
  SELECT id, prix, titre, CAST(update_date_main_table AS DATE) AS last_seen, TRY_CAST(m2 AS DOUBLE) AS area, {_sql_plain(_SQL_TOWN)} AS town,
         {_sql_plain("CASE WHEN strpos(ville, '(') > 0 THEN substring(replace(ville, ')', ''), strpos(ville, '(') + 1) END")} AS street
  FROM ({_LATEST_SQL}) l WHERE prix > 0),
s AS (
  SELECT {_sql_plain("commune")} AS town, type_local, {_sql_plain("voie")} AS short, {_sql_plain("type_voie || ' ' || voie")} AS long,
         surface_reelle_bati AS sale_area, valeur_fonciere AS sale_price, CAST(try_strptime(date_mutation, '%d/%m/%Y') AS DATE) AS sale_date
  FROM ({SALES_BRONZE_SQL}) b
  WHERE nature_mutation = 'Vente' AND type_local IN ('Appartement', 'Maison') AND valeur_fonciere > 0 AND surface_reelle_bati > 0),
p AS (
  SELECT *, levenshtein(street, short) AS e1, levenshtein(street, long) AS e2
  FROM a JOIN s USING (town)
  WHERE NOT isnan(area) AND abs(area - sale_area) <= 2 AND sale_date - last_seen BETWEEN 0 AND 180 AND starts_with(lower(titre), lower(type_local))
    AND street IS NOT NULL AND short IS NOT NULL),
f AS (
  SELECT *, CASE WHEN e2 < e1 THEN e2 ELSE e1 END AS edits, CASE WHEN e2 < e1 THEN long ELSE short END AS other FROM p)
SELECT id, prix, last_seen, count(*) OVER (PARTITION BY id) AS n_sales, edits, sale_date, sale_price, sale_area, sale_price / prix - 1 AS gap
FROM f WHERE edits * 5 <= greatest(length(street), length(other))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY edits, abs(area - sale_area), sale_date, sale_price, sale_area) = 1
"""
