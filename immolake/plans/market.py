"""Gold tables about the market itself: properties behind the ads, stock per week, time on the market, whole sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.functions.columns import created_date, street, town_key, trim_ws
from immolake.plans.listings import _SQL_DAYS, _SQL_RUN
from immolake.plans.sales import SALES_BRONZE_SQL, bronze_sales
from immolake.schemas import SALES_COLUMNS
from immolake.session import utc_date
from immolake.sources.tables import read_input

#: Two ads may be one property if their prices differ by at most one part in this many of the lower price.
PRICE_PARTS = 50
#: Days without a sighting after which an ad has gone.
GONE_AFTER_DAYS = 7


def latest_rows(listing_rows: DataFrame, *columns: str) -> DataFrame:
    """Per id its latest row's columns (then smallest page and row), first_seen and last_seen, in one partly combined aggregation."""
    own = F.struct("update_date_main_table", (-F.col("page_no")).alias("p"), (-F.col("row_no")).alias("r"), *columns)
    rows = listing_rows.groupBy("id").agg(
        F.max(own).alias("last"), F.min("update_date_main_table").alias("first_seen"), F.max("update_date_main_table").alias("last_seen")
    )
    return rows.select("id", *[f"last.{c}" for c in columns], "first_seen", "last_seen")


def number(text: str) -> Column:
    """Text read as a number; 'nan' and anything else that isn't a number are NULL."""
    value = F.col(text).try_cast("double")
    return F.when(~F.isnan(value), value)


def marked_listings(listing_rows: DataFrame) -> DataFrame:
    """Per id: town, street, rooms and area of its latest row (NULL where missing), prix, titre, first_seen and last_seen."""
    place = F.nullif(F.upper(trim_ws(street("ville"))), F.lit(""))
    return latest_rows(listing_rows, "ville", "piec", "m2", "prix", "titre").select(
        "id", F.nullif(town_key("ville"), F.lit("")).alias("town"), place.alias("street"), number("piec").alias("rooms"), number("m2").alias("area"),
        "prix", "titre", "first_seen", "last_seen",
    )


def same_properties(listing_rows: DataFrame) -> DataFrame:
    """Ads of one property: same town, street, rooms and area, and prices that lead from one to the other in steps of at most 2 %.

    Only neighbours in price order need comparing: if two ads are close enough, so is every pair of neighbours between them. Equal prices
    are counted first, so a widely repeated ad is one row in that order.
    """
    marks = ["town", "street", "rooms", "area"]
    ads = marked_listings(listing_rows).where(F.col("prix") > 0).dropna(subset=marks)
    prices = ads.groupBy(*marks, "prix").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*marks)
    before = F.lag("prix").over(group.orderBy("prix"))
    starts = F.when((F.col("prix") - before) * PRICE_PARTS <= before, 0).otherwise(1)
    chains = prices.withColumn("starts", starts).withColumn("chain", F.sum("starts").over(group.orderBy("prix")))
    chain = Window.partitionBy(*marks, "chain")
    found = chains.select(*marks, "prix", F.min("first_id").over(chain).alias("property_id"), F.sum("n").over(chain).alias("n_ids")).where("n_ids > 1")
    return ads.join(found, [*marks, "prix"]).select("property_id", "id", "n_ids", "prix", "first_seen", "last_seen")


def market_days(spark: SparkSession, listing_rows: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Per id its town, first_day and last_day on the market; then the dates of the table's first and last scrape.

    The first day is the creation date or the first sighting, whichever is earlier; the last day is the latest readable last-seen date that
    isn't after its own scrape, and never before the first day.
    """
    scraped = utc_date(spark, "update_date_main_table")
    seen = F.try_to_date("vue", "dd/MM/yyyy")
    days = listing_rows.groupBy("id").agg(
        F.max(F.struct("update_date_main_table", (-F.col("page_no")).alias("p"), (-F.col("row_no")).alias("r"), "ville")).alias("last"),
        F.least(F.min(created_date(scraped, "depuis")), F.min(scraped)).alias("first_day"),
        F.max(F.when(seen <= scraped, seen)).alias("seen"),
    )
    start, end = listing_rows.agg(F.min(scraped), F.max(scraped)).first()
    last_day = F.greatest("first_day", "seen").alias("last_day")
    return days.select("id", town_key("last.ville").alias("town"), "first_day", last_day), F.lit(start).cast("date"), F.lit(end).cast("date")


def weekly_stock(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Per town and week (its Monday): ads on the market, new ads and ads gone, from the table's first scrape on.

    Arrivals and departures are summed per town and week, and the stock is their running total, so no ad is repeated for each of its weeks.
    """
    days, start, end = market_days(spark, listing_rows)
    monday = lambda day: F.trunc(day, "week")
    days = days.select("town", monday("first_day").alias("a"), monday("last_day").alias("b"), (F.datediff(end, "last_day") > GONE_AFTER_DAYS).alias("gone"))
    days = days.where(F.col("b") >= monday(start))
    event = lambda week, n, new, gone: F.struct(week.alias("week"), n.alias("n"), new.alias("new"), gone.alias("gone"))
    zero, arrival, new = F.lit(0), F.greatest("a", monday(start)), (F.col("a") >= monday(start)).cast("int")
    events = F.array(
        event(arrival, F.lit(1), new, zero), event(F.col("b"), zero, zero, F.col("gone").cast("int")), event(F.date_add("b", 7), F.lit(-1), zero, zero)
    )
    weeks = days.select("town", F.explode(events).alias("e")).groupBy("town", "e.week")
    weeks = weeks.agg(F.sum("e.n").alias("n"), F.sum("e.new").alias("n_new"), F.sum("e.gone").alias("n_gone"))
    order = Window.partitionBy("town").orderBy("week")
    weeks = weeks.withColumn("n_listings", F.sum("n").over(order)).withColumn("next", F.lead("week").over(order)).where("n_listings > 0")
    weeks = weeks.withColumn("each", F.explode(F.sequence("week", F.date_sub("next", 7), F.expr("interval 7 days"))))
    once = lambda c: F.when(F.col("each") == F.col("week"), F.col(c)).otherwise(0).cast("long").alias(c)
    return weeks.select("town", F.col("each").alias("week"), F.col("n_listings").cast("long"), once("n_new"), once("n_gone"))


def survival(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Per town and duration after which ads have gone: ads that lasted at least as long, ads gone then, and the share still online after it.

    Ads that are still online count as long as they have lasted (the Kaplan-Meier estimate).
    """
    days, _, end = market_days(spark, listing_rows)
    lasted = F.datediff("last_day", "first_day").alias("days")
    counts = days.groupBy("town", lasted).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.datediff(end, "last_day") > GONE_AFTER_DAYS).alias("n_gone"))
    longer = Window.partitionBy("town").orderBy(F.desc("days"))
    counts = counts.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_gone > 0")
    left = F.product(1 - F.col("n_gone") / F.col("n_at_risk")).over(Window.partitionBy("town").orderBy("days"))
    return counts.select("town", "days", "n_at_risk", "n_gone", left.alias("share_left"))


def whole_sales(bronze: DataFrame) -> DataFrame:
    """One row per sale: its published rows all repeat the full price, so premises are counted and living areas added up.

    ``price_m2`` is NULL where it can't be known: without a living area, with a dwelling of unknown area, or with business premises.
    """
    others = [c for c in SALES_COLUMNS if c != "commune"]
    rows = bronze.where("valeur_fonciere is not null").select(*others, F.upper(trim_ws("commune")).alias("town")).distinct()
    kind, area = F.col("type_local"), F.col("surface_reelle_bati")
    dwelling = kind.isin("Appartement", "Maison")
    sales = rows.groupBy("date_mutation", "nature_mutation", "valeur_fonciere", "code_departement", "town").agg(
        F.count_if(dwelling).alias("n_dwellings"),
        F.count_if(kind == "Dépendance").alias("n_outbuildings"),
        F.count_if(~dwelling & (kind != "Dépendance")).alias("n_premises"),
        F.count_if(kind.isNull()).alias("n_land"),
        F.sum(F.when(dwelling, area)).alias("living_area"),
        F.count_if(dwelling & area.isNull()).alias("unknown"),
    )
    known = (F.col("living_area") > 0) & (F.col("unknown") == 0) & (F.col("n_premises") == 0)
    return sales.withColumn("price_m2", F.when(known, F.col("valeur_fonciere") / F.col("living_area"))).drop("unknown")


# -- jobs over an input folder -------------------------------------------------------


def listing_same_property(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: ads that show the same property."""
    return same_properties(read_input(spark, folder, "listing_rows"))


def listing_stock_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: ads on the market, new and gone, per town and week."""
    return weekly_stock(spark, read_input(spark, folder, "listing_rows"))


def listing_survival_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: how long ads stay online in each town."""
    return survival(spark, read_input(spark, folder, "listing_rows"))


def sales_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: whole sales with their true price per m²."""
    return whole_sales(bronze_sales(read_input(spark, folder, "sale_rows")))


# -- the same results stated in DuckDB SQL over the input tables, by comparing every pair or counting every week -----

_LATEST_SQL = "SELECT * FROM listing_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_date_main_table DESC, page_no, row_no) = 1"

_SQL_TOWN = "upper(regexp_replace(split_part(ville, '(', 1), '^\\s+|\\s+$', '', 'g'))"

LISTING_SAME_PROPERTY_SQL = f"""
WITH RECURSIVE a AS (
  SELECT id, prix, {_SQL_TOWN} AS town,
         upper(trim(CASE WHEN strpos(ville, '(') > 0 THEN substring(replace(ville, ')', ''), strpos(ville, '(') + 1) END)) AS street,
         TRY_CAST(piec AS DOUBLE) AS rooms, TRY_CAST(m2 AS DOUBLE) AS area
  FROM ({_LATEST_SQL}) l WHERE prix > 0),
m AS (SELECT * FROM a WHERE town <> '' AND street <> '' AND NOT isnan(rooms) AND NOT isnan(area)),
links AS (SELECT x.id, y.id AS other FROM m x JOIN m y USING (town, street, rooms, area)
          WHERE abs(x.prix - y.prix) * 50 <= least(x.prix, y.prix)),
reach AS (SELECT id, other FROM links UNION SELECT r.id, l.other FROM reach r JOIN links l ON r.other = l.id),
p AS (SELECT id, min(other) AS property_id, count(*) AS n_ids FROM reach GROUP BY id HAVING count(*) > 1)
SELECT property_id, id, n_ids, m.prix, min(update_date_main_table) AS first_seen, max(update_date_main_table) AS last_seen
FROM p JOIN m USING (id) JOIN listing_rows USING (id) GROUP BY ALL
"""

MARKET_DAYS_SQL = f"""
WITH r AS (SELECT id, {_SQL_RUN} AS run, {_SQL_RUN} - {_SQL_DAYS} AS created, CAST(try_strptime(vue, '%d/%m/%Y') AS DATE) AS seen FROM listing_rows),
d AS (SELECT id, least(min(created), min(run)) AS first_day, max(seen) FILTER (WHERE seen <= run) AS seen FROM r GROUP BY id)
SELECT id, {_SQL_TOWN} AS town, first_day, greatest(first_day, coalesce(seen, first_day)) AS last_day,
       (SELECT max(run) FROM r) AS end_day, (SELECT min(run) FROM r) AS start_day
FROM d JOIN ({_LATEST_SQL}) l USING (id)
"""

LISTING_STOCK_WEEKLY_SQL = f"""
WITH m AS ({MARKET_DAYS_SQL}),
w AS (SELECT unnest(generate_series(date_trunc('week', min(start_day)), max(end_day), INTERVAL 7 DAY))::DATE AS week FROM m)
SELECT town, week, count(*) AS n_listings, count(*) FILTER (WHERE first_day >= week) AS n_new,
       count(*) FILTER (WHERE last_day < week + 7 AND end_day - last_day > 7) AS n_gone
FROM m JOIN w ON first_day < week + 7 AND last_day >= week GROUP BY town, week
"""

LISTING_SURVIVAL_SQL = f"""
WITH m AS (SELECT town, last_day - first_day AS days, end_day - last_day > 7 AS gone FROM ({MARKET_DAYS_SQL}) x),
g AS (SELECT town, days, count(*) AS n_gone FROM m WHERE gone GROUP BY town, days),
k AS (SELECT g.town, g.days, count(*) AS n_at_risk, any_value(n_gone) AS n_gone FROM g JOIN m ON g.town = m.town AND m.days >= g.days GROUP BY g.town, g.days)
SELECT a.town, CAST(a.days AS INTEGER) AS days, a.n_at_risk, a.n_gone, product(1 - b.n_gone / b.n_at_risk) AS share_left
FROM k a JOIN k b ON a.town = b.town AND b.days <= a.days GROUP BY a.town, a.days, a.n_at_risk, a.n_gone
"""

SALES_TRANSACTIONS_SQL = f"""
WITH b AS (SELECT DISTINCT * EXCLUDE (commune), upper(regexp_replace(commune, '^\\s+|\\s+$', '', 'g')) AS town
           FROM ({SALES_BRONZE_SQL}) s WHERE valeur_fonciere IS NOT NULL),
g AS (SELECT date_mutation, nature_mutation, valeur_fonciere, code_departement, town,
             count(*) FILTER (WHERE type_local IN ('Appartement', 'Maison')) AS n_dwellings,
             count(*) FILTER (WHERE type_local = 'Dépendance') AS n_outbuildings,
             count(*) FILTER (WHERE type_local NOT IN ('Appartement', 'Maison', 'Dépendance')) AS n_premises,
             count(*) FILTER (WHERE type_local IS NULL) AS n_land,
             CAST(sum(surface_reelle_bati) FILTER (WHERE type_local IN ('Appartement', 'Maison')) AS BIGINT) AS living_area,
             count(surface_reelle_bati) FILTER (WHERE type_local IN ('Appartement', 'Maison')) AS n_areas
      FROM b GROUP BY ALL)
SELECT * EXCLUDE (n_areas), CASE WHEN living_area > 0 AND n_areas = n_dwellings AND n_premises = 0 THEN valeur_fonciere / living_area END AS price_m2 FROM g
"""
