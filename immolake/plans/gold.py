"""Gold tables that combine listings and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.functions.columns import positive_number, town_key, trim_ws
from immolake.operators.dedupe import first_per_key
from immolake.plans.changes import CHANGE_PRICE_CUTS_SQL, latest_changes, price_changes
from immolake.operators.quantiles import exact_median
from immolake.operators.queue import first_matching_provider, load_providers
from immolake.plans.sales import SALES_BRONZE_SQL, SALES_PRICE_PER_M2_MONTHLY_SQL, bronze_sales, price_per_m2_monthly, sale_month
from immolake.schemas import NOT_FOUND
from immolake.session import utc_date, utc_month
from immolake.sources.tables import read_input


def asking_prices(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Per (id, month): the month's last row (then smallest page and row) with a price and area."""
    rows = listing_rows.withColumn("month", utc_month(spark, "update_date_main_table"))
    last = first_per_key(
        rows, ["id", "month"], [F.col("update_date_main_table").desc(), F.col("page_no"), F.col("row_no")]
    )
    area = positive_number("m2")
    return last.where((F.col("prix") > 0) & area.isNotNull()).select(
        town_key("ville").alias("town"), "month", (F.col("prix") / area).alias("ratio")
    )


def asking_vs_sold(spark: SparkSession, listing_rows: DataFrame, sales_monthly: DataFrame) -> DataFrame:
    """Median asking vs sold price per m² by town and month, with the gap between them."""
    prices = asking_prices(spark, listing_rows)
    known = prices.where(F.col("town").isNotNull() & F.col("month").isNotNull())
    asking = exact_median(known, ["town", "month"], "ratio", "asking_median_m2", count="n_listings")
    sold = sales_monthly.where(F.col("type_local") == "Appartement").select(
        "town", "month", F.col("n_sales"), F.col("median_price_m2").alias("sold_median_m2")
    )
    j = asking.join(sold, ["town", "month"], "left")
    return j.select(
        "town",
        "month",
        "n_listings",
        "asking_median_m2",
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
        "sold_median_m2",
        (F.try_divide(F.col("asking_median_m2"), F.col("sold_median_m2")) - F.lit(1.0)).alias("gap"),
    )


def comparable_sales(spark: SparkSession, lines: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Sales lines that asking prices are compared with: apartments sold in a month with listings.

    The months are few however many listings there are, so each task gets them all.
    """
    months = listing_rows.select(utc_month(spark, "update_date_main_table").alias("month")).distinct()
    apartments = lines.where(F.col("type_local") == "Appartement")
    return apartments.join(F.broadcast(months), sale_month() == F.col("month"), "left_semi")


def distinct_listings_approx(spark: SparkSession, listing_rows: DataFrame, providers, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listings per provider and month (HyperLogLog++, relative error ``rsd``)."""
    link = F.col("source_link")
    provider = F.when(link.isNull() | (link == NOT_FOUND), F.lit("unknown")).otherwise(
        first_matching_provider(link, providers, "other")
    )
    rows = listing_rows.select(provider.alias("provider"), utc_month(spark, "update_date_main_table").alias("month"), "id")
    return rows.groupBy("provider", "month").agg(F.approx_count_distinct("id", rsd).alias("approx_listings"))


# -- jobs over an input folder -------------------------------------------------------


def asking_vs_sold_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: median asking vs sold apartment price per m² by town and month."""
    listing_rows = read_input(spark, folder, "listing_rows")
    lines = comparable_sales(spark, read_input(spark, folder, "sale_rows"), listing_rows)
    return asking_vs_sold(spark, listing_rows, price_per_m2_monthly(bronze_sales(lines)))


def listing_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listings per provider and month."""
    providers = load_providers(read_input(spark, folder, "providers"))
    return distinct_listings_approx(spark, read_input(spark, folder, "listing_rows"), providers)


# -- the same results stated in DuckDB SQL over the input tables --------------------

ASKING_VS_SOLD_SQL = f"""
WITH r AS (SELECT *, strftime(timezone('UTC', update_date_main_table), '%Y-%m') AS month,
                  row_number() OVER (PARTITION BY id, strftime(timezone('UTC', update_date_main_table), '%Y-%m')
                                     ORDER BY update_date_main_table DESC, page_no, row_no) AS rn
           FROM listing_rows),
a AS (SELECT upper(regexp_replace(split_part(ville, '(', 1), '^\\s+|\\s+$', '', 'g')) AS town, month,
             prix / TRY_CAST(m2 AS DOUBLE) AS ratio
      FROM r WHERE rn = 1 AND prix > 0 AND TRY_CAST(m2 AS DOUBLE) > 0 AND NOT isnan(TRY_CAST(m2 AS DOUBLE))),
g AS (SELECT town, month, count(*) AS n_listings, median(ratio) AS asking_median_m2 FROM a GROUP BY town, month),
s AS (SELECT * FROM ({SALES_PRICE_PER_M2_MONTHLY_SQL}) x WHERE type_local = 'Appartement')
SELECT g.town, g.month, g.n_listings, g.asking_median_m2, coalesce(s.n_sales, 0) AS n_sales,
       s.median_price_m2 AS sold_median_m2, g.asking_median_m2 / s.median_price_m2 - 1 AS gap
FROM g LEFT JOIN s ON g.town = s.town AND g.month = s.month
"""


# -- further gold tables ------------------------------------------------------------------


def listing_towns(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Each listing's town: from its latest scraped row (then smallest page and row)."""
    last = first_per_key(
        listing_rows, ["id"], [F.col("update_date_main_table").desc(), F.col("page_no"), F.col("row_no")]
    )
    return last.select("id", town_key("ville").alias("town"))


def price_changes_by_town(spark: SparkSession, listing_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Per town and month of the change: price cuts, rises, and the mean and median cut in percent."""
    towns = listing_towns(spark, listing_rows)
    c = changes.where(F.col("change_date").isNotNull()).join(towns, "id").select(
        "town", F.date_format("change_date", "yyyy-MM").alias("month"), "direction", "pct_change"
    )
    counts = c.groupBy("town", "month").agg(
        F.count_if(F.col("direction") == "down").alias("n_cuts"),
        F.count_if(F.col("direction") == "up").alias("n_rises"),
        F.avg(F.when(F.col("direction") == "down", F.col("pct_change"))).alias("avg_cut_pct"),
    )
    cuts = c.where(F.col("direction") == "down")
    med = exact_median(cuts, ["town", "month"], "pct_change", "median_cut_pct")
    return counts.join(med, ["town", "month"], "left").select(
        "town", "month", "n_cuts", "n_rises", "avg_cut_pct", "median_cut_pct"
    )


def relistings(spark: SparkSession, listing_rows: DataFrame) -> DataFrame:
    """Listings that were missing from one or more scrape runs and then came back.

    Runs are numbered over the calendar of all scrape dates (a small table: one
    row per run). One row per return: the last date seen before the gap, the
    date seen again, the runs missed, and the asking price on both dates (each
    run's first row of the listing by page and row).
    """
    rows = listing_rows.select(
        "id", utc_date(spark, "update_date_main_table").alias("run"), "prix", "page_no", "row_no"
    )
    calendar = rows.select("run").distinct()
    numbered = calendar.select("run", F.row_number().over(Window.orderBy("run")).alias("run_no"))
    firsts = first_per_key(rows, ["id", "run"], ["page_no", "row_no"]).join(F.broadcast(numbered), "run")
    w = Window.partitionBy("id").orderBy("run_no")
    seq = firsts.select(
        "id", "run", "run_no", "prix",
        F.lead("run").over(w).alias("back_run"),
        F.lead("run_no").over(w).alias("back_no"),
        F.lead("prix").over(w).alias("back_prix"),
    )
    gaps = seq.where(F.col("back_no") - F.col("run_no") > 1)
    return gaps.select(
        "id",
        F.col("run").alias("left_on"),
        F.col("back_run").alias("back_on"),
        (F.col("back_no") - F.col("run_no") - 1).cast("int").alias("runs_missed"),
        F.col("prix").alias("prix_before"),
        F.col("back_prix").alias("prix_after"),
    )


def price_changes_by_town_month(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: price cuts and rises per town and month, with the typical size of a cut."""
    changes = price_changes(latest_changes(read_input(spark, folder, "change_rows")))
    return price_changes_by_town(spark, read_input(spark, folder, "listing_rows"), changes)


def listing_relisted(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: listings that disappeared for one or more scrape runs and came back."""
    return relistings(spark, read_input(spark, folder, "listing_rows"))


PRICE_CHANGES_BY_TOWN_SQL = f"""
WITH t AS (SELECT id, upper(regexp_replace(split_part(ville, '(', 1), '^\\s+|\\s+$', '', 'g')) AS town FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_date_main_table DESC, page_no, row_no) AS rn
             FROM listing_rows) WHERE rn = 1),
c AS (SELECT t.town, strftime(p.change_date, '%Y-%m') AS month, p.direction, p.pct_change
      FROM ({CHANGE_PRICE_CUTS_SQL}) p JOIN t ON p.id = t.id WHERE p.change_date IS NOT NULL)
SELECT town, month, count(*) FILTER (WHERE direction = 'down') AS n_cuts, count(*) FILTER (WHERE direction = 'up') AS n_rises,
       avg(pct_change) FILTER (WHERE direction = 'down') AS avg_cut_pct,
       median(pct_change) FILTER (WHERE direction = 'down') AS median_cut_pct
FROM c GROUP BY town, month
"""

LISTING_RELISTED_SQL = """
WITH r AS (SELECT id, CAST(timezone('UTC', update_date_main_table) AS DATE) AS run, prix, page_no, row_no FROM listing_rows),
cal AS (SELECT run, row_number() OVER (ORDER BY run) AS run_no FROM (SELECT DISTINCT run FROM r)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, run ORDER BY page_no, row_no) AS rn FROM r) WHERE rn = 1),
s AS (SELECT f.id, f.run, cal.run_no, f.prix,
             lead(f.run) OVER (PARTITION BY f.id ORDER BY cal.run_no) AS back_run,
             lead(cal.run_no) OVER (PARTITION BY f.id ORDER BY cal.run_no) AS back_no,
             lead(f.prix) OVER (PARTITION BY f.id ORDER BY cal.run_no) AS back_prix
      FROM f JOIN cal ON f.run = cal.run)
SELECT id, run AS left_on, back_run AS back_on, CAST(back_no - run_no - 1 AS INTEGER) AS runs_missed,
       prix AS prix_before, back_prix AS prix_after
FROM s WHERE back_no - run_no > 1
"""


# Width of an area band (m²) and how many months after a listing was last seen count as its market.
AREA_BAND_M2 = 10
MATCH_MONTHS = 3


def _month_index(month_text) -> F.Column:
    return F.substring(month_text, 1, 4).cast("int") * 12 + F.substring(month_text, 6, 2).cast("int") - 1


def listing_sale_matches(
    spark: SparkSession,
    listing_rows: DataFrame,
    bronze: DataFrame,
    band_m2: int = AREA_BAND_M2,
    months: int = MATCH_MONTHS,
) -> DataFrame:
    """Each listing's last asking price per m² against sales of the same town, type and area
    band in the months after it was last seen.

    Sales are first aggregated per (town, type, band, month), so a listing meets at
    most ``months`` aggregated rows and no listing-by-sale pairs are formed.
    """
    last = first_per_key(
        listing_rows, ["id"], [F.col("update_date_main_table").desc(), F.col("page_no"), F.col("row_no")]
    )
    area = positive_number("m2")
    kind = F.substring_index(F.col("titre"), " ", 1)
    ask = last.where((F.col("prix") > 0) & area.isNotNull() & kind.isin("Appartement", "Maison")).select(
        "id",
        town_key("ville").alias("town"),
        kind.alias("type_local"),
        F.floor(area / band_m2).cast("int").alias("area_band"),
        utc_month(spark, "update_date_main_table").alias("left_month"),
        (F.col("prix") / area).alias("asking_m2"),
    )
    month = F.date_format(F.try_to_date(F.col("date_mutation"), "dd/MM/yyyy"), "yyyy-MM")
    sold = bronze.where(
        (F.col("nature_mutation") == "Vente")
        & F.col("type_local").isin("Appartement", "Maison")
        & (F.col("valeur_fonciere") > 0)
        & (F.col("surface_reelle_bati") > 0)
    ).select(
        F.upper(trim_ws("commune")).alias("town"),
        "type_local",
        F.floor(F.col("surface_reelle_bati") / band_m2).cast("int").alias("area_band"),
        month.alias("month"),
        (F.col("valeur_fonciere") / F.col("surface_reelle_bati")).alias("ratio"),
    ).where(F.col("month").isNotNull())
    monthly = sold.groupBy("town", "type_local", "area_band", "month").agg(
        F.count("*").alias("n"), F.sum("ratio").alias("s")
    ).withColumn("m", _month_index(F.col("month")))
    a = ask.withColumn("lm", _month_index(F.col("left_month"))).alias("a")
    b = monthly.alias("b")
    cond = (
        (F.col("a.town") == F.col("b.town"))
        & (F.col("a.type_local") == F.col("b.type_local"))
        & (F.col("a.area_band") == F.col("b.area_band"))
        & (F.col("b.m") > F.col("a.lm"))
        & (F.col("b.m") <= F.col("a.lm") + months)
    )
    j = a.join(b, cond, "left").groupBy(
        "a.id", "a.town", "a.type_local", "a.area_band", "a.left_month", "a.asking_m2"
    ).agg(F.coalesce(F.sum("b.n"), F.lit(0)).alias("n_sales"), F.sum("b.s").alias("_s"))
    sold_m2 = F.try_divide(F.col("_s"), F.col("n_sales").cast("double"))
    return j.select(
        "id", "town", "type_local", "area_band", "left_month", "asking_m2",
        F.col("n_sales").cast("bigint").alias("n_sales"),
        sold_m2.alias("sold_avg_m2"),
        (F.try_divide(F.col("asking_m2"), sold_m2) - F.lit(1.0)).alias("discount"),
    )


def listing_sale_match(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: asking price per m² of each listing against later sales of similar homes."""
    bronze = bronze_sales(read_input(spark, folder, "sale_rows"))
    return listing_sale_matches(spark, read_input(spark, folder, "listing_rows"), bronze)


LISTING_SALE_MATCH_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY update_date_main_table DESC, page_no, row_no) AS rn
                          FROM listing_rows) WHERE rn = 1),
a AS (SELECT id, upper(regexp_replace(split_part(ville, '(', 1), '^\\s+|\\s+$', '', 'g')) AS town,
             split_part(titre, ' ', 1) AS type_local,
             CAST(floor(TRY_CAST(m2 AS DOUBLE) / 10) AS INTEGER) AS area_band,
             strftime(timezone('UTC', update_date_main_table), '%Y-%m') AS left_month,
             prix / TRY_CAST(m2 AS DOUBLE) AS asking_m2
      FROM l WHERE prix > 0 AND TRY_CAST(m2 AS DOUBLE) > 0 AND NOT isnan(TRY_CAST(m2 AS DOUBLE))
        AND split_part(titre, ' ', 1) IN ('Appartement', 'Maison')),
s AS (SELECT upper(regexp_replace(commune, '^\\s+|\\s+$', '', 'g')) AS town, type_local,
             CAST(floor(surface_reelle_bati / 10) AS INTEGER) AS area_band,
             strftime(try_strptime(date_mutation, '%d/%m/%Y'), '%Y-%m') AS month,
             valeur_fonciere / surface_reelle_bati AS ratio
      FROM ({SALES_BRONZE_SQL}) b
      WHERE nature_mutation = 'Vente' AND type_local IN ('Appartement', 'Maison') AND valeur_fonciere > 0 AND surface_reelle_bati > 0),
mo AS (SELECT town, type_local, area_band, month, count(*) AS n, sum(ratio) AS s,
              CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS m
       FROM s WHERE month IS NOT NULL GROUP BY ALL),
j AS (SELECT a.id, a.town, a.type_local, a.area_band, a.left_month, a.asking_m2, coalesce(sum(mo.n), 0) AS n_sales, sum(mo.s) AS s
      FROM a LEFT JOIN mo ON a.town = mo.town AND a.type_local = mo.type_local AND a.area_band = mo.area_band
        AND mo.m > CAST(substr(a.left_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.left_month, 6, 2) AS INTEGER) - 1
        AND mo.m <= CAST(substr(a.left_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.left_month, 6, 2) AS INTEGER) - 1 + 3
      GROUP BY ALL)
SELECT id, town, type_local, area_band, left_month, asking_m2, n_sales, s / n_sales AS sold_avg_m2,
       asking_m2 / (s / n_sales) - 1 AS discount
FROM j
"""
