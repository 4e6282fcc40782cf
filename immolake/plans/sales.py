"""Sales jobs: published sales lines to the raw and cleaned sales tables, audits and gold summaries.

Typing follows one rule for every number: white space, an optional sign,
digits with at most one dot, white space; the value is truncated toward zero and
anything else (blank, thousands separators, out of 32-bit range) is NULL. The
price uses a decimal comma, which becomes a dot first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.functions.columns import (
    business_key,
    decimal_comma_int,
    first_url,
    lenient_int,
    null_safe_row_hash,
    row_hash,
    trim_ws,
    url_file_name,
)
from immolake.operators.dedupe import assert_unique_keys, first_per_key
from immolake.operators.extract import class_elements
from immolake.operators.merge import upsert
from immolake.operators.quantiles import exact_median
from immolake.schemas import FOLLOWED_TOWNS, SALES_COLUMNS, SALES_PRICE_CAP, SALES_PROPERTY_TYPE
from immolake.session import UTC, new_work_dir
from immolake.sources.delimited import read_delimited
from immolake.sources.fetch import download_files
from immolake.sources.store import Warehouse
from immolake.sources.tables import read_input

# Download buttons of the open-data index page, and how many files one run takes.
DOWNLOAD_TAG = "a"
DOWNLOAD_CLASS = "btn btn-sm icon-download track-dl"
DOWNLOAD_COUNT = 6


def typed_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales columns: integer price and built area, every other column as text; then the ``keep`` columns."""
    out = []
    for c in SALES_COLUMNS:
        if c == "valeur_fonciere":
            out.append(decimal_comma_int(c).alias(c))
        elif c == "surface_reelle_bati":
            out.append(lenient_int(c).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out, *keep)


def bronze_sales(raw: DataFrame) -> DataFrame:
    """The raw sales table: typed lines, identical rows once (NULL equals NULL)."""
    return typed_sales(raw).distinct()


def followed_sales(
    bronze: DataFrame,
    towns: tuple[str, ...] = FOLLOWED_TOWNS,
    property_type: str = SALES_PROPERTY_TYPE,
    price_cap: int = SALES_PRICE_CAP,
) -> DataFrame:
    """Sales kept in the cleaned table: priced, with an area, of the type, under the cap, in the towns."""
    return bronze.where(
        F.col("valeur_fonciere").isNotNull()
        & F.col("surface_reelle_bati").isNotNull()
        & (F.col("type_local") == property_type)
        & (F.col("valeur_fonciere") < price_cap)
        & F.col("commune").isin(*towns)
    )


def keyed_sales(rows: DataFrame, created: dt.datetime, null_safe: bool = False) -> DataFrame:
    """Rows keyed by ``dvf_id``, the MD5 of the 14 columns joined by '|' with NULLs skipped.

    Rows whose values only differ in which column is NULL share that key; with
    ``null_safe`` the key tells them apart.
    """
    key = null_safe_row_hash(SALES_COLUMNS) if null_safe else row_hash(SALES_COLUMNS)
    return rows.select(key.alias("dvf_id"), F.lit(created).alias("created_date"), *SALES_COLUMNS)


def hash_collisions(bronze: DataFrame) -> DataFrame:
    """``dvf_id`` values shared by distinct rows, with a NULL-aware hash to prove them distinct."""
    k = bronze.select(row_hash(SALES_COLUMNS).alias("dvf_id"), null_safe_row_hash(SALES_COLUMNS).alias("ns"))
    g = k.groupBy("dvf_id").agg(F.count("*").alias("n_rows"), F.count_distinct("ns").alias("null_safe_distinct"))
    return g.where(F.col("n_rows") >= 2)


def business_keys(bronze: DataFrame, property_type: str = SALES_PROPERTY_TYPE) -> DataFrame:
    """Apartment sales grouped by MD5 of price, date and area."""
    rows = bronze.where(
        F.col("valeur_fonciere").isNotNull()
        & F.col("surface_reelle_bati").isNotNull()
        & (F.col("type_local") == property_type)
    ).withColumn("business_key", business_key("valeur_fonciere", "date_mutation", "surface_reelle_bati"))
    return (
        rows.where(F.col("business_key").isNotNull())
        .groupBy("business_key")
        .agg(
            F.any_value("valeur_fonciere").alias("valeur_fonciere"),
            F.any_value("date_mutation").alias("date_mutation"),
            F.any_value("surface_reelle_bati").alias("surface_reelle_bati"),
            F.count("*").alias("n_rows"),
            F.count_distinct("commune").alias("n_communes"),
        )
    )


def sale_month() -> Column:
    """'yyyy-MM' of the sale's date, NULL when that isn't a date."""
    return F.date_format(F.try_to_date(F.col("date_mutation"), "dd/MM/yyyy"), "yyyy-MM")


def sold_ratios(bronze: DataFrame, types: tuple[str, ...] = ("Appartement", "Maison"), keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales with a positive price and area: town, type, month and price per m²; then the ``keep`` columns."""
    return bronze.where(
        (F.col("nature_mutation") == "Vente")
        & F.col("type_local").isin(*types)
        & (F.col("valeur_fonciere") > 0)
        & (F.col("surface_reelle_bati") > 0)
    ).select(
        F.upper(trim_ws("commune")).alias("town"),
        "type_local",
        sale_month().alias("month"),
        (F.col("valeur_fonciere") / F.col("surface_reelle_bati")).alias("ratio"),
        *keep,
    )


def price_per_m2_monthly(bronze: DataFrame) -> DataFrame:
    """Gold: sales count, mean and median price per m² by town, type and month."""
    r = sold_ratios(bronze).where(F.col("month").isNotNull())
    keys = ["town", "type_local", "month"]
    stats = exact_median(r, keys, "ratio", "median_price_m2", count="n_sales", mean="avg_price_m2")
    # Sales without a town are counted together, but have no median.
    median = F.when(F.col("town").isNotNull(), F.col("median_price_m2"))
    return stats.select(*keys, "n_sales", "avg_price_m2", median.alias("median_price_m2"))


def price_quantiles_approx(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of apartment price per m² per town (rank error about 1/accuracy)."""
    r = sold_ratios(bronze, ("Appartement",))
    q = F.percentile_approx("ratio", [0.25, 0.5, 0.75], accuracy)
    g = r.groupBy("town").agg(F.count("*").alias("n_sales"), q.alias("q"))
    return g.select("town", "n_sales", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def discover_files(
    page_captures: DataFrame,
    tag: str = DOWNLOAD_TAG,
    class_name: str = DOWNLOAD_CLASS,
    count: int = DOWNLOAD_COUNT,
) -> DataFrame:
    """Sales files to download: the first ``count`` download buttons of each index page, each URL once."""
    idx = page_captures.where(F.col("url").contains("/datasets/") & (F.col("status") == 200))
    latest = first_per_key(idx.select("url", "html", "fetched_at"), ["url"], [F.col("fetched_at").desc()])
    els = class_elements(latest, tag, class_name, keep=("url",)).where(F.col("pos") < count)
    urls = els.select(F.col("url").alias("page"), "pos", first_url("markup").alias("file_url")).where(
        F.col("file_url").isNotNull()
    )
    firsts = urls.groupBy("page", "file_url").agg(F.min("pos").alias("pos"))
    w = Window.partitionBy("page").orderBy("pos")
    ranked = firsts.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    once = first_per_key(ranked, ["file_url"], ["position", "page"])
    return once.select("position", F.col("file_url").alias("url"), url_file_name("file_url").alias("file_name"))


def unreadable_lines(raw: DataFrame) -> DataFrame:
    """Distinct sales lines with a date, price or area that typing can't read.

    Columns stay as published; ``problems`` names the unreadable ones and
    ``n_lines`` counts the line. A missing or blank price or area is no problem, a
    missing date is.
    """
    date = F.col("date_mutation")
    real_day = date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & F.try_to_date(date, "dd/MM/yyyy").isNotNull()
    filled = lambda c: trim_ws(c) != ""
    problems = {
        "date_mutation": ~F.coalesce(real_day, F.lit(False)),
        "valeur_fonciere": filled("valeur_fonciere") & decimal_comma_int("valeur_fonciere").isNull(),
        "surface_reelle_bati": filled("surface_reelle_bati") & lenient_int("surface_reelle_bati").isNull(),
    }
    named = F.concat_ws(",", *[F.when(bad, F.lit(c)) for c, bad in problems.items()])
    lines = raw.select("source_file", *SALES_COLUMNS, named.alias("problems")).where(F.col("problems") != "")
    return lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n_lines"))


def publication_lag(raw: DataFrame) -> DataFrame:
    """Per year of sale, how many years later its sales were first published, and the share published by then.

    A sale is a distinct typed line. Its publication year is the first four
    digits in the file name; lines without a readable date or such a name are left out.
    """
    sale_year = F.year(F.try_to_date("date_mutation", "dd/MM/yyyy"))
    file_year = F.regexp_extract("source_file", "[0-9]{4}", 0).try_cast("int")
    sales = typed_sales(raw, ("source_file",)).withColumn("file_year", file_year).where(sale_year.isNotNull() & F.col("file_year").isNotNull())
    first = sales.groupBy(*SALES_COLUMNS).agg(F.min("file_year").alias("file_year"))
    lags = first.groupBy(sale_year.alias("sale_year"), (F.col("file_year") - sale_year).alias("lag_years")).agg(F.count(F.lit(1)).alias("n_sales"))
    year = Window.partitionBy("sale_year")
    share = F.sum("n_sales").over(year.orderBy("lag_years")) / F.sum("n_sales").over(year)
    return lags.withColumn("share_published", share)


# -- jobs over an input folder -------------------------------------------------------


def sales_bronze_load(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replaces the raw sales table with the typed, distinct sales lines and registers it."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "sales"))
    raw = read_input(spark, folder, "sale_rows")
    wh.write_load("bronze", "dvf_file", bronze_sales(raw), "overwrite")
    return wh.read("bronze", "dvf_file")


def load_sales_files(spark: SparkSession, files_path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Reads a folder of published sales files (header checked, all text), types and
    deduplicates the lines, and replaces and registers the raw sales table."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "sales"))
    raw = read_delimited(spark, files_path)
    wh.write_load("bronze", "dvf_file", bronze_sales(raw), "overwrite")
    return wh.read("bronze", "dvf_file")


def refresh_sales_files(
    spark: SparkSession,
    folder: str,
    storage_root: str | None = None,
    warehouse: Warehouse | None = None,
    transport=None,
) -> DataFrame | None:
    """The whole sales refresh: discover the files on the index page, land them once
    each, then reload the raw sales table from the landed files. Returns None, and
    writes nothing, when no file could be landed."""
    root = storage_root or new_work_dir(spark, "sales-files")
    files = discover_files(read_input(spark, folder, "page_captures"))
    status = download_files(files, root, url_col="url", path_col="file_name", transport=transport).persist()
    if status.where(F.col("status") == "ok").isEmpty():
        status.unpersist()
        return None
    status.unpersist()
    return load_sales_files(spark, f"{root}/*.txt", warehouse)


def sales_silver_merge(spark: SparkSession, folder: str, warehouse: Warehouse | None = None, null_safe: bool = False) -> DataFrame:
    """Filters, keys and upserts the followed sales into the cleaned sales table.

    The job stops before writing when distinct rows share a key; ``null_safe`` keys
    avoid that, and a table must be built with one kind of key throughout.
    """
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "sales"))
    bronze = bronze_sales(read_input(spark, folder, "sale_rows"))
    source = keyed_sales(followed_sales(bronze), dt.datetime.now(UTC), null_safe)
    assert_unique_keys(source, ["dvf_id"], "cleaned sales source")
    if wh.exists("silver", "dvf_table"):
        merged = upsert(wh.read("silver", "dvf_table"), source, ["dvf_id"], check_unique=False)
    else:
        merged = source
    wh.write_load("silver", "dvf_table", merged, "merge")
    return wh.read("silver", "dvf_table")


def sales_unreadable_values(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Sets sales lines with unreadable values aside in a quarantine table, so that no sale is lost unnoticed."""
    wh = warehouse or Warehouse(spark, new_work_dir(spark, "sales"))
    wh.write_load("bronze", "sales_quarantine", unreadable_lines(read_input(spark, folder, "sale_rows")), "overwrite")
    return wh.read("bronze", "sales_quarantine")


def sales_publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late sales appear in the published files, per year of sale."""
    return publication_lag(read_input(spark, folder, "sale_rows"))


def sales_hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit: row hashes shared by distinct typed sales rows."""
    return hash_collisions(bronze_sales(read_input(spark, folder, "sale_rows")))


def sales_business_key(spark: SparkSession, folder: str) -> DataFrame:
    """Apartment sales grouped by the price|date|area business key."""
    return business_keys(bronze_sales(read_input(spark, folder, "sale_rows")))


def sales_price_per_m2_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: sold price per m² by town, type and month."""
    return price_per_m2_monthly(bronze_sales(read_input(spark, folder, "sale_rows")))


def sales_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate apartment price-per-m² quartiles per town."""
    return price_quantiles_approx(bronze_sales(read_input(spark, folder, "sale_rows")))


def sales_file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Sales files listed on the captured open-data index page."""
    return discover_files(read_input(spark, folder, "page_captures"))


def sales_file_landing(spark: SparkSession, folder: str, storage_root: str | None = None, transport=None) -> DataFrame:
    """Downloads each discovered sales file once under its file name; one status row per file."""
    root = storage_root or new_work_dir(spark, "sales-files")
    files = discover_files(read_input(spark, folder, "page_captures"))
    status = download_files(files, root, url_col="url", path_col="file_name", transport=transport)
    wh = Warehouse(spark, root)
    wh.write_load("bronze", "dvf_landing_status", status, "append", register=False)
    return wh.read("bronze", "dvf_landing_status")


# -- the same results stated in DuckDB SQL over the input tables --------------------

# A number as text (sign, digits with at most one dot, surrounding white space), truncated to INTEGER.
_SQL_NUMBER = r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$'"


def _sql_int(expr: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(NULLIF(regexp_extract({expr}, {_SQL_NUMBER}, 1), '') AS DOUBLE)) AS INTEGER)"


TYPED_SALES_SQL = f"""
SELECT date_mutation, nature_mutation, {_sql_int("replace(valeur_fonciere, ',', '.')")} AS valeur_fonciere,
       no_voie, type_voie, voie, code_postal, commune, code_departement, type_local,
       {_sql_int("surface_reelle_bati")} AS surface_reelle_bati,
       nombre_pieces_principales, surface_terrain, nombre_lots
FROM sale_rows
"""

SALES_BRONZE_SQL = f"SELECT DISTINCT * FROM ({TYPED_SALES_SQL}) t"

SALES_HASH_COLLISIONS_SQL = f"""
WITH b AS ({SALES_BRONZE_SQL}),
k AS (SELECT md5(concat_ws('|', {", ".join(f"CAST({c} AS VARCHAR)" for c in SALES_COLUMNS)})) AS dvf_id FROM b)
SELECT dvf_id, count(*) AS n_rows, count(*) AS null_safe_distinct FROM k GROUP BY dvf_id HAVING count(*) >= 2
"""

SALES_BUSINESS_KEY_SQL = f"""
WITH b AS ({SALES_BRONZE_SQL}),
a AS (SELECT *, md5(CAST(valeur_fonciere AS VARCHAR) || '|' || date_mutation || '|' || CAST(surface_reelle_bati AS VARCHAR)) AS business_key
      FROM b WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND type_local = 'Appartement')
SELECT business_key, any_value(valeur_fonciere) AS valeur_fonciere, any_value(date_mutation) AS date_mutation,
       any_value(surface_reelle_bati) AS surface_reelle_bati, count(*) AS n_rows, count(DISTINCT commune) AS n_communes
FROM a WHERE business_key IS NOT NULL GROUP BY business_key
"""

SOLD_RATIOS_SQL = f"""
SELECT upper(regexp_replace(commune, '^\\s+|\\s+$', '', 'g')) AS town, type_local,
       strftime(try_strptime(date_mutation, '%d/%m/%Y'), '%Y-%m') AS month,
       valeur_fonciere / surface_reelle_bati AS ratio
FROM ({SALES_BRONZE_SQL}) b
WHERE nature_mutation = 'Vente' AND type_local IN ('Appartement', 'Maison') AND valeur_fonciere > 0 AND surface_reelle_bati > 0
"""

SALES_PRICE_PER_M2_MONTHLY_SQL = f"""
SELECT town, type_local, month, count(*) AS n_sales, avg(ratio) AS avg_price_m2, median(ratio) AS median_price_m2
FROM ({SOLD_RATIOS_SQL}) r WHERE month IS NOT NULL GROUP BY town, type_local, month
"""
