"""Gold tables about sold prices over time: an index of repeated sales, and the months in which a town's prices moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.plans.sales import bronze_sales, price_per_m2_monthly, sold_ratios
from immolake.session import ship_package
from immolake.sources.tables import read_input

#: Homes that are alike enough to compare their prices.
ALIKE = ("code_departement", "town", "type_voie", "voie", "type_local", "nombre_pieces_principales")
#: A price level lasts at least this many months with sales.
LEVEL_MONTHS = 6
#: What a further level must save, in units of ln(months) times the usual monthly noise.
LEVEL_PENALTY = 3.0


def repeat_index(bronze: DataFrame) -> DataFrame:
    """Per type and quarter: the price level against the type's first quarter, comparing only sales of like homes.

    The index is the least-squares fit of ln(price per m²) by a level per group of like homes and one per quarter. The groups' levels
    follow from the quarters', so Spark sums the equations of the quarters alone: a table with one row per pair of quarters, whatever the
    number of sales. Quarters that no chain of groups links to the first have a NULL index.
    """
    others = [c for c in ALIKE if c not in ("town", "type_local")]
    rows = sold_ratios(bronze, keep=("date_mutation", *others)).dropna(subset=[*ALIKE, "month"])
    day = F.try_to_date("date_mutation", "dd/MM/yyyy")
    sales = rows.groupBy(*ALIKE, (F.year(day) * 4 + F.quarter(day) - 1).alias("quarter")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("ratio")).alias("y")
    )
    groups = sales.groupBy(*ALIKE).agg(
        F.collect_list(F.struct("quarter", "n", "y")).alias("quarters"), F.sum("n").alias("n_all"), F.sum("y").alias("y_all")
    )
    pairs = groups.where(F.size("quarters") > 1).withColumn("a", F.explode("quarters")).withColumn("b", F.explode("quarters"))
    own = F.col("a.quarter") == F.col("b.quarter")
    equations = pairs.groupBy("type_local", F.col("a.quarter").alias("a"), F.col("b.quarter").alias("b")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("n_all")).alias("shared"),
        F.sum(F.when(own, F.col("a.n")).otherwise(0)).alias("n"),
        F.sum(F.when(own, F.col("a.y") - F.col("a.n") * F.col("y_all") / F.col("n_all")).otherwise(0.0)).alias("y"),
    )
    solved = equations.groupBy("type_local").applyInPandas(quarter_levels, "type_local string, quarter int, n_sales long, level double")
    first_day = F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 1, F.lit(1))
    return solved.select("type_local", first_day.alias("quarter"), "n_sales", F.exp("level").alias("price_index"))


def quarter_levels(equations: pd.DataFrame) -> pd.DataFrame:
    """Solves one type's equations for the quarters' log price levels, the first being 0."""
    quarters = np.unique(equations["a"])
    i, j = np.searchsorted(quarters, equations["a"]), np.searchsorted(quarters, equations["b"])
    matrix, n, y = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters)), np.zeros(len(quarters))
    matrix[i, j] = -equations["shared"]
    np.add.at(n, i, equations["n"])
    np.add.at(y, i, equations["y"])
    linked, found = np.zeros(len(quarters), dtype=bool), np.arange(len(quarters)) == 0
    while (linked != found).any():
        linked, found = found, found | (matrix[:, found] != 0).any(axis=1)
    matrix[np.diag_indices_from(matrix)] += n
    later = np.flatnonzero(linked)[1:]
    level = np.full(len(quarters), None, dtype=object)
    level[0] = 0.0
    level[later] = np.linalg.solve(matrix[np.ix_(later, later)], y[later])
    return pd.DataFrame({"type_local": equations["type_local"].iloc[0], "quarter": quarters, "n_sales": n.astype("int64"), "level": level})


def level_changes(monthly: DataFrame) -> DataFrame:
    """The months in which the median price of a town and type moved to a new level, with the levels before and after.

    Input: ``price_per_m2_monthly``. A series has at most one row per calendar month, so each fits one task.
    """
    series = monthly.select("town", "type_local", "month", "median_price_m2")
    schema = "town string, type_local string, month string, level_before double, level_after double, pct_change double"
    return series.groupBy("town", "type_local").applyInPandas(series_changes, schema)


def series_changes(series: pd.DataFrame) -> pd.DataFrame:
    """One series' changes of level."""
    series = series.sort_values("month")
    y = np.log(series["median_price_m2"].to_numpy(dtype=float))
    cuts = best_cuts(y)
    bounds = [0, *cuts, len(y)]
    levels = np.exp([y[a:b].mean() for a, b in zip(bounds, bounds[1:])])
    return pd.DataFrame({
        "town": series["town"].iloc[0], "type_local": series["type_local"].iloc[0], "month": series["month"].to_numpy()[cuts],
        "level_before": levels[:-1], "level_after": levels[1:], "pct_change": levels[1:] / levels[:-1] - 1,
    })


def best_cuts(y: np.ndarray) -> list[int]:
    """Where to cut a series into levels: squared distances from each level's mean plus a price per cut are least.

    Found from the end backwards: the best way to cut the rest from each month on. Equal costs (but for rounding) go to fewer cuts, then
    to earlier ones.
    """
    n = len(y)
    noise = np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * LEVEL_MONTHS or noise == 0:
        return []
    y = y - y.mean()
    sums, squares = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y * y)])
    price, rounding = LEVEL_PENALTY * np.log(n) * noise, 1e-12 * squares[-1]
    best: dict[int, tuple[float, int, int]] = {}
    for start in [*range(n - LEVEL_MONTHS, LEVEL_MONTHS - 1, -1), 0]:
        spread = lambda end: squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        choice = (spread(n), 0, n)
        for cut in range(start + LEVEL_MONTHS, n - LEVEL_MONTHS + 1):
            cost, cuts = spread(cut) + price + best[cut][0], best[cut][1] + 1
            if cost < choice[0] - rounding or (cost <= choice[0] + rounding and cuts < choice[1]):
                choice = (cost, cuts, cut)
        best[start] = choice
    cuts, at = [], best[0][2]
    while at < n:
        cuts.append(at)
        at = best[at][2]
    return cuts


# -- jobs over an input folder -------------------------------------------------------


def repeat_sale_index(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: quarterly price index of like homes per property type."""
    ship_package(spark)
    return repeat_index(bronze_sales(read_input(spark, folder, "sale_rows")))


def price_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: months in which a town's sold prices moved to a new level."""
    ship_package(spark)
    return level_changes(price_per_m2_monthly(bronze_sales(read_input(spark, folder, "sale_rows"))))
