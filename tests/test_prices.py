"""Price index, changes of price level and street matching, against brute force on small made-up tables."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolake.plans import addresses, prices
from immolake.schemas import SALES_COLUMNS

SALE = ", ".join(f"{c} {'int' if c in ('valeur_fonciere', 'surface_reelle_bati') else 'string'}" for c in SALES_COLUMNS)


def sale(day, voie, price, town="ANGERS", kind="Maison", rooms="3", area=10):
    known = dict(date_mutation=day, nature_mutation="Vente", valeur_fonciere=price, type_voie="RUE", voie=voie, commune=town)
    known |= dict(code_departement="49", type_local=kind, surface_reelle_bati=area, nombre_pieces_principales=rooms)
    return tuple(known.get(c) for c in SALES_COLUMNS)


def test_index_equals_least_squares(spark):
    rng = random.Random(5)
    days = ["15/01/2022", "01/04/2022", "30/09/2022", "31/12/2022", "02/01/2023"]
    rows = [sale(rng.choice(days), f"S{k % 9}", rng.randrange(10_000, 90_000)) for k in range(60)]
    # Two quarters that only one street links, to each other but not to the first; a street with one quarter; a missing number of rooms.
    rows += [sale("01/01/2020", "FAR", 20_000), sale("01/04/2020", "FAR", 30_000), sale("01/07/2021", "ONCE", 9), sale(days[0], "S1", 9, rooms=None)]
    found = {r.quarter.isoformat(): (r.n_sales, r.price_index) for r in prices.repeat_index(spark.createDataFrame(rows, SALE)).collect()}
    assert found.pop("2020-01-01") == (1, 1.0)
    assert found.pop("2020-04-01") == (1, pytest.approx(1.5))
    assert sorted(found) == ["2022-01-01", "2022-04-01", "2022-07-01", "2022-10-01", "2023-01-01"]
    assert all(index is None for _, index in found.values())

    near = rows[:60]
    streets, quarters = [r[SALES_COLUMNS.index("voie")] for r in near], [days.index(r[0]) for r in near]
    counted = [k for k in range(60) if len({q for s, q in zip(streets, quarters) if s == streets[k]}) > 1]
    design = np.zeros((len(counted), 9 + 5))
    for i, k in enumerate(counted):
        design[i, int(streets[k][1])] = design[i, 9 + quarters[k]] = 1
    y = np.log([near[k][SALES_COLUMNS.index("valeur_fonciere")] / 10 for k in counted])
    fit = np.linalg.lstsq(design, y, rcond=None)[0][9:]
    got = prices.repeat_index(spark.createDataFrame(near, SALE)).orderBy("quarter").collect()
    assert [r.price_index for r in got] == pytest.approx(list(np.exp(fit - fit[0])))
    assert sum(r.n_sales for r in got) == len(counted)


def all_cuts(y):
    """The cheapest cuts by trying every set of them."""
    n, size = len(y), prices.LEVEL_MONTHS
    price = prices.LEVEL_PENALTY * np.log(n) * np.mean(np.diff(y) ** 2) / 2
    tried = []
    for count in range(n // size):
        for cuts in itertools.combinations(range(size, n - size + 1), count):
            parts = np.split(y, cuts)
            if min(map(len, parts)) >= size:
                tried.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * count, 9), count, list(cuts)))
    return min(tried)[2]


def test_cuts_equal_trying_all():
    rng = np.random.default_rng(3)
    found = 0
    for n in [*range(12, 31), 24, 25, 26]:
        y = 8 + rng.normal(0, 0.02, n) + 0.1 * (np.arange(n) >= rng.integers(3, n)) - 0.08 * (np.arange(n) >= rng.integers(3, n))
        assert prices.best_cuts(y) == all_cuts(y)
        found += len(all_cuts(y))
    assert found > 10
    assert prices.best_cuts(np.full(40, 7.3)) == [] and prices.best_cuts(np.repeat([1.0, 5.0], [5, 6])) == []
    assert prices.best_cuts(np.repeat([1.0, 5.0], 12)) == [12]


def test_level_changes(spark):
    months = [f"{y}-{m:02d}" for y in (2022, 2023) for m in range(1, 13)]
    rows = [("A", "Maison", m, 2000.0 if m < "2023-03" else 3000.0) for m in months] + [("B", "Maison", m, 2000.0) for m in months]
    found = prices.level_changes(spark.createDataFrame(rows, "town string, type_local string, month string, median_price_m2 double")).collect()
    assert [(r.town, r.month) for r in found] == [("A", "2023-03")]
    assert (found[0].level_before, found[0].level_after, found[0].pct_change) == pytest.approx((2000, 3000, 0.5))


def test_close_names_miss_no_pair(spark):
    rng = random.Random(8)
    base = ["DE LA FONTAINE", "DES MURIERS", "HAUTE", "DU 8 MAI 1945", "A", "BAS", "LIBRE", "AAAAAAAAAAAA", "DE LA REPUBLIQUE FRANCAISE"]

    def edited(name):
        for _ in range(rng.randrange(len(name) // 4 + 1)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "A", "E", " "]) + name[at + rng.randrange(2):]
        return name or "X"

    left, right = ({(t, edited(n)) for n in base for t in "PQ" for _ in range(8)} for _ in range(2))
    left, right = (spark.createDataFrame(sorted(rows), "town string, name string") for rows in (left, right))
    pairs = left.join(right.withColumnRenamed("name", "other"), "town").withColumn("edits", F.levenshtein("name", "other"))
    wanted = pairs.where("edits * 5 <= greatest(length(name), length(other))").select("town", "name", "other", "edits").collect()
    assert len(wanted) > 100
    assert sorted(addresses.close_names(left, right).collect()) == sorted(wanted)


def test_plain_names(spark):
    rows = [("  Général-de l'Éperon ",), ("--",), (None,), ("Sœurs n°2",)]
    found = spark.createDataFrame(rows, "n string").select(addresses.plain_name(F.col("n"))).collect()
    assert [r[0] for r in found] == ["GENERAL DE L EPERON", None, None, "SŒURS N 2"]
