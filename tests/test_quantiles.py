"""Exact medians against Python's statistics.median, with a hot group, ties and NULLs (made-up values)."""

import random
import statistics

import pytest

from immolake.operators.quantiles import exact_median


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_exact_median_matches_python(spark, partitions):
    random.seed(partitions)
    rows = []
    for _ in range(3000):
        rows.append(("hot", "x", float(random.randint(1, 40))))
    for g in range(40):
        for _ in range(random.randint(1, 6)):
            rows.append((f"g{g}", "x" if g % 2 else None, round(random.uniform(1, 9), 2)))
    rows += [("hot", "x", None), ("only-null", "x", None), ("single", "y", 5.0)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame(rows, "g string, h string, v double")
        got = {(r["g"], r["h"]): r["median"] for r in exact_median(df, ["g", "h"], "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    groups = {}
    for g, h, v in rows:
        if v is not None:
            groups.setdefault((g, h), []).append(v)
    want = {k: statistics.median(v) for k, v in groups.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


@pytest.mark.parametrize("partitions", [1, 5])
def test_group_ranks_match_a_sort(spark, partitions):
    from pyspark.sql import functions as F

    from immolake.operators.quantiles import group_ranks

    random.seed(7)
    rows = [("hot" if random.random() < 0.5 else f"g{random.randint(0, 9)}", random.choice([None, 1, 2, 3]), i) for i in range(2000)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        df = spark.createDataFrame(rows, "g string, t int, k int")
        got = {(r["g"], r["k"]): r["rank"] for r in group_ranks(df, ["g"], [F.col("t").asc_nulls_first(), "k"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for i, r in enumerate(members, start=1):
            want[(g, r[2])] = i
    assert got == want


def test_ranks_and_medians_without_reused_shuffles(spark):
    """Many rows, a column that one branch alone needs, and no reuse of exchanges."""
    from pyspark.sql import functions as F

    from immolake.operators.quantiles import group_ranks

    n = 400_000
    df = spark.range(n).select((F.col("id") % 2).alias("g"), F.pmod(F.col("id") * 7919, F.lit(n)).alias("v"), F.lit("x").alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        wrong = group_ranks(df, ["g"], ["v"]).where("rank <> v div 2 + 1").count()
        medians = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert wrong == 0
    assert medians == {0: n / 2 - 1, 1: n / 2}


def test_count_and_mean_come_with_the_median(spark):
    """Repeated and missing values, a missing group, and a group that is cut into several slices; no join, so missing groups stay."""
    values = {"cut": [float(i % 50) for i in range(2000)], None: [1.0, 4.0, 4.0], "one": [7.0]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in [*vs, None]] + [("none", None)], "g string, v double")
    found = exact_median(df, ["g"], "v", count="n", mean="m")
    assert found.columns == ["g", "median", "n", "m"]
    got = {r["g"]: (r["n"], r["median"], pytest.approx(r["m"])) for r in found.collect()}
    assert got == {g: (len(vs), statistics.median(vs), statistics.mean(vs)) for g, vs in values.items()}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
