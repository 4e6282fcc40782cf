"""Upserts against a row-by-row application of the same rules, on small made-up tables."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from immolake.operators.merge import delete_where, replay_latest, replay_newer_only, upsert
from pyspark.sql import functions as F

SCHEMA = "id string, version int, value string"
TARGET = [("a", 1, "old"), ("b", 2, "old"), ("c", 3, "old"), ("d", None, "old"), ("e", 1, "old"), (None, 1, "old")]
SOURCE = [("a", 2, None), ("b", 2, "new"), ("c", 1, "new"), ("d", 5, "new"), ("f", 1, "new"), (None, 2, "new")]


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, x) for x in r))


def expect(xs):
    return sorted(xs, key=lambda r: tuple((x is None, x) for x in r))


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    got = [tuple(r) for r in rows(upsert(t, s, ["id"]))]
    assert got == expect([("a", 2, None), ("b", 2, "new"), ("c", 1, "new"), ("d", 5, "new"), ("e", 1, "old"), ("f", 1, "new"), (None, 1, "old"), (None, 2, "new")])


def test_upsert_with_newer_only_condition(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    got = [tuple(r) for r in rows(upsert(t, s, ["id"], update_when=lambda tc, sc: tc("version") < sc("version")))]
    assert got == expect([("a", 2, None), ("b", 2, "old"), ("c", 3, "old"), ("d", None, "old"), ("e", 1, "old"), ("f", 1, "new"), (None, 1, "old"), (None, 2, "new")])


def test_upserts_from_the_target_side_and_by_full_join_agree(spark):
    t, s = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    for cond in (None, lambda tc, sc: tc("version") < sc("version")):
        a = [tuple(r) for r in rows_of_df(upsert(t, s, ["id"], update_when=cond, small_source=True))]
        b = [tuple(r) for r in rows_of_df(upsert(t, s, ["id"], update_when=cond))]
        assert a == b


def rows_of_df(df):
    return rows(df)


def test_upsert_fails_on_a_repeated_source_key(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    s = spark.createDataFrame(SOURCE + [("a", 3, "again")], SCHEMA)
    with pytest.raises(ValueError):
        upsert(t, s, ["id"])


def sequential_newer_only(runs):
    table = {}
    for run in sorted(runs):
        for key, version, value in runs[run]:
            if key not in table:
                table[key] = (version, value, run)
            else:
                old = table[key][0]
                if old is not None and version is not None and old < version:
                    table[key] = (version, value, run)
    return sorted((k, v[0], v[1]) for k, v in table.items())


runs_strategy = st.dictionaries(
    st.integers(1, 6),
    st.lists(st.tuples(st.sampled_from("abcd"), st.one_of(st.none(), st.sampled_from(["01/02", "02/01", "03/01", "10/01"])), st.text("xy", max_size=2)), max_size=4, unique_by=lambda r: r[0]),
    max_size=5,
)


@settings(max_examples=15, deadline=None)
@given(runs=runs_strategy)
def test_replay_newer_only_equals_run_by_run_application(spark, runs):
    flat = [(k, ver, val, run) for run, rs in runs.items() for k, ver, val in rs]
    df = spark.createDataFrame(flat, "id string, version string, value string, run int")
    got = sorted(tuple(r) for r in replay_newer_only(df, "id", "version", "run").collect())
    assert got == sequential_newer_only(runs)


def test_replay_latest_keeps_latest_run(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 3), ("b", "z", 2)], "id string, v string, run int")
    assert sorted(tuple(r) for r in replay_latest(df, "id", "run").collect()) == [("a", "y"), ("b", "z")]


def test_delete_keeps_rows_with_unknown_condition(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), ("b", 2)], "id string, n int")
    kept = delete_where(df, F.col("id").isin("a", "b") & (F.col("n") == 1))
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([(None, 1), ("b", 2)], key=str)


def test_results_do_not_depend_on_partitioning(spark):
    random.seed(3)
    data = [(random.choice("abcdefgh"), random.randint(1, 5), str(random.random())) for _ in range(200)]
    df = spark.createDataFrame(data, "id string, version int, value string").withColumn("run", F.col("version"))
    a = sorted(tuple(r) for r in replay_latest(df.repartition(1), "id", "run").select("id", "version").collect())
    b = sorted(tuple(r) for r in replay_latest(df.repartition(13), "id", "run").select("id", "version").collect())
    assert a == b


def test_newer_only_compares_dates_when_told_their_format(spark):
    runs = spark.createDataFrame([("a", "28/02/2024", 1), ("a", "01/03/2024", 2), ("b", "x", 1), ("b", "01/03/2024", 2)], "k string, seen string, run int")
    as_text = replay_newer_only(runs, "k", "seen", "run")
    as_dates = replay_newer_only(runs, "k", "seen", "run", date_format="dd/MM/yyyy")
    assert dict(map(tuple, as_text.collect()))["a"] == "28/02/2024"
    assert dict(map(tuple, as_dates.collect())) == {"a": "01/03/2024", "b": "x"}
