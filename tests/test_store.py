"""The load-based table store: loads, appends, reads as of a load, restore, history, compaction."""

from pyspark.sql import functions as F

from immolake.plans import maintenance as M
from immolake.sources.store import Warehouse


def test_loads_restore_and_history(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    df = spark.createDataFrame([(i, i % 3) for i in range(30)], "n int, run int")
    ids = M.append_runs(wh, "bronze", "t", df.union(df), "run")
    assert ids == [1, 2, 3]
    assert wh.read("bronze", "t").count() == 30
    assert wh.read("bronze", "t", 1).count() == 10
    assert M.read_as_of(wh, "bronze", "t", 2).count() == 20
    restored = M.restore_table(wh, "bronze", "t", 1)
    assert restored.count() == 10
    assert wh.read("bronze", "t", 2).count() == 20
    hist = [(r["load_id"], r["operation"], r["row_count"]) for r in M.load_history(wh, "bronze", "t").collect()]
    assert hist == [(4, "restore", 10), (3, "append", 30), (2, "append", 20), (1, "append", 10)]
    again = Warehouse(spark, work_dir)
    assert again.read("bronze", "t", 3).count() == 30


def test_reading_a_missing_load_fails(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    wh.write_load("bronze", "u", spark.range(3), "overwrite", register=False)
    try:
        wh.read("bronze", "u", 5)
    except ValueError:
        return
    raise AssertionError("load 5 should not exist")


def test_overwrite_replaces_schema_and_compaction_keeps_rows(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    wh.write_load("bronze", "w", spark.range(5).withColumn("old", F.lit(1)), "overwrite")
    new = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "n int, s string").repartition(4)
    out = M.overwrite_table(wh, "bronze", "w", new)
    assert out.columns == ["n", "s"] and out.count() == 2
    wh.write_load("bronze", "w", new.repartition(4), "append")
    ns, t, before, after, fb, fa = M.compact_table(wh, "bronze", "w")
    assert before == after == 6 and 1 <= fa <= fb
    assert sorted(map(tuple, wh.read("bronze", "w").collect()), key=str) == sorted(
        [(1, "a"), (2, None)] * 3, key=str
    )


def test_appended_table_is_read_by_name_and_compacted(spark, work_dir):
    wh = Warehouse(spark, work_dir)
    wh.write_load("bronze", "named", spark.range(2).withColumn("old", F.lit(1)), "overwrite")
    wh.write_load("bronze", "named", spark.range(3), "overwrite")
    wh.write_load("bronze", "named", spark.range(4), "append")
    assert spark.table("bronze.named").columns == ["id"] and spark.table("bronze.named").count() == 7
    assert M.compact_table(wh, "bronze", "named")[2:4] == (7, 7)
    assert spark.table("bronze.named").count() == 7
