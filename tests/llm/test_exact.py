"""Exact duplicates against a plain count, with a text whose copies are split over several parts."""

from pyspark.sql import functions as F

from immolake.llm import exact


def test_groups_equal_plain_count(spark, monkeypatch):
    monkeypatch.setattr(exact, "GROUP_ROWS", 3)
    texts = ["a b", "ab ", "ab", "", None, " \t", "c", "é", "e", "ab\n\n\n"] + ["hot text"] * 40 + ["hot  text"]
    rows = [(k * 7 % 53, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {}
    for k, t in rows:
        groups.setdefault("".join((t or "").split()), []).append((-len(t or ""), k))
    wanted = sorted((k, min(g)[1], len(g), k == min(g)[1]) for g in groups.values() for _, k in g)
    for digest in (F.md5, lambda c: F.lit("same")):  # the second makes every text collide
        found = exact.exact_groups(docs, digest=digest)
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == wanted
