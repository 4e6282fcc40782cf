"""Benchmark passages in documents against a comparison of all windows; the texts are made up for the test."""

import re

import pytest

from immolake.llm import leaks

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LONG = "The quick brown fox jumps over the lazy dog while nobody in the État looks at it twice"
ITEMS = [(1, LONG), (2, "short item"), (3, "SHORT-item!"), (None, "without any id"), (5, None), (6, " ?!"), (7, LONG + " again"), (7, "unique"), (1, LONG)]
DOCS = [
    (1, "x " + LONG.upper().replace("ÉTAT", "État") + " y"), (2, LONG.replace("É", "é")), (3, "A short, item and a short item; short short item"),
    (4, "words without any id here"), (5, None), (6, ""), (7, "..."), (8, " ".join(LONG.split()[:10])), (9, " ".join(LONG.split()[:9])), (10, "unique"),
    (None, LONG), (None, "short item"), (3, "A short, item and a short item; short short item"), (11, "filler " * 3000 + LONG),
]


def expected(docs, items, n):
    words = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - n, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).update([str(item)] if item is not None else [])
    for doc, text in docs:
        w = words(text)
        spans = {(i, k) for k in {len(x) for x in windows} for i in range(len(w) - k + 1) if tuple(w[i : i + k]) in windows}
        found = {x for i, k in spans for x in windows[tuple(w[i : i + k])]}
        yield doc, len(w), len({j for i, k in spans for j in range(i, i + k)}), sorted(found), sorted(spans)


@pytest.mark.parametrize("n, size, at_once", [(10, 3, 1 << 20), (10, 3, 4), (4, 2, 1 << 20), (1, 3, 1 << 20)])
def test_overlaps(spark, monkeypatch, n, size, at_once):
    monkeypatch.setattr(leaks, "WINDOWS_AT_ONCE", at_once)
    docs = spark.createDataFrame([(*r, "x", 1) for r in DOCS], "doc_id long, text string, item_id string, at int")
    items = spark.createDataFrame([(*r, "x") for r in ITEMS], "item_id long, text string, doc_id string")
    found = leaks.benchmark_overlaps(docs, items, n, size).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in found), key=str) == sorted(expected(DOCS, ITEMS, n), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert leaks.benchmark_overlaps(none, items).count() == 0
    found = leaks.benchmark_overlaps(docs, none.withColumnRenamed("doc_id", "item_id")).collect()
    assert len(found) == len(DOCS) and not any(r.n_hit for r in found)
