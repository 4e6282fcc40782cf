"""Column expressions on small made-up values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immolake.functions import columns as C
from immolake.operators.queue import is_due


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "fn,cases",
    [
        (C.street, [("Angers (rue Haute)", "rue Haute"), ("Angers", None), ("A (b) c", "b c"), ("A (b) (c)", "b (c"), ("A) (bc)", "c"), ("A ()", ""), (None, None)]),
        (C.town, [("Angers (rue Haute)", "Angers "), ("Angers", "Angers"), ("(b)", ""), (None, None)]),
        (C.decimal_comma_int, [("185000,00", 185000), ("999999,99", 999999), ("-7,9", -7), ("1 200,00", None), ("1,2,3", None), ("3000000000,00", None), (None, None)]),
        (C.lenient_int, [("62", 62), (" 62 ", 62), ("62.9", 62), ("62,9", None), ("1e3", None), ("nan", None), ("", None)]),
        (C.first_url, [('<a href="https://h.example/a.jpg?w=1&amp;h=2">', "https://h.example/a.jpg?w=1&amp;h=2"), ("<a style=\"background:url('http://h.example/a.jpg')\">", "http://h.example/a.jpg')"), ('<img src="/a.jpg">', None)]),
        (C.id_from_href, [("/flat,d101", "d101"), ("/flat,x,d101", "x,d101"), ("/flat", None)]),
        (C.url_file_name, [("https://h.example/r/abc", "abc.txt"), ("https://h.example/r/a.txt", "a.txt.txt"), ("https://h.example/r/abc?v=1", "abc?v=1.txt")]),
        (C.url_host, [("https://WWW.H.example/a/b", "www.h.example"), ("http://h.example?x=1", "h.example"), ("http://h.example", "h.example")]),
    ],
)
def test_text_expressions(spark, fn, cases):
    got = one_col(spark, [c[0] for c in cases], fn)
    assert got == [c[1] for c in cases]


def test_created_date(spark):
    scrape = dt.date(2024, 3, 10)
    cases = [("10", dt.date(2024, 2, 29)), ("10.0", dt.date(2024, 2, 29)), ("1.9", dt.date(2024, 3, 9)), ("0", scrape), ("nan", scrape), ("hier", None), (None, None)]
    got = one_col(spark, [c[0] for c in cases], lambda v: C.created_date(F.lit(scrape), v))
    assert got == [c[1] for c in cases]


def test_like_routes_underscore_as_any_character(spark):
    cases = [("https://logic-immo.example/1", True), ("https://logicimmo.example/1", False), ("Not Found", False)]
    got = one_col(spark, [c[0] for c in cases], lambda v: v.like("%logic_immo%"))
    assert got == [c[1] for c in cases]


def test_staleness_cutoff_is_midnight(spark):
    as_of = dt.datetime(2024, 2, 5, 12, tzinfo=dt.timezone.utc)
    utc = dt.timezone.utc
    cases = [(None, True), (dt.datetime(2024, 1, 28, 23, 59, 59, tzinfo=utc), True), (dt.datetime(2024, 1, 29, tzinfo=utc), False), (dt.datetime(2024, 1, 29, 6, tzinfo=utc), False)]
    got = one_col(spark, [c[0] for c in cases], lambda v: is_due(v, as_of, 7), "timestamp")
    assert got == [c[1] for c in cases]


def test_hashes(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    plain = [r[0] for r in df.select(C.row_hash(["x", "y", "z"])).collect()]
    safe = [r[0] for r in df.select(C.null_safe_row_hash(["x", "y", "z"])).collect()]
    assert plain[0] == plain[1]
    assert safe[0] != safe[1]
    key = df.select(C.business_key(F.lit(1), F.col("y"), F.lit(2))).collect()
    assert key[0][0] is None and key[1][0] is not None


def test_change_dates(spark):
    got = one_col(spark, ["3042024", "12312023", "1011999", "13012024", None], C.mddyyyy_date)
    assert got == [dt.date(2024, 3, 4), dt.date(2023, 12, 31), dt.date(1999, 1, 1), None, None]
