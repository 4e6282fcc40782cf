"""Result comparison for tests: same columns and the same multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sale_rows", "listing_rows", "change_rows", "image_rows", "page_captures", "providers")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else "") for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=_key)


def assert_same(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    s, d = rows_of(spark_df.collect()), rows_of(rel.fetchall())
    assert len(s) == len(d), f"{len(s)} rows vs {len(d)}"
    assert s == d, f"first difference: {next((a, b) for a, b in zip(s, d) if a != b)}"
