"""Helpers shared by the tests: DuckDB over a raw folder and row-multiset comparison."""

from __future__ import annotations

import math

RAW = ("shop_orders", "order_customers", "order_items", "order_payments", "order_reviews",
       "products", "sellers", "geolocation", "category_translation")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, columns=None):
    """Spark and DuckDB give the same multiset of rows (doubles to 6 places)."""
    got = rows_of_spark(df if columns is None else df.select(*columns))
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
