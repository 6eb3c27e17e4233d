"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

LINE_TABLES = [
    "rating_lines",
    "colon_rating_lines",
    "count_vector_lines",
    "regression_lines",
    "libsvm_lines",
    "qualitative_lines",
    "point_lines",
    "basket_lines",
    "probe_lines",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every line table of ``source_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LINE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str], digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    """Same columns (by name) and the same multiset of rows, doubles rounded to ``digits``."""
    cols = df.columns
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; extra {extra}; missing {missing}")
