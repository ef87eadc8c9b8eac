"""Comparison helpers for tests: DuckDB over the same Parquet tables, multiset equality."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "ad_impressions",
    "ua_blocklist",
    "article_dump",
    "posting_lines",
    "time_use",
    "labelled_features",
    "passengers_train",
    "passengers_score",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, tuple):  # pyspark Row is a tuple
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _sorted_lists(rows):
    return [tuple(sorted(v, key=repr) if isinstance(v, list) else v for v in r) for r in rows]


def assert_same_rows(actual, expected, digits: int = 6, lists_as_multisets: bool = False):
    if lists_as_multisets:
        actual, expected = _sorted_lists(actual), _sorted_lists(expected)
    a, e = normalise(actual, digits), normalise(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
