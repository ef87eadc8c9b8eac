"""Each query with a reference SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import sql
from quarry.plans.catalog import QUERIES

from helpers import assert_same_rows, duck, spark_rows

NAMES = [n for n in sql.available() if n in QUERIES]

# Queries whose array columns are multisets: element order is free.
UNORDERED_ARRAYS = {"grouped_postings"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    expected = duck(sf001).execute(sql.load(name)).fetchall()
    actual = spark_rows(QUERIES[name](spark, sf001))
    assert_same_rows(actual, expected, lists_as_multisets=name in UNORDERED_ARRAYS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    expected = duck(odd_dir).execute(sql.load(name)).fetchall()
    actual = spark_rows(QUERIES[name](spark, odd_dir))
    assert_same_rows(actual, expected, lists_as_multisets=name in UNORDERED_ARRAYS)


def test_every_sql_file_names_a_query():
    assert set(sql.available()) <= set(QUERIES)
