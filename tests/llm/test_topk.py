"""Exact search against sorting all scores."""

import math
import random

from pyspark.sql import functions as F

from quarry.llm import topk


def by_hand(rows, asks, k):
    usable = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in usable]
    out = set()
    for q in {i for i, _ in whole if asks(i)}:
        query = [math.floor(1024 * x) for x in min(v for i, v in usable if i == q)]
        scores = {}
        for i, w in whole:
            if i != q and len(w) == len(query):
                scores[i] = max(scores.get(i, -math.inf), sum(a * b for a, b in zip(query, w)))
        out |= {(q, n, i, s) for n, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}
    return out


def test_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES_PER_TASK", 150)
    monkeypatch.setattr(topk, "QUERIES_PER_TASK", 20)
    pick = random.Random(1)
    rows = [(i, [pick.gauss(0, 0.1) for _ in range(20)]) for i in range(500)]
    rows += [(600 + i, rows[50][1]) for i in range(30)]  # ties
    rows += [(700, None), (710, [None] * 20), (720, [math.nan] * 20), (730, [math.inf] * 20), (740, [1.0, 2.0]), (750, [1e9] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_matches(table, F.col("vec_id") % 10 == 0, k=7)
    assert {tuple(r) for r in found.collect()} == by_hand(rows, lambda i: i % 10 == 0, 7)
    assert topk.top_matches(table.limit(0), F.lit(True)).count() == 0


def test_fewer_partners_than_asked_for(spark):
    table = spark.createDataFrame([(1, [0.5]), (2, [1.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    found = topk.top_matches(table, F.col("vec_id") == 1)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 2, 512 * 1024)]


def test_repeated_rows_take_one_place(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES_PER_TASK", 40)
    pick = random.Random(2)
    rows = [(i, [pick.gauss(0, 1) for _ in range(12)]) for i in range(90)]
    rows += [rows[10]] * 12 + [rows[7]] * 30  # copies of a query row and of a candidate
    rows += [(20, [pick.gauss(0, 1) for _ in range(12)]) for _ in range(15)]  # one key, several vectors
    rows += [(33, [2.0**40] * 12)] * 2  # too large for exact doubles
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in topk.top_matches(table, F.col("vec_id") % 10 == 0, k=11).collect()]
    assert len(found) == len(set(found)) == 9 * 11
    assert {r for r in found if r[2] != 33} == {r for r in by_hand(rows, lambda i: i % 10 == 0, 11) if r[2] != 33}
