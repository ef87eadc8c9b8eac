"""Reports on word pairs, diary weekdays and score quartiles, and tests on many distinct values."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators import cohorts, sketches, terms, threads
from quarry.plans import articles, clicks, postings, survey


def test_pairs_of_terms(spark, sf0001):
    parsed = articles.ingest_articles(spark, sf0001)
    expected = Counter()
    for row in parsed.collect():
        expected.update(combinations(sorted(set(row["text"].split(" ")) & set(terms.LANGUAGES)), 2))
    got = {(r["term_a"], r["term_b"]): r["n_docs"] for r in articles.term_pair_counts(spark, sf0001).collect()}
    assert got == {pair: expected[pair] for pair in combinations(sorted(terms.LANGUAGES), 2)}


def test_diary_day_means_are_exact(spark, sf001):
    table = spark.read.parquet(f"{sf001}/time_use.parquet")
    summary = table.where("telfs <= 4").select(
        cohorts.working_label().alias("working"), cohorts.sex_label().alias("sex"), cohorts.age_label().alias("age"),
        "tudiaryday", *cohorts.hour_columns(table.columns),
    )
    groups: dict[tuple, list] = {}
    for r in summary.collect():
        groups.setdefault(tuple(r)[:4], []).append(tuple(r)[4:])

    def mean(column):
        minutes = [round(v * 60) for v in column if v is not None]
        return int(Fraction(sum(minutes), 6 * len(minutes)) + Fraction(1, 2)) / 10 if minutes else None

    expected = {key: tuple(map(mean, zip(*rows))) for key, rows in groups.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in survey.time_use_by_diary_day(spark, sf001).collect()} == expected


def test_score_quartiles(spark, sf0001):
    points = spark.createDataFrame([(0, s) for s in (10, 0, 2, 1)] + [(threads.SPREAD, 5)], "x bigint, y bigint")
    got = {r["language"]: tuple(r)[1:] for r in threads.language_score_quantiles(points).collect()}
    assert got.pop("JavaScript") == (4, 0, 1, 4) and got.pop("Java") == (1, 5, 5, 5)
    assert len(got) == 13 and set(got.values()) == {(0, None, None, None)}
    assert postings.language_score_quantiles(spark, sf0001).count() == 15


def test_typed_records_are_nullable(spark, sf0001):
    for records in (survey.typed_summary(spark, sf0001), survey.time_use_grouped_typed(spark, sf0001)):
        assert all(field.nullable for field in records.schema)


def test_heavy_keys_among_far_more_than_are_tracked(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 50 == 0, "heavy").when(F.col("id") % 50 > 1, F.col("id").cast("string")).alias("ua"))
    found = sketches.heavy_hitters(rows, tracked=20_000).collect()
    assert [r["ua"] for r in found] == ["heavy"] and abs(found[0]["est_shows"] - 4000) <= 200


def test_participation_by_activity_and_sex(spark):
    columns = "tucaseid long, telfs int, tesex int, t0101 int, t5001 int"
    rows = [(1, 5, 1, 30, None), (1, 5, 1, 30, None), (2, 1, 1, 0, None), (3, 1, 2, None, 4), (4, 1, None, 10, 0)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cohorts.activity_participation(spark.createDataFrame(rows, columns)).collect()}
    assert got == {
        ("t0101", "male"): (2, 1, 0.5, 15.0, 30.0),
        ("t0101", "female"): (1, 1, 1.0, 10.0, 10.0),
        ("t5001", "male"): (0, 0, None, None, None),
        ("t5001", "female"): (2, 1, 0.5, 2.0, 4.0),
    }


def test_answers_per_language(spark, sf0001):
    columns = "posting_type int, id long, accepted_answer long, parent_id long, score int, tags string"
    rows = [
        (1, 1, 11, None, 0, "Java"), (1, 1, 11, None, 0, "Java"), (2, 11, None, 1, 5, None), (2, 12, None, 1, 5, None),
        (1, 2, 21, None, 0, "Java"), (2, 21, None, 2, 1, None), (2, 22, None, 2, 3, None),
        (1, 3, 11, None, 0, "Java"), (2, 31, None, 3, 1, None), (1, 4, None, None, 0, "Java"), (1, 5, None, None, 0, "java"),
    ]
    report = threads.language_answer_report(spark.createDataFrame(rows, columns))
    got = {r["language"]: tuple(r)[1:] for r in report.collect()}
    assert got.pop("Java") == (4, 3, 2, 1, 0.75, 0.5)
    assert len(got) == 14 and set(got.values()) == {(0, 0, 0, 0, None, None)}
    assert postings.language_answer_report(spark, sf0001).count() == 15


def test_platform_totals_add_up(spark, sf001):
    rows = clicks.platform_click_report(spark, sf001).collect()
    total = next(r for r in rows if r["platform"] is None)
    per_platform = [r for r in rows if r["platform"] is not None and r["day"] is None]
    per_day = [r for r in rows if r["day"] is not None]
    for part in (per_platform, per_day):
        assert sum(r["shows"] for r in part) == total["shows"] and sum(r["clicks"] for r in part) == total["clicks"]
    known = clicks.exclude_blocked_agents(spark, sf001).dropDuplicates(["imp_id"])
    assert total["shows"] == known.count() and total["agents"] == known.select("ua").dropna().distinct().count()
    assert "unknown" in {r["platform"] for r in per_platform} and all("(" not in r["platform"] for r in per_platform)
