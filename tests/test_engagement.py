"""Click-through operators on small hand-built logs, and the estimates against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.operators import engagement, sketches
from quarry.plans import clicks
from quarry.sources.impressions import split_impressions

from helpers import assert_same_rows, spark_rows


def _log(spark, rows):
    return spark.createDataFrame(rows, "ua string, is_click string")


def test_blocklist_keeps_null_and_exact_matches_only(spark):
    log = _log(spark, [("a", "1"), ("a ", "0"), (None, "1"), ("A", "1"), ("a", "1")])
    blocked = spark.createDataFrame([("a",), ("a",), (None,)], "ua string")
    kept = spark_rows(engagement.exclude_keys(log, blocked))
    assert_same_rows(kept, [("a ", "0"), (None, "1"), ("A", "1")])


def test_click_summary_reads_flags_leniently(spark):
    log = _log(spark, [("a", " 1"), ("a", "1.0"), ("a", "yes"), ("a", None), ("b", "2"), ("b", "0 "), ("c", "-")])
    got = spark_rows(engagement.click_summary(log))
    assert_same_rows(got, [("a", 4, 2.0), ("b", 2, 2.0), ("c", 1, 0.0)])


def test_half_share_small_case(spark):
    shows = [30, 29, 28, 27, 27, 26, 25, 25, 24, 23] + [22] * 12 + [15]
    summary = spark.createDataFrame([(f"k{i}", s, 0.0) for i, s in enumerate(shows)], "ua string, shows bigint, clicks double")
    rows = engagement.half_share_head(summary).orderBy(F.desc("shows"), "ua").collect()
    assert [r["cum_shows"] for r in rows] == [30, 59, 87, 141, 141, 167, 217, 217, 241, 264]
    assert {r["covered_shows"] for r in rows} == {264} and {r["total_shows"] for r in rows} == {543}


def test_half_share_empty_when_heaviest_group_exceeds_cut(spark):
    summary = spark.createDataFrame([("a", 5, 0.0), ("b", 5, 0.0)], "ua string, shows bigint, clicks double")
    assert engagement.half_share_head(summary).count() == 0


def test_cumulative_shows_matches_plain_window(spark, sf001):
    from pyspark.sql import Window

    summary = clicks.agent_click_summary(spark, sf001)
    plain = summary.withColumn("cum_shows", F.sum("shows").over(Window.orderBy(F.desc("shows"))))
    assert_same_rows(spark_rows(engagement.cumulative_shows(summary)), spark_rows(plain.select("ua", "shows", "clicks", "cum_shows")))


def test_top_by_ctr_orders_null_first_on_ties(spark):
    summary = spark.createDataFrame([(None, 10, 5.0), ("b", 10, 5.0), ("a", 10, 5.0), ("c", 6, 6.0)], "ua string, shows bigint, clicks double")
    rows = engagement.top_by_ctr(engagement.ctr_with_support(summary, 5), 3).orderBy("rank").collect()
    assert [(r["rank"], r["ua"]) for r in rows] == [(1, "c"), (2, None), (3, "a")]


def test_ingest_splits_every_id_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    parts = split_impressions(raw)
    clean_ids = {r[0] for r in parts.clean.select("imp_id").collect()}
    bad_ids = {r[0] for r in parts.quarantine.select("imp_id").collect()}
    assert not clean_ids & bad_ids
    assert clean_ids | bad_ids == {r[0] for r in raw.select("imp_id").distinct().collect()}
    assert parts.clean.count() == len(clean_ids) and parts.quarantine.count() == len(bad_ids)


def test_daily_distinct_estimates_within_five_percent(spark, sf001):
    est = {r["day"]: (r["distinct_agents"], r["impressions"]) for r in clicks.approx_daily_distinct_agents(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    exact = raw.groupBy(F.to_date("shown_at").alias("day")).agg(F.countDistinct("ua").alias("n"), F.count(F.lit(1)).alias("rows"))
    for r in exact.collect():
        got, rows = est[r["day"]]
        assert rows == r["rows"]
        assert abs(got - r["n"]) <= 0.05 * r["n"]


def test_heavy_hitters_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/ad_impressions.parquet").repartition(5)
    n = raw.count()
    got = {r["ua"]: r["est_shows"] for r in sketches.heavy_hitters(raw, "ua", 0.01).collect()}
    exact = {r["ua"]: r["count"] for r in raw.where("ua IS NOT NULL").groupBy("ua").count().collect()}
    for ua, c in exact.items():
        if c >= 0.01 * n:
            assert ua in got
        if c < 0.009 * n:
            assert ua not in got
    for ua, e in got.items():
        assert abs(e - exact[ua]) <= math.ceil(0.001 * n)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    blocked = spark.read.parquet(f"{sf001}/ua_blocklist.parquet")
    one = engagement.half_share_head(engagement.click_summary(engagement.exclude_keys(raw, blocked)))
    many = engagement.half_share_head(engagement.click_summary(engagement.exclude_keys(raw.repartition(13), blocked)))
    assert_same_rows(spark_rows(one), spark_rows(many))


def test_one_agent_with_a_third_of_rows(spark):
    from collections import Counter

    # Made-up log: one agent holds a third of the rows, the rest spread over many agents.
    rows = [("hot", "1" if i % 3 == 0 else "0") for i in range(10_000)]
    rows += [(f"a{i % 2_500}", "1" if i % 7 == 0 else "0") for i in range(20_000)]
    log = spark.createDataFrame(rows, "ua string, is_click string").repartition(16)
    shows = Counter(ua for ua, _ in rows)
    clicks = Counter(ua for ua, c in rows if c == "1")
    got = {r["ua"]: (r["shows"], r["clicks"]) for r in engagement.click_summary(log).collect()}
    assert got == {ua: (n, float(clicks[ua])) for ua, n in shows.items()}
    heavy = {r["ua"]: r["est_shows"] for r in sketches.heavy_hitters(log, "ua", 0.01).collect()}
    assert set(heavy) == {"hot"} and abs(heavy["hot"] - 10_000) <= 30
    half = engagement.half_share_head(engagement.click_summary(log)).collect()
    assert [r["ua"] for r in half] == ["hot"] and half[0]["total_shows"] == 30_000
