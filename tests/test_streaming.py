"""Streaming and merge jobs resume across restarts and never count a row twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import engagement
from quarry.operators import terms as TR
from quarry.operators import threads
from quarry.sources.articles import parse_articles
from quarry.sources.postings import parse_postings
from quarry.sources.schemas import AD_IMPRESSIONS, LINES
from quarry.streaming import jobs
from quarry.streaming.upsert import ChangelogTable, VersionedTable
from quarry.plans import streams

from helpers import assert_same_rows, spark_rows


def _land(df, folder, name, part):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet", f"part={part}"))


@pytest.mark.parametrize("files_per_trigger", [1, 5])
def test_agent_summary_counts_late_and_redelivered_impressions(spark, sf001, scratch_dir, files_per_trigger):
    """Later files hold older arrivals and copies of earlier ones; the stream restarts in between."""
    raw = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    blocklist = spark.read.parquet(f"{sf001}/ua_blocklist.parquet")
    day = F.to_date("logged_at")
    days = sorted((r[0] for r in raw.select(day).distinct().collect()), reverse=True)
    landing = os.path.join(scratch_dir, "landing")
    store = VersionedTable(os.path.join(scratch_dir, "store"))

    def run():
        stream = jobs.stream_table(spark, landing, "ad_impressions", AD_IMPRESSIONS, files_per_trigger)
        writer = streams.agent_summary_writer(spark, store, blocklist)
        jobs.run_available(stream, os.path.join(scratch_dir, "ckpt"), "append", writer)

    half = len(days) // 2
    _land(raw.where(day.isin(days[:half])), landing, "ad_impressions", 0)
    run()
    _land(raw.where(day.isin(days[half:])), landing, "ad_impressions", 1)
    _land(raw.where(day == F.lit(days[0])), landing, "ad_impressions", 2)
    run()
    run()
    expected = engagement.click_summary(engagement.exclude_keys(raw.dropDuplicates(["imp_id"]), blocklist))
    got = streams.stored_summary(spark, store)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def _count_hours(spark, store, scratch_dir, files_per_trigger=256):
    """Run the hourly stream over what has landed; returns the rows of the final table."""
    landing, final = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "final")
    stream = jobs.stream_table(spark, landing, "ad_impressions", AD_IMPRESSIONS, files_per_trigger)
    writer = streams.hourly_window_writer(spark, store, final)
    jobs.run_available(stream, os.path.join(scratch_dir, "ckpt"), "append", writer)
    return ChangelogTable(final, ["window_start"])


def test_an_impression_delayed_by_exactly_the_limit_counts(spark, scratch_dir):
    row = "timestamp'2026-03-02 {}'"
    landing, store = os.path.join(scratch_dir, "landing"), VersionedTable(os.path.join(scratch_dir, "store"))
    shown = [("12:00:00", "12:00:00"), ("06:00:00", "12:00:00"), ("05:59:59", "12:00:00")]
    for i, (at, logged) in enumerate(shown):
        times = f"{row.format(at)} shown_at, {row.format(logged)} logged_at"
        _land(spark.sql(f"select {i}L imp_id, 'a' ua, '1' is_click, {times}"), landing, "ad_impressions", i)
        _count_hours(spark, store, scratch_dir)
    hours = streams.stored_hours(spark, store).collect()
    assert sorted((r["window_start"].hour, r["shows"]) for r in hours) == [(6, 1), (12, 1)]


def test_many_merges_leave_few_folders_to_read(spark, scratch_dir):
    """Nine batches with copies of earlier ids; with two versions per span, at most three are read."""
    store = VersionedTable(os.path.join(scratch_dir, "store"), fanout=2)
    blocklist = spark.createDataFrame([("bad",)], "ua string")
    at = "timestamp'2026-03-01 10:00:00' + make_dt_interval(imp_id % 2) logged_at"
    for i in range(1, 10):
        ids = spark.range(3 * i - 1, 3 * i + 3).selectExpr("id imp_id", "if(id % 5 = 0, 'bad', 'a') ua", "'1' is_click")
        assert streams.merge_impressions(spark, store, ids.where("imp_id >= 3").selectExpr("*", at), blocklist, str(i))
        latest = 3 * i + 2
        counted = sum(n % 5 != 0 for n in range(3, latest + 1))
        assert [r["shows"] for r in streams.stored_summary(spark, store).collect()] == [counted]
        assert len(store._cover(i)) <= 3
    assert store._cover(9) == [9, 8] and store.superseded(spark) == [1, 2, 3, 4, 5, 6, 7]
    # A merge that died before it was recorded is written again.
    spark.range(5).selectExpr("id imp_id", "current_date() day").write.parquet(f"{store.path}/seen/version=10")
    assert store.read(spark, "seen", streams.SEEN_SCHEMA).select("imp_id").distinct().count() == 27


def test_best_answers_survive_restart(spark, sf001, scratch_dir):
    """Lines land in two parts, answers before their questions, and the job is called after each."""
    lines = spark.read.parquet(f"{sf001}/posting_lines.parquet")
    landing = os.path.join(scratch_dir, "landing")
    question = F.col("line").startswith("1,")
    _land(lines.where(~question), landing, "posting_lines", 0)
    assert streams.streaming_best_answers(spark, landing).count() == 0
    _land(lines.where(question), landing, "posting_lines", 1)
    got = spark_rows(streams.streaming_best_answers(spark, landing))
    expected = threads.best_answer_score(parse_postings(lines).postings).select("qid", "tags", "high_score")
    assert_same_rows(got, spark_rows(expected))
    assert_same_rows(spark_rows(streams.streaming_best_answers(spark, landing)), got)


def test_compacted_changelog_keeps_the_newest_rows_and_skips_old_batches(spark, scratch_dir):
    table = ChangelogTable(os.path.join(scratch_dir, "table"), ["k"], compact_every=3)
    expected = {}
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 5, 6]:  # a batch that comes again replaces itself
        changed = {batch_id % 4: batch_id, 10 + batch_id: batch_id}
        expected |= changed
        table.write_batch(spark.createDataFrame(list(changed.items()), "k int, v int"), batch_id)
        assert dict(map(tuple, table.read(spark).collect())) == expected
    later = ChangelogTable(table.path, ["k"])
    rows = later._since_whole(spark, spark.read.parquet(table.path))
    assert {r["batch_id"] for r in rows.select("batch_id").distinct().collect()} == {5, 6}
    table.write_batch(spark.createDataFrame([], "k int, v int"), 7)
    assert dict(map(tuple, table.read(spark).collect())) == expected


def test_term_counts_survive_restart(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/article_dump.parquet")
    landing = os.path.join(scratch_dir, "landing")
    totals = ChangelogTable(os.path.join(scratch_dir, "totals"), ["term"])
    ckpt = os.path.join(scratch_dir, "ckpt")
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=3)

    def run():
        stream = jobs.stream_table(spark, landing, "article_dump", LINES, max_files_per_trigger=1)
        writer = jobs.term_count_writer(spark, totals, os.path.join(scratch_dir, "quarantine"), TR.LANGUAGES)
        jobs.run_available(stream, ckpt, "append", writer)

    _land(parts[0], landing, "article_dump", 0)
    run()
    _land(parts[1], landing, "article_dump", 1)
    _land(parts[2], landing, "article_dump", 2)
    run()
    got = totals.read(spark).where("n_docs > 0")
    expected = TR.rank_terms_fused(parse_articles(lines).articles).select("term", "n_docs")
    assert_same_rows(spark_rows(got), spark_rows(expected))
    rejected = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count()
    assert rejected == parse_articles(lines).rejected.count()


def test_merge_is_idempotent(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    blocklist = spark.read.parquet(f"{sf001}/ua_blocklist.parquet")
    store = VersionedTable(os.path.join(scratch_dir, "store"))
    day = F.to_date("logged_at")
    first = sorted(r[0] for r in raw.select(day).distinct().collect())[0]
    batch = raw.where(day == F.lit(first))
    assert streams.merge_impressions(spark, store, batch, blocklist, str(first))
    before = spark_rows(streams.stored_summary(spark, store))
    assert not streams.merge_impressions(spark, store, batch, blocklist, str(first))
    after = spark_rows(streams.stored_summary(spark, store))
    assert_same_rows(after, before)
    expected = engagement.click_summary(engagement.exclude_keys(batch.dropDuplicates(["imp_id"]), blocklist))
    assert_same_rows(after, spark_rows(expected))


def test_index_merge_is_order_independent(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/article_dump.parquet")
    a, b = lines.randomSplit([1.0, 1.0], seed=5)
    one = VersionedTable(os.path.join(scratch_dir, "one"))
    two = VersionedTable(os.path.join(scratch_dir, "two"))
    streams.merge_articles(spark, one, a, "a")
    streams.merge_articles(spark, one, b, "b")
    streams.merge_articles(spark, one, a, "a again")
    streams.merge_articles(spark, two, lines, "all")
    assert_same_rows(
        spark_rows(one.read(spark, "index", streams.INDEX_SCHEMA)),
        spark_rows(two.read(spark, "index", streams.INDEX_SCHEMA)),
    )


def test_hourly_windows_emit_closed_hours_once(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    day = F.to_date("logged_at")
    days = sorted(r[0] for r in raw.select(day).distinct().collect())
    for i, d in enumerate(days):
        _land(raw.where(day == F.lit(d)), os.path.join(scratch_dir, "landing"), "ad_impressions", i)
    store = VersionedTable(os.path.join(scratch_dir, "store"), fanout=3)
    emitted = spark.read.parquet(_count_hours(spark, store, scratch_dir, 3).path)
    assert emitted.count() == emitted.select("window_start").distinct().count() > 0
    every = {r["window_start"]: (r["shows"], r["clicks"]) for r in streams.stored_hours(spark, store).collect()}
    for r in emitted.collect():
        assert every[r["window_start"]] == (r["shows"], r["clicks"])
    once = raw.dropDuplicates(["imp_id"]).where("logged_at <= shown_at + INTERVAL 6 HOURS")
    expected = once.groupBy(F.window("shown_at", "1 hour").start.alias("window_start")).count()
    assert {r[0]: r[1] for r in expected.collect()} == {k: v[0] for k, v in every.items()}


def test_hourly_windows_count_files_that_land_out_of_order(spark, scratch_dir):
    store = VersionedTable(os.path.join(scratch_dir, "store"))
    for part, (day, ids) in enumerate([(9, [1]), (2, [2, 3]), (5, [4]), (2, [3, 5])]):
        at = f"timestamp'2026-03-0{day} 10:30:00'"
        rows = spark.sql(f"select explode(array({', '.join(f'{i}L' for i in ids)})) imp_id, 'a' ua, '1' is_click")
        _land(rows.selectExpr("*", f"{at} shown_at", f"{at} logged_at"), os.path.join(scratch_dir, "landing"), "ad_impressions", part)
    emitted = _count_hours(spark, store, scratch_dir, 1).read(spark).collect()
    counts = {r["window_start"].day: (r["shows"], r["clicks"]) for r in streams.stored_hours(spark, store).collect()}
    assert counts == {2: (3, 3.0), 5: (1, 1.0), 9: (1, 1.0)}
    assert {r["window_start"].day: r["shows"] for r in emitted} == {2: 3, 5: 1}
