"""Click files, sessions, click prediction and stored daily summaries, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import engagement, sketches
from quarry.plans import clicks, streams
from quarry.sources.click_files import CSV_FORMAT, read_blocklist, read_click_log
from quarry.sources.schemas import AD_IMPRESSIONS

from helpers import assert_same_rows, spark_rows

START = dt.datetime(2026, 3, 2, 23, 0)
ODD_AGENTS = [
    None, "", " ", " a ", "a,b", '"', '""', 'say "x"', "back\\slash", '\\"', "two\nlines", "cr\rlf\r\n", "tab\t", "null",
    "\\N", "Ünï 数据 🙂", "'", "#no comment", "a;b|c", "\n", '",\n"',
]


def impressions(spark, rows):
    return spark.createDataFrame(rows, AD_IMPRESSIONS)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_click_files_keep_every_value(spark, scratch_dir, zone):
    at = START + dt.timedelta(microseconds=1)
    rows = [(i, ua, flag, at, at + dt.timedelta(seconds=i)) for i, ua in enumerate(ODD_AGENTS) for flag in ("1", " 1", "", None)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        log = impressions(spark, rows + rows[:3])
        log.repartition(5).write.options(**CSV_FORMAT).csv(f"{scratch_dir}/log")
        assert_same_rows(spark_rows(read_click_log(spark, f"{scratch_dir}/log")), spark_rows(log))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = ["a", "a ", " a", "", "a", "b\r", "数据", '"q"']
    spark.createDataFrame([(x,) for x in lines], "ua string").write.text(f"{scratch_dir}/blocklist")
    assert sorted(r[0] for r in read_blocklist(spark, f"{scratch_dir}/blocklist").collect()) == sorted(lines)


def busy_log(n=3000, seed=8):
    """A third of the rows come from one agent, and some gaps are exactly half an hour."""
    pick, rows, at = random.Random(seed), [], defaultdict(lambda: START)
    for i in range(n):
        ua = "busy" if i % 3 == 0 else pick.choice([None, "", "x", "y", "z"])
        at[ua] += dt.timedelta(minutes=pick.choice([0, 1, 5, 30, 45]), microseconds=pick.choice([0, 0, 1]))
        rows.append((i, ua, pick.choice(["1", "0", None, "junk"]), at[ua], at[ua] + dt.timedelta(seconds=pick.randrange(200_000))))
    return rows


def test_sessions_equal_a_loop_over_sorted_impressions(spark):
    rows, expected, by_agent = busy_log(), [], defaultdict(list)
    for _, ua, flag, shown, _ in rows:
        by_agent[ua].append((shown, float(flag == "1")))
    for ua, seen in by_agent.items():
        session = None
        for shown, click in sorted(seen):
            if session is None or shown - session[2] > dt.timedelta(minutes=30):
                session = [ua, shown, shown, 0, 0.0]
                expected.append(session)
            session[2], session[3], session[4] = shown, session[3] + 1, session[4] + click
    found = engagement.agent_sessions(impressions(spark, rows).repartition(6))
    assert_same_rows(spark_rows(found), [tuple(s) for s in expected])
    delivered_again = impressions(spark, rows + rows[::7] + rows[:20]).repartition(6)
    found = engagement.agent_sessions(delivered_again, copies_by="imp_id")
    assert_same_rows(spark_rows(found), [tuple(s) for s in expected])
    assert engagement.agent_sessions(impressions(spark, []), copies_by="imp_id").count() == 0


def test_predictions_learn_from_the_past_alone(spark, sf001, scratch_dir):
    log = spark.read.parquet(f"{sf001}/ad_impressions.parquet")
    blocked = spark.read.parquet(f"{sf001}/ua_blocklist.parquet")
    scored = clicks.click_prediction_to(spark, log, blocked, f"{scratch_dir}/a")
    quality = spark.read.parquet(f"{scratch_dir}/a/quality").first()
    assert quality["auc"] >= 0.65 and quality["log_loss"] < quality["constant_log_loss"]
    assert scored.where("probability <= 0 or probability >= 1 or probability is null").count() == 0
    # Other flags after the cutoff, and half of the scored rows, must not change a prediction.
    late = (F.col("shown_at") >= clicks.CUTOFF) | (F.col("logged_at") >= clicks.CUTOFF)
    changed = log.withColumn("is_click", F.when(late, "1").otherwise(F.col("is_click"))).where(~late | (F.col("imp_id") % 2 == 0))
    again = clicks.click_prediction_to(spark, changed, blocked, f"{scratch_dir}/b").withColumnRenamed("probability", "other")
    both = scored.join(again.select("imp_id", "other"), "imp_id")
    assert both.count() > 1000 and both.where("abs(probability - other) > 1e-12").count() == 0


def test_returning_agents_are_near_the_exact_overlap(spark, scratch_dir):
    rows, agents = [], defaultdict(set)
    for i in range(40_000):
        day, ua = i % 3, f"agent {(i * 7919) % 9000 + (i % 3) * 2500}" if i % 50 else ["", None][i // 50 % 2]
        shown = dt.datetime(2026, 3, 2 + day, 12)
        rows.append((i, ua, "0", shown, shown + dt.timedelta(days=i % 2)))
        if ua is not None:
            agents[shown.date()].add(ua)
    log, none = impressions(spark, rows), spark.createDataFrame([], "ua string")
    for label in ("b", "a", "b"):  # in any order, and one of them twice
        batch = log.where(F.col("imp_id") % 2 == "ab".index(label))
        stored = streams.fold_in_agents(batch, none, f"{scratch_dir}/agents", label)
    found = sketches.returning_keys(stored).collect()
    assert len(found) == 3
    for r in found:
        a, b = agents[r["day_a"]], agents[r["day_b"]]
        assert abs(r["agents_a"] - len(a)) <= 0.05 * len(a) and abs(r["agents_b"] - len(b)) <= 0.05 * len(b)
        assert abs(r["returning_agents"] - len(a & b)) <= 0.05 * len(a | b)


def test_delay_quantiles_keep_their_bound_and_earlier_days(spark, scratch_dir):
    pick, rows = random.Random(3), []
    for i in range(30_000):
        logged = dt.datetime(2026, 3, pick.choice([1, 2, 4, 12]), pick.randrange(24))
        rows.append((i, "x", "0", logged - dt.timedelta(microseconds=int(pick.lognormvariate(10, 3)) - 50), logged))
    log = impressions(spark, rows + rows[:500])
    early = spark_rows(clicks.delivery_delay_to(spark, log.where("logged_at < '2026-03-05'"), f"{scratch_dir}/days"))
    found = clicks.delivery_delay_to(spark, log.where("logged_at >= '2026-03-05'"), f"{scratch_dir}/days").collect()
    assert len(found) == 12 and set(early) <= {tuple(r) for r in found}
    for r in found:
        first = r["day"] - dt.timedelta(days=r["span_days"] - 1)
        delays = [(logged - shown) // dt.timedelta(microseconds=1) for *_, shown, logged in rows if first <= logged.date() <= r["day"]]
        assert r["impressions"] == len(delays)
        for p, v in ((0.5, r["median_delay"]), (0.95, r["p95_delay"]), (0.99, r["p99_delay"])):
            assert sum(d < v for d in delays) <= (p + 0.005) * len(delays)
            assert sum(d <= v for d in delays) >= (p - 0.005) * len(delays)
