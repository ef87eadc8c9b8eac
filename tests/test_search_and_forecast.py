"""Article search, the forecast of shows and the blocklist audit, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from quarry.operators import engagement
from quarry.operators.search import search, write_search_index
from quarry.plans import clicks
from quarry.sources.schemas import AD_IMPRESSIONS

from helpers import assert_same_rows, spark_rows

CUTOFF = clicks.CUTOFF


def test_searches_rank_by_rarity_length_and_title(spark, scratch_dir):
    articles = [("b", "rare common"), ("a", "rare common"), ("a", "rare common"), ("c", "rare common x x x x x x"), ("d", "common  common"), ("e", "")]
    articles += [("f", "common " + "y " * i) for i in range(5)]
    write_search_index(spark.createDataFrame(articles, "title string, text string"), f"{scratch_dir}/index")
    found = spark_rows(search(spark, f"{scratch_dir}/index", ["rare common", "rare rare", "absent", ""], k=4))
    titles = {q: [r[2] for r in sorted(found, key=lambda r: r[1]) if r[0] == q] for q in ("rare common", "rare rare")}
    assert titles == {"rare common": ["a", "b", "c", "d"], "rare rare": ["a", "b", "c"]}
    assert {r[0] for r in found} == set(titles)
    write_search_index(spark.createDataFrame([], "title string, text string"), f"{scratch_dir}/empty")
    assert search(spark, f"{scratch_dir}/empty", ["rare"]).count() == 0


def test_words_are_counted_where_they_are_stored(spark, scratch_dir):
    texts = ["a b a  a", "b", "", None, "common " * 50 + "a"]
    write_search_index(spark.createDataFrame([("t", t) for t in texts + texts] + [(None, "b b")], "title string, text string"), f"{scratch_dir}/index")
    articles = spark.read.parquet(f"{scratch_dir}/index/articles")
    expected = []
    for article, text in spark_rows(articles.select("article", "text")):
        words = [w for w in (text or "").split(" ") if w]
        expected += [(w, article, len(words), n) for w, n in Counter(words).items()]
    assert len(expected) == 6
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch_dir}/index/words")), expected)


def hourly_log(days, seed=3):
    """Shows that follow the hour of the day, with a busy agent and noise."""
    pick, rows = random.Random(seed), []
    for hour in range(-24 * days, 96):
        at = CUTOFF + dt.timedelta(hours=hour)
        for _ in range(pick.randrange(4) + 2 * (hour % 24)):
            shown = at + dt.timedelta(seconds=pick.randrange(3600))
            rows.append((len(rows), pick.choice(["busy", "busy", None, "blocked"]), "0", shown, shown + dt.timedelta(seconds=pick.randrange(9000))))
    return rows


def test_forecast_uses_nothing_after_the_cutoff(spark, scratch_dir):
    rows = hourly_log(9)
    blocked = spark.createDataFrame([("blocked",)], "ua string")
    report = lambda log, name: spark_rows(clicks.impression_forecast_to(spark, spark.createDataFrame(log, AD_IMPRESSIONS), blocked, f"{scratch_dir}/{name}"))
    full = report(rows + rows[:50], "full")
    early = report([r for r in rows if r[4] < CUTOFF], "early")
    assert len(full) == len({r[0] for r in full}) == 96
    assert {r[0]: r[2] for r in full} == {r[0]: r[2] for r in early}
    assert {r[1] for r in early} == {0}
    assert sum(r[1] for r in full) == sum(r[3] >= CUTOFF and r[1] != "blocked" for r in rows)
    error, naive_error = spark.read.parquet(f"{scratch_dir}/full/quality").first()
    assert error < naive_error
    assert {r[1:] for r in report([], "none")} == {(0, 0.0)}


def test_blocklist_audit_counts_near_misses_once(spark):
    agents = ["Bot", "bot", "bot ", " BOT", "bot\t", "Bót", None, "other", "other"]
    at = CUTOFF
    log = spark.createDataFrame([(i, ua, "0", at, at) for i, ua in enumerate(agents)] * 2, AD_IMPRESSIONS)
    lines = spark.createDataFrame([("Bot",), ("Bot",), ("BOT ",), ("other",), ("absent",)], "ua string")
    expected = [("Bot", 1, 3, 3), ("BOT ", 0, 3, 3), ("other", 2, 0, 0), ("absent", 0, 0, 0)]
    assert_same_rows(spark_rows(engagement.blocklist_audit(log, lines)), expected)
