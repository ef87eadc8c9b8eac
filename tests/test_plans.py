"""The physical plans have the shape that keeps the jobs scalable.

Each check reads the formatted plan: scans read only the needed columns, aggregations combine
map-side before the shuffle, top-k and per-group limits run inside each task, and the small
blocklist side is broadcast.
"""

from __future__ import annotations

import contextlib
import io

from quarry.operators.search import word_counts
from quarry.plans import articles, clicks, postings, survey


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_click_summary_prunes_and_combines_map_side(spark, sf001):
    plan = _plan(clicks.agent_click_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "ad_impressions" in line][0]
    assert "imp_id" not in scan and "shown_at" not in scan
    assert "partial_count" in plan and "partial_sum" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_top_agents_is_a_distributed_top_k(spark, sf001):
    plan = _plan(clicks.top_agents_by_ctr(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan


def test_stratified_draw_limits_before_the_shuffle(spark, sf001):
    plan = _plan(postings.stratified_sample_points(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_best_answer_aggregates_before_the_join(spark, sf001):
    plan = _plan(postings.best_answer_score(spark, sf001))
    join_at = plan.index("Join")
    assert "partial_max" in plan[join_at:]


def test_survey_reads_only_used_columns(spark, sf001):
    df = survey.time_use_grouped(spark, sf001)
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line][0]
    assert "t500101" not in scan and "tucaseid" not in scan


def test_term_counts_tokenise_once_per_article(spark, sf001):
    plan = _plan(articles.rank_terms_all(spark, sf001))
    assert plan.count("FileScan") == 1
    assert plan.count("array_intersect") == 1


def test_search_index_shuffles_its_words_once(spark):
    numbered = spark.createDataFrame([(1, "a b a", 3)], "article bigint, text string, length int")
    plan = _plan(word_counts(numbered))
    assert plan.count("Exchange") == plan.count("Sort ") == 1


def test_sessions_shuffle_impressions_once_and_slots_once(spark, sf001):
    assert _plan(clicks.agent_sessions(spark, sf001)).count("Exchange hashpartitioning") == 2
