"""Term mentions on small hand-built articles, and the rankings against each other."""

from __future__ import annotations

import pytest

from quarry.operators import terms
from quarry.plans import articles
from quarry.sources.articles import parse_articles

from helpers import assert_same_rows, spark_rows


def _articles(spark, texts):
    return spark.createDataFrame([(f"t{i}", t) for i, t in enumerate(texts)], "title string, text string")


def test_small_case_counts(spark):
    docs = _articles(spark, ["Java and Scala", "Java, java JavaScript", "Scala Scala\nJava"])
    ranked = spark_rows(terms.rank_terms_all(docs, ["Scala", "Java", "JavaScript", "Perl"]))
    assert_same_rows(ranked, [(1, "Scala", 2), (2, "Java", 1), (3, "JavaScript", 1), (4, "Perl", 0)])
    fused = spark_rows(terms.rank_terms_fused(docs, ["Scala", "Java", "JavaScript", "Perl"]))
    assert_same_rows(fused, [(1, "Scala", 2), (2, "Java", 1), (3, "JavaScript", 1)])


def test_ascending_ranking(spark):
    docs = _articles(spark, ["a b", "b"])
    rows = terms.rank_terms_all(docs, ["a", "b", "c"], ascending=True).orderBy("rank").collect()
    assert [(r["term"], r["n_docs"]) for r in rows] == [("c", 0), ("a", 1), ("b", 2)]


def test_empty_term_rejected(spark):
    with pytest.raises(ValueError):
        terms.term_filter(_articles(spark, ["x"]), "")


def test_repeated_terms_are_deduplicated(spark):
    docs = _articles(spark, ["x y"])
    assert spark_rows(terms.term_counts_all(docs, ["x", "x", "y"])) == [("x", 1), ("y", 1)]


def test_parser_positions_count_characters(spark):
    # Made-up dump lines: one with accented title, one without separator, one cut short.
    lines = spark.createDataFrame(
        [
            ("<page> <title>Çafé</title><text>body ü</text>  </page>",),
            ("<page> <title>Redirect</title>  </page>",),
            ("<page> <title>Cut</title><text>short",),
        ],
        "line string",
    )
    parsed = parse_articles(lines)
    assert spark_rows(parsed.articles) == [("Çafé", "body ü")]
    assert parsed.rejected.count() == 2


def test_index_ranking_equals_fused_and_nonzero_all(spark, sf001):
    from_index = spark_rows(articles.rank_terms_from_index(spark, sf001))
    fused = spark_rows(articles.rank_terms_fused(spark, sf001))
    nonzero = [r for r in spark_rows(articles.rank_terms_all(spark, sf001)) if r[2] > 0]
    assert_same_rows(from_index, fused)
    assert_same_rows(nonzero, fused)


def test_approx_distinct_tokens_within_five_percent(spark, sf001):
    got = articles.approx_distinct_tokens(spark, sf001).collect()[0]
    exact = articles.token_doc_frequency(spark, sf001).count()
    assert abs(got["distinct_tokens"] - exact) <= 0.05 * exact
    assert got["articles"] == articles.ingest_articles(spark, sf001).count()
