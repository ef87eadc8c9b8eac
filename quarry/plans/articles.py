"""Article jobs over the one-page-per-line encyclopedia dump (table ``article_dump``).

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import terms as T
from quarry.operators.search import search, write_search_index
from quarry.session import input_tag, work_dir
from quarry.sources.articles import parse_articles
from quarry.sources.postings import parse_postings
from quarry.sources.readers import parquet_sink, read_table

DEFAULT_TERM = "Java"
SEARCHES = ["Java language", "Python code released", "Scala Haskell", "C++ system program", "version 数据"]


def _parsed(spark: SparkSession, tables_dir: str):
    return parse_articles(read_table(spark, tables_dir, "article_dump"))


def ingest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted dump lines as ``(title, text)``."""
    return _parsed(spark, tables_dir).articles


def rejected_article_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines the parser rejects, verbatim."""
    return _parsed(spark, tables_dir).rejected


def term_filter(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Articles mentioning ``term`` as a whole space-delimited token."""
    return T.term_filter(ingest_articles(spark, tables_dir), term)


def term_doc_count(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Number of articles mentioning ``term``."""
    return T.term_doc_count(ingest_articles(spark, tables_dir), term)


def term_pair_counts(spark: SparkSession, tables_dir: str, terms: Sequence[str] = T.LANGUAGES) -> DataFrame:
    """Articles that mention each pair of listed terms: which languages are written about together."""
    return T.term_pair_counts(ingest_articles(spark, tables_dir), terms)


def inverted_index(spark: SparkSession, tables_dir: str, terms: Sequence[str] = T.LANGUAGES) -> DataFrame:
    """Long inverted index of the listed terms."""
    return T.inverted_index(ingest_articles(spark, tables_dir), terms)


def rank_terms_all(
    spark: SparkSession, tables_dir: str, terms: Sequence[str] = T.LANGUAGES, ascending: bool = False
) -> DataFrame:
    """Every listed term ranked by mentioning articles, zeros included."""
    return T.rank_terms_all(ingest_articles(spark, tables_dir), terms, ascending)


def rank_terms_from_index(spark: SparkSession, tables_dir: str, terms: Sequence[str] = T.LANGUAGES) -> DataFrame:
    """Terms of the inverted index ranked by their article counts."""
    return T.rank_terms_from_index(inverted_index(spark, tables_dir, terms))


def rank_terms_fused(spark: SparkSession, tables_dir: str, terms: Sequence[str] = T.LANGUAGES) -> DataFrame:
    """Mentioned terms ranked straight from the articles."""
    return T.rank_terms_fused(ingest_articles(spark, tables_dir), terms)


def token_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency of every token of the corpus."""
    return T.token_doc_frequency(ingest_articles(spark, tables_dir))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size and exact article count."""
    return T.approx_distinct_tokens(ingest_articles(spark, tables_dir))


def term_ranking_to(
    spark: SparkSession, lines: DataFrame, out_dir: str, terms: Sequence[str] = T.LANGUAGES
) -> DataFrame:
    """The whole article job over raw dump lines, writing quarantine, index and ranking.

    The index is written first; the ranking is then counted from the stored index and completed
    with zero rows for unmentioned terms, so the article text is tokenised only once.
    """
    terms = T.clean_terms(terms)
    parsed = parse_articles(lines)
    parquet_sink(parsed.rejected, f"{out_dir}/quarantine")
    parquet_sink(T.inverted_index(parsed.articles, terms), f"{out_dir}/index")
    index = spark.read.parquet(f"{out_dir}/index")
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    all_terms = F.broadcast(T.terms_frame(spark, terms))
    complete = all_terms.join(counts, "term", "left").select(
        "term", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs")
    )
    parquet_sink(T.ranked(complete), f"{out_dir}/ranking")
    return spark.read.parquet(f"{out_dir}/ranking")


def term_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole article job over ``tables_dir``; returns the ranking of the listed terms."""
    out = work_dir(spark, "term_ranking_job", input_tag(tables_dir))
    return term_ranking_to(spark, read_table(spark, tables_dir, "article_dump"), out)


def language_popularity_to(spark: SparkSession, dump: DataFrame, postings: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the popularity of every listed language by articles and by questions."""
    report = T.popularity(parse_articles(dump).articles, parse_postings(postings).postings)
    parquet_sink(report, f"{out_dir}/popularity")
    return spark.read.parquet(f"{out_dir}/popularity")


def language_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages ranked by articles and by questions, with the agreement of both rankings."""
    out = work_dir(spark, "language_popularity_job", input_tag(tables_dir))
    return language_popularity_to(
        spark, read_table(spark, tables_dir, "article_dump"), read_table(spark, tables_dir, "posting_lines"), out
    )


def article_search_to(
    spark: SparkSession, lines: DataFrame, out_dir: str, queries: Sequence[str] = SEARCHES, k: int = 10
) -> DataFrame:
    """Index raw dump lines below ``out_dir`` and answer ``queries`` from the written index.

    Later searches need no dump: ``search(spark, f"{out_dir}/index", [...])``.
    """
    write_search_index(parse_articles(lines).articles, f"{out_dir}/index")
    return search(spark, f"{out_dir}/index", queries, k)


def article_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best articles for each of a few searches."""
    out = work_dir(spark, "article_search_job", input_tag(tables_dir))
    return article_search_to(spark, read_table(spark, tables_dir, "article_dump"), out)
