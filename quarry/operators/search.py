"""Full-text search: an index of every word, written once, and ranked answers from it.

The index has two tables. ``articles`` numbers the distinct articles in the order of title and text.
``words`` has a row for each word of each article, laid out by word, so a search reads only the
files that may hold its words. Words are the pieces between blanks, as in the term counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.terms import tokens
from quarry.sources.readers import parquet_sink

#: How fast further occurrences of a word stop to count, and how much long articles are toned down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _words() -> Column:
    return F.filter(tokens("text"), lambda word: word != "")


def write_search_index(articles: DataFrame, index_dir: str) -> None:
    """Index every word of ``(title, text)`` rows below ``index_dir``; equal articles count once."""
    spark = articles.sparkSession
    ordered = articles.select("title", "text").distinct().orderBy("title", "text")
    # The numbers rise along the sorted partitions, so they also settle ties by title and text.
    numbered = ordered.select(F.monotonically_increasing_id().alias("article"), "title", "text", F.size(_words()).alias("length"))
    parquet_sink(numbered, f"{index_dir}/articles")
    parquet_sink(word_counts(spark.read.parquet(f"{index_dir}/articles")), f"{index_dir}/words")


def word_counts(articles: DataFrame) -> DataFrame:
    """The ``occurrences`` of each word in each numbered article, sorted by word and article.

    Every word goes straight to its place in the sorted table and is counted there, so the words are
    shuffled once. A frequent word spreads over several partitions by article.
    """
    placed = articles.select(F.explode(_words()).alias("word"), "article", "length").repartitionByRange("word", "article")
    same = Window.partitionBy("word", "article").orderBy("length")
    occurrences = F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counted = placed.select("*", occurrences.alias("occurrences"), F.row_number().over(same).alias("nth"))
    return counted.where("nth = 1").drop("nth")


def search(spark: SparkSession, index_dir: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` articles that answer each query best: ``query``, ``rank``, ``title`` and ``score``.

    A query is a set of words, and an article matches with at least one of them. Rare words count
    more, as do several occurrences in a short article (BM25). Ties go by title, then by text. Only
    the index is read.
    """
    asked = [(query, word) for query in dict.fromkeys(queries) for word in dict.fromkeys(query.split(" ")) if word]
    articles = spark.read.parquet(f"{index_dir}/articles")
    total, mean_length = articles.agg(F.count(F.lit(1)), F.avg("length")).first()
    hits = spark.read.parquet(f"{index_dir}/words").where(F.col("word").isin(sorted({word for _, word in asked})))
    n = F.col("n_articles")
    rarity = F.log(1 + (total - n + 0.5) / (n + 0.5)).alias("rarity")
    known = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n_articles")).select("word", rarity)
    wanted = spark.createDataFrame(asked, "query string, word string").join(known, "word")
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    gain = F.col("rarity") * F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + damping)
    # One row per word of the queries, and below k rows per query: both bounded by the arguments.
    scored = hits.join(F.broadcast(wanted), "word").groupBy("query", "article").agg(F.round(F.sum(gain), 6).alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "article")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return articles.select("article", "title").join(F.broadcast(best), "article").select("query", "rank", "title", "score")
