"""Term mentions in articles: filters, counts, an inverted index and rankings.

A document mentions a term when its text, split on the space character alone, has a token
exactly equal to the term (case, punctuation, tabs and other white space stay part of tokens).
Every document is tokenised once; counts are aggregated map-side before any shuffle, and the
index is a long ``(term, document)`` table, because a common term's posting list is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import mentions_token

# The programming languages whose mentions are ranked, in their customary order.
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]


def clean_terms(terms: Sequence[str]) -> list[str]:
    """Terms de-duplicated in first-seen order; an empty term is an error."""
    out: list[str] = []
    for t in terms:
        if not t:
            raise ValueError("an empty term can never be a token")
        if t not in out:
            out.append(t)
    return out


def tokens(text: str | Column = "text") -> Column:
    """The text split on the space character alone (empty pieces included)."""
    return F.split(F.col(text) if isinstance(text, str) else text, " ", -1)


def matched_terms(terms: Sequence[str], text: str | Column = "text") -> Column:
    """The distinct listed terms that occur as tokens of the text."""
    return F.array_intersect(tokens(text), F.array(*[F.lit(t) for t in clean_terms(terms)]))


def term_filter(articles: DataFrame, term: str) -> DataFrame:
    """Articles mentioning ``term`` as a whole token; repeats kept."""
    return articles.where(mentions_token("text", term))


def term_doc_count(articles: DataFrame, term: str) -> DataFrame:
    """One row: ``term`` and the number of articles mentioning it (0 when none)."""
    return articles.agg(F.count_if(mentions_token("text", term)).alias("n_docs")).select(
        F.lit(term).alias("term"), "n_docs"
    )


def inverted_index(articles: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Long index: one ``(term, title, text)`` row per article and listed term it mentions."""
    return articles.select(
        F.explode(matched_terms(terms)).alias("term"), "title", "text"
    )


def term_pair_counts(articles: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Articles that mention both terms, for every unordered pair of different terms; 0 when none do."""
    listed = sorted(clean_terms(terms))
    pairs = [(a, b) for i, a in enumerate(listed) for b in listed[i + 1 :]]
    both = F.filter(
        F.flatten(F.transform("found", lambda a: F.transform("found", lambda b: F.struct(a.alias("a"), b.alias("b"))))),
        lambda pair: pair["a"] < pair["b"],
    )
    found = articles.select(matched_terms(listed).alias("found")).where(F.size("found") > 1)
    counts = found.select(F.inline(both)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    every = articles.sparkSession.createDataFrame(pairs, "term_a string, term_b string")
    joined = every.join(counts, (F.col("term_a") == F.col("a")) & (F.col("term_b") == F.col("b")), "left")
    return joined.select("term_a", "term_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_docs"))


def ranked(counts: DataFrame, key: str = "term", ascending: bool = False) -> DataFrame:
    """Add ``rank`` from 1 by ``n_docs`` (descending unless ``ascending``), ties by key."""
    by = F.col("n_docs").asc() if ascending else F.col("n_docs").desc()
    order = Window.orderBy(by, F.col(key).asc())
    return counts.select(F.row_number().over(order).cast("int").alias("rank"), key, "n_docs")


def popularity(articles: DataFrame, postings: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Every listed term with its articles and questions, its rank by each, and how far the ranks agree.

    Terms with equal counts share the mean of the places they take. ``rank_correlation`` is that of
    the two rankings; it is null when all terms tie in one of them.
    """
    asked = postings.where((F.col("posting_type") == 1) & F.col("tags").isin(clean_terms(terms)))
    questions = asked.groupBy(F.col("tags").alias("term")).agg(F.count_distinct("id").alias("n_questions"))
    counts = term_counts_all(articles, terms).join(questions, "term", "left").fillna(0, ["n_questions"])

    def mean_rank(count: str) -> Column:
        ties = F.count(F.lit(1)).over(Window.partitionBy(count))
        return F.rank().over(Window.orderBy(F.desc(count))) + (ties - 1) / F.lit(2.0)

    ranks = counts.withColumns({"docs_rank": mean_rank("n_docs"), "questions_rank": mean_rank("n_questions")})
    whole = Window.partitionBy()
    spread = F.stddev_pop("docs_rank").over(whole) * F.stddev_pop("questions_rank").over(whole)
    agreement = F.try_divide(F.covar_pop("docs_rank", "questions_rank").over(whole), spread)
    return ranks.select(
        "term", F.col("n_docs").cast("bigint"), "n_questions", "docs_rank", "questions_rank",
        F.when(agreement.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), agreement))).alias("rank_correlation"),
    )


def rank_terms_fused(articles: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Rank the mentioned terms straight from the articles: explode matches, count per term."""
    counts = (
        articles.select(F.explode(matched_terms(terms)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
    return ranked(counts)


def rank_terms_from_index(index: DataFrame) -> DataFrame:
    """Rank the terms of a long inverted index by their number of rows."""
    return ranked(index.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs")))


def term_counts_all(articles: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Mention counts for every listed term, zeros included, from a single aggregate.

    Each article is tokenised once; one ``count_if`` per term runs in the same pass, and the
    one-row result is unpivoted to ``(term, n_docs)``.
    """
    terms = clean_terms(terms)
    m = articles.select(matched_terms(terms).alias("m"))
    wide = m.agg(*[F.count_if(F.array_contains("m", F.lit(t))).alias(f"c{i}") for i, t in enumerate(terms)])
    pairs = ", ".join(f"{_sql_str(t)}, c{i}" for i, t in enumerate(terms))
    return wide.selectExpr(f"stack({len(terms)}, {pairs}) AS (term, n_docs)")


def rank_terms_all(articles: DataFrame, terms: Sequence[str] = LANGUAGES, ascending: bool = False) -> DataFrame:
    """Rank every listed term by mentioning articles, reporting zero counts too."""
    return ranked(term_counts_all(articles, terms), ascending=ascending)


def token_doc_frequency(articles: DataFrame) -> DataFrame:
    """Number of articles containing each distinct non-empty token."""
    distinct_tokens = F.array_distinct(F.filter(tokens("text"), lambda t: t != F.lit("")))
    return (
        articles.select(F.explode(distinct_tokens).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def approx_distinct_tokens(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: estimated number of distinct non-empty tokens and the exact number of articles."""
    distinct_tokens = F.array_distinct(F.filter(tokens("text"), lambda t: t != F.lit("")))
    exploded = articles.select(F.posexplode_outer(distinct_tokens).alias("pos", "token"))
    return exploded.agg(
        F.approx_count_distinct("token", rsd).alias("distinct_tokens"),
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("articles"),
    )


def terms_frame(spark: SparkSession, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """The listed terms as a one-column table."""
    schema = T.StructType([T.StructField("term", T.StringType(), False)])
    return spark.createDataFrame([(t,) for t in clean_terms(terms)], schema)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
