"""Q&A threads: questions, answers, pairs, gathered threads, best answer scores and points.

Answers are aggregated per parent before they meet their question, so a question that draws a
large share of all answers shuffles one partial row per task rather than all its answers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.terms import LANGUAGES

# Distance between neighbouring language positions on the x axis of the points.
SPREAD = 50_000


def questions(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("posting_type") == 1)


def answers(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("posting_type") == 2)


def split_postings(postings: DataFrame) -> DataFrame:
    """Questions keyed by their id and answers keyed by their parent; other types dropped."""
    is_q = F.col("posting_type") == 1
    return postings.where(F.col("posting_type").isin(1, 2)).select(
        F.when(is_q, F.col("id")).otherwise(F.col("parent_id")).alias("qid"),
        F.when(is_q, F.lit("question")).otherwise(F.lit("answer")).alias("kind"),
        "id",
        "score",
        "tags",
    )


def question_answer_pairs(postings: DataFrame) -> DataFrame:
    """One row per (question row, answer row) with the answer's parent equal to the question id."""
    q = questions(postings).select(F.col("id").alias("qid"), F.col("score").alias("question_score"), "tags")
    a = answers(postings).select(
        F.col("parent_id").alias("qid"), F.col("id").alias("answer_id"), F.col("score").alias("answer_score")
    )
    return q.join(a, "qid").select("qid", "question_score", "tags", "answer_id", "answer_score")


def _question_lines(postings: DataFrame) -> DataFrame:
    """Per question id: its number of lines and its tags (repeated lines are identical)."""
    return questions(postings).groupBy(F.col("id").alias("qid")).agg(
        F.count(F.lit(1)).alias("q_lines"), F.max("tags").alias("tags")
    )


def grouped_postings(postings: DataFrame) -> DataFrame:
    """Each answered question with all its answers as an array of ``(answer_id, score)``.

    Answers are gathered per parent first and then joined to the one-row-per-question side; a
    question whose line occurs ``n`` times repeats its answer list ``n`` times, as the pairs do.
    """
    gathered = answers(postings).groupBy(F.col("parent_id").alias("qid")).agg(
        F.collect_list(F.struct(F.col("id").alias("answer_id"), F.col("score").alias("score"))).alias("answers")
    )
    joined = _question_lines(postings).join(gathered, "qid")
    repeated = F.when(F.col("q_lines") == 1, F.col("answers")).otherwise(
        F.flatten(F.array_repeat("answers", F.col("q_lines").cast("int")))
    )
    return joined.select("qid", "tags", repeated.alias("answers"))


def grouped_postings_chunked(postings: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """``grouped_postings`` split into rows of about ``chunk_size`` answers: ``(qid, chunk, tags, answers)``.

    A question with ``n`` answers gets ``ceil(n / chunk_size)`` chunks, and each answer goes to
    the chunk picked by a hash of its id. The answers of a very popular question are therefore
    gathered by many tasks, never by one, and no array grows past a few times ``chunk_size``.
    The union of a question's chunks is the multiset of ``grouped_postings`` (a question whose
    line repeats repeats its answers in every chunk).
    """
    a = answers(postings).select(
        F.col("parent_id").alias("qid"), F.col("id").alias("answer_id"), F.col("score")
    )
    per_question = a.groupBy("qid").agg(F.count(F.lit(1)).alias("n"))
    chunks = F.greatest(F.ceil(F.col("n") / F.lit(chunk_size)), F.lit(1))
    salted = a.join(per_question, "qid").withColumn(
        "chunk", F.pmod(F.xxhash64("answer_id"), chunks).cast("int")
    )
    gathered = salted.groupBy("qid", "chunk").agg(
        F.collect_list(F.struct("answer_id", "score")).alias("answers")
    )
    joined = _question_lines(postings).join(gathered, "qid")
    repeated = F.when(F.col("q_lines") == 1, F.col("answers")).otherwise(
        F.flatten(F.array_repeat("answers", F.col("q_lines").cast("int")))
    )
    return joined.select("qid", "chunk", "tags", repeated.alias("answers"))


def best_answer_score(postings: DataFrame) -> DataFrame:
    """Highest answer score per answered question, floored at zero, with the question's tags."""
    best = answers(postings).groupBy(F.col("parent_id").alias("qid")).agg(F.max("score").alias("best"))
    return _question_lines(postings).join(best, "qid").select(
        "qid", "tags", F.greatest(F.col("best"), F.lit(0)).cast("int").alias("high_score")
    )


def tag_vectors(scored: DataFrame, tags: Sequence[str] = LANGUAGES, spread: int = SPREAD) -> DataFrame:
    """Points ``(x, y)``: tag position times ``spread`` and the best answer score.

    The tag must equal a listed tag exactly; unlisted, differently cased and null tags drop out.
    """
    pos = F.array_position(F.array(*[F.lit(t) for t in tags]), F.col("tags"))
    return scored.where(pos > 0).select(
        "qid",
        ((pos - 1) * F.lit(spread)).cast("bigint").alias("x"),
        F.col("high_score").cast("bigint").alias("y"),
    )


def language_score_quantiles(points: DataFrame, tags: Sequence[str] = LANGUAGES, spread: int = SPREAD) -> DataFrame:
    """Exact quartiles of the best answer score per listed tag, truncated to integers.

    Every tag has a row; one without questions has null quartiles.
    """
    per_tag = points.groupBy((F.col("x") / spread).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile("y", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    names = points.sparkSession.createDataFrame(list(enumerate(tags)), "position int, language string")
    quartiles = ("lower_quartile", "median_score", "upper_quartile")
    return names.join(per_tag, "position", "left").select(
        "language",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_questions"),
        *(F.get("q", F.lit(i)).cast("bigint").alias(name) for i, name in enumerate(quartiles)),
    )


def language_answer_report(postings: DataFrame, tags: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per listed tag: questions, answered and resolved ones, and how often the accepted answer is the best.

    A question is resolved when its accepted answer is one of its own. That answer is the best
    when no other answer of the question has a higher score. Repeated lines change nothing.
    """
    asked = postings.where("posting_type = 1").select(F.col("id").alias("qid"), "tags", "accepted_answer")
    given = postings.where("posting_type = 2").select(F.col("parent_id").alias("qid"), F.col("id").alias("answer"), "score")
    best = given.groupBy("qid").agg(F.max("score").alias("best"))
    own = given.groupBy("qid", "answer").agg(F.max("score").alias("score"))
    accepted = own.withColumnRenamed("answer", "accepted_answer")
    listed = asked.where(F.col("tags").isin(*tags)).distinct()
    matched = listed.join(best, "qid", "left").join(accepted, ["qid", "accepted_answer"], "left")
    per_question = matched.groupBy("tags", "qid").agg(
        F.max(F.col("best").isNotNull()).alias("answered"),
        F.max(F.col("score").isNotNull()).alias("resolved"),
        F.max(F.coalesce(F.col("score") >= F.col("best"), F.lit(False))).alias("best_accepted"),
    )
    counts = per_question.groupBy(F.col("tags").alias("language")).agg(
        F.count(F.lit(1)).alias("questions"), *(F.count_if(c).alias(c) for c in ("answered", "resolved", "best_accepted"))
    )
    names = postings.sparkSession.createDataFrame([(t,) for t in tags], "language string")
    filled = names.join(counts, "language", "left").na.fill(0)
    return filled.select(
        *filled.columns,
        F.try_divide(F.col("answered").cast("double"), F.col("questions")).alias("answered_share"),
        F.try_divide(F.col("best_accepted").cast("double"), F.col("resolved")).alias("best_share"),
    )
