"""Q&A jobs over raw posting lines (table ``posting_lines``): threads, points, k-means, profiles.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, sampling, threads
from quarry.operators.terms import LANGUAGES
from quarry.session import input_tag, keep, work_dir
from quarry.sources.postings import parse_postings
from quarry.sources.readers import parquet_sink, read_table

# Clustering settings: 45 clusters (three seeds per language), seed of the seeded hash order,
# stop when the summed squared centroid shift falls below 20, and at most 120 updates.
K = 45
SEED = 42
THRESHOLD = 20
MAX_UPDATES = 120


def _parsed(spark: SparkSession, tables_dir: str):
    return parse_postings(read_table(spark, tables_dir, "posting_lines"))


def ingest_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed postings of the accepted lines."""
    return _parsed(spark, tables_dir).postings


def rejected_posting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected posting lines with the broken rule."""
    return _parsed(spark, tables_dir).rejected


def split_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions by id and answers by parent."""
    return threads.split_postings(ingest_postings(spark, tables_dir))


def question_answer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question paired with each of its answers."""
    return threads.question_answer_pairs(ingest_postings(spark, tables_dir))


def grouped_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answered question with its answers gathered in one row."""
    return threads.grouped_postings(ingest_postings(spark, tables_dir))


def answer_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answered question with its answers in rows of bounded size, however popular it is."""
    return threads.grouped_postings_chunked(ingest_postings(spark, tables_dir))


def best_answer_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best answer score per answered question, floored at zero."""
    return threads.best_answer_score(ingest_postings(spark, tables_dir))


def tag_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored questions with a listed tag as points (tag position x spread, best score)."""
    return threads.tag_vectors(best_answer_score(spark, tables_dir))


def language_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the best answer score per listed language."""
    return threads.language_score_quantiles(tag_vectors(spark, tables_dir))


def language_answer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well questions get answered per listed language."""
    return threads.language_answer_report(ingest_postings(spark, tables_dir))


def uniform_sample_points(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """``k`` points drawn uniformly without replacement."""
    return sampling.uniform_sample(tag_vectors(spark, tables_dir), k, "qid", seed).select("qid", "x", "y")


def stratified_sample_points(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """The same number of points from each language stratum."""
    strata = [i * threads.SPREAD for i in range(len(LANGUAGES))]
    points = keep(tag_vectors(spark, tables_dir))  # read twice: to check the strata and to draw
    drawn = sampling.stratified_sample(points, k, strata, "x", "qid", seed)
    return drawn.select("qid", "x", "y")


def _points_and_seeds(spark: SparkSession, tables_dir: str):
    # Points feed the seeding, every iteration and the profile: compute them once.
    points = keep(tag_vectors(spark, tables_dir))
    seeds = clustering.collect_centroids(clustering.seed_points(points, K, LANGUAGES, threads.SPREAD, SEED))
    return points, seeds


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point labelled with its nearest seed centroid."""
    points, seeds = _points_and_seeds(spark, tables_dir)
    return clustering.kmeans_assign(points, seeds).select("qid", "x", "y", "cluster")


def kmeans_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One centroid update from the seeds."""
    points, seeds = _points_and_seeds(spark, tables_dir)
    fit = clustering.kmeans_fit(points, seeds, threshold=THRESHOLD, max_updates=1)
    return fit.trace_frame(spark).select(
        "cluster", "old_x", "old_y", F.col("new_x").alias("x"), F.col("new_y").alias("y")
    )


def _fit(spark: SparkSession, tables_dir: str):
    points, seeds = _points_and_seeds(spark, tables_dir)
    return points, clustering.kmeans_fit(points, seeds, THRESHOLD, MAX_UPDATES)


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centroids of integer k-means from the seeds, with the number of updates."""
    _, fit = _fit(spark, tables_dir)
    return fit.centroids_frame(spark)


def kmeans_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every centroid's old and new position and shift, per update."""
    _, fit = _fit(spark, tables_dir)
    return fit.trace_frame(spark)


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant language, share, size and exact median score of each final cluster."""
    points, fit = _fit(spark, tables_dir)
    return clustering.cluster_profile(points, fit.centroids)


def cluster_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per final cluster and language: the full mix behind each profile's dominant tag."""
    points, fit = _fit(spark, tables_dir)
    return clustering.cluster_tag_counts(points, fit.centroids)


def approx_cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster profile with an approximate median score."""
    points, fit = _fit(spark, tables_dir)
    return clustering.approx_cluster_profile(points, fit.centroids)


def posting_clusters_to(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole Q&A job over raw lines, writing quarantine, centroid trace and profile.

    The points are computed once and kept (checkpointed when a checkpoint folder is set), and
    seeding is validated before any output is written, so a tag with too few points fails the
    job without output.
    """
    parsed = parse_postings(lines)
    points = keep(threads.tag_vectors(threads.best_answer_score(parsed.postings)))
    seeds = clustering.collect_centroids(clustering.seed_points(points, K, LANGUAGES, threads.SPREAD, SEED))
    fit = clustering.kmeans_fit(points, seeds, THRESHOLD, MAX_UPDATES)
    parquet_sink(parsed.rejected, f"{out_dir}/quarantine")
    parquet_sink(fit.trace_frame(spark), f"{out_dir}/trace")
    parquet_sink(clustering.cluster_profile(points, fit.centroids), f"{out_dir}/profile")
    return spark.read.parquet(f"{out_dir}/profile")


def posting_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole Q&A clustering job over ``tables_dir``; returns the cluster profiles."""
    out = work_dir(spark, "posting_clusters_job", input_tag(tables_dir))
    return posting_clusters_to(spark, read_table(spark, tables_dir, "posting_lines"), out)
