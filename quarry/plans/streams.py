"""Incremental jobs: streaming summaries and idempotent batch merges.

Each public function takes ``(spark, tables_dir)``, processes the table in ``tables_dir`` as the
incremental input (a stream source, or daily / whole-table merge batches) and returns the
resulting keyed table. State and outputs live below the shared work folder, one set per input
folder, so calling a job again resumes from its progress and adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import utc_date
from quarry.operators import clustering, engagement, sketches
from quarry.operators import terms as TR
from quarry.operators import threads
from quarry.session import input_tag, keep, work_dir
from quarry.sources.articles import parse_articles
from quarry.sources.readers import read_table
from quarry.sources.schemas import AD_IMPRESSIONS, LINES
from quarry.streaming import jobs
from quarry.streaming.upsert import ChangelogTable, VersionedTable


SUMMARY_SCHEMA = "ua string, shows bigint, clicks double"
SEEN_SCHEMA = "imp_id bigint, day date"
HOURS_SCHEMA = "window_start timestamp, shows bigint, clicks double, newest_shown timestamp"


def _dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return work_dir(spark, job, input_tag(tables_dir))


def _store_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of a job on a ``VersionedTable`` whose versions hold increments.

    Folders of jobs that stored whole summaries are left alone; such a job starts afresh.
    """
    return work_dir(spark, job, input_tag(tables_dir), "increments")


def _added_up(summary: DataFrame) -> DataFrame:
    return summary.groupBy("ua").agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"))


def _hours_added_up(hours: DataFrame) -> DataFrame:
    return hours.groupBy("window_start").agg(
        F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"), F.max("newest_shown").alias("newest_shown")
    )


def stored_summary(spark: SparkSession, store: VersionedTable) -> DataFrame:
    """Shows and clicks per agent over all merged impressions."""
    return _added_up(store.read(spark, "summary", SUMMARY_SCHEMA))


def stored_hours(spark: SparkSession, store: VersionedTable) -> DataFrame:
    """Shows and clicks per hour of display over all merged impressions."""
    return _hours_added_up(store.read(spark, "hours", HOURS_SCHEMA))


def agent_summary_writer(
    spark: SparkSession, store: VersionedTable, blocklist: DataFrame
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that folds each micro-batch into the stored per-agent summary.

    Impressions count however late they arrive and however the files are ordered. Copies are told
    by the stored ids, so a redelivery or a replayed batch changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_impressions(spark, store, batch, blocklist, f"batch {batch_id}")

    return write


def streaming_agent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-agent shows and clicks kept current from the streamed impression log."""
    out = _store_dir(spark, "streaming_agent_summary", tables_dir)
    store = VersionedTable(f"{out}/store")
    impressions = jobs.stream_table(spark, tables_dir, "ad_impressions", AD_IMPRESSIONS)
    writer = agent_summary_writer(spark, store, read_table(spark, tables_dir, "ua_blocklist"))
    jobs.run_available(impressions, f"{out}/_checkpoint", "append", writer)
    return stored_summary(spark, store)


def hourly_window_writer(
    spark: SparkSession, store: VersionedTable, final_path: str, lateness_hours: int = 6
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body for hourly windows: add new impressions to their hours, then emit closed ones.

    Copies are told by the stored ids. The stream itself thus keeps no state, however long it runs.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = unseen_impressions(spark, store, jobs.impressions_in_time(batch, lateness_hours))
        if new.take(1):
            parts = {"hours": jobs.hourly_counts(new), "seen": new.select("imp_id", "day")}
            store.commit(spark, parts, f"batch {batch_id}", {"seen": ["day"]}, {"hours": _hours_added_up})
        jobs.emit_closed_hours(stored_hours(spark, store), batch_id, final_path, lateness_hours)

    return write


def hourly_impression_windows(spark: SparkSession, tables_dir: str, lateness_hours: int = 6) -> DataFrame:
    """Hourly shows and clicks by display time from the streamed log, late impressions dropped.

    Closed hours are emitted into ``final/``, again only if a file out of order changes them. The
    returned table also holds the hours that are still open, with their counts so far.
    """
    out = _store_dir(spark, "hourly_impression_windows", tables_dir)
    store = VersionedTable(f"{out}/store")
    impressions = jobs.stream_table(spark, tables_dir, "ad_impressions", AD_IMPRESSIONS)
    writer = hourly_window_writer(spark, store, f"{out}/final", lateness_hours)
    jobs.run_available(impressions, f"{out}/_checkpoint", "append", writer)
    return stored_hours(spark, store).select("window_start", "shows", "clicks")


def unseen_impressions(spark: SparkSession, store: VersionedTable, batch: DataFrame) -> DataFrame:
    """The impressions of a batch that were not merged before, once each, with their arrival ``day``.

    The remembered ids are stored by arrival day; copies share their arrival time, so only the
    folders of the batch's own days are read.
    """
    columns = [c for c in ("imp_id", "ua", "is_click", "shown_at") if c in batch.columns]
    batch = batch.select(*columns, utc_date("logged_at").alias("day")).dropDuplicates(["imp_id"])
    days = [r[0] for r in batch.select("day").distinct().collect()]
    seen = store.read(spark, "seen", SEEN_SCHEMA).where(F.col("day").isin(days))
    return keep(batch.join(seen.select("imp_id"), "imp_id", "left_anti"))


def merge_impressions(
    spark: SparkSession, store: VersionedTable, batch: DataFrame, blocklist: DataFrame, label: str
) -> bool:
    """Fold one batch of impressions into the stored per-agent summary; False when nothing was new.

    Impressions already merged are skipped, so merging a batch again changes nothing. Only the counts
    that the batch adds are written.
    """
    new = unseen_impressions(spark, store, batch)
    if not new.take(1):
        return False
    # Written straight from the shuffles, so adaptive execution sizes the output files.
    parts = {"summary": engagement.click_summary(engagement.exclude_keys(new, blocklist)), "seen": new.select("imp_id", "day")}
    store.commit(spark, parts, label, {"seen": ["day"]}, {"summary": _added_up})
    return True


def _daily_batches(impressions: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """The impressions of every UTC arrival date, oldest first."""
    for day in sorted(r[0] for r in impressions.select(utc_date("logged_at").alias("d")).distinct().collect()):
        start = datetime.combine(day, time(), timezone.utc)
        # A plain range on the stored column reaches the Parquet scan.
        yield day, impressions.where((F.col("logged_at") >= start) & (F.col("logged_at") < start + timedelta(days=1)))


def merge_agent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the impression log day by day (UTC arrival date) into a stored per-agent summary."""
    store = VersionedTable(_store_dir(spark, "merge_agent_summary", tables_dir))
    impressions = read_table(spark, tables_dir, "ad_impressions")
    blocklist = read_table(spark, tables_dir, "ua_blocklist")
    for day, batch in _daily_batches(impressions):
        merge_impressions(spark, store, batch, blocklist, str(day))
    return stored_summary(spark, store)


def fold_in_agents(batch: DataFrame, blocklist: DataFrame, path: str, label: str) -> DataFrame:
    """Store sketches of a batch's agents per day of display, and return those of all batches.

    Late impressions thus add to the day they were shown. A batch that comes again replaces its own
    sketches, and no earlier impression is read.
    """
    shown = sketches.daily_agent_sketches(engagement.exclude_keys(batch, blocklist))
    shown.write.mode("overwrite").parquet(f"{path}/batch={label}")
    return batch.sparkSession.read.schema("day date, agents binary").parquet(path)


def returning_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated agents of any two days and of both, from summaries stored day by day."""
    path = _dir(spark, "returning_agents", tables_dir)
    blocklist = read_table(spark, tables_dir, "ua_blocklist")
    stored = spark.createDataFrame([], "day date, agents binary")
    for day, batch in _daily_batches(read_table(spark, tables_dir, "ad_impressions")):
        stored = fold_in_agents(batch, blocklist, path, str(day))
    return sketches.returning_keys(stored)


INDEX_SCHEMA = "term string, title string"


def merge_articles(
    spark: SparkSession, store: VersionedTable, lines: DataFrame, label: str, terms: Sequence[str] = TR.LANGUAGES
) -> bool:
    """Add the (term, title) pairs of a batch of dump lines that the stored index lacks."""
    pairs = TR.inverted_index(parse_articles(lines).articles, terms).select("term", "title").distinct()
    existing = store.read(spark, "index", INDEX_SCHEMA)
    new = pairs.join(existing, ["term", "title"], "left_anti")
    if not new.take(1):
        return False
    store.commit(spark, {"index": new}, label)
    return True


def merge_term_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the dump into a stored (term, title) index; a rerun adds nothing."""
    store = VersionedTable(_store_dir(spark, "merge_term_index", tables_dir))
    merge_articles(spark, store, read_table(spark, tables_dir, "article_dump"), "article_dump")
    return store.read(spark, "index", INDEX_SCHEMA)


def streaming_term_counts(spark: SparkSession, tables_dir: str, terms: Sequence[str] = TR.LANGUAGES) -> DataFrame:
    """Listed-term article counts kept current from streamed dump lines."""
    out = _dir(spark, "streaming_term_counts", tables_dir)
    totals = ChangelogTable(f"{out}/totals", ["term"])
    lines = jobs.stream_table(spark, tables_dir, "article_dump", LINES)
    writer = jobs.term_count_writer(spark, totals, f"{out}/quarantine", terms)
    jobs.run_available(lines, f"{out}/_checkpoint", "append", writer)
    latest = totals.read(spark, "term string, n_docs bigint")
    return latest.where(F.col("n_docs") > 0).select("term", "n_docs")


def streaming_best_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best answer score per answered question kept current from streamed posting lines."""
    out = _dir(spark, "streaming_best_answers", tables_dir)
    lines = jobs.stream_table(spark, tables_dir, "posting_lines", LINES)
    parsed = jobs.parsed_posting_stream(lines)
    jobs.run_available(parsed.rejected, f"{out}/_quarantine_checkpoint", "append", sink_path=f"{out}/quarantine")
    table = ChangelogTable(f"{out}/threads", ["qid"])
    jobs.run_available(jobs.best_answer_plan(parsed.postings), f"{out}/_checkpoint", "update", table.write_batch)
    return _answered(table.read(spark, "qid bigint, has_question int, tags string, best int"))


def _answered(current: DataFrame) -> DataFrame:
    """Questions that have an answer, with their best score, floored at zero."""
    return current.where(F.col("has_question").isNotNull() & F.col("best").isNotNull()).select(
        "qid", "tags", F.greatest(F.col("best"), F.lit(0)).cast("int").alias("high_score")
    )


CENTROIDS_SCHEMA = "cluster int, x bigint, y bigint"


def cluster_writer(
    spark: SparkSession, answered: ChangelogTable, centroids: ChangelogTable, k: int = 45
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body that keeps the clusters of answered questions current.

    Every micro-batch first updates the stored questions. Then the centroids move on from where the
    last batch left them, until they hardly shift. A replayed batch starts from the same centroids.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        answered.write_batch(batch, batch_id)
        points = clustering.collapse(threads.tag_vectors(_answered(answered.read(spark)))).selectExpr("x", "y", "w")
        last = centroids.read(spark, CENTROIDS_SCHEMA, before=batch_id).orderBy("cluster").collect()
        current = [(r["x"], r["y"]) for r in last] or clustering.spread_seeds(points, k)
        fit = clustering.fit_weighted(keep(points), current)
        rows = [(i, *place) for i, place in enumerate(fit.centroids)]
        centroids.write_batch(spark.createDataFrame(rows, CENTROIDS_SCHEMA), batch_id)

    return write


def streaming_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids and sizes of the clusters of answered questions, kept current from streamed lines."""
    out = _dir(spark, "streaming_clusters", tables_dir)
    answered, centroids = ChangelogTable(f"{out}/threads", ["qid"]), ChangelogTable(f"{out}/centroids", ["cluster"])
    parsed = jobs.parsed_posting_stream(jobs.stream_table(spark, tables_dir, "posting_lines", LINES))
    writer = cluster_writer(spark, answered, centroids)
    jobs.run_available(jobs.best_answer_plan(parsed.postings), f"{out}/_checkpoint", "update", writer)
    return current_clusters(spark, answered, centroids)


def current_clusters(spark: SparkSession, answered: ChangelogTable, centroids: ChangelogTable) -> DataFrame:
    """Every centroid with the number of points that are nearest to it."""
    places = centroids.read(spark, CENTROIDS_SCHEMA)
    rows = places.orderBy("cluster").collect()
    if not rows:
        return spark.createDataFrame([], CENTROIDS_SCHEMA + ", size bigint")
    points = threads.tag_vectors(_answered(answered.read(spark)))
    sizes = clustering.kmeans_assign(points, [(r["x"], r["y"]) for r in rows]).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return places.join(sizes, "cluster", "left").select("cluster", "x", "y", F.coalesce("size", F.lit(0)).alias("size"))
