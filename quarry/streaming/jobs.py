"""Structured Streaming versions of the incremental jobs.

Each builder takes a streaming DataFrame (from files, Kafka or any other source) and returns the
streaming plan; ``run_available`` drives a plan over everything available now and returns when
it is consumed. Progress lives in the checkpoint folder, so a stopped job resumes where it left
off and replayed micro-batches overwrite their own output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quarry.functions.columns import lenient_number
from quarry.operators import terms as TR
from quarry.sources.articles import parse_articles
from quarry.sources.postings import parse_postings
from quarry.streaming.upsert import ChangelogTable

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int = 256
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``tables_dir`` (a folder or a single file).

    ``max_files_per_trigger`` bounds each micro-batch, so a first run over a long log does not
    take all of it at once. The result does not depend on it.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def run_available(
    plan: DataFrame,
    checkpoint: str,
    output_mode: str = "update",
    batch_writer: Callable[[DataFrame, int], None] | None = None,
    sink_path: str | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process everything available now, then stop; resumable through ``checkpoint``.

    Keyed state (one entry per question id, for instance) can outgrow executor memory, so when
    the session still uses the default in-heap state store the query runs on RocksDB, which
    keeps state on local disk and checkpoints its changes.

    A stateful query keeps the number of state partitions it first started with. That number is
    ``state_partitions``, or else the session's shuffle partitions. Session settings are as before
    when the call returns.
    """
    spark = plan.sparkSession
    wanted = {}
    if spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        wanted[STATE_STORE_KEY] = ROCKSDB_STATE_STORE
    if state_partitions:
        wanted[SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        writer = plan.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
        if name:
            writer = writer.queryName(name)
        if batch_writer is not None:
            writer = writer.foreachBatch(batch_writer)
        else:
            writer = writer.format("parquet").option("path", sink_path)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def impressions_in_time(impressions: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """Impressions that were logged at most ``lateness_hours`` after they were shown.

    This depends on the impression alone and not on when its file arrives, so files may land in any
    order. No watermark is involved, which would drop impressions of files that land late.
    """
    return impressions.where(F.col("logged_at") <= F.col("shown_at") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS"))


def hourly_counts(impressions: DataFrame) -> DataFrame:
    """Shows and clicks per UTC hour of display, with the newest display in it."""
    return impressions.groupBy(F.window("shown_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("shows"),
        F.coalesce(F.sum(lenient_number("is_click")), F.lit(0.0)).alias("clicks"),
        F.max("shown_at").alias("newest_shown"),
    ).select(F.col("w.start").alias("window_start"), "shows", "clicks", "newest_shown")


def emit_closed_hours(current: DataFrame, batch_id: int, final_path: str, lateness_hours: int = 6) -> None:
    """Append the hours that can no longer change to the final table.

    In a log that arrives in order, no impression still to come can be shown before ``newest
    display so far - lateness``. Every hour that ends by then is closed and is appended to the
    final table once. Should a file out of order add to it later, the hour is appended again with
    its new counts, and the row of the highest ``batch_id`` holds. A replayed batch rewrites its
    own folder, so nothing is emitted twice.
    """
    spark, schema = current.sparkSession, "window_start timestamp, shows bigint, clicks double"
    horizon = current.agg(F.max("newest_shown")).collect()[0][0]
    if horizon is None:
        return
    cut = F.lit(horizon) - F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    closed = current.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= cut)
    try:
        emitted = spark.read.schema(schema + ", batch_id int").parquet(final_path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        emitted = spark.createDataFrame([], schema)
    # Shows only ever grow, so an hour with the same number is unchanged.
    fresh = closed.join(emitted.select("window_start", "shows"), ["window_start", "shows"], "left_anti")
    fresh.select("window_start", "shows", "clicks").write.mode("overwrite").parquet(f"{final_path}/batch_id={batch_id}")


def term_count_writer(
    spark: SparkSession, totals: ChangelogTable, quarantine: str, terms: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body for streamed dump lines: quarantine rejects, advance term totals.

    Batch ``N`` stores the running totals after it: the totals of the batches before it plus its
    own counts. A replay of batch ``N`` recomputes the same totals and overwrites them.
    """
    terms = TR.clean_terms(terms)

    def write(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_articles(lines)
        parsed.rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        counts = TR.term_counts_all(parsed.articles, terms)
        try:
            earlier = spark.read.parquet(totals.path).where(F.col("batch_id") < batch_id)
            last = earlier.agg(F.max("batch_id")).collect()[0][0]
        except AnalysisException:
            last = None
        if last is not None:
            prior = earlier.where(F.col("batch_id") == last).select("term", F.col("n_docs").alias("prior"))
            counts = counts.join(prior, "term", "left").select(
                "term", (F.col("n_docs") + F.coalesce("prior", F.lit(0))).alias("n_docs")
            )
        totals.write_batch(counts.select("term", F.col("n_docs").cast("bigint")), batch_id)

    return write


def best_answer_plan(postings: DataFrame) -> DataFrame:
    """Per question id: whether its question and answers were seen, its tags and best answer score.

    Answers may arrive before their question; the state per id keeps both halves until the
    pair is complete, and every update re-emits the id's current row.
    """
    kind = F.col("posting_type")
    qid = F.when(kind == 1, F.col("id")).otherwise(F.col("parent_id"))
    return (
        postings.where(kind.isin(1, 2))
        .groupBy(qid.alias("qid"))
        .agg(
            F.max(F.when(kind == 1, F.lit(1))).alias("has_question"),
            F.max(F.when(kind == 1, F.col("tags"))).alias("tags"),
            F.max(F.when(kind == 2, F.col("score"))).alias("best"),
        )
    )


def parsed_posting_stream(lines: DataFrame):
    """Parse streamed posting lines; returns the accepted postings and the rejected lines."""
    return parse_postings(lines)
