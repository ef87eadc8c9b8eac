"""Click-through jobs over the impression log and the agent blocklist.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the tables
``ad_impressions`` and ``ua_blocklist``, and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import click_rates, engagement, forecast, sketches
from quarry.operators.models import auc_value
from quarry.session import input_tag, keep, work_dir
from quarry.sources.click_files import read_blocklist, read_click_log
from quarry.sources.impressions import split_impressions
from quarry.sources.readers import parquet_sink, read_table


def _impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_impressions")


def _blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ua_blocklist")


def _allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.exclude_keys(_impressions(spark, tables_dir), _blocklist(spark, tables_dir))


def exclude_blocked_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions whose agent is not on the blocklist, every column unchanged."""
    return _allowed(spark, tables_dir)


def agent_click_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows and clicks per agent after the blocklist."""
    return engagement.click_summary(_allowed(spark, tables_dir))


def impression_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-log totals after the blocklist."""
    return engagement.column_totals(_allowed(spark, tables_dir))


def agent_ctr_with_support(spark: SparkSession, tables_dir: str, min_shows: int = 5) -> DataFrame:
    """CTR per agent with more than ``min_shows`` shows."""
    return engagement.ctr_with_support(agent_click_summary(spark, tables_dir), min_shows)


def top_agents_by_ctr(spark: SparkSession, tables_dir: str, k: int = 5, min_shows: int = 5) -> DataFrame:
    """The ``k`` best-converting agents with enough shows."""
    return engagement.top_by_ctr(agent_ctr_with_support(spark, tables_dir, min_shows), k)


def cumulative_agent_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of shows from the heaviest agent down."""
    return engagement.cumulative_shows(keep(agent_click_summary(spark, tables_dir)))


def half_share_agents(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """The heaviest agents that together make up at most ``share`` of all shows."""
    return engagement.half_share_head(keep(agent_click_summary(spark, tables_dir)), share)


def agent_daily_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per agent and UTC day of display, over distinct impressions.

    Redelivered copies count once and blocked agents are removed, so daily trends are not
    inflated by the log shipper's retries.
    """
    once = _impressions(spark, tables_dir).dropDuplicates(["imp_id"])
    return engagement.daily_ctr(engagement.exclude_keys(once, _blocklist(spark, tables_dir)))


def approx_daily_distinct_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct agents and exact impressions per UTC day of display."""
    return sketches.approx_distinct_per_day(_impressions(spark, tables_dir))


def heavy_agents_approx(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Agents holding at least ``threshold`` of all impressions, from one bounded-memory pass."""
    return sketches.heavy_hitters(_impressions(spark, tables_dir), "ua", threshold)


def ingest_impressions_to(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean impression table and its quarantine under ``out_dir``; return the clean table."""
    parts = split_impressions(raw)
    parquet_sink(parts.quarantine, f"{out_dir}/quarantine")
    parquet_sink(parts.clean, f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def ingest_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, de-duplicated impressions with an integer flag (bad flags quarantined)."""
    out = work_dir(spark, "ingest_impressions", input_tag(tables_dir))
    return ingest_impressions_to(spark, _impressions(spark, tables_dir), out)


def agent_report_to(
    spark: SparkSession,
    impressions: DataFrame,
    blocklist: DataFrame,
    out_dir: str,
    min_shows: int = 5,
    k: int = 5,
    share: float = 0.5,
) -> DataFrame:
    """The whole click report: summary, top-``k`` CTR table and half-share table, all written.

    The per-agent summary is written once and both reports are derived from the stored copy, so
    the log is scanned and shuffled a single time and a lost executor never forces a rescan.
    """
    summary = engagement.click_summary(engagement.exclude_keys(impressions, blocklist))
    parquet_sink(summary, f"{out_dir}/agent_summary")
    stored = spark.read.parquet(f"{out_dir}/agent_summary")
    top = engagement.top_by_ctr(engagement.ctr_with_support(stored, min_shows), k)
    parquet_sink(top, f"{out_dir}/top_ctr")
    parquet_sink(engagement.half_share_head(stored, share), f"{out_dir}/half_share")
    return spark.read.parquet(f"{out_dir}/top_ctr")


def agent_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole click job over the tables in ``tables_dir``; returns the top-CTR table."""
    out = work_dir(spark, "agent_report_job", input_tag(tables_dir))
    return agent_report_to(spark, _impressions(spark, tables_dir), _blocklist(spark, tables_dir), out)


def platform_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through per device platform and day, with subtotals."""
    return engagement.platform_click_report(_impressions(spark, tables_dir), _blocklist(spark, tables_dir))


def load_click_files_to(spark: SparkSession, log_path: str, blocklist_path: str, out_dir: str) -> DataFrame:
    """Load a delivered click log and blocklist, store both typed, and run the click report on them.

    Returns the stored log. The tables are below ``out_dir`` and the report in ``report`` there.
    """
    parquet_sink(read_click_log(spark, log_path), f"{out_dir}/ad_impressions.parquet")
    parquet_sink(read_blocklist(spark, blocklist_path), f"{out_dir}/ua_blocklist.parquet")
    agent_report_to(spark, _impressions(spark, out_dir), _blocklist(spark, out_dir), f"{out_dir}/report")
    return _impressions(spark, out_dir)


def agent_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of every agent that is not blocked, over distinct impressions."""
    return engagement.agent_sessions(_allowed(spark, tables_dir), gap_minutes=gap_minutes, copies_by="imp_id")


#: Impressions from here on are predicted.
CUTOFF = datetime(2026, 3, 12, tzinfo=timezone.utc)


def click_prediction_to(
    spark: SparkSession, impressions: DataFrame, blocklist: DataFrame, out_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Learn click rates from what was shown and logged before ``cutoff`` and score all shown later.

    Writes the ``predictions`` and their ``quality``: ROC area, mean log loss, and that of predicting
    the click rate of the training impressions for every row.
    """
    clean = engagement.exclude_keys(split_impressions(impressions).clean, blocklist)
    parquet_sink(clean, f"{out_dir}/clean")
    clean = spark.read.parquet(f"{out_dir}/clean")
    rates = click_rates.fit_click_rates(clean.where((F.col("shown_at") < cutoff) & (F.col("logged_at") < cutoff)))
    scored = rates.predict(clean.where(F.col("shown_at") >= cutoff)).select("imp_id", "is_click", "probability")
    parquet_sink(scored, f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    constant = scored.withColumn("probability", F.lit(rates.overall))
    quality = scored.agg(click_rates.log_loss(scored).alias("log_loss")).join(constant.agg(click_rates.log_loss(constant).alias("constant_log_loss")))
    parquet_sink(quality.withColumn("auc", F.lit(auc_value(scored, label="is_click")).cast("double")), f"{out_dir}/quality")
    return scored


def impression_forecast_to(
    spark: SparkSession,
    impressions: DataFrame,
    blocklist: DataFrame,
    out_dir: str,
    cutoff: datetime = CUTOFF,
    horizon: timedelta = timedelta(days=4),
) -> DataFrame:
    """Forecast the shows of every hour from ``cutoff`` on, from what was shown and logged before it.

    Writes the ``forecast`` beside the shows that came, and its ``quality``: the mean absolute error, and
    that of repeating the last day. Redelivered impressions count once and blocked agents not at all.
    """
    near = impressions.where((F.col("shown_at") >= cutoff - forecast.HISTORY) & (F.col("shown_at") < cutoff + horizon))
    once = engagement.exclude_keys(near.select("imp_id", "ua", "shown_at", "logged_at"), blocklist).dropDuplicates(["imp_id"])
    known = (F.col("shown_at") < cutoff) & (F.col("logged_at") < cutoff)
    # Both counts come from one pass: hours before the cutoff hold what was known then.
    counts = keep(forecast.hourly_shows(once.where(known | (F.col("shown_at") >= cutoff))))
    start = int(cutoff.timestamp() // 3600)
    expected = forecast.forecast_hours(counts.where(F.col("hour_no") < start), cutoff, horizon)
    report = expected.join(counts, "hour_no", "left").fillna(0, ["shows"])
    report = report.select(F.timestamp_seconds(F.col("hour_no") * 3600).alias("hour"), "shows", "forecast", "naive")
    parquet_sink(report.coalesce(1), f"{out_dir}/forecast")
    report = spark.read.parquet(f"{out_dir}/forecast")
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("shows")))
    parquet_sink(report.agg(error("forecast").alias("error"), error("naive").alias("naive_error")), f"{out_dir}/quality")
    return report.drop("naive")


def impression_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual shows of every hour of the four days after the cutoff."""
    out = work_dir(spark, "impression_forecast_job", input_tag(tables_dir))
    return impression_forecast_to(spark, _impressions(spark, tables_dir), _blocklist(spark, tables_dir), out)


def blocklist_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every blocklist line catches, and what slips past it by letter case or outer blanks."""
    return engagement.blocklist_audit(_impressions(spark, tables_dir), _blocklist(spark, tables_dir))


def click_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a click for every impression of the later days; returns the written predictions."""
    out = work_dir(spark, "click_prediction_job", input_tag(tables_dir))
    return click_prediction_to(spark, _impressions(spark, tables_dir), _blocklist(spark, tables_dir), out)


def delivery_delay_to(spark: SparkSession, impressions: DataFrame, out_dir: str) -> DataFrame:
    """Add a batch of whole arrival days to the stored daily summaries, and report on all of them.

    Only the days of the batch are written, each in a folder of its own. A day delivered again
    replaces itself, and earlier impressions are not read.
    """
    daily = sketches.daily_delays(impressions).repartition("day")
    daily.write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(out_dir)
    stored = spark.read.schema("impressions bigint, delays array<bigint>, day date").parquet(out_dir)
    return sketches.delay_quantiles(stored)


def delivery_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and high quantiles of the delivery delay per day, week and four weeks."""
    out = work_dir(spark, "delivery_delay_quantiles", input_tag(tables_dir))
    return delivery_delay_to(spark, _impressions(spark, tables_dir), out)
