"""Bounded-memory estimates: distinct counts (HyperLogLog++) and heavy hitters (frequent-items sketch).

Both summaries are mergeable, so each task builds a small summary of its own rows and only the
summaries are shuffled, however large the input.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import utc_date

# Relative standard deviation asked of HyperLogLog++: the 5% tolerance is five deviations away.
DISTINCT_RSD = 0.01


def approx_distinct_per_day(
    df: DataFrame, key: str = "ua", ts: str = "shown_at", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per UTC date of ``ts``: estimated distinct non-null ``key`` values and the exact row count."""
    return df.groupBy(utc_date(ts).alias("day")).agg(
        F.approx_count_distinct(key, rsd).alias("distinct_agents"),
        F.count(F.lit(1)).alias("impressions"),
    )


def heavy_hitters(df: DataFrame, key: str = "ua", threshold: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with estimated counts.

    Spark's frequent-items sketch tracks ``tracked`` keys, so an estimate is off by a few rows in
    ``tracked`` at most. Sketches of groups of tasks are combined first, so that no task merges
    those of all. Keys from 95% of the threshold on are reported, which misses none above it.
    Null keys count as rows but are never reported.
    """
    if not 0.0 < threshold < 1.0:
        raise ValueError("threshold must lie in (0, 1)")
    rows = df.select(F.col(key).alias("item"))
    partial = rows.where("item is not null").groupBy((F.spark_partition_id() % 64).alias("share"))
    sketches = partial.agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"))
    combined = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    most = math.ceil(1.1 / threshold)
    found = combined.select(F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return (
        found.join(F.broadcast(total))
        .where(F.col("count") >= F.col("total") * (0.95 * threshold))
        .select(F.col("item").alias(key), F.col("count").cast("bigint").alias("est_shows"))
    )


#: Entries in a theta sketch, as a power of two. Estimates are then within 1% of the agents of both days.
THETA_BITS = 15
#: Size of the sketch of a day's delays. It places a value within 0.2% of all rows of its true place.
KLL_SIZE = 4000
#: Evenly spaced quantiles stored of every day.
STORED_QUANTILES = 2000


def daily_agent_sketches(df: DataFrame, key: str = "ua", ts: str = "shown_at") -> DataFrame:
    """Per UTC date of ``ts``: a theta sketch of the distinct non-null keys."""
    # The sketch passes over empty text, which is an agent here.
    agent = F.concat(F.lit("="), F.col(key))
    rows = df.where(F.col(key).isNotNull()).select(utc_date(ts).alias("day"), agent.alias("agent"))
    return rows.groupBy("day").agg(F.theta_sketch_agg("agent", THETA_BITS).alias("agents"))


def returning_keys(sketches: DataFrame) -> DataFrame:
    """For any two days: distinct keys of each and of both, from the stored sketches alone.

    A day may have several sketches, whose union counts. There is one small row per day, so all
    pairs of days are few.
    """
    days = sketches.groupBy("day").agg(F.theta_union_agg("agents", THETA_BITS).alias("agents"))
    a, b = days.select(F.col("day").alias("day_a"), F.col("agents").alias("a")), days.select(F.col("day").alias("day_b"), F.col("agents").alias("b"))
    pairs = a.join(b, F.col("day_a") < F.col("day_b"))
    return pairs.select(
        "day_a", "day_b",
        F.theta_sketch_estimate("a").alias("agents_a"),
        F.theta_sketch_estimate("b").alias("agents_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("returning_agents"),
    )


def daily_delays(df: DataFrame, key: str = "imp_id", shown: str = "shown_at", logged: str = "logged_at") -> DataFrame:
    """Per UTC date of arrival: the number of impressions and evenly spaced quantiles of their delays.

    Delays are in microseconds. Copies of an impression arrive at the same time and count once.
    """
    delay = (F.unix_micros(logged) - F.unix_micros(shown)).alias("delay")
    once = df.select(key, utc_date(logged).alias("day"), delay).dropDuplicates([key])
    sketched = once.groupBy("day").agg(F.count(F.lit(1)).alias("impressions"), F.kll_sketch_agg_bigint("delay", KLL_SIZE).alias("sketch"))
    places = F.lit([(i + 0.5) / STORED_QUANTILES for i in range(STORED_QUANTILES)])
    return sketched.select("day", "impressions", F.kll_sketch_get_quantile_bigint("sketch", places).alias("delays"))


def delay_quantiles(daily: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Median and high quantiles of the delays over the last ``spans`` days, up to every day present.

    Every stored quantile stands for the same share of its day. So the result follows from the stored
    days alone, and days that come later leave it as it is.
    """
    span = F.explode(F.array(*[F.lit(n) for n in spans])).alias("span_days")
    ends = daily.select("impressions", "delays", F.col("day").alias("arrived"), span)
    ends = ends.withColumn("day", F.explode(F.sequence("arrived", F.date_add("arrived", F.col("span_days") - 1))))
    values = ends.join(daily.select("day"), "day").select("day", "span_days", "impressions", F.explode("delays").alias("delay"))
    merged = values.groupBy("day", "span_days").agg(
        (F.sum("impressions") / STORED_QUANTILES).cast("bigint").alias("impressions"),
        F.percentile("delay", F.lit([0.5, 0.95, 0.99]), F.col("impressions")).alias("q"),
    )
    names = ("median_delay", "p95_delay", "p99_delay")
    return merged.select("day", "span_days", "impressions", *[F.get("q", F.lit(i)).cast("bigint").alias(n) for i, n in enumerate(names)])
