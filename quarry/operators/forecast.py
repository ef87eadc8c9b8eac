"""Hourly show counts and their forecast from the hours and weekdays of the past."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY = timedelta(weeks=4)  # older impressions say little about the coming days
#: Weeks of history that the mean over all weekdays weighs against the same weekday's own.
PRIOR_WEEKS = 4.0
DAY, WEEK = 24, 7 * 24


def hour_number(at: str | Column) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(at) / 3_600_000_000).cast("long")


def _hours(moment: datetime) -> int:
    return int(moment.timestamp() // 3600)


def hourly_shows(impressions: DataFrame, at: str = "shown_at") -> DataFrame:
    """``(hour_no, shows)`` for every hour with impressions."""
    return impressions.groupBy(hour_number(at).alias("hour_no")).agg(F.count(F.lit(1)).alias("shows"))


def forecast_hours(past: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """``hour_no``, ``forecast`` and ``naive`` for each hour of ``horizon`` from ``cutoff`` on.

    ``past`` holds hourly shows before the cutoff. The forecast is the mean of that hour of the day,
    drawn towards the same hour of the same weekday the more weeks there are. ``naive`` repeats the last
    day. Hours without impressions since the first one count as 0; without any history, all is 0.
    """
    spark, end = past.sparkSession, _hours(cutoff)
    begin = past.agg(F.min("hour_no")).first()[0]
    past = spark.range(end if begin is None else begin, end).withColumnRenamed("id", "hour_no").join(past, "hour_no", "left").fillna(0)
    by_hour = past.groupBy((F.col("hour_no") % DAY).alias("of_day")).agg(F.avg("shows").alias("usual"))
    by_weekday = past.groupBy((F.col("hour_no") % WEEK).alias("of_week")).agg(F.sum("shows").alias("own"), F.count(F.lit(1)).alias("weeks"))
    last_day = past.where(F.col("hour_no") >= end - DAY).select((F.col("hour_no") % DAY).alias("of_day"), F.col("shows").alias("naive"))
    coming = spark.range(end, end + int(horizon / timedelta(hours=1))).withColumnRenamed("id", "hour_no")
    coming = coming.withColumns({"of_day": F.col("hour_no") % DAY, "of_week": F.col("hour_no") % WEEK})
    known = coming.join(by_hour, "of_day", "left").join(by_weekday, "of_week", "left").join(last_day, "of_day", "left")
    known = known.fillna(0, ["usual", "own", "weeks", "naive"])
    drawn = (F.col("own") + PRIOR_WEEKS * F.col("usual")) / (F.col("weeks") + PRIOR_WEEKS)
    return known.select("hour_no", drawn.alias("forecast"), "naive")
