"""Time-use survey jobs over the wide respondent table (table ``time_use``).

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import cohorts
from quarry.session import input_tag, work_dir
from quarry.sources.readers import parquet_sink, read_table


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "time_use")


def demographic_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demographic labels of every respondent row."""
    return cohorts.demographic_buckets(_survey(spark, tables_dir))


def activity_group_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per activity group of every respondent row."""
    return cohorts.activity_group_hours(_survey(spark, tables_dir))


def time_use_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and hours of labour-force respondents."""
    return cohorts.time_use_summary(_survey(spark, tables_dir))


def typed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The respondent summary conformed to its declared record."""
    return cohorts.typed_summary(time_use_summary(spark, tables_dir))


def time_use_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily hours per demographic group (DataFrame form)."""
    return cohorts.time_use_grouped(time_use_summary(spark, tables_dir))


def time_use_grouped_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily hours per demographic group (SQL form).

    The summary is registered under a view name tagged with the input folder, so runs over
    different folders in one session never read each other's view.
    """
    view = f"time_use_summary_{input_tag(tables_dir)}"
    return cohorts.time_use_grouped_sql(spark, time_use_summary(spark, tables_dir), view)


def time_use_grouped_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily hours per demographic group (typed record form)."""
    return cohorts.time_use_grouped_typed(typed_summary(spark, tables_dir))


def time_use_by_diary_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily hours per demographic group and diary weekday."""
    return cohorts.time_use_by_diary_day(_survey(spark, tables_dir))


def activity_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many men and women do each surveyed activity on a day, and for how long."""
    return cohorts.activity_participation(_survey(spark, tables_dir))


def time_use_to(spark: SparkSession, survey: DataFrame, out_dir: str) -> DataFrame:
    """The whole survey job: classify columns (failing on an empty group), summarise, group, write."""
    grouped = cohorts.time_use_grouped(cohorts.time_use_summary(survey))
    parquet_sink(grouped, f"{out_dir}/grouped")
    return spark.read.parquet(f"{out_dir}/grouped").orderBy(*cohorts.GROUP_KEYS)


def time_use_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole survey job over ``tables_dir``; returns the written grouped table."""
    out = work_dir(spark, "time_use_job", input_tag(tables_dir))
    return time_use_to(spark, _survey(spark, tables_dir), out)


def time_use_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the day differs between demographic groups, with t values."""
    return cohorts.time_use_differences(_survey(spark, tables_dir))
