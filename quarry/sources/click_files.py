"""Delivered click logs: headed CSV files and a plain text blocklist, read without losing a value.

In the CSV files nothing between two commas is null, and ``""`` is empty text. Values with quotes,
commas or line breaks stand in quotes, and quotes within are doubled. Backslashes and blanks are
ordinary characters. Times carry their offset from UTC. As values may hold line breaks, one task reads
a whole file, so a large log should come in many files. Their number and order make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import AD_IMPRESSIONS, UA_BLOCKLIST

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: What both sides of a delivery agree on.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
}
#: Stands for a missing value while a line is parsed. As no text holds it, no text is taken for null.
_MISSING = "\x01missing\x01"


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """The impressions of all CSV files below ``path``, with declared types and ``is_click`` as text.

    A line that does not fit the declared types stops the job.
    """
    reader = spark.read.schema(AD_IMPRESSIONS).options(**CSV_FORMAT)
    return reader.options(multiLine=True, nullValue=_MISSING, emptyValue="", mode="FAILFAST").csv(path)


def read_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """One agent per line, with its outer blanks; repeated lines stay."""
    return spark.read.option("lineSep", "\n").text(path).toDF(*UA_BLOCKLIST.names)
