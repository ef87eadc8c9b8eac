"""The next row in key order, without sorting the whole table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import broadcast_if_small

#: Keys per bucket. Two levels of buckets leave one row in WIDTH squared for the last, single window.
WIDTH = 512


def _previous(buckets: DataFrame) -> DataFrame:
    """``(bucket, previous)``: the closest lower bucket of each; for the lowest, the highest one."""
    wide = buckets.withColumn("wide", F.floor(F.col("bucket") / WIDTH))
    tops = wide.groupBy("wide").agg(F.max("bucket").alias("top"))
    by_wide = Window.orderBy("wide")
    everything = by_wide.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("top").over(by_wide), F.max("top").over(everything))
    near = F.lag("bucket").over(Window.partitionBy("wide").orderBy("bucket"))
    placed = wide.select("wide", "bucket", near.alias("near"))
    return placed.join(tops.select("wide", before.alias("before")), "wide").select(
        "bucket", F.coalesce("near", "before").alias("previous")
    )


def in_buckets_with_next(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows into ``bucket`` by ranges of an integer key, each with the first row that follows.

    The first row of every bucket also appears in the bucket before, marked ``borrowed``; that of
    the lowest bucket in the highest. A window over a bucket, ordered by ``borrowed`` and key, then
    sees the successor of each of its own rows, and the first row follows the last. Keys must be
    unique and not null, so a bucket holds at most ``WIDTH`` rows and the borrowed one.
    """
    bucketed = rows.withColumn("bucket", F.floor(F.col(key) / WIDTH))
    firsts = bucketed.groupBy("bucket").agg(F.min(key).alias("first_key"))
    previous = _previous(firsts.select("bucket"))
    lent = firsts.join(previous, "bucket").select(F.col("first_key").alias(key), "previous")
    placed = bucketed.join(broadcast_if_small(lent), key, "left")
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("borrowed"))
    extra = F.when(F.col("previous").isNotNull(), F.struct(F.col("previous").alias("bucket"), F.lit(True).alias("borrowed")))
    return placed.withColumn("place", F.explode(F.array_compact(F.array(own, extra)))).select(
        *rows.columns, "place.bucket", "place.borrowed"
    )
