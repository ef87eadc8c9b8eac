"""How far the distribution of each column differs between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import keep


def _with_running_sums(counts: DataFrame, group: str, value: str, columns: Sequence[str]) -> DataFrame:
    """``counts`` with the sum of each column over all values up to the row's, per group.

    Values are dealt into ranges, so that no task has to sort all values of a group. The ranges are
    stored, because a range that is computed again might begin elsewhere.
    """
    ranged = keep(counts.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy(group, "part").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(group, "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    inside = Window.partitionBy(group, "part").orderBy(value)
    sums = {f"{c}_up_to": F.col(f"{c}_before") + F.sum(c).over(inside) for c in columns}
    return ranged.join(before, [group, "part"]).withColumns(sums)


def distribution_gaps(first: DataFrame, second: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Per column: ``first_null_share``, ``second_null_share`` and ``distance`` of the other values.

    For numbers the distance is the largest gap between the two cumulative distributions, for
    categories half the sum of the differences of all shares. So it lies between 0 for equal and 1 for
    disjoint distributions, and does not change when the tables are swapped. It is null when a
    table has no value. Every distinct value counts, without bins.
    """
    kinds = [(c, F.col(c).cast("double"), F.lit(None).cast("string")) for c in numbers]
    kinds += [(c, F.lit(None).cast("double"), F.col(c).cast("string")) for c in categories]
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), n.alias("number"), t.alias("category")) for c, n, t in kinds])
    long = first.select(F.lit(1).alias("a"), F.inline(cells)).union(second.select(F.lit(0).alias("a"), F.inline(cells)))
    counts = keep(long.groupBy("feature", "number", "category").agg(F.sum("a").alias("a"), F.sum(1 - F.col("a")).alias("b")))

    valued = counts.where("number is not null or category is not null")
    n = {c: F.sum(F.when(F.col("number").isNotNull() | F.col("category").isNotNull(), F.col(c)).otherwise(0)) for c in "ab"}
    totals = counts.groupBy("feature").agg(F.sum("a").alias("rows_a"), F.sum("b").alias("rows_b"), n["a"].alias("n_a"), n["b"].alias("n_b"))
    totals = keep(totals)
    gap = lambda x, y: F.abs(F.try_divide(F.col(x), F.col("n_a")) - F.try_divide(F.col(y), F.col("n_b")))
    running = _with_running_sums(valued.where("number is not null"), "feature", "number", ["a", "b"])
    of_numbers = running.join(totals, "feature").groupBy("feature").agg(F.max(gap("a_up_to", "b_up_to")).alias("distance"))
    of_categories = valued.where("category is not null").join(totals, "feature")
    of_categories = of_categories.groupBy("feature").agg((F.sum(gap("a", "b")) / 2).alias("distance"))
    nulls = lambda side: F.try_divide(F.col(f"rows_{side}") - F.col(f"n_{side}"), F.col(f"rows_{side}"))
    every = first.sparkSession.createDataFrame([(c,) for c, *_ in kinds], "feature string")
    return every.join(totals, "feature", "left").join(of_numbers.union(of_categories), "feature", "left").select(
        "feature", nulls("a").alias("first_null_share"), nulls("b").alias("second_null_share"), "distance"
    )
