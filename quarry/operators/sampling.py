"""Repeatable sampling and splitting by seeded hashes.

Every draw orders rows by a hash of a seed and the row's key, so the result depends only on the
seed and the data, never on partitioning or task order, and each row has the same chance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import seeded_order_key, unit_hash


def train_test_split(
    df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 42
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a seeded hash of ``key``.

    Rows with equal keys always land on the same side, and the assignment does not change with
    partitioning. The first weight is the training share.
    """
    if len(weights) != 2 or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must be two non-negative numbers")
    train_share = weights[0] / float(sum(weights))
    side = F.when(unit_hash(seed, key) < F.lit(train_share), "train").otherwise("test")
    return df.withColumn("split", side)


def uniform_sample(df: DataFrame, k: int, key: str = "qid", seed: int = 42) -> DataFrame:
    """``min(k, rows)`` rows drawn uniformly without replacement (distinct keys assumed).

    Planned as a distributed top-k: each task keeps its ``k`` best rows before one merge.
    """
    return df.orderBy(seeded_order_key(seed, key), F.col(key)).limit(k)


def stratum_sizes(df: DataFrame, stratum: str) -> dict:
    """Rows per stratum value, as a small dict on the driver (one row per stratum)."""
    return {r[0]: r[1] for r in df.groupBy(stratum).count().collect()}


def stratified_sample(
    df: DataFrame,
    k: int,
    strata: Sequence,
    stratum: str = "x",
    key: str = "qid",
    seed: int = 42,
) -> DataFrame:
    """Exactly ``k / len(strata)`` rows from each listed stratum, uniform within a stratum.

    Fails when ``k`` is not a multiple of the number of strata or when a stratum has too few
    rows. Rows carry ``draw``, their position (from 0) in the stratum's seeded order.
    ``row_number() <= n`` per stratum is planned with a per-task group limit, so at most ``n``
    rows per stratum and task are shuffled.
    """
    strata = list(strata)
    if not strata or k % len(strata):
        raise ValueError(f"k={k} is not a multiple of the {len(strata)} strata")
    n = k // len(strata)
    sizes = stratum_sizes(df.where(F.col(stratum).isin(strata)), stratum)
    short = [s for s in strata if sizes.get(s, 0) < n]
    if short:
        raise ValueError(f"strata {short} have fewer than {n} rows")
    order = Window.partitionBy(stratum).orderBy(seeded_order_key(seed, key), F.col(key))
    return (
        df.where(F.col(stratum).isin(strata))
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .withColumn("draw", F.col("_rank") - 1)
        .drop("_rank")
    )
