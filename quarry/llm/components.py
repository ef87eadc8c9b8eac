"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import keep


def _lowest(edges: DataFrame) -> DataFrame:
    """Every edge ``(u, v)`` with ``m``, the smallest of ``u`` and its neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(low, "u")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    Each pass first hangs larger neighbours on the smallest one, then smaller ones, until nothing
    changes, which takes a number of passes that grows with the logarithm of the longest chain.
    Passes are stored in the checkpoint folder, so the plan does not grow. Minima are combined
    before the shuffle, and a node with very many links is an ordinary skewed join key. Loops
    and repeated links change nothing; rows with a null end are no links.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges, seen = keep(edges.distinct()), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _lowest(large.distinct())
        hung = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = keep(hung.where("u != v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
