"""Integer k-means over two-dimensional points and cluster profiles.

Distances are squared Euclidean distances in exact 64-bit integers; centroids are integer means
truncated toward zero; the lowest cluster number wins a tie; an empty cluster keeps its place.

For the iterations the points are first collapsed to distinct ``(x, y)`` with a weight and that
small table is materialised once. Each update is then one aggregation that returns at most ``k``
rows to the driver, and every iteration starts from the same materialised table, so neither the
plan nor the shuffled data grows with the number of iterations or of points.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.sampling import stratified_sample
from quarry.operators.terms import LANGUAGES
from quarry.operators.threads import SPREAD
from quarry.session import keep

Centroid = tuple[int, int]

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("old_x", T.LongType()),
        T.StructField("old_y", T.LongType()),
        T.StructField("new_x", T.LongType()),
        T.StructField("new_y", T.LongType()),
        T.StructField("cluster_shift", T.LongType()),
        T.StructField("total_shift", T.LongType()),
    ]
)


def centroid_array(centroids: Sequence[Centroid]) -> Column:
    """The centroids as one constant array of ``(cx, cy, i)`` structs.

    The array is written as a single JSON literal that the optimizer folds once, so the plan of
    an iteration stays a handful of nodes however many centroids there are, and the generated
    code does not change between iterations.
    """
    text = json.dumps([{"cx": int(cx), "cy": int(cy), "i": i} for i, (cx, cy) in enumerate(centroids)])
    return F.from_json(F.lit(text), "array<struct<cx:bigint,cy:bigint,i:int>>")


def nearest(centroids: Sequence[Centroid], x: str = "x", y: str = "y") -> Column:
    """Number of the centroid nearest to ``(x, y)`` by squared distance; lowest number on a tie."""
    px, py = F.col(x).cast("bigint"), F.col(y).cast("bigint")
    scored = F.transform(
        centroid_array(centroids),
        lambda c: F.struct(((px - c["cx"]) * (px - c["cx"]) + (py - c["cy"]) * (py - c["cy"])).alias("d"), c["i"].alias("i")),
    )
    return F.array_min(scored)["i"].cast("int")


def kmeans_assign(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Every point with the number of its nearest centroid."""
    return points.withColumn("cluster", nearest(centroids))


def seed_points(
    points: DataFrame,
    k: int = 45,
    tags: Sequence[str] = LANGUAGES,
    spread: int = SPREAD,
    seed: int = 42,
) -> DataFrame:
    """Seed centroids: ``k / len(tags)`` points per tag, in seeded-hash order, numbered by tag.

    The seed of tag position ``t`` and draw ``j`` is cluster ``t * per_tag + j``. Fails when a
    tag has too few points.
    """
    per_tag = k // len(tags)
    strata = [i * spread for i in range(len(tags))]
    drawn = stratified_sample(points, k, strata, stratum="x", key="qid", seed=seed)
    return drawn.select(
        ((F.col("x") / F.lit(spread)).cast("int") * F.lit(per_tag) + F.col("draw")).cast("int").alias("cluster"),
        "qid",
        "x",
        "y",
    )


def collect_centroids(seeds: DataFrame) -> list[Centroid]:
    """The seed table as a list indexed by cluster number (k rows reach the driver)."""
    rows = seeds.select("cluster", "x", "y").orderBy("cluster").collect()
    if [r["cluster"] for r in rows] != list(range(len(rows))):
        raise ValueError("seed clusters must be numbered 0 .. k-1")
    return [(int(r["x"]), int(r["y"])) for r in rows]


def spread_seeds(weighted: DataFrame, k: int = 45, tags: Sequence[str] = LANGUAGES, spread: int = SPREAD) -> list[Centroid]:
    """As many starting centroids for every tag, at evenly spaced quantiles of all scores.

    Tags without a point so far have theirs too, for points that come later.
    """
    if k % len(tags):
        raise ValueError("k must be a multiple of the number of tags")
    each = k // len(tags)
    shares = ", ".join(str((2 * i + 1) / (2 * each)) for i in range(each))
    found = weighted.agg(F.expr(f"percentile(y, array({shares}), w)").alias("q")).first()["q"] or [0.0] * each
    # Equal quantiles are moved apart, or one of two centroids would never get a point.
    scores = [int(q) + i for i, q in enumerate(found)]
    return [(position * spread, score) for position in range(len(tags)) for score in scores]


def collapse(points: DataFrame) -> DataFrame:
    """Distinct ``(x, y)`` with their number of points as weight ``w``."""
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


def _trunc_div(total: int, count: int) -> int:
    q = abs(total) // count
    return q if total >= 0 else -q


def lloyd_update(weighted: DataFrame, centroids: Sequence[Centroid]) -> list[Centroid]:
    """One update: each non-empty cluster moves to its truncated integer mean; empty ones stay."""
    sums = (
        kmeans_assign(weighted, centroids)
        .groupBy("cluster")
        .agg(
            F.sum(F.col("x").cast("decimal(38,0)") * F.col("w")).alias("sx"),
            F.sum(F.col("y").cast("decimal(38,0)") * F.col("w")).alias("sy"),
            F.sum("w").alias("n"),
        )
        .collect()
    )
    new = list(centroids)
    for r in sums:
        n = int(r["n"])
        new[r["cluster"]] = (_trunc_div(int(r["sx"]), n), _trunc_div(int(r["sy"]), n))
    return new


@dataclass
class KMeansResult:
    centroids: list[Centroid]
    updates: int
    trace: list[tuple] = field(default_factory=list)

    def centroids_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, cx, cy, self.updates) for i, (cx, cy) in enumerate(self.centroids)]
        return spark.createDataFrame(rows, "cluster int, x bigint, y bigint, updates int")

    def trace_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.trace, TRACE_SCHEMA)


def kmeans_fit(
    points: DataFrame,
    seeds: Sequence[Centroid],
    threshold: int = 20,
    max_updates: int = 120,
) -> KMeansResult:
    """Integer k-means from ``seeds`` until the summed squared shift is below ``threshold``.

    Stops after ``max_updates`` updates at the latest. The trace holds, per update and cluster,
    the old and new centroid, the cluster's squared shift and the update's total shift.
    """
    return fit_weighted(keep(collapse(points).select("x", "y", "w")), seeds, threshold, max_updates)


def fit_weighted(weighted: DataFrame, seeds: Sequence[Centroid], threshold: int = 20, max_updates: int = 120) -> KMeansResult:
    """``kmeans_fit`` for points that are collapsed and stored already."""
    current = [(int(a), int(b)) for a, b in seeds]
    trace: list[tuple] = []
    updates = 0
    while updates < max_updates:
        new = lloyd_update(weighted, current)
        updates += 1
        shifts = [(nx - ox) ** 2 + (ny - oy) ** 2 for (ox, oy), (nx, ny) in zip(current, new)]
        total = sum(shifts)
        trace += [
            (updates, i, ox, oy, nx, ny, s, total)
            for i, ((ox, oy), (nx, ny), s) in enumerate(zip(current, new, shifts))
        ]
        current = new
        if total < threshold:
            break
    return KMeansResult(centroids=current, updates=updates, trace=trace)


def _profile_base(assigned: DataFrame, tags: Sequence[str], spread: int, weight: Column):
    """Dominant tag (lowest position on a tie), its share and the size of each cluster."""
    by_tag = assigned.groupBy("cluster", (F.col("x") / F.lit(spread)).cast("int").alias("pos")).agg(
        F.sum(weight).alias("n")
    )
    dominant = by_tag.groupBy("cluster").agg(
        F.max(F.struct(F.col("n"), (-F.col("pos")).alias("neg_pos"))).alias("top"),
        F.sum("n").alias("size"),
    )
    labels = F.array(*[F.lit(t) for t in tags])
    return dominant.select(
        "cluster",
        F.element_at(labels, (-F.col("top.neg_pos") + 1).cast("int")).alias("label"),
        (F.lit(100.0) * F.col("top.n") / F.col("size")).alias("percent"),
        F.col("size").cast("bigint").alias("size"),
    )


def _ranked_profile(base: DataFrame, medians: DataFrame) -> DataFrame:
    order = Window.orderBy(F.desc("median_score"), F.asc("cluster"))
    return base.join(medians, "cluster").select(
        F.row_number().over(order).cast("int").alias("rank"),
        "cluster",
        "label",
        "percent",
        "size",
        "median_score",
    )


def cluster_profile(
    points: DataFrame,
    centroids: Sequence[Centroid],
    tags: Sequence[str] = LANGUAGES,
    spread: int = SPREAD,
) -> DataFrame:
    """Per non-empty cluster: dominant tag (lowest position on a tie), its share, size, median y.

    The points are first collapsed to distinct ``(x, y)`` with a weight, so the nearest-centroid
    search and every later shuffle handle one row per distinct point. The median is exact: for
    an even size it is the truncated mean of the two middle values, from a weighted percentile
    over the cluster's distinct scores.
    """
    assigned = kmeans_assign(collapse(points), centroids)
    base = _profile_base(assigned, tags, spread, F.col("w"))
    weighted = assigned.groupBy("cluster", "y").agg(F.sum("w").alias("w"))
    medians = weighted.groupBy("cluster").agg(
        F.percentile(F.col("y"), F.lit(0.5), F.col("w")).cast("bigint").alias("median_score")
    )
    return _ranked_profile(base, medians)


def cluster_tag_counts(
    points: DataFrame,
    centroids: Sequence[Centroid],
    tags: Sequence[str] = LANGUAGES,
    spread: int = SPREAD,
) -> DataFrame:
    """Points per (cluster, language) under the nearest-centroid rule: the table behind profiles."""
    assigned = kmeans_assign(collapse(points), centroids)
    labels = F.array(*[F.lit(t) for t in tags])
    counts = assigned.groupBy("cluster", (F.col("x") / F.lit(spread)).cast("int").alias("pos")).agg(
        F.sum("w").alias("points")
    )
    return counts.select(
        "cluster",
        F.element_at(labels, F.col("pos") + 1).alias("label"),
        F.col("points").cast("bigint").alias("points"),
    )


def approx_cluster_profile(
    points: DataFrame,
    centroids: Sequence[Centroid],
    tags: Sequence[str] = LANGUAGES,
    spread: int = SPREAD,
    accuracy: int = 10_000,
) -> DataFrame:
    """``cluster_profile`` with a bounded-memory approximate median (rank error ~ 1/accuracy)."""
    assigned = kmeans_assign(points, centroids)
    base = _profile_base(assigned, tags, spread, F.lit(1))
    medians = assigned.groupBy("cluster").agg(
        F.percentile_approx(F.col("y"), 0.5, accuracy).cast("bigint").alias("median_score")
    )
    return _ranked_profile(base, medians)
