"""Exact search for the vectors with the largest inner products, by columnar branch and bound.

Candidates lie in vertical layout, one array per dimension. Scores are summed up a block of
dimensions at a time, a query's largest ones first. What the rest can still add is bounded by the
remaining mass of both vectors, and candidates that cannot reach the best k any more drop out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS_PER_BLOCK = 8
CANDIDATES_PER_TASK = 8192
QUERIES_PER_TASK = 2048
EXACT = float(1 << 53)  # sums of whole numbers below this are exact in doubles


def _first_of_each(ids: np.ndarray) -> np.ndarray:
    """Where each distinct id starts in sorted ``ids``."""
    return np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)


def best_of_block(query: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates other than ``own``, ties to the smaller id.

    ``columns`` has one row per dimension; all values are whole numbers. ``ids`` ascend. An id with
    several vectors counts once, with the best of them.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    scores, mass, left = np.where(ids == own, -np.inf, 0.0), (columns * columns).sum(axis=0), float(query @ query)
    firsts = _first_of_each(ids)
    for at in range(0, len(query), DIMENSIONS_PER_BLOCK):
        dims = order[at : at + DIMENSIONS_PER_BLOCK]
        block = columns[dims]
        scores += query[dims] @ block
        mass -= (block * block).sum(axis=0)
        left -= float(query[dims] @ query[dims])
        if len(firsts) > k:
            reach = np.sqrt(np.maximum(mass, 0) * max(left, 0.0)) * (1 + 1e-9) + 1e-3
            bar = np.partition(np.maximum.reduceat(scores - reach, firsts), -k)[-k]
            alive = scores + reach >= bar
            if alive.sum() < 0.7 * len(ids):
                columns, scores, mass, ids = columns[:, alive], scores[alive], mass[alive], ids[alive]
                firsts = _first_of_each(ids)
    best, ids = np.maximum.reduceat(scores, firsts) if len(firsts) else scores, ids[firsts]
    top = np.lexsort((ids, -best))[:k]
    top = top[best[top] > -np.inf]
    return ids[top], best[top]


def _exact_scores(query: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The same for numbers too large for doubles, with Python's integers; ends at the range of a long."""
    whole, best = [int(x) for x in query], {}
    for i, row in zip(ids.tolist(), columns.T):
        if i != own:
            score = sum(a * int(b) for a, b in zip(whole, row))
            best[i] = max(score, best.get(i, score))
    top = sorted(best, key=lambda i: (-best[i], i))[:k]
    return np.array(top, dtype=ids.dtype), np.array([max(-(1 << 63), min((1 << 63) - 1, best[i])) for i in top], dtype=np.int64)


def top_matches(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    scale: int = 1024,
) -> DataFrame:
    """The k best other rows of every query row: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Every component counts as ``floor(scale * x)``. Rows with a null vector, or with a null or
    non-finite component, take no part, and vectors meet only others of the same length. Ties go
    to the smaller key; a query with fewer than k partners returns them all. A key with several rows
    is one partner, by its best vector, and asks once, with the smallest of its vectors. Queries and
    candidates meet in blocks of bounded size.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & finite)
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("asks"))
    asking = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    per_id = rows.groupBy("id").agg(F.count("*").alias("rows"), F.max("asks").alias("asks"))
    n, n_ids, n_asking = per_id.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("*"), F.count_if("asks")).first()
    repeated = n > n_ids
    if repeated:
        rows = rows.dropDuplicates(["id", "v"])
    blocks, chunks = -(-n // CANDIDATES_PER_TASK) or 1, -(-n_asking // QUERIES_PER_TASK) or 1
    dims = F.size("v").alias("dims")
    all_blocks, all_chunks = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, chunks))
    asked = asking.select("id", "v", dims, F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), all_blocks.alias("block"))
    offered = rows.select("id", "v", dims, F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias("block"), all_chunks.alias("chunk"))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("id")
            ids = candidates["id"].to_numpy()
            columns = np.floor(scale * np.stack(candidates["v"]).astype(np.float64)).T.copy()
            widest = np.abs(columns).max(initial=0.0)
            for query_id, v in zip(queries["id"], queries["v"]):
                query = np.floor(scale * np.asarray(v, dtype=np.float64))
                size = max(widest, np.abs(query).max(initial=0.0))
                search_block = best_of_block if size * size * max(len(query), 1) < EXACT else _exact_scores
                got, scores = search_block(query, columns, ids, k, query_id)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": got, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    unit = ["dims", "chunk", "block"]
    found = asked.groupBy(*unit).cogroup(offered.groupBy(*unit)).applyInPandas(search, "query_id long, vec_id long, score long")
    if repeated:
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
