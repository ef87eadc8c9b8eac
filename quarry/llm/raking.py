"""Mix sources to target weights by iterative proportional fitting.

Token weights are raked until their sums by source, by language and by topic all meet the wanted
shares. Documents are then drawn in proportion to the weights, several times where need be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import broadcast_if_small
from quarry.session import keep

OTHER = "other"
GROUPS_PER_TASK = 100_000


def topic_by_words(text: Column, topics: Mapping[str, Sequence[str]]) -> Column:
    """The first topic of which the text holds a listed word, in any case; ``other`` if none."""
    topic = F.lit(OTHER)
    for name, listed in reversed(list(topics.items())):
        pattern = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(listed) + r")(?![\p{L}\p{N}])"
        topic = F.when(F.coalesce(text, F.lit("")).rlike(pattern), name).otherwise(topic)
    return topic


def rake(cells: np.ndarray, targets: Sequence[np.ndarray], tolerance: float = 1e-6, passes: int = 1000) -> np.ndarray:
    """Factors per cell that bring the marginal sums of ``cells`` to the target shares.

    Every axis is scaled in turn until no marginal share is off by more than ``tolerance``.
    Targets of empty slices are shared out among the others.
    """
    total = cells.sum()
    fitted = cells / total if total else cells.copy()
    for _ in range(passes):
        worst = 0.0
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(cells.ndim) if a != axis)
            sums = fitted.sum(axis=others)
            wanted = np.where(sums > 0, target, 0.0)
            wanted = wanted / wanted.sum() if wanted.sum() else sums
            worst = max(worst, float(np.abs(sums - wanted).max(initial=0.0)))
            factor = np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0)
            fitted = fitted * factor.reshape([-1 if a == axis else 1 for a in range(cells.ndim)])
        if worst <= tolerance:
            break
    return np.divide(fitted * total, cells, out=np.zeros_like(cells), where=cells > 0)


def _fit_groups(groups: DataFrame, goal: str, factors: np.ndarray) -> tuple[np.ndarray, float]:
    """Sums per cell when every group is scaled to its goal, and the largest weight in any cell."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, largest = np.zeros(len(factors)), 0.0
        for batch in batches:
            if len(batch):
                cells, tokens = np.concatenate(batch["cells"]), np.concatenate(batch["tokens"])
                group = np.repeat(np.arange(len(batch)), batch["cells"].map(len))
                now = np.bincount(group, tokens * factors[cells])
                boost = np.divide(batch[goal].to_numpy(), now, out=np.zeros_like(now), where=now > 0)
                weights = boost[group] * factors[cells]
                sums += np.bincount(cells, tokens * weights, len(factors))
                largest = max(largest, weights.max())
        yield pd.DataFrame({"sums": [sums], "largest": [largest]})

    parts = groups.select("cells", "tokens", goal).mapInPandas(fit, "sums array<double>, largest double").collect()
    return sum((np.array(p["sums"]) for p in parts), np.zeros(len(factors))), max((p["largest"] for p in parts), default=0.0)


def _marginals(table: np.ndarray) -> list[np.ndarray]:
    return [table.sum(axis=tuple(a for a in range(table.ndim) if a != axis)) for axis in range(table.ndim)]


def _wanted_shares(now: np.ndarray, names: Sequence[str], targets: Mapping[str, float]) -> np.ndarray:
    """A share for every name: its target, or its present share if it has none; 0 if it is empty."""
    share = np.array([targets.get(name, math.nan) for name in names])
    free, given = now[np.isnan(share)].sum(), np.nansum(share[now > 0])
    return np.where(np.isnan(share), now, np.where(now > 0, share * (1 - free) / given, 0.0) if given else now)


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]],
    tokens: Column,
    key: str = "doc_id",
    largest_boost: float = 4.0,
    tempered: str | None = None,
    power: float = 0.5,
    tolerance: float = 1e-6,
    passes: int = 1000,
) -> DataFrame:
    """Add ``weight``, ``copies``, ``probability`` and ``sampled`` to every document.

    ``targets`` maps each category column to the wanted token share of its values. Values without
    a target, null included, form one group ``other`` that keeps its present share unless a
    target names it. The table of cells is thus no larger than the product of the target lists.

    Every value of the column ``tempered`` gets a share in proportion to a power of its tokens,
    which lifts small values over large ones; null keeps its present share. There may be any
    number of values: their sums stay distributed, and each pass only collects the cells. Passes
    end when the shares are met, or come no closer because the targets contradict each other.

    ``copies`` says how often a document is drawn: its raked weight over ``largest_boost``, where
    a seeded hash of the key decides on the fraction. Heavier documents are thus drawn more than
    once, and the drawn tokens meet the targets. ``probability`` is the chance of being drawn at
    all, and ``sampled`` tells whether it was. An empty table gives an empty result.
    """
    values = [[OTHER, *(v for v in listed if v != OTHER)] for listed in targets.values()]
    cell = F.lit(0)
    for column, names in zip(targets, values):
        place = F.array_position(F.array(*map(F.lit, names)), F.col(column)).cast("int") - 1
        cell = cell * len(names) + F.greatest(F.coalesce(place, F.lit(0)), F.lit(0))
    group = F.col(tempered) if tempered else F.lit(None).cast("string")
    placed = docs.select("*", group.alias("__group"), cell.alias("__cell"), tokens.cast("double").alias("__tokens"))
    sums = placed.groupBy("__group", "__cell").agg(F.sum("__tokens").alias("n")).where("n > 0")
    groups = keep(
        sums.groupBy("__group").agg(
            F.collect_list("__cell").alias("cells"), F.collect_list("n").alias("tokens"), F.sum("n").alias("size")
        )
    )
    unnamed, raised = F.col("__group").isNull(), F.pow("size", F.lit(power))
    n_groups, total, free, named = groups.agg(
        F.count(F.lit(1)), F.sum("size"), F.sum(F.when(unnamed, F.col("size"))), F.sum(F.when(~unnamed, raised))
    ).first()
    total = total or 1.0
    share = F.col("size") / total
    goal = F.when(unnamed, share).otherwise(raised * ((1 - (free or 0.0) / total) / (named or 1.0)))
    groups = groups.select("__group", "cells", "tokens", share.alias("share"), goal.alias("goal"))
    groups = keep(groups.coalesce(-(-n_groups // GROUPS_PER_TASK) or 1))

    shape = [len(names) for names in values]
    factors = np.ones(math.prod(shape))
    present = _marginals(_fit_groups(groups, "share", factors)[0].reshape(shape))
    wanted = [_wanted_shares(now, names, listed) for now, names, listed in zip(present, values, targets.values())]
    before = math.inf
    for _ in range(passes):
        fitted, largest = _fit_groups(groups, "goal", factors)
        fitted = fitted.reshape(shape) / (fitted.sum() or 1.0)
        off = sum(float(np.abs(now - due).sum()) for now, due in zip(_marginals(fitted), wanted))
        if off <= tolerance or before - off <= tolerance:
            break
        before, factors = off, factors * rake(fitted, wanted).ravel()

    by_cell = F.array(*(F.lit(float(f)) for f in factors))
    scaled = F.zip_with("cells", "tokens", lambda c, n: n * F.get(by_cell, c))
    now = F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b)
    boosts = groups.select(F.col("__group").alias("__boosted"), F.when(now > 0, F.col("goal") * total / now).alias("__boost"))
    scale = min(largest_boost, largest * total) or 1.0
    expected = F.col("weight") / scale
    draw = F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 30)) / float(1 << 30)
    return (
        placed.join(broadcast_if_small(boosts), F.col("__group").eqNullSafe(F.col("__boosted")), "left")
        .withColumn("weight", F.coalesce("__boost", F.lit(0.0)) * F.get(by_cell, F.col("__cell")))
        .withColumn("copies", F.floor(expected) + (draw < expected - F.floor(expected)).cast("long"))
        .withColumn("probability", F.least(F.lit(1.0), expected))
        .withColumn("sampled", F.col("copies") > 0)
        .drop("__group", "__cell", "__tokens", "__boosted", "__boost")
    )
