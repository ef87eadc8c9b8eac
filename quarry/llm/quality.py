"""A text quality classifier learned from trusted good texts and unlabelled web text.

The classifier minimises the non-negative unbiased risk of positive-unlabelled learning: the loss
on good texts, plus the loss of calling unlabelled text good, less what good texts among the
unlabelled ones account for, where that difference may not fall below zero.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "!#$%&*|<>{}[]=+~^@\\_/"
LETTER_CASE = re.compile(r"[A-ZÀ-ÖØ-Þ]")
BINS = 8


def text_features(text: str | None) -> list[float]:
    """Plain statistics of a whole text; an empty or null one gives all zeros."""
    if not text:
        return [0.0] * N_FEATURES
    n = len(text)
    words = text.split()
    m = max(len(words), 1)
    folded = [w.strip(".,;:").lower() for w in words]
    repeats = sum(map(str.__eq__, folded, folded[1:]))
    triples = sum(a == b == c for a, b, c in zip(folded, folded[1:], folded[2:])) if repeats else 0
    marks = [text.count(c) / m for c in SYMBOLS]
    return [
        math.log1p(n),
        n / m,
        len(set(folded)) / m,
        repeats / m,
        triples / m,
        len(LETTER_CASE.findall(text)) / n,
        sum(map(str.isupper, words)) / m,
        text.count("\n") / m,
        (text.count(".") + text.count(",")) / m,
        sum(marks),
        max(marks),
        sum(text.count(c) for c in "0123456789") / n,
    ]


N_FEATURES = 12


@dataclass
class QualityModel:
    """An additive model: every feature falls into one of a few ranges, each with a weight."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def spread(self, features: np.ndarray) -> np.ndarray:
        """Indicator columns, one for each range of each feature."""
        out = np.zeros((len(features), N_FEATURES * (BINS + 1)))
        for j in range(N_FEATURES):
            at = np.searchsorted(self.edges[j], features[:, j], side="left")
            out[np.arange(len(features)), j * (BINS + 1) + at] = 1.0
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.spread(features) @ self.weights + self.bias)))


def _fit(good: np.ndarray, web: np.ndarray, prior: float, rounds: int = 1500, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative risk of the logistic loss by full-batch gradient steps (Adam)."""
    # Half of the cut points follow the unlabelled texts, half the span that good ones leave open.
    inner = np.linspace(0, 1, BINS // 2 + 2)[1:-1]
    tails = np.array([0.01, 0.99, 0.001, 0.999])
    edges = np.stack([np.sort(np.r_[np.quantile(web[:, j], inner), np.quantile(good[:, j], tails)]) for j in range(N_FEATURES)])
    model = QualityModel(edges, np.zeros(N_FEATURES * (BINS + 1)), 0.0)
    p = np.c_[model.spread(good), np.ones(len(good))]
    u = np.c_[model.spread(web), np.ones(len(web))]
    w = np.zeros(p.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        at_p, at_u = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        as_good = prior * (p.T @ (at_p - 1)) / len(p)
        as_bad = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        bad_risk = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        slope = as_good + as_bad if bad_risk >= 0 else -as_bad
        slope = slope + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(edges, w[:-1], float(w[-1]))


def _sample(rows: DataFrame, n: int, most: int) -> DataFrame:
    """About ``most`` of the ``n`` rows, chosen by a hash of the key."""
    share = min(1.0, most / max(n, 1))
    return rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))


def _features_of(rows: DataFrame) -> np.ndarray:
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    found = rows.select(measure("text").alias("f")).toPandas()["f"]
    return np.array(found.tolist(), dtype=np.float64).reshape(-1, N_FEATURES)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 20_000,
) -> QualityModel | None:
    """Learn from the texts labelled 1 and from all texts of ``docs`` taken as unlabelled.

    Each side is a hash sample of about ``max_rows`` rows. The class prior is the share of 1
    among the labels, each way counted once more. Null labels and null texts teach nothing.
    Returns None when there is no text labelled 1.
    """
    web = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    marks = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna().distinct()
    counts = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    n_good = counts.get(1, 0)
    if not n_good:
        return None
    # The sampled keys number about max_rows, so they can be sent to every task.
    chosen = F.broadcast(_sample(marks.where("label = 1").select("key"), n_good, max_rows))
    good = web.join(chosen, "key", "left_semi")
    some = _sample(web, web.select("key").count(), max_rows)
    prior = (n_good + 1) / (sum(counts.values()) + 2)
    good_features, web_features = _features_of(good), _features_of(some)
    return _fit(good_features, web_features, prior) if len(good_features) and len(web_features) else None


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.3,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: the key, the columns of ``keep``, ``score`` and ``predicted``.

    Whole texts are read; null and empty ones are scored like any other. Without a model every
    score is 0.5. Repeated rows stay and an empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series([0.5] * len(texts))
        features = np.array([text_features(t) for t in texts], dtype=np.float64).reshape(-1, N_FEATURES)
        return pd.Series(model.score(features))

    kept = dict.fromkeys((key, *keep))
    scored = docs.select(*kept, score(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
