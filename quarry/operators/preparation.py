"""Preparation of a mixed-type table: mean imputation, category indexing, one-hot vectors.

Preparation is fitted once, on training rows only, and the same fitted object transforms every
table afterwards, so a given set of values always yields the same features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns filled with their training mean, the fill value of the port column, the categorical
# columns, and the numeric columns that lead the feature vector.
MEAN_FILLED = ["Age", "Fare"]
PORT_COLUMN = "Embarked"
PORT_FILL = "S"
CATEGORICAL = ["Pclass", "Sex", "Embarked"]
NUMERIC = ["Age", "SibSp", "Parch", "Fare"]


def column_means(df: DataFrame, columns: Sequence[str] = MEAN_FILLED) -> dict[str, float]:
    """Mean of each column's non-null values over the table, 0.0 when there are none (one job)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).collect()[0]
    return {c: (row[c] if row[c] is not None else 0.0) for c in columns}


def fill_missing(df: DataFrame, means: dict[str, float], port_fill: str = PORT_FILL) -> DataFrame:
    """Replace nulls of the mean-filled columns by their means (as doubles) and of the port by ``port_fill``."""
    out = df
    for c, m in means.items():
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(m))))
    return out.withColumn(PORT_COLUMN, F.coalesce(F.col(PORT_COLUMN), F.lit(port_fill)))


def impute_missing(df: DataFrame) -> DataFrame:
    """Fill ages and fares with their means over ``df`` and missing ports with 'S'."""
    return fill_missing(df, column_means(df))


def category_index(df: DataFrame, columns: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Per column and distinct value (as text): index from 0 by descending frequency, ties by text."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.select(
        "column_name",
        "value",
        (F.row_number().over(order) - 1).cast("double").alias("index"),
        "frequency",
    )


def _index_name(c: str) -> str:
    return f"{c.lower()}_idx"


def _vector_name(c: str) -> str:
    return f"{c.lower()}_vec"


def encoding_pipeline(columns: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC) -> Pipeline:
    """Index (most frequent first, ties alphabetical; unseen values fail), one-hot, assemble."""
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=[_index_name(c) for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="error",
    )
    encoder = OneHotEncoder(
        inputCols=[_index_name(c) for c in columns],
        outputCols=[_vector_name(c) for c in columns],
        dropLast=True,
        handleInvalid="error",
    )
    assembler = VectorAssembler(
        inputCols=list(numeric) + [_vector_name(c) for c in columns], outputCol="features", handleInvalid="error"
    )
    return Pipeline(stages=[indexer, encoder, assembler])


@dataclass
class Preparation:
    """Fitted preparation: training means and the fitted index / one-hot / assemble stages."""

    means: dict[str, float]
    model: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        filled = fill_missing(df, self.means)
        for c in CATEGORICAL:
            filled = filled.withColumn(c, F.col(c).cast("string"))
        return self.model.transform(filled)


def fit_preparation(train: DataFrame) -> Preparation:
    """Fit the preparation on training rows only."""
    means = column_means(train)
    filled = fill_missing(train, means)
    for c in CATEGORICAL:
        filled = filled.withColumn(c, F.col(c).cast("string"))
    return Preparation(means=means, model=encoding_pipeline().fit(filled))


def vector_columns(columns: Sequence[str] = CATEGORICAL) -> list[str]:
    return [_vector_name(c) for c in columns]
