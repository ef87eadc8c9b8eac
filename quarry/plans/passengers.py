"""Passenger survival jobs: preparation, forest tuning, holdout evaluation and batch scoring.

Tables ``passengers_train`` (labelled by ``Survived``) and ``passengers_score``. Each public
function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import drift
from quarry.operators import models as M
from quarry.operators import preparation as P
from quarry.operators import sampling
from quarry.session import input_tag, work_dir
from quarry.sources.readers import csv_sink, parquet_sink, read_table

# Split 70/30 with seed 42, five folds, and the forest grid: depth by bins by impurity.
SEED = 42
WEIGHTS = (0.7, 0.3)
N_FOLDS = 5
FOREST_GRID = [
    {"max_depth": d, "max_bins": b, "impurity": i}
    for d in (5, 10, 15)
    for b in (30, 40, 50)
    for i in ("gini", "entropy")
]


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers_train")


def _score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers_score")


def impute_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table with ages and fares filled by their means and ports by 'S'."""
    df = _train(spark, tables_dir)
    return P.impute_missing(df).select(*df.columns)


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of every class, sex and port value, most frequent first."""
    return P.category_index(P.impute_missing(_train(spark, tables_dir)))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator vectors of class, sex and port for every training row."""
    train = _train(spark, tables_dir)
    prepared = P.fit_preparation(train).transform(train)
    return prepared.select(
        "PassengerId", *[vector_to_array(c).alias(c) for c in P.vector_columns()]
    )


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of both tables from one preparation fitted on the training rows."""
    train, score = _train(spark, tables_dir), _score(spark, tables_dir)
    prep = P.fit_preparation(train)

    def features_of(df: DataFrame, source: str) -> DataFrame:
        return prep.transform(df).select(
            "PassengerId", F.lit(source).alias("source"), vector_to_array("features").alias("features")
        )

    return features_of(train, "train").unionByName(features_of(score, "score"))


def holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-prediction areas of the stand-in rule 'female survives' against the labels."""
    df = _train(spark, tables_dir).select(
        F.col("Survived").alias("label"), F.when(F.col("Sex") == "female", 1).otherwise(0).alias("prediction")
    )
    return M.hard_prediction_metrics(df)


@dataclass
class TunedForest:
    params: dict
    preparation: P.Preparation
    model: object
    auc: float | None = None
    area_roc: float | None = None
    area_pr: float | None = None
    test_rows: int | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """``(PassengerId, probability, Survived)`` for every row, with the training-fitted preparation."""
        prepared = self.preparation.transform(df)
        return M.scored(self.model, prepared).select(
            "PassengerId", "probability", F.col("prediction").cast("int").alias("Survived")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """``(PassengerId, Survived)`` for every row."""
        return self.score(df).select("PassengerId", "Survived")

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model below ``path``, which must not hold one yet."""
        self.preparation.model.save(f"{path}/preparation")
        self.model.save(f"{path}/forest")
        means = F.create_map(*[F.lit(x) for pair in self.preparation.means.items() for x in pair])
        _tuned_row(spark, self).withColumn("means", means).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TunedForest:
        """A stored model, ready to predict without any fitting."""
        row = spark.read.parquet(f"{path}/settings").first()
        preparation = P.Preparation(row["means"], PipelineModel.load(f"{path}/preparation"))
        params = {name: row[name] for name in FOREST_GRID[0]}
        forest = RandomForestClassificationModel.load(f"{path}/forest")
        return cls(params, preparation, forest, row["auc"], row["area_roc"], row["area_pr"], row["test_rows"])


def _forest(params: dict):
    return M.random_forest(
        num_trees=20, max_depth=params["max_depth"], impurity=params["impurity"], max_bins=params["max_bins"],
        seed=SEED, label="label",
    )


def tune_forest_model(train_table: DataFrame, parallelism: int = 8) -> TunedForest:
    """Split 70/30, fit preparation on the 70%, five-fold grid search, evaluate on the 30%."""
    split = sampling.train_test_split(train_table, "PassengerId", WEIGHTS, SEED)
    fit_rows = split.where(F.col("split") == "train")
    prep = P.fit_preparation(fit_rows)

    def labelled(df: DataFrame) -> DataFrame:
        return prep.transform(df).withColumn("label", F.col("Survived").cast("double"))

    train = M.with_folds(labelled(fit_rows), "PassengerId", N_FOLDS, SEED).select("features", "label", "fold").cache()
    test = labelled(split.where(F.col("split") == "test")).select("features", "label").cache()
    try:
        # A forest grown to the largest depth holds those of smaller depths with the same other settings.
        depths = sorted({p["max_depth"] for p in FOREST_GRID})
        grown = [p for p in FOREST_GRID if p["max_depth"] == depths[-1]]
        stored = work_dir(train.sparkSession, "forest_search", uuid.uuid4().hex)
        per_fold = []
        for f in range(N_FOLDS):
            fit_f = M.packed(train.where(F.col("fold") != f))
            held = M.packed(train.where(F.col("fold") == f))

            def task(i, params, f=f, fit_f=fit_f, held=held):
                return lambda: M.auc_by_depth(_forest(params).fit(fit_f), held, depths, f"{stored}/{f}-{i}")

            areas = M.run_concurrently([task(i, p) for i, p in enumerate(grown)], parallelism)
            per_fold.append({(p["max_bins"], p["impurity"], d): a for p, by in zip(grown, areas) for d, a in by.items()})
        candidates = []
        for p in FOREST_GRID:
            values = [fold[p["max_bins"], p["impurity"], p["max_depth"]] for fold in per_fold]
            values = [v for v in values if v is not None]
            candidates.append(M.Candidate(p, sum(values) / len(values) if values else None))
        best = FOREST_GRID[M.best_index(candidates)]
        model = _forest(best).fit(train.select("features", "label"))
        predictions = M.scored(model, test).cache()
        auc = M.auc_value(predictions)
        hard = M.hard_prediction_metrics(predictions).collect()[0]
        n_test = predictions.count()
        predictions.unpersist()
    finally:
        train.unpersist()
        test.unpersist()
    return TunedForest(best, prep, model, auc, hard["area_roc"], hard["area_pr"], n_test)


TUNED_SCHEMA = T.StructType(
    [
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_bins", T.IntegerType()),
        T.StructField("impurity", T.StringType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("area_roc", T.DoubleType()),
        T.StructField("area_pr", T.DoubleType()),
        T.StructField("test_rows", T.LongType()),
    ]
)


def _tuned_row(spark: SparkSession, tuned: TunedForest) -> DataFrame:
    p = tuned.params
    row = (p["max_depth"], p["max_bins"], p["impurity"], tuned.auc, tuned.area_roc, tuned.area_pr, tuned.test_rows)
    return spark.createDataFrame([row], TUNED_SCHEMA)


def tune_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning forest settings and their holdout metrics."""
    return _tuned_row(spark, tune_forest_model(_train(spark, tables_dir)))


def passenger_survival_to(spark: SparkSession, train: DataFrame, score: DataFrame, out_dir: str) -> DataFrame:
    """Tune on the training table, write holdout metrics, score the second table as a CSV folder."""
    tuned = tune_forest_model(train)
    parquet_sink(_tuned_row(spark, tuned), f"{out_dir}/holdout")
    csv_sink(tuned.predict(score), f"{out_dir}/predictions")
    schema = "PassengerId BIGINT, Survived INT"
    return spark.read.option("header", True).schema(schema).csv(f"{out_dir}/predictions")


def passenger_survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole passenger job over ``tables_dir``; returns the written predictions."""
    out = work_dir(spark, "passenger_survival_job", input_tag(tables_dir))
    return passenger_survival_to(spark, _train(spark, tables_dir), _score(spark, tables_dir), out)


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One survival prediction per passenger of the scoring table, written as a headed CSV folder."""
    tuned = tune_forest_model(_train(spark, tables_dir))
    out = work_dir(spark, "batch_predict", input_tag(tables_dir))
    csv_sink(tuned.predict(_score(spark, tables_dir)), f"{out}/predictions")
    return spark.read.option("header", True).schema("PassengerId BIGINT, Survived INT").csv(f"{out}/predictions")


#: Settings of the forest that is trained once and stored.
SAVED_FOREST = {"max_depth": 10, "max_bins": 50, "impurity": "gini"}


def fit_survival_model(train: DataFrame, params: dict = SAVED_FOREST) -> TunedForest:
    """Fit preparation and forest on all rows of ``train``, with given settings and no search."""
    preparation = P.fit_preparation(train)
    labelled = preparation.transform(train).select("features", F.col("Survived").cast("double").alias("label"))
    return TunedForest(params, preparation, _forest(params).fit(labelled))


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store the survival model, then score the second table from the stored copy alone."""
    path = work_dir(spark, "survival_model", input_tag(tables_dir), uuid.uuid4().hex)
    fit_survival_model(_train(spark, tables_dir)).save(spark, path)
    return TunedForest.load(spark, path).score(_score(spark, tables_dir))


def scoring_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the passengers to score differ from those of the training table, per model input."""
    train = _train(spark, tables_dir).dropDuplicates(["PassengerId"])
    gaps = drift.distribution_gaps(train, _score(spark, tables_dir), P.NUMERIC, P.CATEGORICAL)
    return gaps.withColumnsRenamed({"first_null_share": "train_null_share", "second_null_share": "score_null_share"})
