"""Classifier building blocks against direct computations, and the quality bars of the jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.operators.sampling import train_test_split
from quarry.plans import passengers
from quarry.session import input_tag, work_dir
from quarry.sources.readers import read_table

from helpers import spark_rows


def test_preparation_fitted_once_and_reused(spark, sf001):
    prepared = passengers.prepare_features(spark, sf001)
    rows = prepared.collect()
    assert {r["source"] for r in rows} == {"train", "score"}
    assert len({len(r["features"]) for r in rows}) == 1
    by_values = {}
    train = spark.read.parquet(f"{sf001}/passengers_train.parquet")
    score = spark.read.parquet(f"{sf001}/passengers_score.parquet")
    raw = train.drop("Survived").unionByName(score).where("Age IS NOT NULL AND Fare IS NOT NULL AND Embarked IS NOT NULL")
    keyed = {r["PassengerId"]: (r["Age"], r["SibSp"], r["Parch"], r["Fare"], r["Pclass"], r["Sex"], r["Embarked"]) for r in raw.collect()}
    for r in rows:
        if r["PassengerId"] in keyed:
            key = keyed[r["PassengerId"]]
            assert by_values.setdefault(key, r["features"]) == r["features"]


def test_index_categories_order(spark, sf001):
    rows = passengers.index_categories(spark, sf001).collect()
    for col in ("Pclass", "Sex", "Embarked"):
        part = sorted((r for r in rows if r["column_name"] == col), key=lambda r: r["index"])
        keys = [(-r["frequency"], r["value"]) for r in part]
        assert keys == sorted(keys)


def test_passenger_job_laws(spark, sf001):
    preds = passengers.passenger_survival_job(spark, sf001)
    score = spark.read.parquet(f"{sf001}/passengers_score.parquet")
    assert preds.count() == score.count() == preds.select("PassengerId").distinct().count()
    joined = preds.join(score, "PassengerId").groupBy("Sex").agg(F.avg("Survived").alias("s"))
    share = {r["Sex"]: r["s"] for r in joined.collect()}
    assert share["female"] > share["male"]
    assert set(r[0] for r in spark_rows(preds.select("Survived").distinct())) <= {0, 1}
    # The forest that made them: one row with settings of the grid, measured on the rows left out.
    [winner] = spark.read.parquet(work_dir(spark, "passenger_survival_job", input_tag(sf001), "holdout")).collect()
    assert {k: winner[k] for k in ("max_depth", "max_bins", "impurity")} in passengers.FOREST_GRID
    assert len(passengers.FOREST_GRID) == 18 and winner["auc"] >= 0.72
    train = spark.read.parquet(f"{sf001}/passengers_train.parquet")
    split = train_test_split(train, "PassengerId", passengers.WEIGHTS, passengers.SEED)
    assert winner["test_rows"] == split.where("split = 'test'").count()


def test_forests_of_all_depths_are_fitted_once(spark, sf0001, monkeypatch):
    fitted = []
    forest = passengers._forest
    monkeypatch.setattr(passengers, "_forest", lambda p: fitted.append(p["max_depth"]) or forest(p))
    monkeypatch.setattr(passengers, "FOREST_GRID", [{"max_depth": d, "max_bins": 30, "impurity": "gini"} for d in (2, 3, 4)])
    passengers.tune_forest_model(read_table(spark, sf0001, "passengers_train"))
    assert fitted[:-1] == [4] * passengers.N_FOLDS
