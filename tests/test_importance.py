"""Feature importances on rows made up for the test, with an interaction and copies."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators import importance

from helpers import spark_rows


def test_a_shuffled_score_loses_its_order(spark):
    """The score of this model is its second feature, so its area is 1, and about a half when shuffled."""

    class Second:
        class featureImportances:
            toArray = staticmethod(lambda: [0.0, 1.0])

        @staticmethod
        def transform(df):
            from pyspark.ml.functions import array_to_vector, vector_to_array

            p = vector_to_array("features")[1]
            return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))

    rows = [(i, [0.5, i / 10], float(i > 4)) for i in range(10)]
    table = spark.createDataFrame(rows, "sample_id long, features array<double>, label double")
    found = spark_rows(importance.permutation_importance(Second, table, repeats=40))
    assert [r[0] for r in found] == [1]
    assert 0.35 < found[0][1] < 0.75
