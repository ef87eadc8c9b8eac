"""Survey cohorts: column classification, wide sums and the three grouped forms."""

from __future__ import annotations

import pytest

from quarry.operators import cohorts
from quarry.plans import survey

from helpers import assert_same_rows, spark_rows


def test_classification_first_rule_wins():
    groups = cohorts.classify_columns(["tucaseid", "t180501", "t050101", "t180101", "t110101", "t020101", "t170101", "t500101"])
    assert groups == {"work": ["t180501", "t050101"], "primaryNeeds": ["t180101", "t110101"], "other": ["t020101", "t170101"]}


def test_empty_group_is_an_error():
    with pytest.raises(ValueError, match="work"):
        cohorts.classify_columns(["t010101", "t020101"])


def test_very_wide_sum_plans(spark):
    names = [f"t01{i:04d}" for i in range(600)] + ["t050101", "t020101"]
    row = spark.createDataFrame([tuple([1] * len(names))], ", ".join(f"{n} int" for n in names))
    hours = row.select(*cohorts.hour_columns(row.columns)).collect()[0]
    assert hours["primaryNeeds"] == pytest.approx(10.0)


def test_null_activity_makes_group_null(spark):
    df = spark.createDataFrame([(1, None, 60, 30)], "tucaseid bigint, t010101 int, t050101 int, t020101 int")
    row = cohorts.activity_group_hours(df).collect()[0]
    assert row["primaryNeeds"] is None and row["work"] == 1.0 and row["other"] == 0.5


def test_labels_follow_code_rules(spark):
    df = spark.createDataFrame(
        [(1, None, None, None), (2, 2, 1, 22), (3, 3, 2, 23), (4, 1, 1, 14), (5, 4, 1, 56)],
        "tucaseid bigint, telfs int, tesex int, teage int",
    )
    got = spark_rows(cohorts.demographic_buckets(df))
    assert_same_rows(
        got,
        [
            (1, "not working", "female", "elder"),
            (2, "working", "male", "young"),
            (3, "not working", "female", "active"),
            (4, "working", "male", "elder"),
            (5, "not working", "male", "elder"),
        ],
    )


def test_three_grouped_forms_agree(spark, sf001):
    a = spark_rows(survey.time_use_grouped(spark, sf001))
    assert a == spark_rows(survey.time_use_grouped_sql(spark, sf001))
    assert a == spark_rows(survey.time_use_grouped_typed(spark, sf001))


def test_typed_summary_requires_fields(spark):
    df = spark.createDataFrame([("working", "male")], "working string, sex string")
    with pytest.raises(Exception):
        cohorts.typed_summary(df).collect()
