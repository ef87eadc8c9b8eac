"""Readers, writers and the posting-line parser on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import types as T

from quarry.plans import clicks, passengers, postings, survey
from quarry.sources import readers
from quarry.sources.postings import parse_postings

from helpers import assert_same_rows, spark_rows


def test_posting_rules(spark):
    # Made-up posting lines covering each format rule.
    lines = [
        "1,10,,,5,Java",
        "1,11,12,,3",
        "2,12,,10,-4,",
        "2,13,,,7,",
        "1,14,,,12a,Java",
        "1,15,,, 7,Java",
        "1,16,,,1234567890123456789012,Java",
        "3,17,,,1,",
        "1,18,,,2,Scala,extra,fields",
        "2,19,,x,1",
        "1,20",
        "",
        "2,21,,10,0,,",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = parse_postings(df)
    assert_same_rows(
        spark_rows(parsed.postings),
        [
            (1, 10, None, None, 5, "Java"),
            (1, 11, 12, None, 3, None),
            (2, 12, None, 10, -4, None),
            (3, 17, None, None, 1, None),
            (1, 18, None, None, 2, "Scala"),
            (2, 21, None, 10, 0, None),
        ],
    )
    rejected = {r["line"]: r["reason"] for r in parsed.rejected.collect()}
    assert set(rejected) == {"2,13,,,7,", "1,14,,,12a,Java", "1,15,,, 7,Java", "1,16,,,1234567890123456789012,Java", "2,19,,x,1", "1,20", ""}
    assert rejected["2,13,,,7,"] == "answer without parent"


def test_csv_round_trip(spark, scratch_dir, sf001):
    df = spark.read.parquet(f"{sf001}/passengers_score.parquet")
    readers.csv_sink(df, f"{scratch_dir}/p")
    names, back = readers.csv_scan_inferred(spark, f"{scratch_dir}/p", schema=df.schema)
    assert names == df.columns
    assert_same_rows(spark_rows(back), spark_rows(df))
    strings = readers.csv_scan_strings(spark, f"{scratch_dir}/p")
    assert dict(strings.dtypes)["Age"] == "string"
    assert strings.count() == df.count()


def test_text_scan_and_numeric_rows(spark, scratch_dir):
    path = f"{scratch_dir}/lines.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("a,1\nb,x\n")
    lines = readers.text_scan(spark, path)
    assert [r["line"] for r in lines.collect()] == ["a,1", "b,x"]
    table = spark.createDataFrame([("a", "1"), ("b", "x")], "k string, v string")
    assert spark_rows(readers.ingest_numeric_rows(table)) == [("a", 1.0), ("b", None)]


def test_jobs_on_raw_files_equal_those_on_parquet(spark, scratch_dir, sf0001):
    for name in ("ad_impressions", "ua_blocklist", "time_use", "passengers_train"):
        readers.csv_sink(spark.read.parquet(f"{sf0001}/{name}.parquet"), f"{scratch_dir}/{name}.csv")
    spark.read.parquet(f"{sf0001}/posting_lines.parquet").write.text(f"{scratch_dir}/posting_lines.txt")
    for job in (clicks.top_agents_by_ctr, survey.time_use_grouped, passengers.impute_missing, postings.best_answer_score):
        stored, raw = job(spark, sf0001), job(spark, scratch_dir)
        assert raw.columns == stored.columns
        assert_same_rows(spark_rows(raw), spark_rows(stored))


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    # Made-up rows: swapped columns, one that no job needs, and a number that is none.
    with open(f"{scratch_dir}/passengers.csv", "w", encoding="utf-8") as f:
        f.write("Age,extra,PassengerId\n22.5,x,7\nold,y,8\n")
    df = readers.read_table(spark, scratch_dir, "passengers", T.StructType().add("PassengerId", "long").add("Age", "double"))
    assert spark_rows(df) == [(7, 22.5), (8, None)]
