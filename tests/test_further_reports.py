"""Streamed clusters, the stored survival model, distribution gaps and language popularity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import clustering, drift, terms
from quarry.plans import passengers, postings, streams
from quarry.sources.postings import parse_postings
from quarry.streaming import jobs
from quarry.streaming.upsert import ChangelogTable

from helpers import assert_same_rows, spark_rows


def test_posting_lines_that_end_in_a_line_break(spark):
    lines = spark.createDataFrame([("1,5,,,3,Java,\r",), ("1,5,,,3,,\r",), ("1,6,,,3,,,\n",), ("1,7,,,3,,,",)], "line string")
    found = {r["id"]: r["tags"] for r in parse_postings(lines).postings.where("id > 5").collect()}
    assert found == {6: None, 7: None}
    tags = [r["tags"] for r in parse_postings(lines).postings.where("id = 5").collect()]
    assert sorted(tags, key=str) == ["Java", None]


def test_streamed_clusters_resume_and_stay_close_to_a_batch_fit(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/posting_lines.parquet")
    answered, centroids = ChangelogTable(f"{scratch_dir}/threads", ["qid"]), ChangelogTable(f"{scratch_dir}/centroids", ["cluster"])
    writer = streams.cluster_writer(spark, answered, centroids)
    for part in lines.randomSplit([1.0, 1.0], seed=1):  # each run picks up where the last one stopped
        part.write.mode("append").parquet(f"{scratch_dir}/in/posting_lines.parquet")
        parsed = jobs.parsed_posting_stream(jobs.stream_table(spark, f"{scratch_dir}/in", "posting_lines", lines.schema))
        jobs.run_available(jobs.best_answer_plan(parsed.postings), f"{scratch_dir}/checkpoint", "update", writer)
    found = streams.current_clusters(spark, answered, centroids).orderBy("cluster").collect()
    points = postings.tag_vectors(spark, sf001).select("x", "y").cache()
    assert len(found) == 45 and sum(r["size"] for r in found) == points.count()
    places = [(r["x"], r["y"]) for r in found]
    assert clustering.kmeans_fit(points, places, max_updates=1).trace[0][-1] < 20
    square = F.pow(F.col("x") - F.col("cx"), 2) + F.pow(F.col("y") - F.col("cy"), 2)
    places_frame = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "cluster int, cx long, cy long")
    own = clustering.kmeans_assign(points, places).join(places_frame, "cluster").agg(F.sum(square)).first()[0]
    means = points.groupBy("x").agg(F.avg("y").alias("cy")).withColumn("cx", F.col("x"))
    assert own <= points.join(means, "x").agg(F.sum(F.pow(F.col("y") - F.col("cy"), 2))).first()[0] / 5


def test_a_stored_model_scores_like_the_one_in_memory(spark, sf001, scratch_dir):
    model = passengers.fit_survival_model(spark.read.parquet(f"{sf001}/passengers_train.parquet"))
    model.save(spark, f"{scratch_dir}/model")
    table = spark.read.parquet(f"{sf001}/passengers_score.parquet")
    stored = passengers.TunedForest.load(spark, f"{scratch_dir}/model")
    expected = spark_rows(model.score(table))
    pieces = [spark_rows(stored.score(table.where(F.col("PassengerId") % 3 == i))) for i in range(3)]
    assert sorted(sum(pieces, [])) == sorted(expected)
    shares = {r[0]: r[1] for r in stored.score(table).join(table, "PassengerId").groupBy("Sex").agg(F.avg("Survived")).collect()}
    assert shares["female"] > shares["male"]


def test_gaps_do_not_depend_on_the_order_of_tables(spark):
    a = spark.createDataFrame([(1.0, "x"), (2.0, "x"), (None, ""), (9.0, None)], "n double, c string")
    b = spark.createDataFrame([(3.0, "y"), (4.0, "y"), (None, "y")], "n double, c string")
    gaps = lambda x, y: {r["feature"]: r["distance"] for r in drift.distribution_gaps(x, y, ["n"], ["c"]).collect()}
    assert gaps(a, b) == pytest.approx(gaps(b, a)) == {"n": pytest.approx(2 / 3), "c": pytest.approx(1.0)}
    assert gaps(a, a) == {"n": 0.0, "c": 0.0} and gaps(a, b.limit(0)) == {"n": None, "c": None}


def test_popularity_with_ties(spark):
    articles = spark.createDataFrame([("t", "A B"), ("t", "A"), ("u", "C")], "title string, text string")
    asked = spark.createDataFrame([(1, 1, "A"), (1, 1, "A"), (1, 2, "B"), (2, 3, "C")], "posting_type int, id long, tags string")
    found = spark_rows(terms.popularity(articles, asked, ["A", "B", "C"]))
    assert_same_rows([r[:5] for r in found], [("A", 2, 1, 1.0, 1.5), ("B", 1, 1, 2.5, 1.5), ("C", 1, 0, 2.5, 3.0)])
    assert {round(r[5], 6) for r in found} == {0.5}
    assert {r[5] for r in spark_rows(terms.popularity(articles, asked.limit(0), ["A", "B", "C"]))} == {None}
