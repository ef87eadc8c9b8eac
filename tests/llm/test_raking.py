"""Raked weights meet their targets, and the draw follows them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.raking import mix_to_targets, rake


def test_marginals_meet_the_targets():
    cells = np.random.default_rng(1).uniform(1, 9, (3, 4, 2))
    targets = [np.array([0.2, 0.3, 0.5]), np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.5, 0.5])]
    weighted = cells * rake(cells, targets) / cells.sum()
    for axis, target in enumerate(targets):
        assert weighted.sum(axis=tuple(a for a in range(3) if a != axis)) == pytest.approx(target, abs=1e-5)


def test_mixture_of_a_table(spark):
    rows = [(i, "big" if i % 10 else "small", [None, "en", "de"][i % 3], "clash") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n string")
    targets = {"source": {"big": 0.7, "small": 0.3}, "lang": {"en": 0.5, "de": 0.25}}
    mixed = mix_to_targets(docs, targets, F.lit(2))
    total = mixed.agg(F.sum("weight")).first()[0]
    shares = {r["source"]: r["w"] / total for r in mixed.groupBy("source").agg(F.sum("weight").alias("w")).collect()}
    assert shares == pytest.approx({"big": 0.7, "small": 0.3}, abs=1e-4)
    kept = mixed.where("sampled").groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in kept}
    assert counts["small"] / sum(counts.values()) == pytest.approx(0.3, abs=0.02)
    assert mixed.count() == 20_000 and mix_to_targets(docs.limit(0), targets, F.lit(1)).count() == 0


def test_drawn_shares_with_a_hot_source_and_small_ones(spark):
    i = F.col("doc_id")
    chance = F.pmod(F.xxhash64(i), F.lit(100))
    small = F.concat(F.lit("small"), F.pmod(i, F.lit(60)))
    docs = spark.range(24_000).withColumnRenamed("id", "doc_id").select(
        "doc_id",
        F.when(i < 1200, small).when(i % 3 == 0, "hot").otherwise(F.concat(F.lit("plain"), i % 5)).alias("source"),
        F.when(chance < 70, "en").when(chance < 80, "de").when(chance < 90, "fr").otherwise("es").alias("lang"),
        F.when(i % 50 == 7, "no warranty").when(i % 70 == 9, "our phone").otherwise("some words").alias("text"),
    )
    drawn = queries.mixed(docs).groupBy("source", "lang", "topic").agg(F.sum(F.col("copies") * F.col("n_bytes")).alias("n"))
    drawn = drawn.toPandas()
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).alias("n")).toPandas().set_index("source")["n"] ** 0.5
    for column, targets, error in [
        ("source", (sizes / sizes.sum()).to_dict(), 0.15),
        ("lang", queries.LANGUAGE_SHARES, 0.05),
        ("topic", queries.TOPIC_SHARES, 0.1),
    ]:
        assert (drawn.groupby(column)["n"].sum() / drawn["n"].sum()).to_dict() == pytest.approx(targets, rel=error)


def test_every_source_has_a_target_however_many_there_are(spark):
    i = F.col("doc_id")
    source = F.when(i < 20_000, i % 1000).when(i < 23_000, 1000 + i % 1500)
    docs = spark.range(24_000).withColumnRenamed("id", "doc_id").select(
        "doc_id", source.cast("string").alias("source"), F.when(i % 7 < 3, "de").otherwise("en").alias("lang")
    )
    mixed = mix_to_targets(docs, {"lang": {"en": 0.5, "de": 0.5}}, F.lit(3), tempered="source").toPandas()
    assert len(mixed) == 24_000 and mixed["weight"].sum() == pytest.approx(24_000)
    sizes = mixed.groupby("source").size() ** 0.5
    shares = mixed.groupby("source")["weight"].sum() / 24_000
    assert shares.to_dict() == pytest.approx((sizes / sizes.sum() * 23 / 24).to_dict(), rel=1e-3)
    assert mixed.loc[mixed["lang"] == "de", "weight"].sum() / 24_000 == pytest.approx(0.5, abs=1e-4)


def test_texts_weigh_by_their_whole_length(spark):
    texts = ["one two three four", "one\ntwo\tthree\nfour", "數據" * 3, "", None]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [r["n_bytes"] for r in queries.mixed(docs).orderBy("doc_id").collect()] == [18, 18, 18, 0, 0]
