"""The operators bound to the tables of a folder, with the settings used in production.

Every function takes ``(spark, tables_dir)`` and returns one row per document, page or query.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    collocations,
    fill_in_middle,
    language,
    main_text,
    quality,
    raking,
    simhash,
    spotsigs,
    superminhash,
    token_store,
    topk,
    url_rules,
)
from quarry.session import work_dir

URL_RULES = [
    url_rules.site_rule("net/", "block"),
    url_rules.site_rule("example.net/en/", "allow"),
    url_rules.site_rule("example.com/de/", "block"),
    url_rules.site_rule("org/fr/", "allow"),
    *(url_rules.host_word_rule(word, "block") for word in ("adult", "bets", "casino", "gambling", "porn", "spam", "xxx")),
]

#: Words that place a document in a topic of its own; all others are of the topic "other".
TOPICS = {
    "licences": ["licen[cs]ed?", "copyright", "permission", "warranty"],
    "contacts": ["[a-z0-9._]+@[a-z0-9.]+", "phone", "e-?mail", "contact"],
}
TOPIC_SHARES = {"licences": 0.02, "contacts": 0.03, raking.OTHER: 0.95}
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = language.fit_language_model(docs.where("not held_out"))
    return language.identify_language(docs, model, keep=("held_out",))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"), keep=("url",))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels not held out."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    model = quality.fit_quality_model(docs.where("not held_out"), labels)
    return quality.score_quality(docs, model, keep=("held_out",))


def texts_with_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return spotsigs.fingerprint_with_edits(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def mixed(docs: DataFrame) -> DataFrame:
    """Documents with raked weights: large sources toned down, languages and topics at set shares.

    Shares are of ``n_bytes``, the length of the text in UTF-8. It grows with the whole text in any
    script, with or without blanks, and costs far less than encoding.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    placed = docs.withColumn("topic", raking.topic_by_words(F.col("text"), TOPICS)).withColumn("n_bytes", n_bytes)
    targets = {"lang": LANGUAGE_SHARES, "topic": TOPIC_SHARES}
    return raking.mix_to_targets(placed, targets, F.col("n_bytes"), largest_boost=2.0, tempered="source")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, number of copies drawn and sampling probability of every document."""
    return mixed(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_bytes", "weight", "copies", "probability", "sampled"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of word shingles and similar group of every document."""
    return superminhash.similar_groups(read_table(spark, tables_dir, "documents"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digest of every document rearranged for filling in the middle, and of the way back."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    return fill_in_middle.restore_texts(made).drop("output", "restored")


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
