"""Fingerprints of texts and of edited texts, against plain Python."""

import hashlib
import re
import zlib

from quarry.llm.spotsigs import ANCHORS, fingerprint_with_edits


def spots(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    kept = [w for w, after in zip(words, [*words[1:], ""]) if w not in ANCHORS or after not in ANCHORS]
    chains = set()
    for i, word in enumerate(kept):
        content = [w for w in kept[i + 1 : i + 4] if w not in ANCHORS][:2]
        if word in ANCHORS and len(content) == 2:
            chains.add(" ".join(content))
    length = len(re.sub(r"[\W_]+", " ", text.lower())) + 2
    if length < 500 or len(chains) * 60 < length:
        chains |= {*words[:1], *map(" ".join, zip(words, words[1:]))}
    return sorted(f"{zlib.crc32(c.encode()):08X}" for c in chains)


def likeness(a, b):
    return 1.0 if a == b else len(set(a) & set(b)) / len(set(a) | set(b))


def test_equals_plain_python_over_gaps_in_the_keys(spark):
    prose = "The old house of the miller is by a river, and the boats on it carry grain to the town of Ulm. "
    texts = [prose, prose, None, "", "no anchors here", prose + "A new line was added in the evening.", "é", prose * 300]
    keys = [0, 511, 512, 5_000, 5_001, 300_000, 2_000_000, 2_000_001]
    rows = [(k, t, "x") for k, t in zip(keys, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    got = {r["doc_id"]: tuple(r)[1:] for r in fingerprint_with_edits(docs.repartition(4)).collect()}
    for i, (key, text, _) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        moved = len(text) // 4
        edited = text[: len(text) - moved] + following[:moved]
        own, other = spots(text), spots(edited)
        near = likeness(own, other), likeness(own, spots(following))
        digest = hashlib.sha256(edited.encode()).hexdigest()
        assert got[key] == (len(text), digest, "".join(own), "".join(other), *near), key


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(7, "abcdefgh")], "doc_id long, text string")
    row = fingerprint_with_edits(docs).first()
    assert row["edited_sha256"] == hashlib.sha256(b"abcdefab").hexdigest() and row["near_next"] == 1.0
    assert fingerprint_with_edits(docs.limit(0)).count() == 0


def test_short_texts_and_tables_stay_alike_after_an_edit(spark):
    """The texts are made up for this test: one short, one of cells without common words."""
    table = "".join(f"cell{i} | row{i} |\n" for i in range(400))
    texts = ["Grain goes up.", table, "Quite another line of words, told in the evening by a friend of the miller."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fingerprint_with_edits(docs).collect():
        assert row["near_edited"] > 0.2 and row["near_next"] == 0, row["doc_id"]
