"""Similar groups against a comparison of all pairs."""

import random

import numpy as np

import pytest

from quarry.llm import superminhash
from quarry.llm.superminhash import SLOTS, shingle_set, signatures, similar_groups, _WordHashes


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def by_hand(rows):
    sets = {i: shingles(t) for i, t in rows}
    group, changed = {i: i for i in sets}, True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_texts():
    """Copies with few and many edits, parts of longer texts, edits of edits, and texts that share a passage."""
    pick = random.Random(11)
    word = lambda: f"W{pick.randrange(400)}"
    texts = [None, "", " \n\t", "one", "One", "two words", "two  WORDS", "Ünï code é x", "a b c d e f g h i", "a b c d e f g h j"]
    passage = [word() for _ in range(60)]
    for size in (20, 120, 150, 400):
        base = [word() for _ in range(size)]
        versions = [base]
        for _ in range(60):
            edited = list(pick.choice(versions[:6]))
            for _ in range(pick.randrange(9) * size // 150):
                edited[pick.randrange(len(edited))] = word()
            if pick.random() < 0.3:
                edited = edited[: len(edited) - pick.randrange(size // 5)]
            versions.append(edited)
            texts.append((" " if pick.random() < 0.5 else "\n").join(edited))
    texts += [" ".join(passage + [word() for _ in range(40)]) for _ in range(60)]
    pick.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    rows = [(1000 - i, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, node string, n_shingles int")
    expected = by_hand(rows)
    assert {tuple(r) for r in similar_groups(docs).collect()} == expected
    assert 100 < len({r[2] for r in expected}) < len(rows) - 60
    assert similar_groups(docs.limit(0)).count() == 0


def test_parts_too_large_for_one_task_are_split(spark, monkeypatch):
    monkeypatch.setattr(superminhash, "TASK_SHINGLES", 3000)
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in similar_groups(docs).collect()} == by_hand(rows)


def test_groups_that_fit_one_task_are_not_split(spark, monkeypatch):
    monkeypatch.setattr(superminhash, "_usual", lambda *_: pytest.fail("split"))
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in similar_groups(docs).collect()} == by_hand(rows)


def test_repeated_and_null_keys(spark):
    rows = [(5, "some words of a text"), (5, "some words of a text"), (None, "some words of a text"), (None, ""), (None, "another text for itself")]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(5, 3, 5, True), (5, 3, 5, True), (None, 3, 5, False), (None, 0, None, False), (None, 2, None, False)], key=repr
    )


def test_signatures_estimate_the_similarity():
    pick = np.random.default_rng(2)
    errors = []
    for similarity in (0.5, 0.85):
        for n in (30, 300, 30_000):
            common = int(2 * n * similarity / (1 + similarity))
            values = pick.integers(0, 1 << 63, 2 * n - common, dtype=np.uint64)
            a, b = signatures([values[:n], values[n - common :]])
            errors.append((a == b).mean() - common / (2 * n - common))
    assert np.abs(errors).max() < 4 * (0.25 / SLOTS) ** 0.5
    assert len(shingle_set("a b c a b c", 3, _WordHashes())) == 3
