"""Rearranged texts against plain slicing, and the way back."""

import hashlib

import pytest

from quarry.llm import fill_in_middle as fim


def by_hand(key, text):
    text, n = text or "", len(text or "")
    digits = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not n or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = min(h[0] % (n + 1), h[1] % (n + 1)), max(h[0] % (n + 1), h[1] % (n + 1))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_the_way_back(spark):
    odd = [None, "", "a", "é", "<P>", "half a mark <S and> more", "x<M>y", "\n\t ", "𝒳𝒴 and 数据", "<", "P>", "<P", "end <"]
    rows = [(i, odd[i % len(odd)], "clash", 1) for i in range(400)]
    rows += [(1000, "long " * 40_000, "clash", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = fim.restore_texts(fim.fill_in_middle(docs)).collect()
    assert len(made) == len(rows)
    texts, forms = {r[0]: r[1] or "" for r in rows}, set()
    for r in made:
        expected = by_hand(r["doc_id"], texts[r["doc_id"]])
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected
        assert r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
        assert r["restored"] == texts[r["doc_id"]]
        assert r["restored_sha256"] == hashlib.sha256(r["restored"].encode()).hexdigest()
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_null_keys_and_all_plain(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    assert len({tuple(r) for r in fim.fill_in_middle(docs).collect()}) == 1
    assert {r["form"] for r in fim.fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}


def test_cuts_at_every_place():
    text = "ab<c"
    for a in range(5):
        for b in range(a, 5):
            for form in ("psm", "spm"):
                assert fim.restore(fim.rearrange(text, a, b, form).text(), form).text() == text
    with pytest.raises(ValueError):
        fim.PieceTable.of(text).cut(5)


def test_sentinels_that_could_be_mistaken_are_refused(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    for marks in (("<P>", "<P>", "<M>"), ("<P>", "P>x", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fim.fill_in_middle(docs, sentinels=marks)
