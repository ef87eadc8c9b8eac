"""Collocations against a count of all phrases, with few and with many survivors."""

import random
import re
from collections import Counter, defaultdict

from quarry.llm import collocations
from quarry.llm.collocations import mine_collocations


def by_hand(rows, limit, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = set()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    if 100 * a >= 80 * found[p[i : i + size]]:
                        dropped.add(p[i : i + size])
        ranked = []
        for p, a in found.items():
            if p not in dropped:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:limit], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up_texts(seed=4):
    pick = random.Random(seed)
    words = [f"W{i}" for i in range(25)] + ["été", "数据", " ", "x\x00y"]
    fixed = [[pick.choice(words) for _ in range(pick.randrange(2, 7))] for _ in range(40)]
    rows = [(None, None), ("en", ""), ("en", " .,\n"), (None, "lonely"), ("xx", "a b a b a b a b a b a b a b")]
    for i in range(900):
        text = ""
        for _ in range(12):
            part = pick.choice(fixed[: 1 + i % 40]) if pick.random() < 0.5 else [pick.choice(words)]
            text += pick.choice([" ", "  ", "\t", " ", ". ", "\r\n"]).join(part) + pick.choice([" ", " ", ", "])
        rows.append((["en", "en", "en", "de", None][i % 5], text))
    return rows


def test_equals_counting_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BYTES_PER_PASS", 5000)
    rows = made_up_texts()
    docs = spark.createDataFrame([(l, t, "clash", 0) for l, t in rows], "lang string, text string, phrase string, n int")
    everything = by_hand(rows, 10**9, 5)
    for limit in (10, 60, 10**6):
        expected = {r for r in everything if r[1] <= limit}
        found = [tuple(r) for r in mine_collocations(docs.repartition(7), limit=limit, least_count=5).collect()]
        assert len(found) == len(expected) and set(found) == expected, limit
    assert len(everything) > 200


def test_a_longer_phrase_counts_even_if_its_own_parts_are_weak(spark):
    # "rare the odd" is strong and always followed by "of", but "the odd" and "odd of" are weak pairs.
    rows = [("en", "rare the odd of")] * 10 + [("en", "the. of. the. of")] * 500
    rows += [("en", f"x{i} y{i}") for i in range(20) for _ in range(6)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = {r for r in by_hand(rows, 10**9, 5) if r[1] <= 5}
    assert {tuple(r) for r in mine_collocations(docs, limit=5, least_count=5).collect()} == expected


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert mine_collocations(docs).count() == 0
    assert mine_collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_000_001
    phrases = spark.createDataFrame([("en", "a b", 1, big)], "lang string, phrase string, slot int, n long")
    known = spark.createDataFrame([("en", "a", big), ("en", "b", big + 7)], "lang string, phrase string, n long")
    assert collocations.score_phrases(phrases, known).first()["score"] == 2_000_000 * big // (2 * big + 7)
