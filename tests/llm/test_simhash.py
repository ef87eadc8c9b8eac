"""Near-duplicate groups against a comparison of all pairs."""

import random

import xxhash

from quarry.llm.components import connected_components
from quarry.llm.simhash import close_fingerprints, near_duplicate_groups


def fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints):
    """Smallest reachable key of each, by flooding over all pairs."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    base = [[f"w{pick.randrange(500)}" for _ in range(400)] for _ in range(4)]
    texts = [None, "", " \n", "one", "One", "two words", "Ünï\u00a0code é"]
    for words in base:
        for _ in range(12):
            edited = list(words)
            for _ in range(pick.randrange(3)):
                edited[pick.randrange(400)] = "new"
            texts.append(" ".join(edited).upper() if pick.random() < 0.3 else "\t".join(edited))
    rows = [(1000 - i, t, "clash", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, bits int")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    prints = {k: fingerprint(t) for k, t, *_ in rows}
    group = groups_by_hand(prints)
    assert got == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    assert 4 < len(set(group.values())) < len(rows)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_every_distance_up_to_three_is_found(spark):
    pick = random.Random(5)
    values, expected = set(), set()
    for _ in range(60):
        a = pick.getrandbits(64)
        b = a
        for bit in pick.sample(range(64), pick.randrange(1, 6)):
            b ^= 1 << bit
        values |= {a, b}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    for a in values:
        for b in values:
            if signed(a) < signed(b) and (a ^ b).bit_count() <= 3:
                expected.add((signed(a), signed(b)))
    found = close_fingerprints(spark.createDataFrame([(signed(v),) for v in values], "bits long"))
    assert {tuple(r) for r in found.collect()} == expected and expected


def test_a_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    expected = {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert {r["node"]: r["component"] for r in found.collect()} == expected
