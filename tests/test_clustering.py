"""Sampling and integer k-means against brute-force versions computed in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from quarry.operators import clustering, sampling
from quarry.operators.terms import LANGUAGES
from quarry.plans import postings

from helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def points(spark, sf001):
    return postings.tag_vectors(spark, sf001).cache()


def _md5(qid):
    return hashlib.md5(f"42:{qid}".encode()).hexdigest()


def _brute_seeds(pts):
    seeds = []
    for t in range(len(LANGUAGES)):
        stratum = sorted((p for p in pts if p[1] == t * 50000), key=lambda p: (_md5(p[0]), p[0]))
        seeds += [(p[1], p[2]) for p in stratum[:3]]
    return seeds


def _nearest(x, y, cents):
    return min(range(len(cents)), key=lambda i: ((x - cents[i][0]) ** 2 + (y - cents[i][1]) ** 2, i))


def _brute_fit(pts, cents, threshold=20, max_updates=120):
    updates = 0
    while updates < max_updates:
        sums = {}
        for _, x, y in pts:
            c = _nearest(x, y, cents)
            sx, sy, n = sums.get(c, (0, 0, 0))
            sums[c] = (sx + x, sy + y, n + 1)
        new = [(int(sums[i][0] / sums[i][2]), int(sums[i][1] / sums[i][2])) if i in sums else cents[i] for i in range(len(cents))]
        updates += 1
        shift = sum((a - c) ** 2 + (b - d) ** 2 for (a, b), (c, d) in zip(cents, new))
        cents = new
        if shift < threshold:
            break
    return cents, updates


def test_seeds_match_brute_force(points):
    pts = spark_rows(points)
    got = clustering.collect_centroids(clustering.seed_points(points))
    assert got == _brute_seeds(pts)


def test_fit_matches_brute_force(points):
    pts = spark_rows(points)
    seeds = _brute_seeds(pts)
    fit = clustering.kmeans_fit(points, seeds)
    cents, updates = _brute_fit(pts, seeds)
    assert fit.centroids == cents and fit.updates == updates
    last = [r for r in fit.trace if r[0] == fit.updates]
    assert [(r[4], r[5]) for r in last] == cents


def test_profile_matches_brute_force(spark, points):
    pts = spark_rows(points)
    seeds = _brute_seeds(pts)
    cents, _ = _brute_fit(pts, seeds)
    groups = {}
    for _, x, y in pts:
        groups.setdefault(_nearest(x, y, cents), []).append((x // 50000, y))
    expected = []
    for c, members in groups.items():
        counts = {}
        for pos, _ in members:
            counts[pos] = counts.get(pos, 0) + 1
        label_pos = min(counts, key=lambda p: (-counts[p], p))
        ys = sorted(y for _, y in members)
        n = len(ys)
        median = ys[n // 2] if n % 2 else (ys[n // 2 - 1] + ys[n // 2]) // 2
        expected.append((c, LANGUAGES[label_pos], 100.0 * counts[label_pos] / n, n, median))
    order = sorted(expected, key=lambda r: (-r[4], r[0]))
    expected = [(i + 1, *r) for i, r in enumerate(order)]
    assert_same_rows(spark_rows(clustering.cluster_profile(points, cents)), expected)
    approx = clustering.approx_cluster_profile(points, cents).collect()
    exact = {r[1]: r for r in expected}
    for r in approx:
        ys = sorted(y for _, y in groups[r["cluster"]])
        n = len(ys)
        tolerance = -(-n // 100)
        positions = [i for i, y in enumerate(ys) if y == r["median_score"]]
        assert positions and min(abs(i - (n - 1) / 2) for i in positions) <= tolerance + 0.5
        assert r["size"] == exact[r["cluster"]][4]


def test_stratified_sample_fails_on_short_stratum(spark):
    pts = spark.createDataFrame([(1, 0, 5), (2, 0, 6), (3, 50000, 1)], "qid bigint, x bigint, y bigint")
    with pytest.raises(ValueError):
        sampling.stratified_sample(pts, 4, [0, 50000], "x", "qid")
    with pytest.raises(ValueError):
        sampling.stratified_sample(pts, 3, [0, 50000], "x", "qid")


def test_uniform_sample_is_repeatable_and_distinct(points):
    a = spark_rows(sampling.uniform_sample(points, 45, "qid", 42))
    b = spark_rows(sampling.uniform_sample(points.repartition(7), 45, "qid", 42))
    assert sorted(a) == sorted(b) and len({r[0] for r in a}) == 45
    other = spark_rows(sampling.uniform_sample(points, 45, "qid", 7))
    assert sorted(other) != sorted(a)


def test_uniform_sample_takes_all_when_k_exceeds_rows(spark):
    pts = spark.createDataFrame([(1, 0, 5), (2, 0, 6)], "qid bigint, x bigint, y bigint")
    assert sampling.uniform_sample(pts, 45).count() == 2


def test_train_test_split_properties(spark, sf001):
    df = spark.read.parquet(f"{sf001}/labelled_features.parquet")
    a = sampling.train_test_split(df, "sample_id").select("sample_id", "split")
    b = sampling.train_test_split(df.repartition(9), "sample_id").select("sample_id", "split")
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    sides = {}
    for sid, side in spark_rows(a):
        assert sides.setdefault(sid, side) == side
    big = spark.range(20000).withColumnRenamed("id", "sample_id")
    share = sampling.train_test_split(big, "sample_id").where("split = 'train'").count() / 20000
    assert abs(share - 0.8) < 0.02


def test_job_fails_without_output_when_a_tag_is_short(spark, scratch_dir):
    import os

    # Made-up posting lines: every language has a single answered question.
    lines = []
    for i, tag in enumerate(LANGUAGES):
        lines += [f"1,{i + 1},,,1,{tag}", f"2,{1000 + i},,{i + 1},3"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(ValueError):
        postings.posting_clusters_to(spark, df, out)
    assert not os.path.exists(out)


def test_chunked_threads_equal_grouped(spark, sf001):
    from collections import Counter

    from quarry.operators import threads

    parsed = postings.ingest_postings(spark, sf001)
    whole = {r["qid"]: Counter(tuple(a) for a in r["answers"]) for r in threads.grouped_postings(parsed).collect()}
    chunked: dict = {}
    sizes = []
    for r in threads.grouped_postings_chunked(parsed, chunk_size=5).collect():
        chunked.setdefault(r["qid"], Counter()).update(tuple(a) for a in r["answers"])
        sizes.append(len(r["answers"]))
    assert chunked == whole
    assert max(sizes) < max(sum(c.values()) for c in whole.values())


def test_language_counts_match_brute_force(points):
    pts = spark_rows(points)
    seeds = _brute_seeds(pts)
    cents, _ = _brute_fit(pts, seeds)
    expected = {}
    for _, x, y in pts:
        key = (_nearest(x, y, cents), LANGUAGES[x // 50000])
        expected[key] = expected.get(key, 0) + 1
    got = {(r["cluster"], r["label"]): r["points"] for r in clustering.cluster_tag_counts(points, cents).collect()}
    assert got == expected


def test_hot_question_with_a_third_of_answers(spark):
    from quarry.operators import threads
    from quarry.sources.postings import parse_postings

    # Made-up posting lines: question 1 draws a third of all answers.
    lines = [f"1,{q},,,0,Java" for q in range(1, 501)]
    lines += [f"2,{10_000 + i},,1,{i % 50 - 10}" for i in range(3_000)]
    lines += [f"2,{20_000 + i},,{2 + i % 499},{i % 9 - 4}" for i in range(6_000)]
    parsed = parse_postings(spark.createDataFrame([(x,) for x in lines], "line string").repartition(16)).postings
    assert threads.question_answer_pairs(parsed).count() == 9_000
    best = {r["qid"]: r["high_score"] for r in threads.best_answer_score(parsed).collect()}
    assert best[1] == 39 and len(best) == 500
    sizes = {r["qid"]: len(r["answers"]) for r in threads.grouped_postings(parsed).collect()}
    assert sizes[1] == 3_000
    chunks = threads.grouped_postings_chunked(parsed, chunk_size=500).where("qid = 1").collect()
    assert len(chunks) == 6 and sum(len(r["answers"]) for r in chunks) == 3_000
