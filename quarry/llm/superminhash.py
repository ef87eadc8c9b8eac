"""Near-duplicate groups by word shingles: SuperMinHash, banding, verification and union-find.

Every shingle ranks all slots of the signature by a permutation of its own, and each slot keeps the
smallest rank it was given. Ranks of one shingle differ from slot to slot, which lowers the variance
against independent hashes. They are dealt from the lowest on, so a text is done as soon as no slot
can fall any further.

Texts that agree in a band of slots share a bucket. Buckets are not compared pair by pair, which
would take the square of a group of copies. ``similar_links`` says how all links are found instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import broadcast_if_small
from quarry.llm.components import connected_components
from quarry.session import keep

#: Of two texts at a similarity of 0.85, all 32 bands of 6 slots miss each other once in 4 million.
BANDS, ROWS = 32, 6
SLOTS = BANDS * ROWS
#: Shingles whose permutations a task holds at a time.
BLOCK = 8192
#: Parts with up to this many shingles in all are compared in one task, if their members times their
#: shingles stay under the second number, which takes about a second.
TASK_SHINGLES, TASK_WORK = 1 << 22, 1 << 29
#: Members of a part that decide which shingles are usual in it.
ASKED = 15
#: Parts up to this size are not split; they lose their hub in every round.
SMALL = 4
#: Bits of a slot's value below the rank.
FRACTION_BITS = 24

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """The hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, words_per_shingle: int, hashes: _WordHashes) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(words_per_shingle, len(own))
    n = len(own) - size + 1
    return np.unique(_mixed(reduce(lambda code, i: (code + own[i : i + n]) * _STEP, range(size), np.full(n, np.uint64(size)))))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signature of every set, one row of ``SLOTS`` numbers each."""
    out = np.full((len(sets), SLOTS), 0xFFFFFFFF, dtype=np.uint32)
    flat = out.reshape(-1)
    steps = np.arange(1, SLOTS + 1, dtype=np.uint64) * _STEP
    elements = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for at in range(0, len(elements), BLOCK):
        element, owner = elements[at : at + BLOCK], owners[at : at + BLOCK]
        first, last = owner[0], owner[-1] + 1
        places = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(element), 1))
        live = np.arange(len(element))
        for rank in range(SLOTS):
            highest = out[first:last].max(axis=1)
            live = live[highest[owner[live] - first] >= rank << FRACTION_BITS]
            if not len(live):
                break
            draw = _mixed(element[live] + steps[rank])
            other = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - rank) >> np.uint64(32)).astype(np.int64)
            slot = places[live, other]
            places[live, other] = places[live, rank]
            value = np.uint32(rank << FRACTION_BITS) | (draw >> np.uint64(64 - FRACTION_BITS)).astype(np.uint32)
            np.minimum.at(flat, owner[live] * SLOTS + slot, value)
    return out


def _bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket number for each band of each signature."""
    rows = signature.reshape(-1, BANDS, ROWS).astype(np.uint64)
    start = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    return reduce(lambda code, i: _mixed(code * _STEP + rows[:, :, i]), range(ROWS), start).view(np.int64)


def _sketches(text: Column, words_per_shingle: int) -> Column:
    hashes = _WordHashes()

    @F.pandas_udf("n_shingles long, node binary, buckets array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, words_per_shingle, hashes) for t in texts]
        return pd.DataFrame(
            {
                "n_shingles": [len(s) for s in sets],
                "node": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "buckets": list(_bands(signatures(sets))),
            }
        )

    return sketch(text)


def _sets(text: Column, words_per_shingle: int) -> Column:
    hashes = _WordHashes()

    @F.pandas_udf("node binary, shingles array<long>")
    def shingles(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, words_per_shingle, hashes) for t in texts]
        return pd.DataFrame({"node": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    return shingles(text)


def _parts(members: DataFrame) -> DataFrame:
    """``(id, part)``: nodes that share buckets, directly or over others, are in one part.

    Nodes go by a short number here. Should two have the same, their parts become one, which costs
    time but loses nothing.
    """
    firsts = members.groupBy("bucket").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    star = members.join(firsts, "bucket").where("a != id").select("a", F.col("id").alias("b"))
    return connected_components(_forest(star, "long"), "a", "b").select(F.col("node").alias("id"), F.col("component").alias("part"))


def _open_parts(members: DataFrame) -> DataFrame:
    """Members of parts with a possible link left, with ``n``, the size of their part.

    ``whole`` says whether one task can compare the part.

    Parts of nodes that one hub has linked are done. Of parts with the same nodes one is enough.
    """
    parts = members.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.min("settled").alias("done"), F.bit_xor(F.xxhash64("node")).alias("nodes"),
        F.sum("size").alias("shingles"),
    )
    once = parts.where("n > 1 and not done").groupBy("n", "nodes", "shingles").agg(F.min("part").alias("part"))
    whole = (F.col("shingles") <= TASK_SHINGLES) & (F.col("n") * F.col("shingles") <= TASK_WORK)
    return members.join(once.select("part", "n", whole.alias("whole")), "part").select("part", "n", "whole", "node")


def links_within(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar nodes of every part, each part compared in one task.

    ``members`` has ``part``, ``node`` and ``shingles``. From each node reached, all nodes not yet
    reached are compared with it, so a group of near copies takes few comparisons.
    """

    def link(part: pd.DataFrame) -> pd.DataFrame:
        nodes, sizes = part["node"].to_numpy(), part["shingles"].map(len).to_numpy()
        starts = np.cumsum(sizes) - sizes
        values, codes = np.unique(np.concatenate(part["shingles"].to_list()), return_inverse=True)
        left, reached, links = np.ones(len(nodes), dtype=bool), [], []
        while left.any():
            if not reached:
                reached.append(left.argmax())
                left[reached] = False
            at = reached.pop()
            held = np.zeros(len(values), dtype=np.uint8)
            held[codes[starts[at] : starts[at] + sizes[at]]] = 1
            common = np.add.reduceat(held[codes], starts, dtype=np.int64)
            found = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[at] - common)))
            left[found] = False
            reached.extend(found)
            links.extend((nodes[at], nodes[other]) for other in found)
        return pd.DataFrame(links, columns=["a", "b"])

    return members.select("part", "node", "shingles").groupBy("part").applyInPandas(link, "a binary, b binary")


def _usual(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles that more than half of some members of a part have; none for small parts.

    Links are found with any set of usual shingles. A good one only makes the search short.
    """
    some = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("node", "part")))
    asked = members.where(F.col("n") > SMALL).withColumn("at", some).where(F.col("at") <= ASKED)
    counts = asked.join(sets, "node").select("part", F.least("n", F.lit(ASKED)).alias("asked"), F.explode("shingles").alias("shingle"))
    counts = counts.groupBy("part", "asked", "shingle").agg(F.count(F.lit(1)).alias("having")).where("2 * having > asked")
    return counts.groupBy("part").agg(F.collect_list("shingle").alias("usual"))


def similar_links(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar nodes of a part, directly or over others.

    ``parts`` has ``part``, ``node`` and ``size``, the length of its set; ``sets`` has the sorted
    ``shingles`` of every node.

    Parts that one task can hold are compared there. Larger ones are split until it can.

    Members are described by how they differ from what is usual in their part, and all are compared
    with the hub, which differs least. Take two similar members that the hub does not link. If they
    had no difference in common, each would be as similar to the hub. So they share one, and every
    difference is the part of a next round. About half of the members share it at most, so the number
    of rounds grows with the logarithm of the largest part.

    A member that has too much of its own to be similar to the usual set must share some of that. Such
    members look only for as many of their own shingles as leave less than a similar set has to share.

    A small part is not split. What is left of it without its hub goes on to the next round.
    """
    links, members = [], parts.withColumn("settled", F.lit(False))
    while True:
        held = keep(_open_parts(members))
        whole = held.where("whole").select("part", "node")
        links.append(keep(links_within(sets.join(broadcast_if_small(whole), "node"), percent)))
        held = held.where("not whole")
        if not held.take(1):
            return reduce(DataFrame.union, links)
        # Only the sets of open members are moved.
        near = sets.join(broadcast_if_small(held.select("node").distinct()), "node", "left_semi")
        none = F.array().cast("array<long>")
        known = held.join(near, "node").join(_usual(held, near), "part", "left").withColumn("usual", F.coalesce("usual", none))
        known = known.withColumn("own", F.array_except("shingles", "usual")).withColumn("lacking", F.array_except("usual", "shingles"))
        size, own, lacking = F.size("shingles"), F.size("own"), F.size("lacking")
        differing = (own + lacking).cast("long") * (100 + percent) - size.cast("long") * (100 - percent)
        known = known.select("part", "n", "node", "shingles", "own", "lacking", differing.alias("differing"))
        hubs = known.groupBy("part").agg(F.min(F.struct("differing", "node")).alias("hub"), F.min(size).alias("least"))
        hubs = hubs.select("part", "least", F.col("hub.node").alias("hub"))
        hubs = hubs.join(near.select(F.col("node").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
        common = F.size(F.array_intersect("shingles", "of_hub")).cast("long")
        similar = 100 * common >= percent * (size + F.size("of_hub") - common)
        # What a similar set has to share with this one, beyond what is usual.
        other = F.greatest(F.col("least"), F.ceil(size * F.lit(percent) / 100.0 - 1e-9))
        needed = (F.ceil((size + other) * F.lit(percent) / (100.0 + percent) - 1e-9) - (size - own)).cast("int")
        compared = known.join(hubs, "part").withColumn("linked", similar)
        far = ~F.col("linked") & (needed > 0)
        small = F.col("n") <= SMALL
        compared = keep(compared.select(
            "part", "n", small.alias("small"), "node", size.alias("size"), "hub", "linked", (~F.col("linked") & ~far).alias("hard"), "lacking",
            F.when(small, none).when(far, F.slice("own", 1, own - needed + 1)).otherwise(F.col("own")).alias("own"),
        ))
        links.append(compared.where("linked and node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")))
        left = compared.where("n > 2 and not linked").groupBy("part").agg(F.max("hard").alias("any_hard"))
        rest = compared.join(left, "part").where(~F.col("small") | (F.col("node") != F.col("hub")))
        shared = F.when(F.col("any_hard") & (F.col("linked") | F.col("hard")), F.concat("own", "lacking")).otherwise(F.col("own"))
        shared = F.when(F.col("small"), F.array(F.lit(0).cast("long"))).otherwise(shared)
        rest = rest.select("part", "node", "size", "linked", F.explode(shared).alias("shingle"))
        members = keep(rest.select(F.xxhash64("part", "shingle").alias("part"), "node", "size", F.col("linked").alias("settled")))


def _forest(links: DataFrame, kind: str) -> DataFrame:
    """Fewer links with the same components: union-find over what each task holds."""

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root: dict = {}

        def find(x):
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
        tree = [(x, find(x)) for x in root]
        yield pd.DataFrame([pair for pair in tree if pair[0] != pair[1]], columns=["a", "b"])

    return links.mapInPandas(unite, f"a {kind}, b {kind}")


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3, percent: int = 85
) -> DataFrame:
    """One row per document: the key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct word shingles have at least ``percent`` of their
    union in common; every link is confirmed on the full sets. ``component_id`` is the smallest key
    that can be reached over links, and ``kept`` marks the document that has it. Texts with equal
    sets are one node, however many there are.

    Null texts and texts without words have no shingles and are linked with nothing. Repeated rows
    stay and come out alike. A null key is passed over when the smallest is sought, and such a row
    is never kept. An empty table gives an empty result. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketched = keep(rows.select("key", _sketches(F.col("text"), words_per_shingle).alias("s")).select("key", "s.*"))
    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("first_key"), F.first("n_shingles").alias("size"), F.first("buckets").alias("buckets")
    )
    nodes = keep(nodes.withColumn("id", F.xxhash64("node")))
    parts = _parts(nodes.select("id", F.explode("buckets").alias("bucket")))
    parts = keep(nodes.select("node", "first_key", "size", "id").join(parts, "id").drop("id"))

    # Texts are read again only where a set has to be compared.
    wanted = parts.select("first_key").distinct()
    again = rows.join(broadcast_if_small(wanted), F.col("key").eqNullSafe(F.col("first_key")), "left_semi")
    sets = keep(again.select(_sets(F.col("text"), words_per_shingle).alias("s")).select("s.*").dropDuplicates(["node"]))

    links = similar_links(parts.select("part", "node", "size"), sets, percent)
    groups = connected_components(_forest(links, "binary"), "a", "b")
    grouped = nodes.select("node", "first_key").join(groups, "node", "left")
    grouped = keep(grouped.select("node", "first_key", F.coalesce("component", "node").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_key").alias("smallest"))
    labels = grouped.join(smallest, "component").select("node", "smallest")
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("key"))
    found = sketched.join(labels, "node", "left").withColumn("component_id", component)
    kept = F.coalesce(F.col("key") == F.col("component_id"), F.lit(False))
    return found.select(F.col("key").alias(key), "n_shingles", "component_id", kept.alias("kept"))
