"""Fixed phrases of every language, found by best-first branch and bound.

A phrase scores high when it occurs nearly as often as its parts. Phrases grow a word at a time. As
a longer phrase is never more frequent than a part of it, the counts of a short phrase bound the
score of everything that starts or ends with it. Only phrases whose bound reaches a language's
current threshold are grown. Once enough phrases at or above the threshold survive, nothing that was
left out can change the result; until then the threshold is lowered and the frontier moves on.

Tasks learn which phrases to grow from bit tables of a fixed size. A table may let too much
through, which costs time, but it never holds back a phrase that has to be counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import broadcast_if_small
from quarry.session import keep

#: Scores are whole numbers up to half of this.
SCALE = 2_000_000
#: Bits in each table of phrases, as a power of two.
TABLE_BITS = 26
#: Bytes of text that a task counts at a time.
BYTES_PER_PASS = 8 << 20
#: Score ranges in which thresholds are looked for.
RANGES = 250
UNKNOWN = "und"

# Tabs become blanks, and whatever ends a piece becomes a line feed.
_BLANKS = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" " + b"\n" * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, phrase string, slot int, n long"


def _extend(codes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase with one more word."""
    mixed = (codes ^ (codes >> np.uint64(29))) * _MIX + word
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _holds(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def count_phrases(lang: str, texts: list[bytes], size: int, tables: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Counts of all phrases of ``size`` words that the tables let through, with their table slot.

    For single words, one more row without a phrase has the number of all words.
    """
    whole = b"\n".join(texts).lower().translate(_BLANKS).replace(b"\n", b" \n ")
    found = pc.split_pattern(pa.array([whole], pa.large_binary()), b" ").values.dictionary_encode()
    words, ids = found.dictionary, found.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    is_word = np.array([w not in (b"", b"\n") for w in words.to_pylist()], dtype=bool)
    ids = ids[ids != words.index(b"").as_py()]  # between two blanks
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], dtype=np.uint64)
    own, first = hashes[ids], np.uint64(xxhash.xxh64_intdigest(lang))
    n = len(ids) - size + 1
    at = np.arange(max(n, 0))
    for i in range(size):
        at = at[is_word[ids[at + i]]]

    def codes(starts: np.ndarray, length: int) -> np.ndarray:
        return reduce(lambda c, i: _extend(c, own[starts + i]), range(length), np.full(len(starts), first))

    if size > 1:
        part = min(size - 1, 2)  # longer parts may be frequent without having been counted
        for i in range(size - part + 1):
            at = at[_holds(tables["frequent"], _slots(codes(at + i, part)))]
        starts, ends = (_slots(codes(at + i, size - 1)) for i in range(2))
        at = at[_holds(tables["starts"], starts) | _holds(tables["ends"], ends)]
    keys = ids[at]
    for i in range(1, size):  # numbers of distinct shorter phrases stay small enough to be joined with a word
        keys = np.unique(keys, return_inverse=True)[1] * len(words) + ids[at + i]
    _, places, counts = np.unique(keys, return_index=True, return_counts=True)
    at = at[places]
    parts = [words.take(pa.array(ids[at + i])) for i in range(size)]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if size > 1 else parts[0]
    columns = [phrases.cast(pa.binary()).cast(pa.string()), pa.array(_slots(codes(at, size)).astype(np.int32)), pa.array(counts)]
    if size == 1:
        total = [pa.array([None], pa.string()), pa.array([None], pa.int32()), pa.array([int(counts.sum())], pa.int64())]
        columns = [pa.concat_arrays(pair) for pair in zip(columns, total)]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *columns], ["lang", "phrase", "slot", "n"])


def _counted(rows: DataFrame, size: int, tables: dict[str, np.ndarray]) -> DataFrame:
    """``lang``, ``phrase``, ``slot`` and the number of occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        held_bytes = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                held.setdefault(lang, []).append(text.as_py())
                held_bytes += len(held[lang][-1])
                if held_bytes >= BYTES_PER_PASS:
                    yield from (count_phrases(own, texts, size, tables) for own, texts in held.items())
                    held, held_bytes = {}, 0
        yield from (count_phrases(own, texts, size, tables) for own, texts in held.items())

    counts = rows.mapInArrow(count, _COUNTS)
    return counts.groupBy("lang", "phrase").agg(F.first("slot").alias("slot"), F.sum("n").alias("n"))


def _table(phrases: DataFrame) -> np.ndarray:
    """A bit for every slot in use; 8 MB at most, however many phrases there are."""
    # Spark numbers the bits of a bucket from 0 and the buckets from 1.
    slot = F.col("slot").cast("long") + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    table = np.zeros((1 << TABLE_BITS) // 8, dtype=np.uint8)
    for row in rows.collect():
        at = (row["bucket"] - 1) * len(row["bits"])
        table[at : at + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table


def _share(a: str, parts: str) -> Column:
    """``floor(SCALE * a / parts)``, exact for all numbers of 64 bits."""
    return F.expr(f"{SCALE} * cast({a} as decimal(20,0)) div cast({parts} as decimal(21,0))")


def _parts(first: int | str, length: int | str) -> Column:
    return F.expr(f"array_join(slice(words, {first}, {length}), ' ')")


def score_phrases(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` with the lowest score over all cuts in two, its ``l`` and ``r``, and the ends' counts.

    Ties go to the first cut. A phrase with a part that was not counted cannot reach the current
    threshold; its score is -1.
    """
    cut = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    cut = cut.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"left": _parts(1, "k"), "right": _parts("k + 1", "size - k")}).drop("words")
    for part, count in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part], "left")
    score = F.coalesce(_share("n", "cast(l as decimal(20,0)) + cast(r as decimal(20,0))"), F.lit(-1)).alias("score")
    return (
        cut.groupBy("lang", "phrase", "slot", "n", "size")
        .agg(
            F.min(F.struct(score, "k", "l", "r")).alias("worst"),
            F.max(F.when(F.col("k") == 1, F.col("l"))).alias("head"),
            F.max(F.when(F.col("k") == F.col("size") - 1, F.col("r"))).alias("tail"),
        )
        .select("lang", "phrase", "slot", "n", "size", "head", "tail", "worst.score", "worst.l", "worst.r")
    )


def least_score_of_best(scores: DataFrame, limit: int) -> DataFrame:
    """``(lang, least)``: a score that at least ``limit`` rows of each language reach; 0 with fewer rows.

    It is the lower end of a range of scores, so that few more than ``limit`` rows reach it.
    """
    width = SCALE // 2 // RANGES
    sums = scores.groupBy("lang", F.floor(F.col("score") / width).alias("range")).agg(F.count(F.lit(1)).alias("rows"))
    reached = sums.withColumn("reached", F.sum("rows").over(Window.partitionBy("lang").orderBy(F.desc("range"))))
    least = F.max(F.when(F.col("reached") >= limit, F.col("range") * width))
    return reached.groupBy("lang").agg(F.coalesce(least, F.lit(0)).cast("long").alias("least"))


def _frontier(scored: DataFrame, least: DataFrame) -> dict[str, np.ndarray]:
    """Bit tables of the phrases that longer ones may start or end with.

    A longer phrase has at most the count ``n`` of its part, and its first word alone occurs
    ``head`` times. So no phrase that starts with the part can score more than n / (head + n).
    """
    bounded = scored.join(least, "lang")
    reaches = lambda end: _share("n", f"cast({end} as decimal(20,0)) + n") >= F.col("least")
    return {"starts": _table(bounded.where(reaches("head"))), "ends": _table(bounded.where(reaches("tail")))}


def _survivors(scored: DataFrame, least: DataFrame, covered_percent: int) -> DataFrame:
    """Phrases at or above the threshold that are no mere part of a longer one.

    Of all longer phrases that hold one, those with a single word more are the most frequent.
    """
    longer = scored.where("size > 2").withColumn("words", F.split("phrase", " "))
    inner = longer.select("lang", F.explode(F.array(_parts(1, "size - 1"), _parts(2, "size - 1"))).alias("phrase"), "n")
    most = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = scored.join(least, "lang").where("score >= least").join(most, ["lang", "phrase"], "left")
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    return own.where(F.coalesce(100 * wide("longer") < covered_percent * wide("n"), F.lit(True)))


def mine_collocations(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    limit: int = 2000,
    least_count: int = 30,
    longest: int = 4,
    covered_percent: int = 80,
) -> DataFrame:
    """The ``limit`` best phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are runs of anything but blanks and tabs, with A-Z lower-cased; no phrase runs over
    ``. , ; : ! ?`` or a line end. Phrases have 2 to ``longest`` words and occur at least
    ``least_count`` times. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language, and ``score`` is 2,000,000 * a / (l + r), rounded down. A phrase
    is left out when a longer one holds it in ``covered_percent`` of its occurrences or more. Ties go
    to the more frequent phrase, then by bytes.

    A null language counts as "und". Null and empty texts have no words, and repeated rows count as
    often as they occur. A language with fewer phrases returns them all, an empty table none. Other
    columns are not read.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    rows = rows.where(F.length("text") > 0)
    words = keep(_counted(rows, 1, {}).where(F.col("phrase").isNull() | (F.col("n") >= least_count)))
    totals = words.where("phrase is null").select("lang", F.col("n").alias("total"))
    words = words.where("phrase is not null")
    pairs = _counted(rows, 2, dict.fromkeys(("frequent", "starts", "ends"), _table(words))).where(F.col("n") >= least_count)
    pairs = keep(score_phrases(pairs, words))
    settled, depth = [], 2 * limit
    while True:
        least = keep(least_score_of_best(pairs, depth))
        scored, known = pairs, words.select("lang", "phrase", "n").union(pairs.select("lang", "phrase", "n"))
        grown, frequent = pairs, _table(pairs)
        for size in range(3, longest + 1):
            counts = _counted(rows, size, {"frequent": frequent, **_frontier(grown, least)}).where(F.col("n") >= least_count)
            counts = keep(counts)
            known = known.union(counts.select("lang", "phrase", "n"))
            grown = keep(score_phrases(counts, known))
            scored = scored.union(grown)
        found = keep(_survivors(scored, least, covered_percent))
        # With fewer survivors than asked for, phrases below the threshold may belong to the result.
        numbers = least.join(found.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")), "lang", "left")
        short = keep(numbers.where((F.col("least") > 0) & (F.coalesce("rows", F.lit(0)) < limit)).select("lang"))
        settled.append(found.join(short, "lang", "left_anti"))
        if not short.take(1):
            break
        pairs, rows, depth = pairs.join(short, "lang", "left_semi"), rows.join(broadcast_if_small(short), "lang", "left_semi"), 8 * depth
    best = reduce(DataFrame.union, settled)
    best = best.drop("least").join(least_score_of_best(best, limit), "lang").where("score >= least")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase"))
    best = best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= limit)
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )
