"""SimHash near-duplicate groups, found by multi-index hashing.

A fingerprint has 64 bits. Two of them that differ in at most ``2r + 1`` bits differ in at most
``r`` bits in one of their halves. So every fingerprint is filed under both halves, looks up the
small Hamming ball around each half, and the complete distance of each match is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import keep

HASH_SEED = 42


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for null or a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Each shingle,
    repeats included, votes with its XXH64; a bit is set when over half of them set it. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - words_per_shingle + 1))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + words_per_shingle]), HASH_SEED) for i in starts),
        dtype="<u8",
        count=len(starts),
    )
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """The key and ``bits``, the fingerprint as a signed long, of every row."""

    @F.pandas_udf("long")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([simhash(t, words_per_shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(key), bits(F.col(text)).alias("bits"))


def _half(bits: Column, which: int) -> Column:
    return F.shiftrightunsigned(bits, 32) if which else bits.bitwiseAND(F.lit(0xFFFFFFFF))


def close_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different values of ``bits`` that differ in at most ``max_bits`` bits.

    Looking up one cleared bit at a time suffices: of two halves one bit apart, exactly one
    reaches the other by clearing a bit. That covers distances up to three.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("balls of radius one around two halves cover at most three differing bits")
    filed, sought = [], []
    for which in (0, 1):
        half = _half(F.col("bits"), which)
        filed.append(distinct.select(F.lit(which).alias("half"), half.alias("value"), F.col("bits").alias("a")))
        ones = [F.when(half.bitwiseAND(F.lit(1 << i)) != 0, half.bitwiseXOR(F.lit(1 << i))) for i in range(32)]
        ball = F.array_compact(F.array(half, *ones))
        sought.append(distinct.select(F.lit(which).alias("half"), F.explode(ball).alias("value"), F.col("bits").alias("b")))
    found = filed[0].union(filed[1]).join(sought[0].union(sought[1]), ["half", "value"])
    close = found.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: the key, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints within ``max_bits`` bits are linked, and ``component_id`` is the smallest key
    that can be reached over links, the document itself included. Equal fingerprints are one
    node, so a group of copies costs one comparison, however large it is. Null and empty texts
    have fingerprint zero and are linked like any other. Repeated rows stay, an empty table
    gives an empty result, and other columns are neither read nor returned.
    """
    prints = keep(fingerprints(docs, key, text, words_per_shingle))
    nodes = keep(prints.groupBy("bits").agg(F.min(key).alias("first_key")))
    groups = connected_components(close_fingerprints(nodes.select("bits"), max_bits), "a", "b")
    grouped = nodes.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    grouped = keep(grouped.select("bits", "first_key", F.coalesce("component", "bits").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    labels = grouped.join(smallest, "component").select("bits", "component_id")
    return prints.join(labels, "bits").select(
        key, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
