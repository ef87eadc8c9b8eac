"""Document fingerprints from chains of content words that follow common-word anchors.

Common words mark running prose, so the chains after them describe an article's text and hardly
its page furniture. The set of a text's hashed chains is its fingerprint. Two fingerprints can only
be alike when they have about the same size, which splits the comparison by set length.
All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.neighbours import in_buckets_with_next

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as for in is it of that the this to was with "
    "das dem den der des die ein eine ist mit und von zu "
    "au de des du est et la le les pour que qui un une "
    "al con del el en las los por se su una y"
).split()

#: Texts of fewer characters, or with fewer distinct chains per character, are told by all their word pairs too.
SHORT, PER_CHAIN = 500, 60


def with_spots(rows: DataFrame, text: str, spots: str) -> DataFrame:
    """Add the sorted distinct hashes of a text's chains, 8 hex digits each, as column ``spots``.

    A chain is the next two content words after an anchor; of several anchors in a row the last
    one counts, and an anchor between the two words is passed over. Short texts and those with few
    anchors, such as tables, would change all their chains in one edit. So their first word and all
    pairs of adjacent words count as well. A null text or one without words has no hashes.
    """
    common = "(?:" + "|".join(sorted(set(ANCHORS))) + ")"
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    single = F.regexp_replace("__words", f"(?<= ){common} (?={common} )", "")
    found = F.regexp_extract_all(single, F.lit(f"(?<= ){common} (?=([^ ]+ (?:{common} )?[^ ]+) )"), F.lit(1))
    first = F.regexp_extract_all("__words", F.lit("^ +([^ ]+) "), F.lit(1))
    pairs = F.regexp_extract_all("__words", F.lit("(?<= )(?=([^ ]+ [^ ]+) )"), F.lit(1))
    few = (F.length("__words") < SHORT) | (F.size("__chains") * PER_CHAIN < F.length("__words"))
    chains = F.coalesce(F.when(few, F.concat("__chains", first, pairs)).otherwise(F.col("__chains")), F.array())
    hashed = F.transform(chains, lambda c: F.lpad(F.hex(F.crc32(F.regexp_replace(c, f" {common} ", " "))), 8, "0"))
    return (
        rows.withColumn("__words", words)
        .withColumn("__chains", F.array_distinct(found))
        .withColumn(spots, F.array_sort(F.array_distinct(hashed)))
        .drop("__words", "__chains")
    )


def pruned_jaccard(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two hash sets; 0 without comparing when their sizes forbid ``least``.

    Two empty sets are alike (1), an empty and a filled one are not (0).
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(a == b, 1.0)
        .when((small == 0) | (small < large * least), 0.0)
        .otherwise(shared / (F.size(a) + F.size(b) - shared))
    )


def fingerprint_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and a copy whose last quarter comes from the next document.

    Returns one row per document: the key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to that of the edited text
    (``near_edited``) and of the next document (``near_next``). Next means the following key;
    after the last comes the first. A null text counts as empty. Keys must be unique integers.
    An empty table gives an empty result; other columns are neither read nor returned.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Hashed after the shuffle, so only texts are moved.
    placed = with_spots(in_buckets_with_next(rows, "key").repartition("bucket"), "text", "spots")
    order = Window.partitionBy("bucket").orderBy("borrowed", "key")
    following = F.lead(F.struct("text", "spots")).over(order)
    paired = placed.withColumn("following", following).where("not borrowed").withColumn("n_chars", F.length("text"))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring("text", 1, F.col("n_chars") - moved), F.substring(F.col("following.text"), 1, moved)
    )
    own, other = F.col("spots"), F.col("edited_spots")
    return with_spots(paired.withColumn("edited", edited), "edited", "edited_spots").select(
        F.col("key").alias(key),
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(own, "").alias("fingerprint"),
        F.array_join(other, "").alias("edited_fingerprint"),
        pruned_jaccard(own, other).alias("near_edited"),
        pruned_jaccard(own, F.col("following.spots")).alias("near_next"),
    )
