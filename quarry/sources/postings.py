"""Parsing of headerless comma-separated Q&A posting lines into typed postings.

Fields, in order: posting type (1 question, 2 answer), id, accepted answer (optional), parent id
(optional; required for answers), score, tags (optional). There is no quoting; trailing empty
fields are dropped and fields after the sixth are ignored. Bad lines are rejected with a reason
instead of failing the job, so they can be kept in a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import strict_integer


@dataclass
class ParsedPostings:
    postings: DataFrame
    rejected: DataFrame


def _optional_id(text):
    return strict_integer(F.nullif(text, F.lit("")), "bigint")


def parse_postings(lines: DataFrame, column: str = "line") -> ParsedPostings:
    """Split raw lines into typed postings and rejected lines with a reason.

    Integer fields hold an optional '-' and ASCII digits only; posting type and score must fit
    32 bits, ids 64 bits. A line is rejected when fewer than five fields remain, a present
    integer field is malformed, or an answer has no parent. Other posting types are accepted.
    """
    # Split each line once: the generator keeps the optimizer from copying the split into every
    # field and rule below.
    split = F.split(F.regexp_replace(F.col(column), r",+\z", ""), ",", -1)
    lines = lines.select(F.inline(F.array(F.struct(F.col(column).alias(column), split.alias("_fields")))))
    fields = F.col("_fields")
    txt = [F.get(fields, i) for i in range(6)]
    parsed = lines.select(
        F.col(column).alias("line"),
        F.size(fields).alias("n_fields"),
        strict_integer(txt[0], "int").alias("posting_type"),
        strict_integer(txt[1], "bigint").alias("id"),
        txt[2].alias("accepted_text"),
        _optional_id(txt[2]).alias("accepted_answer"),
        txt[3].alias("parent_text"),
        _optional_id(txt[3]).alias("parent_id"),
        strict_integer(txt[4], "int").alias("score"),
        F.nullif(txt[5], F.lit("")).alias("tags"),
    )
    c = F.col
    reason = (
        F.when(c("n_fields") < 5, F.lit("fewer than five fields"))
        .when(c("posting_type").isNull(), F.lit("malformed posting type"))
        .when(c("id").isNull(), F.lit("malformed id"))
        .when((c("accepted_text") != "") & c("accepted_answer").isNull(), F.lit("malformed accepted answer"))
        .when((c("parent_text") != "") & c("parent_id").isNull(), F.lit("malformed parent id"))
        .when(c("score").isNull(), F.lit("malformed score"))
        .when((c("posting_type") == 2) & c("parent_id").isNull(), F.lit("answer without parent"))
    )
    checked = parsed.select(F.inline(F.array(F.struct(*parsed.columns, reason.alias("reason")))))
    postings = checked.where(c("reason").isNull()).select(
        "posting_type", "id", "accepted_answer", "parent_id", "score", "tags"
    )
    rejected = checked.where(c("reason").isNotNull()).select("line", "reason")
    return ParsedPostings(postings=postings, rejected=rejected)
