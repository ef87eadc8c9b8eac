"""Scalar column expressions.

Every helper returns a ``Column`` made of built-in functions, so it stays inside whole-stage code
generation and never crosses into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent. Words such as "NaN", "Infinity" or "true" are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer field of a raw line: an optional minus sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: str | Column) -> Column:
    """The value of a text flag read as a number after trimming blanks; null when it is none.

    ``' 1'`` and ``'1.0'`` read as 1, ``'2'`` as 2; null, empty text and words give null.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def strict_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Parse an integer field written as an optional '-' and digits; null if malformed or too wide."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def mentions_token(text: str | Column, term: str) -> Column:
    """True when ``text`` split on the space character alone has a token exactly equal to ``term``."""
    if not term:
        raise ValueError("an empty term can never be a token")
    return F.array_contains(F.split(_col(text), " ", -1), F.lit(term))


def balanced_sum(columns: Sequence[str | Column]) -> Column:
    """Sum many columns as a balanced tree of ``+``.

    A left-deep chain over hundreds of columns makes a plan deep enough to overflow the JVM
    stack during analysis; a balanced tree keeps the depth logarithmic. A null in any column
    makes the sum null, as with a plain chain of ``+``.
    """
    level = [_col(c) for c in columns]
    if not level:
        raise ValueError("cannot sum an empty list of columns")
    while len(level) > 1:
        nxt = [level[i] + level[i + 1] for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]


def seeded_order_key(seed: int, key: str | Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``: a repeatable pseudo-random order for sampling.

    Ordering by it (ties by the key) draws rows uniformly without replacement, independent of
    partitioning, and the same text key always lands in the same place.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def unit_hash(seed: int, key: str | Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) derived from a key and a seed."""
    h = F.xxhash64(F.lit(seed), _col(key))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
