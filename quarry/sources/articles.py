"""Parsing of an encyclopedia dump with one page per line into ``(title, text)`` articles.

A line is ``lead`` wrapper characters, the title, the separator ``</title><text>``, the body and
``tail`` wrapper characters. Positions count Unicode characters. Lines that do not fit are
rejected rather than failing the job, so they can be kept in a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "</title><text>"
# Wrapper lengths around title and body in the dump: "<page> <title>" is 14 characters and
# "</text>  </page>" is 16.
LEAD = 14
TAIL = 16


@dataclass
class ParsedArticles:
    articles: DataFrame
    rejected: DataFrame


def _parts(line: Column, lead: int, tail: int) -> tuple[Column, Column, Column]:
    sep_at = F.instr(line, SEPARATOR) - 1  # 0-based position, -1 when absent
    n = F.char_length(line)
    body_from = sep_at + len(SEPARATOR)
    ok = (sep_at >= lead) & (n - body_from >= tail)
    title = F.substr(line, F.lit(lead + 1), sep_at - lead)
    text = F.substr(line, body_from + 1, n - body_from - tail)
    return ok, title, text


def accepted_line(line: str | Column = "line", lead: int = LEAD, tail: int = TAIL) -> Column:
    """True for a line the article parser accepts."""
    line = F.col(line) if isinstance(line, str) else line
    return _parts(line, lead, tail)[0]


def parse_articles(lines: DataFrame, column: str = "line", lead: int = LEAD, tail: int = TAIL) -> ParsedArticles:
    """Split dump lines into accepted articles ``(title, text)`` and rejected raw lines.

    A line is rejected when the separator is missing, starts before position ``lead``, or is
    followed by fewer than ``tail`` characters. Nothing is trimmed or case-folded, and repeated
    lines stay repeated. Both outputs are lazy filters over the same scan.
    """
    ok, title, text = _parts(F.col(column), lead, tail)
    articles = lines.where(ok).select(title.alias("title"), text.alias("text"))
    rejected = lines.where(~ok).select(F.col(column).alias("line"))
    return ParsedArticles(articles=articles, rejected=rejected)
