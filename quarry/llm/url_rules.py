"""Judge URLs by pattern rules that are found through their rarest literal token.

Each rule is a regular expression plus the literal tokens that every matching URL must hold. The
rule is filed under the one of these tokens that is rarest among the URLs at hand. A URL looks up
only its own tokens, and only the rules found there run their regular expressions.

``judge_urls`` takes a short list of rules. Everything is one projection over the URL column: no
shuffle, no join and no Python. ``judge_urls_by_table`` takes a table of any number of rules and
joins it with the tokens of the URLs. Both give the same rows.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN_BREAKS = r"[./_-]"


@dataclass(frozen=True)
class UrlRule:
    """One pattern: ``regex`` runs against host and path joined; the highest ``rank`` decides."""

    pattern: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    rank: int
    named: bool = True


def _literal(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9])", r"\\\1", text)


def site_rule(pattern: str, verdict: str) -> UrlRule:
    """``host/path``: fits the host and its subdomains where the path starts with ``/path``.

    Among fitting site rules the longest pattern decides. Without a slash any path fits.
    """
    host, slash, path = pattern.partition("/")
    end = _literal(slash + path) if slash else "(?:/|$)"
    pieces = re.split(TOKEN_BREAKS, pattern)
    if slash and path and not re.search(TOKEN_BREAKS + "$", path):
        pieces.pop()  # an open end may stop inside a longer token of the URL
    tokens = tuple(dict.fromkeys(p for p in pieces if p))
    return UrlRule(pattern, verdict, f"^(?:[^/]*[.])?{_literal(host)}{end}", tokens, 1000 + len(pattern))


def host_word_rule(word: str, verdict: str) -> UrlRule:
    """A whole word of the host name, such as ``casino`` in ``casino-win.example.org``.

    These rules decide only where no site rule fits, and the result names no rule for them.
    """
    regex = f"^(?:[^/]*{TOKEN_BREAKS})?{_literal(word)}(?:{TOKEN_BREAKS}|$)"
    return UrlRule(word, verdict, regex, (word,), 0, named=False)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), path


def _tokens(host: Column, path: Column) -> Column:
    pieces = F.split(F.concat(host, path), TOKEN_BREAKS)
    return F.array_distinct(F.filter(pieces, lambda t: t != ""))


def _with_parts(urls: DataFrame, key: str, url: str) -> DataFrame:
    plain = urls.select(F.col(key).alias("__key"), F.col(url).alias("__url"))
    host, path = url_parts(F.col("__url"))
    return plain.select("__key", host.alias("host"), path.alias("path"))


def token_counts(urls: DataFrame, rules: Iterable[UrlRule], url: str = "url") -> dict[str, int]:
    """How many URLs hold each token of the rules; at most one row per rule token is collected."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    if not wanted:
        return {}
    parts = _with_parts(urls, url, url)
    held = F.array_intersect(_tokens(F.col("host"), F.col("path")), F.array(*map(F.lit, wanted)))
    counts = parts.select(F.explode(held).alias("token")).groupBy("token").count()
    return {row["token"]: row["count"] for row in counts.collect()}


def _index(rules: Sequence[UrlRule], counts: Mapping[str, int]) -> tuple[Column, int]:
    """The rules filed by rarest token, as a constant array of buckets addressed by CRC-32."""
    size = max(1, 2 * len(rules))
    buckets: dict[int, list[dict]] = defaultdict(list)
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t), default="")
        entry = {
            "token": token,
            "regex": rule.regex,
            "rank": rule.rank,
            "rule": rule.pattern if rule.named else None,
            "verdict": rule.verdict,
        }
        buckets[zlib.crc32(token.encode()) % size].append(entry)
    table = json.dumps([buckets.get(i, []) for i in range(size)])
    kind = "array<array<struct<token:string,regex:string,rank:int,rule:string,verdict:string>>>"
    return F.from_json(F.lit(table), kind), size


def judge_urls(
    urls: DataFrame,
    rules: Sequence[UrlRule],
    key: str = "page_id",
    url: str = "url",
    default: str = "allow",
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """One row per input row: the key, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the pattern of the deciding site rule, else null. ``verdict`` is that of the
    deciding rule, or ``default`` when none fits. Null and malformed URLs have empty parts and
    get the default. Repeated rows stay, an empty table gives an empty result, and other columns
    of the input, whatever their names, are neither read nor returned. ``counts`` holds the
    number of URLs per rule token and is measured over ``urls`` when it is not given.
    """
    counts = token_counts(urls, rules, url) if counts is None else counts
    index, size = _index(rules, counts)
    parts = _with_parts(urls, key, url)
    target = F.concat("host", "path")

    def filed(token: Column) -> Column:
        bucket = F.get(index, (F.crc32(token) % size).cast("int"))
        return F.filter(bucket, lambda r: (r["token"] == token) & F.rlike(target, r["regex"]))

    looked_up = F.concat(_tokens(F.col("host"), F.col("path")), F.array(F.lit("")))
    fitting = F.flatten(F.transform(looked_up, filed))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["rank"], r["rule"], r["verdict"])))
    judged = parts.withColumn("best", best)
    return judged.select(
        F.col("__key").alias(key),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def site_rules(patterns: DataFrame, pattern: str = "pattern", verdict: str = "verdict") -> DataFrame:
    """A rule table from rows like ``example.net/en/`` and their verdicts, with the rules of ``site_rule``."""
    whole = F.col(pattern)
    host, at = F.substring_index(whole, "/", 1), F.instr(whole, "/")
    path = F.when(at > 0, F.substring(whole, at, F.length(whole)))  # with its slash
    literal = lambda text: F.regexp_replace(text, "([^A-Za-z0-9])", r"\\$1")
    pieces = F.split(whole, TOKEN_BREAKS)
    open_end = (F.length(path) > 1) & ~F.rlike(path, F.lit(TOKEN_BREAKS + "$"))
    closed = F.when(open_end, F.slice(pieces, F.lit(1), F.size(pieces) - 1)).otherwise(pieces)
    return patterns.where(whole.isNotNull()).select(
        whole.alias("pattern"),
        F.col(verdict).alias("verdict"),
        F.concat(F.lit("^(?:[^/]*[.])?"), literal(host), F.coalesce(literal(path), F.lit("(?:/|$)"))).alias("regex"),
        F.array_distinct(F.filter(closed, lambda t: t != "")).alias("tokens"),
        (F.length(whole) + 1000).alias("rank"),
        F.lit(True).alias("named"),
    )


def judge_urls_by_table(
    urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """The rows of ``judge_urls`` for a table with the fields of ``UrlRule``, such as ``site_rules`` gives.

    Equal addresses are judged once. Rules are shipped to every task only while they are few enough;
    beyond that they meet the tokens in a shuffle. Repeated rules change nothing.
    """
    parts = _with_parts(urls, key, url)
    addresses = parts.select("host", "path").distinct()
    held = addresses.select("host", "path", F.explode(F.concat(_tokens(F.col("host"), F.col("path")), F.array(F.lit("")))).alias("token"))
    counts = held.groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rule = ["regex", "rank", "verdict", F.when(F.col("named"), F.col("pattern")).alias("rule")]
    listed = rules.select(*rule, F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    # A rule with a token that no URL holds fits none, so its rarest token finds nothing.
    placed = listed.join(counts, "token", "left").withColumn("urls", F.coalesce("urls", F.lit(0)))
    rarest = F.min(F.struct("urls", -F.length("token"), "token"))
    filed = placed.groupBy("regex", "rank", "verdict", "rule").agg(rarest.alias("rarest"))
    filed = filed.where("rarest.urls > 0").select("regex", "rank", "verdict", "rule", "rarest.token")
    fitting = held.join(broadcast_if_small(filed), "token").where(F.rlike(F.concat("host", "path"), F.col("regex")))
    best = fitting.groupBy("host", "path").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best"))
    judged = parts.join(best, ["host", "path"], "left")
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return judged.select(F.col("__key").alias(key), "host", "path", F.col("best.rule").alias("rule"), verdict)
