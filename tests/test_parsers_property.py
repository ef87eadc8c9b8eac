"""The line parsers agree with a plain-Python statement of their rules on generated lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.sources.articles import parse_articles
from quarry.sources.postings import parse_postings

INT = re.compile(r"-?[0-9]+")


def _int(text, bits):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def python_posting(line):
    fields = re.sub(",+$", "", line).split(",")
    n = len(fields)
    def get(i):
        return fields[i] if i < n else None

    ptype, pid, acc_t, par_t, score = _int(get(0), 32), _int(get(1), 64), get(2), get(3), _int(get(4), 32)
    acc = _int(acc_t, 64) if acc_t else None
    par = _int(par_t, 64) if par_t else None
    tags = get(5) or None
    if (n < 5 or ptype is None or pid is None or (acc_t and acc is None) or (par_t and par is None)
            or score is None or (ptype == 2 and par is None)):
        return None
    return (ptype, pid, acc, par, score, tags)


def python_article(line, lead=14, tail=16):
    i = line.find("</title><text>")
    if i < lead or len(line) - (i + 14) < tail:
        return None
    return (line[lead:i], line[i + 14: len(line) - tail])


field = st.one_of(
    st.integers(-(2 ** 65), 2 ** 65).map(str),
    st.sampled_from(["", " 7", "12a", "NaN", "-", "Java", "C++", " Scala", "+3"]),
)
posting_line = st.lists(field, min_size=0, max_size=8).map(",".join)
article_line = st.builds(
    lambda a, t, b, c: a + t + b + c,
    st.text(min_size=0, max_size=16),
    st.sampled_from(["</title><text>", "</title>", ""]),
    st.text(min_size=0, max_size=30),
    st.sampled_from(["</text>  </page>", "", "x"]),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(posting_line, min_size=1, max_size=25))
def test_posting_parser_matches_rules(spark, lines):
    # Generated lines, made up for the test.
    parsed = parse_postings(spark.createDataFrame([(x,) for x in lines], "line string"))
    expected = sorted((r for r in map(python_posting, lines) if r is not None), key=repr)
    assert sorted((tuple(r) for r in parsed.postings.collect()), key=repr) == expected
    assert parsed.rejected.count() == sum(python_posting(x) is None for x in lines)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(article_line, min_size=1, max_size=25))
def test_article_parser_matches_rules(spark, lines):
    # Generated dump lines, made up for the test.
    parsed = parse_articles(spark.createDataFrame([(x,) for x in lines], "line string"))
    expected = sorted((r for r in map(python_article, lines) if r is not None), key=repr)
    assert sorted((tuple(r) for r in parsed.articles.collect()), key=repr) == expected


NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+-eE x", max_size=8)), min_size=1, max_size=30))
def test_lenient_number_matches_rule(spark, flags):
    from quarry.functions.columns import lenient_number

    df = spark.createDataFrame([(f,) for f in flags], "flag string")
    got = [r[0] for r in df.select(lenient_number("flag")).collect()]
    assert got == [python_number(f) for f in flags]
