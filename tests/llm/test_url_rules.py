"""URL rules against a plain loop over all rules."""

from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.url_rules import host_word_rule, judge_urls, judge_urls_by_table, site_rule, site_rules, token_counts

RULES = [
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
    host_word_rule("casino", "block"),
]
URLS = [
    "https://a.example.net/en/1", "http://EXAMPLE.net/de/1?x=/en/", "http://example.net", "http://net/", "http://internet/x",
    "http://x.example.com/de/1", "http://x.example.com/den/1", "http://badexample.com/de/", "http://a.org/fr/#top",
    "http://casino-win.example.org/es/7", "http://casino-win.example.org/fr/7", "http://casinos.example.org/",
    "ftp://a://b.net/c", "no url", "", None, "://", "http://", "http://É.net/x\ny", "http://example.net:80/en/", "http://a.example.net/EN/",
]


def by_hand(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = []
    for rule in RULES[:4]:
        site, _, start = rule.pattern.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append(rule)
    if fits:
        best = max(fits, key=lambda r: len(r.pattern))
        return host, path, best.pattern, best.verdict
    word = "casino" in host.replace("-", ".").split(".")
    return host, path, None, "block" if word else "allow"


def test_agrees_with_a_loop_over_all_rules(spark):
    # Columns named like the results must not disturb them.
    rows = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(rows, RULES).collect()}
    assert got == {i: by_hand(u) for i, u in enumerate(URLS)}


def test_repeated_rows_stay_and_an_empty_table_is_fine(spark):
    rows = spark.createDataFrame([(1, "http://a.net/")] * 3, "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(rows, RULES).collect()] == ["block"] * 3
    assert judge_urls(rows.limit(0), RULES).count() == 0


def test_rules_are_filed_by_the_rarest_token_and_need_no_shuffle(spark, capsys):
    rows = spark.createDataFrame([(i, f"http://example.{'net' if i else 'com'}/en/") for i in range(5)], "page_id long, url string")
    counts = token_counts(rows, RULES)
    assert counts == {"example": 5, "net": 4, "en": 5, "com": 1}
    judge_urls(rows, RULES, counts=counts).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("pattern, tokens", [("a.b/c/", ("a", "b", "c")), ("a.b/c", ("a", "b")), ("a.b", ("a", "b"))])
def test_an_open_end_is_no_whole_token(pattern, tokens):
    assert site_rule(pattern, "block").tokens == tokens


RULE_FIELDS = "pattern string, verdict string, regex string, tokens array<string>, rank int, named boolean"


def test_a_table_of_rules_gives_the_same_rows(spark):
    rows = spark.createDataFrame([(i % 20, u) for i, u in enumerate(URLS * 3)], "page_id long, url string")
    table = spark.createDataFrame([tuple(asdict(r).values()) for r in [*RULES, *RULES]], RULE_FIELDS)
    expected = sorted(map(tuple, judge_urls(rows, RULES).collect()), key=str)
    assert sorted(map(tuple, judge_urls_by_table(rows, table).collect()), key=str) == expected
    assert {r["verdict"] for r in judge_urls_by_table(rows, table.limit(0)).collect()} == {"allow"}
    assert judge_urls_by_table(rows.limit(0), table).count() == 0


def test_site_rules_of_a_table_are_those_of_single_patterns(spark):
    patterns = ["net/", "a.b/c", "a.b/c/", "a-b.c", "a/", "/x", "", "É.net/a+b", "a.a/(x", "a/b/c_d"]
    made = site_rules(spark.createDataFrame([(p, "block") for p in [*patterns, None]], "pattern string, verdict string"))
    expected = [tuple(asdict(site_rule(p, "block")).values()) for p in patterns]
    assert [(*r[:3], tuple(r[3]), *r[4:]) for r in made.collect()] == expected


def test_a_long_blocklist(spark):
    numbers = spark.range(200_000)
    rules = site_rules(numbers.select(F.format_string("site%d.example.com/", "id").alias("pattern"), F.lit("block").alias("verdict")))
    urls = spark.createDataFrame([(i, f"http://www.site{i * 50_000}.example.com/a") for i in range(6)], "page_id long, url string")
    assert {r["page_id"] for r in judge_urls_by_table(urls, rules).where("verdict = 'block'").collect()} == {0, 1, 2, 3}
