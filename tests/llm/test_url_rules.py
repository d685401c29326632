"""URL verdicts against a scan in SQL and against every rule tried on every URL."""

from __future__ import annotations

import re

import duckdb
import pytest

from strandline.llm import url_rules
from strandline.llm.url_rules import Rule

# Invented addresses.
URLS = [
    None, "", "no scheme", "http://", "://x", "http://NET", "http://net/", "http://a.b.NET/x?y#z", "http://xnet/", "https://example.net/en/1",
    "https://example.net/en", "https://m.Example.Net/EN/1", "http://example.com/de/?q", "http://example.com?x=/de/", "http://org/fr/", "http://a.org/fr/9",
    "http://a.org/fr//http://net/", "http://example.com:80/de/", "http://ünï.net/é/", "http://a.com/x/ads-12/y", "http://a.com/x\n/ads-/y", "http://net/",
]
RULES = [*url_rules.CRAWL_RULES, Rule("block", "a.com/*/ads-"), Rule("allow", "com/x"), Rule("block", "com/y"), Rule("block", "a.b.net/"), Rule("block", "/")]


def expected(url, rules):
    found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    best = None
    for rule in rules:
        if re.search(url_rules.rule_pattern(rule.text), host + path) and (best is None or len(rule.text) > len(best.text)):
            best = rule
    return host, path, best and best.text, best.verdict if best else "allow"


@pytest.mark.parametrize("rules", [RULES[:-1], RULES, RULES[:4], []])
def test_every_rule_on_every_url(spark, rules):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: expected(u, rules) for i, u in enumerate(URLS)}


def test_repeated_ids_stay_apart(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (None, None)], "page_id long, url string")
    assert sorted(r.verdict for r in url_rules.judge_urls(pages, RULES).collect()) == ["allow", "block", "block"]


def test_no_pages(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_crawl_verdicts_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    want = duck.execute(url_rules.CRAWL_VERDICTS_SQL).fetchall()
    assert sorted(map(tuple, url_rules.crawl_verdicts(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_rules_run_no_python(spark, sf001):
    plan = url_rules.crawl_verdicts(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
