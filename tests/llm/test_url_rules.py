"""URL verdicts against a rule-by-rule reading."""

from __future__ import annotations

import itertools
import re

from cargoline.llm import url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("a.example.org", "/es/x", "allow"), ("net", "", "block"), ("x.net", "/p", "allow"), ("org", "/e", "block")]
# Addresses made up for the test.
ODD = [None, "", "no scheme", "://", "http://", "http://ORG", "HTTP://Example.ORG/es/", "a://b://example.org/es/", "http://notexample.org/es/1",
       "http://example.org?x=/es/", "http://x.net#top", "http://example.org./es/", "http://é.example.org/es/é", "http://a\n.net/p\nq"]


def plain(url: str | None) -> tuple:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_longest_rule_wins(spark):
    hosts = ["org", "example.org", "a.example.org", "b.a.example.org", "www.com", "com", "x.net", "y.x.net", "de"]
    paths = ["", "/", "/es/", "/es", "/es/x/y", "/en/1", "/en/12", "/en/2", "/fr/1", "/de/1", "/p/q", "/e"]
    urls = ODD + [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)] + ["https://example.org/es/"] * 50
    pages = spark.createDataFrame([(None if i % 7 == 0 else i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((u, *plain(u))) for u in urls)


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert [r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()] == ["block"]


def test_one_large_site_is_swept_in_many_tasks(spark):
    """Without broadcasts, the rows of one host still don't stay together."""
    pages = spark.range(20000).selectExpr("id as page_id", "concat('http://www.example.com/', if(id % 2 = 0, 'de/', 'fr/'), id) as url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        judged = url_rules.judge_urls(pages, rules)
        assert judged.where("verdict = 'block'").count() == 10000
        assert re.search(r"hashpartitioning\(site#\d+, sweep#\d+", judged._jdf.queryExecution().executedPlan().toString())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
