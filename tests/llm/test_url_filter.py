"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import random
import re

import pytest

from merchant_analytics.llm import queries
from merchant_analytics.llm.url_filter import HOST_RULES, Rule, judge

SCHEMA = "page_id long, url string, host long, w string"


def judged(spark, urls, *rules):
    rows = spark.createDataFrame([(i, u, 7, "x") for i, u in enumerate(urls)], SCHEMA)
    found = judge(rows, *rules).orderBy("page_id").collect()
    assert [r.page_id for r in found] == list(range(len(urls)))
    return [(r.host, r.path, r.rule, r.verdict) for r in found]


def parts(url):
    after = url.partition("://")[2] if url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host) :])[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def test_host_rules_match_a_loop_over_all_rules(spark):
    rng = random.Random(5)
    hosts = ["com", "net", "example.com", "EXAMPLE.com", "www.example.com", "a.www.example.com", "myexample.com", "example.com.net", "example.com:80", "x.net", "xnet", "example.org", ""]
    paths = ["", "/", "/en/", "/en/5?x=/fr/", "/en", "/english/", "/EN/", "/es/1#/en/", "/fr//", "/fr?", "?/en/", "#/", "/x/en/"]
    urls = [rng.choice(["http://", "https://", "://", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(600)] + [None, "", "a\nb://net/es/\n"]
    expected = []
    for url in urls:
        host, path = parts(url)
        fits = []
        for verdict, pattern in HOST_RULES:
            name, slash, start = pattern.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
                fits.append((len(pattern), pattern, verdict))
        best = max(fits, default=(0, None, "allow"))
        expected.append((host, path, *best[1:]))
    assert judged(spark, urls, HOST_RULES) == expected


@pytest.mark.parametrize(
    "url,rule,verdict",
    [
        ("https://free-bets.example.org/1", None, "allow"),
        ("https://big-CASINO.example.org/1", "*^casino^", "block"),
        ("https://x.org/a/Casino", "*^casino^", "block"),
        ("https://x.org/a/casinos", None, "allow"),
        ("https://Kcasino.org/", "*^casino^", "block"),
        ("https://casino.com/", "com/", "allow"),
        ("https://x.net/ads/a/track.gif", "*/ads/*.gif", "block"),
        ("https://x.net/ads/track.png", None, "allow"),
        ("https://x.net/mads/track.gif", None, "allow"),
        ("https://x.org/see?casino", None, "allow"),
        ("https://x.de/aXb", "*xb", "block"),
    ],
)
def test_patterns(spark, url, rule, verdict):
    rules = [Rule("allow", "com/"), Rule("block", "*^casino^"), Rule("block", "*/ads/*.gif"), Rule("block", "*xb")]
    assert [r[2:] for r in judged(spark, [url, url], rules)] == [(rule, verdict)] * 2


def test_no_rules_and_no_rows(spark):
    assert judged(spark, ["http://net/es/", None], ()) == [("net", "/es/", None, "allow"), ("", "", None, "allow")]
    assert judged(spark, []) == []


def test_page_query_has_every_page_once(spark, tmp_path):
    urls = ["http://a.net/es/1", "http://casino.a.org/1", None]
    spark.createDataFrame([(i, u, "<p>x</p>") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.page_url_verdicts(spark, str(tmp_path))
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(tuple(r)[:5] for r in found.collect()) == [(0, "a.net", "/es/1", "net/es/", "block"), (1, "casino.a.org", "/1", None, "block"), (2, "", "", None, "allow")]
