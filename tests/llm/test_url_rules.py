"""URL verdicts against a plain reading of every rule for every URL."""

import itertools

from gridmarket.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("example.com", "/en/new", "allow"),
         ("net", "/es/", "block"), ("a.net", "", "block"), ("net", "/es/", "allow")]


def plain_verdict(url):
    """Host, path, rule and verdict of a URL, trying all rules one by one."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), verdict == "block", h + p, verdict) for h, p, verdict in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_equal_a_plain_reading(spark):
    hosts = ["example.com", "WWW.Example.com", "notexample.com", "a.b.net", "x.a.net", "net", "", "com.", "\u00c9.net"]
    paths = ["", "/", "/en", "/en/", "/en/news/1", "/es/?q=/en/", "#/es/", "?a://b/en/", "/es//x#y"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, None, "", "no scheme/en/", "http://a\nb.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = judge_urls(pages, rules)
    assert {r.page_id: tuple(r)[1:] for r in judged.collect()} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_only_the_short_prefix_is_a_join_key(spark):
    pages = spark.createDataFrame([(1, "https://example.com/en/")], "page_id long, url string")
    plan = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))._jdf.queryExecution().sparkPlan().toString()
    join = next(line for line in plan.splitlines() if "Join" in line and "substring" in line)
    assert join.split("]")[0].count("own#") == 1 and "StartsWith(own" in join
