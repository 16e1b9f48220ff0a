"""URL rules against a plain reading, and templates on made-up pages."""

import random
from math import sqrt

from regulus.llm import url_filter

# Made up for the tests.
URLS = [None, "", "no scheme/org", "http://A.Example.ORG/es/1?x://y", "https://example.org/en/12", "https://example.org/en/2#f", "http://org",
        "http://x.com/fr/1", "http://x.com/de/1", "http://notexample.org/es/", "ftp://com/de/", "http://u.net/a://b/c", "://ÄB.com?q", "http://x.org\n/a"]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    at = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:at])
    path = rest[at:].split("?")[0].split("#")[0]
    best = None
    for rule in url_filter.RULES:
        own, _, start = rule.site.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start) and (best is None or len(rule.site) > len(best)):
            best = rule.site
    return host, path, best


def test_rules(spark):
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS, URLS[3]])] + [(None, None, None)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(frame).collect()}
    for i, u in enumerate(URLS):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == expected(u)
    verdicts = {r.site: r.verdict for r in url_filter.RULES}
    assert all(r["verdict"] == verdicts.get(r["rule"], "allow") for r in got.values())
    assert len(got) == len(URLS) + 2


def test_templates_follow_labelled_pages(spark):
    rules = [url_filter.UrlRule("shop.test/ad/1", "block"), url_filter.UrlRule("shop.test/news/1", "allow")]
    rows = [(f"http://shop.test/{kind}/{i}",) for kind in ("ad", "news", "help") for i in range(100, 300)]
    judged = url_filter.judge_urls(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string"), rules)
    counts = {(r["path"].split("/")[1], r["rule"] is None, r["verdict"]) for r in judged.collect()}
    assert counts == {("ad", False, "block"), ("ad", True, "block"), ("news", False, "allow"), ("news", True, "allow"), ("help", True, "allow")}


def test_branches_without_examples_are_allowed(spark):
    paths = [f"/de/{i}" for i in range(100, 140)] + ["", "/", "/de", "/en/1", "/en/about", "/help"]
    frame = spark.createDataFrame([(i, f"http://shop.com{p}") for i, p in enumerate(paths)], "page_id long, url string")
    verdicts = {r["path"]: r["verdict"] for r in url_filter.judge_urls(frame).collect()}
    assert {p for p, v in verdicts.items() if v == "allow"} == {"", "/", "/en/1", "/en/about", "/help"}


def plain_verdict(path, examples):
    """The verdict for a path, from walking down the tree of (path, blocked) examples of its host."""
    steps = lambda p: ["*" if any(c.isdigit() for c in s) else s for s in p.split("/") if s] or [""]
    own, share, depth = steps(path), 0.5, 0
    while depth <= len(own):
        inside = [blocked for p, blocked in examples if steps(p)[:depth] == own[:depth]]
        if not inside:
            break
        n, b = len(inside), sum(inside)
        if depth == 0 or abs(b / n - share) > url_filter.SIMILAR * sqrt(share * (1 - share) / n):
            share = (b + url_filter.SMOOTHING * share) / (n + url_filter.SMOOTHING)
        depth += 1
    return "block" if depth > 1 and share >= url_filter.BLOCKED_PURITY else "allow"


def test_labelled_pages_decide_at_every_depth(spark):
    rng = random.Random(5)
    path = lambda: "".join("/" + rng.choice(["a", "b", "c", "7", "x9"]) for _ in range(rng.randint(0, 5)))
    bad = lambda p: int(rng.random() < (0.99 if "/a/b" in p or p.startswith("/c") else 0.1))
    hosts = {f"h{i}.test": [(p, bad(p)) for p in (path() for _ in range(1500))] for i in range(2)}
    labelled = spark.createDataFrame([(f"http://{h}{p}", b) for h, rows in hosts.items() for p, b in rows] + [(None, 1), ("http://h0.test/b", None)],
                                     "url string, blocked int")
    pages = [f"http://{h}{path()}" for h in (*hosts, "other.test") for _ in range(300)]
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), (), labelled=labelled).collect()
    assert len(judged) == len(pages)
    assert {r["verdict"] for r in judged} == {"allow", "block"}
    for r in judged:
        assert r["verdict"] == plain_verdict(r["path"], hosts.get(r["host"], [])), r


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
