"""Rules against a plain reading of them, and decisions that follow redirects."""

import re
import time
from urllib.parse import urljoin

from pyspark.sql import functions as F

from lotwise.llm.jobs import URL_RULES
from lotwise.llm.url_filter import absolute_url, url_verdicts

SCHEMA = "page_id long, url string, html string, verdict string"
URLS = [None, "", "no host", "http://", "HTTP://Www.Example.COM/en/x?y#z", "https://example.com", "https://example.com/",
        "https://notexample.com/en/", "x://a.example.com/en/", "https://www.example.com.net/es/", "http://a.net/es",
        "http://a.net/es/1", "http://net/fr/", "http://a.org/fr/?u=http://b.net/fr/", "http://a.com#http://b.net/fr/",
        "//a.com/", "http://İ.com/en/", "http://u@a.com:80/en/", "a\nb://c.net/fr/\n1", "http://x.com/" + "p" * 60_000]


def plain(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    if not found:
        return "", "", None, None
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1])
    fits = [r for r in URL_RULES if ("." + host).endswith("." + r.host) and found[2].startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, found[2], best and best.host + best.path, best and best.verdict


def test_rules_fit_hosts_subdomains_and_paths(spark):
    rows = [(i, u, None, "old") for i, u in enumerate(URLS)]
    got = {r.page_id: r for r in url_verdicts(spark.createDataFrame(rows, SCHEMA), URL_RULES).collect()}
    assert len(got) == len(rows)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (verdict or "allow"), url


def test_blocks_follow_redirects_unless_an_alias_is_allowed(spark):
    canonical = '<html><link rel="canonical" href="{}"></html>'
    refresh = '<META http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "http://mirror.org/a", canonical.format("http://mirror.org/b"), ""),
        (2, "http://mirror.org/b", refresh.format("http://x.net/fr/1"), ""),  # a blocked address
        (3, "https://www.mirror.org/a/", None, ""),  # looks like page 1, but nothing links them
        (8, "http://mirror.org/a?id=1", None, ""),  # so does this
        (4, "http://fine.org/a", canonical.format("http://y.net/es/1"), ""),
        (5, "http://fine.org/a#top", canonical.format("http://z.com/"), ""),  # also an allowed address
        (6, "http://other.org/a", None, ""),
        (7, "http://log.org/a", None, ""),
    ]
    crawl = spark.createDataFrame([("http://log.org/a", "http://q.net/es/9"), (None, "http://q.net/es/9")],
                                  "src string, dst string")
    got = url_verdicts(spark.createDataFrame(rows, SCHEMA), URL_RULES, redirects=crawl).collect()
    assert {r.page_id: r.verdict for r in got} == {
        1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "allow"}


def test_pages_that_differ_in_their_query_are_judged_apart(spark):
    blocked = '<link href="http://x.net/fr/1" rel=canonical>'
    rows = [(1, "http://a.org/view?id=1", blocked, ""), (2, "http://a.org/view?id=2", None, ""),
            (3, "http://a.org/view?id=1#part", None, "")]
    got = {r.page_id: r.verdict for r in url_verdicts(spark.createDataFrame(rows, SCHEMA), URL_RULES).collect()}
    assert got == {1: "block", 2: "allow", 3: "block"}


def test_broken_tags_take_no_longer_than_whole_ones(spark):
    pages = ["<link " * 170_000, "<link" + " rel=canonical" * 70_000, "<meta http-equiv=refresh " * 40_000 + ">"]
    rows = [(i, f"http://a.org/{i}", html, "") for i, html in enumerate(pages)]
    start = time.monotonic()
    assert url_verdicts(spark.createDataFrame(rows, SCHEMA), URL_RULES).filter("verdict = 'allow'").count() == 3
    assert time.monotonic() - start < 20


def test_empty_table(spark):
    assert url_verdicts(spark.createDataFrame([], SCHEMA), URL_RULES).count() == 0


def test_relative_targets_are_seen_from_their_page(spark):
    targets = ["/en/page", "//host.net/x", "next?a=b/../c", "../up", "./", "..", "?q=1", "#top", "a/./b/../c/", "https://x.org/y", "/"]
    bases = ["https://a.org/one/two/three?x=/y", "http://a.org", "http://a.org/one"]
    rows = [(b, t) for b in bases for t in targets]
    got = spark.createDataFrame(rows, "base string, target string").select("*", absolute_url(F.col("target"), F.col("base")).alias("u"))
    for r in got.collect():
        want = urljoin(r.base, r.target)
        assert r.u.split("#")[0] == want.split("#")[0], r
    pages = [(1, "http://mirror.org/a", '<link rel="canonical" href="//x.net/fr/1">', ""),
             (2, "http://x.org/b", '<meta http-equiv="refresh" content="0; url=/c">', ""),
             (3, "http://x.org/c", '<link rel="canonical" href="http://y.net/es/1">', ""),
             (4, "no host", '<link rel="canonical" href="/fr/1">', "")]
    verdicts = url_verdicts(spark.createDataFrame(pages, SCHEMA), URL_RULES).collect()
    assert {r.page_id: r.verdict for r in verdicts} == {1: "block", 2: "block", 3: "block", 4: "allow"}
