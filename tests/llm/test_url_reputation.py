"""Rules and host reputation on small tables. Hosts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from depotflow.llm.url_reputation import host_reputation, page_is_bad, registered_domain, url_host, url_path, url_verdicts

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def judged(spark, urls, **more):
    pages = spark.createDataFrame([(k, u, None, "h") for k, u in enumerate(urls)], "page_id long, url string, bad boolean, host string")
    rows = url_verdicts(pages, RULES, F.col("bad"), **more).collect()
    return {urls[r.page_id]: r for r in rows}


def test_host_and_path(spark):
    cases = {
        "http://A.Example.com/X/y?q=/z#f": ("a.example.com", "/X/y"), "https://b.org": ("b.org", ""), "//c.org/x": ("", ""),
        "x://d.org?u=http://e.org/": ("d.org", ""), "É://Éa.org#/x": ("Éa.org", ""), None: ("", ""), "http:///p": ("", "/p"),
        "line\nbreak://f.org/a\nb": ("f.org", "/a\nb"),
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", url_host(F.col("url")), url_path(F.col("url"))).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == cases


def test_longest_rule_wins(spark):
    expected = {
        "http://a.net/": ("net/", "block"), "http://a.net": (None, "allow"), "http://x.example.net/en/1": ("example.net/en/", "allow"),
        "http://example.net/de/": ("net/", "block"), "http://notexample.com/de/": (None, "allow"), "http://example.com/de/x": ("example.com/de/", "block"),
        "http://a.b.org/fr/": ("org/fr/", "allow"), "http://org/fr/": ("org/fr/", "allow"), "http://a.org/en/": (None, "allow"),
    }
    found = judged(spark, list(expected))
    assert {u: (r.rule, r.verdict) for u, r in found.items()} == expected


@pytest.mark.parametrize("host, domain, suffix", [
    ("a.b.example.com", "example.com", "com"), ("example.com", "example.com", "com"), ("x.shop.co.uk", "shop.co.uk", "co.uk"),
    ("me@shop.org:80", "shop.org", "org"), ("10.0.0.1:8080", "10.0.0.1", ""), ("localhost", "localhost", ""), ("", "", ""), ("a.org.", "a.org", "org"),
])
def test_registered_domain(spark, host, domain, suffix):
    row = spark.createDataFrame([(host,)], "host string").select(*registered_domain(F.col("host"))).first()
    assert tuple(row) == (domain, suffix)


def test_hosts_lean_on_their_domain(spark):
    """One bad page blocks a host in a bad domain, not one in a good domain; many bad pages block it anywhere."""
    labelled = [(f"h{k}.bad.com", True, 30) for k in range(8)] + [(f"h{k}.good.com", False, 30) for k in range(8)]
    labelled += [("new.bad.com", True, 1), ("new.good.com", True, 1), ("worst.good.com", True, 60)]
    pages = spark.createDataFrame([(f"http://{host}/", bad) for host, bad, n in labelled for _ in range(n)] + [("http://unseen.bad.com/", None)],
                                  "url string, bad boolean")
    found = {r.host: r for r in host_reputation(pages, F.col("url"), F.col("bad")).collect()}
    assert found["new.bad.com"].bound > 0.5 > found["new.good.com"].bound
    assert found["worst.good.com"].bound > 0.5 > found["h1.good.com"].bound
    assert found["unseen.bad.com"].n == 0 and found["unseen.bad.com"].bad_share > found["new.good.com"].bad_share
    for r in found.values():
        assert 0 <= r.bound <= r.bad_share <= 1


def test_labels(spark):
    text = "<p>" + "word " * 30 + "</p>"
    rows = [("http://my-casino.com/", text, True), ("http://leads.com/", text, False), ("http://a.com/", "<script>" + "x " * 50 + "</script><p>no", True),
            ("http://a.com/", None, None), (None, text, False)]
    found = spark.createDataFrame([r[:2] for r in rows], "url string, html string").select(page_is_bad(F.col("url"), F.col("html"))).collect()
    assert [r[0] for r in found] == [r[2] for r in rows]


def test_empty_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, None), (1, None)], "page_id long, url string")
    assert [(r.host, r.path, r.rule) for r in url_verdicts(pages, RULES, F.lit(True)).collect()] == [("", "", None)] * 2
    assert url_verdicts(pages.limit(0), RULES, F.lit(True)).count() == 0
