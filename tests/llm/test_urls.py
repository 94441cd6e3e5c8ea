"""URL filters: explicit rules by hand, learned templates by their verdicts."""

from __future__ import annotations

from shopstar.llm.urls import judge_urls
from tests.llm.support import rows

PAGES = "page_id long, url string, host string"


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], PAGES)


def test_hosts_paths_and_the_longest_rule(spark):
    urls = ["https://A.Example.ORG/es/1?x=/", "http://example.org/en/12#a", "http://org/", "ftp://org",
            "http://example.com/de/", "http://my-example.org/es/", "http://a.com/FR/", None, "a.org/x",
            "http://b.org?q=http://c.com/de/", "x://y://z/", "http://xorg/"]
    found = rows(judge_urls(pages(spark, urls)), "page_id", "host", "path", "rule")
    assert found == sorted([
        (0, "a.example.org", "/es/1", "example.org/es/"), (1, "example.org", "/en/12", "example.org/en/1"),
        (2, "org", "/", "org/"), (3, "org", "", None), (4, "example.com", "/de/", "com/de/"),
        (5, "my-example.org", "/es/", "org/"), (6, "a.com", "/FR/", None), (7, "", "", None),
        (8, "", "", None), (9, "b.org", "", None), (10, "y:", "//z/", None), (11, "xorg", "/", None),
    ], key=repr)


def test_templates_follow_what_rules_decide_elsewhere(spark):
    rules = {"a.net/ads/": "block", "a.net/news/": "allow"}
    urls = [f"http://a.net/ads/{i}" for i in range(30)] + [f"http://a.net/news/{i}" for i in range(30)]
    urls += ["http://b.net/ads/77", "http://b.net/news/77", "http://a.net/news/1", None]
    found = {r.page_id: r for r in judge_urls(pages(spark, urls), rules).collect()}
    assert [found[i].verdict for i in (0, 30, 60, 61, 62)] == ["block", "allow", "block", "allow", "allow"]
    assert found[60].template == "ads/{n}" and found[63].verdict in ("allow", "block")


def test_rare_siblings_become_wildcards_and_empty_tables_work(spark):
    names = [a + b for a in "abcdefg" for b in "hijklm"]
    urls = [f"http://a.net/user/{n}" for n in names] + ["http://a.net/about/us"] * 5
    found = judge_urls(pages(spark, urls))
    assert rows(found.select("template").distinct(), "template") == [("about/us",), ("user/*",)]
    assert judge_urls(pages(spark, [])).count() == 0
