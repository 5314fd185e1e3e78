"""URL rules on addresses made up for the test, against trying every rule."""

import random

from stressline.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("net", "", "block"), ("a.net", "/x", "allow"), ("dup.com", "/", "allow"), ("dup.com", "/", "block"), (None, "/", "block"), ("void.com", "/", None)]


def rules_frame(spark, rules=RULES):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def plain_verdict(host, path):
    fits = [(len(h + p), v, (h + p).lower()) for h, p, v in RULES if h and v and path.startswith(p) and f".{host}".endswith(f".{h.lower()}")]
    return (max(fits)[2], max(fits)[1]) if fits else (None, "allow")


def test_rules_by_host_and_beginning_of_the_path(spark):
    urls = {
        "https://WWW.Example.ORG/es/7?x=/en/1": ("www.example.org", "/es/7", "example.org/es/", "block"),
        "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "x://b.a.net/xy": ("b.a.net", "/xy", "a.net/x", "allow"),
        "x://b.a.net": ("b.a.net", "", "net", "block"),
        "http://dup.com/": ("dup.com", "/", "dup.com/", "block"),
        "http://void.com/": ("void.com", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http:///es/": ("", "/es/", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "old", "old") for i, url in enumerate([*urls, *urls])]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string, found_rule string")
    judged = judge_urls(pages, rules_frame(spark))
    assert judged.columns == ["page_id", "url", "found_rule", "host", "path", "rule", "verdict"]
    got = judged.collect()
    assert len(got) == len(rows)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] and r.found_rule == "old" for r in got)


def test_every_verdict_equals_that_of_trying_all_rules(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choices(["a", "b", "net", "org", "example", "dup", "com"], k=rng.randint(1, 4))) for _ in range(300)]
    paths = [rng.choice(["", "/", "/es/", "/en/1", "/en/2", "/x", "/" + "long/" * 2000]) for _ in hosts]
    pages = spark.createDataFrame([(i, f"http://{h}{p}") for i, (h, p) in enumerate(zip(hosts, paths))], "page_id int, url string")
    for r in judge_urls(pages, rules_frame(spark)).collect():
        assert (r.rule, r.verdict) == plain_verdict(hosts[r.page_id], paths[r.page_id])


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id int, url string")
    assert [r.verdict for r in judge_urls(pages, rules_frame(spark, []), otherwise="block").collect()] == ["block"]
    assert judge_urls(pages.limit(0), rules_frame(spark)).collect() == []
