"""Listed rules against a plain reading of URLs, and mined ones on made-up addresses."""

import re

from pyspark.sql import functions as F

from clinicforge.llm.url_rules import LISTED, judge_urls, mine_rules

URLS = [None, "", "no scheme.net/x", "http://", "http://NET/", "https://a.Example.NET/en/x?y#z", "https://a.example.net/en", "ftp://badexample.net/en/",
        "http://example.com/de/1", "http://xexample.com/de/1", "http://x.org/fr/", "http://x.org/FR/", "http://net", "http://a.net#/en/", "http://a.org?x=/fr/",
        "http://a://b.net/", "http://x.net\n/y", "http://é.org/fr/é"]


def read(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(rule), rule, verdict) for verdict, rule in LISTED
            if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_listed_rules(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "url")
    odd = spark.createDataFrame([(10_000 + i, u) for i, u in enumerate(URLS)], pages.schema)
    pages = pages.union(odd).union(odd).withColumns({"verdict": F.lit(1), "row": F.lit(2), "tokens": F.lit(3)})
    got = judge_urls(pages).collect()
    assert len(got) == pages.count()
    for r in got:
        host, path, rule, verdict = read(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
        assert (r.row, r.tokens) == (2, 3)
    assert judge_urls(pages.limit(0)).isEmpty()


def test_mined_rules_judge_what_no_rule_lists(spark):
    # Made-up addresses: the list blocks all shops of one host, and pills wherever they are sold there.
    urls = [f"http://{h}.test/{p}/{i}" for i in range(60) for h in ("bad", "good") for p in ("news", "pills")]
    rules = [("block", "bad.test/pills/"), ("block", "good.test/pills/1")]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.verdict for r in judge_urls(pages, rules=rules, confidence=0.55).collect()}
    assert got["http://good.test/pills/30"] == "block" and got["http://good.test/news/30"] == "allow" and got["http://bad.test/news/3"] == "allow"


def test_mining_by_brute_force(spark):
    rows = [(list("abc"), True)] * 30 + [(list("ab"), False)] * 30 + [(list("cd"), True)] * 40 + [(list("d"), False)] * 70 + [([], False)] * 5
    found = mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean"), 0.1, 0.8)
    assert found == [["c"]]  # blocked in 70 of 70; no shorter rule is as sure, and all longer ones hold it
    assert mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean"), 0.3, 0.8) == [["c"]]
    assert mine_rules(spark.createDataFrame(rows[:3], "tokens array<string>, blocked boolean")) == []
