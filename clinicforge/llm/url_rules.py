"""Blocking URLs by listed rules, and by rules mined from what the list decides.

A listed rule names a host, with all its subdomains, and the start of a path; the longest one that
fits decides. The URLs that it decides are the labels from which frequent combinations of tokens are
mined: host names and path parts that mostly occur in blocked URLs block URLs that no rule fits.
Mined rules are pruned by support and confidence, and by shorter ones that say the same. They are
found by an index from their rarest token.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.functions.text import fold_ascii

#: (verdict, host and path).
LISTED = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Share of all URLs that a combination must occur in, and share of those that the list must block.
SUPPORT, CONFIDENCE = 0.005, 0.6
#: Combinations in fewer URLs are left to chance, whatever their share.
LEAST_URLS = 20
BLOCKED = "blocked"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty where ``://`` is missing."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return fold_ascii(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = LISTED) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path; those of the host end in a dot, those of the path start with a slash."""
    def cut(text: Column) -> Column:
        return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    return F.array_distinct(F.concat(F.transform(cut(host), lambda t: F.concat(t, F.lit("."))),
                                     F.transform(cut(fold_ascii(path)), lambda t: F.concat(F.lit("/"), t))))


def mine_rules(urls: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> list[list[str]]:
    """Combinations of tokens of which at least ``confidence`` of the URLs are blocked, the rarest token first.

    ``urls`` has (tokens, blocked). A combination has to occur, blocked, in ``support`` of all rows, and in
    ``LEAST_URLS``, so how many there are depends on how many tokens a URL has, not on how many URLs there are. Those that hold all tokens
    of another one are left out.
    """
    n = urls.count()
    if n < LEAST_URLS:
        return []
    items = urls.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=max(support, LEAST_URLS / n), minConfidence=confidence).fit(items)
    often = {r["items"][0]: r["freq"] for r in model.freqItemsets.where("size(items) = 1").collect()}
    rules = model.associationRules.where(F.array_contains("consequent", BLOCKED)).select("antecedent").collect()
    kept: list[frozenset[str]] = []
    for rule in sorted((frozenset(r.antecedent) for r in rules), key=lambda r: (len(r), sorted(r))):
        if not any(shorter <= rule for shorter in kept):
            kept.append(rule)
    return [sorted(rule, key=lambda t: (often[t], t)) for rule in kept]


def matches(tokens: Column, rules: Sequence[Sequence[str]]) -> Column:
    """Whether the tokens hold all of some rule, looked up by the rule's first token."""
    index = defaultdict(list)
    for first, *others in rules:
        index[first].append(others)
    table = F.from_json(F.lit(json.dumps(index)), "map<string,array<array<string>>>")
    return F.exists(tokens, lambda t: F.coalesce(F.exists(table[t], lambda others: F.size(F.array_except(others, tokens)) == 0), F.lit(False)))


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = LISTED,
               support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """The rows with ``host``, ``path``, the listed ``rule`` that fits and a ``verdict``: block or allow.

    Columns of these names are replaced. Null URLs and those without ``://`` have an empty host and path, teach
    nothing and are allowed. Every row stays, repeated ones too, and each counts when rules are mined.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col("row")[url])
    parted = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")).select("row", host.alias("host"), path.alias("path"))
    judged = parted.withColumns({"listed": listed_rule(F.col("host"), F.col("path"), rules), "tokens": url_tokens(F.col("host"), F.col("path"))})
    mined = mine_rules(judged.where("size(tokens) > 0").select("tokens", F.coalesce(F.col("listed.verdict") == "block", F.lit(False)).alias("blocked")),
                       support, confidence)
    verdict = F.coalesce("listed.verdict", F.when(matches(F.col("tokens"), mined), F.lit("block")).otherwise(F.lit("allow")))
    found = judged.select("row", F.struct("host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict")).alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in own], *[F.col("found")[c].alias(c) for c in ("host", "path", "rule", "verdict")])


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")).drop("url")
