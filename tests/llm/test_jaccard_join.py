"""Groups of near-copies against all pairs compared one by one."""

import random
import re

import pytest
from pyspark.sql import functions as F

from clinicforge.llm import jaccard_join
from clinicforge.llm.jaccard_join import similar_groups


def brute_force(texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    order = sorted(texts)
    for k, a in enumerate(order):
        for b in order[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, n = {}, 0
    for length, copies, edits in ((60, 120, 3), (150, 60, 6), (12, 30, 1), (400, 20, 14)):
        base = rng.choices(vocabulary, k=length)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(length)] = f"e{rng.randrange(40)}"
            texts[n * 7 % 1009] = " ".join(words)
            n += 1
    for t in (None, "", " \n", "one", "ONE", "one two", "One  Two", "a b c", "a b c d", "É b c", "é b c", "x " * 300):
        texts[n * 7 % 1009] = t
        n += 1
    return texts


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 60)])
def test_groups_by_brute_force(spark, size, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, size, percent).collect()}
    assert got == brute_force(texts, size, percent)


def test_whole_documents_by_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, 3, 90).collect()}
    assert got == brute_force(texts, 3, 90)
    twice = similar_groups(docs.union(docs), 3, 90).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("component_id").alias("c"))
    assert twice.where("n <> 2 OR c <> 1").isEmpty()
    assert similar_groups(docs.limit(0)).isEmpty()


def test_sets_too_different_for_their_sizes_are_not_paired(spark, monkeypatch):
    # Made-up texts of 300 words; any two share 255 of them, of which 267 would be needed.
    counts, verified = [], jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *rest: (counts.append(pairs.count()), verified(pairs, *rest))[1])
    texts = [" ".join([f"c{k}" for k in range(255)] + [f"own{i}x{k}" for k in range(45)]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in similar_groups(docs, 1, 80).collect()} == {(i, i) for i in range(40)}
    assert counts[1] == 0
