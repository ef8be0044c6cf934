"""Removal of repeated passages against a dictionary of all strings."""

import random

import pytest
from pyspark.sql import functions as F

from clinicforge.llm.suffix_dedup import remove_repeated


def brute_force(texts, length):
    first, done = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        own = [data[p : p + length] for p in range(len(data) - length + 1)]
        for p, s in enumerate(own):
            if first.setdefault(s, i) < i:
                gone[p : p + length] = b"\1" * length
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        done[i] = (len(data), runs, bytes(b for b, g in zip(data, gone) if not g))
    return done


def check(docs, texts, length):
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in remove_repeated(docs, length).collect()}
    assert got == brute_force(texts, length)


@pytest.mark.parametrize("length", [50, 30])
def test_made_up_passages(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randint(20, 140))) for _ in range(12)]
    texts = {}
    for i in rng.sample(range(10_000), 150):
        parts = [rng.choice(passages)[rng.choice([0, 0, 7]) :] if rng.random() < 0.6 else "".join(rng.choices("abcde", k=rng.randint(1, 60)))
                 for _ in range(rng.randint(0, 8))]
        texts[i] = "".join(parts)
    texts |= {20_001: None, 20_002: "a" * 300, 20_003: "a" * 200, 20_004: "ab" * 100, 20_005: "x" * 49, 20_006: "x" * 50, 20_007: "x" * 51}
    check(spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, id int"), texts, length)


def test_whole_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(docs, {r.doc_id: r.text for r in docs.collect()}, 50)
    assert remove_repeated(docs.limit(0)).isEmpty()
    twice = remove_repeated(docs.union(docs)).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("kept").alias("k"))
    assert twice.where("n <> 2 OR k <> 1").isEmpty()
