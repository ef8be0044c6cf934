"""Importance resampling against features counted one by one."""

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa

from clinicforge.llm.importance import BUCKETS, bucket_gains, draw, feature_counts, run_buckets, weigh

ODD = [None, "", "\n", "one", "One\ntwo", "a\n\n\nb\nc d", "x" * 200 + " y\n" + "é" * 90, "a b c\na b c\na b c", "#%\n--", "١ ２ ß\r\nİ I",
       "same line here\n" * 40, "w " * 3000, "end\n"]


def features(text):
    """Words of a text and the bucket of each of its features."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_scores_and_ranks_by_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)], docs.schema)
    docs = docs.union(odd).selectExpr("*", "'clash' AS key", "1 AS weight")
    target = spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = {r.doc_id: features(r.text) for r in docs.collect()}
    corpus = np.bincount(sum((f for _, f in found.values()), []), minlength=BUCKETS)
    wanted = np.bincount(sum((features(r.text)[1] for r in target.collect()), []), minlength=BUCKETS)
    assert (feature_counts(docs) == corpus).all() and (feature_counts(target) == wanted).all()
    gains = bucket_gains(corpus, wanted)
    scores = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = int(gains[f].sum()) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))) if f else math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-scores[i], i))
    ranks = {i: n for n, i in enumerate(able[:30 * len(able) // 100], 1)}
    got = draw(weigh(docs, gains), percent=30).collect()
    assert len(got) == len(found)
    for r in got:
        n, f = found[r.doc_id]
        assert (r.n_words, r.n_features, r.score, r["rank"]) == (n, len(f), scores[r.doc_id], ranks.get(r.doc_id))


def test_lines_and_crossings_make_up_the_text():
    for text in ODD:
        lines = run_buckets(pa.array((text or "").split("\n")), BUCKETS)[0]
        crossing = run_buckets(pa.array([text], pa.string()), BUCKETS, crossing=True)[0]
        assert sorted([*lines, *crossing]) == sorted(features(text)[1])


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c " * 9)] * 3 + [(None, "a b c " * 9)], "doc_id long, text string")
    gains = np.zeros(BUCKETS, np.int64)
    assert sorted(r["rank"] for r in draw(weigh(docs, gains), percent=100).collect()) == [1, 2, 3, 4]
    assert draw(weigh(docs.limit(0), gains)).isEmpty() and not feature_counts(docs.limit(0)).any()
