"""Near vectors against all pairs compared in double precision."""

import numpy as np
from pyspark.sql import functions as F

from clinicforge.llm.embedding_dedup import similar_vectors


def brute_force(rows, cosine):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float64)
    x /= np.sqrt((x * x).sum(1, keepdims=True))
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    label = ids.copy()
    while True:
        step = np.minimum(label, np.where(near, label[None, :], ids.max() + 1).min(1))
        if (step == label).all():
            return near.sum(1), dict(zip(ids.tolist(), zip(near.sum(1).tolist(), label.tolist())))
        label = step


def test_recall_over_all_vectors(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    rng = np.random.default_rng(8)
    near = [(10_000 + 10 * i + k, (np.array(v) + rng.normal(size=len(v)) * 0.25 * np.sqrt(np.square(v).mean())).tolist())
            for i, v in rows[::5] for k in range(3)]
    table = table.select("vec_id", "embedding").union(spark.createDataFrame(near, "vec_id long, embedding array<float>"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    links, want = brute_force(rows, 0.9)
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.98 * links.sum() > 0
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)


def test_groups_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + rng.normal(size=8) * 0.15).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(2000 + i, base[0].astype(np.float32).tolist()) for i in range(300)]
    odd = [(3000, None), (3001, [0.0] * 8), (3002, [1.0, None] + [0.0] * 6), (3003, [float("nan")] * 8), (3004, [float("inf")] + [1.0] * 7),
           (3005, [1.0]), (3006, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, id string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table, recall=1.0).collect()}
    assert all(got.pop(i) == (0, i) for i, _ in odd)
    links, want = brute_force(rows, 0.9)
    assert sum(n for n, _ in got.values()) >= 0.99 * links.sum()
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.99 * len(want)
    assert similar_vectors(table.limit(0)).isEmpty()
    assert similar_vectors(table.where("vec_id = 3001")).select(F.max("n_links")).first()[0] == 0


def test_distant_links_are_found_beside_a_tight_group(spark):
    # Made-up vectors: 900 of one tight group, and 600 pairs that are only just near.
    rng = np.random.default_rng(6)

    def unit(x):
        return x / np.sqrt((x * x).sum(-1, keepdims=True))

    tight = unit(rng.normal(size=32)) + rng.normal(size=(900, 32)) * 0.005
    one = unit(rng.normal(size=(600, 32)))
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    other = 0.91 * one + np.sqrt(1 - 0.91**2) * aside
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([tight, one, other]))]
    got = {r.vec_id: r.component_id for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[1500 + i] == got[900 + i] for i in range(600)) >= 0.99 * 600


def test_each_length_is_compared_with_its_own(spark):
    # Made-up vectors of three lengths; those of length three are one pair that is near and one copy.
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)]
    rows += [(300, [1.0, 0.0, 0.0]), (301, [1.0, 0.1, 0.0]), (302, [1.0, 0.0, 0.0]), (303, [0.0, 0.0, 1.0]), (304, [1.0]), (305, [2.0, 2.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i] for i in range(300, 306)] == [(2, 300), (2, 300), (2, 300), (0, 303), (0, 304), (0, 305)]
