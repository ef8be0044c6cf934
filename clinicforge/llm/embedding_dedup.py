"""Near-copies among embeddings with an inverted multi-index.

Each half of a vector has a codebook of its own, and a pair of centroids is a cell of the
product grid. A vector stands in the cell of its two nearest centroids and is compared with
the vectors of the cells nearest to it, which come from a walk over both sorted lists of
distances. How many cells are visited follows from a sample of vectors, compared with all
others and with made-up ones that are only just near, so that the target recall is met. Every
pair found is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.functions.graph import component_labels
from clinicforge.session import stored

#: Vectors that the codebooks are fitted on, and vectors that the visits are measured with, at most.
SAMPLE, PROBES = 8192, 1024
#: Cells that every vector visits at least.
LEAST_VISITS = 4
#: Vectors for each cell that the codebooks aim at, and centroids of one half, at most.
CELL_ROWS, MOST_CENTROIDS = 48, 256
#: Vectors of one cell, and vectors that visit it, which a task compares at once.
MEMBERS, VISITORS = 1024, 4096


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers would not fit
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def _centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    found = x[np.random.default_rng(11).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(x, found).argmin(1)
        n = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, x)
        found = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], found)
    return found


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks; cell i * k + j belongs to centroid i of the first half and j of the second."""

    first: np.ndarray
    second: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, rows: int) -> MultiIndex:
        k = int(np.clip(np.ceil(np.sqrt(rows / CELL_ROWS)), 1, min(MOST_CENTROIDS, len(sample))))
        half = sample.shape[1] // 2
        return MultiIndex(_centroids(sample[:, :half], k), _centroids(sample[:, half:], k))

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self._halves(x)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def nearest_cells(self, x: np.ndarray, visits: int) -> np.ndarray:
        """The nearest cells of each row, nearest first.

        The i-th and j-th nearest centroids can only be among the first v pairs if i * j <= v, as every
        pair with smaller places is nearer; only those sums are formed.
        """
        a, b = self._halves(x)
        k = len(self.second)
        i, j = np.divmod(np.arange(len(self.first) * k), k)
        able = (i + 1) * (j + 1) <= visits
        i, j = i[able], j[able]
        near_a, near_b = a.argsort(1), b.argsort(1)
        sums = np.take_along_axis(a, near_a, 1)[:, i] + np.take_along_axis(b, near_b, 1)[:, j]
        order = sums.argsort(1, kind="stable")[:, :visits]
        return np.take_along_axis(near_a[:, i] * k + near_b[:, j], order, 1)


def visits_for_recall(vectors: DataFrame, index: MultiIndex, probes: np.ndarray, cosine: float, recall: float) -> int:
    """Cells to visit so that the probes meet the given share of all vectors near them.

    The vectors near the probes may all be much nearer than the least cosine, so made-up ones at
    just that cosine have to be met as well: the larger number of cells counts.
    """
    cells = len(index.first) * len(index.second)
    shared = vectors.sparkSession.sparkContext.broadcast((index, probes, index.nearest_cells(probes, cells)))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, probes, order = shared.value
        place = np.argsort(order, axis=1)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("vector"))
                near = x @ probes.T
                row, probe = np.nonzero((near >= cosine) & (near < 1 - 1e-12))
                yield pa.record_batch([pa.array(place[probe, index.cells(x)[row]])], names=["place"])

    found = vectors.select("vector").mapInArrow(ranked, "place long").groupBy("place").count().orderBy("place").collect()
    aside = np.random.default_rng(5).normal(size=probes.shape)
    aside -= (aside * probes).sum(1, keepdims=True) * probes
    aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-300)
    at = index.cells(cosine * probes + np.sqrt(1 - cosine * cosine) * aside)
    made_up = np.unique((index.nearest_cells(probes, cells) == at[:, None]).argmax(1), return_counts=True)

    def enough(places: np.ndarray, counts: np.ndarray) -> int:
        last = np.searchsorted(np.cumsum(counts), recall * counts.sum())
        return int(places[min(last, len(places) - 1)]) + 1

    real = enough(np.array([r.place for r in found]), np.array([r["count"] for r in found])) if found else 0
    return min(cells, max(LEAST_VISITS, real, enough(*made_up)))


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of n nodes is connected with."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _links(nodes: DataFrame, n: int, cosine: float, recall: float) -> DataFrame:
    """(id, links, hub) of ``n`` different vectors of one length; ``hub`` is the smallest id that a task found connected."""
    sample = nodes.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    sample = matrix(sample)
    index = MultiIndex.fit(sample, n)
    visits = visits_for_recall(nodes, index, sample[:PROBES], cosine, recall)
    shared = nodes.sparkSession.sparkContext.broadcast(index)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                x = matrix(part.column("vector"))
                near = shared.value.nearest_cells(x, visits)
                ends = np.arange(len(x) + 1, dtype=np.int32) * near.shape[1]
                yield pa.record_batch([part.column("id"), part.column("copies"), part.column("vector"), pa.array(shared.value.cells(x)),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(near.ravel()))],
                                      names=["id", "copies", "vector", "cell", "near"])

    kind = dict(nodes.dtypes)["vector"]
    placed = stored(nodes.select("id", "copies", "vector").mapInArrow(
        located, f"id long, copies long, vector {kind}, cell long, near array<long>"), "cells")
    # Full cells, and cells with many visitors, are dealt out in parts of bounded size.
    members = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("m_parts"))
    visitors = placed.select(F.explode("near").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VISITORS).alias("v_parts"))
    parts = stored(members.join(visitors, "cell"), "parts")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(parts, "cell").select(*[F.col(c).alias(c) for c in ("id", "copies", "vector", "cell")], F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
                                               F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"id": [], "links": [], "hub": []}
        if left.num_rows and right.num_rows:
            (ids_v, copies_v, v), (ids_m, copies_m, m) = [
                (t["id"].to_numpy(), t["copies"].to_numpy(), matrix(t["vector"].combine_chunks())) for t in (left, right)]
            a, b = np.nonzero((v @ m.T >= cosine) & (ids_v[:, None] < ids_m[None, :]))
            if len(a):
                ids, node = np.unique(np.concatenate([ids_v[a], ids_m[b]]), return_inverse=True)
                a_node, b_node = node[: len(a)], node[len(a) :]
                links = np.bincount(a_node, copies_m[b], len(ids)) + np.bincount(b_node, copies_v[a], len(ids))
                out = {"id": ids, "links": links.astype(np.int64), "hub": ids[_spanning(a_node, b_node, len(ids))]}
        return pa.table({k: pa.array(x, pa.int64()) for k, x in out.items()})

    keys = ["cell", "m_parts", "v_parts"]
    visiting = dealt(placed.select("id", "copies", "vector", F.explode("near").alias("cell")), "v_parts", "m_parts")
    return stored(visiting.groupBy(*keys).cogroup(dealt(placed, "m_parts", "v_parts").groupBy(*keys))
                  .applyInArrow(compared, "id long, links long, hub long"), "links")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.999,
                    key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, n_links, component_id) for every row: other vectors at least as near as ``cosine``, and the smallest key reachable.

    Null and zero vectors and those that hold null, NaN or infinity have no links. Vectors are compared with those of
    the same length, which share an index; a table has few lengths. Keys are whole numbers; equal vectors are indexed
    once and linked with each other. Other columns are not read.
    """
    rows = vectors.select(vectors[key].cast("long").alias("id"), vectors[column].alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                       & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("sound", sound)
    rows = rows.withColumn("k1", F.when(F.col("sound"), F.xxhash64("vector"))).withColumn("k2", F.when(F.col("sound"), F.xxhash64(F.lit(1), "vector")))
    nodes = stored(rows.where("sound").groupBy("k1", "k2").agg(F.min_by(F.struct("id", "vector"), "id").alias("r"), F.count(F.lit(1)).alias("copies"))
                   .select("k1", "k2", "r.*", "copies"), "vectors")
    lengths = nodes.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    found = reduce(DataFrame.union, [_links(nodes.where(F.size("vector") == r["size"]), r["count"], cosine, recall) for r in lengths],
                   vectors.sparkSession.createDataFrame([], "id long, links long, hub long"))
    joined = component_labels(found, "id", "hub").withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = nodes.select("k1", "k2", "id", "copies").join(counts, "id", "left").join(joined, "id", "left").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.select("id", "k1", "k2").join(known, ["k1", "k2"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def dedup_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links of every vector and whether it is the one that stays of its group."""
    found = similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
