"""Near-copies of documents by the Jaccard similarity of their word shingles.

Shingles are ordered by how common they are. Two sets that are similar enough share at
least k of their rarest shingles once both prefixes are k - 1 longer than the shortest that
must meet, so each document gets a prefix that is longer the more candidates it would meet,
and pairs are only compared in full when they share as many prefix shingles. How common
shingles are is counted over all documents, in a table of small counters that grows with the corpus.

Documents with equal sets are joined as one. Of each group that shares a prefix shingle, all
are first compared with its most typical member; then only pairs that this has not already
connected are looked for. Large groups of near-copies are so joined without listing their pairs,
and no link that could join two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicforge.functions.graph import component_labels
from clinicforge.llm.arrowtext import LOWER, SubstringHashes, mix, slices, utf8, words
from clinicforge.session import release_finished, stored

#: The table of shingle frequencies has a counter of one byte for so many bytes of text, and this many at most.
TEXT_BYTES, MOST_COUNTERS = 64, 1 << 27
#: Counters that are added up together, and shingles that a task takes in before it passes them on.
CHUNK, HELD = 1 << 16, 1 << 21
#: Expected candidates above which a prefix grows, once for each doubling, and how often at most.
COST, MOST_EXTRA = 64.0, 4
BITS = 256
#: Sets above this size would fill that bitmap, and have one of ``WIDE_BITS`` too.
LARGE_SET, WIDE_BITS = 500, 4096


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text: (hashes, their text, how many stand before each text).

    A text with fewer words than ``size`` has one shingle of all its words, one without words none.
    """
    data, offsets = utf8(column)
    starts, ends, before = words(data, offsets)
    n = np.diff(before)
    doc = np.repeat(np.arange(len(n)), np.maximum(n - size + 1, np.minimum(n, 1)))
    first = np.arange(len(doc)) - np.searchsorted(doc, doc) + before[doc]
    one = SubstringHashes(LOWER[data]).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
    hashes = np.zeros(len(doc), np.uint64)
    for k in range(size):
        inside = first + k < before[doc + 1]
        hashes[inside] = mix(hashes[inside] + one[first[inside] + k] + np.uint64(k + 1))
    order = np.lexsort((hashes, doc))
    hashes = hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new], np.searchsorted(doc[new], np.arange(len(n) + 1))


def _arrays(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many sets hold shingles with these low bits of their hash, as ``8 * log2(1 + count)``, rounded.

    The number of counters, a power of two, follows the size of all texts, so that shingles that
    happen to share a counter stay few however large the corpus is, up to ``MOST_COUNTERS``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(max(CHUNK, 1 << (total // TEXT_BYTES).bit_length()), MOST_COUNTERS)

    def passed_on(held: list[np.ndarray]) -> pa.RecordBatch:
        slot, n = np.unique(np.concatenate(held), return_counts=True)
        chunk, first = np.unique(slot // CHUNK, return_index=True)
        at, n = (slot % CHUNK).astype(np.uint16), n.astype(np.uint32)
        cuts = [*first.tolist(), len(slot)]
        return pa.record_batch([pa.array(chunk), *[pa.array([x[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()) for x in (at, n)]],
                               names=["chunk", "at", "n"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in slices(batches):
            held.append((shingle_sets(part.column("text"), size)[0] & np.uint64(counters - 1)).astype(np.int64))
            if sum(map(len, held)) > HELD:
                yield passed_on(held)
                held = []
        if held:
            yield passed_on(held)

    def added(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(CHUNK, np.int64)
        for part in parts:
            for at, n in zip(part.column("at"), part.column("n")):
                count[np.frombuffer(at.as_py(), np.uint16)] += np.frombuffer(n.as_py(), np.uint32)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([np.rint(8 * np.log2(1 + count)).astype(np.uint8).tobytes()], pa.binary())],
                              names=["chunk", "counts"])

    table = np.zeros(counters, np.uint8)
    for r in docs.select("text").mapInArrow(found, "chunk long, at binary, n binary").groupBy("chunk").applyInArrow(added, "chunk long, counts binary").collect():
        table[r.chunk * CHUNK : (r.chunk + 1) * CHUNK] = np.frombuffer(r.counts, np.uint8)
    return table


def prefixes(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """One row for each document: size and fingerprints of its set, a parity bitmap, and its prefix.

    ``extra`` says how much longer than the shortest the prefix is; ``typical`` is higher for texts
    whose shingles stand in many others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, size_of = shared.value, np.exp2(np.arange(256) / 8) - 1
        usual = np.bincount(common, minlength=256) @ size_of / len(common)
        for part in slices(batches):
            hashes, doc, before = shingle_sets(part.column("text"), size)
            n = np.diff(before)
            often = size_of[common[(hashes & np.uint64(len(common) - 1)).astype(np.int64)]]
            order = np.lexsort((hashes, often, doc))
            rank = np.arange(len(doc)) - before[doc]
            least = -(-percent * n // 100)  # shingles that a partner has to share
            shortest = n - least + 1
            above = np.maximum(often[order] - usual - 3 * np.sqrt(usual), 0)
            cost = np.bincount(doc, np.where(rank < shortest[doc], above, 0), len(n))
            extra = np.minimum(np.minimum(np.log2(1 + cost / COST).astype(np.int64), MOST_EXTRA), np.maximum(least - 1, 0))
            taken = rank < (shortest + extra)[doc]
            bits = np.bincount(doc * BITS + (hashes >> np.uint64(56)).astype(np.int64), minlength=len(n) * BITS) % 2
            packed = np.packbits(bits.reshape(len(n), BITS).astype(np.uint8), axis=1).view(np.int64)
            large = n > LARGE_SET
            at = np.flatnonzero(large[doc])
            row = np.cumsum(large) - 1
            wide = np.bincount(row[doc[at]] * WIDE_BITS + (hashes[at] >> np.uint64(52)).astype(np.int64), minlength=large.sum() * WIDE_BITS) % 2
            wide = np.packbits(wide.astype(np.uint8)).view(np.uint64)
            sums = [np.zeros(len(n), np.uint64) for _ in range(2)]
            for total, salt in zip(sums, (1, 2)):
                np.add.at(total, doc, mix(hashes + np.uint64(salt)))
            yield pa.record_batch([
                part.column("id"), pa.array(n), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.array(np.bincount(doc, often, len(n)) / np.maximum(n, 1)), pa.array(extra),
                *[pa.array(np.ascontiguousarray(packed[:, k])) for k in range(4)],
                _arrays(hashes[order][taken], np.concatenate([[0], np.cumsum(np.bincount(doc[taken], minlength=len(n)))])),
                _arrays(wide, np.concatenate([[0], np.cumsum(large * (WIDE_BITS // 64))]))],
                names=["id", "n", "f1", "f2", "typical", "extra", "b0", "b1", "b2", "b3", "prefix", "wide"])

    return docs.mapInArrow(made, "id long, n long, f1 long, f2 long, typical double, extra long, b0 long, b1 long, b2 long, b3 long, prefix array<long>, wide array<long>")


def _may_link(percent: int) -> Column:
    """Whether x and y can be similar: by size, and by the bits in which their bitmaps differ.

    Each shingle that only one of them has flips one bit, so they differ in at least as many shingles.
    """
    x, y = F.col("x.n"), F.col("y.n")
    differ = sum((F.bit_count(F.col(f"x.b{k}").bitwiseXOR(F.col(f"y.b{k}"))) for k in range(4)), F.lit(0))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * differ <= (100 - percent) * (x + y))


def _verified(pairs: DataFrame, bitmaps: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough. Sets are only kept of documents in a pair."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, _, before = shingle_sets(part.column("text"), size)
            yield pa.record_batch([part.column("id"), _arrays(hashes, before)], names=["id", "hashes"])

    # Large sets are first compared by their wide bitmaps, as the small ones are full.
    differ = F.aggregate(F.zip_with("x.wide", "y.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    pairs = stored(pairs.join(bitmaps.alias("x"), F.col("a") == F.col("x.id"), "left").join(bitmaps.alias("y"), F.col("b") == F.col("y.id"), "left")
                   .where(F.coalesce((100 + percent) * differ <= (100 - percent) * (F.col("x.n") + F.col("y.n")), F.lit(True)))
                   .select("a", "b"), "pairs")
    named = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored(rows.join(named, "id", "left_semi").mapInArrow(whole_sets, "id long, hashes array<long>").dropDuplicates(["id"]), "sets")
    release_finished(rows.sparkSession)
    left, right = sets.select(F.col("id").alias("a"), F.col("hashes").alias("ha")), sets.select(F.col("id").alias("b"), F.col("hashes").alias("hb"))
    both = F.size(F.array_intersect("ha", "hb"))
    return stored(pairs.join(left, "a").join(right, "b")
                  .where(100 * both >= percent * (F.size("ha") + F.size("hb") - both)).select("a", "b"), "links")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) for every row: the smallest key that links lead to.

    Two documents are linked when the common part of their sets of ``size`` words is at least
    ``percent`` of their union. Null and empty texts have no shingles and no links. Keys are whole numbers;
    rows that repeat a key and text stay and fall into the same component. Other columns are not read.
    """
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    known = stored(prefixes(rows, shingle_counts(rows, size), size, percent), "prefixes")
    nodes = stored(known.where("n > 0").groupBy("n", "f1", "f2")
                   .agg(F.min_by(F.struct("id", "typical", "extra", "b0", "b1", "b2", "b3", "wide"), "id").alias("r")).select("n", "f1", "f2", "r.*"), "nodes")
    tokens = known.select("id", "typical", "prefix").join(nodes.select("id"), "id", "left_semi").select(
        "id", "typical", F.posexplode("prefix").alias("rank", "token"))
    groups = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("members"), F.max_by("id", F.struct("typical", "id")).alias("hub")).where("members > 1")
    shared = stored(tokens.drop("typical").join(groups, "token").select("token", "id", "rank", "hub"), "shared")
    del tokens, groups
    release_finished(docs.sparkSession)
    traits = nodes.drop("f1", "f2", "typical", "wide")
    bitmaps = nodes.where("size(wide) > 0").select("id", "n", "wide")

    spokes = shared.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    near = (spokes.join(traits.alias("x"), F.col("a") == F.col("x.id")).join(traits.alias("y"), F.col("b") == F.col("y.id"))
            .where(_may_link(percent)).select("a", "b"))
    links = _verified(near, bitmaps, rows, size, percent)
    joined = component_labels(links)

    # What is left: pairs of different components that share enough of their prefixes.
    placed = (shared.select("token", "id", "rank").join(joined.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    # A pair that has met often enough in the shingles just before one need not meet there again.
    order = Window.partitionBy("id").orderBy("rank", "token")
    past = [F.lag("token", k).over(order) for k in range(1, MOST_EXTRA + 2)]
    placed = stored(placed.join(mixed, "token", "left_semi").select("*", past[0].alias("last"), F.when(past[-1].isNotNull(), F.xxhash64(*past)).alias("past"))
                    .join(traits, "id"), "placed")
    need = F.least("x.extra", "y.extra")
    met_before = F.when(need == 0, F.col("x.last") == F.col("y.last")).otherwise(F.col("x.past") == F.col("y.past"))
    # As the sizes of both are known here, so is how many shingles they must share, and with it how long their prefixes must be.
    inside = [(100 + percent) * (F.col(f"{s}.n") + need - F.col(f"{s}.rank")) >= percent * (F.col("x.n") + F.col("y.n")) for s in "xy"]
    apart = (placed.alias("x").join(placed.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.id") < F.col("y.id"))
                                    & (F.col("x.component") != F.col("y.component")) & _may_link(percent) & inside[0] & inside[1]
                                    & ~F.coalesce(met_before, F.lit(False)))
             .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(F.count(F.lit(1)).alias("met"), F.first(need).alias("need"))
             .where("met > need").select("a", "b"))
    more = _verified(apart, bitmaps, rows, size, percent)
    if not more.isEmpty():
        joined = component_labels(links.union(more))
    labels = nodes.select("n", "f1", "f2", "id").join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "n", "f1", "f2", F.coalesce("component", "id").alias("component_id"))
    return known.select("id", "n", "f1", "f2").join(labels, ["n", "f1", "f2"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among all documents: sets of three words, similar to nine tenths."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
