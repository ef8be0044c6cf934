"""Removal of passages that an earlier document already has.

A byte goes when a string of ``length`` bytes around it also starts in a document with a
smaller id. Strings are brought together by a prefix that each of them chooses: of all short
prefixes inside it, the one with the lowest hash. That leaves one position for about every dozen
bytes. Equal strings choose the same prefix, so a string whose chosen prefix stands in no other
document is unique and drops out.

For the rest, all that the strings around a chosen prefix cover is compared. Where it is the same
as in an earlier document, as inside long copies, these strings are settled together. The others
are compared one by one, by hashes of their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicforge.llm.arrowtext import SubstringHashes, slices, utf8
from clinicforge.session import release_finished, stored

LENGTH = 50
#: Length of the prefixes that strings choose from.
SEED = 30


class Strings:
    """All strings of one length inside the texts of a column, grouped by their chosen prefix."""

    def __init__(self, column: pa.Array, length: int, seed: int):
        data, self.offsets = utf8(column)
        self.length, self.hashes = length, SubstringHashes(data)
        sizes = np.diff(self.offsets)
        n = max(0, len(data) - length + 1)
        room = np.repeat(self.offsets[1:], sizes)[:n] - np.arange(n) >= length
        bits = np.uint64(max(21, len(data).bit_length()))
        prefix = self.hashes.windows(seed)
        least = (prefix >> bits << bits) | np.arange(len(prefix), dtype=np.uint64)
        span, width = 1, length - seed + 1
        while span < width:  # lowest of the next `width` entries
            step = min(span, width - span)
            least = np.minimum(least[: len(least) - step], least[step:])
            span += step
        chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[:n]
        starts = np.flatnonzero(room)
        chosen = chosen[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (np.diff(starts) > 1)
        cuts = np.flatnonzero(new)
        #: Chosen position, and first and last start of its strings.
        self.chosen, self.first = chosen[cuts], starts[cuts]
        self.last = starts[np.append(cuts[1:], len(starts)) - 1] if len(starts) else starts
        self.doc = np.searchsorted(self.offsets, self.chosen, "right") - 1
        self.seeds = prefix[self.chosen]

    def around(self, which: np.ndarray) -> np.ndarray:
        """Hashes of everything that the strings of a chosen prefix cover, and of where it stands in it."""
        first = self.first[which]
        covered = self.hashes.of(first, self.last[which] + self.length)
        return covered * np.uint64(2 * self.length + 1) + (self.chosen[which] - first).astype(np.uint64)


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from first to last of each pair, and which pair it is of."""
    n = last - first + 1
    pair = np.repeat(np.arange(len(n)), n)
    return np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n) + first[pair], pair


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _batches(rows: DataFrame, schema: str, length: int, seed: int, make) -> DataFrame:
    """Rows made from the strings of each slice; with a column ``at``, only from those that begin there."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            strings = Strings(part.column("text"), length, seed)
            which = np.arange(len(strings.doc))
            if "at" in part.schema.names:
                lists = part.column("at")
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                wanted = lists.flatten().to_numpy(zero_copy_only=False) + strings.offsets[owner]
                which = np.flatnonzero(np.isin(strings.first, wanted))
            ids = part.column("id").to_numpy(zero_copy_only=False)
            yield make(strings, which, ids)

    return rows.mapInArrow(made, schema)


def repeated_spans(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """(id, start, end): bytes of ``text`` covered by strings that start in a document with a smaller id; spans overlap."""

    def seeds(s: Strings, which: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([_long(s.seeds), pa.array(ids[s.doc]), pa.array((s.first - s.offsets[s.doc]).astype(np.int32))],
                               names=["seed", "id", "at"])

    def contexts(s: Strings, which: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        doc = s.doc[which]
        return pa.record_batch([_long(s.seeds[which]), _long(s.around(which)), pa.array(ids[doc]),
                                pa.array((s.first[which] - s.offsets[doc]).astype(np.int32)),
                                pa.array((s.last[which] - s.offsets[doc]).astype(np.int32))],
                               names=["seed", "around", "id", "at", "last"])

    def whole(s: Strings, which: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts, pair = _expand(s.first[which], s.last[which])
        doc = s.doc[which][pair]
        return pa.record_batch([_long(s.hashes.of(starts, starts + length)), pa.array(ids[doc]),
                                pa.array((starts - s.offsets[doc]).astype(np.int32))], names=["string", "id", "at"])

    def elsewhere(rows: DataFrame, rank: str) -> DataFrame:
        same = Window.partitionBy(rank)
        return rows.withColumn("low", F.min("id").over(same)).withColumn("high", F.max("id").over(same)).where("low < high")

    def again(rows: DataFrame) -> DataFrame:
        return docs.join(rows.groupBy("id").agg(F.collect_list("at").alias("at")), "id")

    # Each round ends with a small table, after which the shuffle files behind it can go.
    first = stored(elsewhere(_batches(docs, "seed long, id long, at int", length, seed, seeds), "seed").select("id", "at"), "seeds")
    release_finished(docs.sparkSession)
    same, all_same = Window.partitionBy("seed", "around"), Window.partitionBy("seed")
    second = stored(_batches(again(first), "seed long, around long, id long, at int, last int", length, seed, contexts)
                     .withColumn("low", F.min("id").over(same))
                     .withColumn("mixed", F.min("around").over(all_same) < F.max("around").over(all_same))
                     .where("low < id OR mixed").select("id", "at", "last", "low"), "contexts")
    release_finished(docs.sparkSession)
    third = stored(elsewhere(_batches(again(second.where("low = id").select("id", "at")), "string long, id long, at int",
                                       length, seed, whole), "string").where("low < id").select("id", "at"), "strings")
    release_finished(docs.sparkSession)
    return second.where("low < id").select("id", F.col("at").alias("start"), (F.col("last") + length).alias("end")).union(
        third.select("id", F.col("at").alias("start"), (F.col("at") + length).alias("end")))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    return starts[new], ends[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else ends


def remove_repeated(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, removed, kept) for every row: the removed runs as start and end, and the remaining bytes.

    Matches never cross documents and are judged on the texts as given. Null texts are empty; texts shorter
    than ``length`` stay whole. Keys are whole numbers, and a key that comes again must have the same text.
    """
    rows = docs.select(docs[key].cast("long").alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    spans = repeated_spans(rows, length).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = utf8(part.column("text"))
            runs, kept = [], []
            for k, (starts, ends) in enumerate(zip(part.column("starts"), part.column("ends"))):
                own = data[offsets[k] : offsets[k + 1]]
                a, b = merge_spans(*(np.array(x.as_py() or [], np.int64) for x in (starts, ends)))
                runs.append([{"start": int(x), "end": int(y)} for x, y in zip(a, b)])
                edges = np.concatenate([[0], np.column_stack([a, b]).ravel(), [len(own)]]).astype(np.int64)
                kept.append(b"".join(own[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([part.column("id"), pa.array(np.diff(offsets)),
                                   pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(kept, pa.binary())], names=[key, "n_bytes", "removed", "kept"])

    return rows.join(spans, "id", "left").mapInArrow(
        cut, f"`{key}` long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes or more that earlier ones have."""
    done = remove_repeated(spark.read.parquet(f"{root}/documents.parquet"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
