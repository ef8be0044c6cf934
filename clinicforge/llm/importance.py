"""Choosing the documents of a corpus that resemble a target set, by importance resampling.

Features are runs of one to three words, hashed to buckets. A bucket's gain is how much more likely
it is in the target set than in the corpus; the gains of a document's features and a random number
that its key settles give its score, and the highest scores are drawn.

Lines repeat across a corpus far more than documents do. Texts are therefore cut at newlines: the
features of each distinct line are counted once, times the lines like it, and only the runs of words
that cross a newline are counted in every document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.functions.sequence import even_chunks, row_positions
from clinicforge.llm.arrowtext import LOWER, slices, utf8, words
from clinicforge.session import stored

BUCKETS = 10_000
LONGEST_RUN = 3
#: Letters and digits of ASCII and all other scripts make up words.
BREAKS = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])

#: What each byte value adds to a checksum.
_BYTE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
#: Words up to this length are hashed together, byte by byte.
SHORT = 64


def _advance(crc: np.ndarray) -> np.ndarray:
    """Checksums as they stand after one more zero byte, without the inversions at start and end."""
    return _BYTE[crc & np.uint32(255)] ^ (crc >> np.uint32(8))


def _shift_tables() -> np.ndarray:
    """tables[n, k, b]: what byte k of a checksum with value b has become after n more bytes."""
    tables = np.zeros((SHORT + 1, 4, 256), np.uint32)
    for k in range(4):
        tables[0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
    for n in range(SHORT):
        tables[n + 1] = _advance(tables[n])
    return tables


_SHIFT = _shift_tables()


def _shifted(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    out, left = crc, n
    while True:
        now = np.minimum(left, SHORT)
        out = (_SHIFT[now, 0, out & np.uint32(255)] ^ _SHIFT[now, 1, (out >> np.uint32(8)) & np.uint32(255)]
               ^ _SHIFT[now, 2, (out >> np.uint32(16)) & np.uint32(255)] ^ _SHIFT[now, 3, out >> np.uint32(24)])
        left = left - now
        if not left.any():
            return out


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word."""
    size = ends - starts
    order = np.argsort(-size, kind="stable")
    order = order[np.searchsorted(-size[order], -SHORT):]  # longer ones follow one by one
    at, left = starts[order], size[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -k))  # words with more than k bytes
        crc[:n] = _advance(crc[:n] ^ data[at[:n] + k])
    out = np.empty(len(starts), np.uint32)
    out[order] = ~crc
    for i in np.flatnonzero(size > SHORT):
        out[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes())
    return out


def run_buckets(texts: pa.Array, buckets: int, crossing: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, text) of every run of one to ``LONGEST_RUN`` words, and the words of each text.

    With ``crossing`` only the runs that a newline parts.
    """
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, before = words(data, offsets, BREAKS)
    count = np.diff(before)
    text = np.repeat(np.arange(len(count)), count)
    line = np.cumsum(data == 10)[starts] if crossing else text
    if crossing:  # words that no such run can hold are left out
        edge = np.flatnonzero((line[1:] != line[:-1]) & (text[1:] == text[:-1]))
        near = np.zeros(len(starts), bool)
        for k in range(1 - LONGEST_RUN + 1, LONGEST_RUN):
            near[np.clip(edge + k, 0, max(len(starts) - 1, 0))] = True
        place = np.flatnonzero(near)
        starts, ends, text, line = starts[near], ends[near], text[near], line[near]
    else:
        place = np.arange(len(starts))
    one, size = word_checksums(data, starts, ends), ends - starts
    space = np.uint32(zlib.crc32(b" "))
    found, of = ([], []) if crossing else ([one], [text])
    run = one
    for n in range(1, min(LONGEST_RUN, len(one))):
        # The run so far and a space, then the next word.
        run = _shifted(_shifted(run[:-1], np.ones(len(run) - 1, np.int64)) ^ space, size[n:]) ^ one[n:]
        whole = (text[n:] == text[:-n]) & (place[n:] - place[:-n] == n)
        if crossing:
            whole &= line[n:] != line[:-n]
        found.append(run[whole])
        of.append(text[n:][whole])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), count
    return (np.concatenate(found) % np.uint32(buckets)).astype(np.int64), np.concatenate(of), count


def feature_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Null texts count as empty."""

    def summed(crossing: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(buckets, np.int64)
            for part in slices(batches):
                bucket, of, _ = run_buckets(part.column("text"), buckets, crossing)
                times = None if crossing else part.column("times").to_numpy()[of]
                total += np.bincount(bucket, times, buckets).astype(np.int64)
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["bucket", "n"])
        return run

    texts = docs.select(docs[text].alias("text")).where("text IS NOT NULL")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("times"))
    parts = (lines.mapInArrow(summed(False), "bucket long, n long")
             .union(texts.where(F.contains("text", F.lit("\n"))).mapInArrow(summed(True), "bucket long, n long")))
    counts = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket at most
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of target to corpus frequency in thousandths, rounded down; every bucket counts one more in both."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_words, n_features, weight) of every row; null and empty texts have no features and weigh 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for part in slices(batches):
            # Lines that repeat within the slice are weighed once.
            lines = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
            line = lines.flatten().dictionary_encode()
            bucket, of, count = run_buckets(line.dictionary, len(gain))
            each = [count, np.bincount(of, minlength=len(count)), np.bincount(of, gain[bucket], len(count))]
            own = line.indices.to_numpy()
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(lines).to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[own].astype(np.int64))])[first]) for x in each]
            bucket, of, _ = run_buckets(part.column("text"), len(gain), crossing=True)
            sums[1] += np.bincount(of, minlength=part.num_rows)
            sums[2] += np.bincount(of, gain[bucket], part.num_rows).astype(np.int64)
            yield pa.record_batch([part.column("key"), *[pa.array(x) for x in sums]], names=["key", "n_words", "n_features", "weight"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(weighed, f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_features long, weight long").withColumnRenamed("key", key)


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that the key and the seed settle."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def draw(weights: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, key: str = "doc_id") -> DataFrame:
    """The rows with their ``score`` and, for the highest ``percent`` of those with enough words, their ``rank``.

    Ties go to the smaller key. Repeated rows are drawn one by one; a null key has a score like any other.
    """
    scored = stored(weights.withColumn("score", F.col("weight") + _noise(F.coalesce(F.col(key).cast("string"), F.lit("")), seed)), "scores")
    order = [F.desc("score"), F.asc(key)]
    able = scored.where(F.col("n_words") >= least_words)
    placed = row_positions(even_chunks(able, order), [], order, F.col("cut"), out="rank").drop("cut")
    most = percent * able.count() // 100
    return placed.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))).unionByName(
        scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn for their likeness to the benchmark's texts."""
    docs, target = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    return draw(weigh(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")
