"""Text quality from positive and unlabelled examples.

Trusted good documents and unlabelled web text train a small network that minimises the
non-negative unbiased risk: with class prior p, the loss of the unlabelled texts as negatives,
less the share p of it that is due to hidden positives, is kept from falling below zero. The
prior is estimated from the same samples. Scores depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.llm.arrowtext import SubstringHashes, slices, utf8, words
from clinicforge.session import stored

#: Rows of either kind, trusted and unlabelled, that the network is fitted on, at most.
SAMPLE = 10_000
#: Bytes that are counted one by one; the others in the groups below.
SINGLE = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n", np.uint8)
GROUPS = (range(65, 91), range(97, 123), range(48, 58), range(0x80, 0x100), [0x20, *range(0x09, 0x0E)])


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features for each text: shares of characters, lengths and repetition. Empty texts have zeros."""
    data, offsets = utf8(column)
    sizes, n = np.diff(offsets), len(column)
    counts = np.bincount(np.repeat(np.arange(n) * 256, sizes) + data, minlength=n * 256).reshape(n, 256)
    shares = np.column_stack([counts[:, SINGLE], *[counts[:, list(g)].sum(1) for g in GROUPS]]) / np.maximum(sizes, 1)[:, None]
    starts, ends, before = words(data, offsets)
    n_words, doc = np.diff(before), np.repeat(np.arange(n), np.diff(before))
    hashes = SubstringHashes(data).of(starts, ends) if len(data) else np.zeros(0, np.uint64)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])) + 1
    order = np.lexsort((hashes, doc))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
    some = np.maximum(n_words, 1)
    return np.column_stack([
        np.sqrt(shares), np.log1p(n_words) / 10, (sizes - counts[:, SINGLE[-1]]) / some / 10,
        np.bincount(doc[same], minlength=n) / some, np.bincount(doc[order[new]], minlength=n) / some]).astype(np.float32)


def with_features(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, features) for every row."""
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            features = text_features(part.column("text"))
            ends = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
            yield pa.record_batch([part.column("key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel()))],
                                  names=[key, "features"])

    return rows.mapInArrow(measured, f"`{key}` {dict(rows.dtypes)['key']}, features array<float>")


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        w1, b1, w2, b2 = self.weights
        return 1 / (1 + np.exp(-np.clip(np.tanh(x @ w1 + b1) @ w2 + b2, -30, 30)))


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in the unlabelled scores.

    Above any cut, the unlabelled rows are at least as many as their hidden positives, which
    pass it as often as trusted ones do; the lowest ratio over all cuts is the estimate.
    """
    cuts = np.quantile(trusted, np.linspace(0, 0.7, 71))
    ratios = [(unlabelled >= c).mean() / (trusted >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.98))


def _train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int, hidden: int = 12) -> list[np.ndarray]:
    """Adam on the non-negative risk with the logistic loss, over all rows at once."""
    rng = np.random.default_rng(7)
    w = [rng.normal(0, 0.2, (positive.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(())]
    x = np.vstack([positive, unlabelled])
    n_p, n_u = len(positive), len(unlabelled)
    first, second = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for step in range(1, rounds + 1):
        h = np.tanh(x @ w[0] + w[1])
        z = np.clip(h @ w[2] + w[3], -30, 30)
        p = 1 / (1 + np.exp(-z))
        as_negative = np.logaddexp(0, z)
        negative_risk = as_negative[n_p:].mean() - prior * as_negative[:n_p].mean()
        g = np.concatenate([-prior * p[:n_p] / n_p, p[n_p:] / n_u])  # of the negative risk
        if negative_risk >= 0:
            g[:n_p] -= prior * (1 - p[:n_p]) / n_p
        else:
            g = -g  # it has fallen below zero, which only overfitting can do: go back up
        gh = np.outer(g, w[2]) * (1 - h * h)
        grads = [x.T @ gh + 1e-4 * w[0], gh.sum(0), h.T @ g + 1e-4 * w[2], g.sum()]
        for i, grad in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad * grad
            w[i] = w[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return w


def fit(trusted: np.ndarray, unlabelled: np.ndarray, rounds: int = 400) -> QualityModel:
    """Estimate the class prior with a first network, then train on the risk with that prior.

    Without any trusted row there is nothing to learn, and every text scores one half.
    """
    width = text_features(pa.array([""])).shape[1]
    if not len(trusted) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(())], 0.5)
    both = np.vstack([trusted, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (trusted, unlabelled))
    model = QualityModel(mean, scale, _train(p[::2], u, 0.5, rounds), 0.5)
    held_back = trusted[1::2] if len(trusted) > 1 else trusted
    prior = class_prior(model.score(held_back), model.score(unlabelled))
    return QualityModel(mean, scale, _train(p, u, prior, rounds), prior)


def learn_quality(features: DataFrame, trusted: DataFrame, key: str = "doc_id", most: int = SAMPLE) -> QualityModel:
    """Fit on at most ``most`` trusted rows and as many of all rows, chosen by a hash of their key."""
    order = F.xxhash64(key), key

    def sample(rows: DataFrame) -> np.ndarray:
        found = rows.select(key, "features").orderBy(*order).limit(most).collect()
        return np.array([r.features for r in found], np.float64)

    return fit(sample(features.join(trusted.select(key).distinct(), key, "left_semi")), sample(features))


def score_quality(features: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """(key, score) for every row of features; from 0 to 1, higher is better."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("features")
            x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else None
            yield pa.record_batch([batch.column(key), pa.array(model.score(x) if x is not None else [], pa.float64())],
                                  names=[key, "score"])

    return features.select(key, "features").mapInArrow(scored, f"`{key}` {dict(features.dtypes)[key]}, score double")


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield part.filter(pa.array(model.score(text_features(part.column(text))) >= least))

    return docs.mapInArrow(kept, docs.schema)


def is_held_out(key: Column) -> Column:
    """A fixed third of the documents that nothing is learnt from."""
    return F.crc32(key.cast("string")) % 3 == 1


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labels of the documents that are not held out."""
    features = stored(with_features(spark.read.parquet(f"{root}/documents.parquet")), "features")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    learning = ~is_held_out(F.col("doc_id"))
    model = learn_quality(features.where(learning), labels.where(learning & (F.col("quality") == 1)))
    return score_quality(features, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
