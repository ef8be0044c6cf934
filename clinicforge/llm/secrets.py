"""Secrets in texts: known formats, and strings that look random to character models.

Known formats are found by pattern. Other tokens of letters and digits are judged by two
character Markov models, one of random strings and one of ordinary identifiers, both trained
from labelled samples: a token whose mean log-likelihood ratio favours the random model is
reported as well.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.llm.arrowtext import slices, text_list
from clinicforge.session import stored

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
#: Tokens that the character models judge; shorter ones carry too little evidence.
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"(?<!\S)[A-Za-z]{5,}(?:[_-][A-Za-z]+)*(?!\S)")
KINDS = ("assign", "access", "hex", "random")
#: Labelled tokens that the models are fitted on, at most so many of each label.
SAMPLE = 20_000


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known formats, in code points; kinds count from 0 as in KINDS."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGNED_WORDS):
        # A match with a short value still uses up its characters.
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return spans


def _classes(tokens: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    data = "\n".join(tokens).encode("ascii", "replace")
    codes = np.frombuffer(data, np.uint8) & 127
    return codes[:-1], codes[1:]


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratio of each character step under random strings against identifiers."""

    ratios: np.ndarray
    threshold: float

    @staticmethod
    def fit(random_strings: list[str], identifiers: list[str], threshold: float = 0.5) -> RandomStringModel:
        """Train both models; steps that a sample has rarely seen fall back to how common their second character is.

        A tenth of the weight always does, as many tokens may be made of the same few words.
        """
        steps = []
        for tokens in (random_strings, identifiers):
            counts = np.zeros((128, 128))
            if tokens:
                np.add.at(counts, _classes(tokens), 1)
            single = (counts.sum(0) + 0.5) / (counts.sum() + 64)
            seen = (counts + 10 * single) / (counts.sum(1, keepdims=True) + 10)
            steps.append(np.log(0.9 * seen + 0.1 * single))
        return RandomStringModel(steps[0] - steps[1], threshold)

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio per step; above 0 the token looks rather random."""
        before, after = _classes([token])
        return float(self.ratios[before, after].mean()) if len(before) else 0.0

    def is_random(self, token: str) -> bool:
        return self.score(token) > self.threshold


def labelled_tokens(docs: DataFrame, text: str = "text", most: int = SAMPLE,
                    of_each_slice: int = 100) -> tuple[list[str], list[str]]:
    """Training tokens from the corpus: values in known secret formats, and words made of letters.

    All known values are looked at, and the ``of_each_slice`` words of lowest checksum from each slice
    of about a megabyte; of either label at most ``most`` distinct tokens, again by checksum, are kept.
    """
    rows = docs.select(docs[text].alias("text"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words: set[str] = set()
            values: set[str] = set()
            for t in text_list(part.column("text")):
                words.update(WORD.findall(t))
                values.update(re.split("[:= \"']", t[a:b])[-1] for a, _, b in known_spans(t))
            chosen = sorted(words, key=lambda w: (crc32(w.encode()), w))[:of_each_slice]
            yield pa.record_batch([pa.array([*values, *chosen], pa.string()),
                                   pa.array([True] * len(values) + [False] * len(chosen), pa.bool_())],
                                  names=["token", "random"])

    tokens = stored(rows.mapInArrow(found, "token string, random boolean").distinct(), "tokens")
    chosen = [tokens.where(flag).orderBy(F.crc32("token"), "token").limit(most) for flag in ("random", "NOT random")]
    random_strings, identifiers = [[r.token for r in part.collect()] for part in chosen]
    return random_strings, identifiers


def labelled_samples(words: list[str], n: int = 6000, seed: int = 1) -> tuple[list[str], list[str]]:
    """Made-up keys of all usual alphabets, and ordinary long tokens: joined words, dates, ranges, versions and long numbers.

    The found values of a corpus are nearly all of one kind, so a model that had seen only them would take any run
    of digits for a key. ``words`` make up the ordinary tokens; without any, only numbers and dates do.
    """
    rng = random.Random(seed)
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    alphabets = [digits + lower + lower.upper(), digits + lower + lower.upper() + "+/", digits + lower + lower.upper() + "-_", digits + lower, digits + lower.upper()]
    keys = ["".join(rng.choices(alphabets[i % len(alphabets)], k=rng.randint(20, 64))) for i in range(n)]

    def number(least: int, most: int) -> str:
        return "".join(rng.choices(digits, k=rng.randint(least, most)))

    def date() -> str:
        return f"{rng.randint(1900, 2099)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"

    def joined() -> str:
        parts = rng.choices(words, k=rng.randint(2, 6)) if words else [number(1, 4), number(1, 4)]
        case = rng.choice((str.lower, str.upper, str.title, str))
        return rng.choice("_-/").join(map(case, parts)) if rng.random() < 0.75 else "".join(p.title() for p in parts)

    kinds = [lambda: number(20, 40), lambda: f"{date()}/{date()}", lambda: f"{date()}_{joined()}", lambda: f"{joined()}_{number(1, 6)}",
             lambda: "-".join(number(2, 5) for _ in range(rng.randint(4, 7))), joined, joined, joined]
    return keys, [kinds[i % len(kinds)]() for i in range(n)]


def learn_random_strings(docs: DataFrame, text: str = "text") -> RandomStringModel:
    """The model of a corpus: from its own secrets and words, and from samples made up of these words."""
    values, words = labelled_tokens(docs, text)
    keys, ordinary = labelled_samples(words)
    return RandomStringModel.fit(keys + values, ordinary + words)


def secret_spans(text: str, model: RandomStringModel) -> list[tuple[int, int, int]]:
    """Known spans and, outside of them, tokens that the character models call random; ordered by start."""
    spans = known_spans(text)
    more = []
    for m in CANDIDATE.finditer(text):
        if all(m.end() <= a or m.start() >= b for a, _, b in spans) and model.is_random(m.group()):
            more.append((m.start(), 3, m.end()))
    return sorted(spans + more)


def find_secrets(docs: DataFrame, model: RandomStringModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, spans) for every row: spans of kind, start and end in code points, end exclusive.

    Null and empty texts have none. Rows are independent: repeated keys stay, an empty table gives
    an empty table, and other columns are not read.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t, model)]
                     for t in text_list(part.column("text"))]
            yield pa.record_batch([part.column("key"), pa.array(spans, pa.list_(span))], names=[key, "spans"])

    return rows.mapInArrow(scanned, f"`{key}` {dict(rows.dtypes)['key']}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[SECRET]") -> str:
    """The text with every span, overlapping ones together, replaced by a mark."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, model: RandomStringModel, text: str = "text") -> DataFrame:
    """The same rows and columns with secrets cut out of the text; null texts stay null."""

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts = [None if t is None else redact(t, secret_spans(t, model)) for t in part.column(text).to_pylist()]
            at = part.schema.get_field_index(text)
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(redacted, docs.schema)


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per known format and the list of all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_secrets(docs, learn_random_strings(docs))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"), count("random"))
