"""SentencePiece encoding and decoding of whole corpora.

A text is escaped (spaces become U+2581, one is put in front) and cut into the segmentation
of pieces with the highest sum of log scores: Viterbi over the matches of a double-array
trie. Characters that no piece covers become one piece per UTF-8 byte. Pieces never reach
across the start of a run of markers, so each run with the word after it is solved alone
and remembered; frequent words are solved once for each Python worker.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinicforge.llm.arrowtext import slices, text_list

MARKER = "▁"
#: No piece holds a line feed and none goes on past a word, so these parts can be solved one by one.
CHUNKS = re.compile(f"\n|{MARKER}*[^{MARKER}\n]+|{MARKER}+")
#: A Python worker remembers the words of its last texts, between one and two times so many.
REMEMBERED = 200_000
#: Characters of a part that is kept, at most.
REMEMBERED_LENGTH = 64
#: How far below the worst piece an uncovered character scores.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``bytes_at`` is the id of byte piece 0, or -1."""

    pieces: list[str]
    scores: list[float]
    plain: list[bool]
    bytes_at: int
    unknown: int

    def ranks(self) -> dict[str, float]:
        """Merge priority of each ordinary piece, lower first."""
        return {p: -s for p, s, ok in zip(self.pieces, self.scores, self.plain) if ok}


def read_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model file, read where the job is started; its size is fixed."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    pieces = [model.id_to_piece(i) for i in ids]
    if any(MARKER in p.lstrip(MARKER) or "\n" in p for p in pieces):
        raise ValueError("pieces that hold a line feed, or a space after a letter, are not supported")
    return Vocabulary(pieces, [model.get_score(i) for i in ids],
                      [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in ids],
                      next((i for i in ids if model.is_byte(i)), -1), model.unk_id())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def log_scores(vocabulary: Vocabulary) -> list[float]:
    """Log scores of the pieces.

    Merge-rank files store whole non-positive numbers, minus the rank. Frequencies fall about as
    the inverse of the rank, so the log score is minus the log of the rank. Other scores are
    log probabilities already.
    """
    if all(s <= 0 and s == int(s) for s in vocabulary.scores):
        return [-math.log(2.0 - s) for s in vocabulary.scores]
    return vocabulary.scores


class DoubleArrayTrie:
    """Byte trie in two arrays: the child of node n by byte b is base[n] + b if its check is n."""

    def __init__(self, keys: dict[bytes, int]):
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for b in key:
                node = node.setdefault(b, {})
            node[-1] = value
        size = 1 << 12
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0] = 0
        free, waiting = 1, [(0, tree)]
        while waiting:
            at, node = waiting.pop()
            self.value[at] = node.pop(-1, -1)
            if not node:
                continue
            base = start = free
            while True:
                if base + 256 >= len(self.check):
                    more = len(self.check) + 512
                    self.base += [0] * more
                    self.check += [-1] * more
                    self.value += [-1] * more
                if all(self.check[base + b] < 0 for b in node):
                    break
                base += 1
            if base - start > 64:  # what lies before is nearly full
                free = base
            self.base[at] = base
            for b, child in node.items():
                self.check[base + b] = at
                waiting.append((base + b, child))


class Remembered:
    """Results of a function of words; short words, which come again and again, are worked out once.

    Longer ones, such as whole lines of scripts without spaces, are not kept, so that memory stays bounded.
    """

    def __init__(self, solve: Callable[[str], Any]):
        self.solve, self.recent, self.older = solve, {}, {}

    def of(self, words: list[str]) -> list:
        recent, older = self.recent, self.older
        longer = {}
        for word in set(words).difference(recent):
            into = recent if len(word) <= REMEMBERED_LENGTH else longer
            into[word] = older[word] if word in older else self.solve(word)
        found = [recent[word] if word in recent else longer[word] for word in words] if longer else list(map(recent.__getitem__, words))
        if len(recent) > REMEMBERED:
            self.recent, self.older = {}, recent
        return found


def chunks(text: str) -> list[str]:
    """The escaped text in parts that can be solved one by one."""
    return CHUNKS.findall(MARKER + text.replace(" ", MARKER)) if text else []


class Encoder:
    """Best segmentation of texts into piece ids, and back."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.scores = log_scores(vocabulary)
        plain = {p.encode(): i for i, (p, ok) in enumerate(zip(vocabulary.pieces, vocabulary.plain)) if ok}
        self.trie = DoubleArrayTrie(plain)
        self.unknown_score = min(self.scores[i] for i in plain.values()) - UNKNOWN_PENALTY
        #: Score of the piece that ends at each node of the trie.
        self.gains = [self.scores[i] if i >= 0 else -math.inf for i in self.trie.value]
        first = vocabulary.bytes_at
        self.spelled = [bytes((i - first,)) if 0 <= first <= i < first + 256 else p.replace(MARKER, " ").encode()
                        for i, p in enumerate(vocabulary.pieces)]
        self.solved = Remembered(self.solve)

    def solve(self, chunk: str) -> bytes:
        """Viterbi over one run of markers and the word after it; ids as 32-bit numbers."""
        text = chunk.encode()
        n, unknown = len(text), self.unknown_score
        base, check, gains = self.trie.base, self.trie.check, self.gains
        best = [-math.inf] * (n + 1)
        start, last = [0] * (n + 1), [-1] * (n + 1)
        best[0], at = 0.0, 0
        while at < n:
            lead, score, node, end = text[at], best[at], 0, at
            after = at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            # Any piece of this one character scores higher, and takes its place below.
            if score + unknown > best[after]:
                best[after], start[after], last[after] = score + unknown, at, -1
            while end < n and check[child := base[node] + text[end]] == node:
                node, end = child, end + 1
                if (total := score + gains[node]) > best[end]:
                    best[end], start[end], last[end] = total, at, node
            at = after
        ids: list[int] = []
        while at:
            if last[at] >= 0:
                ids.append(self.trie.value[last[at]])
            elif self.vocabulary.bytes_at >= 0:
                ids += [self.vocabulary.bytes_at + b for b in reversed(text[start[at]:at])]
            else:
                ids.append(self.vocabulary.unknown)
            at = start[at]
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> array:
        ids = array("i")
        ids.frombytes(b"".join(self.solved.of(chunks(text))))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids: byte pieces are joined to characters, markers become spaces, the first one goes."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")[1:]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", key: str = "doc_id",
                 others: tuple[str, ...] = ()) -> DataFrame:
    """(key, piece_ids, round_trip) for every row, and the columns named in ``others`` as they are.

    ``round_trip`` says that decoding gives the text back; only texts that hold U+2581 itself
    come back with a space in its place. A null text has no pieces, like an empty one. Rows
    are independent: repeated keys stay, an empty table gives an empty table, and all further
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), *[docs[c].alias(f"_{c}") for c in others])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for part in slices(batches):
            texts = text_list(part.column("text"))
            ids = [encoder.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), np.int32)
            yield pa.record_batch([
                part.column("key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                pa.array([encoder.decode(i) == t for i, t in zip(ids, texts)], pa.bool_()),
                *[part.column(f"_{c}") for c in others]], names=[key, "piece_ids", "round_trip", *others])

    kinds = dict(rows.dtypes)
    more = "".join(f", `{c}` {kinds[f'_{c}']}" for c in others)
    return rows.mapInArrow(encoded, f"`{key}` {kinds['key']}, piece_ids array<int>, round_trip boolean{more}")


def decode_pieces(rows: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", key: str = "doc_id") -> DataFrame:
    """(key, text) for rows of piece ids; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    rows = rows.select(rows[key].alias("key"), rows[ids].alias("ids"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            texts = [encoder.decode(x.as_py() or []) for x in batch.column("ids")]
            yield pa.record_batch([batch.column("key"), pa.array(texts, pa.string())], names=[key, "text"])

    return rows.mapInArrow(decoded, f"`{key}` {dict(rows.dtypes)['key']}, text string")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids of the 32k vocabulary, checked by decoding them again."""
    return encode_texts(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary(default_vocabulary()))
