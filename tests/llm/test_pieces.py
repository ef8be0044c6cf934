"""Encoding and counting against the sentencepiece library, and exact round trips."""

import os
import random
import struct

import pyarrow.parquet as pq
import pytest
import sentencepiece

from clinicforge.llm.pieces import Encoder, decode_pieces, default_vocabulary, encode_texts, log_scores, read_vocabulary
from clinicforge.llm.token_counts import count_tokens, merged_count

ODD_TEXTS = ["", " ", "   ", "a", "  a\n b  c ", "▁a▁ b", "a\x00b<s></s>", "ß漢字 🙂🙂 é", "x" * 3000,
             "\t\r\n", "ﬁ½ Ａ　x", "aaaa aaaa  aaaa   aaaa    b", "<0x41> <unk>", "़ी"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(default_vocabulary())


@pytest.fixture(scope="module")
def texts(sf001):
    rng = random.Random(5)
    noise = ["".join(rng.choices("ab th  er\n.é漢", k=rng.randint(1, 60))) for _ in range(300)]
    return ODD_TEXTS + noise + pq.read_table(os.path.join(sf001, "documents.parquet"))["text"].to_pylist()


def unigram_model(vocabulary) -> bytes:
    """The same pieces as a model file of unigram type with log scores (protocol buffer fields by hand)."""
    raw = open(default_vocabulary(), "rb").read()

    def number(at):
        value = shift = 0
        while True:
            value |= (raw[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if raw[at - 1] < 128:
                return value, at

    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    out, at, k, scores = b"", 0, 0, log_scores(vocabulary)
    while at < len(raw):
        tag, start = number(at)
        size, start = number(start)
        body, at = raw[start : start + size], start + size
        if tag == 10:
            if vocabulary.plain[k]:
                cut = body.index(b"\x15", 2 + body[1])
                body = body[: cut + 1] + struct.pack("<f", scores[k]) + body[cut + 5 :]
            k += 1
        elif tag == 18:
            body = body.replace(b"\x18\x02\x20", b"\x18\x01\x20", 1)
        out += varint(tag) + varint(len(body)) + body
    return out


def test_best_segmentation_as_in_the_library(vocabulary, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram_model(vocabulary))
    encoder = Encoder(vocabulary)
    scores = log_scores(vocabulary)
    for text in texts:
        ours, theirs = encoder.encode(text), library.encode(text)
        # Equal sums may be split differently.
        assert ours == theirs or abs(sum(scores[i] for i in ours) - sum(scores[i] for i in theirs)) < 1e-2, text


def test_counts_as_in_the_library(spark, vocabulary, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=default_vocabulary())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in count_tokens(docs, vocabulary, limit=50).collect()}
    for i, text in enumerate([*texts, None]):
        assert got[i].n_tokens == len(library.encode(text or "")), text
        assert got[i].n_bytes == len((text or "").encode())
        assert got[i].over_limit == (got[i].n_tokens > 50)


def test_counts_of_a_small_vocabulary():
    ranks = {"a": 9, "b": 9, "ab": 1, "aab": 2, "ba": 0}
    assert merged_count("abab", ranks) == 3  # ba first, which leaves a, ba, b
    assert merged_count("aab", ranks) == 1
    assert merged_count("é", ranks) == 2 and merged_count("", ranks) == 0


def test_round_trip_and_odd_rows(spark, vocabulary):
    rows = [(i % 9, t, 1) for i, t in enumerate([*ODD_TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    got = encode_texts(docs, vocabulary)
    assert sorted(r.doc_id for r in got.collect()) == sorted(r[0] for r in rows)
    assert got.where("NOT round_trip").count() == 1  # the text with markers of its own
    back = sorted(r.text for r in decode_pieces(got, vocabulary).collect())
    assert back == sorted((t or "").replace("▁", " ") for _, t, _ in rows)
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
