"""Token counts of whole texts under a byte-pair vocabulary, without making token ids.

The symbols of a word stand in a linked list and its mergeable neighbours in a heap. The pair
of lowest rank is merged again and again; each merge lowers the count by one. Words are
independent, as no piece reaches across the marker before a word, so counts of frequent words
are remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinicforge.llm.arrowtext import slices, text_list, utf8
from clinicforge.llm.pieces import Remembered, Vocabulary, chunks, default_vocabulary, read_vocabulary


def merged_count(word: str, ranks: dict[str, float], byte_fallback: bool = True) -> int:
    """Tokens of one word: initial symbols minus merges. A character without a piece counts its UTF-8 bytes."""
    symbols = list(word)
    weights = [1 if s in ranks or not byte_fallback else len(s.encode()) for s in symbols]
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    count = sum(weights)
    heap = [(ranks[pair], i, pair) for i in range(len(symbols) - 1)
            if (pair := symbols[i] + symbols[i + 1]) in ranks]
    heapify(heap)
    while heap:
        _, left, pair = heappop(heap)
        right = after[left]
        if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != pair:
            continue  # one of the two has been merged since
        count += 1 - weights[left] - weights[right]
        symbols[left], symbols[right], weights[left] = pair, "", 1
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
            if (longer := pair + symbols[after[left]]) in ranks:
                heappush(heap, (ranks[longer], left, longer))
        if before[left] >= 0 and (longer := symbols[before[left]] + pair) in ranks:
            heappush(heap, (ranks[longer], before[left], longer))
    return count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int = 4096,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for every row; null and empty texts have no tokens.

    Rows are independent: repeated keys stay, an empty table gives an empty table, and other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.ranks(), vocabulary.bytes_at >= 0))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, fallback = shared.value
        known = Remembered(lambda word: merged_count(word, ranks, fallback))
        for part in slices(batches):
            totals = [sum(known.of(chunks(t))) for t in text_list(part.column("text"))]
            tokens = np.array(totals, np.int64)
            yield pa.record_batch([part.column("key"), pa.array(np.diff(utf8(part.column("text"))[1])),
                                   pa.array(tokens), pa.array(tokens > limit)],
                                  names=[key, "n_bytes", "n_tokens", "over_limit"])

    kind = dict(rows.dtypes)["key"]
    return rows.mapInArrow(counted, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary(default_vocabulary()))
