"""Arrow text columns as byte arrays, cut into slices of bounded size, and hashes of their substrings.

Tasks receive Arrow batches of several thousand texts. The helpers here hand them on in slices of
about ``SLICE_BYTES`` so that a task's memory does not depend on the batch size, and hash any
substring of a slice in constant time from one prefix-sum array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: White space as the corpus jobs define it: the space and the five characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: Longer substrings get a cryptographic hash: sums modulo 2^64 are equal for some patterns of 1,024 bytes and more.
LONG = 512

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text column holds about ``most`` bytes; a longer text stands alone.

    Arrow keeps the memory of finished batches for later ones, and workers outlive their tasks, so it is given back
    after every batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(start), int(end - start))
        del batch
        pa.default_memory_pool().release_unused()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column and the offset of each text, with the total at the end. Null is empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words stand before each text (one entry more than texts).

    ``breaks`` says of each byte value whether it parts words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = breaks[data]
    first, last = np.empty(len(data), bool), np.empty(len(data), bool)
    first[0], first[1:] = True, space[:-1]
    last[-1], last[:-1] = True, space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = True
    last[inner - 1] = True
    starts = np.flatnonzero(first & ~space)
    return starts, np.flatnonzero(last & ~space) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


class SubstringHashes:
    """64-bit hashes of the substrings of a byte array; equal substrings have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._data = data
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])
        for i in np.flatnonzero(ends - starts > LONG):
            digest = hashlib.blake2b(self._data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = np.frombuffer(digest, np.uint64)[0]
        return hashes

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window of ``length`` bytes at each position that has one."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def text_list(column: pa.Array) -> list[str]:
    """The texts as Python strings; null is empty."""
    return pc.fill_null(column, "").to_pylist()
