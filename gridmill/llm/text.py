"""Vectorised text helpers for Arrow batches: raw bytes, words and substring hashes.

A batch of texts is one byte array plus document offsets, so a step costs a few array operations
however many documents it holds. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document forms a slice of its own.
SLICE_BYTES = 2 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = array.cast(pa.large_binary())
    if array.null_count:
        array = array.fill_null(b"")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    at = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes together, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def fold_case(raw: np.ndarray) -> np.ndarray:
    """A-Z lower-cased; every other byte stays."""
    return _FOLD[raw]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if len(known) <= 4 * SLICE_BYTES:  # those of a very long text are not kept
            _POWERS[base] = known
    return known[:n]


class SubstringHashes:
    """64-bit hashes of any substrings of a byte array, from one running sum (arithmetic modulo 2**64)."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * _powers(_BASE, len(raw)), out=self.sums[1:])
        self.back = _powers(_BASE_INVERSE, len(raw) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes at every position that has so many bytes left."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their starts, their ends, and each text's first word
    (one more entry than texts). A word never reaches over the end of its text."""
    inside = ~_SPACE[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
    after = np.concatenate((inside[1:], [False])) if len(raw) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each text's first word (one more entry than texts)."""
    starts, ends, words = word_spans(raw, offsets)
    return SubstringHashes(raw).spans(starts, ends), words


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``width`` words inside one text, and each text's first run.

    A text with fewer words, but at least one, forms a single run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(runs)))
    start = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    short = np.repeat(np.minimum(counts, width), runs)
    out = np.zeros(at[-1], np.uint64)
    for k in range(width):
        word = padded[start + k]
        if len(short) and short.min() <= k:
            word = np.where(short > k, word, np.uint64(0))
        out = mix(out * np.uint64(_BASE) + word + np.uint64(k))
    return out, at
