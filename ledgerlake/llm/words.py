"""Words, word hashes and word windows of a whole Arrow column at once, in numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters, so the split is right for any UTF-8 text.  All arrays describe the
words of every text of the column one after another; ``Words.bounds`` tells
where the words of each text begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Lower case, and a space for everything in ASCII but letters and digits.
LETTERS = np.where((np.arange(256) >= 128) | np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(65, 91)]), LOWER, 32).astype(np.uint8)

#: Odd multipliers of the polynomial hashes (of bytes in a word, of words in a window).
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
#: Bytes hashed at once; bounds the temporary arrays, not what is hashed.
SLICE_BYTES = 1 << 22


@dataclass
class Words:
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # byte offset of each text in data, and the end
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    bounds: np.ndarray  # index of the first word of each text, and the end

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        """For each word, the row of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """The words of every text, after each byte is replaced as ``table`` has it (``LOWER``, ``LETTERS``)."""
    data, offsets = text_bytes(texts)
    if table is not None:
        data = table[data]
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word ends with its text
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1,
                 np.searchsorted(starts, offsets))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.starts), np.uint64)
    first = 0
    while first < len(out):
        low = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, low + SLICE_BYTES, side="right")))
        span = words.data[low: words.ends[last - 1]]
        up, down = _powers(len(span))
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum((span.astype(np.uint64) + np.uint64(1)) * up[: len(span)], out=sums[1:])
        begin, end = words.starts[first:last] - low, words.ends[first:last] - low
        out[first:last] = (sums[end] - sums[begin]) * down[begin]
        first = last
    return mix(out)


_TABLE: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2**64, kept for the next call."""
    if not _TABLE or len(_TABLE[0]) < n:
        size = max(n, SLICE_BYTES) + 1
        _TABLE[:] = [powers(BYTE_BASE, size), powers(pow(BYTE_BASE, -1, 2**64), size)]
    return _TABLE[0], _TABLE[1]


def whole_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether ``size`` words from it on are in its text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + size <= ends


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words within one text, and their first words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = hashes[:n].copy()
    for j in range(1, size):
        rolled *= np.uint64(WORD_BASE)
        rolled += hashes[j: j + n]
    at = np.flatnonzero(whole_windows(bounds, size)[:n])
    return mix(rolled[at]), at


def signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` text bytes, so that arrays stay small; a longer text stays whole."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if high > low:
                yield batch.slice(low, high - low)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, for long windows; those that leave their text are not meant."""
    n = max(0, len(hashes) - size + 1)
    up = powers(WORD_BASE, len(hashes) + 1)
    down = powers(pow(WORD_BASE, -1, 2**64), len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    return mix((sums[size: size + n] - sums[:n]) * down[:n])
