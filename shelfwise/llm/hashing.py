"""Array hashing of the words of whole text columns.

Word hashes come from a polynomial over the UTF-8 bytes, kept as running sums
modulo 2^64. The base is odd, so it has an inverse and the hash of any span is
one subtraction and one product; no Python loop runs over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text hashed at once: bounds the temporary arrays, not the texts. A longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# Bytes between words that consist of ASCII digits, letters and everything beyond ASCII.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(length, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of about ``SLICE_BYTES``: (first row, bytes, row offsets).

    A null text counts as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(raw: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each row, A-Z lower-cased, and the row offsets into them.

    Words are runs of anything but ``blank`` bytes, by default ASCII white space; a word never crosses rows.
    """
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~blank[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(raw) - 1).bit_length()))
    sums = np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends] - before) * down[starts]), np.searchsorted(starts, offsets).astype(np.int64)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words per row, repeats included, and the row offsets into them.

    A row with fewer words gives its whole word sequence as one shingle, a row without words none.
    """
    counts = np.diff(offsets)
    if not len(words):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    full = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(size, len(words))):
        full[: len(words) - k] += mix(words[k:] + np.uint64(k + 1))
    row = np.repeat(np.arange(len(counts)), counts)
    keep = np.arange(len(words)) + size <= offsets[1:][row]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        own = words[offsets[i] : offsets[i + 1]]
        full[offsets[i]] = (mix(own + np.arange(1, len(own) + 1, dtype=np.uint64))).sum(dtype=np.uint64) ^ np.uint64(len(own))
        keep[offsets[i]] = True
    sizes = np.where(counts >= size, counts - size + 1, counts > 0)
    return mix(full[keep]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
