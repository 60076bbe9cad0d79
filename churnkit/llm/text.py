"""Vectorised word scanning over Arrow text batches.

Texts are handled as one UTF-8 byte buffer with document offsets, in slices of
a few megabytes, so the cost per word is a handful of numpy operations and the
memory of a task does not depend on the number of documents. A document longer
than a slice is a slice of its own and is never cut.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOL = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {}


def _byte_set(text: bytes, inverted=False) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text)] = True
    return ~table if inverted else table


#: Bytes of words that are separated by white space: [^\x20\x09-\x0D].
BETWEEN_SPACES = _byte_set(b" \t\n\v\f\r", inverted=True)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class TextSlice:
    """Rows ``first .. first+len`` of a batch: their bytes and offsets from 0."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self):
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES):
    """Cut a string column (null counts as empty) into slices of whole rows."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice: byte ranges, 64-bit hashes and, per document, where
    its words begin (``bounds`` has one entry more than there are documents)."""
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self):
        return np.diff(self.bounds)


def find_words(piece: TextSlice, word_bytes: np.ndarray = BETWEEN_SPACES, lower: bool = True) -> Words:
    """Maximal runs of ``word_bytes``; A-Z count as a-z where ``lower``."""
    data, offsets = piece.data, piece.offsets
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(start):
        symbols = _SYMBOL[LOWER[data] if lower else data]
        symbols *= powers(_BASE, n)
        symbols *= inside
        h = mix(np.add.reduceat(symbols, start) * powers(_INVERSE, n)[start])
    else:
        h = np.zeros(0, np.uint64)
    return Words(start, end, h, np.searchsorted(start, offsets))


def shingle_hashes(words: Words, size: int):
    """Hashes of ``size`` consecutive words and the index of each first word.

    Windows never cross documents; documents with fewer words have none.
    """
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hash[:n].copy()
    for j in range(1, size):
        h *= np.uint64(_BASE)
        h += words.hash[j:n + j]
    fits = np.ones(len(words.hash), bool)
    for j in range(1, size):
        tail = words.bounds[1:] - j
        fits[tail[tail >= words.bounds[:-1]]] = False
    first = np.flatnonzero(fits[:n])
    return mix(h[first]), first


class RollingHash:
    """Hashes of any stretches of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_SYMBOL[data] * powers(_BASE, n), out=self.sums[1:])
        self.back = powers(_INVERSE, n + 1)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start])
