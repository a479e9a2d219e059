"""Words of a text batch as numpy arrays.

Python workers receive documents in Arrow batches. This module reads the UTF-8
bytes of such a batch in place and finds every word (a maximal run of bytes
other than ASCII white space) of all its documents at once, with a 64-bit hash
for each word and for each run of consecutive words. No step loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Texts are handled in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 20

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: An odd number, and its inverse modulo 2**64, for polynomial hashes.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The places start, start + 1, .. of each range of n places, one range after the other."""
    n = n.astype(np.int64)
    ends = np.cumsum(n)
    return np.repeat(start - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and len(column) + 1 offsets; a null is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of about SLICE_BYTES of text, one row at least."""
    for batch in batches:
        _, at = utf8(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


class Sums:
    """Hashes of any strings within some bytes, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=self.sums[1:])

    def hashes(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """One 64-bit hash for each string, which depends on its bytes alone."""
        return mix((self.sums[start + length] - self.sums[start]) * _powers_of(_INVERSE, len(self.sums))[start])


class Words:
    """All words of a batch of texts.

    hashes: one per word; begin, end: byte offsets into the batch; doc: index
    of the word's text; first: offsets of each text's words (one more than texts).
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, breaks: np.ndarray = _IS_BLANK):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~breaks[data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # A text's first byte starts a word even if the text before ended in one.
        edge = at[:-1][at[:-1] < at[1:]]
        starts[edge] = inside[1:-1][edge]
        edge = edge[edge > 0]
        ends[edge - 1] = inside[1:-1][edge - 1]
        self.begin, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, at)
        self.doc = np.repeat(np.arange(len(at) - 1), np.diff(self.first))
        self.hashes = Sums(data).hashes(self.begin, self.end - self.begin)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of n words, and the index of its first word; runs don't cross texts."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(count, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.hashes[k : k + count]
        whole = np.flatnonzero(self.doc[:count] == self.doc[n - 1 :])
        return mix(total[whole]), whole
