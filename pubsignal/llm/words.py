"""Words of whole Arrow text columns, found and hashed with numpy.

A text column of an Arrow batch is one UTF-8 buffer with offsets.  Words,
lines and n-grams are located in that buffer for many documents at once, so no
Python code runs per word.  Two spans are taken as equal when their 64-bit
hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
# Words are runs of anything but ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
# Lines are runs of anything but a line feed.
NOT_NEWLINE = _BYTES != 0x0A
# Bytes that begin a character, so that counting them counts code points.
CHARACTER_START = (_BYTES & 0xC0) != 0x80

_EXACT = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED = _EXACT.copy()
_LOWERED[0x41:0x5B] = _EXACT[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the usual slice length."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(n, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= SLICE_BYTES + 1:
            _powers[base] = known
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Texts:
    """The UTF-8 bytes of some documents, one after the other.

    ``starts`` has the first byte of each document and, last, the end of the
    last one.  A null text counts as empty.
    """

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        self.data = whole[at[0]:at[-1]]
        self.starts = at - at[0]

    def __len__(self) -> int:
        return len(self.starts) - 1


class Spans:
    """Runs of bytes that ``inside`` allows, none reaching over a document's end.

    ``first[d]`` to ``first[d + 1]`` are the spans of document ``d``.
    """

    def __init__(self, texts: Texts, inside: np.ndarray):
        self.data = texts.data
        at = texts.starts
        hit = inside[self.data]
        begins, ends = hit.copy(), hit.copy()
        begins[1:] &= ~hit[:-1]
        ends[:-1] &= ~hit[1:]
        full = at[:-1][at[1:] > at[:-1]]
        begins[full] = hit[full]
        last = at[1:][at[1:] > at[:-1]] - 1
        ends[last] = hit[last]
        self.begin = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, at)

    def __len__(self) -> int:
        return len(self.begin)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document number of every span."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every span; ``lower`` takes A-Z as a-z."""
        value = _LOWERED if lower else _EXACT
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            start = self.begin[i]
            j = max(i + 1, int(np.searchsorted(self.end, start + SLICE_BYTES, "right")))
            size = int(self.end[j - 1] - start)
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(value[self.data[start:start + size]] * _power_table(_BASE, size)[:size], out=total[1:])
            begin = self.begin[i:j] - start
            out[i:j] = (total[self.end[i:j] - start] - total[begin]) * _power_table(_INVERSE, size + 1)[begin]
            i = j
        return mix(out)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values (n - 1 fewer than the input)."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = out * np.uint64(_BASE) + hashes[k:k + size]
    return mix(out)


def ngram_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions from which ``n`` words lie within one document.

    ``first`` has each document's first word and, last, the number of words.
    """
    room = np.maximum(np.diff(first) - n + 1, 0)
    before = np.cumsum(room) - room
    return np.arange(room.sum()) + np.repeat(first[:-1] - before, room)


def slices(batch: pa.RecordBatch, text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    size = np.cumsum(np.frombuffer(pc.binary_length(text).fill_null(0).cast(pa.int64()).buffers()[1], np.int64)[:len(text)])
    i = 0
    while i < len(text):
        before = size[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(size, before + limit, "right")))
        yield batch.slice(i, j - i), Texts(text.slice(i, j - i))
        i = j
