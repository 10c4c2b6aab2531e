"""Words, lines and window fingerprints of Arrow text columns, computed with numpy.

A batch of documents is one byte array with document bounds, so splitting
and hashing cost a few array passes whatever the number of words.  All
fingerprints are 64-bit and depend on the bytes alone: every task and every
run gives equal words equal numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer document is handled alone.
SLICE_BYTES = 2 << 20
#: Values whose running sums are held at once.
STRETCH = 1 << 17

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that white space separates.
NON_SPACE = ~SPACE
#: Bytes of words made of digits, ASCII letters and anything beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = {"byte": 0x9E3779B97F4A7C15, "word": 0xD6E8FEB86659FD93}
_tables: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64, at least ``n`` of each."""
    if kind not in _tables or len(_tables[kind][0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        pair = []
        for base in (_BASE[kind], pow(_BASE[kind], -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        _tables[kind] = (pair[0], pair[1])
    return _tables[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: str) -> np.ndarray:
    """Fingerprint of ``values[start:end]`` for each pair of ascending starts, from running sums of a polynomial.

    Works on a stretch of values at a time, so that memory stays small; a span has the same fingerprint anywhere.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(starts, low + STRETCH)))
        high = int(ends[at:stop].max())
        powers, inverse = _powers(kind, high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * powers[: high - low], out=sums[1:])
        first, last = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = (sums[last] - sums[first]) * inverse[first]
        at = stop
    return mix(out + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of its rows; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(bounds) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1][1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


class Words(NamedTuple):
    """Words of a run of documents: byte spans, fingerprints and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def documents(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split(column: pa.Array, letters: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Split every text of a column into its longest runs of ``letters`` bytes."""
    data, bounds = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    hashes = _span_hashes(data, starts, ends, "byte")
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def byte_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each given span of bytes."""
    return _span_hashes(data, starts, ends, "byte")


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """First word of every run of ``size`` words within one document."""
    total = int(bounds[-1])
    fits = np.zeros(total + 1, np.int64)
    lengths = np.diff(bounds)
    some = lengths >= size
    np.add.at(fits, bounds[:-1][some], 1)
    np.add.at(fits, bounds[:-1][some] + lengths[some] - size + 1, -1)
    return np.flatnonzero(np.cumsum(fits)[:total])


def windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of the ``size`` words from each start."""
    return _span_hashes(hashes, starts, starts + size, "word")


def covered(total: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``size`` words from one of the starts."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:total]) > 0


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of a value over each document's words (or bytes)."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated_windows(split: Words, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that its document holds twice or more."""
    starts = window_starts(split.bounds, size)
    keys = mix(windows(split.hashes, starts, size) + split.documents[starts].astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return covered(len(split.hashes), starts[counts[inverse] > 1], size)
