"""Whole Arrow columns of texts as flat NumPy arrays: bytes, words and shingles.

Text operators run these helpers inside Spark tasks, one Arrow batch at a
time, so no Python loop runs over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and the controls from tab to carriage return.
SPACE_BYTES = (9, 10, 11, 12, 13, 32)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_values(lower: bool) -> np.ndarray:
    """A fixed pseudo-random 64-bit value per byte; ``lower`` gives A-Z the values of a-z."""
    values = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


_EXACT, _LOWER = _byte_values(False), _byte_values(True)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACE_BYTES)] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a finaliser of shifts and products)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and the offsets that part them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def by_size(batch: pa.RecordBatch, column: int = 1, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of ``column`` hold up to ``most`` bytes, or are a single row."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))])
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


_POWERS: dict[bool, np.ndarray] = {}


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n - 1 of the multiplier or of its inverse, modulo 2**64; kept for the next call."""
    if len(_POWERS.get(inverse, ())) < n:
        factors = np.full(n, pow(int(_MULTIPLIER), -1, 2**64) if inverse else _MULTIPLIER, np.uint64)
        factors[0] = 1
        _POWERS[inverse] = np.multiply.accumulate(factors)
    return _POWERS[inverse][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True, block: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are ascending; ``lower`` reads A-Z as a-z."""
    out, at, table = np.empty(len(starts), np.uint64), 0, _LOWER if lower else _EXACT
    while at < len(starts):  # blocks keep the scratch arrays small whatever the batch holds
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + block)))
        low, high = int(starts[at]), int(ends[stop - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * _powers(high - low), out=sums[1:])
        begin, end = starts[at:stop] - low, ends[at:stop] - low
        # Dividing by the power at the start makes the hash independent of the position.
        out[at:stop] = (sums[end] - sums[begin]) * _powers(high - low, inverse=True)[begin]
        at = stop
    return mix(out + (ends - starts).astype(np.uint64))


class Words:
    """The words of a batch of texts: ``starts`` and ``ends`` in ``data``, and the ``first`` word of each row."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = text_bytes(column)
        space = np.ones(len(self.data) + 2, dtype=bool)
        space[1:-1] = IS_SPACE[self.data]
        edge = space[:-1] & ~space[1:]
        final = ~space[:-1] & space[1:]
        # A text that begins right after another without a space still begins a word.
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        touching = inner[~space[inner] & ~space[inner + 1]]
        edge[touching] = True
        final[touching] = True
        self.starts, self.ends = np.flatnonzero(edge), np.flatnonzero(final)
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of every word's bytes; ``lower`` reads A-Z as a-z."""
        return span_hashes(self.data, self.starts, self.ends, lower)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` lower-cased words per text, sorted, and the offsets that part them.

    A text with fewer words than ``size`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words = Words(column)
    hashes, counts = words.hashes(), np.diff(words.first)
    rows = len(counts)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    value, row = np.zeros(int(per_row.sum()), np.uint64), np.repeat(np.arange(rows), per_row)
    within = np.arange(len(value)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    start, length = words.first[:-1][row] + within, np.minimum(counts[row], size)
    for k in range(size):
        inside = length > k
        value[inside] = (value[inside] + hashes[start[inside] + k]) * _MULTIPLIER
        value ^= value >> np.uint64(29)
    value = mix(value + length.astype(np.uint64))
    offsets = np.concatenate([[0], np.cumsum(per_row)])
    parts, sizes = [], np.zeros(rows, np.int64)
    for i in range(rows):
        part = np.unique(value[offsets[i] : offsets[i + 1]])
        parts.append(part)
        sizes[i] = len(part)
    return (np.concatenate(parts) if parts else value), np.concatenate([[0], np.cumsum(sizes)])
