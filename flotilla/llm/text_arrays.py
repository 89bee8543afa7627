"""Whole columns of text as NumPy arrays: byte buffers, words and word hashes.

Operators that look at every word or byte of a corpus work on an Arrow batch
at once instead of looping over rows. A word is a maximal run of bytes other
than space and the control characters tab to carriage return; those bytes
never occur inside a multi-byte UTF-8 character. Null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` over Arrow batches, then hand memory that is free again back to the system.

    Workers outlive their tasks, so what one keeps would be missing for the next job.
    """
    @wraps(run)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return wrapped


def utf8_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset at which each row starts (one more than rows)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into runs of at most ``limit`` bytes; a longer row stands alone."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; every other byte stays."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; words end where their row ends."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    first[joints] = inside[joints]
    last[joints - 1] = inside[joints - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


_LOW_BITS = 16


def _power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` for the low and for the high bits of an exponent below 2**32."""
    tables = []
    for step in (base, pow(base, 1 << _LOW_BITS, 1 << 64)):
        table = np.full(1 << _LOW_BITS, step, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


_POWERS, _INVERSE_POWERS = _power_tables(_BASE), _power_tables(_BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, from which any span's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    low, high = _POWERS
    for k in range(0, len(data), len(low)):
        part = data[k:k + len(low)]
        np.multiply(_BYTE_VALUES[part] * low[:len(part)], high[k >> _LOW_BITS], out=sums[k + 1:k + 1 + len(part)])
    return np.cumsum(sums, out=sums)


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span; equal bytes give equal hashes wherever they stand."""
    low, high = _INVERSE_POWERS
    return mix((sums[end] - sums[start]) * low[start & (len(low) - 1)] * high[start >> _LOW_BITS])


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in lower case, and the number of the first word of each row."""
    data = lower_ascii(data)
    start, end = word_spans(data, offsets)
    return span_hashes(prefix_sums(data), start, end), np.searchsorted(start, offsets)


def shingle_rows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words; a shorter row is one run, an empty one none."""
    counts = np.diff(first)
    row_of_word = np.repeat(np.arange(len(counts)), counts)
    hashes = np.zeros(len(words), np.uint64)
    rest = first[1:][row_of_word] - np.arange(len(words))
    with np.errstate(over="ignore"):
        for k in range(size):
            n = len(words) - k
            if n <= 0:
                break
            hashes[:n] += np.where(rest[:n] > k, words[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64)),
                                   np.uint64(0))
    whole = (rest >= size) | ((np.arange(len(words)) == first[:-1][row_of_word]) & (rest < size))
    return mix(hashes[whole]), row_of_word[whole]
