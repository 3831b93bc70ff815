"""Texts of Arrow batches as numpy bytes, words and hashes, one bounded block at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: The same for steps that need many times a block's size in memory.
SMALL_BLOCK_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(1, (1 << 64) - 1, 256, dtype=np.uint64)

#: Bytes inside a word when words end at ASCII white space (blank, tab to carriage return).
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes inside a word made of ASCII letters, digits and any non-ASCII character.
LETTER_OR_DIGIT = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each (one more than texts). A null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into blocks of rows with at most ``limit`` bytes of text, or one row: rows, bytes, offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            end = min(end, row + 60_000)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of each word, and the number of words before each text (one more than texts)."""
    part = inside[data]
    filled = offsets[:-1] < offsets[1:]
    starts, ends = part.copy(), part.copy()
    starts[1:] &= ~part[:-1]
    ends[:-1] &= ~part[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], ends[last] = part[first], part[last]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


@lru_cache(2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``size`` of each."""
    rounded = max(BLOCK_BYTES + 1, size)
    return _power_table(rounded) if rounded == BLOCK_BYTES + 1 else _power_table.__wrapped__(size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (invertible)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; it depends on nothing but these bytes."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` word hashes, text borders ignored."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total *= np.uint64(_BASE)
        total += words[k : k + count]
    return mix(total)


def window_starts(first_words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window that lies within one text, and that text's row."""
    counts = np.maximum(np.diff(first_words) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(rows)) + (first_words[:-1] - before)[rows], rows


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Marks every position that lies in a window of ``width`` beginning at one of ``starts``."""
    begun = np.bincount(starts, minlength=size + 1)
    ended = np.bincount(np.minimum(starts + width, size), minlength=size + 1)
    return np.cumsum(begun - ended)[:size] > 0


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, whose first values ``bounds`` lists (one more than rows)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
