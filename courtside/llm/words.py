"""Words and word shingles of whole Arrow text columns, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These are single bytes in UTF-8, so words are
found and hashed on the raw bytes of a batch, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODE = _BYTE_CODE[_LOWER]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _ODD, np.uint64)
    down = np.full(n + 1, pow(_ODD, -1, 1 << 64), np.uint64)
    down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets): runs of whole texts of about ``max_bytes``.

    Null texts count as empty. A text longer than the limit comes alone.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it."""
    inside = ~_IS_SPACE[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[: len(data)] = inside, inside
    before[offsets[:-1]] = False  # a word never runs from one text into the next
    ends_here = after[1:].copy()
    ends_here[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (A-Z lower-cased if ``lower``), and each text's first word."""
    starts, ends, firsts = word_bounds(data, offsets)
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODE if lower else _BYTE_CODE)[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), firsts


def shingle_runs(column: pa.Array, width: int = 5, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, bounds): the ``width``-word shingles of some texts, in text order.

    Text ``first row + i`` has the hashes from bounds[i] to bounds[i + 1]. A text
    with fewer words has its whole sequence as one shingle; one without words
    has none.
    """
    factors = mix(np.arange(11, 11 + width, dtype=np.uint64)) | np.uint64(1)
    for first, _, data, offsets in text_chunks(column, max_bytes):
        words, firsts = word_hashes(data, offsets)
        padded = np.concatenate((words, np.zeros(width, np.uint64)))
        rolled = np.zeros(len(words), np.uint64)
        for j, factor in enumerate(factors):
            rolled += padded[j : j + len(words)] * factor
        sizes = np.diff(firsts)
        counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
        bounds = np.concatenate(([0], np.cumsum(counts)))
        flat = rolled[np.arange(bounds[-1]) - np.repeat(bounds[:-1] - firsts[:-1], counts)]
        for i in np.flatnonzero((sizes > 0) & (sizes < width)):
            flat[bounds[i]] = (words[firsts[i] : firsts[i + 1]] * factors[: sizes[i]]).sum(dtype=np.uint64) + np.uint64(sizes[i])
        yield first, mix(flat), bounds


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct shingle hashes) for every text of the column."""
    for first, hashes, bounds in shingle_runs(column, width):
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), first):
            found = np.sort(hashes[a:b])
            yield row, found[np.concatenate(([True], found[1:] != found[:-1]))] if b > a else found
