"""Whole Arrow text columns as flat bytes, words and rolling hashes.

The Python stages of this package work on a column's buffers with NumPy, so no step loops
over words. Long columns are taken in slices of whole documents, which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so each has an inverse modulo 2**64
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as (UTF-8 bytes, document offsets); a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents that hold at most ``limit`` bytes (or one longer document)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def text_slices(column: pa.Array | pa.ChunkedArray,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first document, last document, bytes, offsets) of each slice of a string column."""
    data, offsets = flat_text(column)
    for first, last in slices(offsets, limit):
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) byte positions of every word, and each document's first word.

    A word is a run of bytes outside ``breaks``; it never crosses a document's end. The last
    array has one entry more than there are documents.
    """
    n = len(data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(breaks[data], out=inside[:n])
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(n: int, lane: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a lane's base and of its inverse, up to exponent ``n``."""
    if lane not in _POWERS or len(_POWERS[lane][0]) <= n:
        base, size = _BASES[lane], max(n + 1, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, b, np.uint64)
            row[0] = 1
            both.append(np.cumprod(row, dtype=np.uint64))
        if size > 2 * SLICE_BYTES:  # for one very long text; not worth keeping
            return both[0], both[1]
        _POWERS[lane] = (both[0], both[1])
    return _POWERS[lane]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, equal for equal spans anywhere.

    ``values`` are bytes or 64-bit codes. The two lanes are independent hashes.
    """
    codes = _BYTE_CODES[values] if values.dtype == np.uint8 else values
    up, down = _powers(len(codes), lane)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def window_starts(first_word: np.ndarray, size: int) -> np.ndarray:
    """True at each word that starts a window of ``size`` words inside its document."""
    n = int(first_word[-1])
    left = np.repeat(first_word[1:], np.diff(first_word)) - np.arange(n)
    return left >= size


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return h.view(np.int64)


def gram_hashes(values: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """The hash of every run of ``size`` values, as ``span_hashes`` gives it."""
    codes = _BYTE_CODES[values] if values.dtype == np.uint8 else values
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(codes), lane)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:len(codes) - size + 1])
