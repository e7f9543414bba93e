"""Vectorized work on the UTF-8 bytes of a text column.

Arrow hands a batch of texts over as one byte buffer with offsets.  These
helpers find and hash the words of all texts of a batch at once with numpy,
without making a Python object for each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_factors = np.ones(1, np.uint64)


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string column and each row's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    large = column.type in (pa.large_string(), pa.large_binary())
    kind = np.int64 if large else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES):
    """Yield (first, last) row ranges of about ``size`` bytes; a longer row is alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def byte_class(inside: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(inside, np.uint8)] = True
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``word_bytes``; runs end with their row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def place_factors(count: int) -> np.ndarray:
    """An odd factor for each place in a word, kept for later calls.

    Powers of one number would make some regular words collide.
    """
    global _factors
    if len(_factors) < count:
        _factors = mix(np.arange(1, 2 * max(512, count) + 1, dtype=np.uint64)) | np.uint64(1)
    return _factors[:count]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the ascending, disjoint byte ranges."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    if lengths.sum() == ends[-1] - starts[0]:
        own = data[starts[0]:ends[-1]]
    else:
        own = data[within + np.repeat(starts, lengths)]
    terms = _CODES[own] * place_factors(int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def hash_windows(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each window of ``length`` consecutive values.

    Hashes of windows twice as long come from two shorter ones, so the work
    grows with the logarithm of the length.
    """
    if len(values) < length:
        return np.zeros(0, np.uint64)
    total, done = None, 0
    part, size = values, 1
    while True:
        if length & size:
            if total is None:
                total = part
            else:
                count = len(part) - done
                total = part[:count] * _power(done) + total[size:size + count]
            done += size
        if done == length:
            return mix(total[:len(values) - length + 1])
        part, size = part[:-size] * _power(size) + part[size:], 2 * size


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_FACTOR), exponent, 1 << 64))


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each ``length`` consecutive values.

    Minima of hashes crowd near zero; ``mix`` spreads them again.
    """
    size = 1
    while 2 * size <= length:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - length + size], values[length - size:]) if length > size else values


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
