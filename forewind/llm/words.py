"""Words and shingles of many texts at once, on the UTF-8 bytes Arrow hands over.

A column of texts arrives as one byte buffer with offsets. Words, their hashes
and the hashes of word runs come from a few numpy passes over that buffer, so
the cost per text stays small. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
RUN_FACTORS = _rng.integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# Bytes of words split at space, tab, newline, vertical tab, form feed and return.
SPACED = np.ones(256, bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: (rows, bytes, offsets)."""
    data, at = buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield slice(first, last), data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def find_words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray = SPACED):
    """Start and end byte of each word, and the first word of each text (one
    more at the end). Words never reach across texts."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """A 64-bit hash of each byte range; ``LOWER_VALUES`` ignores the case of A-Z."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def hash_runs(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words of each text, and the first
    run of each text (one more at the end)."""
    n = max(0, len(hashes) - length + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(length):
        runs += hashes[k:k + n] * RUN_FACTORS[k]
    per_text = np.maximum(np.diff(first) - length + 1, 0)
    at = np.concatenate(([0], np.cumsum(per_text)))
    take = np.repeat(first[:-1] - at[:-1], per_text) + np.arange(at[-1])
    return mix(runs[take]), at


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text. A text with fewer
    than ``length`` words has its whole word sequence as one shingle; a text
    without words has none."""
    for rows, data, at in chunks(texts):
        starts, ends, first = find_words(data, at)
        hashes = hash_words(data, starts, ends)
        runs, begin = hash_runs(hashes, first, length)
        for k in range(rows.stop - rows.start):
            n = first[k + 1] - first[k]
            if n >= length:
                yield rows.start + k, np.unique(runs[begin[k]:begin[k + 1]])
            elif n:
                whole = (hashes[first[k]:first[k + 1]] * RUN_FACTORS[:n]).sum(dtype=np.uint64)
                yield rows.start + k, mix(np.array([whole + np.uint64(n)], np.uint64))
            else:
                yield rows.start + k, np.zeros(0, np.uint64)
