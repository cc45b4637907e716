"""Whole batches of texts as NumPy byte arrays: words, their hashes and shingles.

Spark hands a task its rows in Arrow batches.  The functions here look at the
UTF-8 bytes of many texts at once instead of looping over words in Python.
Batches are cut into runs of about ``RUN_BYTES`` so that temporary arrays stay
small whatever the batch size; only a single text longer than that makes a
longer run.

Words and shingles are known by 64-bit hashes with fixed constants, equal on
every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text begins and ends; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = RUN_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows with about ``most`` bytes of text: the rows, their bytes and text offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        i, n = 0, batch.num_rows
        while i < n:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
            yield batch.slice(i, j - i), data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            i = j


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes within each text, and each text's first run."""
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(inside)]] = False
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(1 << bits, x, np.uint64) for x in (_BASE, _BASE_INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    up, down = _powers(max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words between white space, and each text's first word."""
    starts, ends, first = spans(~SPACE[data], offsets)
    return span_hashes(LOWER[data], starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and each text's first shingle.

    A text with fewer words gives its whole word sequence as one shingle, a
    text without words gives none.
    """
    count = np.diff(first)
    count = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], count)
    end = np.repeat(first[1:], count)
    out = np.zeros(len(at), np.uint64)
    for j in range(size):
        here = at + j
        inside = here < end
        out = out * np.uint64(_BASE) + np.where(inside, hashes[np.where(inside, here, at)], np.uint64(j))
    return mix(out), bounds


def batches_of(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch with the given columns in the schema's order and types."""
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type) for f in schema],
        schema=schema,
    )
