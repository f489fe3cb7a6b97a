"""Texts as ragged numpy arrays: one buffer of bytes with offsets, split and hashed without a loop per word.

Everything works on the UTF-8 bytes of a bounded batch of rows inside one Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; one longer text forms a batch of its own.
BATCH_BYTES = 3 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of at most ``BATCH_BYTES`` of text (at least one row): the slice, its bytes and its row offsets.

    A null text counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        if pa.types.is_string(texts.type):
            wide = np.frombuffer(texts.buffers()[1], np.int32) if len(texts) else np.zeros(1, np.int32)
        else:
            wide = np.frombuffer(texts.buffers()[1], np.int64) if len(texts) else np.zeros(1, np.int64)
        offsets = wide[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        body = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BATCH_BYTES, "right")) - 1)
            yield batch.slice(row, stop - row), data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
            row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of every run of non-white characters, and the offsets of each row's words.

    White space is U+0020 and U+0009 to U+000D.
    """
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_WHITE[data], out=solid[1:-1])
    begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    joined = edges[solid[edges] & solid[edges + 1]]
    begins[joined] = ends[joined] = True
    starts = np.flatnonzero(begins[:-1])
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all 64 bits (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_ODD, -1, 1 << 64)
    ahead, back = np.full(n, _ODD, np.uint64), np.full(n, inverse, np.uint64)
    ahead[0] = back[0] = 1
    return np.cumprod(ahead), np.cumprod(back)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal spans wherever they stand."""
    ahead, back = _powers((BATCH_BYTES << max(0, (len(data) // BATCH_BYTES).bit_length())) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = _BYTE_CODES[data]
    codes *= ahead[: len(data)]
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def sums_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between successive offsets; 0 for an empty row."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
