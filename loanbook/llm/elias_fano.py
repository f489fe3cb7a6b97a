"""Elias-Fano code of a rising sequence of whole numbers: about 2 + log2(range / count) bits each.

The low bits of every value stand in a packed array.  The high bits are written in unary: value i
sets bit (high part + i), so the i-th set bit gives the value back.  A count of set bits per block
of 512 finds that bit without a scan.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qqB7x")
_BLOCK = 512


class EliasFano:
    def __init__(self, n: int, base: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.base, self.low_bits, self._low, self._high = n, base, low_bits, low, high
        bits = np.bitwise_count(high.reshape(-1, _BLOCK // 8)).sum(axis=1, dtype=np.int64)
        self._before = (np.cumsum(bits) - bits).astype(np.uint32 if n < 1 << 32 else np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` must not fall; repeated values are fine."""
        n = len(values)
        base = int(values[0]) if n else 0
        rest = values.astype(np.int64).view(np.uint64) - np.uint64(base & (1 << 64) - 1)
        low_bits = max(0, ((int(rest[-1]) + 1) // n).bit_length() - 1) if n else 0
        bits = np.empty((n, low_bits), np.uint8)
        for place in range(low_bits):
            bits[:, place] = (rest >> np.uint64(place)) & np.uint64(1)
        low = np.packbits(bits.reshape(-1), bitorder="little")
        at = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(-(-(int(at[-1]) + 1 if n else 0) // _BLOCK) * _BLOCK, np.uint8)
        high[at] = 1
        return cls(n, base, low_bits, low, np.packbits(high, bitorder="little"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        index = np.asarray(index, np.int64)
        if not len(index):
            return np.zeros(0, np.int64)
        block = np.searchsorted(self._before, index, "right") - 1
        distinct, back = np.unique(block, return_inverse=True)
        ones = np.unpackbits(self._high.reshape(-1, _BLOCK // 8)[distinct], axis=1, bitorder="little")
        at = np.flatnonzero(ones)
        first = np.searchsorted(at, np.arange(len(distinct)) * _BLOCK)
        found = at[first[back] + index - self._before[block]]
        high = found % _BLOCK + block * _BLOCK - index
        place = index[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self._low[place >> 3] >> (place & 7).astype(np.uint8)) & 1
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        value = (high.astype(np.uint64) << np.uint64(self.low_bits)) + low + np.uint64(self.base & (1 << 64) - 1)
        return value.view(np.int64)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.n, self.base, self.low_bits) + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        n, base, low_bits = _HEAD.unpack_from(raw)
        body = np.frombuffer(raw, np.uint8, offset=_HEAD.size)
        cut = -(-n * low_bits // 8)
        return cls(n, base, low_bits, body[:cut], body[cut:])
