"""Sets of word shingles of whole texts, as sorted 64-bit hashes in ragged arrays."""

from __future__ import annotations

import numpy as np

from loanbook.llm.ragged import mix, span_hashes, word_bounds

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the offsets of the texts in that array.

    A-Z count as a-z.  A shingle is ``size`` successive words; a text with fewer words is one shingle as a
    whole, and one without words has none.
    """
    starts, ends, words = word_bounds(data, offsets)
    codes = span_hashes(_LOWER[data], starts, ends)
    count = np.diff(words)
    shingles = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.repeat(words[:-1] - np.cumsum(shingles) + shingles, shingles) + np.arange(int(shingles.sum()))
    width = np.repeat(np.minimum(count, size), shingles)
    padded = np.concatenate([codes, np.zeros(size, np.uint64)])
    hashes, power = width.astype(np.uint64), 1
    for i in range(size):
        power = power * _STEP % (1 << 64)
        hashes += np.where(width > i, padded[first + i], np.uint64(0)) * np.uint64(power)
    hashes = mix(hashes)
    edges = np.append(0, np.cumsum(shingles))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[edges[:-1][shingles > 0]] = True
    total = np.append(0, np.cumsum(keep))
    return hashes[keep], total[edges]
