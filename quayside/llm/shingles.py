"""Sets of word shingles as 64-bit values."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

ODD = [np.uint64(value) for value in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones different."""
    values = (values ^ (values >> np.uint64(30))) * ODD[1]
    values = (values ^ (values >> np.uint64(27))) * ODD[2]
    return values ^ (values >> np.uint64(31))


def shingles(text: str, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; a text with fewer words is one run, one without words has none.

    Words lie between ASCII white space, and A-Z count as small letters.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        runs = mixed(runs * ODD[0] + hashed[at:len(words) - size + 1 + at])
    return np.unique(runs)
