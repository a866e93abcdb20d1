"""Words of a text as NumPy arrays of hashes, and hashes and extremes over runs of them.

Every function takes one whole text or one array and keeps no state, so it
runs in any task and again after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from xxhash import xxh64_intdigest


def ascii_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case; none for a null text."""
    return (text or "").encode().lower().split()


def hash_words(words: Iterable[bytes], n: int) -> np.ndarray:
    """One 64-bit hash for each of the ``n`` words."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring hashes, equal for equal runs.

    The values must themselves be well mixed, as hashes of words are.

    Runs of 1, 2, 4, ... values are hashed from their halves, and the run
    asked for from those of its binary digits, so the work per value grows
    with the logarithm of ``size``.
    """
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, width, block = np.zeros(n, np.uint64), 0, 1, values
    while width <= size:
        if size & width:
            total = mix(total * np.uint64(3) + block[done : done + n])
            done += width
        if 2 * width <= size:
            block = mix(block[:-width] * np.uint64(5) + block[width:])
        width *= 2
    return total


def sliding(values: np.ndarray, size: int, extreme: Callable) -> np.ndarray:
    """``extreme`` (``np.minimum`` or ``np.maximum``) of each run of ``size`` values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = extreme(values[:-step], values[step:])
        have += step
    return values
