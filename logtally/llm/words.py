"""Words and word shingles of a text, as 64-bit hashes in NumPy arrays.

A word is a maximal run of characters other than ASCII white space, with the
letters A-Z lower-cased and every other character kept.
"""

from __future__ import annotations

import numpy as np
import xxhash

from logtally._shipping import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE_WORDS = 5
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def words(text: str | None) -> list[bytes]:
    """Words of ``text`` in order, as UTF-8; none for a null or blank text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(_MIX[0])
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(_MIX[1])
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; a shorter text is one shingle, an empty one none."""
    n = len(hashes)
    if n == 0:
        return hashes
    k = min(size, n)
    out = np.full(n - k + 1, k, np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(_MIX[2]) + hashes[i : n - k + 1 + i])
    return out


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in order, made from runs of half the length; a shorter text has none."""
    if len(hashes) < size:
        return hashes[:0]
    out, k = hashes, 1
    while 2 * k <= size:
        out = mix(out[:-k] * np.uint64(_MIX[2]) + out[k:])
        k *= 2
    n = len(hashes) - size + 1
    return mix(out[:n] * np.uint64(_MIX[2]) + out[size - k :])


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingles(word_hashes(words(text)), size))
