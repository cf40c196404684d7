"""Splitting text into words and hashing word sequences inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(32)


def words_of(text: str | None, lower: bool = True) -> list[bytes]:
    """UTF-8 words between ASCII white space (space, tab to carriage return).

    Only A-Z are lower-cased. Null text has no words.
    """
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit values that spreads every bit over all others."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX_2
    return values ^ (values >> _SHIFT)


def shingle_hashes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words.

    A shorter sequence is one shingle as a whole; no words give no shingle.
    """
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = len(words) - size + 1
    mixed = each[:runs].copy()
    for k in range(1, size):
        mixed = scramble(mixed) + each[k:k + runs]
    return np.unique(scramble(mixed))
