"""A blocked Bloom filter for 64-bit keys. Each key maps to a single word, so a probe is one memory read."""

from __future__ import annotations

import numpy as np

from keyloom.llm.arrays import mix64

_BITS_PER_KEY = 5
_N_PATTERNS = 1 << 13


def _generate_patterns() -> np.ndarray:
    bit_positions = mix64(
        np.arange(1, _N_PATTERNS * _BITS_PER_KEY + 1, dtype=np.uint64)
    ) % np.uint64(64)
    return np.bitwise_or.reduce(
        np.uint64(1) << bit_positions.reshape(_N_PATTERNS, _BITS_PER_KEY), axis=1
    )


_PATTERNS = _generate_patterns()


def places(
    keys: np.ndarray, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key in a filter of ``n_words`` words."""
    hashes = mix64(keys)
    word_indices = (hashes >> np.uint64(32)).view(np.int64) * n_words >> 32
    return word_indices, _PATTERNS[hashes.view(np.int64) & _N_PATTERNS - 1]


def add(bits: np.ndarray, keys: np.ndarray) -> None:
    """Insert keys into the filter ``bits`` in place."""
    np.bitwise_or.at(bits, *places(keys, len(bits)))


def holds(
    bits: np.ndarray,
    keys: np.ndarray,
    start: int | np.ndarray,
    n_words: int | np.ndarray,
) -> np.ndarray:
    """Return a mask of keys that may be in the filter ``bits[start:start + n_words]``, with no false negatives."""
    word_indices, patterns = places(keys, n_words)
    return bits[start + word_indices] & patterns == patterns
