"""Utilities for converting Arrow text columns to flat NumPy arrays of bytes, word hashes and n-gram hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Base for polynomial hashes modulo 2^64. It is odd, so it has a modular inverse.
HASH_BASE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONGEST_VECTORISED_SPAN = 128


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Return a translation table that lowercases A-Z and maps the separators to spaces."""
    separators = bytes(separators)
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Tokenization modes: split on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``chunk_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        starts = flatten_bytes(batch["text"])[1][:-1]
        for start_row, end_row in pairwise(
            [*find_run_starts(starts // chunk_bytes).tolist(), len(batch)]
        ):
            yield batch.slice(start_row, end_row - start_row)
    # Spark reuses the worker for later tasks, so release memory that the allocators would otherwise retain.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and its row offsets."""
    _, offsets, data = column.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, column.offset + len(column) + 1)[
        column.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list column and its row offsets."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose row ``i`` contains ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` contains the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive groups of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash the non-empty spans ``data[start:start + size]`` in 8-byte steps, vectorised across spans."""
    windows = sliding_uint64(data)
    hashes = mix64(
        sizes.astype(np.uint64) * np.uint64(HASH_BASE)
        ^ windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONGEST_VECTORISED_SPAN, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def find_word_spans(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes, the start and size of each word in them, and the per-text word offsets."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != ord(" ")
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return normalized, starts, sizes, np.searchsorted(starts, offsets)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the per-text word offsets."""
    normalized, starts, sizes, offsets = find_word_spans(texts, translation_table)
    return hash_spans(normalized, starts, sizes), offsets


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Karp-Rabin hash of the n-gram starting at each word, and the number of words left in its text.

    Each hash covers ``width`` words, or only the remaining words near the end of a text.
    """
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_hashes))
    ngrams = word_hashes.copy()
    for step in range(1, min(width, len(word_hashes))):
        np.copyto(
            ngrams[:-step],
            ngrams[:-step] * np.uint64(HASH_BASE) + word_hashes[step:],
            where=remaining[:-step] > step,
        )
    return ngrams, remaining
