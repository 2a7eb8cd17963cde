"""Dictionary encoding of 64-bit values, so downstream work runs once per value instead of once per occurrence."""

from __future__ import annotations

import numpy as np

from forecourt.llm.support.arrays import GOLDEN_RATIO_64

_CHUNK_SIZE = 1 << 14
_MOST_SLOT_BITS = 22


def partially_deduplicate(
    values: np.ndarray, ignored_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary array of the values with most duplicates removed, and each value's index into it.

    The lowest `ignored_bits` are shifted out first. Each hash table slot tracks the last value that hashed to it.
    A value not found in its slot is appended again, so a collision costs one extra entry and never merges distinct
    values. Frequent values appear early in the dictionary, which keeps lookups by index in the CPU cache.
    """
    slot_bits = min(max(len(values).bit_length(), 1), _MOST_SLOT_BITS)
    hash_table = np.zeros(1 << slot_bits, np.int32)
    indices = np.empty(len(values), np.int32)
    # Unused slots point to the first value.
    dictionary = np.empty(len(values), np.uint64)
    count = min(len(values), 1)
    dictionary[:count] = values[:count] >> ignored_bits
    for start in range(0, len(values), _CHUNK_SIZE):
        chunk = values[start : start + _CHUNK_SIZE] >> ignored_bits
        slots = (chunk * GOLDEN_RATIO_64 >> 64 - slot_bits).view(np.int64)
        chunk_indices = hash_table.take(
            slots, out=indices[start : start + _CHUNK_SIZE], mode="wrap"
        )
        misses = np.flatnonzero(dictionary.take(chunk_indices, mode="wrap") != chunk)
        chunk_indices[misses] = hash_table[slots[misses]] = np.arange(
            count, count + len(misses), dtype=np.int32
        )
        dictionary[count : count + len(misses)] = chunk[misses]
        count += len(misses)
    return dictionary[:count], indices


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices. Partial deduplication makes the sort much smaller."""
    dictionary, indices = partially_deduplicate(values)
    order = np.argsort(dictionary)
    dictionary = dictionary[order]
    is_new = np.ones(len(order), bool)
    ranks = np.empty(len(order), np.int32)
    np.not_equal(dictionary[1:], dictionary[:-1], out=is_new[1:])
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return dictionary[is_new], ranks.take(indices)


def sum_by_index(indices: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Sum weights by index into an array of length `size`. Unlike `bincount`, this avoids a 64-bit copy of the input."""
    totals = np.zeros(size, np.uint32)
    for start in range(0, len(indices), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        np.add.at(
            totals, indices[chunk].astype(np.intp), weights[chunk].astype(np.uint32)
        )
    return totals
