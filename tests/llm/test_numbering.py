"""Tests for dense ranking with a lossy hash table against sort-based np.unique."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.support import numbering
from forecourt.llm.support.numbering import (
    unique_with_inverse,
    sum_by_index,
    partially_deduplicate,
)

VALUES = st.lists(
    st.sampled_from([0, 1, 2**64 - 1]) | st.integers(0, 2**64 - 1)
).map(np.uint64)


def assert_ranks_match_numpy(values: np.ndarray):
    for actual, expected in zip(
        unique_with_inverse(values), np.unique(values, return_inverse=True), strict=True
    ):
        assert np.array_equal(actual, expected)


@given(VALUES, st.sampled_from([0, 16, 63]))
def test_inverse_indices_reconstruct_values(values, ignored_bits):
    deduplicated, inverse = partially_deduplicate(values, ignored_bits)
    assert np.array_equal(deduplicated[inverse], values >> ignored_bits)


@given(VALUES)
def test_ranks_match_numpy_unique(values):
    assert_ranks_match_numpy(values)


def test_undersized_hash_table_does_not_affect_ranks(monkeypatch):
    monkeypatch.setattr(numbering, "_MOST_SLOT_BITS", 2)
    assert_ranks_match_numpy(
        np.random.default_rng(1).integers(0, 5000, 100_000, np.uint64)
    )


def test_partial_deduplication_removes_most_duplicates():
    deduplicated, _ = partially_deduplicate(
        np.random.default_rng(2).integers(0, 5000, 1_000_000, np.uint64)
    )
    assert len(deduplicated) < 25_000


@pytest.mark.parametrize("dtype", [bool, np.uint32])
def test_sum_by_index_matches_bincount(dtype):
    rng = np.random.default_rng(3)
    indices = rng.integers(0, 900, 50_000, np.int32)
    weights = rng.integers(0, 4, 50_000).astype(dtype)
    assert np.array_equal(
        sum_by_index(indices, weights, 1000), np.bincount(indices, weights, 1000)
    )
