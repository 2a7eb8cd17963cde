"""Longest common prefix (LCP) array construction from the Burrows-Wheeler transform (Beller et al., 2013)."""

from __future__ import annotations

import math

import numpy as np

from forecourt.llm.support.arrays import (
    argsort_hashes,
    offsets_to_group_ids,
    concat_ranges,
    find_run_offsets,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first `depth` bytes of each suffix, treating the data as cyclic.

    Backward extension is exact on this ordering for all strings of up to `depth` bytes.
    """
    ranks = (
        (np.cumsum(np.bincount(data, minlength=256) > 0) - 1)
        .astype(np.uint64)
        .take(data)
    )
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(
            max((64 - len(data).bit_length()) // rank_bits, 2),
            math.ceil(depth / prefix_length),
        )
        keys = np.zeros_like(ranks)
        for i in range(ranks_per_key):
            keys |= np.roll(ranks, -i * prefix_length) << (64 - (i + 1) * rank_bits)
        suffix_array = argsort_hashes(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = offsets_to_group_ids(find_run_offsets(keys[suffix_array]))


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length in bytes between each sorted suffix and its predecessor, capped at `max_lcp`.

    Suffixes that share a prefix form an interval. Each interval is extended backwards, breadth-first,
    by every byte that precedes one of its suffixes. The LCP is n at a boundary first reached by the end
    of an interval for an (n + 1)-byte prefix. Intervals whose end already has an LCP value are pruned.
    """
    inverse_lf = np.argsort(bwt, kind="stable")
    symbol_offsets = find_run_offsets(bwt[inverse_lf])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, len(bwt)), np.int32)
    lf_mapping[inverse_lf] = np.arange(len(bwt))
    prev_occurrence[inverse_lf], next_occurrence[inverse_lf] = np.roll(
        inverse_lf, 1
    ), np.roll(inverse_lf, -1)
    (
        prev_occurrence[inverse_lf[symbol_offsets[:-1]]],
        next_occurrence[inverse_lf[symbol_offsets[1:] - 1]],
    ) = -1, len(bwt)

    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[symbol_offsets] = 0
    starts = symbol_offsets[:-1]
    ends = symbol_offsets[1:]
    for length in range(1, max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # Within an interval, a byte's first and last occurrences map to the bounds of the extended interval.
        first_occurrences = rows[prev_occurrence.take(rows) < np.repeat(starts, widths)]
        last_occurrences = rows[next_occurrence.take(rows) >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping.take(first_occurrences))
        ends = np.sort(lf_mapping.take(last_occurrences)) + 1
        is_unvisited = lcp.take(ends) == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = length
    return lcp[:-1]
