"""Exact intersection sizes between one set and many similar sets. Cost scales with their differences, not their sizes."""

from __future__ import annotations

import numpy as np

from forecourt.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)


class OverlapIndex:
    """Inverted index of token sets, keyed by their differences from the core: the tokens in a majority of the sets.

    A set's differences are the core tokens it is missing and the non-core tokens it contains. A query's overlap with
    a member set is the member's core token count, minus the core tokens missing from the query, plus their shared
    differences. The index never has more entries than the total number of tokens in the member sets.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        """Build the index. `tokens` are indices into the union of all sets and must be unique within each set."""
        set_ids = offsets_to_group_ids(offsets)
        num_sets = len(offsets) - 1
        self._is_core = 2 * np.bincount(tokens) > num_sets
        self._core, self._place_in_core = (
            np.flatnonzero(self._is_core),
            np.cumsum(self._is_core) - 1,
        )
        in_core = self._is_core[tokens]
        is_missing = np.ones((num_sets, len(self._core)), bool)
        is_missing[set_ids[in_core], self._place_in_core[tokens[in_core]]] = False
        incomplete_set_ids, missing_core_indices = np.nonzero(is_missing)
        self._core_shares = len(self._core) - np.bincount(
            incomplete_set_ids, minlength=num_sets
        )

        diff_tokens = np.concatenate(
            [tokens[~in_core], self._core[missing_core_indices]]
        )
        self._members = np.concatenate([set_ids[~in_core], incomplete_set_ids])[
            np.argsort(diff_tokens)
        ]
        self._lengths = np.bincount(diff_tokens, minlength=len(self._is_core))
        self._starts = lengths_to_offsets(self._lengths)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member set's intersection size with `tokens`, which must be unique indices into the union."""
        in_core = self._is_core[tokens]
        missing_tokens = np.delete(self._core, self._place_in_core[tokens[in_core]])
        diff_tokens = np.concatenate([tokens[~in_core], missing_tokens])
        postings = self._members[
            concat_ranges(self._starts[diff_tokens], self._lengths[diff_tokens])
        ]
        return (
            self._core_shares
            - len(missing_tokens)
            + np.bincount(postings, minlength=len(self._core_shares))
        )
