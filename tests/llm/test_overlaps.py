"""Tests that overlaps computed from deltas against a core set match direct set intersection."""

from __future__ import annotations

import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st

from forecourt.llm.support.arrays import lengths_to_offsets
from forecourt.llm.support.overlaps import OverlapIndex

SETS = st.sets(st.integers(0, 12))


@given(st.lists(SETS), SETS)
@example([], {1})
@example([{1, 2}] * 3, set())
@example([{1}, {2}, set()], {1, 2, 3})
def test_overlaps_match_intersection_sizes(members, query):
    vocabulary, token_ids = np.unique(
        [token for member in members for token in member], return_inverse=True
    )
    index = OverlapIndex(
        token_ids, lengths_to_offsets(np.int64([len(member) for member in members]))
    )
    actual = index.overlaps(np.flatnonzero(np.isin(vocabulary, list(query))))
    assert actual.tolist() == [len(member & query) for member in members]
