"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.bwt import compute_bounded_lcp, build_suffix_array
from forecourt.llm.suffix_dedup import remove_duplicate_substrings
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import documents, apply_random_edits, generate_text

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"abab", b"\0", b"\xff" * 9]), min_size=1, max_size=40
).map(b"".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(text=REPETITIVE_BYTES | st.binary(min_size=1), limit=st.integers(1, 20))
def test_bounded_lcp_matches_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    cyclic_text = text * (limit + 1)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [cyclic_text[start : start + limit] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_bounded_lcp(data[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


def make_edge_case_docs() -> list[tuple]:
    rng = random.Random(4)
    passage = generate_text(rng, 40, "cc")
    long_text = generate_text(rng, 12_000)
    fifty_chars = "".join(map(chr, range(48, 98)))
    texts = [
        *[
            None,
            "",
            "short",
            "short",
            fifty_chars,
            f"<{fifty_chars}>",
            fifty_chars[:49],
            fifty_chars[1:],
        ],
        *[
            fifty_chars[::-1][:25],
            fifty_chars[::-1][25:],
            fifty_chars[::-1],
            "é" + "日" * 20,
            "ĩ" + "日" * 20,
            "a" * 40_000,
            "a" * 70,
        ],
        *[long_text, apply_random_edits(rng, long_text, 600), f"{passage}\n" * 30],
        *[
            f"{generate_text(rng, rng.randint(0, 9))} {passage} {generate_text(rng, rng.randint(0, 9))}"
            for _ in range(150)
        ],
        *[
            "".join(rng.choices("ab", [12, 1], k=rng.randint(30, 200)))
            for _ in range(60)
        ],
    ]
    doc_ids = rng.sample(range(-(10**12), 10**12), len(texts))
    other_passage = generate_text(rng, 30, "bb")
    null_or_duplicate_id_rows = [
        (None, passage),
        (None, passage),
        (None, other_passage[::-1]),
        (7, other_passage),
        (7, other_passage),
        (7, f"{other_passage}!{passage}"),
    ]
    return [*zip(doc_ids, texts), *null_or_duplicate_id_rows]


@pytest.mark.parametrize(
    "length, tuning",
    [
        (50, {}),
        (50, {"part_bytes": 4000, "block_bytes": 30_000}),
        (11, {"part_bytes": 30_000}),
    ],
)
def test_substring_deduplication_matches_brute_force(
    spark, no_broadcast, length, tuning
):
    docs = make_edge_case_docs()
    result_df = remove_duplicate_substrings(
        documents(spark, docs), min_length=length, **tuning
    )
    assert_same_rows(
        rows_of(result_df), brute_force.remove_repeated_spans(docs, length)
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_text(spark, docs):
    assert_same_rows(
        rows_of(remove_duplicate_substrings(documents(spark, docs))),
        brute_force.remove_repeated_spans(docs),
    )
