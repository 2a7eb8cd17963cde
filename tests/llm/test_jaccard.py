"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from forecourt.llm import jaccard
from forecourt.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import documents, apply_random_edits, generate_text


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(2)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *[
            None,
            "",
            " \t\n",
            None,
            "",
            "One  two",
            "one\ttwo",
            "one two three",
            "É a",
            "é a",
            "a b c d e a b c d e",
        ],
        # Boundary case: sharing three of four shingles gives a Jaccard similarity of exactly 0.75.
        *["p q r s t u v", "p q r s t u v w", "k l m n o z", "k l m n o z y"],
        *[
            long_text,
            apply_random_edits(rng, long_text, 500),
            "w" * 5000,
            "w" * 5000,
            "w" * 4999 + "v",
        ],
        *edit_chain,
        *[base] * 30,
        *[apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(150)],
        *[f"{passage} {generate_text(rng, rng.randint(4, 25))}" for _ in range(100)],
        *[" ".join(rng.choices("ab", k=rng.randint(5, 25))) for _ in range(150)],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "words, percent, tuning",
    [
        (5, 75, {}),
        (5, 75, {"crowd": 16, "tile_tokens": 1500, "block_bytes": 40_000}),
        (2, 50, {"crowd": 40}),
    ],
)
def test_components_match_brute_force(spark, no_broadcast, words, percent, tuning):
    docs = [(7 * i - 900, text) for i, text in enumerate(make_edge_case_texts())]
    components_df = jaccard_components(
        documents(spark, docs), shingle_words=words, threshold=percent / 100, **tuning
    )
    assert_same_rows(
        rows_of(components_df),
        brute_force.find_connected_components(docs, words, percent),
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    visit_counts = []
    original_open_groups = jaccard._open_groups
    base = generate_text(rng, 200)

    def spy_open_groups(sets, visited, *args):
        visit_counts.append(visited.count())
        return original_open_groups(sets, visited, *args)

    monkeypatch.setattr(jaccard, "_open_groups", spy_open_groups)
    components_df = jaccard_components(
        documents(spark, [(i, apply_random_edits(rng, base, 1)) for i in range(3000)]),
        crowd=32,
    )
    assert (
        set(rows_of(components_df, "component_id")) == {(0,)} and visit_counts[0] < 300
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(doc_id, "a b") for doc_id in (None, None, 5, 5, 6)] + [
        (6, "c d"),
        (7, "c d"),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    expected = (
        [(None, None)] * 2
        + [(doc_id, 5) for doc_id in (5, 5, 6, 6, 7)]
        + [(8, 8), (9, 9)]
    )
    assert_same_rows(
        rows_of(jaccard_components(docs_df), "doc_id", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(rows_of(deduplicated_df, "doc_id", "text"), rows[:3] + rows[-2:])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
