"""Data skew tests: blocks stay balanced and results stay correct when one id or row makes up a third of a corpus."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from forecourt.llm.jaccard import drop_near_duplicates, jaccard_components
from forecourt.llm.lm_scoring import score_texts
from forecourt.llm.suffix_dedup import remove_duplicate_substrings
from forecourt.llm.support import blocks
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import documents, apply_random_edits, generate_text

HOT_ROWS = {
    "one id": lambda rng: [(7, generate_text(rng, 20)) for _ in range(1000)],
    "one row": lambda rng: [(7, generate_text(rng, 20))] * 1000,
    "one text without an id": lambda rng: [(None, generate_text(rng, 20))] * 1000,
    "nulls": lambda rng: [(None, None)] * 1000,
}


@pytest.mark.parametrize("hot", HOT_ROWS)
def test_blocks_are_balanced_and_independent_of_partitioning(spark, monkeypatch, hot):
    monkeypatch.setattr(blocks, "_DEALERS", 4)
    rng = random.Random(19)
    rows = [
        *enumerate(generate_text(rng, 20) for _ in range(2000)),
        *HOT_ROWS[hot](rng),
    ]
    docs_df = documents(spark, rows).select("doc_id", "text")
    assigned_rows, repartitioned_rows = (
        rows_of(
            blocks.assign_blocks(
                docs_df.repartition(n), 30, blocks.measure_corpus_size(docs_df)
            )
        )
        for n in (2, 5)
    )
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows) and Counter(
        assigned_rows
    ) == Counter(repartitioned_rows)
    assert max(Counter(row[2] for row in assigned_rows).values()) < 1.5 * len(rows) / 30


def test_operators_preserve_duplicate_rows_of_hot_ids(spark):
    rng = random.Random(20)
    texts = [generate_text(rng, 60) for _ in range(60)]
    rows = [
        *enumerate(texts),
        *[(70, texts[3])] * 30,
        *[(None, texts[4])] * 20,
        (5, apply_random_edits(rng, texts[5], 1)),
    ]
    docs_df = documents(spark, rows)
    block_options = {"block_bytes": 4000}

    assert_same_rows(
        rows_of(remove_duplicate_substrings(docs_df, **block_options)),
        brute_force.remove_repeated_spans(rows),
    )
    scored_df = score_texts(docs_df, docs_df["doc_id"] == 9, **block_options)
    base_scores = rows_of(
        scored_df,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    assert_same_rows(
        base_scores, brute_force.score_with_word_model(rows, lambda doc_id: doc_id == 9)
    )
    components = rows_of(
        jaccard_components(docs_df, **block_options), "doc_id", "component_id"
    )
    assert_same_rows(
        components, [(doc_id, 3 if doc_id == 70 else doc_id) for doc_id, _ in rows]
    )


def test_drop_near_duplicates_keeps_one_row_per_hot_id(spark, no_broadcast):
    hot_rows = [(1, f"text {i:03}") for i in range(100)]
    other_rows = [(2, "a"), *[(None, "b")] * 100]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*reversed(hot_rows), *other_rows, *[(3, "a")] * 100])
    )
    assert_same_rows(
        rows_of(deduplicated_df, "doc_id", "text"), [hot_rows[0], *other_rows]
    )
