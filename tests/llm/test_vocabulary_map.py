"""Tests for vocabulary mapping against a dense count matrix. All texts and vectors are synthetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from forecourt.llm.token_alignment import align_tokenizers
from forecourt.llm.vocabulary_map import transfer_embeddings, compute_alignment_shares
from tests.builders import table
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import documents, generate_text

PAIRS_SCHEMA = "a_id bigint, b_id bigint, documents bigint"
VECTORS_SCHEMA = "token_id bigint, vector array<double>"


def test_best_matches_include_ties_in_both_directions(spark):
    pairs_df = table(
        spark, [(1, 10, 2), (1, 11, 2), (1, 12, 1), (2, 10, 6)], PAIRS_SCHEMA
    )
    expected_a = [
        (1, 10, 2, 0.4, True),
        (1, 11, 2, 0.4, True),
        (1, 12, 1, 0.2, False),
        (2, 10, 6, 1.0, True),
    ]
    expected_b = [
        (1, 10, 2, 0.25, False),
        (1, 11, 2, 1.0, True),
        (1, 12, 1, 1.0, True),
        (2, 10, 6, 0.75, True),
    ]
    assert_same_rows(rows_of(compute_alignment_shares(pairs_df)), expected_a)
    assert_same_rows(rows_of(compute_alignment_shares(pairs_df, "b_id")), expected_b)
    assert compute_alignment_shares(pairs_df.limit(0)).count() == 0


def test_transferred_embeddings_match_dense_matrix_product(spark, no_broadcast):
    tokenizer_paths = [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]
    rng = random.Random(8)
    pairs_df = align_tokenizers(
        documents(
            spark, [(doc_id, generate_text(rng, 20, "bb")) for doc_id in range(30)]
        ),
        *tokenizer_paths,
    ).pairs
    *ids, counts = np.array(rows_of(pairs_df)).T
    (a_ids, row_indices), (b_ids, col_indices) = (
        np.unique(side, return_inverse=True) for side in ids
    )
    count_matrix = np.zeros((len(a_ids), len(b_ids)))
    count_matrix[row_indices, col_indices] = counts

    for target_col, target_ids, source_ids, weights in (
        ("a_id", a_ids, b_ids, count_matrix),
        ("b_id", b_ids, a_ids, count_matrix.T),
    ):
        embeddings = np.random.default_rng(0).normal(size=(len(source_ids), 12))
        transferred = dict(
            rows_of(
                transfer_embeddings(
                    pairs_df,
                    table(
                        spark,
                        zip(source_ids.tolist(), embeddings.tolist()),
                        VECTORS_SCHEMA,
                    ),
                    target_col,
                )
            )
        )
        assert sorted(transferred) == target_ids.tolist()
        assert np.array(
            [transferred[token_id] for token_id in target_ids]
        ) == pytest.approx(weights @ embeddings / weights.sum(1, keepdims=True))


def test_ignores_missing_vectors_and_null_elements(spark):
    pairs_df = table(
        spark,
        [(1, 10, 3), (1, 11, 1), (1, 12, 50), (2, 12, 1), (3, 13, 1)],
        PAIRS_SCHEMA,
    )
    embeddings = [
        (10, [1.0, None, None]),
        (11, [5.0, 2.0, None]),
        (12, None),
        (None, [9.0, 9.0, 9.0]),
    ]
    assert rows_of(
        transfer_embeddings(pairs_df, documents(spark, embeddings, VECTORS_SCHEMA))
    ) == [(1, [2.0, 2.0, None])]
    assert transfer_embeddings(pairs_df, table(spark, [], VECTORS_SCHEMA)).count() == 0
