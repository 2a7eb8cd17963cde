"""Tests for the factorization machine and the quality classifier's held-out accuracy. All texts are synthetic."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import quality_classifier, queries
from forecourt.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit,
    probabilities,
)
from forecourt.llm.quality_classifier import score_quality, train_quality_model
from tests.builders import table
from tests.comparison import rows_of, run_sql
from tests.llm.corpus import DOCUMENTS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=50), rng.normal(0, 0.3, (4, 50)))
    rows = SparseRows(
        rng.integers(50, size=40), rng.normal(size=40), np.array([0, 0, 1, 3, 40])
    )
    for row_index, actual in enumerate(probabilities(model, rows)):
        features = list(zip(*rows.take(np.array([row_index]))[:2]))
        logit = model.bias + sum(
            model.weights[index] * value for index, value in features
        )
        for (i, x), (j, y) in combinations(features, 2):
            logit += model.factors[:, i] @ model.factors[:, j] * x * y
        assert actual == pytest.approx(1 / (1 + math.exp(-logit)))


def test_learns_interaction_between_words_and_metadata(spark):
    """Each source is high quality in one language and low quality in the other, which a linear model cannot learn."""
    rng = random.Random(2)
    strata = [(rng.choice(["aa", "bb"]), rng.choice(["aa", "bb"])) for _ in range(900)]
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang, source)
        for doc_id, (lang, source) in enumerate(strata)
    ]
    labels_df = table(
        spark,
        [
            (doc_id, int(lang == source))
            for doc_id, (lang, source) in enumerate(strata[:600])
        ],
        LABELS_SCHEMA,
    )
    docs_df = documents(spark, rows, DOCUMENTS)
    scored_df = score_quality(
        docs_df.filter("doc_id >= 600"),
        train_quality_model(docs_df, labels_df, metadata=["source"]),
    )
    assert scored_df.filter("(score > 0.5) = (lang = source)").count() == 300


def test_edge_case_rows_are_scored_independently(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "?",
        generate_text(rng, 200_000),
        "SPAM!! " * 50,
        *[generate_text(rng, 80) for _ in range(20)],
    ]
    rows = [*enumerate(texts), (None, texts[6]), (6, texts[6])]
    labels = [
        (None, 0),
        (6, None),
        (7, 0),
        (7, 1),
        (99, 0),
        *[(doc_id, int(doc_id == 4 or doc_id > 5)) for doc_id in range(26)],
    ]
    docs_df = documents(spark, rows).withColumn(
        "year", F.when(F.col("doc_id") == 9, 2020)
    )
    model = train_quality_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), metadata=["year", "a.b"]
    )
    scored_df = score_quality(docs_df, model)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)
    actual = rows_of(scored_df, "text", "score")
    scores = dict(actual)
    assert (
        len(actual) == len(rows)
        and len(set(actual)) == len(texts)
        and all(0 <= score <= 1 for score in scores.values())
    )
    assert (
        scores[None] == scores[""] < 0.5 and scores[texts[5]] < 0.5 < scores[texts[6]]
    )
    assert (
        rows_of(score_quality(docs_df.repartition(5), model), "text", "score") == actual
    )


def test_model_without_labels_scores_one_half_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "ta ri"), (2, None)])
    model = train_quality_model(docs_df, table(spark, [], LABELS_SCHEMA))
    assert rows_of(score_quality(docs_df, model), "score") == [(0.5,), (0.5,)]
    assert score_quality(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("bounds", "fitted"), [({"sample_docs": 7}, 7), ({"sample_features": 80}, 3)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, fitted):
    sample_sizes = []
    monkeypatch.setattr(
        quality_classifier,
        "fit",
        lambda *args: sample_sizes.append(len(args[1])) or fit(*args),
    )
    docs_df = documents(spark, [(i % 50, "ta") for i in range(200)])
    train_quality_model(
        docs_df,
        table(spark, [(doc_id, doc_id % 2) for doc_id in range(50)], LABELS_SCHEMA),
        **bounds,
    )
    assert sample_sizes == [fitted]


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    labels = dict(run_sql(medium_dir, "SELECT doc_id, quality FROM labels"))
    predictions = rows_of(
        queries.quality_scores(spark, medium_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, predicted in predictions
            if labels.get(doc_id) == label
        ]
        assert len(correct) > 5 and sum(correct) >= 0.9 * len(correct)
