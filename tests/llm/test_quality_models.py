"""Tests for quality model persistence and the threshold report. All texts and scores are synthetic."""

from __future__ import annotations

import random

import pytest

from forecourt.llm.quality_classifier import score_quality, train_quality_model
from forecourt.llm.quality_models import (
    read_quality_model,
    threshold_report,
    write_quality_model,
)
from tests.builders import table
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import DOCUMENTS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"
SCORED_SCHEMA = "doc_id bigint, score double, step string, count string"


@pytest.mark.parametrize("metadata", [[], ["source"]])
def test_model_round_trip_preserves_scores(spark, tmp_path, metadata):
    rng = random.Random(4)
    rows = [
        (doc_id, generate_text(rng, 30, lang), lang, f"site{doc_id % 3}")
        for doc_id, lang in enumerate(["aa", "bb", "bb"] * 10)
    ]
    docs_df = documents(spark, [*rows, (None, None, None, None)], DOCUMENTS)
    labels_df = table(
        spark,
        [(doc_id, int(lang == "aa")) for doc_id, _, lang, _ in rows],
        LABELS_SCHEMA,
    )
    model = train_quality_model(
        docs_df, labels_df, metadata=metadata, word_slots=512, rank=3
    )
    with pytest.raises(FileNotFoundError):
        read_quality_model(spark, str(tmp_path))
    write_quality_model(spark, model, str(tmp_path))
    loaded_model = read_quality_model(spark, str(tmp_path))
    assert loaded_model.metadata == model.metadata
    assert rows_of(score_quality(docs_df, loaded_model)) == rows_of(
        score_quality(docs_df, model)
    )


def test_report_matches_brute_force_at_every_threshold(spark, no_broadcast):
    rng = random.Random(6)
    scores = [
        *enumerate(rng.random() for _ in range(300)),
        *[(7, step / 100) for step in range(101)],
        (None, 0.5),
    ]
    labels = {doc_id: int(rng.random() < score) for doc_id, score in scores[:200]}
    label_rows = [
        *labels.items(),
        (5, 1 - labels[5]),
        (6, None),
        (250, None),
        (None, 1),
        (999, 1),
    ]
    labels[5] = 0.5

    def compute_expected_row(threshold: float) -> tuple:
        retained_ids = [doc_id for doc_id, score in scores if score >= threshold]
        retained_labels = [
            labels[doc_id] for doc_id in retained_ids if doc_id in labels
        ]
        total_positives = sum(labels.get(doc_id, 0) for doc_id, _ in scores)
        return (
            threshold,
            len(retained_ids),
            len(retained_ids) / len(scores),
            sum(retained_labels) / len(retained_labels),
            sum(retained_labels) / total_positives,
        )

    scored_df = table(
        spark, [(*row, "extra", "extra") for row in [*scores, (8, None)]], SCORED_SCHEMA
    )
    report_df = threshold_report(scored_df, table(spark, label_rows, LABELS_SCHEMA))
    assert_same_rows(
        rows_of(report_df), [compute_expected_row(step / 100) for step in range(101)]
    )


def test_empty_input_reports_zero_documents_at_every_threshold(spark):
    report_df = threshold_report(
        table(spark, [], SCORED_SCHEMA), table(spark, [], LABELS_SCHEMA), steps=2
    )
    assert rows_of(report_df) == [
        (threshold, 0, None, None, None) for threshold in (0.0, 0.5, 1.0)
    ]
