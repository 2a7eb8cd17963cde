"""Tests for the corpus pipeline, with injected cases for each stage. The email address is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.runtime.scratch import materialize
from tests.builders import arrow_table
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    documents,
    apply_random_edits,
    generate_text,
)

SCHEMA = f"{DOCUMENTS}, n_chars bigint"
BENCHMARK_ITEM = generate_text(random.Random(17), 25)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    pq.write_table(
        arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(arrow_table([], SCHEMA), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, data_dir):
    rng = random.Random(18)
    clean_rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 8)
    ]
    clean_rows += [
        (30, generate_text(rng, 30_000), None),
        (None, generate_text(rng, 50), "aa"),
    ]
    clean_rows += [(31, f"{generate_text(rng, 50)} jo@example.com 1 May 1990", "aa")]
    dropped_by_stage = {
        "language_id": [(40, None, "aa"), (41, "", None), (42, "12 345 ***", "bb")],
        "near_duplicates": [
            clean_rows[0],
            (50, *clean_rows[1][1:]),
            (51, apply_random_edits(rng, clean_rows[2][1], 2), "cc"),
        ],
        "decontamination": [(60, f"{generate_text(rng, 60)} {BENCHMARK_ITEM}", "aa")],
        "pii": [],
    }
    remaining = clean_rows + [row for rows in dropped_by_stage.values() for row in rows]
    docs_df = documents(
        spark,
        [(*row, None, row[1] and len(row[1]) or None) for row in remaining],
        SCHEMA,
    )

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for row in dropped_by_stage[name]:
            remaining.remove(row)
        assert docs_df.dtypes == previous_df.dtypes
        unchanged = rows_of(
            docs_df.filter("NOT doc_id <=> 31"), "doc_id", "text", "lang"
        )
        assert_same_rows(unchanged, [row for row in remaining if row[0] != 31])
    ((text, n_chars),) = rows_of(docs_df.filter("doc_id = 31"), "text", "n_chars")
    assert (
        "jo@example" not in text and "1 May 1990" not in text and n_chars == len(text)
    )
    assert set(rows_of(pack(spark, docs_df, data_dir), "doc_id")) == {
        row[:1] for row in clean_rows
    }


def test_empty_corpus_returns_no_rows(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_end_to_end_run_matches_brute_force(spark, small_dir):
    docs, items = (
        run_sql(small_dir, f"SELECT #1, text FROM {name}")
        for name in ("documents", "benchmark")
    )
    identified_df = corpus_pipeline.known_languages(
        spark, spark.read.parquet(f"{small_dir}/documents.parquet"), small_dir
    )
    expected_ids = {doc_id for (doc_id,) in rows_of(identified_df, "doc_id")}
    assert len(expected_ids) >= 0.98 * len(docs)
    expected_ids = {
        canonical_id
        for _, _, canonical_id in brute_force.find_connected_components(
            [doc for doc in docs if doc[0] in expected_ids]
        )
    }
    expected_ids -= {
        doc_id
        for doc_id, _, overlap, _, _ in brute_force.contamination(docs, items)
        if overlap
    }
    assert len(expected_ids) < len(docs) and set(
        rows_of(corpus_pipeline.run(spark, small_dir), "doc_id")
    ) == set(zip(expected_ids))
