"""Tests for the corpus queries against reference SQL or the labels in the test tables."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from forecourt.llm import queries
from tests.comparison import (
    assert_matches_reference_sql,
    assert_same_rows,
    rows_of,
    run_sql,
)
from tests.llm import brute_force

QUERIES_WITH_SQL = [
    queries.near_duplicate_components,
    queries.benchmark_overlap,
    queries.document_likelihoods,
    queries.quality_verdicts,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_matches_reference_sql(query, query(spark, small_dir), small_dir)


def test_repeated_passages_match_brute_force(spark, small_dir):
    docs = run_sql(small_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in brute_force.remove_repeated_spans(docs)
    ]
    assert_same_rows(rows_of(queries.repeated_passages(spark, small_dir)), expected)


def test_packed_sequences_have_under_two_percent_padding(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).toPandas()
    assert pieces.length.sum() == pieces.groupby("doc_id").doc_tokens.max().sum()
    assert pieces.length.sum() > 0.98 * 4096 * pieces.sequence_id.nunique()


def test_piece_checksums_match_token_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = dict(run_sql(small_dir, "SELECT doc_id, coalesce(text, '') FROM documents"))
    pieces = rows_of(
        queries.packed_pieces(spark, small_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    for doc_id, start, length, checksum in pieces:
        token_ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2][
            start : start + length
        ]
        assert checksum == zlib.crc32(struct.pack(f"<{length}I", *token_ids))


def test_benchmark_item_digest_matches_brute_force(spark, small_dir):
    docs, items = (
        run_sql(small_dir, f"SELECT #1, text FROM {name}")
        for name in ("documents", "benchmark")
    )
    expected = [
        (row[0], brute_force.sha256(",".join(row[-1])))
        for row in brute_force.contamination(docs, items)
    ]
    assert_same_rows(
        rows_of(queries.benchmark_overlap(spark, small_dir), "doc_id", "items_sha256"),
        expected,
    )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(run_sql(medium_dir, "SELECT doc_id, lang FROM documents"))
    predictions = rows_of(
        queries.document_languages(spark, medium_dir).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert len(predictions) > 200 and sum(
        labels[doc_id] == lang for doc_id, lang in predictions
    ) >= 0.99 * len(predictions)


def test_detects_licenses_without_false_positives(spark, medium_dir):
    license_by_keyword = {
        "MIT L": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights": "proprietary",
    }
    matches = run_sql(
        medium_dir,
        "SELECT doc_id, regexp_extract(text, 'MIT L|Apache|GNU|BY-NC|rights') FROM documents",
    )
    actual = rows_of(queries.document_licenses(spark, medium_dir), "doc_id", "license")
    assert_same_rows(
        actual,
        [
            (doc_id, license_by_keyword.get(keyword, "unknown"))
            for doc_id, keyword in matches
        ],
    )


def test_replaces_all_pii_and_leaves_other_documents_unchanged(spark, medium_dir):
    pii_expr = r"regexp_extract_all(text, '\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+')"
    pseudonymized = dict(
        rows_of(queries.pseudonymized_documents(spark, medium_dir), "doc_id", "text")
    )
    for doc_id, text, candidates in run_sql(
        medium_dir, f"SELECT doc_id, text, {pii_expr} FROM documents"
    ):
        pii_values = [
            value
            for value in candidates
            if not value.isdigit() or brute_force.passes_luhn(value)
        ]
        assert not any(value in pseudonymized[doc_id] for value in pii_values) and (
            pii_values or pseudonymized[doc_id] == text
        )


def test_page_text_keeps_heading_and_strips_markup(spark, small_dir):
    texts = dict(rows_of(queries.page_texts(spark, small_dir), "page_id", "text"))
    for page_id, heading in run_sql(
        small_dir, "SELECT page_id, regexp_extract(html, '<h1>([^<&]*)', 1) FROM pages"
    ):
        assert (
            f"\n\n{' '.join(heading.split())}" in texts[page_id]
            and "</" not in texts[page_id]
        )
