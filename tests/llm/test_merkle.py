"""Tests for the manifest against a pure-Python reference Merkle tree. All rows are synthetic."""

from __future__ import annotations

import random

import pytest

from forecourt.llm.merkle import build_manifest, verify_documents
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, has_no_python_operators

ROW_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "", "", 0, ""),
    (-4, "-", "é", -1, "1:a"),
    (7, "web", "\U0001f600", 3, "Öl"),
    (7, "web", "～", 3, "Öl"),
    *[(8, "web", "aa", 2, "Twice")] * 20,
    (9, "web", None, 400_000, "Long " * 80_000),
]


def run_verification(spark, rows, current_rows, **options):
    manifest = build_manifest(
        documents(spark, rows, ROW_SCHEMA).repartition(3), **options
    )
    return verify_documents(manifest, documents(spark, current_rows, ROW_SCHEMA))


@pytest.mark.parametrize("fan_out", [8, 3])
def test_proofs_and_recomputed_roots_match_reference_tree(spark, no_broadcast, fan_out):
    rng = random.Random(fan_out)
    shards = ["aa"] * 513 + ["bb"] * 64 + ["cc"] * 9 + [f"lone{i}" for i in range(9)]
    rows = EDGE_CASE_ROWS + [
        (100 + 3 * i, "web", lang, i, generate_text(rng, 4).title())
        for i, lang in enumerate(shards)
    ]
    current_rows = [
        (*row[:4], row[4].lower()) if (row[0] or 0) > 8 and row[0] % 2 else row
        for row in rows
    ]
    result_df = run_verification(spark, rows, current_rows, fan_out=fan_out)
    assert (
        has_no_python_operators(result_df)
        and "UnionLoop" in result_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = rows_of(result_df)
    assert_same_rows(actual, brute_force.manifest_proofs(rows, current_rows, fan_out))
    assert (
        sum(not row[-1] for row in actual)
        == sum(row != current for row, current in zip(rows, current_rows))
        > 200
    )


def test_single_leaf_is_root_and_missing_row_fails_verification(spark):
    row = (1, "web", "aa", 2, "ta")
    extra_row = (2, "web", "aa", 2, "ri")
    leaf = brute_force.hash_leaf(row)
    manifest = build_manifest(documents(spark, [row], ROW_SCHEMA))
    for current_rows, expected_root in (([row, extra_row], leaf), ([extra_row], None)):
        actual = rows_of(
            verify_documents(manifest, documents(spark, current_rows, ROW_SCHEMA))
        )
        assert actual == [
            (1, leaf, leaf, leaf, [], expected_root, expected_root is not None)
        ]


def test_empty_table_has_no_root(spark):
    empty_df = documents(spark, [], ROW_SCHEMA)
    manifest = build_manifest(empty_df)
    assert manifest.root is None and verify_documents(manifest, empty_df).count() == 0


def test_verification_bypasses_recursive_cte_row_limit(spark):
    rows = [(doc_id, "web", "aa", 2, "ta") for doc_id in range(150)]
    spark.conf.set("spark.sql.cteRecursionRowLimit", "20")
    try:
        assert run_verification(spark, rows, rows).filter("verified").count() == len(
            rows
        )
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")
