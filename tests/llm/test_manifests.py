"""Tests for stored manifests, change detection and inclusion proofs. All rows and corruption are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.manifests import (
    find_digest_mismatches,
    find_changed_documents,
    compute_root_from_proof,
    read_manifest,
    write_manifest,
)
from forecourt.llm.merkle import Manifest, build_manifest, verify_documents
from forecourt.runtime.scratch import scratch_scope
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import documents, has_no_python_operators
from tests.llm.test_merkle import EDGE_CASE_ROWS, ROW_SCHEMA

MANIFEST_ROWS = EDGE_CASE_ROWS + [
    (100 + i, "web", "aa" if i % 4 else "bb", i, f"Ta ri {i}") for i in range(90)
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Manifest:
    """Write a manifest and read it back after its scratch tables have been deleted."""
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    with scratch_scope():
        write_manifest(
            build_manifest(documents(spark, MANIFEST_ROWS, ROW_SCHEMA)), manifest_dir
        )
    return read_manifest(spark, manifest_dir)


def test_stored_manifest_produces_self_contained_proofs(spark, stored):
    docs_df = documents(spark, MANIFEST_ROWS, ROW_SCHEMA)
    proofs_df = spark.createDataFrame(verify_documents(stored, docs_df).toArrow())
    assert_same_rows(
        rows_of(proofs_df), brute_force.manifest_proofs(MANIFEST_ROWS, MANIFEST_ROWS, 8)
    )

    joined_df = docs_df.filter("doc_id > 8").join(
        proofs_df.select("doc_id", "proof"), "doc_id"
    )
    assert (
        rows_of(joined_df.select(compute_root_from_proof("proof")))
        == [(stored.root,)] * 91
    )
    assert (
        joined_df.withColumn("text", F.lower("text"))
        .filter(compute_root_from_proof("proof") == stored.root)
        .count()
        == 0
    )
    assert (
        joined_df.filter(
            compute_root_from_proof(
                F.when(F.col("doc_id") < 0, F.col("proof"))
            ).isNotNull()
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "present",
    [
        MANIFEST_ROWS[::-1],
        [],
        [
            *MANIFEST_ROWS[1:5],
            *MANIFEST_ROWS[7:-2],
            (*MANIFEST_ROWS[-2][:4], ""),
            MANIFEST_ROWS[40],
            (500, None, None, None, None),
        ],
    ],
    ids=["the same", "empty", "edited"],
)
def test_changed_documents_match_reference_diff(spark, stored, present):
    missing, extra = (
        Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((MANIFEST_ROWS, present), (present, MANIFEST_ROWS))
    )
    change_types = {
        (True, False): "removed",
        (False, True): "added",
        (True, True): "altered",
    }
    expected = [
        (key, missing[key], extra[key], change_types[key in missing, key in extra])
        for key in missing | extra
    ]
    changes_df = find_changed_documents(stored, documents(spark, present, ROW_SCHEMA))
    assert has_no_python_operators(changes_df)
    assert_same_rows(rows_of(changes_df), expected)


def test_digest_mismatches_locate_tree_corruption(stored):
    assert find_digest_mismatches(stored).count() == 0
    target_leaf_df = stored.leaves.filter("doc_id = 150")
    other_leaves_df = stored.leaves.filter("NOT doc_id <=> 150")
    ((parent, slot),) = rows_of(target_leaf_df, "parent", "slot")
    tampered_df = other_leaves_df.union(
        target_leaf_df.withColumn("leaf", F.unhex(F.sha2(F.lit("forged"), 256)))
    )
    for leaves_df, row_count in (
        (other_leaves_df, 0),
        (tampered_df, 1),
        (stored.leaves.union(target_leaf_df), 2),
    ):
        assert rows_of(
            find_digest_mismatches(stored._replace(leaves=leaves_df)),
            "parent",
            "slot",
            "rows",
        ) == [(parent, slot, row_count)]

    mismatches_df = find_digest_mismatches(
        stored._replace(nodes=stored.nodes.filter(F.col("node") != parent))
    )
    assert Counter(rows_of(mismatches_df.selectExpr("stated IS NULL", "rows"))) == {
        (True, 1): 8,
        (False, 0): 1,
    }
    assert rows_of(find_digest_mismatches(stored._replace(root="0" * 64))) == [
        (None, None, "0" * 64, 1, stored.root)
    ]


def test_reads_versions_by_root_and_handles_empty_and_single_leaf_manifests(
    spark, tmp_path
):
    docs_df = documents(spark, MANIFEST_ROWS[-1:], ROW_SCHEMA)
    manifest_dir = str(tmp_path)
    single_leaf_manifest = build_manifest(docs_df, fields=["doc_id", "text"])
    write_manifest(single_leaf_manifest, manifest_dir)
    write_manifest(build_manifest(docs_df.limit(0)), manifest_dir)

    latest = read_manifest(spark, manifest_dir)
    first = read_manifest(spark, manifest_dir, single_leaf_manifest.root)
    assert latest[:2] == (None, 0) and first[:3] == single_leaf_manifest[:3]
    assert (
        find_digest_mismatches(latest).count()
        == find_digest_mismatches(first).count()
        == 0
    )
    assert rows_of(find_changed_documents(latest, docs_df)) == [(189, 0, 1, "added")]
    assert (
        find_changed_documents(
            first, docs_df.withColumn("source", F.lit("elsewhere"))
        ).count()
        == 0
    )
    with pytest.raises(FileNotFoundError, match="with the root"):
        read_manifest(spark, manifest_dir, "0" * 64)
