"""Store a Merkle manifest alongside a published dataset, and verify copies or individual rows against it.

Only the root must come from a trusted source. `find_digest_mismatches` checks that a stored tree hashes to that root,
`find_changed_documents` checks that a copy has exactly the manifest's rows, and `compute_root_from_proof` recomputes
the root from a single row's inclusion proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.merkle import FIELDS, Manifest, leaf_digest
from forecourt.runtime.evaluation import create_literal_df, union_all
from forecourt.sources.commits import Commit, CommitFolder, publish
from forecourt.sources.layout import Table

_HEADER_TABLE = Table("manifest", "root string, size bigint, fields array<string>")
_HEX_DIGITS = 64


def write_manifest(manifest: Manifest, output_dir: str) -> Commit:
    """Atomically commit the manifest as the latest version in `output_dir`. The manifest may be empty."""
    spark = manifest.leaves.sparkSession
    header = create_literal_df(
        spark, [(manifest.root, manifest.size, manifest.fields)], _HEADER_TABLE.schema
    )
    return publish(
        spark,
        output_dir,
        {_HEADER_TABLE: header, "leaves": manifest.leaves, "nodes": manifest.nodes},
    )


def read_manifest(
    spark: SparkSession, manifest_dir: str, root: str | None = None
) -> Manifest:
    """Read the latest manifest in `manifest_dir`, or the latest one with the given `root`."""
    for commit in reversed(CommitFolder(spark, manifest_dir).holding(_HEADER_TABLE)):
        header = commit.read(_HEADER_TABLE).first()
        if root in (None, header.root):
            return Manifest(
                header.root,
                header.size,
                tuple(header.fields),
                commit.read("leaves"),
                commit.read("nodes"),
            )
    raise FileNotFoundError(
        f"there is no manifest {f'with the root {root} ' if root else ''}at {manifest_dir}"
    )


def find_digest_mismatches(manifest: Manifest) -> DataFrame:
    """Return the positions in the stored tree with inconsistent digests, or no rows if the tree is intact.

    Each row has the position (`parent` and `slot`, both null for the root), the expected digest if any (`stated`),
    the number of `rows` at that position, and their minimum digest (`found`). This also detects a leaf deleted along
    with its document, which the remaining rows' proofs would not reveal. All levels are checked in a single shuffle.
    """
    children_hex = F.lower(F.hex("children"))
    expected_digests = F.posexplode(
        F.regexp_extract_all(children_hex, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    ).alias("slot", "stated")
    expected_root = create_literal_df(
        manifest.nodes.sparkSession, [(manifest.root,)], "stated string"
    ).dropna()
    digest_dfs = [
        manifest.leaves.select("parent", "slot", F.lower(F.hex("leaf")).alias("found")),
        manifest.nodes.select(
            "parent", "slot", F.sha2(children_hex, 256).alias("found")
        ),
        manifest.nodes.select(F.col("node").alias("parent"), expected_digests),
        expected_root,
    ]
    edges = union_all(digest_dfs).groupBy("parent", "slot")
    edges = edges.agg(
        F.min("stated").alias("stated"),
        F.count("found").alias("rows"),
        F.min("found").alias("found"),
    )
    return edges.filter(
        (F.col("rows") != 1) | ~F.col("found").eqNullSafe(F.col("stated"))
    )


def find_changed_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return each `doc_id` whose rows differ from the manifest, with `missing_rows` and `extra_rows` counts.

    `change` is `removed` if the id only has missing rows, `added` if it only has extra rows, and `altered` otherwise.
    Duplicates are counted, so adding or removing one is a change. Null is treated as a regular id, null and empty
    fields are distinct, and long texts are hashed in full. If `docs` is empty every id is `removed`, and if the
    manifest is empty every id is `added`. Columns not listed in the manifest are ignored. Only digests are shuffled.
    """
    expected = manifest.leaves.selectExpr("doc_id", "leaf", "-1 AS surplus")
    actual = docs.select(
        F.col("doc_id").cast("bigint"), leaf_digest(manifest.fields), F.lit(1)
    )
    deltas = (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
    )
    counts = F.expr("sum(greatest(-surplus, 0)) AS missing_rows"), F.expr(
        "sum(greatest(surplus, 0)) AS extra_rows"
    )
    change = "CASE WHEN extra_rows = 0 THEN 'removed' WHEN missing_rows = 0 THEN 'added' ELSE 'altered' END AS change"
    return (
        deltas.filter("surplus != 0")
        .groupBy("doc_id")
        .agg(*counts)
        .selectExpr("*", change)
    )


def compute_root_from_proof(
    proof: Column | str, fields: Sequence[str] = FIELDS
) -> Column:
    """Compute the Merkle root from a row and its `proof` from `verify_documents`. A null proof returns null.

    Consumers can verify individual rows without the manifest by comparing the result with the published root.
    """

    def hash_parent(digest: Column, step: Column) -> Column:
        return F.sha2(
            F.overlay(step["siblings"], digest, _HEX_DIGITS * step["slot"] + 1, 0), 256
        )

    return F.aggregate(proof, F.lower(F.hex(leaf_digest(fields))), hash_parent)
