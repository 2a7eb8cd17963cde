"""Build Merkle manifests, which provide a root digest for a dataset and an inclusion proof for each row.

Each row is a leaf. Within a shard, leaves are sorted by id, and each group of eight consecutive nodes is hashed into
a parent until only the shard's subroot remains. The subroots, in shard order, are combined into the root the same
way. A parent is the SHA-256 of its children's digests in lowercase hex; digests are stored as 32 raw bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.support.blocks import stage
from forecourt.operators.ordered import number_rows
from forecourt.operators.skew import get_shuffle_partition_count, skew_join
from forecourt.runtime.evaluation import create_empty_df, union_all

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8

# Node id = position * _MAX_LEVELS + level. Levels above the subroots are numbered from _MAX_LEVELS // 2.
_MAX_LEVELS = 128
_LANES_PER_TASK = 16
_NODE_SCHEMA = "node bigint, parent bigint, slot int, children binary, subroot binary, first_leaf bigint, last_leaf bigint"
# Each iteration emits one proof row per leaf. Accumulating the partial proof would reshuffle it at every level.
_LEAF_TO_ROOT_SQL = """
WITH RECURSIVE climb (leaf_no, height, parent, slot, folded, step, doc_id, leaf, subroot) AS (
    SELECT leaf_no, 0, parent, slot, claimed, CAST(NULL AS STRUCT<slot: INT, siblings: BINARY>), doc_id, leaf, subroot
    FROM {leaves}
    UNION ALL
    SELECT /*+ MERGE(above) */
        below.leaf_no,
        below.height + 1,
        above.parent,
        above.slot,
        unhex(sha2(lower(hex(overlay(above.children PLACING below.folded FROM 32 * below.slot + 1))), 256)),
        struct(below.slot, overlay(above.children PLACING X'' FROM 32 * below.slot + 1 FOR 32) AS siblings),
        CAST(NULL AS BIGINT),
        CAST(NULL AS BINARY),
        above.subroot
    FROM climb AS below
    JOIN {nodes} AS above ON above.node = below.parent AND above.lane = below.leaf_no DIV {lane_width}
)
SELECT leaf_no, height, step, doc_id, leaf, subroot, IF(parent IS NULL, folded, NULL) AS folded_root
FROM climb
LIMIT ALL
"""


class Manifest(NamedTuple):
    """A Merkle tree. Each leaf and node stores its `parent` (null at the root) and `slot` in the parent's `children`."""

    root: str | None
    size: int
    fields: Sequence[str]
    leaves: DataFrame
    nodes: DataFrame


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    ]
    return F.unhex(F.sha2(F.concat(*encoded), 256))


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = FIELDS,
    shard_by: str = "lang",
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Hash the documents and build their Merkle tree, staging each level in the shared scratch directory.

    Only digests are shuffled. Leaves are numbered with a single range sort and each level groups `fan_out` rows, so
    no task has to process an entire shard. Shards are sorted in byte order, with the null shard first.

    Null and empty fields hash differently, and long texts are hashed in full. Every row becomes a leaf: null ids
    sort first, and duplicate ids are ordered by digest. A shard's only leaf is also its subroot, and a single subroot
    is also the root. Empty input produces no leaves and a root of None. Unreferenced columns are ignored.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    shard_key = F.coalesce(
        F.concat(F.lit("+"), F.col(shard_by).cast("string")), F.lit("")
    ).alias("shard")
    hashed = stage(
        docs.select(
            shard_key,
            F.col("doc_id").cast("bigint"),
            leaf_digest(fields).alias("digest"),
        )
    )
    numbered = number_rows(hashed, "leaf_no", ["shard", "doc_id", "digest"])
    shard_ranges = numbered.groupBy("shard").agg(
        F.min("leaf_no").alias("base"), F.count("*").alias("width")
    )
    shards = number_rows(stage(shard_ranges), "shard_no", ["base"])
    shard_count, max_width, leaf_count = (
        shards.agg(F.count("*"), F.max("width"), F.sum("width")).fillna(0).first()
    )

    root_builder = _ForestBuilder(
        fan_out, _MAX_LEVELS // 2, F.lit(None).cast("struct<parent: bigint, slot: int>")
    )
    shard_builder = _ForestBuilder(
        fan_out,
        0,
        root_builder.link(0, F.lit(0), F.col("shard_no") - 1, F.lit(shard_count)),
    )
    leaves = skew_join(numbered, shards, ["shard"], spread_by=["leaf_no"]).selectExpr(
        "*", "leaf_no - base AS place", "leaf_no AS first_leaf", "leaf_no AS last_leaf"
    )
    leaves, *lower_levels = shard_builder.levels(stage(leaves), max_width)
    subroots = (
        union_all([leaves, *lower_levels])
        .filter("width = 1")
        .selectExpr(
            "digest",
            "first_leaf",
            "last_leaf",
            "shard_no - 1 AS place",
            f"{shard_count}L AS width",
        )
    )
    subroots, *upper_levels = root_builder.levels(
        subroots.withColumns({"base": F.lit(0), "shard_no": F.lit(0)}), shard_count
    )
    root = [subroots, *upper_levels][-1].agg(F.max(_hex("digest"))).first()[0]

    subroot = F.expr("IF(width = 1, digest, NULL)").alias("subroot")
    empty_nodes = create_empty_df(docs.sparkSession, _NODE_SCHEMA)
    nodes = union_all(
        [
            empty_nodes,
            *[level.select("*", subroot) for level in lower_levels],
            *upper_levels,
        ]
    ).select(*empty_nodes.columns)
    leaves = leaves.select(
        "leaf_no", "doc_id", F.col("digest").alias("leaf"), "parent", "slot", subroot
    )
    return Manifest(root, leaf_count, tuple(fields), leaves, nodes)


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify the current documents against a manifest, using a recursive CTE to traverse from each leaf to the root.

    Returns one row per leaf, with hex-encoded digests: `doc_id`; the manifest's `leaf`, `subroot` and `root`; the
    `proof`, which lists the node's `slot` and left-to-right `siblings` at each level, bottom-up; `folded_root`, the
    root recomputed from the current row and those siblings; and `verified`, which is true if it matches `root`.

    Each leaf is matched to a row by digest, falling back to the row with the same id (null-safe) and the smallest
    digest. Duplicates are therefore not counted. If no row matches, `folded_root` is null and `verified` is false.
    Rows that are not in the manifest are omitted, and an empty manifest produces empty output.
    """
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias(
        "identity"
    )
    current_digests = stage(
        docs.select(join_key, leaf_digest(manifest.fields).alias("leaf"))
    )
    distinct_digests = current_digests.selectExpr("leaf", "true AS intact").distinct()
    fallback_digests = current_digests.groupBy("identity").agg(
        F.min("leaf").alias("nearest")
    )
    leaves = skew_join(
        manifest.leaves.select("*", join_key),
        distinct_digests,
        ["leaf"],
        "left",
        spread_by=["leaf_no"],
    )
    leaves = skew_join(
        leaves, fallback_digests, ["identity"], "left", spread_by=["leaf_no"]
    )
    leaves = stage(
        leaves.select(
            *manifest.leaves.columns, F.expr("IF(intact, leaf, nearest) AS claimed")
        )
    )

    # All leaves join to the same few upper nodes. To avoid skew, replicate each node to every lane (leaf range) below it.
    num_partitions = get_shuffle_partition_count(docs)
    lane_width = manifest.size // (_LANES_PER_TASK * num_partitions) + 1
    lanes = F.expr(
        f"explode(sequence(first_leaf DIV {lane_width}, last_leaf DIV {lane_width}))"
    )
    nodes = stage(manifest.nodes.withColumn("lane", lanes))
    proof_steps = docs.sparkSession.sql(
        _LEAF_TO_ROOT_SQL, leaves=leaves, nodes=nodes, lane_width=lane_width
    )

    # Adjacent leaves share most sibling digests, so keeping them together improves shuffle compression.
    sorted_steps = proof_steps.selectExpr(
        "*", f"leaf_no DIV {lane_width} AS lane"
    ).sortWithinPartitions("leaf_no")
    digests = {
        name: _hex(F.first(name, ignorenulls=True))
        for name in ("leaf", "subroot", "folded_root")
    }
    path = F.sort_array(
        F.collect_list(F.when(F.col("height") > 0, F.struct("height", "step")))
    )
    proof = F.transform(
        path["step"], lambda step: step.withField("siblings", _hex(step["siblings"]))
    )
    root = F.lit(manifest.root).cast("string")
    return (
        sorted_steps.repartition(num_partitions, "lane")
        .groupBy("leaf_no", "lane")
        .agg(
            F.max("doc_id").alias("doc_id"),
            digests["leaf"].alias("leaf"),
            digests["subroot"].alias("subroot"),
            root.alias("root"),
            proof.alias("proof"),
            digests["folded_root"].alias("folded_root"),
            digests["folded_root"].eqNullSafe(root).alias("verified"),
        )
        .drop("leaf_no", "lane")
    )


class _ForestBuilder(NamedTuple):
    """Builds multiple Merkle trees in parallel. `exit_link` is the parent and slot assigned to each tree's root.

    In each level, `place` is a row's index among its tree's `width` nodes, and `base` is the tree's node id offset.
    """

    fan_out: int
    first_level: int
    exit_link: Column

    def link(self, height: int, base: Column, index: Column, width: Column) -> Column:
        parent_index = F.call_function("div", index, F.lit(self.fan_out))
        slot = (index % self.fan_out).cast("int")
        parent_link = F.struct(
            self._node(height + 1, base, parent_index).alias("parent"),
            slot.alias("slot"),
        )
        return F.when(width > 1, parent_link).otherwise(self.exit_link)

    def levels(self, bottom_level: DataFrame, max_width: int) -> list[DataFrame]:
        """Return `bottom_level` and all levels built above it, adding `parent` and `slot` to each row."""
        levels = [bottom_level]
        while self.fan_out ** (len(levels) - 1) < max_width:
            levels.append(stage(self._parents(levels[-1], len(levels))))
        position = F.col("base"), F.col("place"), F.col("width")
        linked = [
            level.withColumn("link", self.link(height, *position))
            for height, level in enumerate(levels)
        ]
        return [level.select("*", "link.*").drop("link") for level in linked]

    def _parents(self, level: DataFrame, height: int) -> DataFrame:
        ordered_digests = F.sort_array(F.collect_list(F.struct("place", "digest")))[
            "digest"
        ]
        children = F.aggregate(
            ordered_digests, F.lit(b""), lambda acc, digest: F.concat(acc, digest)
        )
        sibling_groups = level.filter("width > 1").groupBy(
            "base",
            "shard_no",
            F.expr(f"place DIV {self.fan_out} AS run"),
            F.expr(f"(width - 1) DIV {self.fan_out} + 1 AS runs"),
        )
        bounds = F.min("first_leaf").alias("first_leaf"), F.max("last_leaf").alias(
            "last_leaf"
        )
        parents = sibling_groups.agg(
            children.alias("children"), *bounds
        ).withColumnsRenamed({"run": "place", "runs": "width"})
        node_id = self._node(height, F.col("base"), F.col("place"))
        return parents.withColumns(
            {"node": node_id, "digest": F.unhex(F.sha2(_hex("children"), 256))}
        )

    def _node(self, height: int, base: Column, index: Column) -> Column:
        return (base + index) * _MAX_LEVELS + (self.first_level + height)


def _hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))
