"""Connected components of a graph with 64-bit integer node IDs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import join_summary
from forecourt.runtime.scratch import materialize


def connected_components(edges: DataFrame, task_edges: int = 1_000_000) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with the smallest node ID in its component as `root`.

    Each task finds the components of one range partition of about `task_edges` edges, which bounds its
    memory. Nodes that appear in several partitions connect their local roots, forming a much smaller
    graph for the next iteration. Fewer cross-partition edges mean fewer iterations. The edges are read
    up to three times, so pass a stored or materialized DataFrame.
    """
    root_mappings = []
    while (num_partitions := math.ceil(edges.count() / task_edges)) > 1:
        partitioned = edges.repartitionByRange(num_partitions, "a", "b")
        # A node has at most one root per partition.
        roots = materialize(
            _find_partition_roots(partitioned)
            .groupBy("node")
            .agg(F.collect_set("root").alias("roots"))
        )
        root_mappings.append(roots.select("node", F.array_min("roots").alias("root")))
        root_edges = roots.select(
            F.array_min("roots").alias("a"), F.explode("roots").alias("b")
        ).filter("a <> b")
        edges = materialize(root_edges.distinct())

    components = materialize(_find_partition_roots(edges.repartition(1)))
    for mapping in reversed(root_mappings):
        joined = join_summary(
            mapping,
            components.toDF("root", "final"),
            ["root"],
            "left",
            spread_by=["node"],
        )
        components = joined.select("node", F.coalesce("final", "root").alias("root"))
    return components


def _find_partition_roots(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_roots(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        nodes, indices = np.unique(
            np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
            return_inverse=True,
        )
        src, dst = np.split(indices, 2)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})

    return edges.select("a", "b").mapInArrow(
        find_local_roots, "node bigint, root bigint"
    )
