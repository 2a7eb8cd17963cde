"""Distance-based geospatial clustering. Input sites must be materialized and have distinct `position` values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import sphere
from forecourt.operators.components import connected_components
from forecourt.operators.neighbours import CROWD, near_sparse, neighbourhoods
from forecourt.operators.skew import skew_join
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize


def cluster_single_linkage(
    sites: DataFrame, radius_km: float, density_threshold: int = CROWD
) -> DataFrame:
    """Assign each `position` a `cluster` ID shared by all sites transitively connected within the radius.

    Sites in the same `tight_cell` are always connected, so the graph uses grid cells as nodes. Each cell
    has a bounded number of neighbours, regardless of how many sites it contains.
    """
    cells = sites.select(
        "position", sphere.tight_cell("position", sphere.chord(radius_km)).alias("node")
    )
    neighbours = neighbourhoods(cells, radius_km, crowd=density_threshold)
    edges = neighbours.pairs.selectExpr("node AS a", "other.node AS b")
    if neighbours.reach is not None:
        src_nodes = neighbours.reach.selectExpr("patch", "node AS a").distinct()
        dst_nodes = neighbours.members.selectExpr("patch", "node AS b").distinct()
        edges = edges.union(src_nodes.join(dst_nodes, "patch").select("a", "b"))
    edges = materialize(edges.filter("a < b").distinct())
    labelled = skew_join(
        cells, connected_components(edges), ["node"], "left", spread_by=["position"]
    )
    return labelled.select("position", F.coalesce("root", "node").alias("cluster"))


def select_spaced_centres(sites: DataFrame, radius_km: float) -> DataFrame:
    """Select sites as centres that are more than the radius apart, with every site within the radius of one.

    Each iteration picks one uncovered candidate per `tight_cell`. Candidates with the lowest rank within
    the radius become centres and cover the sites around them. Ranks are hashes of the positions, so few
    iterations are needed and input order does not matter (maximal independent set; Luby, 1986).
    """
    cell = sphere.tight_cell("position", sphere.chord(radius_km))
    rank, other_rank = (
        F.expr(f"struct(xxhash64({name}) AS hash, {name} AS tie)")
        for name in ("position", "landmark")
    )
    uncovered, centres = sites.select("position"), []
    while not centres or not uncovered.isEmpty():
        candidates = (
            uncovered.groupBy(cell)
            .agg(F.min_by("position", rank).alias("position"))
            .select("position")
        )
        new_centres = materialize(
            near_sparse(candidates, candidates.toDF("landmark"), radius_km)
            .groupBy("position")
            .agg(F.every(rank <= other_rank).alias("wins"))
            .filter("wins")
            .select("position")
        )
        centres.append(new_centres)
        covered = near_sparse(uncovered, new_centres.toDF("landmark"), radius_km)
        uncovered = materialize(uncovered.join(covered, "position", "left_anti"))
    return sites.join(union_all(centres), "position", "left_semi")
