"""Spatial clustering of stations and price comparisons with nearby competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import sphere
from forecourt.operators.clustering import cluster_single_linkage, select_spaced_centres
from forecourt.operators.keyed import first_per_key, top_per_key
from forecourt.operators.neighbours import (
    CROWD,
    Neighbourhoods,
    near_sparse,
    neighbourhoods,
)
from forecourt.operators.ordered import number_rows, sum_before
from forecourt.operators.skew import join_summary, skew_join
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize


def find_nearby_competitors(
    prices: DataFrame,
    stations: DataFrame,
    radius_km: float = 5.0,
    density_threshold: int = CROWD,
) -> DataFrame:
    """For each current price, count other stations selling the fuel within the radius and find the cheapest."""
    located_prices = prices.select("code", "fueltype", "price").join(
        _with_valid_position(stations).select("code", "position"), "code"
    )
    # Number offers by ascending price so that the cheapest competitor is simply the minimum `offer_no`.
    offers = number_rows(located_prices, "offer_no", ["price", "code", "fueltype"])
    neighbours = neighbourhoods(
        offers.drop("code"), radius_km, ["fueltype"], density_threshold
    )
    partial_aggregates = neighbours.pairs.selectExpr(
        "offer_no",
        "1 AS offers",
        "int(other.price < price) AS cheaper",
        "nullif(other.offer_no, offer_no) AS best_no",
    )
    if neighbours.reach is not None:
        partial_aggregates = partial_aggregates.unionByName(
            _summarise_patch_offers(neighbours)
        )
    totals = partial_aggregates.groupBy("offer_no").agg(
        (F.sum("offers") - 1).alias("rival_count"),
        F.sum("cheaper").alias("cheaper_rivals"),
        F.min("best_no").alias("best_no"),
    )
    offer_lookup = offers.selectExpr(
        "offer_no AS best_no", "code AS best_code", "price AS best_price"
    )
    competitor_stats = skew_join(
        materialize(totals), offer_lookup, ["best_no"], "left", spread_by=["offer_no"]
    )
    return offers.join(competitor_stats, "offer_no").select(
        "code",
        "fueltype",
        "price",
        "rival_count",
        "cheaper_rivals",
        "best_code",
        "best_price",
    )


def proximity_clusters(
    stations: DataFrame, radius_km: float = 1.0, density_threshold: int = CROWD
) -> DataFrame:
    """Group stations into local markets by single-linkage clustering, linking stations within the radius."""
    located_stations = materialize(
        _with_valid_position(stations).select("code", "brand", "position")
    )
    clusters = cluster_single_linkage(
        located_stations.select("position").distinct(), radius_km, density_threshold
    )
    members = materialize(
        skew_join(located_stations, clusters, ["position"], spread_by=["code"]).drop(
            "position"
        )
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.min("code").alias("cluster_code"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("brand").alias("cluster_brands"),
    )
    return join_summary(
        members.select("cluster", "code"),
        cluster_stats,
        ["cluster"],
        spread_by=["code"],
    ).drop("cluster")


def radius_clusters(stations: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Assign each station to its nearest centre, where centres are stations more than the radius apart."""
    located_stations = materialize(
        _with_valid_position(stations).select(
            "code", "latitude", "longitude", "position"
        )
    )
    sites = located_stations.groupBy("position").agg(
        F.min("code").alias("centre_code"), F.count("*").alias("stations")
    )
    centres = select_spaced_centres(sites, radius_km).selectExpr(
        "position AS landmark", "centre_code"
    )
    candidates = near_sparse(sites.drop("centre_code"), centres, radius_km).drop(
        "landmark"
    )
    nearest = materialize(
        first_per_key(candidates, ["position"], ["squared_gap", "centre_code"])
    )
    cluster_sizes = nearest.groupBy("centre_code").agg(
        F.sum("stations").alias("cluster_size")
    )
    assigned = skew_join(located_stations, nearest, ["position"], spread_by=["code"])
    return join_summary(
        assigned, cluster_sizes, ["centre_code"], spread_by=["code"]
    ).selectExpr(
        "code",
        "latitude",
        "longitude",
        "code = centre_code AS is_centre",
        "centre_code",
        "cluster_size",
    )


def _summarise_patch_offers(neighbours: Neighbourhoods) -> DataFrame:
    """For each offer and patch in range, return the patch's offer count, cheaper-offer count and best other offer."""
    # Build cumulative counts per patch, with a row for every member price and every price to be looked up.
    price_points = union_all(
        [neighbours.members.withColumn("member", F.lit(True)), neighbours.reach]
    )
    price_counts = materialize(
        price_points.groupBy("patch", "price").agg(F.count("member").alias("members"))
    )
    top_offers = (
        top_per_key(neighbours.members, ["patch"], ["offer_no"], 2)
        .groupBy("patch")
        .agg(F.min("offer_no").alias("first_no"), F.max("offer_no").alias("second_no"))
    )
    patch_stats = (
        price_counts.groupBy("patch")
        .agg(F.sum("members").alias("offers"))
        .join(top_offers, "patch")
    )
    cumulative_counts = sum_before(
        price_counts, "cheaper", F.col("members"), ["patch"], ["price"]
    )
    price_lookup = join_summary(
        cumulative_counts, patch_stats, ["patch"], spread_by=["price"]
    )
    return join_summary(
        neighbours.reach, price_lookup, ["patch", "price"], spread_by=["offer_no"]
    ).selectExpr(
        "offer_no",
        "offers",
        "cheaper",
        "IF(first_no = offer_no, second_no, first_no) AS best_no",
    )


def _with_valid_position(stations: DataFrame) -> DataFrame:
    return stations.filter(sphere.on_globe()).withColumn("position", sphere.position())
