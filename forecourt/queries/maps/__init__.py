"""Queries for the live map and for local markets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import dashboard, local_markets, maps, station_lists
from forecourt.queries import STORE_AS_OF
from forecourt.sources.store import open_store


def latest_price_markers(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return the latest price per station and fuel, with coordinates, marker colour and popup text."""
    latest_prices = dashboard.load_latest_series(open_store(spark, data_dir), as_of)
    return maps.price_markers(
        latest_prices.select(
            "code", "fueltype", "lastupdated", "price", "latitude", "longitude"
        )
    )


def marker_grid_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Group markers into grid cells at three resolutions, with each cell's count and centroid."""
    return maps.grid_clusters(
        dashboard.load_latest_series(open_store(spark, data_dir), as_of)
    )


def marker_zoom_hierarchy(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Build hierarchical marker clusters for every web map zoom level."""
    return maps.zoom_hierarchy(
        dashboard.load_latest_series(open_store(spark, data_dir), as_of)
    )


def marker_radius_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 2.0
) -> DataFrame:
    """Cluster stations within `radius_km` of a centre, so that grid boundaries do not split neighbours."""
    return local_markets.radius_clusters(
        open_store(spark, data_dir).stations(), radius_km
    )


def station_proximity_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Group stations into local markets: connected components of neighbours within `radius_km`."""
    return local_markets.proximity_clusters(
        open_store(spark, data_dir).stations(), radius_km
    )


def nearby_cheapest_station(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    radius_km: float = 5.0,
) -> DataFrame:
    """Find the competitors within `radius_km` for each station and fuel, and identify the cheapest."""
    store = open_store(spark, data_dir)
    return local_markets.find_nearby_competitors(
        station_lists.current_prices(store, as_of), store.stations(), radius_km
    )
