"""Map markers and marker clusters for lower zoom levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import sphere
from forecourt.functions.labels import lookup_colour, label, money
from forecourt.functions.times import iso_time_text
from forecourt.schemas import COORDINATES

# Marker colours by main component and by fuel type.
COMPONENT_COLOURS = {"Unleaded": "blue", "Diesel": "green", "Gas": "orange"}
OTHER_COMPONENT_COLOUR = "red"
FUEL_COLOURS = {
    "DL": "blue",
    "E10": "green",
    "LPG": "orange",
    "P95": "beige",
    "P98": "purple",
    "PDL": "gray",
    "U91": "lightgreen",
}
OTHER_FUEL_COLOUR = "white"

MAX_ZOOM = 18
# Each 256-pixel map tile is split into 2**2 by 2**2 cluster cells of 64 pixels.
_TILE_SPLITS = 2


def suburb_markers(wide_df: DataFrame) -> DataFrame:
    """Build a mean-price marker per suburb and main component, located at the centroid of the suburb's rows."""
    coord_aggs = [
        F.expr(f"{func}({name}) AS {name}_{func}")
        for name in COORDINATES
        for func in ("sum", "count")
    ]
    grouped = wide_df.dropna(subset="suburb").groupBy("suburb", "main_component")
    aggregated_df = grouped.agg(F.avg("price").alias("avg_price"), *coord_aggs)
    suburb_window = Window.partitionBy("suburb")
    centroid_cols = [
        F.try_divide(
            F.sum(f"{name}_sum").over(suburb_window),
            F.sum(f"{name}_count").over(suburb_window),
        ).alias(name)
        for name in COORDINATES
    ]
    suburb = F.col("suburb")
    component = F.col("main_component")
    avg_price = F.col("avg_price")
    popup = label(
        "Suburb: ",
        suburb,
        "<br>Main Component: ",
        component,
        "<br>Avg Price: ",
        money(avg_price),
    )
    colour = lookup_colour(component, COMPONENT_COLOURS, OTHER_COMPONENT_COLOUR)
    markers = aggregated_df.select(
        suburb,
        component,
        avg_price,
        *centroid_cols,
        colour.alias("color"),
        popup.alias("popup"),
    )
    return markers.dropna(subset="main_component")


def price_markers(latest_prices: DataFrame) -> DataFrame:
    """Add `color` and `popup` columns to the latest price of each series."""
    fuel = F.col("fueltype")
    price = money(F.col("price"))
    updated_at = iso_time_text(F.col("lastupdated"))
    return latest_prices.withColumns(
        {
            "color": lookup_colour(fuel, FUEL_COLOURS, OTHER_FUEL_COLOUR),
            "popup": label(
                "Fuel type: ",
                fuel,
                "<br>Price: ",
                price,
                "<br>Lastupdated At:",
                updated_at,
            ),
        }
    )


def grid_clusters(
    markers: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Compute the marker count, station count and centroid of each non-empty cell at each grid resolution."""
    return (
        _station_markers(markers)
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .groupBy(
            "cells_per_degree",
            F.expr("int(floor(latitude * cells_per_degree)) AS cell_row"),
            F.expr("int(floor(longitude * cells_per_degree)) AS cell_col"),
        )
        .agg(*_cluster_aggregates())
    )


def zoom_hierarchy(markers: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Build hierarchical marker clusters for web map zoom levels 0 through `max_zoom`.

    A cluster groups the markers in one 64-pixel cell. Each row has the parent cluster's ID, the bounding box
    to zoom to on click, and the `expansion_zoom` at which the cluster first splits (null if it never does).
    `code` is set only for single-station clusters.
    """
    grid_size = 1 << (max_zoom + _TILE_SPLITS)
    x, y = (
        F.greatest(F.least(F.floor(coord * grid_size), F.lit(grid_size - 1)), F.lit(0))
        for coord in sphere.mercator()
    )
    # The highest bit that differs among a cluster's max-zoom cell indices gives the zoom level at which it splits.
    diff_bits = "(min(x) ^ max(x)) | (min(y) ^ max(y))"
    clusters = (
        _station_markers(markers)
        .withColumns({"x": x, "y": y})
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy(
            "zoom",
            *[
                F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS cell_{axis}")
                for axis in "xy"
            ],
        )
        .agg(
            *_cluster_aggregates(),
            F.min("latitude").alias("south"),
            F.min("longitude").alias("west"),
            F.max("latitude").alias("north"),
            F.max("longitude").alias("east"),
            F.expr(
                f"IF(({diff_bits}) > 0, {max_zoom} + 1 - length(bin({diff_bits})), NULL) AS expansion_zoom"
            ),
            F.expr("IF(count(*) = 1, min(code), NULL) AS code"),
        )
    )
    return clusters.selectExpr(
        "format_string('%d/%d/%d', zoom, cell_x, cell_y) AS cluster_id",
        "IF(zoom > 0, format_string('%d/%d/%d', zoom - 1, cell_x DIV 2, cell_y DIV 2), NULL) AS parent_id",
        "*",
    )


def _station_markers(markers: DataFrame) -> DataFrame:
    return (
        markers.filter(sphere.on_globe())
        .groupBy("code", *COORDINATES)
        .agg(F.count("*").alias("markers"))
    )


def _cluster_aggregates() -> list[Column]:
    return [
        F.sum("markers").alias("markers"),
        F.count("*").alias("stations"),
        *[
            F.expr(f"sum({name} * markers) / sum(markers) AS {name}")
            for name in COORDINATES
        ],
    ]
