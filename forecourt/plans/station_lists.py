"""Lists of the cheapest stations and of inactive stations, to supplement the dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import timestamp_literal
from forecourt.operators.keyed import last_per_key, top_per_key
from forecourt.plans.dashboard import to_combined_schema, period_start, recent_prices
from forecourt.runtime.scratch import materialize
from forecourt.sources.store import Store


def current_prices(store: Store, as_of: datetime) -> DataFrame:
    """Return the latest non-null price per station and fuel in the reporting period."""
    return last_per_key(
        recent_prices(store, as_of).dropna(subset="price"),
        ["code", "fueltype"],
        ["lastupdated"],
    )


def cheapest_stations(store: Store, as_of: datetime, count: int = 15) -> DataFrame:
    """Return the `count` cheapest stations per fuel, with the fuel's mean current price across all stations."""
    station_prices = materialize(
        current_prices(store, as_of).join(
            store.stations().select("code", "brand", "name"), "code"
        )
    )
    avg_prices = station_prices.groupBy("fueltype").agg(
        F.avg("price").alias("avg_current_price")
    )
    return (
        top_per_key(station_prices, ["fueltype"], ["price", "code"], count)
        .join(avg_prices, "fueltype")
        .select(
            "fueltype",
            "rank_no",
            "code",
            "price",
            "lastupdated",
            "brand",
            "name",
            "avg_current_price",
        )
    )


def silent_stations(store: Store, as_of: datetime) -> DataFrame:
    """Return stations with no price rows in the reporting period, with the days since their last update."""
    station_activity = (
        to_combined_schema(store.prices())
        .groupBy("code")
        .agg(
            F.count("*").alias("price_rows"), F.max("lastupdated").alias("last_update")
        )
    )
    return (
        store.stations()
        .select("code", "brand", "name")
        .join(station_activity, "code", "left")
        .filter(
            F.isnull("last_update")
            | (F.col("last_update") <= timestamp_literal(period_start(as_of)))
        )
        .fillna(0, ["price_rows"])
        .withColumn(
            "silent_days", F.datediff(F.lit(as_of.date()), F.to_date("last_update"))
        )
    )
