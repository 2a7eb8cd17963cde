"""Sketch-based estimates that scan the prices once, use bounded memory and shuffle only the sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.quantiles import QUARTILES

# The relative rank error of a quartile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2**14 registers give a distinct count a standard error of 0.8%, in about 8 kB.
_REGISTER_BITS = 14


def price_quartiles(prices: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles per fuel, by month and overall (`all`)."""
    months = F.array(F.trunc(F.to_date("lastupdated"), "month"), F.lit(None))
    return (
        prices.dropna(subset="price")
        .select("fueltype", "price", F.explode(months).alias("month"))
        .groupBy("fueltype", "month")
        .agg(
            F.count("*").alias("price_count"),
            F.min("price").alias("min_price"),
            F.percentile_approx(
                "price", list(QUARTILES.values()), _QUANTILE_ACCURACY
            ).alias("quartiles"),
            F.max("price").alias("max_price"),
        )
        .selectExpr(
            "fueltype",
            "coalesce(left(string(month), 7), 'all') AS price_month",
            "price_count",
            "min_price",
            *[f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)],
            "max_price",
        )
    )


def station_sketches(prices: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of station codes per fuel and date."""
    # Hash the code first because the sketch ignores empty strings.
    return prices.groupBy("fueltype", F.to_date("lastupdated").alias("price_day")).agg(
        F.count("*").alias("price_rows"),
        F.hll_sketch_agg(F.xxhash64("stationcode"), _REGISTER_BITS).alias("stations"),
    )


def reporting_stations(sketches: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate daily and rolling distinct station counts from `station_sketches`.

    The rolling window covers each date and the `trailing_days` before it.
    """
    rolling_counts = (
        sketches.withColumn(
            "price_day",
            F.explode(F.sequence("price_day", F.date_add("price_day", trailing_days))),
        )
        .groupBy("fueltype", "price_day")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("period_stations")
        )
    )
    daily_counts = sketches.withColumn(
        "day_stations", F.hll_sketch_estimate("stations")
    ).drop("stations")
    return daily_counts.join(rolling_counts, ["fueltype", "price_day"])


def busiest_stations(prices: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every station with more than `share` of a fuel's rows, and none with under half of that.

    A frequent-items sketch with m counters has an error below 3.5 / m of the row count, regardless of row order.
    With 20 / share counters, a threshold of 0.75 * share satisfies both guarantees.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("stationcode"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        prices.groupBy("fueltype")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("fuel_rows"))
        .select(
            "fueltype",
            F.inline("frequent").alias("stationcode", "estimated_rows"),
            "fuel_rows",
        )
        .filter(F.col("estimated_rows") > F.col("fuel_rows") * (0.75 * share))
    )
