"""Distributions of historical prices: histograms, kernel density estimates and box plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.distribution import density_curves, histogram
from forecourt.operators.quantiles import (
    compute_box_plot_stats,
    compute_iqr_fences,
    outlier_side,
    value_counts,
)
from forecourt.operators.skew import join_summary
from forecourt.plans.wide import with_fuels, with_prices
from forecourt.runtime.scratch import materialize

_KDE_STEPS_PER_BANDWIDTH = 64


def price_histogram(
    prices: DataFrame, bin_counts: Sequence[int] = (30, 15)
) -> DataFrame:
    """Count prices in equal-width bins between the minimum and maximum."""
    return histogram(prices, "price", bin_counts).withColumnRenamed(
        "value_count", "price_count"
    )


def price_density(prices: DataFrame, bin_count: int = 30) -> DataFrame:
    """Compute the exact KDE of all prices, plus a version scaled to overlay a histogram of `bin_count` bins."""
    return density_curves(prices, [], "price").selectExpr(
        "point_no",
        "grid_value AS grid_price",
        "density",
        f"density * value_count * (high - low) / {bin_count:d} AS scaled_density",
    )


def fuel_price_densities(prices: DataFrame) -> DataFrame:
    """Approximate each fuel's KDE for plotting, at a cost independent of the number of distinct prices."""
    curves = density_curves(
        prices, ["fuel_code"], "price", steps_per_bandwidth=_KDE_STEPS_PER_BANDWIDTH
    )
    return curves.selectExpr(
        "fuel_code", "point_no", "grid_value AS grid_price", "bandwidth", "density"
    )


def box_stats(rows: DataFrame) -> DataFrame:
    """Compute box plot statistics of prices per fuel name."""
    return compute_box_plot_stats(_price_counts(rows), ["fuel_name"]).withColumnRenamed(
        "value_count", "price_count"
    )


def box_outliers(
    observations: DataFrame, prices: DataFrame, fuels: DataFrame
) -> DataFrame:
    """Return observed prices outside the IQR fences for their fuel name, with the side and fence value."""
    fuel_prices = with_fuels(
        prices.withColumnRenamed("observation", "observation_no"), fuels, "inner"
    )
    fences = compute_iqr_fences(
        _price_counts(with_prices(observations, fuel_prices, "inner")), ["fuel_name"]
    )
    # Filter first so that the second join to observations only handles the few outliers.
    outliers = (
        join_summary(fuel_prices, fences, ["fuel_name"], spread_by=["observation_no"])
        .withColumn("side", outlier_side(F.col("price")))
        .dropna(subset="side")
        .withColumn("fence", F.expr("IF(side = 'low', low_fence, high_fence)"))
    )
    return with_prices(observations, materialize(outliers), "inner").select(
        "fuel_name",
        "observation_no",
        "service_station_no",
        "fuel_code",
        "price",
        "side",
        "fence",
    )


def _price_counts(rows: DataFrame) -> DataFrame:
    return materialize(
        value_counts(rows.dropna(subset="fuel_name"), ["fuel_name"], "price")
    )
