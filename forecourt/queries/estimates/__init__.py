"""Queries based on data sketches or fitted models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.store import sketch_stations
from forecourt.models import anomalies, forecast, price_factors, segments, suburb_levels
from forecourt.plans import estimates, history_distribution
from forecourt.plans.wide import dated_prices
from forecourt.queries import STORE_AS_OF
from forecourt.runtime.scratch import scratch_dir
from forecourt.sources.store import open_store
from forecourt.sources.tables import read_table, read_tables

FIRST_FORECAST_DAY = date(2023, 10, 25)


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per fuel, by month and overall, for stores too large to sort."""
    return estimates.price_quartiles(open_store(spark, data_dir).prices())


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct station counts per fuel from persisted daily sketches."""
    output = sketch_stations(spark, data_dir, scratch_dir(spark, "sketches"))
    return estimates.reporting_stations(output.read("station_sketches"))


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: stations that report enough of a fuel's prices to bias its mean."""
    return estimates.busiest_stations(open_store(spark, data_dir).prices())


def approx_fuel_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth price density curve per fuel, accurate enough for plotting."""
    return history_distribution.fuel_price_densities(
        read_table(spark, data_dir, "prices")
    )


def adjusted_suburb_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each suburb's price level, controlling for fuel mix and observation dates."""
    prices = dated_prices(
        *read_tables(spark, data_dir, "observations", "prices", "stations")
    )
    return suburb_levels.adjusted_prices(prices)


def price_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model and return actual and predicted prices for the holdout set (every fifth day of the month)."""
    return price_factors.train_price_model(
        spark, data_dir, scratch_dir(spark, "model")
    ).read("predictions")


def closing_price_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return actual and forecast daily closing prices per series, starting at `first_day`."""
    output = forecast.forecast_closing_prices(
        spark, data_dir, scratch_dir(spark, "forecast"), first_day
    )
    return output.read("forecasts")


def station_pricing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five pricing segments."""
    return segments.segment_stations(
        spark, data_dir, scratch_dir(spark, "segments")
    ).read("stations")


def price_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return an anomaly score for every valid raw price, with the likely error type for outliers."""
    return anomalies.score_anomalies(
        spark, as_of, data_dir, data_dir, scratch_dir(spark, "anomalies")
    ).read("scores")
