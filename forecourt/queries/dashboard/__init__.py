"""Queries for dashboard metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.archive import valid_combined
from forecourt.jobs.dashboard import build_dashboard
from forecourt.plans import backfill, combined_records, dashboard, station_lists
from forecourt.queries import STORE_AS_OF
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize, scratch_dir
from forecourt.sources.store import open_store
from forecourt.sources.tables import read_table

TREND_FUELS = ("DL", "E10", "H70", "LPG", "SY5", "U91")


def dashboard_build(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Run a full dashboard build and return the daily means, today's means, and each fuel's mean and share."""
    output = build_dashboard(spark, as_of, data_dir, scratch_dir(spark, "dashboard"))
    return union_all(output.read(name) for name in dashboard.PANELS)


def dashboard_price_history(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return the last 30 days of prices with station details, numbered in display order."""
    return dashboard.price_history(open_store(spark, data_dir), as_of)


def dashboard_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return the mean price, reporting station count and cheapest fuel for the last 30 days and for today."""
    kpis = dashboard.compute_store_kpis(open_store(spark, data_dir), as_of)
    return kpis.selectExpr(
        "span", "avg_price", "* EXCEPT (span, avg_price, price_rows)"
    )


def dashboard_trend_grid(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = STORE_AS_OF,
    fuels: Sequence[str] | None = TREND_FUELS,
) -> DataFrame:
    """Build the trend chart's dense grid of observed dates and fuels, filtered to `fuels`, with nulls for gaps."""
    prices = dashboard.select_fuels(
        dashboard.period_prices(open_store(spark, data_dir), as_of), fuels
    )
    daily_stats = prices.groupBy(
        F.to_date("lastupdated").alias("price_day"), "fueltype"
    ).agg(*dashboard.price_aggregates())
    return dashboard.trend_grid(materialize(daily_stats.drop("cheapest")))


def dashboard_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the end-of-day KPIs for every day in the store."""
    return backfill.compute_daily_kpis(open_store(spark, data_dir))


def history_plus_live(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Merge the 30-day history with the live combined records, which take precedence when both have a price."""
    live_df = valid_combined(read_table(spark, data_dir, "relay_messages"))
    return combined_records.history_plus_live(
        open_store(spark, data_dir), live_df, as_of
    )


def cheapest_stations_by_fuel(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF, count: int = 15
) -> DataFrame:
    """Return the `count` stations with the lowest current price for each fuel."""
    return station_lists.cheapest_stations(open_store(spark, data_dir), as_of, count)


def silent_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return inactive stations, which the dashboard omits because they have no updates in its 30-day window."""
    return station_lists.silent_stations(open_store(spark, data_dir), as_of)
