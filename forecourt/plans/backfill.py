"""Backfill of the dashboard KPIs as of the end of each historical day.

A price is included in the rolling periods from its own date, `first_day`, through `last_day`, which is 30
days later, or 29 for a price set exactly at midnight. Prices are pre-aggregated to a few rows per date span
before the spans are exploded into individual days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.times import start_of_day
from forecourt.plans.dashboard import (
    PERIOD_DAYS,
    to_combined_schema,
    price_aggregates,
    join_stations,
)
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize
from forecourt.sources.store import Store

_SPAN_COLUMNS = ["first_day", "last_day"]


def compute_daily_kpis(store: Store) -> DataFrame:
    """Return one row per date from the first price to the last, with its rolling-period and same-day KPIs."""
    price_date = F.to_date("lastupdated")
    is_midnight = (F.col("lastupdated") == start_of_day(price_date)).cast("int")
    station_codes_df = store.stations().select("code")
    prices_df = to_combined_schema(store.prices()).withColumns(
        dict(
            zip(
                _SPAN_COLUMNS,
                (price_date, F.date_add(price_date, PERIOD_DAYS - is_midnight)),
            )
        )
    )
    price_stats_df = (
        join_stations(prices_df, station_codes_df)
        .groupBy(*_SPAN_COLUMNS)
        .agg(*price_aggregates())
    )
    spans_df = materialize(
        union_all([price_stats_df, _station_counts(prices_df, station_codes_df)])
    )
    kpis_df = (
        spans_df.withColumn("price_day", F.explode(F.sequence(*_SPAN_COLUMNS)))
        .groupBy("price_day")
        .agg(
            *_kpi_aggregates("period", "true", "price_day >= uncovered_from"),
            *_kpi_aggregates(
                "today", "price_day = first_day", "price_day = first_day AND opens_day"
            ),
        )
    )
    calendar_df = spans_df.agg(
        F.sequence(F.min("first_day"), F.max("first_day")).alias("days")
    )
    return (
        calendar_df.select(F.explode("days").alias("price_day"))
        .join(kpis_df, "price_day", "left")
        .fillna(0, ["period_stations", "today_stations"])
    )


def _station_counts(prices_df: DataFrame, station_codes_df: DataFrame) -> DataFrame:
    """Count stations per span. A station counts only from the first day not covered by its earlier spans."""
    # A station has at most two rows per date, which bounds the window partition size.
    station_window = Window.partitionBy("code").orderBy(*_SPAN_COLUMNS)
    station_days_df = (
        prices_df.select("code", *_SPAN_COLUMNS)
        .distinct()
        .join(station_codes_df, "code")
    )
    spans_df = station_days_df.select(
        *_SPAN_COLUMNS,
        F.greatest(
            "first_day", F.date_add(F.lag("last_day").over(station_window), 1)
        ).alias("uncovered_from"),
        (~F.lag("first_day").over(station_window).eqNullSafe(F.col("first_day"))).alias(
            "opens_day"
        ),
    )
    return spans_df.groupBy(*spans_df.columns).agg(F.count("*").alias("stations"))


def _kpi_aggregates(
    prefix: str, price_condition: str, station_condition: str
) -> list[Column]:
    price_filter = f"FILTER (WHERE {price_condition})"
    return [
        F.expr(
            f"try_divide(sum(price_total) {price_filter}, sum(priced_rows) {price_filter}) AS {prefix}_avg_price"
        ),
        F.expr(
            f"sum(stations) FILTER (WHERE {station_condition}) AS {prefix}_stations"
        ),
        F.expr(f"(min(cheapest) {price_filter}).price AS {prefix}_min_price"),
        F.expr(
            f"(min(cheapest) {price_filter}).fueltype AS {prefix}_cheapest_fueltype"
        ),
    ]
