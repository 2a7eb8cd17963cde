"""Batch job that builds all dashboard tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.reshape import pivot_in_blocks
from forecourt.plans import dashboard, maps
from forecourt.runtime.evaluation import coalesce_if_small, memoize
from forecourt.runtime.scratch import materialize, scratch_scope
from forecourt.sources.commits import Commit, Outputs, publish
from forecourt.sources.store import open_store


def build_dashboard_tables(
    load_daily_stats: Callable[[], DataFrame],
    get_station_counts: Callable[[], DataFrame],
    today: date,
    fuels: Sequence[str] | None = None,
) -> Outputs:
    """Build the dashboard's KPI and chart outputs.

    The callables return the materialized `day_figures` result and the `station_counts` result.
    They run while the commit's other tables are being written. `fuels` filters the trend chart.
    """
    get_daily_stats = memoize(lambda: coalesce_if_small(load_daily_stats()))
    get_panels = memoize(lambda: dashboard.build_panels(get_daily_stats(), today))
    return {
        **{name: lambda name=name: get_panels()[name] for name in dashboard.PANELS},
        "day_figures": get_daily_stats,
        "key_figures": lambda: dashboard.key_figures(
            stations=get_station_counts(), days=get_daily_stats(), today=today
        ),
        "daily_by_fuel": lambda: pivot_in_blocks(
            get_panels()["daily"], "price_day", "fueltype", "avg_price", "price_"
        ),
        "trend_grid": lambda: dashboard.trend_grid(
            dashboard.select_fuels(get_daily_stats(), fuels)
        ),
    }


def build_period_tables(
    station_days: DataFrame, today: date, fuels: Sequence[str] | None = None
) -> Outputs:
    """Build the dashboard outputs from the materialized `aggregate_station_days` result for the whole period."""
    get_station_counts = partial(dashboard.station_counts, station_days, today)
    return build_dashboard_tables(
        lambda: materialize(dashboard.day_figures(station_days)),
        get_station_counts,
        today,
        fuels,
    )


@scratch_scope()
def build_dashboard(
    spark: SparkSession,
    as_of: datetime,
    store_dir: str,
    output_dir: str,
    fuels: Sequence[str] | None = None,
) -> Commit:
    """Write every dashboard panel for the 30 days before `as_of` from a single snapshot of the store."""
    store = open_store(spark, store_dir)
    today = as_of.date()
    station_days = materialize(dashboard.load_station_days(store, as_of))
    markers = {
        "latest_prices": lambda: maps.price_markers(
            dashboard.latest_prices_for_stations(station_days, store.stations(), today)
        )
    }
    return publish(
        spark,
        output_dir,
        {**build_period_tables(station_days, today, fuels), **markers},
    )
