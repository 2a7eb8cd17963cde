"""Incremental updates of the dashboard aggregates, at a cost proportional to the size of the price batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.plans.dashboard import STATION_DAY_KEYS, TOTAL_COLUMNS, cheapest_offer
from forecourt.runtime.evaluation import coalesce_if_small, union_all

# A sum this many times smaller than its terms has lost too much precision to floating-point cancellation.
_MAX_CANCELLATION_RATIO = 1000


def find_affected_station_days(station_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Return station-days with incoming prices, flagged `reopened` if any is at or before their last update."""
    dated_prices = prices.withColumn("price_day", F.to_date("lastupdated"))
    earliest = dated_prices.groupBy(*STATION_DAY_KEYS).agg(
        F.min("lastupdated").alias("earliest")
    )
    affected = station_days.join(earliest, STATION_DAY_KEYS)
    return affected.selectExpr(
        *station_days.columns, "earliest <= lastupdated AS reopened"
    )


def update_daily_stats(
    daily_stats: DataFrame, old_days: DataFrame, new_days: DataFrame
) -> DataFrame:
    """Update daily stats by retracting the station-day aggregates in `old_days` and adding those in `new_days`.

    A row is flagged `unsure` when retraction is unreliable: either the minimum price increased and the next
    lowest is unknown, or an extreme price caused catastrophic cancellation in the total.
    """
    keys = ["price_day", "fueltype"]
    offer = cheapest_offer()
    partial_aggregates = [
        daily_stats.selectExpr(*keys, *TOTAL_COLUMNS, "stations", "cheapest AS held"),
        old_days.select(
            *keys,
            *[F.expr(f"-{name} AS {name}") for name in TOTAL_COLUMNS],
            F.expr("-1L AS stations"),
            offer,
        ),
        new_days.select(
            *keys, *TOTAL_COLUMNS, F.expr("1L AS stations"), offer.alias("offered")
        ),
    ]
    min_increased = (
        "min(cheapest) = min(held) AND coalesce(min(offered) > min(held), true)"
    )
    precision_lost = f"NOT sum(abs(price_total)) - {_MAX_CANCELLATION_RATIO} * abs(sum(price_total)) <= 0"
    return (
        coalesce_if_small(union_all(partial_aggregates))
        .groupBy(*keys)
        .agg(
            *[F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS],
            F.expr("least(min(held), min(offered)) AS cheapest"),
            F.expr("sum(stations) AS stations"),
            F.expr(f"coalesce({min_increased} OR {precision_lost}, false) AS unsure"),
        )
    )


def update_station_counts(
    previous_kpis: DataFrame,
    previous_series: DataFrame,
    new_days: DataFrame,
    today: date,
) -> DataFrame:
    """Return the previous station counts plus the increments from `new_days`, as `dashboard.station_counts` rows.

    `previous_series` must contain the earlier `latest_per_series` rows for every station in `new_days`.
    """
    station_flags = union_all(
        [
            previous_series.selectExpr(
                "code", "true AS known", "reported_today AS known_today"
            ),
            new_days.selectExpr("code", f"price_day = DATE '{today}' AS today"),
        ]
    )
    increments = station_flags.groupBy("code").agg(
        F.expr("bigint(bool_or(known) IS NULL) AS period_stations"),
        F.expr(
            "bigint(bool_or(today) AND bool_or(known_today) IS NOT TRUE) AS today_stations"
        ),
    )
    count_exprs = [
        f"IF(span = '{span}', stations_reporting, 0) AS {span}_stations"
        for span in ("period", "today")
    ]
    return union_all([previous_kpis.selectExpr(*count_exprs), increments.drop("code")])
