"""Price change statistics and daily aggregates over the stored prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import MICROS_PER_DAY, epoch_micros, timestamp_literal
from forecourt.operators.ordered import last_before
from forecourt.schemas import PRICE_COLUMNS, SERIES_KEY

# A price expires after this many days unless it is superseded first.
PRICE_VALIDITY_DAYS = 30


def change_profile(prices: DataFrame) -> DataFrame:
    """Count rises, cuts and unchanged prices per fuel, weekday (Monday is 1) and hour, with the mean rise and cut."""
    non_null_df = prices.select(*PRICE_COLUMNS).dropna(subset="price")
    updates = last_before(
        non_null_df, "previous", F.col("price"), SERIES_KEY, ["lastupdated"]
    ).dropna(subset="previous")
    return (
        updates.withColumn("change", F.expr("price - previous"))
        .withColumns(
            {
                "weekday_no": F.weekday("lastupdated") + 1,
                "price_hour": F.hour("lastupdated"),
            }
        )
        .groupBy("fueltype", "weekday_no", "price_hour")
        .agg(
            F.expr("count_if(change > 0) AS rises"),
            F.expr("count_if(change < 0) AS cuts"),
            F.expr("count_if(change = 0) AS unchanged"),
            F.expr("avg(change) FILTER (WHERE change > 0) AS avg_rise"),
            F.expr("avg(-change) FILTER (WHERE change < 0) AS avg_cut"),
        )
    )


def time_weighted_daily(
    prices: DataFrame, as_of: datetime, validity_days: int = PRICE_VALIDITY_DAYS
) -> DataFrame:
    """Compute the mean price per fuel and date before `as_of`, weighted by how long each price was in effect."""
    filtered_df = prices.filter(
        F.isnotnull("price") & (F.col("lastupdated") < timestamp_literal(as_of))
    )
    with_age_df = filtered_df.select(
        *SERIES_KEY, "price", (-epoch_micros(F.col("lastupdated"))).alias("age")
    )
    start = -F.col("age")
    stop = F.least(
        "replaced",
        start + validity_days * MICROS_PER_DAY,
        epoch_micros(timestamp_literal(as_of)),
    )
    # In reverse chronological order, the preceding row is the update that superseded this price.
    intervals = last_before(
        with_age_df, "replaced", start, SERIES_KEY, ["age"]
    ).withColumns({"start": start, "stop": stop})
    first_day_start = F.col("start") - F.pmod("start", F.lit(MICROS_PER_DAY))
    daily_intervals = (
        intervals.filter("stop > start")
        .withColumn(
            "day_start",
            F.explode(
                F.sequence(first_day_start, F.col("stop") - 1, F.lit(MICROS_PER_DAY))
            ),
        )
        .withColumn("day_stop", F.col("day_start") + MICROS_PER_DAY)
        .withColumn(
            "hours",
            F.expr("(least(stop, day_stop) - greatest(start, day_start)) / 3.6e9"),
        )
    )
    return daily_intervals.groupBy(
        "fueltype",
        F.expr(f"date_from_unix_date(day_start DIV {MICROS_PER_DAY}) AS price_day"),
    ).agg(
        # Only a series' last interval of the day is not superseded that day, so each station counts once.
        F.expr("count_if(replaced IS NULL OR replaced >= day_stop) AS stations"),
        F.expr("sum(hours) AS hours_in_force"),
        F.expr("sum(price * hours) / sum(hours) AS weighted_price"),
    )


def daily_summary(prices: DataFrame) -> DataFrame:
    """Compute the row count, mean price and minimum price per date and fuel."""
    return prices.groupBy(F.to_date("lastupdated").alias("price_day"), "fueltype").agg(
        F.count("*").alias("price_rows"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
    )
