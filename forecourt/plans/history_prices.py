"""Mean prices, rankings and trends over the historical prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import round_mean
from forecourt.functions.times import week_end
from forecourt.operators.ordered import number_rows_within_group
from forecourt.operators.reshape import pivot_categories
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize

# Defaults for the date of the hourly report and the size of the cheapest-suburb ranking.
FOCUS_DAY = date(2023, 2, 23)
CHEAPEST_SUBURB_COUNT = 15

ANALYSIS_REPORTS = (
    "fuel",
    "component",
    "company",
    "cheapest_suburb",
    "day",
    "hour_on_day",
)
MARKET_REPORTS = {
    "country": "hq_country",
    "company": "company",
    "suburb": "suburb",
    "hour": "price_hour",
}


def compute_price_stats(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, mean, min and max price per group, excluding rows with a null key."""
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(*_price_aggregates())


def cheapest(stats: DataFrame, key: str, count: int) -> DataFrame:
    """Return the `count` groups with the lowest mean price."""
    return stats.orderBy(*_cheapest_first(key)).limit(count)


def daily_means(rows: DataFrame) -> DataFrame:
    """Compute price statistics per date and fuel."""
    return compute_price_stats(rows, "price_date", "fuel_code")


def hourly_means(rows: DataFrame, day: date = FOCUS_DAY) -> DataFrame:
    """Compute price statistics per hour and fuel for the given day."""
    return compute_price_stats(
        rows.filter(F.col("price_date") == day), "price_hour", "fuel_code"
    )


def weekly_means(rows: DataFrame) -> DataFrame:
    """Compute the mean price per fuel and week (Tuesday to Monday), omitting weeks without prices."""
    prices_with_week = rows.dropna(subset="price").withColumn(
        "week_end", week_end(F.col("price_date"))
    )
    return compute_price_stats(prices_with_week, "fuel_code", "week_end").drop(
        "min_price", "max_price"
    )


def price_gaps(rows: DataFrame) -> DataFrame:
    """Count each fuel's dates with and without a price, out of the dates on which any fuel was observed."""
    daily_stats = materialize(daily_means(rows))
    observed_days = daily_stats.select("price_date").distinct().count()
    return daily_stats.groupBy("fuel_code").agg(
        F.lit(observed_days).cast("bigint").alias("observed_days"),
        F.count("avg_price").alias("priced_days"),
        (observed_days - F.count("avg_price")).alias("gap_days"),
    )


def pivot_by_fuel(
    means: DataFrame, index: str, fuels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot mean prices to one row per `index` value and one column per fuel. Defaults to all fuels."""
    return pivot_categories(means, index, "fuel_code", "avg_price", "price_", fuels)


def analysis_reports(
    wide: DataFrame,
    prices: DataFrame,
    day: date = FOCUS_DAY,
    suburb_count: int = CHEAPEST_SUBURB_COUNT,
) -> DataFrame:
    """Build the `ANALYSIS_REPORTS` as one table. Per-fuel means include prices with no matching observation."""
    groups = {
        "component": ["main_component"],
        "company": ["company"],
        "cheapest_suburb": ["suburb"],
        "day": ["price_date", "fuel_code"],
        "hour_on_day": ["price_hour", "fuel_code"],
    }
    stats = _aggregate_reports(
        wide.withColumn(
            "price_hour", F.when(F.col("price_date") == day, F.col("price_hour"))
        ),
        groups,
    )
    rankings = [
        compute_price_stats(
            prices.withColumnRenamed("fuel_code", "label"), "label"
        ).withColumn("report", F.lit("fuel")),
        stats.filter("report IN ('component', 'company')"),
        cheapest(stats.filter("report = 'cheapest_suburb'"), "label", suburb_count),
    ]
    trends = stats.filter("report IN ('day', 'hour_on_day')")
    reports = union_all(
        [_rank_reports(union_all(rankings)).withColumn("fuel_code", F.lit("")), trends]
    )
    return reports.select("report", "label", "fuel_code", "avg_price", "rank_no")


def market_reports(wide: DataFrame) -> DataFrame:
    """Build the `MARKET_REPORTS` as one table, with countries and companies ranked by mean price."""
    stats = _aggregate_reports(
        wide, {name: [key] for name, key in MARKET_REPORTS.items()}
    )
    is_ranked = F.col("report").isin("country", "company")
    return union_all([_rank_reports(stats.filter(is_ranked)), stats.filter(~is_ranked)])


def brand_premiums(rows: DataFrame) -> DataFrame:
    """Compute a price index per company and fuel, relative to the market mean on the same days."""
    daily_totals = (
        rows.dropna(subset="price")
        .groupBy("fuel_code", "price_date", "company")
        .agg(F.count("*").alias("prices"), F.sum("price").alias("total"))
    )
    market_window = Window.partitionBy("fuel_code", "price_date")
    return (
        daily_totals.withColumn(
            "market_price",
            F.sum("total").over(market_window) / F.sum("prices").over(market_window),
        )
        .dropna(subset="company")
        .groupBy("company", "fuel_code")
        .agg(
            F.expr("sum(prices) AS price_count"),
            F.expr("sum(total) / sum(prices) AS avg_price"),
            F.expr("sum(prices * market_price) / sum(prices) AS avg_market_price"),
        )
        .withColumn(
            "price_index", F.expr("try_divide(100 * avg_price, avg_market_price)")
        )
    )


def grade_spreads(rows: DataFrame, base_fuel: str) -> DataFrame:
    """Compute the mean spread over `base_fuel` at the same station and date, per company and fuel.

    Spreads use daily mean prices, so each station-day has equal weight.
    """
    station_day_keys = ["service_station_no", "company", "price_date"]
    base_price = F.max(
        F.when(F.col("fuel_code") == base_fuel, F.col("avg_price"))
    ).over(Window.partitionBy(*station_day_keys))
    return (
        compute_price_stats(rows, *station_day_keys, "fuel_code")
        .withColumn("spread", F.col("avg_price") - base_price)
        .filter(F.isnotnull("spread") & (F.col("fuel_code") != base_fuel))
        .groupBy("company", "fuel_code")
        .agg(F.count("*").alias("station_days"), F.avg("spread").alias("avg_spread"))
    )


def longest_trend_streaks(rows: DataFrame) -> DataFrame:
    """Split each fuel's daily mean prices into maximal rising, falling or flat runs (gaps and islands)."""
    by_date = Window.partitionBy("fuel_code").orderBy("price_date")
    means = (
        daily_means(rows)
        .dropna(subset="avg_price")
        .withColumn("mean", round_mean(F.col("avg_price")))
    )
    daily_changes = (
        means.withColumns(
            {
                "from_date": F.lag("price_date").over(by_date),
                "from_mean": F.lag("mean").over(by_date),
            }
        )
        .dropna(subset="from_date")
        .withColumn(
            "direction",
            F.expr(
                "IF(mean > from_mean, 'rise', IF(mean < from_mean, 'fall', 'flat'))"
            ),
        )
    )
    direction_changed = ~F.col("direction").eqNullSafe(F.lag("direction").over(by_date))
    return (
        daily_changes.withColumn("run_no", F.count_if(direction_changed).over(by_date))
        .groupBy("fuel_code", "run_no")
        .agg(
            F.min("from_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            F.max("direction").alias("direction"),
            F.count("*").cast("int").alias("step_count"),
            F.min_by("from_mean", "price_date").alias("start_price"),
            F.max_by("mean", "price_date").alias("end_price"),
        )
        .drop("run_no")
    )


def _price_aggregates() -> list[Column]:
    return [
        F.count("price").alias("price_count"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def _aggregate_reports(
    rows: DataFrame, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute price statistics for several grouping sets in one scan.

    Each report's first key provides its `label` and must be unique to that report.
    """
    keys = list(dict.fromkeys(key for group in groups.values() for key in group))
    labels = [group[0] for group in groups.values()]
    not_null_conditions = {
        name: " AND ".join(f"{key} IS NOT NULL" for key in group)
        for name, group in groups.items()
    }
    stats = rows.groupingSets(list(map(list, groups.values())), *keys).agg(
        *_price_aggregates()
    )
    reports = stats.select(
        F.coalesce(
            *[
                F.when(F.expr(condition), name)
                for name, condition in not_null_conditions.items()
            ]
        ).alias("report"),
        F.coalesce(*[F.col(label).cast("string") for label in labels]).alias("label"),
        *[name for name in stats.columns if name not in labels],
    )
    return materialize(reports.dropna(subset="report"))


def _rank_reports(reports: DataFrame) -> DataFrame:
    return number_rows_within_group(
        reports, "rank_no", ["report"], _cheapest_first("label")
    )


def _cheapest_first(key: str) -> list[Column | str]:
    return [round_mean(F.col("avg_price")).asc_nulls_last(), key]
