"""Queries over the historical tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import history as jobs
from forecourt.operators import correlation, profile
from forecourt.operators.reshape import one_hot_encode
from forecourt.plans import history_distribution, history_prices, history_quality, maps
from forecourt.plans.wide import (
    HISTORY_TABLES,
    dated_prices,
    observed_prices,
    build_wide_table,
    with_fuels,
    with_prices,
    with_stations,
)
from forecourt.runtime.evaluation import run_in_parallel, union_all
from forecourt.runtime.scratch import materialize, scratch_dir
from forecourt.sources.csv_exports import read_export
from forecourt.sources.tables import read_table, read_tables

PIVOT_FUELS = ("DL", "E10", "LPG", "P95", "P98", "PDL", "SY5", "U91")
COMPONENTS = ("Diesel", "Gas", "Synthetic", "Unleaded")


def history_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main analysis and return mean prices by fuel, component, company, cheapest suburb, day and hour."""
    output = jobs.analyse_history(spark, data_dir, scratch_dir(spark, "analysis"))
    return union_all(output.read(name) for name in history_prices.ANALYSIS_REPORTS)


def history_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market analysis and return mean, min and max prices by headquarters country, company, suburb and hour."""
    output = jobs.analyse_market(spark, data_dir, scratch_dir(spark, "market"))
    return union_all(output.read(name) for name in history_prices.MARKET_REPORTS)


def history_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly analysis and return the mean price per fuel and week."""
    return jobs.analyse_weeks(spark, data_dir, scratch_dir(spark, "weeks")).read(
        "weekly_means"
    )


def wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation joined to its prices and its fuel, station and company attributes."""
    return build_wide_table(*read_tables(spark, data_dir, *HISTORY_TABLES))


def bucketed_wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table from a copy of the historical data bucketed by observation number."""
    return wide_prices(
        spark, jobs.bucket_history(spark, data_dir, scratch_dir(spark, "buckets")).path
    )


def history_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every column of the historical tables and the wide table."""
    tables = dict(zip(HISTORY_TABLES, read_tables(spark, data_dir, *HISTORY_TABLES)))
    return history_quality.missing_values(tables, build_wide_table(**tables))


def history_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of the numeric and time columns."""
    observations, prices, stations = read_tables(
        spark, data_dir, "observations", "prices", "stations"
    )
    numeric_df = observed_prices(observations, prices, stations).drop(
        "fuel_code", "company", "suburb"
    )
    return history_quality.summary_statistics(prices, materialize(numeric_df))


def observation_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last observation dates and the date coverage of that range."""
    return history_quality.date_range(read_table(spark, data_dir, "observations"))


def category_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries, main components and fuel codes."""
    sources = {
        "hq_country": "companies",
        "main_component": "fuels",
        "fuel_code": "prices",
        "fueltype": "stored_prices",
    }
    return profile.distinct_values(
        {
            column: read_table(spark, data_dir, table)
            for column, table in sources.items()
        }
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fuels per component, stations per brand, companies per country and prices per fuel, with their shares."""
    sources = {
        "main_component": "fuels",
        "brand": "stations",
        "hq_country": "companies",
        "fuel_code": "prices",
    }
    return profile.category_shares(
        {
            column: read_table(spark, data_dir, table)
            for column, table in sources.items()
        }
    )


def history_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and duplicate join keys, which cause row loss or fan-out in the historical joins."""
    return history_quality.check_join_integrity(
        *read_tables(spark, data_dir, *HISTORY_TABLES)
    )


def observed_prices_preview(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the first `count` rows of observations joined to prices, in a deterministic order."""
    joined_df = with_prices(
        *read_tables(spark, data_dir, "observations", "prices")
    ).select(
        "observation_no",
        "service_station_no",
        "price_date",
        "price_time",
        "fuel_code",
        "price",
    )
    sort_cols = [
        "observation_no",
        "fuel_code",
        "price",
        "service_station_no",
        "price_date",
        "price_time",
    ]
    return profile.preview(joined_df, sort_cols, count)


def history_input_previews(
    spark: SparkSession, data_dir: str, count: int = jobs.PREVIEW_ROWS
) -> DataFrame:
    """Return the first `count` rows of each of the five historical tables, with the table's total row count."""
    output = jobs.preview_inputs(spark, data_dir, scratch_dir(spark, "previews"), count)
    table_names = sorted(HISTORY_TABLES)
    row_counts = run_in_parallel(
        spark, *[df.count for df in read_tables(spark, data_dir, *table_names)]
    )
    return union_all(
        output.read(f"preview_{name}").selectExpr(
            f"'{name}' AS table_name",
            "row_no",
            f"{row_count}L AS table_rows",
            "* EXCEPT (row_no)",
        )
        for name, row_count in zip(table_names, row_counts)
    )


def store_to_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to CSV, read it back, and join each price to its observation and station."""
    output = jobs.export_store(spark, data_dir, scratch_dir(spark, "export"))
    datasets = ("stations", "observations", "prices")
    readers = [
        partial(read_export, spark, f"{output.path}/{name}", name) for name in datasets
    ]
    stations, observations, prices = (df for df, _ in run_in_parallel(spark, *readers))
    stations_with_codes = materialize(
        stations.join(output.read("station_codes"), "service_station_no")
    )
    enriched_observations = with_stations(observations, stations_with_codes)
    return with_prices(enriched_observations, prices, "inner").selectExpr(
        *[
            "observation_no",
            "service_station_no",
            "code",
            "price_date",
            "price_time",
            "fuel_code",
            "price",
        ],
        *["company AS brand", "suburb", "latitude", "longitude"],
    )


def component_flags(
    spark: SparkSession, data_dir: str, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Return every observed price with its main component one-hot encoded as boolean columns."""
    observations, prices, fuels = read_tables(
        spark, data_dir, "observations", "prices", "fuels"
    )
    joined_df = with_fuels(with_prices(observations, prices), fuels)
    return one_hot_encode(
        joined_df.select("observation_no", "fuel_code", "price", "main_component"),
        "main_component",
        components,
    )


def daily_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observation dates on which each fuel has no price."""
    return history_prices.price_gaps(_read_dated_prices(spark, data_dir))


def daily_price_pivot(
    spark: SparkSession, data_dir: str, fuels: Sequence[str] = PIVOT_FUELS
) -> DataFrame:
    """Pivot daily mean prices to one row per date and one column per fuel."""
    return history_prices.pivot_by_fuel(
        history_prices.daily_means(_read_dated_prices(spark, data_dir)),
        "price_date",
        fuels,
    )


def hourly_price_pivot_on_day(
    spark: SparkSession,
    data_dir: str,
    day: date = history_prices.FOCUS_DAY,
    fuels: Sequence[str] = PIVOT_FUELS,
) -> DataFrame:
    """Pivot the mean prices on `day` to one row per hour and one column per fuel."""
    observations, prices = read_tables(spark, data_dir, "observations", "prices")
    # Compare the date as a string so the predicate is pushed down to the Parquet scan.
    day_prices = dated_prices(
        observations.filter(observations.price_date == day.isoformat()), prices
    )
    return history_prices.pivot_by_fuel(
        history_prices.hourly_means(day_prices, day), "price_hour", fuels
    )


def weekly_price_pivot(
    spark: SparkSession, data_dir: str, fuels: Sequence[str] = PIVOT_FUELS
) -> DataFrame:
    """Pivot weekly mean prices to one row per week and one column per fuel."""
    return history_prices.pivot_by_fuel(
        history_prices.weekly_means(_read_dated_prices(spark, data_dir)),
        "week_end",
        fuels,
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of all prices with 30 and 15 equal-width bins."""
    return history_distribution.price_histogram(read_table(spark, data_dir, "prices"))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smooth density curve of all prices to overlay on the 30-bin histogram."""
    return history_distribution.price_density(read_table(spark, data_dir, "prices"))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles, whiskers and outlier counts per fuel name."""
    observations, prices, fuels = read_tables(
        spark, data_dir, "observations", "prices", "fuels"
    )
    return history_distribution.box_stats(
        with_fuels(with_prices(observations, prices, "inner"), fuels, "inner")
    )


def price_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed prices outside the box-plot fences for their fuel name."""
    return history_distribution.box_outliers(
        *read_tables(spark, data_dir, "observations", "prices", "fuels")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the wide table."""
    observations, prices, stations = read_tables(
        spark, data_dir, "observations", "prices", "stations"
    )
    numeric_df = observed_prices(observations, prices, stations).select(
        *history_quality.WIDE_NUMERIC_COLUMNS
    )
    return correlation.correlation_matrix(numeric_df, observations)


def component_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each main component's indicator with price, latitude and longitude."""
    return correlation.category_correlation(
        _read_enriched_prices(spark, data_dir),
        "main_component",
        ["price", "latitude", "longitude"],
    )


def suburb_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map markers with the mean price per suburb and main component."""
    return maps.suburb_markers(_read_enriched_prices(spark, data_dir))


def brand_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's premium or discount to the market price for the same fuel and day."""
    prices = dated_prices(
        *read_tables(spark, data_dir, "observations", "prices", "stations")
    )
    return history_prices.brand_premiums(prices)


def fuel_grade_spreads(
    spark: SparkSession, data_dir: str, base_fuel: str = "U91"
) -> DataFrame:
    """Compute the price spread over `base_fuel` per company and fuel, matching on station and day."""
    prices = dated_prices(
        *read_tables(spark, data_dir, "observations", "prices", "stations")
    )
    return history_prices.grade_spreads(prices, base_fuel)


def price_trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of rising or falling daily mean prices for each fuel."""
    return history_prices.longest_trend_streaks(_read_dated_prices(spark, data_dir))


def _read_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_prices(*read_tables(spark, data_dir, "observations", "prices"))


def _read_enriched_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    observations, prices, stations, fuels = read_tables(
        spark, data_dir, "observations", "prices", "stations", "fuels"
    )
    return with_fuels(observed_prices(observations, prices, stations), fuels)
