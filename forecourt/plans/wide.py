"""Joins over the historical tables. Join keys match exactly, nulls never match, and duplicate keys fan out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import parse_date, parse_hour, parse_minute
from forecourt.operators.skew import skew_join

HISTORY_TABLES = ("observations", "prices", "fuels", "stations", "companies")
WIDE_COLUMNS = [
    "observation_no",
    "service_station_no",
    "price_date",
    "price_hour",
    "price_minute",
    "fuel_code",
    "price",
    "fuel_name",
    "main_component",
    "company",
    "suburb",
    "latitude",
    "longitude",
    "hq_country",
    "company_source",
]

# Fill value for a null `hq_country` in the companies table.
DEFAULT_COUNTRY = "Independent"


def parse_observations(observations: DataFrame) -> DataFrame:
    """Parse the date and time strings into date, hour and minute columns. Invalid values become null."""
    date_col = F.col("price_date")
    time_col = F.col("price_time")
    parsed_cols = {
        "price_date": parse_date(date_col),
        "price_hour": parse_hour(time_col),
        "price_minute": parse_minute(time_col),
    }
    return observations.withColumns(parsed_cols).drop("price_time")


def with_prices(
    observations: DataFrame, prices: DataFrame, how: str = "left"
) -> DataFrame:
    """Join observations to their prices, one row per match. A `left` join keeps observations without prices."""
    renamed_df = prices.withColumnRenamed("observation", "observation_no")
    join_type = "right" if how == "left" else how
    return skew_join(
        renamed_df,
        observations,
        ["observation_no"],
        join_type,
        spread_by=["fuel_code", "price"],
        dirty_lookup=True,
    )


def with_stations(
    observations: DataFrame, stations: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the station's suburb and coordinates, and its brand as `company`."""
    lookup_df = stations.withColumnRenamed("brand", "company")
    return skew_join(
        observations,
        lookup_df,
        ["service_station_no"],
        how,
        spread_by=_salt_columns(observations),
    )


def with_fuels(df: DataFrame, fuels: DataFrame, how: str = "left") -> DataFrame:
    """Add the fuel's name and main component."""
    lookup_df = fuels.withColumnsRenamed({"fuel": "fuel_code", "name": "fuel_name"})
    return skew_join(df, lookup_df, ["fuel_code"], how, spread_by=_salt_columns(df))


def with_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the company's headquarters country and source link. The default country applies only to matched rows."""
    lookup_df = companies.fillna({"hq_country": DEFAULT_COUNTRY}).selectExpr(
        "company", "hq_country", "source AS company_source"
    )
    return skew_join(df, lookup_df, ["company"], "left", spread_by=_salt_columns(df))


def observed_prices(
    observations: DataFrame,
    prices: DataFrame,
    stations: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Parse observations, left-join `stations` if provided, and join prices using join type `how`.

    Stations are joined first, before the price join fans out each observation.
    """
    parsed_df = parse_observations(observations)
    return with_prices(
        parsed_df if stations is None else with_stations(parsed_df, stations),
        prices,
        how,
    )


def dated_prices(
    observations: DataFrame, prices: DataFrame, stations: DataFrame | None = None
) -> DataFrame:
    """Return observed price rows that have a fuel code and a valid date. The price itself may be null."""
    return observed_prices(observations, prices, stations, "inner").dropna(
        subset=["fuel_code", "price_date"]
    )


def build_wide_table(
    observations: DataFrame,
    prices: DataFrame,
    fuels: DataFrame,
    stations: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Build the wide table by left-joining observations to stations, prices, fuels and companies."""
    joined_df = with_fuels(observed_prices(observations, prices, stations), fuels)
    return with_companies(joined_df, companies).select(*WIDE_COLUMNS)


def _salt_columns(df: DataFrame) -> list[str]:
    """Return salt columns that distinguish observations even when `observation_no` is null or duplicated."""
    return [
        name
        for name in ("observation_no", "service_station_no", "price_date")
        if name in df.columns
    ]
