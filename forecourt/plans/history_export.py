"""Export of the live store to the historical table schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import iso_time_text
from forecourt.operators.ordered import number_rows
from forecourt.operators.skew import skew_join
from forecourt.schemas import COORDINATES, PRICE_COLUMNS


class HistoryExport(NamedTuple):
    """The three datasets by name, the station code-to-number mapping, and prices with no matching station."""

    datasets: dict[str, DataFrame]
    codes: DataFrame
    orphans: DataFrame


def build_history_export(stations: DataFrame, prices: DataFrame) -> HistoryExport:
    """Build the historical datasets, with one observation per station and timestamp.

    Surrogate keys are deterministic: stations are numbered by code, and observations by station and timestamp.
    """
    numbered_stations = number_rows(
        stations.select("code", "brand", "address", *COORDINATES),
        "service_station_no",
        ["code"],
    )
    code_mapping = numbered_stations.select("code", "service_station_no")
    joined = skew_join(
        prices,
        code_mapping.withColumnRenamed("code", "stationcode"),
        ["stationcode"],
        "left",
        spread_by=["price_id"],
    )
    matched = joined.dropna(subset="service_station_no")
    observation_keys = ["service_station_no", "lastupdated"]
    observations = number_rows(
        matched.select(*observation_keys).distinct(), "observation_no", observation_keys
    )

    time_text = iso_time_text(F.col("lastupdated"))
    datasets = {
        "stations": numbered_stations.select(
            "service_station_no",
            _remove_line_breaks(F.col("brand")).alias("brand"),
            _remove_line_breaks(extract_suburb(F.col("address"))).alias("suburb"),
            *COORDINATES,
        ),
        "observations": observations.select(
            "observation_no",
            "service_station_no",
            F.substring_index(time_text, " ", 1).alias("price_date"),
            F.substring(time_text, -8, 5).alias("price_time"),
        ),
        "prices": matched.join(observations, observation_keys).select(
            F.col("observation_no").alias("observation"),
            _remove_line_breaks(F.col("fueltype")).alias("fuel_code"),
            "price",
        ),
    }
    orphans = joined.filter("service_station_no IS NULL").select(
        "price_id", *PRICE_COLUMNS
    )
    return HistoryExport(datasets, code_mapping, orphans)


def extract_suburb(address: Column) -> Column:
    """Return the text after the last comma, minus any trailing four-digit postcode, or null if there is no comma."""
    suburb = F.regexp_replace(F.substring_index(address, ",", -1), r" [0-9]{4}\z", "")
    return F.when(address.contains(","), F.btrim(suburb, F.lit(" \t\n\v\f\r")))


def _remove_line_breaks(text: Column) -> Column:
    return F.nullif(F.translate(text, "\r\n", "  "), F.lit(""))
