"""Price series for live charts: messages grouped by station and fuel type, indexed in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.feed.records import with_price_fields
from forecourt.feed.topics import RAW_PRICE, filter_by_topic
from forecourt.functions.labels import label
from forecourt.operators.ordered import sum_before
from forecourt.schemas import PRICE_COLUMNS, SERIES_KEY


def extract_series_entries(messages: DataFrame) -> DataFrame:
    """Parse raw price messages that have a station code and fuel type. Unparseable prices and timestamps are null."""
    return (
        with_price_fields(filter_by_topic(messages, RAW_PRICE))
        .select("seq", *PRICE_COLUMNS)
        .dropna(subset=SERIES_KEY)
    )


def add_entry_index(entries: DataFrame, output_column: str) -> DataFrame:
    """Add a zero-based index within each series. `entries` must be materialized."""
    return sum_before(entries, output_column, F.lit(1), SERIES_KEY, ["seq"])


def series_name() -> Column:
    """Return the chart legend label for a row's series."""
    return label("Station ", F.col("stationcode"), " - ", F.col("fueltype")).alias(
        "series_name"
    )
