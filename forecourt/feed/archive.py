"""Decode records by topic from a batch or streaming DataFrame of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.feed.records import (
    filter_accepted,
    decode_combined,
    decode_prices,
    decode_stations,
)
from forecourt.feed.topics import (
    CLEAN_COMBINED,
    RAW_PRICE,
    RAW_STATION,
    filter_by_topic,
)
from forecourt.runtime.scratch import materialize, materialize_all
from forecourt.schemas import COMBINED_COLUMNS, PRICE_COLUMNS, STATION_COLUMNS


def decode_topics(
    messages: DataFrame, station_topic: str = RAW_STATION, price_topic: str = RAW_PRICE
) -> list[DataFrame]:
    """Return the decoded station and price messages, materialized so that each message is parsed only once."""
    stations = filter_by_topic(messages, station_topic)
    prices = filter_by_topic(messages, price_topic)
    return materialize_all(decode_stations(stations), decode_prices(prices))


def materialize_for_quarantine(validated: DataFrame) -> DataFrame:
    """Materialize messages after validation, keeping `payload` only for rejected rows."""
    return materialize(
        validated.withColumn(
            "payload", F.when(F.isnotnull("reject_reason"), F.col("payload"))
        )
    )


def valid_prices(messages: DataFrame, topic: str = RAW_PRICE) -> DataFrame:
    """Return the topic's valid price records with their `seq`."""
    return filter_accepted(decode_prices(filter_by_topic(messages, topic))).select(
        "seq", *PRICE_COLUMNS
    )


def valid_stations(messages: DataFrame, topic: str = RAW_STATION) -> DataFrame:
    """Return the topic's valid station records with their `seq`."""
    return filter_accepted(decode_stations(filter_by_topic(messages, topic))).select(
        "seq", *STATION_COLUMNS
    )


def valid_combined(messages: DataFrame, topic: str = CLEAN_COMBINED) -> DataFrame:
    """Return the topic's valid combined records with their `seq`."""
    return filter_accepted(decode_combined(filter_by_topic(messages, topic))).select(
        "seq", *COMBINED_COLUMNS
    )
