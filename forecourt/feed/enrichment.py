"""Enrich prices with station data. Station updates are valid station records with their `seq`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.feed.records import mark_rejected
from forecourt.operators.ordered import last_before
from forecourt.operators.skew import fits_broadcast, skew_join
from forecourt.runtime.evaluation import union_all
from forecourt.schemas import STATION_COLUMNS

_MIN_SEQ = -(2**63)


def with_station(
    prices: DataFrame, stations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join prices to stations on `stationcode` = `code`."""
    lookup = stations.withColumn("stationcode", F.col("code"))
    return skew_join(prices, lookup, ["stationcode"], how, spread_by=["seq"])


def with_current_station(
    prices: DataFrame, station_updates: DataFrame, stations: DataFrame
) -> DataFrame:
    """Join each price to its station as of the price's arrival; `code` is null if the station was unknown then.

    Uses the latest station update before the price, falling back to the row in `stations`. `station_seq` is the
    update's `seq`, or the `station_seq` value in `stations`, if any.

    If `stations` is too large to broadcast, its rows act as the earliest updates, so prices are shuffled only once.
    """
    station = F.struct(*STATION_COLUMNS, "station_seq")
    versions = station_updates.withColumn("station_seq", F.col("seq")).select(
        F.col("code").alias("stationcode"), "seq", station.alias("_version")
    )
    if "station_seq" not in stations.columns:
        stations = stations.withColumn("station_seq", F.lit(None).cast("bigint"))
    events = union_all([prices, versions])
    if not fits_broadcast(stations):
        stored_versions = stations.dropna(subset="code").select(
            F.col("code").alias("stationcode"),
            F.lit(_MIN_SEQ).alias("_turn"),
            station.alias("_version"),
        )
        events = union_all(
            [
                events.withColumn("_turn", F.greatest("seq", F.lit(_MIN_SEQ + 1))),
                stored_versions,
            ]
        )
        timeline = last_before(
            events, "_station", F.col("_version"), ["stationcode"], ["_turn"]
        )
        return timeline.filter(F.isnull("_version")).select(
            *prices.columns, "_station.*"
        )
    timeline = last_before(
        events, "_announced", F.col("_version"), ["stationcode"], ["seq"]
    )
    joined = with_station(
        timeline.filter(F.isnull("_version")),
        stations.select("code", station.alias("_stored")),
    )
    return joined.withColumn("_station", F.coalesce("_announced", "_stored")).select(
        *prices.columns, "_station.*"
    )


def with_station_code(
    prices: DataFrame, station_updates: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add only the `code` column of `with_current_station`, which avoids sorting the prices."""
    known_stations = (
        union_all([station_updates.select("code", "seq"), stations.select("code")])
        .groupBy("code")
        .agg(
            F.bool_or(F.isnull("seq")).alias("_stored"),
            F.min("seq").alias("_announced_seq"),
        )
    )
    code = F.expr("IF(_stored OR _announced_seq < seq, code, NULL) AS code")
    return with_station(prices, known_stations).select(*prices.columns, code)


def reject_unknown_stations(enriched: DataFrame) -> DataFrame:
    """Reject prices with no matching station as `unknown_station`."""
    return mark_rejected(enriched, "unknown_station", F.isnull("code"))
