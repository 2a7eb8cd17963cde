"""Batch jobs that process archived raw messages or snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.feed import snapshots
from forecourt.feed.archive import (
    materialize_for_quarantine,
    valid_prices,
    valid_stations,
)
from forecourt.feed.enrichment import reject_unknown_stations, with_station
from forecourt.feed.gate import INITIAL_WATERMARK
from forecourt.feed.records import (
    COMBINED_LOG,
    QUARANTINE,
    combined_fields,
    decode_prices,
    decode_stations,
    to_quarantine_rows,
)
from forecourt.feed.topics import RAW_PRICE, RAW_STATION, filter_by_topic
from forecourt.operators.skew import materialize_for_join
from forecourt.plans import feed_reports, store_reports
from forecourt.runtime.scratch import materialize, scratch_scope
from forecourt.sources.commits import Commit, CommitFolder, publish
from forecourt.sources.layout import Table
from forecourt.sources.store import open_store
from forecourt.sources.tables import read_table

RAW_STATIONS = Table(
    "raw_stations",
    "snapshot_id bigint, element_no int, brand string, name string, address string, latitude string, longitude string",
)
RAW_PRICES = Table(
    "raw_prices",
    "snapshot_id bigint, element_no int, stationcode string, fueltype string, price double, lastupdated string",
)
UNREADABLE_SNAPSHOTS = Table("unreadable_snapshots", schemas.SNAPSHOTS)
LOADED_SNAPSHOTS = Table("loaded_snapshots", "snapshot_id bigint")


@scratch_scope()
def append_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str, documents: bool = False
) -> Commit:
    """Incrementally append new snapshots to the raw station and price tables, without cleaning them.

    `input_dir` is a directory of tables or, if `documents` is set, a directory with one file per snapshot.
    Both tables and the list of loaded snapshots are committed atomically, so an interrupted run leaves
    no partial output and the next run loads its snapshots in full.
    """
    folder = CommitFolder(spark, output_dir)
    if documents:
        input_snapshots = snapshots.documents_to_snapshots(
            spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
        )
    else:
        input_snapshots = read_table(spark, input_dir, "snapshots")
    new_snapshots = input_snapshots.join(
        folder.appended(LOADED_SNAPSHOTS), "snapshot_id", "left_anti"
    )
    parsed = snapshots.parse_snapshots(new_snapshots)
    parsed = materialize(
        parsed.withColumn("body", F.when(~F.col("readable"), F.col("body")))
    )
    return folder.commit(
        {
            RAW_STATIONS: snapshots.extract_raw_stations(parsed),
            RAW_PRICES: snapshots.extract_raw_prices(parsed),
            UNREADABLE_SNAPSHOTS: parsed.filter("NOT readable").select(
                *new_snapshots.columns
            ),
            LOADED_SNAPSHOTS: parsed.select("snapshot_id"),
        }
    )


def validate_prices(spark: SparkSession, input_dir: str, output_dir: str) -> Commit:
    """Write each raw price message's typed fields or reject reason to `verdicts`, and quarantine invalid ones."""
    messages = filter_by_topic(read_table(spark, input_dir, "feed_messages"), RAW_PRICE)
    return _publish_validation_results(decode_prices(messages), output_dir)


def validate_stations(spark: SparkSession, input_dir: str, output_dir: str) -> Commit:
    """Write each raw station message's typed fields or reject reason to `verdicts`, and quarantine invalid ones."""
    messages = filter_by_topic(
        read_table(spark, input_dir, "feed_messages"), RAW_STATION
    )
    return _publish_validation_results(decode_stations(messages), output_dir)


@scratch_scope()
def account_for_messages(
    spark: SparkSession, input_dir: str, store_dir: str, output_dir: str
) -> Commit:
    """Write raw message counts by cleaning outcome to `outcomes`, and quarantine the rejected messages."""
    store = open_store(spark, store_dir)
    messages = read_table(spark, input_dir, "feed_messages")
    start_watermark = store.latest_update(INITIAL_WATERMARK)
    outcomes = materialize_for_quarantine(
        feed_reports.classify_messages(messages, store.stations(), start_watermark)
    )
    outputs = {
        "outcomes": feed_reports.outcome_counts(outcomes),
        QUARANTINE: to_quarantine_rows(outcomes),
    }
    return publish(spark, output_dir, outputs)


@scratch_scope()
def report_orphans(
    spark: SparkSession, input_dir: str, store_dir: str, output_dir: str
) -> Commit:
    """Write station codes that have prices but are not in the store to `orphans`, and quarantine those prices."""
    messages = read_table(spark, input_dir, "feed_messages")
    codes = open_store(spark, store_dir).stations().select("code")
    validated = reject_unknown_stations(
        with_station(
            materialize_for_join(
                decode_prices(filter_by_topic(messages, RAW_PRICE)), codes
            ),
            codes,
        )
    )
    orphans = materialize(validated.filter(F.col("reject_reason") == "unknown_station"))
    report = feed_reports.orphan_stations(orphans, valid_stations(messages))
    return publish(
        spark, output_dir, {"orphans": report, QUARANTINE: to_quarantine_rows(orphans)}
    )


@scratch_scope()
def export_combined_log(
    spark: SparkSession, input_dir: str, store_dir: str, output_dir: str
) -> Commit:
    """Inner-join valid raw prices with the stored station details and write the result as JSON Lines."""
    prices = valid_prices(read_table(spark, input_dir, "feed_messages"))
    stations = open_store(spark, store_dir).stations()
    enriched = with_station(materialize_for_join(prices, stations), stations, "inner")
    return publish(
        spark, output_dir, {COMBINED_LOG: enriched.select("seq", *combined_fields())}
    )


@scratch_scope()
def trace_stations(
    spark: SparkSession, input_dir: str, store_dir: str, output_dir: str
) -> Commit:
    """Write each station's version history to `station_versions`, from its stored row through its raw feed updates."""
    station_updates = valid_stations(read_table(spark, input_dir, "feed_messages"))
    versions = store_reports.station_versions(
        open_store(spark, store_dir).stations(), station_updates
    )
    return publish(spark, output_dir, {"station_versions": versions})


@scratch_scope()
def _publish_validation_results(decoded: DataFrame, output_dir: str) -> Commit:
    decoded = materialize_for_quarantine(decoded)
    outputs = {
        "verdicts": decoded.drop("topic", "received_at", "payload"),
        QUARANTINE: to_quarantine_rows(decoded),
    }
    return publish(decoded.sparkSession, output_dir, outputs)
