"""Queries over archived messages and snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.feed import snapshots
from forecourt.feed.archive import valid_combined, valid_prices
from forecourt.feed.gate import INITIAL_WATERMARK, with_watermarks
from forecourt.feed.records import COMBINED_LOG, filter_accepted, decode_prices
from forecourt.feed.topics import RAW_PRICE, filter_by_topic
from forecourt.jobs import feed as jobs
from forecourt.plans import combined_records, feed_reports
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize, scratch_dir
from forecourt.sources.tables import read_table


def snapshot_raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uncleaned snapshots to the raw station and price tables and return the union of both tables."""
    output = jobs.append_snapshots(spark, data_dir, scratch_dir(spark, "raw"))
    tables = {
        "stations": output.read(jobs.RAW_STATIONS),
        "prices": output.read(jobs.RAW_PRICES),
    }
    return union_all(
        df.selectExpr("snapshot_id", f"'{target}' AS target", "* EXCEPT (snapshot_id)")
        for target, df in tables.items()
    )


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations, total prices and prices from the last 30 days in each snapshot."""
    parsed_df = snapshots.parse_snapshots(read_table(spark, data_dir, "snapshots"))
    return snapshots.snapshot_counts(snapshots.with_recent_prices(parsed_df))


def snapshot_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert successive full snapshots into a change feed of new, changed and revised prices."""
    return feed_reports.price_changes(
        snapshots.extract_price_observations(read_table(spark, data_dir, "snapshots"))
    )


def price_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw price message, returning a typed row or its first rejection reason."""
    return jobs.validate_prices(spark, data_dir, scratch_dir(spark, "prices")).read(
        "verdicts"
    )


def station_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw station message, returning a flattened, typed row or its first rejection reason."""
    return jobs.validate_stations(spark, data_dir, scratch_dir(spark, "stations")).read(
        "verdicts"
    )


def feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, ignored and dropped raw messages by day, topic and reason."""
    return jobs.account_for_messages(
        spark, data_dir, data_dir, scratch_dir(spark, "outcomes")
    ).read("outcomes")


def high_water_filter(
    spark: SparkSession, data_dir: str, start_mark: datetime = INITIAL_WATERMARK
) -> DataFrame:
    """Return each valid raw price with the global watermark at its arrival and whether it passed the filter."""
    return with_watermarks(
        materialize(valid_prices(read_table(spark, data_dir, "feed_messages"))),
        start_mark,
    )


def gate_loss_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per station, the valid prices that the global watermark drops but a per-series watermark would keep."""
    return feed_reports.compare_watermark_strategies(
        valid_prices(read_table(spark, data_dir, "feed_messages"))
    )


def clock_skew_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's clock skew and how many prices from other stations it made stale by advancing the watermark."""
    return feed_reports.watermark_impact_by_station(
        _read_valid_raw_prices(spark, data_dir)
    )


def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile price arrival latency by hour, to help choose the allowed lateness."""
    return feed_reports.delay_profile(_read_valid_raw_prices(spark, data_dir))


def combined_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid raw prices with station details to JSON Lines and read them back."""
    return jobs.export_combined_log(
        spark, data_dir, data_dir, scratch_dir(spark, "log")
    ).read(COMBINED_LOG)


def orphan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station codes that report prices but are not in the store, and whether they appear in the station feed."""
    return jobs.report_orphans(
        spark, data_dir, data_dir, scratch_dir(spark, "orphans")
    ).read("orphans")


def station_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's version history, for tracking brand, name and location changes."""
    return jobs.trace_stations(
        spark, data_dir, data_dir, scratch_dir(spark, "versions")
    ).read("station_versions")


def series_values_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw price entries as numbered series of values, coercing non-numeric values to zero."""
    return feed_reports.series_values(read_table(spark, data_dir, "feed_messages"))


def dedupe_combined_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate combined records by station, fuel and timestamp, keeping the first record."""
    return combined_records.get_first_records(
        valid_combined(read_table(spark, data_dir, "relay_messages"))
    )


def _read_valid_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(
        decode_prices(
            filter_by_topic(read_table(spark, data_dir, "feed_messages"), RAW_PRICE)
        )
    )
