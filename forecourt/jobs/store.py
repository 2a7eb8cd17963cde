"""Batch jobs that load, maintain and summarise the store."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.enrichment import reject_unknown_stations, with_station
from forecourt.feed.records import (
    QUARANTINE,
    filter_accepted,
    decode_prices,
    decode_stations,
    to_quarantine_rows,
)
from forecourt.feed.topics import CLEAN_PRICE, CLEAN_STATION, filter_by_topic
from forecourt.functions.times import timestamp_literal
from forecourt.jobs.archive import archive_corrections, roll_over
from forecourt.plans import estimates, store_health, store_reports
from forecourt.plans.price_dynamics import daily_summary
from forecourt.runtime.evaluation import run_in_parallel
from forecourt.runtime.scratch import materialize, scratch_scope
from forecourt.sources.archive import ARCHIVED_DAYS, ARCHIVED_PRICES, select_price_days
from forecourt.sources.commits import Commit, CommitFolder, publish
from forecourt.sources.layout import KeyedTable, Table, day_partition_filter
from forecourt.sources.store import PRICES, STATIONS, Store, open_store
from forecourt.sources.store_views import ensure_tables
from forecourt.sources.tables import read_table

DAILY_SUMMARY = KeyedTable(
    "daily_summary",
    "price_day date, fueltype string, price_rows bigint, avg_price double, min_price double",
    keys=["price_day", "fueltype"],
)
AFFECTED_GROUPS = Table("touched_groups", "price_day date, fueltype string")
_SUMMARY_CHECKPOINT = Table("summarised", "store_commit int")


def load_store(spark: SparkSession, input_dir: str, store_dir: str) -> Store:
    """Create a store from the `stored_stations` and `stored_prices` tables if it does not already exist."""
    return Store(spark, store_dir).create(open_store(spark, input_dir))


def compact_store(spark: SparkSession, store_dir: str) -> Commit | None:
    """Compact pending store and archive changes into the affected date partitions. Safe to run during ingestion."""
    store = open_store(spark, store_dir).create()
    if archive := store.archive():
        archive.folder.compact(ARCHIVED_PRICES, ARCHIVED_DAYS)
    return store.folder.compact(STATIONS, PRICES)


def query_store(
    spark: SparkSession,
    store_dir: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the store tables registered by `ensure_tables`, binding `parameters` to `:name` markers.

    A `datetime` is bound as `timestamp_ntz`. The result is pinned to the store's current snapshot.
    """
    ensure_tables(spark, store_dir)
    bindings = (parameters or {}).items()
    return spark.sql(
        sql,
        {
            name: timestamp_literal(value) if isinstance(value, datetime) else value
            for name, value in bindings
        },
    )


def check_store(spark: SparkSession, store_dir: str) -> None:
    """Raise `ValueError` if the store has duplicate keys, orphaned prices or inconsistencies with its archive."""
    store = open_store(spark, store_dir)
    checks = store_reports.key_audit(store).select("check_name", "violating_rows")
    if store.archive():
        checks = checks.union(
            store_health.find_archive_inconsistencies(store)
            .groupBy("fault")
            .sum("cases")
        )
    if failed_checks := checks.filter("violating_rows > 0").collect():
        details = ", ".join(
            f"{row.check_name} ({row.violating_rows} rows)" for row in failed_checks
        )
        raise ValueError(f"the store at {store_dir} violates its keys: {details}")


@scratch_scope()
def take_inventory(spark: SparkSession, store_dir: str, output_dir: str) -> Commit:
    """Write compacted and pending row counts per live and archived date to `inventory`, without scanning prices."""
    store = open_store(spark, store_dir)
    if not store.folder.commits:
        raise ValueError(
            f"{store_dir} has no partitions to take stock of; load its tables into a store first"
        )
    return publish(spark, output_dir, {"inventory": store_health.day_inventory(store)})


@scratch_scope()
def merge_stations(spark: SparkSession, input_dir: str, store_dir: str) -> Commit:
    """Upsert a batch of clean station messages, and write the outcome for each station to `merge_report`."""
    store = Store(spark, store_dir).create()
    decoded = materialize(
        decode_stations(
            filter_by_topic(
                read_table(spark, input_dir, "relay_messages"), CLEAN_STATION
            )
        )
    )
    return store.folder.commit(
        {
            STATIONS: store.station_changes(filter_accepted(decoded)),
            QUARANTINE: to_quarantine_rows(decoded),
            "merge_report": store_reports.station_merge_report(
                store.stations(), filter_accepted(decoded)
            ),
        }
    )


@scratch_scope()
def merge_prices(
    spark: SparkSession, input_dir: str, store_dir: str, report: bool = True
) -> Commit:
    """Upsert a batch of clean price messages, and write the outcome for each key to `merge_report`.

    Only the report requires a lookup of live prices; without it, the changes are simply appended. A correction
    to an archived price keeps that price's ID and replaces it in the archive.
    """
    store = Store(spark, store_dir).create()
    decoded = decode_prices(
        filter_by_topic(read_table(spark, input_dir, "relay_messages"), CLEAN_PRICE)
    )
    decoded, _ = run_in_parallel(
        spark, lambda: materialize(decoded), store.last_price_id
    )
    validated = reject_unknown_stations(
        with_station(decoded, store.stations().select("code"))
    )
    outputs = {
        PRICES: store.price_changes(filter_accepted(validated)),
        QUARANTINE: to_quarantine_rows(validated),
    }
    if report:
        changes = outputs[PRICES] = materialize(outputs[PRICES])
        partition_filter = day_partition_filter(select_price_days(changes))
        outputs["merge_report"] = lambda: store_reports.price_merge_report(
            store.all_prices(partition_filter), changes
        )
    commit = store.folder.commit(outputs)
    archive_corrections(spark, store_dir)
    return commit


def merge_with_rollover(
    spark: SparkSession,
    as_of: datetime,
    input_dir: str,
    store_dir: str,
    archive_dir: str,
    summary_dir: str,
) -> None:
    """Roll over the store, upsert a batch across live and archived prices, and archive the prices it supersedes.

    The daily summary in `summary_dir` covers both tables and is refreshed before and after the upsert. Every
    step is idempotent, so an interrupted run is completed by the next one.
    """
    roll_over(spark, as_of, store_dir, archive_dir)
    refresh_daily_summary(spark, store_dir, summary_dir)
    merge_prices(spark, input_dir, store_dir, report=False)
    refresh_daily_summary(spark, store_dir, summary_dir)
    roll_over(spark, as_of, store_dir, archive_dir)


@scratch_scope()
def refresh_daily_summary(
    spark: SparkSession, store_dir: str, output_dir: str
) -> Commit:
    """Refresh `daily_summary` from live and archived prices: in full on the first run, then for changed dates only."""
    store = open_store(spark, store_dir)
    folder = CommitFolder(spark, output_dir)
    outputs = {
        _SUMMARY_CHECKPOINT: spark.sql(
            f"SELECT {store.folder.last_number} AS store_commit"
        )
    }
    checkpoint = folder.latest(_SUMMARY_CHECKPOINT).first()
    if checkpoint is None or not store.folder.commits:
        return folder.commit(
            {**outputs, DAILY_SUMMARY: daily_summary(store.all_prices())}
        )

    changes = store.folder.appended(PRICES.changes, after=checkpoint.store_commit)
    affected_groups = changes.select(
        F.to_date("lastupdated").alias("price_day"), "fueltype"
    ).distinct()
    updated_summary = daily_summary(
        store.all_prices(day_partition_filter(select_price_days(changes)))
    )
    return folder.commit(
        {**outputs, DAILY_SUMMARY: updated_summary, AFFECTED_GROUPS: affected_groups}
    )


def sketch_stations(spark: SparkSession, store_dir: str, output_dir: str) -> Commit:
    """Write a sketch per fuel and date to `station_sketches`, for estimating distinct station counts."""
    sketches = estimates.station_sketches(open_store(spark, store_dir).prices())
    return publish(spark, output_dir, {"station_sketches": sketches})
