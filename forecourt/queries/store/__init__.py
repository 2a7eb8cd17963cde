"""Queries on the store and on the effects of ingesting a batch of clean messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.archive import valid_prices, valid_stations
from forecourt.feed.snapshots import extract_price_observations
from forecourt.feed.topics import CLEAN_PRICE, CLEAN_STATION
from forecourt.functions.times import timestamp_literal
from forecourt.jobs import store as jobs
from forecourt.jobs.recovery import recover_prices, read_recovery_outcomes
from forecourt.operators.skew import join_summary, skew_join
from forecourt.plans import price_dynamics, store_health
from forecourt.plans.dashboard import period_start
from forecourt.queries import FEED_AS_OF, STORE_AS_OF
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize, scratch_dir
from forecourt.schemas import PRICE_KEY
from forecourt.sources.archive import ARCHIVED_DAYS, Archive
from forecourt.sources.commits import CommitFolder
from forecourt.sources.store import STATIONS, Store, open_store
from forecourt.sources.store_views import ensure_tables
from forecourt.sources.tables import read_table, table_path
from forecourt.streaming.ingester import start_feed_to_store, start_ingester

STATION_ACTIVITY_SQL = """
SELECT
    station.*,
    coalesce(price_rows, 0) AS price_rows,
    latest_update,
    coalesce(recent_rows, 0) AS recent_rows,
    recent_avg_price
FROM station LEFT JOIN (
    SELECT
        stationcode,
        count(*) AS price_rows,
        max(lastupdated) AS latest_update,
        count_if(lastupdated > :cutoff) AS recent_rows,
        avg(price) FILTER (WHERE lastupdated > :cutoff) AS recent_avg_price
    FROM price
    GROUP BY stationcode
) ON stationcode = code
"""
MONTHLY_PRICES_SQL = """
SELECT
    trunc(day, 'month') AS price_month,
    fueltype,
    count(*) AS price_rows,
    count_if(archived) AS archived_rows,
    avg(price) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price
FROM all_price
GROUP BY ALL
"""


def station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean station messages into a copy of the store and return the resulting station table."""
    store_copy = Store(spark, scratch_dir(spark, "store"))
    store_copy.folder.replace({STATIONS: open_store(spark, data_dir).stations()})
    return jobs.merge_stations(spark, data_dir, store_copy.path).read("merge_report")


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean price messages into a copy of the store and report the inserts and updates.

    The affected date partitions are then compacted; the others are left unchanged.
    """
    store_copy = jobs.load_store(spark, data_dir, scratch_dir(spark, "store"))
    merge_commit = jobs.merge_prices(spark, data_dir, store_copy.path)
    jobs.compact_store(spark, store_copy.path)
    return merge_commit.read("merge_report")


def daily_avg_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean price messages into a copy of the store and return the refreshed daily averages."""
    store_copy = jobs.load_store(spark, data_dir, scratch_dir(spark, "store"))
    summary_dir = scratch_dir(spark, "summary")
    jobs.refresh_daily_summary(spark, store_copy.path, summary_dir)
    jobs.merge_prices(spark, data_dir, store_copy.path, report=False)
    affected = jobs.refresh_daily_summary(spark, store_copy.path, summary_dir).read(
        jobs.AFFECTED_GROUPS
    )
    summary = CommitFolder(spark, summary_dir).merged(jobs.DAILY_SUMMARY)
    return summary.join(
        affected.withColumn("touched", F.lit(True)), affected.columns, "left"
    ).fillna(False, ["touched"])


def store_archive_corrections(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Return all live and archived prices with daily averages, after upserting into a store copy between rollovers."""
    initial_store = jobs.load_store(spark, data_dir, scratch_dir(spark, "store"))
    archive_dir = scratch_dir(spark, "archive")
    summary_dir = scratch_dir(spark, "summary")
    jobs.merge_with_rollover(
        spark, as_of, data_dir, initial_store.path, archive_dir, summary_dir
    )

    archive = Archive(spark, archive_dir)
    summary = CommitFolder(spark, summary_dir).merged(jobs.DAILY_SUMMARY)
    day = F.to_date("lastupdated").alias("price_day")
    series_averages = archive.days().selectExpr(
        *ARCHIVED_DAYS.keys, "avg_price AS archive_day_avg"
    )
    archived = archive.prices().select("*", day, F.lit(True).alias("archived"))
    archived = skew_join(
        archived, series_averages, ARCHIVED_DAYS.keys, "left", spread_by=["price_id"]
    )
    prices = union_all(
        [
            Store(spark, initial_store.path)
            .prices()
            .select("*", day, F.lit(False).alias("archived")),
            archived,
        ]
    )
    fuel_averages = summary.selectExpr(
        *jobs.DAILY_SUMMARY.keys, "avg_price AS fuel_day_avg"
    )
    return join_summary(
        prices, fuel_averages, jobs.DAILY_SUMMARY.keys, "left", spread_by=["price_id"]
    ).selectExpr(
        *PRICE_KEY,
        "price",
        "archived",
        f"IF(price_id <= {initial_store.last_price_id()}, price_id, NULL) AS stored_price_id",
        "price_id",
        "fuel_day_avg",
        "archive_day_avg",
    )


def store_sql_access(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Run the station activity SQL query on a copy of the store, before and after ingesting the clean messages."""
    store_dir = jobs.load_store(spark, data_dir, scratch_dir(spark, "store")).path
    parameters = {"cutoff": timestamp_literal(period_start(as_of))}
    initial_activity = materialize(
        jobs.query_store(spark, store_dir, STATION_ACTIVITY_SQL, parameters)
    )
    messages_path = table_path(data_dir, "relay_messages")
    start_ingester(
        spark, messages_path, store_dir, scratch_dir(spark, "progress")
    ).awaitTermination()
    activity_by_state = {
        "loaded": initial_activity,
        "ingested": spark.sql(STATION_ACTIVITY_SQL, parameters),
    }
    return union_all(
        df.select(F.lit(state).alias("store_state"), "*")
        for state, df in activity_by_state.items()
    )


def store_day_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compacted and pending rows per date from Parquet footers, after upserting clean prices into a store copy."""
    store_copy = jobs.load_store(spark, data_dir, scratch_dir(spark, "store"))
    jobs.merge_prices(spark, data_dir, store_copy.path, report=False)
    return jobs.take_inventory(
        spark, store_copy.path, scratch_dir(spark, "inventory")
    ).read("inventory")


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed into a copy of the store, run recovery and return each stale or early price's outcome."""
    store_dir = jobs.load_store(spark, data_dir, scratch_dir(spark, "store")).path
    messages_path = table_path(data_dir, "feed_messages")
    start_feed_to_store(
        spark, messages_path, store_dir, scratch_dir(spark, "progress")
    ).awaitTermination()
    recover_prices(spark, store_dir)
    return read_recovery_outcomes(spark, store_dir)


def price_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price increases and decreases, and their size, by fuel, weekday and hour."""
    return price_dynamics.change_profile(open_store(spark, data_dir).prices())


def time_weighted_daily_price(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return the daily average price per fuel, weighted by how long each price was in effect."""
    return price_dynamics.time_weighted_daily(
        open_store(spark, data_dir).prices(), as_of
    )
