"""Queries that run a streaming job to completion on archived input and return its output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.feed.archive import valid_combined, valid_prices, valid_stations
from forecourt.feed.bursts import BURSTS
from forecourt.feed.gate import INITIAL_WATERMARK
from forecourt.feed.records import extract_raw_fields
from forecourt.feed.topics import (
    CLEAN_COMBINED,
    CLEAN_PRICE,
    CLEAN_STATION,
    RAW_PRICE,
    RAW_STATION,
    TOPICS,
    filter_by_topic,
)
from forecourt.functions.times import timestamp_literal
from forecourt.jobs.store import check_store, load_store
from forecourt.operators.skew import skew_join
from forecourt.queries import FEED_AS_OF
from forecourt.runtime.evaluation import run_in_parallel, union_all
from forecourt.runtime.scratch import scratch_dir
from forecourt.schemas import PRICE_KEY
from forecourt.sources.commits import CommitFolder
from forecourt.sources.store import Store
from forecourt.sources.tables import read_table, table_path
from forecourt.streaming import (
    audit,
    boards,
    cleaner,
    dashboard,
    enrichment,
    gatherer,
    ingester,
    series,
    subscribers,
)
from forecourt.streaming.live_system import start_live_system, start_publishers
from forecourt.streaming.runner import Intake, await_termination
from forecourt.streaming.sinks import FolderSink

RESTART_AT = datetime(2023, 11, 10, 12)

_Job = Callable[..., StreamingQuery | list[StreamingQuery]]


def snapshot_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered station and price messages that the gatherer extracts from the snapshots."""
    messages = _run_job(gatherer.start_gatherer, spark, data_dir, "snapshots").appended(
        gatherer.GATHERED
    )
    return messages.select(
        "snapshot_id",
        "message_no",
        "topic",
        "element_no",
        _station_code(),
        "payload",
        "seq",
    )


def topics_to_sink_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the gatherer and cleaner deliver to a sink on all five topics, with their lineage."""
    sink = FolderSink(scratch_dir(spark, "sink"))
    _catch_up(
        start_publishers, spark, data_dir, "snapshots", sink=sink, store_dir=data_dir
    )
    messages = sink.messages(spark, gatherer.GATHERED.schema)
    lineage_cols = ["snapshot_id", "element_no"]
    is_raw = F.col("topic").isin(RAW_STATION, RAW_PRICE)
    # A clean message keeps the `seq` of its raw source message, so `seq` is the join key.
    clean = (
        messages.filter(~is_raw)
        .drop(*lineage_cols)
        .join(messages.filter(is_raw).select("seq", *lineage_cols), "seq")
    )
    delivered = union_all([messages.filter(is_raw), clean])
    return delivered.select(
        "snapshot_id", "topic", "element_no", _station_code(), "payload", "seq"
    )


def late_subscribers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that two subscribers receive on their topics when joining after the cleaner has published."""
    published = _run_job(cleaner.start_cleaner, spark, data_dir, store_dir=data_dir)

    def consume_topics(subscriber: str, *topics: str) -> DataFrame:
        sink = FolderSink(scratch_dir(spark, "sink"))
        subscribers.catch_up(
            spark, published.path, sink, scratch_dir(spark, "progress"), topics
        )
        return sink.messages(spark).select(
            F.lit(subscriber).alias("subscriber"), "topic", "seq", "payload"
        )

    consumers = partial(consume_topics, "store", CLEAN_STATION, CLEAN_PRICE), partial(
        consume_topics, "dashboard", CLEAN_COMBINED
    )
    return union_all(run_in_parallel(spark, *consumers))


def today_price_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and the first and last points of each same-day price series in the snapshots."""
    return _run_job(series.start_same_day_series, spark, data_dir, "snapshots").merged(
        series.SERIES_ENDS
    )


def feed_cleaner_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages published by the cleaner, decoded back into records."""
    messages = _run_job(
        cleaner.start_cleaner, spark, data_dir, store_dir=data_dir
    ).appended(TOPICS)
    records_by_topic = {
        CLEAN_STATION: valid_stations(messages, CLEAN_STATION),
        CLEAN_PRICE: valid_prices(messages, CLEAN_PRICE).withColumnRenamed(
            "stationcode", "code"
        ),
        CLEAN_COMBINED: valid_combined(messages),
    }
    return union_all(
        df.withColumn("topic", F.lit(topic)) for topic, df in records_by_topic.items()
    ).select(
        "seq",
        "topic",
        "code",
        "fueltype",
        "price",
        "lastupdated",
        "brand",
        "latitude",
        "longitude",
    )


def store_ingester_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price table after the ingester has upserted the clean messages into a copy of the store."""
    return _run_ingestion(
        ingester.start_ingester, spark, data_dir, "relay_messages"
    ).selectExpr(
        *PRICE_KEY,
        "price",
        "brand",
        "IF(is_new, NULL, price_id) AS stored_price_id",
        "price_id",
    )


def snapshots_to_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices that the end-to-end pipeline writes from the snapshots into a copy of the store."""
    prices = _run_ingestion(
        ingester.start_snapshots_to_store, spark, data_dir, "snapshots"
    )
    return prices.filter("writes > 0").select(
        *PRICE_KEY, "price", "writes", "is_new", "brand"
    )


def feed_cold_start_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty store from the raw feed and return its stations with their price statistics."""
    store_dir = scratch_dir(spark, "store")
    _catch_up(
        ingester.start_feed_to_store,
        spark,
        data_dir,
        "feed_messages",
        store_dir=store_dir,
    )
    check_store(spark, store_dir)
    store = Store(spark, store_dir)
    price_stats = (
        store.prices()
        .groupBy(F.col("stationcode").alias("code"))
        .agg(
            F.count("*").alias("price_rows"),
            F.avg("price").alias("avg_price"),
            F.max("lastupdated").alias("latest_update"),
        )
    )
    return store.stations().join(price_stats, "code", "left").fillna(0, ["price_rows"])


def cleaner_restart_from_store(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return each valid raw price's outcome when the job restarts at `restart_at` with no state except the store."""
    store_dir = load_store(spark, data_dir, scratch_dir(spark, "store")).path
    session_dfs = []
    for session_no, time_range in enumerate(
        ({"received_before": restart_at}, {"received_from": restart_at}), 1
    ):
        initial_store = Store(spark, store_dir)
        _catch_up(
            ingester.start_feed_to_store,
            spark,
            data_dir,
            "feed_messages",
            store_dir=store_dir,
            **time_range,
        )
        receipts = CommitFolder(spark, store_dir).appended(
            ingester.RECEIPTS, after=initial_store.folder.last_number
        )
        start_watermark = timestamp_literal(
            initial_store.latest_update(INITIAL_WATERMARK)
        )
        session_dfs.append(
            receipts.withColumns(
                {"session_no": F.lit(session_no), "start_mark": start_watermark}
            )
        )
    return union_all(session_dfs).select(
        "seq", "session_no", "start_mark", "stationcode", "lastupdated", "outcome"
    )


def dashboard_live_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Return the live dashboard's KPIs after all combined messages have been processed."""
    settings = {"as_of": as_of, "store_dir": data_dir, "intake": Intake()}
    kpis = _run_job(
        dashboard.start_dashboard, spark, data_dir, "relay_messages", **settings
    ).latest("key_figures")
    return kpis.drop("cheapest_time", "avg_caption", "cheapest_caption")


def dashboard_refreshed_days_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_AS_OF, refreshes: int = 2
) -> DataFrame:
    """Return the live dashboard's statistics per date and fuel, refreshed over micro-batches of combined messages."""
    message_count = filter_by_topic(
        read_table(spark, data_dir, "relay_messages"), CLEAN_COMBINED
    ).count()
    settings = {
        "as_of": as_of,
        "store_dir": data_dir,
        "intake": Intake(max_records=message_count // refreshes + 1),
    }
    return _day_figures(
        _run_job(
            dashboard.start_dashboard, spark, data_dir, "relay_messages", **settings
        )
    )


def feed_backlog_bursts_stream(
    spark: SparkSession, data_dir: str, max_records: int | None = None
) -> DataFrame:
    """Ingest the raw feed backlog into a copy of the store, a third at a time, and return the bursts table."""
    store_dir = load_store(spark, data_dir, scratch_dir(spark, "store")).path
    batch_size = read_table(spark, data_dir, "feed_messages").count() // 3 + 1
    ingest_config = Intake(
        max_records=max_records or min(batch_size, ingester.BACKLOG_RECORDS)
    )
    _catch_up(
        ingester.start_backlog,
        spark,
        data_dir,
        "feed_messages",
        store_dir=store_dir,
        intake=ingest_config,
    )
    return CommitFolder(spark, store_dir).merged(BURSTS)


def feed_to_dashboard_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Run the raw feed through the cleaner, ingester and dashboard, and return the statistics per date and fuel."""
    store_dir = load_store(spark, data_dir, scratch_dir(spark, "store")).path
    output_dir = scratch_dir(spark, "output")
    settings = {"store_dir": store_dir, "output_dir": output_dir, "as_of": as_of}
    _catch_up(start_live_system, spark, data_dir, "feed_messages", **settings)
    return _day_figures(CommitFolder(spark, f"{output_dir}/dashboard"))


def message_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly traffic per topic from the audit job, which copies every message."""
    return _run_job(audit.start_audit, spark, data_dir).merged(audit.TRAFFIC)


def series_high_water_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid raw price with the per-series watermark it was checked against and whether it passed."""
    return _run_job(
        cleaner.start_series_gate, spark, data_dir, store_dir=data_dir
    ).appended(cleaner.WATERMARK_LOG)


def enrich_current_station_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid raw price enriched with its station's attributes as of the price's arrival."""
    output = _run_job(enrichment.start_enricher, spark, data_dir, store_dir=data_dir)
    return output.appended(enrichment.ENRICHED).drop("stationid", "brandid")


def orphan_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices that arrived before their station, with the station messages that released them."""
    return enrichment.read_pending_prices(
        _run_job(enrichment.start_orphan_release, spark, data_dir, store_dir=data_dir)
    )


def price_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the live price series per station and fuel, numbered in arrival order."""
    return _run_job(series.start_price_series, spark, data_dir).appended(series.POINTS)


def latest_prices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per station and fuel, even when messages arrive out of order."""
    return _run_job(boards.start_price_board, spark, data_dir).merged(
        boards.PRICE_BOARD
    )


def hourly_fuel_prices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per fuel and event-time hour, with redelivered messages deduplicated."""
    return _run_job(boards.start_hourly_prices, spark, data_dir).merged(
        boards.HOURLY_PRICES
    )


def _day_figures(dashboard_output: CommitFolder) -> DataFrame:
    price_exprs = [
        "try_divide(price_total, priced_rows) AS avg_price",
        "cheapest.price AS min_price",
    ]
    return dashboard_output.latest("day_figures").selectExpr(
        "price_day", "fueltype", "price_rows", "stations", *price_exprs
    )


def _station_code() -> Column:
    price_station_code = F.when(
        F.col("topic").isin(RAW_PRICE, CLEAN_PRICE),
        extract_raw_fields("price")["stationcode"],
    )
    return price_station_code.otherwise(extract_raw_fields("station")["code"]).alias(
        "code"
    )


def _catch_up(
    start: _Job, spark: SparkSession, data_dir: str, table: str, **settings: Any
) -> None:
    progress_dir = scratch_dir(spark, "progress")
    await_termination(
        start(
            spark,
            source=table_path(data_dir, table),
            progress_dir=progress_dir,
            **settings,
        )
    )


def _run_job(
    start: _Job,
    spark: SparkSession,
    data_dir: str,
    table: str = "feed_messages",
    **settings: Any,
) -> CommitFolder:
    output_dir = scratch_dir(spark, "output")
    _catch_up(start, spark, data_dir, table, output_dir=output_dir, **settings)
    return CommitFolder(spark, output_dir)


def _run_ingestion(
    start: _Job, spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Ingest into a copy of the store and return all its prices with their station's `brand` and an `is_new` flag."""
    initial_store = load_store(spark, data_dir, scratch_dir(spark, "store"))
    run_in_parallel(
        spark,
        partial(_catch_up, start, spark, data_dir, table, store_dir=initial_store.path),
        initial_store.last_price_id,
    )
    updated_store = Store(spark, initial_store.path)
    brands = updated_store.stations().selectExpr("code AS stationcode", "brand")
    prices = updated_store.prices().withColumn(
        "is_new", F.col("price_id") > initial_store.last_price_id()
    )
    return skew_join(
        prices, brands, ["stationcode"], "left", spread_by=["fueltype", "lastupdated"]
    )
