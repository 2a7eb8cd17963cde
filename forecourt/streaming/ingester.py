"""Streaming jobs that upsert into the store from the clean topics, the raw topics, or snapshots.

Each micro-batch commits its stations, prices, quarantined rows and watermark atomically, so readers
never see a price without its station. Jobs periodically compact the date partitions they have modified.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.feed import snapshots
from forecourt.feed.archive import decode_topics, materialize_for_quarantine
from forecourt.feed.bursts import PRICES_PER_BURST, BURSTS, aggregate_burst_stats
from forecourt.feed.enrichment import (
    reject_unknown_stations,
    with_current_station,
    with_station_code,
)
from forecourt.feed.gate import get_final_watermark, reject_stale, with_watermark_flag
from forecourt.feed.records import (
    COMBINED_LOG,
    QUARANTINE,
    filter_accepted,
    combined_fields,
    to_quarantine_rows,
)
from forecourt.feed.topics import (
    CLEAN_PRICE,
    CLEAN_STATION,
    RAW_PRICE,
    RAW_STATION,
    filter_by_topic,
)
from forecourt.functions.times import timestamp_literal
from forecourt.runtime.evaluation import run_in_parallel
from forecourt.runtime.scratch import materialize
from forecourt.sources.commits import Outputs
from forecourt.sources.layout import Table
from forecourt.sources.store import PRICES, STATIONS, Store
from forecourt.streaming.gatherer import SNAPSHOT_QUARANTINE
from forecourt.streaming.runner import (
    Batch,
    Intake,
    Source,
    read_message_stream,
    read_snapshot_stream,
    start_batches,
)
from forecourt.streaming.state import (
    WATERMARK,
    OFFSET,
    decode_raw_batch,
    get_initial_watermark,
    position,
)

# Processing outcome of each valid price: `stored`, `stale` or `unknown_station`.
RECEIPTS = Table(
    "receipts",
    "seq bigint, stationcode string, lastupdated timestamp_ntz, outcome string",
)
BACKLOG_RECORDS = 100_000_000

_PRICE_MESSAGE_COUNTS = Table("prices_taken", "price_messages bigint")


def start_ingester(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Upsert clean station and price messages. A price is accepted only if its station arrived before it."""
    store = Store(spark, store_dir).create()

    def process_batch(batch: Batch) -> Outputs:
        decode = partial(decode_topics, batch.rows, CLEAN_STATION, CLEAN_PRICE)
        (stations, prices), _ = run_in_parallel(spark, decode, store.last_price_id)
        checked_prices = materialize_for_quarantine(
            reject_unknown_stations(
                with_station_code(prices, filter_accepted(stations), store.stations())
            )
        )
        return _build_upserts(store, stations, checked_prices)

    stream = filter_by_topic(
        read_message_stream(spark, source, intake), CLEAN_STATION, CLEAN_PRICE
    )
    return start_batches(
        stream, process_batch, store.folder, progress_dir, intake, [STATIONS, PRICES]
    )


def start_feed_to_store(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
    received_from: datetime | None = None,
    received_before: datetime | None = None,
) -> StreamingQuery:
    """Validate raw messages, drop stale prices and upsert the rest, in one job.

    With a new `progress_dir`, the watermark is rebuilt from the stored prices. Use `received_from` (inclusive)
    and `received_before` (exclusive) to bound such a run and avoid reprocessing messages from an earlier one.
    """
    store = Store(spark, store_dir).create()

    def process_batch(batch: Batch) -> Outputs:
        watermark, stations, checked_prices = _validate_raw_batch(batch, store)
        receipts = checked_prices.dropna(subset="lastupdated").selectExpr(
            "seq",
            "stationcode",
            "lastupdated",
            "coalesce(reject_reason, 'stored') AS outcome",
        )
        return {
            **_build_upserts(store, stations, checked_prices),
            RECEIPTS: receipts,
            WATERMARK: get_final_watermark(checked_prices, watermark),
        }

    stream = filter_by_topic(
        read_message_stream(spark, source, intake), RAW_STATION, RAW_PRICE
    )
    if received_from:
        stream = stream.filter(F.col("received_at") >= timestamp_literal(received_from))
    if received_before:
        stream = stream.filter(
            F.col("received_at") < timestamp_literal(received_before)
        )
    return start_batches(
        stream, process_batch, store.folder, progress_dir, intake, [STATIONS, PRICES]
    )


def start_backlog(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    progress_dir: str,
    intake: Intake = Intake(max_records=BACKLOG_RECORDS),
    burst_prices: int = PRICES_PER_BURST,
) -> StreamingQuery:
    """Ingest a backlog of raw messages into the store in order, using size-limited batches.

    A burst ends after every `burst_prices` price messages, and the store's `bursts` table records message
    outcomes per burst. A burst may span batches, so these statistics do not depend on the batch size.
    """
    store = Store(spark, store_dir).create()

    def process_batch(batch: Batch) -> Outputs:
        watermark, stations, prices = _validate_raw_batch(batch, store)
        previous_count = (
            batch.previous.read(_PRICE_MESSAGE_COUNTS).first()[0]
            if batch.previous
            else 0
        )
        # Accepted prices are never older than the watermark, so older stored prices cannot match their keys.
        stored_prices = store.prices_after(watermark - timedelta(microseconds=1))
        return {
            **_build_upserts(store, stations, prices),
            BURSTS: aggregate_burst_stats(
                stations, prices, stored_prices, watermark, previous_count, burst_prices
            ),
            WATERMARK: get_final_watermark(prices, watermark),
            _PRICE_MESSAGE_COUNTS: prices.agg(
                (F.count("*") + previous_count).alias("price_messages")
            ),
        }

    stream = filter_by_topic(
        read_message_stream(spark, source, intake), RAW_STATION, RAW_PRICE
    )
    return start_batches(
        stream,
        process_batch,
        store.folder,
        progress_dir,
        intake,
        [STATIONS, PRICES, BURSTS],
    )


def start_snapshots_to_store(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Run the whole live system as one job: split snapshots, validate, drop stale prices, upsert and log."""
    store = Store(spark, store_dir).create()

    def process_batch(batch: Batch) -> Outputs:
        watermark = get_initial_watermark(batch, store)
        seq_offset = position(store.folder)
        extracted = materialize(snapshots.extract_messages(batch.rows))
        messages = snapshots.explode_messages(extracted, seq_offset).select(
            "seq", "topic", "payload"
        )
        stations, prices = decode_topics(messages)
        flagged = reject_stale(with_watermark_flag(prices, watermark))
        enriched = with_current_station(
            flagged.filter("passed"), filter_accepted(stations), store.stations()
        )
        fresh_prices = materialize_for_quarantine(reject_unknown_stations(enriched))
        return {
            **_build_upserts(store, stations, fresh_prices, flagged),
            SNAPSHOT_QUARANTINE: snapshots.extract_snapshot_rejects(extracted),
            COMBINED_LOG: filter_accepted(fresh_prices).select(
                "seq", *combined_fields()
            ),
            WATERMARK: get_final_watermark(prices, watermark),
            OFFSET: snapshots.last_seq(extracted, seq_offset),
        }

    stream = read_snapshot_stream(spark, source, intake)
    order = snapshots.SNAPSHOT_ORDER
    return start_batches(
        stream,
        process_batch,
        store.folder,
        progress_dir,
        intake,
        [STATIONS, PRICES],
        order,
    )


def _validate_raw_batch(
    batch: Batch, store: Store
) -> tuple[datetime, DataFrame, DataFrame]:
    """Return the initial watermark, the decoded stations, and the prices with `reject_reason` set by all checks."""
    watermark, stations, prices = decode_raw_batch(batch, store)
    enriched = with_station_code(
        reject_stale(with_watermark_flag(prices, watermark)),
        filter_accepted(stations),
        store.stations(),
    )
    return (
        watermark,
        stations,
        materialize_for_quarantine(reject_unknown_stations(enriched)),
    )


def _build_upserts(
    store: Store,
    stations: DataFrame,
    prices: DataFrame,
    *extra_quarantine_inputs: DataFrame,
) -> Outputs:
    return {
        STATIONS: store.station_changes(filter_accepted(stations)),
        PRICES: partial(store.price_changes, filter_accepted(prices)),
        QUARANTINE: to_quarantine_rows(stations, prices, *extra_quarantine_inputs),
    }
