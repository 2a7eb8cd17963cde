"""Streaming jobs that validate raw messages and filter out stale prices."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.feed import topics
from forecourt.feed.enrichment import (
    reject_unknown_stations,
    with_current_station,
    with_station,
)
from forecourt.feed.gate import (
    get_final_watermark,
    reject_stale,
    with_series_watermarks,
    with_watermark_flag,
)
from forecourt.feed.records import (
    COMBINED_LOG,
    QUARANTINE,
    filter_accepted,
    combined_fields,
    combined_payload,
    decode_prices,
    to_quarantine_rows,
    station_payload,
)
from forecourt.feed.topics import (
    TOPICS,
    with_sink_partition,
    filter_by_topic,
    republish,
)
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize
from forecourt.schemas import PRICE_COLUMNS, SERIES_KEY
from forecourt.sources.commits import CommitFolder, Outputs
from forecourt.sources.layout import KeyedTable, Table
from forecourt.sources.store import open_store
from forecourt.streaming.audit import AUDIT
from forecourt.streaming.enrichment import (
    KNOWN_STATIONS,
    get_latest_station_updates,
    bootstrap_known_stations,
)
from forecourt.streaming.runner import (
    Batch,
    Intake,
    Source,
    read_message_stream,
    start_batches,
)
from forecourt.streaming.sinks import Sink
from forecourt.streaming.state import WATERMARK, decode_raw_batch

SERIES_WATERMARKS = KeyedTable(
    "series_marks",
    "stationcode string, fueltype string, mark timestamp_ntz",
    keys=SERIES_KEY,
)
WATERMARK_LOG = Table(
    "gate_log",
    "seq bigint, stationcode string, fueltype string, price double, lastupdated timestamp_ntz, "
    "mark_before timestamp_ntz, passed boolean",
)


def start_cleaner(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    output_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
    follow_announcements: bool = False,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Validate raw messages, drop stale prices, add station details, and publish to the clean topics.

    The steps run in that order, so an invalid price never advances the watermark. A price for an unknown
    station does advance it, and is published to the clean price topic but not the combined topic. Stations
    are reloaded from the store for every batch, so those added by the ingester are picked up without a
    restart. With `follow_announcements`, a station is known from its station message onward, so the
    combined topic contains exactly the prices that get stored. Messages are written to the output folder
    and then forwarded to `sink`, if given.
    """
    folder, store = CommitFolder(spark, output_dir), open_store(spark, store_dir)
    if follow_announcements:
        folder = bootstrap_known_stations(spark, store_dir, output_dir)

    def process_batch(batch: Batch) -> Outputs:
        store.folder.refresh()
        watermark, stations, decoded = decode_raw_batch(batch, store)
        flagged = reject_stale(with_watermark_flag(decoded, watermark))
        if follow_announcements:
            enriched = materialize(
                with_current_station(
                    flagged, filter_accepted(stations), folder.merged(KNOWN_STATIONS)
                )
            )
            flagged = enriched
            station_outputs = {KNOWN_STATIONS: get_latest_station_updates(stations)}
        else:
            enriched = with_station(flagged, store.stations())
            station_outputs = {}
        prices = reject_unknown_stations(enriched)
        messages = [
            republish(
                filter_accepted(stations), topics.CLEAN_STATION, station_payload()
            ),
            republish(flagged.filter("passed"), topics.CLEAN_PRICE),
            republish(
                filter_accepted(prices), topics.CLEAN_COMBINED, combined_payload()
            ),
        ]
        return {
            TOPICS: with_sink_partition(union_all(messages)),
            COMBINED_LOG: filter_accepted(prices).select("seq", *combined_fields()),
            QUARANTINE: to_quarantine_rows(stations, prices),
            AUDIT: batch.rows,
            WATERMARK: get_final_watermark(decoded, watermark),
            **station_outputs,
        }

    stream = read_message_stream(spark, source, intake)
    return start_batches(
        stream, process_batch, folder, progress_dir, intake, [KNOWN_STATIONS], sink=sink
    )


def start_series_gate(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    output_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Drop stale prices using a watermark per station and fuel type, so clock skew affects only its own series."""
    folder = CommitFolder(spark, output_dir)
    if not folder.copies_of(SERIES_WATERMARKS):
        stored_prices = open_store(spark, store_dir).prices()
        folder.replace(
            {
                SERIES_WATERMARKS: stored_prices.groupBy(*SERIES_KEY).agg(
                    F.max("lastupdated").alias("mark")
                )
            }
        )

    def process_batch(batch: Batch) -> Outputs:
        decoded = materialize(decode_prices(batch.rows))
        valid = decoded.filter(F.isnull("reject_reason"))
        flagged = materialize(
            reject_stale(
                with_series_watermarks(valid, folder.merged(SERIES_WATERMARKS))
            )
        )
        return {
            TOPICS: with_sink_partition(
                republish(filter_accepted(flagged), topics.CLEAN_PRICE)
            ),
            QUARANTINE: to_quarantine_rows(decoded, flagged),
            WATERMARK_LOG: flagged.select(
                "seq", *PRICE_COLUMNS, "mark_before", "passed"
            ),
            SERIES_WATERMARKS: filter_accepted(flagged)
            .groupBy(*SERIES_KEY)
            .agg(F.max("lastupdated").alias("mark")),
        }

    stream = filter_by_topic(
        read_message_stream(spark, source, intake), topics.RAW_PRICE
    )
    return start_batches(
        stream, process_batch, folder, progress_dir, intake, [SERIES_WATERMARKS]
    )
