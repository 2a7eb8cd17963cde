"""Enrichment jobs whose station lookup is bootstrapped from the store on first run, then updated from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.feed.archive import decode_topics
from forecourt.feed.enrichment import (
    reject_unknown_stations,
    with_current_station,
    with_station_code,
    with_station,
)
from forecourt.feed.records import (
    QUARANTINE,
    filter_accepted,
    combined_payload,
    to_quarantine_rows,
)
from forecourt.feed.topics import (
    CLEAN_COMBINED,
    RAW_PRICE,
    RAW_STATION,
    TOPICS,
    with_sink_partition,
    filter_by_topic,
    republish,
)
from forecourt.operators.keyed import first_per_key, last_per_key
from forecourt.runtime.scratch import materialize, materialize_all
from forecourt.schemas import COMBINED_COLUMNS, PRICE_COLUMNS, STATION_COLUMNS
from forecourt.sources.commits import CommitFolder, Outputs
from forecourt.sources.layout import KeyedTable, Table
from forecourt.sources.store import open_store
from forecourt.streaming.runner import (
    Batch,
    Intake,
    Source,
    read_message_stream,
    start_batches,
)

KNOWN_STATIONS = KeyedTable(
    "known_stations", f"{schemas.STORED_STATIONS}, station_seq bigint", keys=["code"]
)
ENRICHED = Table(
    "enriched",
    f"seq bigint, fueltype string, price double, lastupdated timestamp_ntz, {KNOWN_STATIONS.schema}",
)
PENDING_PRICES = KeyedTable(
    "held",
    "seq bigint, received_at timestamp_ntz, stationcode string, fueltype string, price double, "
    "lastupdated timestamp_ntz",
    keys=["seq"],
)
RELEASES = Table("releases", "seq bigint, release_seq bigint, brand string")


def start_enricher(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    output_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Enrich each valid price with a point-in-time station lookup and publish it to the combined topic."""
    folder = bootstrap_known_stations(spark, store_dir, output_dir)

    def process_batch(batch: Batch) -> Outputs:
        stations, prices = decode_topics(batch.rows)
        valid = prices.filter(F.isnull("reject_reason"))
        enriched = with_current_station(
            valid, filter_accepted(stations), folder.merged(KNOWN_STATIONS)
        )
        checked_prices = materialize(reject_unknown_stations(enriched))
        return {
            TOPICS: with_sink_partition(
                republish(
                    filter_accepted(checked_prices), CLEAN_COMBINED, combined_payload()
                )
            ),
            ENRICHED: filter_accepted(checked_prices).select(
                "seq", *COMBINED_COLUMNS, "station_seq"
            ),
            QUARANTINE: to_quarantine_rows(stations, prices, checked_prices),
            KNOWN_STATIONS: get_latest_station_updates(stations),
        }

    stream = filter_by_topic(
        read_message_stream(spark, source, intake), RAW_STATION, RAW_PRICE
    )
    return start_batches(
        stream, process_batch, folder, progress_dir, intake, [KNOWN_STATIONS]
    )


def start_orphan_release(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    output_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Buffer prices for unknown stations and publish them once the station message arrives."""
    folder = bootstrap_known_stations(spark, store_dir, output_dir)

    def process_batch(batch: Batch) -> Outputs:
        stations, prices = decode_topics(batch.rows)
        known_codes = folder.merged(KNOWN_STATIONS).select("code")
        unmatched = with_station_code(
            filter_accepted(prices), filter_accepted(stations), known_codes
        ).filter(F.isnull("code"))
        # Only a station's first appearance triggers a release, so each pending price is released only once.
        first_updates = first_per_key(
            _get_station_updates(stations), ["code"], ["station_seq"]
        )
        pending, new_stations = materialize_all(
            unmatched.select("seq", "received_at", *PRICE_COLUMNS),
            first_updates.join(known_codes, "code", "left_anti"),
        )
        released = materialize(
            with_station(
                pending.unionByName(folder.versions(PENDING_PRICES)),
                new_stations,
                "inner",
            )
        )
        return {
            TOPICS: with_sink_partition(
                republish(released, CLEAN_COMBINED, combined_payload())
            ),
            PENDING_PRICES: pending,
            RELEASES: released.selectExpr("seq", "station_seq AS release_seq", "brand"),
            QUARANTINE: to_quarantine_rows(stations, prices),
            KNOWN_STATIONS: new_stations,
        }

    stream = filter_by_topic(
        read_message_stream(spark, source, intake), RAW_STATION, RAW_PRICE
    )
    return start_batches(
        stream,
        process_batch,
        folder,
        progress_dir,
        intake,
        [KNOWN_STATIONS, PENDING_PRICES],
    )


def read_pending_prices(folder: CommitFolder) -> DataFrame:
    """Return all prices ever buffered, with a `released` flag and the `seq` of the releasing station message."""
    return (
        folder.versions(PENDING_PRICES)
        .join(folder.appended(RELEASES), "seq", "left")
        .selectExpr(
            "seq",
            *PRICE_COLUMNS,
            "release_seq IS NOT NULL AS released",
            "release_seq",
            "brand",
        )
    )


def bootstrap_known_stations(
    spark: SparkSession, store_dir: str, output_dir: str
) -> CommitFolder:
    """Return the output folder, initializing `KNOWN_STATIONS` from the store on the job's first run."""
    folder = CommitFolder(spark, output_dir)
    if not folder.copies_of(KNOWN_STATIONS):
        stored_stations = open_store(spark, store_dir).stations()
        folder.replace(
            {
                KNOWN_STATIONS: stored_stations.withColumn(
                    "station_seq", F.lit(None).cast("bigint")
                )
            }
        )
    return folder


def get_latest_station_updates(stations: DataFrame) -> DataFrame:
    """Return the latest accepted update per station from decoded messages, to upsert into `KNOWN_STATIONS`."""
    return last_per_key(_get_station_updates(stations), ["code"], ["station_seq"])


def _get_station_updates(stations: DataFrame) -> DataFrame:
    return filter_accepted(stations).selectExpr(*STATION_COLUMNS, "seq AS station_seq")
