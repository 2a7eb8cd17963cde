"""Streaming job that splits snapshots into ordered raw messages."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.feed import snapshots
from forecourt.feed.topics import TOPICS, with_sink_partition
from forecourt.runtime.scratch import materialize
from forecourt.sources.commits import CommitFolder, Outputs
from forecourt.sources.layout import Table
from forecourt.streaming.runner import (
    Batch,
    Intake,
    Source,
    read_snapshot_stream,
    start_batches,
)
from forecourt.streaming.sinks import Sink
from forecourt.streaming.state import OFFSET, position

# Extends the message schema with lineage columns: the source snapshot and the position within it.
GATHERED = Table(
    TOPICS.name,
    f"{schemas.MESSAGES}, snapshot_id bigint, message_no int, element_no int",
    partition_by=["sink"],
)
SNAPSHOT_COUNTS = Table(
    "snapshot_counts", "snapshot_id bigint, station_count int, recent_price_count int"
)
SNAPSHOT_QUARANTINE = Table(
    "snapshot_quarantine",
    "snapshot_id bigint, element_no int, payload string, reason string",
)


def start_gatherer(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
    sink: Sink | None = None,
) -> StreamingQuery:
    """Publish each new snapshot's stations, followed by its prices from the last 30 days in timestamp order.

    Messages are written to the output folder and then forwarded to `sink`, if given.
    """
    folder = CommitFolder(spark, output_dir)

    def process_batch(batch: Batch) -> Outputs:
        extracted = materialize(snapshots.extract_messages(batch.rows))
        seq_offset = position(folder)
        return {
            GATHERED: with_sink_partition(
                snapshots.explode_messages(extracted, seq_offset)
            ),
            OFFSET: snapshots.last_seq(extracted, seq_offset),
            SNAPSHOT_COUNTS: extracted.select(
                "snapshot_id", "station_count", "recent_price_count"
            ).dropna(),
            SNAPSHOT_QUARANTINE: snapshots.extract_snapshot_rejects(extracted),
        }

    stream = read_snapshot_stream(spark, source, intake)
    order = snapshots.SNAPSHOT_ORDER
    return start_batches(
        stream,
        process_batch,
        folder,
        progress_dir,
        intake,
        order=order,
        sink=sink,
        outbox=GATHERED,
    )
