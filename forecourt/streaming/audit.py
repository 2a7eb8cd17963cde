"""Audit stream that records every raw message and hourly traffic metrics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.functions.times import hour_start
from forecourt.sources.commits import CommitFolder, Outputs
from forecourt.sources.layout import KeyedTable, Table
from forecourt.streaming.runner import (
    Batch,
    Intake,
    Source,
    read_message_stream,
    start_batches,
)

AUDIT = Table("audit", schemas.MESSAGES)
TRAFFIC = KeyedTable(
    "traffic",
    "topic string, hour_start timestamp_ntz, messages bigint, empty_payloads bigint, payload_bytes bigint, "
    "first_seq bigint, last_seq bigint",
    keys=["topic", "hour_start"],
    rules={
        "messages": F.sum,
        "empty_payloads": F.sum,
        "payload_bytes": F.sum,
        "first_seq": F.min,
        "last_seq": F.max,
    },
)


def start_audit(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Append every message to `audit`, and aggregate hourly metrics per topic into `traffic`."""

    def process_batch(batch: Batch) -> Outputs:
        payload_size = F.zeroifnull(F.octet_length("payload"))
        traffic_df = batch.rows.groupBy(
            "topic", hour_start(F.col("received_at")).alias("hour_start")
        ).agg(
            F.count("*").alias("messages"),
            F.count_if(payload_size == 0).alias("empty_payloads"),
            F.sum(payload_size).alias("payload_bytes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        return {AUDIT: batch.rows, TRAFFIC: traffic_df}

    stream = read_message_stream(spark, source, intake)
    intake = replace(intake, accept_late=True)
    return start_batches(
        stream,
        process_batch,
        CommitFolder(spark, output_dir),
        progress_dir,
        intake,
        [TRAFFIC],
    )
