"""Streaming price series: the price points for each station and fuel type, in arrival order.

Points are appended to a table. State is one row per series, so it does not grow with series length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.feed import snapshots
from forecourt.feed.series import add_entry_index, extract_series_entries, series_name
from forecourt.feed.topics import RAW_PRICE, with_sink_partition, filter_by_topic
from forecourt.operators.skew import skew_join
from forecourt.runtime.scratch import materialize
from forecourt.schemas import SERIES_KEY
from forecourt.sources.commits import CommitFolder, Outputs
from forecourt.sources.layout import KeyedTable, Table, oldest
from forecourt.streaming.gatherer import GATHERED
from forecourt.streaming.runner import (
    Batch,
    Intake,
    Source,
    read_message_stream,
    read_snapshot_stream,
    start_batches,
)
from forecourt.streaming.state import OFFSET, position

POINTS = Table(
    "points",
    "stationcode string, fueltype string, point_no bigint, seq bigint, lastupdated timestamp_ntz, price double, "
    "series_name string",
)
SERIES_ENDS = KeyedTable(
    "series",
    "stationcode string, fueltype string, series_name string, points bigint, first_time timestamp_ntz, "
    "last_time timestamp_ntz, last_price double",
    keys=SERIES_KEY,
    rules={"points": F.sum, "first_time": oldest},
)


def start_price_series(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Append each raw price with a station, fuel type and timestamp to its series, including duplicates and late data."""
    folder = CommitFolder(spark, output_dir)
    stream_df = filter_by_topic(read_message_stream(spark, source, intake), RAW_PRICE)
    return start_batches(
        stream_df,
        lambda batch: _extend_series(batch.rows, folder),
        folder,
        progress_dir,
        intake,
        [SERIES_ENDS],
    )


def start_same_day_series(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    progress_dir: str,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Publish the prices in each new snapshot that were updated on its fetch date, and append them to their series."""
    folder = CommitFolder(spark, output_dir)

    def process_batch(batch: Batch) -> Outputs:
        same_day_df = materialize(snapshots.extract_same_day_messages(batch.rows))
        last_seq = position(folder)
        messages_df = materialize(snapshots.explode_messages(same_day_df, last_seq))
        return {
            GATHERED: with_sink_partition(messages_df),
            OFFSET: snapshots.last_seq(same_day_df, last_seq),
            **_extend_series(messages_df, folder),
        }

    stream_df = read_snapshot_stream(spark, source, intake)
    return start_batches(
        stream_df,
        process_batch,
        folder,
        progress_dir,
        intake,
        [SERIES_ENDS],
        snapshots.SNAPSHOT_ORDER,
    )


def _extend_series(messages_df: DataFrame, folder: CommitFolder) -> Outputs:
    points_df = materialize(
        extract_series_entries(messages_df).dropna(subset="lastupdated")
    )
    series_lengths_df = folder.merged(SERIES_ENDS).select(*SERIES_KEY, "points")
    numbered_df = skew_join(
        add_entry_index(points_df, "place"),
        series_lengths_df,
        SERIES_KEY,
        "left",
        spread_by=["seq"],
    )
    point_no = F.expr("coalesce(points, 0) + place AS point_no")
    return {
        POINTS: numbered_df.select(
            *SERIES_KEY, point_no, "seq", "lastupdated", "price", series_name()
        ),
        SERIES_ENDS: points_df.groupBy(*SERIES_KEY).agg(
            series_name(),
            F.count("*").alias("points"),
            F.min_by("lastupdated", "seq").alias("first_time"),
            F.max_by("lastupdated", "seq").alias("last_time"),
            F.max_by("price", "seq").alias("last_price"),
        ),
    }
