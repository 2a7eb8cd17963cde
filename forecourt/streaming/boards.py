"""Stateful streaming aggregations over the raw feed that are independent of arrival order.

No watermark is set, because prices must be included no matter how late they arrive. State is therefore
never evicted and is stored on disk in RocksDB. File source backlogs are read in size-limited micro-batches,
so the tables are updated while the job catches up and a failure replays only one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.feed.archive import valid_prices
from forecourt.functions.times import hour_start
from forecourt.operators.keyed import last_per_key
from forecourt.schemas import SERIES_KEY
from forecourt.sources.commits import CommitFolder
from forecourt.sources.layout import KeyedTable
from forecourt.streaming.runner import (
    Intake,
    Source,
    read_message_stream,
    start_stateful,
)

BOARD_INGEST_CONFIG = Intake(max_bytes=32 << 30)

_NUM_SALT_BUCKETS = 1024

PRICE_BOARD = KeyedTable(
    "price_board",
    "stationcode string, fueltype string, price double, lastupdated timestamp_ntz, seq bigint, messages bigint",
    keys=SERIES_KEY,
)
HOURLY_PRICES = KeyedTable(
    "hourly_prices",
    "fueltype string, hour_start timestamp_ntz, price_count bigint, avg_price double, min_price double, "
    "max_price double",
    keys=["fueltype", "hour_start"],
    rules={
        "price_count": F.sum,
        "avg_price": lambda avg_col: F.sum(F.col(avg_col) * F.col("price_count"))
        / F.sum("price_count"),
        "min_price": F.min,
        "max_price": F.max,
    },
)


def start_price_board(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    progress_dir: str,
    intake: Intake = BOARD_INGEST_CONFIG,
) -> StreamingQuery:
    """Maintain the latest price per station and fuel type. Corrections overwrite it; older, late prices do not."""
    prices = valid_prices(read_message_stream(spark, source, intake))
    latest_prices = last_per_key(
        prices, SERIES_KEY, ["lastupdated", "seq"], messages=F.count("*")
    )
    return start_stateful(
        latest_prices,
        PRICE_BOARD,
        CommitFolder(spark, output_dir),
        progress_dir,
        intake,
    )


def start_hourly_prices(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    progress_dir: str,
    intake: Intake = BOARD_INGEST_CONFIG,
) -> StreamingQuery:
    """Maintain price statistics per fuel type and event-time hour, deduplicating redelivered messages."""
    # Normalize -0.0 to 0.0, since the state store compares keys byte by byte.
    prices = valid_prices(read_message_stream(spark, source, intake)).withColumn(
        "price", F.abs("price")
    )
    # Deduplicate with a salt first, so a heavily duplicated record does not skew a single task.
    salted = prices.withColumn(
        "salt", F.pmod(F.xxhash64("seq"), F.lit(_NUM_SALT_BUCKETS))
    ).drop("seq")
    deduped = salted.dropDuplicates().drop("salt").dropDuplicates()
    return start_stateful(
        deduped,
        HOURLY_PRICES,
        CommitFolder(spark, output_dir),
        progress_dir,
        intake,
        _aggregate_by_hour,
    )


def _aggregate_by_hour(prices: DataFrame) -> DataFrame:
    return prices.groupBy(
        "fueltype", hour_start(F.col("lastupdated")).alias("hour_start")
    ).agg(
        F.count("*").alias("price_count"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
