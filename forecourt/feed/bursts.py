"""Backlog processing statistics: message counts by outcome for each burst of prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.feed.records import filter_accepted
from forecourt.functions.times import timestamp_literal
from forecourt.operators.ordered import max_before, sum_before
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize
from forecourt.schemas import PRICE_KEY
from forecourt.sources.layout import KeyedTable

PRICES_PER_BURST = 500

_COUNT_CONDITIONS = {
    "flawed_messages": "reject_reason NOT IN ('stale', 'unknown_station')",
    "station_writes": "reject_reason IS NULL AND NOT is_price",
    "stale_prices": "reject_reason = 'stale'",
    "unknown_station_prices": "reject_reason = 'unknown_station'",
    "price_writes": "reject_reason IS NULL AND is_price",
    "new_prices": "is_new",
}
BURSTS = KeyedTable(
    "bursts",
    f"burst_no bigint, first_seq bigint, last_seq bigint, {' bigint, '.join(_COUNT_CONDITIONS)} bigint, end_mark timestamp_ntz",
    keys=["burst_no"],
    rules={"first_seq": F.min, **dict.fromkeys(_COUNT_CONDITIONS, F.sum)},
)


def aggregate_burst_stats(
    stations: DataFrame,
    prices: DataFrame,
    stored: DataFrame,
    watermark: datetime,
    price_offset: int,
    burst_size: int,
) -> DataFrame:
    """Aggregate one validated batch into `BURSTS` rows, resuming at `watermark` after `price_offset` price messages."""
    first_seqs = (
        filter_accepted(prices).groupBy(*PRICE_KEY).agg(F.min("seq").alias("seq"))
    )
    new_prices = first_seqs.join(stored, PRICE_KEY, "left_anti").selectExpr(
        "seq", "true AS is_new"
    )
    messages = materialize(
        union_all(
            [
                prices.selectExpr(
                    "seq", "reject_reason", "true AS is_price", "lastupdated"
                ).join(new_prices, "seq", "left"),
                stations.selectExpr("seq", "reject_reason", "false AS is_price"),
            ]
        )
    )
    bursts = materialize(
        sum_before(
            messages, "prices_before", F.col("is_price").cast("bigint"), [], ["seq"]
        )
        .groupBy(
            F.expr(f"(prices_before + {price_offset}) DIV {burst_size} + 1 AS burst_no")
        )
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ],
            F.max("lastupdated").alias("latest"),
        )
    )
    with_running_max = max_before(
        bursts, "latest_before", F.col("latest"), [], ["burst_no"]
    )
    end_watermark = F.greatest("latest", "latest_before", timestamp_literal(watermark))
    return with_running_max.withColumn("end_mark", end_watermark).drop(
        "latest", "latest_before"
    )
