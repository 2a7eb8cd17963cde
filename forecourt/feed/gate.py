"""Filter stale prices using a per-row high watermark.

The watermark is the latest event time seen so far. A price passes if it is not older than the watermark,
and then advances it. Since a stale price cannot advance it, the watermark for each price is simply the
running maximum over all earlier prices, so no row-by-row loop is needed. A Structured Streaming watermark
would not work here: it advances between micro-batches, whereas this one advances with every row.

The prices are scanned more than once, so pass a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.feed.records import mark_rejected
from forecourt.functions.times import timestamp_literal
from forecourt.operators.ordered import max_before
from forecourt.operators.skew import skew_join
from forecourt.runtime.scratch import materialize
from forecourt.schemas import SERIES_KEY

# Starting watermark when there is no stored state.
INITIAL_WATERMARK = datetime(2023, 1, 1, 12)


def with_watermarks(
    prices: DataFrame, start: datetime = INITIAL_WATERMARK, keys: Sequence[str] = ()
) -> DataFrame:
    """Add `mark_before`, the watermark at each price's arrival, and a `passed` flag.

    The watermark is global unless `keys` is given, in which case it is tracked per group.
    """
    return _apply_watermark(
        _with_previous_max_time(prices, keys).withColumn(
            "mark", timestamp_literal(start)
        )
    )


def with_watermark_flag(prices: DataFrame, start: datetime) -> DataFrame:
    """Add only the `passed` flag for the global watermark. Intended for wide rows that are read several times.

    Only `seq` and the timestamp are sorted, and only the `seq` values of stale prices are materialized.
    """
    flagged = with_watermarks(prices.select("seq", "lastupdated"), start)
    stale = materialize(flagged.filter("NOT passed").select("seq", "passed"))
    has_timestamp = F.when(F.isnotnull("lastupdated"), True)
    return prices.join(stale, "seq", "left").withColumn(
        "passed", F.coalesce("passed", has_timestamp)
    )


def with_series_watermarks(
    prices: DataFrame, watermarks: DataFrame, default: datetime = INITIAL_WATERMARK
) -> DataFrame:
    """Like `with_watermarks`, but each series starts from its `mark` in `watermarks`, falling back to `default`."""
    joined = skew_join(
        _with_previous_max_time(prices, SERIES_KEY),
        watermarks,
        SERIES_KEY,
        "left",
        spread_by=["seq"],
    )
    return _apply_watermark(
        joined.withColumn("mark", F.coalesce("mark", timestamp_literal(default)))
    )


def reject_stale(flagged: DataFrame) -> DataFrame:
    """Reject decoded prices behind the watermark as `stale`. Invalid ones have no timestamp, so never advance it."""
    return mark_rejected(flagged, "stale", ~F.col("passed"))


def get_final_watermark(prices: DataFrame, start: datetime) -> DataFrame:
    """Return a single row whose `mark` is the global watermark after all prices are processed."""
    return prices.agg(
        F.greatest(F.max("lastupdated"), timestamp_literal(start)).alias("mark")
    )


def _with_previous_max_time(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    return max_before(prices, "latest", F.col("lastupdated"), keys, ["seq"])


def _apply_watermark(prices: DataFrame) -> DataFrame:
    watermarked = prices.withColumn("mark_before", F.greatest("latest", "mark")).drop(
        "latest", "mark"
    )
    return watermarked.withColumn("passed", F.expr("lastupdated >= mark_before"))
