"""Select the first, last or top N rows per key. Each operator reduces its input before the shuffle.

The ordering must be unique within each key, and its first column must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from forecourt.operators.skew import (
    estimate_broadcast_fraction,
    get_shuffle_partition_count,
)

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, with optional aggregates over all rows of that key."""
    return _select_row_per_key(rows, keys, order_by, "max", aggs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, with optional aggregates over all rows of that key."""
    return _select_row_per_key(rows, keys, order_by, "min", aggs)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_no`.

    Spark applies the limit in each task before the shuffle, so few rows are shuffled even for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def split_affected_rows(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows, without shuffling them, into those that `changes` may affect and those that are unaffected.

    Most changes fall on a few recent dates, with late-arriving records scattered across older ones. Keys from
    the `time_key` dates with the fewest changes are broadcast, up to the size limit. On the remaining dates
    that have changes, all rows are treated as affected.
    """
    changed_keys = changes.select(*keys)
    is_hot_date = F.lit(False)
    fraction = estimate_broadcast_fraction(changed_keys)
    if fraction < 1:
        if time_key is None:
            return rows, rows.limit(0)
        day = F.unix_date(F.to_date(time_key))
        # Collects only one row per date.
        date_counts = sorted(
            (count, date) for date, count in changed_keys.groupBy(day).count().collect()
        )
        totals = list(accumulate(count for count, _ in date_counts))
        is_hot_date = day.isin(
            [
                date
                for (_, date), total in zip(date_counts, totals)
                if total > fraction * totals[-1]
            ]
        )
    broadcast_keys = (
        changed_keys.filter(~is_hot_date).distinct().withColumn("_changed", F.lit(True))
    )
    flagged = rows.join(F.broadcast(broadcast_keys), list(keys), "left")
    is_affected = is_hot_date | F.isnotnull("_changed")
    return flagged.filter(is_affected).select(*rows.columns), flagged.filter(
        ~is_affected
    ).select(*rows.columns)


def with_unique_ids(
    rows: DataFrame, id_column: str, keys: Sequence[str], above: int
) -> DataFrame:
    """Assign unique IDs greater than `above` to rows with distinct keys, leaving few gaps.

    Keys are hashed into buckets that are numbered independently and have interleaved IDs. Unlike
    `monotonically_increasing_id`, this is deterministic across task retries.
    """
    num_buckets = get_shuffle_partition_count(rows)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
        - 1
    )
    return rows.withColumn(id_column, row_index * num_buckets + bucket + (above + 1))


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    aggs: Mapping[str, Column],
) -> DataFrame:
    columns = [
        *order_by,
        *[name for name in rows.columns if name not in (*keys, *order_by)],
    ]
    if len(order_by) == 1 and all(
        isinstance(rows.schema[name].dataType, _FIXED_WIDTH_TYPES) for name in columns
    ):
        # Fixed-width types allow hash aggregation, avoiding the sort that aggregating a struct requires.
        selected = F.struct(
            *[
                F.expr(f"{agg_func}_by({name}, {order_by[0]}) AS {name}")
                for name in columns
            ]
        )
    else:
        selected = F.expr(f"{agg_func}(struct({', '.join(columns)}))")
    grouped = rows.groupBy(*keys).agg(
        selected.alias("_chosen"), *[expr.alias(name) for name, expr in aggs.items()]
    )
    return grouped.selectExpr(
        *[name if name in keys else f"_chosen.{name}" for name in rows.columns], *aggs
    )
