"""Running aggregates and row numbering that scale to groups of any size.

A plain window processes a whole group, or the whole table if there are no keys, in a single task. Here each
hot group is split into slices: contiguous ranges of the sort order. The window runs within each slice,
and one partial aggregate per slice carries state forward to later slices. Slice boundaries come from an
approximate quantile sketch and affect only load balancing, never the result.

The input is scanned up to three times, so pass a stored or materialized DataFrame. The keys and the first
order column must be non-null, and that column must be numeric or a timestamp.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.numbers import number_array
from forecourt.functions.times import epoch_micros
from forecourt.operators.skew import (
    fits_broadcast,
    extract_hot_key_hashes,
    join_summary,
    key_sketch,
    get_shuffle_partition_count,
)
from forecourt.runtime.scratch import materialize

_UNSLICED = -1
# Slices are hash-partitioned, so too few would be distributed unevenly across tasks.
_MIN_SLICES = 64


class _Fold(NamedTuple):
    """An associative fold, defined by a window function, a per-slice aggregate and a merge of two partial results."""

    over_rows: Callable[[Column], Column]
    of_slice: Column
    combine: Callable[[Column, Column], Column]


def max_before(
    rows: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the maximum value over the group's preceding rows; null for the first row."""
    return _fold_preceding_rows(
        rows, name, value, keys, order, _Fold(F.max, F.max(value), F.greatest)
    )


def sum_before(
    rows: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the sum of the value over the group's preceding rows; 0 for the first row."""
    fold = _Fold(
        F.sum,
        F.sum(value),
        lambda later, earlier: F.zeroifnull(later) + F.zeroifnull(earlier),
    )
    return _fold_preceding_rows(rows, name, value, keys, order, fold).fillna(0, [name])


def last_before(
    rows: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the last non-null value among the group's preceding rows; null if there is none."""
    last_non_null = F.max_by(
        value,
        F.when(value.isNotNull(), F.struct(*order) if order[1:] else F.col(order[0])),
    )
    return _fold_preceding_rows(
        rows,
        name,
        value,
        keys,
        order,
        _Fold(partial(F.last, ignorenulls=True), last_non_null, F.coalesce),
    )


def number_rows(rows: DataFrame, name: str, order: Sequence[Column | str]) -> DataFrame:
    """Add consecutive 1-based row numbers using one distributed sort. The order columns may be of any type."""
    sorted_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = {
        row[0]: row[1:]
        for row in sorted_df.groupBy("_range")
        .agg(F.count("*"), F.min("_place"))
        .collect()
    }
    row_counts, min_ids = zip(
        *[
            partition_stats.get(index, (0, 0))
            for index in range(max(partition_stats, default=0) + 1)
        ]
    )
    offsets = [
        start - min_id
        for start, min_id in zip(accumulate(row_counts, initial=1), min_ids)
    ]
    row_number = F.col("_place") + F.get(number_array(offsets, "bigint"), "_range")
    return sorted_df.select(row_number.alias(name), *rows.columns)


def number_rows_within_group(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group. Uses a plain window only if the input is small enough to broadcast."""
    if fits_broadcast(rows):
        return rows.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order))
            .cast("bigint"),
        )
    numbered_df = number_rows(materialize(rows), name, [*keys, *order])
    group_starts_df = numbered_df.groupBy(*keys).agg(F.min(name).alias("_first"))
    row_number = F.col(name) - F.col("_first") + 1
    return join_summary(numbered_df, group_starts_df, keys, spread_by=[name]).select(
        *rows.columns, row_number.alias(name)
    )


def _fold_preceding_rows(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    fold: _Fold,
) -> DataFrame:
    sliced_df = _with_slices(rows, keys, order[0])
    if sliced_df is None:
        return rows.withColumn(
            name, fold.over_rows(value).over(_preceding_rows_window(keys, order))
        )

    slice_keys = [*keys, "_slice"]
    slice_aggs_df = (
        sliced_df.filter(f"_slice <> {_UNSLICED}")
        .groupBy(*slice_keys)
        .agg(fold.of_slice.alias("_summary"))
    )
    return (
        sliced_df.withColumn(
            "_within",
            fold.over_rows(value).over(_preceding_rows_window(slice_keys, order)),
        )
        .join(_fold_preceding_slices(slice_aggs_df, keys, fold), slice_keys, "left")
        .withColumn(name, fold.combine(F.col("_within"), F.col("_carried")))
        .select(*rows.columns, name)
    )


def _fold_preceding_slices(
    slice_aggs_df: DataFrame, keys: Sequence[str], fold: _Fold
) -> DataFrame:
    """For each slice, aggregate its group's preceding slices. The slice count does not grow with the row count."""
    if keys:
        carried = fold.over_rows(F.col("_summary")).over(
            _preceding_rows_window(keys, ["_slice"])
        )
        return slice_aggs_df.select(*keys, "_slice", carried.alias("_carried"))
    # Scan the single group's slices as an array, since an unpartitioned window floods the log with warnings.
    running_aggs = F.aggregate(
        "slices._summary",
        F.array(F.lit(None).cast(slice_aggs_df.schema["_summary"].dataType)),
        lambda acc, slice_agg: F.array_append(
            acc, fold.combine(slice_agg, F.element_at(acc, -1))
        ),
    )
    slice_array_df = slice_aggs_df.agg(
        F.sort_array(F.collect_list(F.struct("_slice", "_summary"))).alias("slices")
    )
    carried = slice_array_df.select("slices._slice", running_aggs.alias("_carried"))
    return F.broadcast(carried.select(F.inline(F.arrays_zip("_slice", "_carried"))))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slices(
    rows: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame | None:
    """Add a `_slice` column, or return None if no group needs slicing."""
    num_partitions = get_shuffle_partition_count(rows)
    is_timestamp = dict(rows.dtypes)[order_column] == "timestamp_ntz"
    sort_key = (
        epoch_micros(F.col(order_column)) if is_timestamp else F.col(order_column)
    )
    sort_key_df = rows.withColumn("_place", sort_key.cast("double"))
    num_slices = max(num_partitions, _MIN_SLICES)
    boundaries = F.percentile_approx(
        "_place",
        number_array([i / num_slices for i in range(1, num_slices)]),
        8 * num_slices,
    )
    sketch = sort_key_df.agg(
        boundaries.alias("cuts"), *(key_sketch(keys, num_partitions) if keys else [])
    ).first()

    slice_id = F.col("_slice").cast("int")
    if keys:
        hot_key_hashes = extract_hot_key_hashes(sketch, num_partitions)
        if not hot_key_hashes:
            return None
        slice_id = F.when(F.xxhash64(*keys).isin(hot_key_hashes), slice_id).otherwise(
            _UNSLICED
        )
    splits = [-math.inf, *sorted(set(sketch["cuts"] or [0.0])), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_place", outputCol="_slice"
    ).transform(sort_key_df)
    return bucketed_df.withColumn("_slice", slice_id).drop("_place")
