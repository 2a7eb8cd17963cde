"""Exact quartiles and box plot statistics.

Spark's `percentile` collects all distinct values of a group in one task. These operators work on a
table of value counts instead, and locate the target ranks with a distributed running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.ordered import sum_before
from forecourt.operators.skew import join_summary

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each distinct non-null `value` of the column per group, with its row count as `weight`."""
    return (
        df.dropna(subset=column)
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("weight"))
    )


def summarise(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group count, mean, sample standard deviation, min, max and quartiles from materialized value counts."""
    value = F.col("value")
    weight = F.col("weight")
    value_count = F.col("value_count")
    # Clamp the mean to [min, max] so that a constant column has an exact mean and zero standard deviation.
    mean = F.greatest(
        F.least(F.sum(value * weight) / F.sum(weight), F.max(value)), F.min(value)
    )
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum(weight).alias("value_count"), mean.alias("mean_value")
    )
    ranked_df = join_summary(
        sum_before(counts_df, "below", weight, keys, ["value"]),
        totals_df,
        keys,
        spread_by=["value"],
    )

    def interpolate_quantile(fraction: float) -> Column:
        rank = (value_count - 1) * fraction
        low, high = (
            F.max(F.when(F.col("below") <= round_fn(rank), value))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * (rank - F.floor(rank))

    sum_of_squares = F.sum(weight * F.pow(value - F.col("mean_value"), 2))
    return ranked_df.groupBy(*keys, "value_count", "mean_value").agg(
        F.sqrt(F.try_divide(sum_of_squares, value_count - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        *[
            interpolate_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
    )


def compute_iqr_fences(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles and its outlier fences, Q1 - 1.5 * IQR and Q3 + 1.5 * IQR."""
    fence_offset = (F.col("q3") - F.col("q1")) * _IQR_MULTIPLIER
    return summarise(counts_df, keys).select(
        *keys,
        *QUARTILES,
        (F.col("q1") - fence_offset).alias("low_fence"),
        (F.col("q3") + fence_offset).alias("high_fence"),
    )


def outlier_side(value: Column) -> Column:
    """Return `low` or `high` if the value is outside its row's fences, otherwise null."""
    return F.when(F.col("low_fence") - value > _FENCE_TOLERANCE, "low").when(
        value - F.col("high_fence") > _FENCE_TOLERANCE, "high"
    )


def compute_box_plot_stats(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group quartiles, whiskers, and low and high outlier counts from materialized value counts."""
    side = outlier_side(F.col("value"))
    inlier = F.when(side.isNull(), F.col("value"))
    return (
        join_summary(
            counts_df, compute_iqr_fences(counts_df, keys), keys, spread_by=["value"]
        )
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("value_count"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.least(F.min(inlier), F.max("q1")).alias("low_whisker"),
            F.greatest(F.max(inlier), F.max("q3")).alias("high_whisker"),
            *[
                F.sum(F.when(side == name, F.col("weight")).otherwise(0)).alias(
                    f"{name}_outliers"
                )
                for name in ("low", "high")
            ],
        )
    )
