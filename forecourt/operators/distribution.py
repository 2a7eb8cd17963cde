"""Histograms and Gaussian kernel density estimation (KDE)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import number_array
from forecourt.operators.quantiles import value_counts
from forecourt.operators.skew import skew_join
from forecourt.runtime.evaluation import create_empty_df, create_literal_df
from forecourt.runtime.scratch import materialize

_HISTOGRAM_SCHEMA = "bin_count int, bin_no int, bin_start double, bin_end double"

# The kernel underflows to zero beyond this many bandwidths, so truncating it there is lossless.
_KERNEL_CUTOFF = 39
_MIN_DENSITY = 1e-200


def histogram(df: DataFrame, column: str, bin_counts: Sequence[int]) -> DataFrame:
    """Count the column's values in equal-width bins from its minimum to its maximum, for each number of bins.

    Empty bins are included, the last bin includes its upper edge, and the range of a constant column
    is extended by 0.5 on each side.
    """
    spark = df.sparkSession
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return create_empty_df(spark, f"{_HISTOGRAM_SCHEMA}, value_count bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_exprs, bins = [], []
    for bin_count in dict.fromkeys(bin_counts):
        edges = [
            low + index * ((high - low) / bin_count) for index in range(bin_count)
        ] + [high]
        bin_no = F.size(
            F.filter(number_array(edges[:-1]), lambda edge: edge <= F.col("value"))
        )
        bin_exprs.append(
            F.struct(F.lit(bin_count).alias("bin_count"), bin_no.alias("bin_no"))
        )
        bins += [
            (bin_count, number, *bounds)
            for number, bounds in enumerate(pairwise(edges), 1)
        ]
    counts = (
        value_counts(df, [], column)
        .select("weight", F.inline(F.array(*bin_exprs)))
        .groupBy("bin_count", "bin_no")
        .agg(F.sum("weight").alias("value_count"))
    )
    return (
        create_literal_df(spark, bins, _HISTOGRAM_SCHEMA)
        .join(counts, ["bin_count", "bin_no"], "left")
        .fillna(0, ["value_count"])
    )


def density_curves(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    num_points: int = 200,
    steps_per_bandwidth: int | None = None,
) -> DataFrame:
    """Evaluate each group's KDE, with Scott's bandwidth, on a grid from its minimum to its maximum value.

    By default the curve is exact, and its cost grows with the number of distinct values. Setting
    `steps_per_bandwidth` first applies linear binning at that resolution, which bounds the cost;
    at 64 steps, the error in any significant term is at most 0.3%.
    Groups with fewer than two distinct values are omitted.
    """
    kde_params = materialize(_compute_kde_params(df, keys, column, num_points))
    weighted_values = _with_kde_params(value_counts(df, keys, column), kde_params, keys)
    if steps_per_bandwidth:
        weighted_values = _apply_linear_binning(
            weighted_values, kde_params.columns, steps_per_bandwidth
        )

    value, low, step, bandwidth = (
        F.col(name) for name in ("value", "low", "step", "bandwidth")
    )
    first_index = F.greatest(
        F.floor((value - low - bandwidth * _KERNEL_CUTOFF) / step), F.lit(0)
    )
    last_index = F.least(
        F.ceil((value - low + bandwidth * _KERNEL_CUTOFF) / step), F.lit(num_points - 1)
    )
    grid_value = low + F.col("point_no") * (F.col("high") - low) / (num_points - 1)
    distance = (grid_value - value) / bandwidth
    kernel_sums = (
        weighted_values.withColumn(
            "point_no",
            F.explode(F.sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .groupBy(*keys, "point_no")
        .agg(F.sum(F.col("weight") * F.exp(distance * distance / -2)).alias("mass"))
    )
    density = F.col("mass") / (
        F.col("value_count") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        kde_params.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .join(kernel_sums, [*keys, "point_no"], "left")
        .withColumns(
            {
                "grid_value": grid_value,
                "density": F.when(density >= _MIN_DENSITY, density).otherwise(0.0),
            }
        )
        .drop("mass", "step")
    )


def _compute_kde_params(
    df: DataFrame, keys: Sequence[str], column: str, num_points: int
) -> DataFrame:
    return (
        df.dropna(subset=[*keys, column])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
            ((F.max(column) - F.min(column)) / (num_points - 1)).alias("step"),
            (F.stddev_samp(column) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        )
        .filter("step > 0 AND bandwidth > 0")
    )


def _with_kde_params(
    counts: DataFrame, kde_params: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if keys:
        return skew_join(counts, kde_params, keys, spread_by=["value"])
    params_row = kde_params.first()
    literals = {
        name: F.lit(params_row and params_row[name]).cast(dtype)
        for name, dtype in kde_params.dtypes
    }
    return counts.withColumns(literals).dropna(subset="bandwidth")


def _apply_linear_binning(
    df: DataFrame, param_columns: Sequence[str], steps_per_bandwidth: int
) -> DataFrame:
    bin_width = F.col("bandwidth") / steps_per_bandwidth
    position = (F.col("value") - F.col("low")) / bin_width
    lower_bin = F.floor(position)
    upper_weight = position - F.floor(position)
    bin_weights = F.array(
        F.struct(lower_bin.alias("rung"), (1 - upper_weight).alias("part")),
        F.struct((lower_bin + 1).alias("rung"), upper_weight.alias("part")),
    )
    return (
        df.select(*param_columns, "weight", F.inline(bin_weights))
        .groupBy(*param_columns, "rung")
        .agg(F.sum(F.col("weight") * F.col("part")).alias("weight"))
        .withColumn("value", F.col("low") + F.col("rung") * bin_width)
    )
