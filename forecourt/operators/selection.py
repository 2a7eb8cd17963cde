"""Exact quantiles of entire columns without a full shuffle.

A sketch with a bounded rank error gives a bracket (a lower and upper bound) for each quantile. A second pass counts
each distinct value inside the brackets, and reduces all other values to one count per gap between brackets. Only about
1% of the values then need to be ranked, regardless of cardinality.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.ordered import sum_before
from forecourt.operators.skew import fits_broadcast
from forecourt.runtime.evaluation import coalesce_if_small
from forecourt.runtime.scratch import materialize

# The sketch's relative rank error is at most 1 / ACCURACY.
ACCURACY = 1000

# Given enough values, twice the sketch's error also covers the adjacent value needed for interpolation.
_MARGIN = 2 / ACCURACY
_MIN_VALUES_TO_BRACKET = 3 * ACCURACY
_MIN_DOUBLE = -sys.float_info.max
# Spark sorts NaN above every number.
_UNBOUNDED_BRACKET = [-math.inf, math.nan]


def quantile_brackets_sql(column: str, fractions: Sequence[float]) -> str:
    """Build a SQL aggregate of lower and upper bounds for the ascending `fractions`; empty if there are too few values."""
    percentiles_sql = ", ".join(
        f"{min(max(fraction + offset, 0), 1)}D"
        for fraction in fractions
        for offset in (-_MARGIN, _MARGIN)
    )
    return f"IF(count({column}) >= {_MIN_VALUES_TO_BRACKET}, percentile_approx({column}, array({percentiles_sql}), {ACCURACY}), array())"


def select_quantiles(
    values: DataFrame,
    sizes: Sequence[int],
    ends: Sequence[Sequence[float]],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated quantiles of `value` per `column_no`, given each column's non-null count and bracket bounds."""
    keys, order = ["column_no"], ["value", "stand_in"]
    with_gap_df = values.dropna(subset="value").selectExpr(
        "*", f"{_gap_start_sql(ends, len(fractions))} AS gap"
    )
    binned_df = with_gap_df.selectExpr(
        *keys, "coalesce(gap, value) AS value", "gap IS NOT NULL AS stand_in"
    )
    counts_df = materialize(binned_df.groupBy(*keys, *order).count())
    if fits_broadcast(counts_df):
        cumulative_count = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(*order)
        )
        ranked_df = coalesce_if_small(counts_df).withColumn(
            "below", cumulative_count - F.col("count")
        )
    else:
        ranked_df = sum_before(counts_df, "below", F.col("count"), keys, order)

    def value_at_rank_sql(rank: str) -> str:
        checked_value = (
            "IF(stand_in, raise_error('a quantile lies outside its bracket'), value)"
        )
        return f"max(IF(below <= {rank} AND {rank} < below + count, {checked_value}, NULL))"

    def interpolate_quantile(fraction: float) -> Column:
        rank = f"(array({', '.join(map(str, sizes))})[column_no] - 1) * {fraction}D"
        low = value_at_rank_sql(f"floor({rank})")
        high = value_at_rank_sql(f"ceil({rank})")
        return F.expr(f"{low} + ({high} - {low}) * ({rank} - floor({rank}))")

    quantiles = [
        interpolate_quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return ranked_df.groupBy(*keys).agg(*quantiles)


def _gap_start_sql(ends: Sequence[Sequence[float]], count: int) -> str:
    """Build SQL for the start of the gap containing `value`; null if it is inside one of its column's `count` brackets.

    Bounds are looked up by column index. One branch per column would generate a method too large for the JVM to compile.
    """

    def bound_sql(index: int) -> str:
        bounds = [
            (column_bounds or _UNBOUNDED_BRACKET * count)[index]
            for column_bounds in ends
        ]
        return f"array({', '.join(f'double({str(bound)!r})' for bound in bounds)})[column_no]"

    gap_starts = [f"{_MIN_DOUBLE}D", *[bound_sql(2 * i + 1) for i in range(count)]]
    case_template = "WHEN value < {} THEN {} WHEN value <= {} THEN NULL"
    cases = [
        case_template.format(bound_sql(2 * i), *gap_starts[i : i + 2])
        for i in range(count)
    ]
    return f"CASE {' '.join(cases)} ELSE {gap_starts[-1]} END"
