"""Pearson correlation over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.profile import build_centering_exprs, numeric_columns
from forecourt.runtime.evaluation import create_literal_df, union_all


def correlation_matrix(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Compute the correlation of every ordered pair of numeric columns in a single pass.

    Rows are grouped by null pattern. Within a group, each column has one mean, variance and range for all its pairs,
    and each pair is merged from the few groups where both columns are non-null. The correlation is null if either
    column is constant. This is checked with min and max, since a merged variance may not be exactly zero.

    If `df` is expensive to compute, pass a stored table with its large-magnitude columns as `source` for centering.
    """
    columns = numeric_columns(df)
    aliases = [f"c{index}" for index in range(len(columns))]
    numeric_df = df.selectExpr(
        *_centered_column_exprs(columns, df if source is None else source)
    ).toDF(*aliases)
    stats_sql = "struct(avg({0}) AS mean, var_pop({0}) AS variance, min({0}) AS low, max({0}) AS high) AS {0}"
    covariance_exprs = [
        f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in combinations(aliases, 2)
    ]
    agg_exprs = ["count(*) AS n", *map(stats_sql.format, aliases), *covariance_exprs]
    group_stats = numeric_df.groupBy(*map(F.isnull, aliases)).agg(
        *map(F.expr, agg_exprs)
    )

    def build_cell_sql(a: int, b: int) -> str:
        covariance = f"c{a}.variance" if a == b else f"c{min(a, b)}_c{max(a, b)}"
        return f"{columns[a]!r}, {columns[b]!r}, c{a}, c{b}, {covariance}"

    # Add a zero-count group so that every pair appears in the output, even for empty input.
    padded = union_all(
        [group_stats, df.sparkSession.range(1, numPartitions=1).toDF("n")]
    )
    cells = ", ".join(
        build_cell_sql(a, b) for a, b in product(range(len(columns)), repeat=2)
    )
    stacked = padded.selectExpr(
        "n",
        f"stack({len(columns) ** 2}, {cells}) AS (column_a, column_b, a, b, covariance)",
    )
    mean = "try_divide(sum(weight * {0}.mean) OVER {1}, sum(weight) OVER {1})"
    centered = stacked.withColumn(
        "weight", F.expr("nvl2(covariance, n, NULL)")
    ).selectExpr(
        "*",
        *[
            f"{side}.mean - {mean.format(side, '(PARTITION BY column_a, column_b)')} AS d{side}"
            for side in "ab"
        ],
    )
    both_vary = " AND ".join(
        map(
            "min(nvl2(weight, {0}.low, NULL)) < max(nvl2(weight, {0}.high, NULL))".format,
            "ab",
        )
    )
    denominator = " * ".join(
        f"sqrt(sum(weight * ({side}.variance + d{side} * d{side})))" for side in "ab"
    )
    coefficient = f"IF(column_a = column_b, 1D, try_divide(sum(weight * (covariance + da * db)), {denominator}))"
    return centered.groupBy("column_a", "column_b").agg(
        F.expr("coalesce(sum(weight), 0) AS pair_rows"),
        _clamp_correlation(F.expr(f"IF({both_vary}, {coefficient}, NULL)")).alias(
            "correlation"
        ),
    )


def pair_moments(columns: Sequence[str], source: DataFrame) -> Column:
    """Build an ungrouped aggregate for `DataFrame.observe`, whose value feeds `correlation_matrix_from_moments`."""
    return F.array(
        *[
            _pair_stats(a, b)
            for a, b in combinations_with_replacement(
                _centered_column_exprs(columns, source), 2
            )
        ]
    )


def correlation_matrix_from_moments(
    spark: SparkSession, columns: Sequence[str], moments: Sequence[Row]
) -> DataFrame:
    """Build the `correlation_matrix` result from the observed value of `pair_moments`."""
    pairs = zip(combinations_with_replacement(columns, 2), moments)
    cells = {(*names, *stats) for pair, stats in pairs for names in (pair, pair[::-1])}
    matrix = create_literal_df(
        spark,
        cells,
        "column_a string, column_b string, pair_rows bigint, correlation double",
    )
    return matrix.withColumn("correlation", _clamp_correlation(F.col("correlation")))


def category_correlation(
    df: DataFrame, category: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the point-biserial correlation of each category's 0/1 indicator with each of the double columns.

    No one-hot encoding is needed: the coefficient is derived from each category's count, mean and variance.
    Rows with a null category count as zero for every indicator.
    """
    group_stats = (
        df.unpivot(category, list(columns), "column_name", "value")
        .groupBy(category, "column_name")
        .agg(
            F.count("value").alias("flagged_rows"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    window = Window.partitionBy("column_name")
    n_group = F.col("flagged_rows")
    n_total = F.col("pair_rows")
    offset = F.col("offset")
    centered = group_stats.withColumn(
        "pair_rows", F.sum(n_group).over(window)
    ).withColumn(
        "offset",
        F.col("mean")
        - F.try_divide(F.sum(n_group * F.col("mean")).over(window), n_total),
    )
    variance = F.try_divide(
        F.sum(n_group * (F.col("variance") + offset * offset)).over(window), n_total
    )
    coefficient = offset * F.sqrt(F.try_divide(n_group, (n_total - n_group) * variance))
    varies = F.min("low").over(window) < F.max("high").over(window)
    return centered.select(
        category,
        "column_name",
        n_total,
        n_group,
        F.when(varies, _clamp_correlation(coefficient)).alias("correlation"),
    ).dropna(subset=category)


def _centered_column_exprs(columns: Sequence[str], source: DataFrame) -> list[str]:
    centering_exprs = build_centering_exprs(
        source, [name for name in columns if name in source.columns]
    )
    return [centering_exprs.get(name, f"double(`{name}`)") for name in columns]


def _pair_stats(a: str, b: str) -> Column:
    """Build an aggregate for the count and correlation of the rows where both columns are non-null."""
    if a == b:
        return F.expr(
            f"struct(count({a}) AS n, IF(min({a}) < max({a}), 1D, NULL) AS r)"
        )
    paired = [f"nvl2({b}, {a}, NULL)", f"nvl2({a}, {b}, NULL)"]
    both_vary = " AND ".join(f"min({expr}) < max({expr})" for expr in paired)
    coefficient = f"try_divide(covar_pop({a}, {b}), stddev_pop({paired[0]}) * stddev_pop({paired[1]}))"
    return F.expr(
        f"struct(count({a}, {b}) AS n, IF({both_vary}, {coefficient}, NULL) AS r)"
    )


def _clamp_correlation(coefficient: Column) -> Column:
    return F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(coefficient)
