"""Data profiling: null counts, summary statistics, category frequencies and sample rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from math import isfinite
from statistics import median_low

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forecourt.operators.ordered import number_rows_within_group
from forecourt.operators.quantiles import QUARTILES
from forecourt.operators.selection import quantile_brackets_sql, select_quantiles
from forecourt.operators.skew import fits_broadcast, join_summary
from forecourt.runtime.evaluation import run_in_parallel, create_literal_df, union_all
from forecourt.runtime.scratch import materialize

_SAMPLE_ROWS = 25
_NULL_PROFILE_SCHEMA = (
    "table_name string, column_name string, row_count bigint, missing_count bigint"
)
_MOMENTS_SCHEMA = (
    "column_no int, table_name string, column_name string, value_count bigint, mean_value double, std_value double, "
    "min_value double, max_value double"
)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, including IDs."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def build_centering_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build a SQL expression per column that centers it on a sample median.

    Single-pass moments of large, closely spaced IDs lose precision unless the values are shifted toward zero. The
    choice of offset affects only the rounding error, so a small sample is enough to pick one.
    """
    sample_rows = df.select(
        [F.col(f"`{name}`").cast("double") for name in columns]
    ).take(_SAMPLE_ROWS)
    samples = [
        [row[i] for row in sample_rows if row[i] and isfinite(row[i])]
        for i in range(len(columns))
    ]
    return {
        name: f"(double(`{name}`) - {median_low(sample or [0.0])!r}D)"
        for name, sample in zip(columns, samples)
    }


def null_counts_agg(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns each column's name, row count and null count."""
    counts_sql = "count(*) AS row_count, count(*) - count(`{0}`) AS missing_count"
    return F.expr(
        f"array({', '.join(f'struct({name!r} AS column_name, {counts_sql.format(name)})' for name in columns)})"
    )


def null_profile(
    tables: Mapping[str, DataFrame],
    observed_counts: Mapping[str, Sequence[Row]] | None = None,
) -> DataFrame:
    """Count rows and nulls per table and column, in one pass over each table.

    Pass previously observed `null_counts_agg` results in `observed_counts` to include a table without scanning it.
    """
    spark = next(iter(tables.values())).sparkSession
    count_dfs = [
        df.agg(null_counts_agg(df.columns).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, df in tables.items()
    ]
    observed_rows = [
        (name, *column)
        for name, columns in (observed_counts or {}).items()
        for column in columns
    ]
    return union_all(
        [*count_dfs, create_literal_df(spark, observed_rows, _NULL_PROFILE_SCHEMA)]
        if observed_rows
        else count_dfs
    )


def describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric column.

    Each table is scanned twice, so pass stored tables. The first pass yields one row of moments and sketches per column.
    The second shuffles only the values close to a quartile.
    """
    spark = next(iter(tables.values())).sparkSession
    doubles = {
        name: df.select(
            [F.col(column).cast("double") for column in numeric_columns(df)]
        )
        for name, df in tables.items()
    }
    stats_by_table = dict(
        zip(
            tables,
            run_in_parallel(
                spark, *[partial(_collect_column_stats, df) for df in doubles.values()]
            ),
        )
    )
    column_stats = [(name, stats) for name in tables for stats in stats_by_table[name]]
    column_offsets = accumulate(map(len, stats_by_table.values()), initial=0)
    values_df = union_all(
        df.select(F.posexplode(F.array("*"))).selectExpr(
            f"pos + {offset} AS column_no", "col AS value"
        )
        for df, offset in zip(doubles.values(), column_offsets)
    )
    sizes = [stats.size for _, stats in column_stats]
    bounds = [stats.ends for _, stats in column_stats]
    moments_df = create_literal_df(
        spark,
        [(i, name, *stats[:-1]) for i, (name, stats) in enumerate(column_stats)],
        _MOMENTS_SCHEMA,
    )
    summary_df = moments_df.join(
        select_quantiles(values_df, sizes, bounds, QUARTILES), "column_no", "left"
    )
    return summary_df.select(*moments_df.columns[1:-1], *QUARTILES, "max_value")


def category_counts(attributes: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `attribute` and `category`, including null. `attributes` maps column names to their tables."""
    return union_all(
        df.groupBy(F.lit(name).alias("attribute"), F.col(name).alias("category")).agg(
            F.count("*").alias("row_count")
        )
        for name, df in attributes.items()
    )


def distinct_values(attributes: Mapping[str, DataFrame]) -> DataFrame:
    """Return each attribute's distinct values, including null, with its non-null distinct count."""
    return _with_total(
        category_counts(attributes), "distinct_count", F.count("category")
    ).drop("row_count")


def category_shares(attributes: Mapping[str, DataFrame]) -> DataFrame:
    """Return each attribute's non-null categories with their row count, percentage and rank by descending count."""
    counts_df = _with_total(
        category_counts(attributes).dropna(subset="category"),
        "total",
        F.sum("row_count"),
    )
    shares_df = counts_df.withColumn(
        "share_pct", F.col("row_count") * 100.0 / F.col("total")
    ).drop("total")
    return number_rows_within_group(
        shares_df, "rank_no", ["attribute"], [F.desc("row_count"), "category"]
    )


def preview(
    df: DataFrame, order: Sequence[str] | None = None, count: int = 20
) -> DataFrame:
    """Return the first `count` rows in a deterministic order, nulls last, with a 1-based `row_no`."""
    sort_exprs = [F.asc_nulls_last(name) for name in order or df.columns]
    return (
        df.orderBy(*sort_exprs)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*sort_exprs)).alias("row_no"), "*")
    )


def _collect_column_stats(doubles: DataFrame) -> list[Row]:
    """Collect each column's name, non-null count, mean, standard deviation, min, max and quartile bracket bounds."""
    centered_exprs = build_centering_exprs(doubles, doubles.columns)

    def build_stats_sql(name: str, value: str) -> str:
        # Clamp using min and max so that a constant column has an exact mean and zero standard deviation.
        return f"""struct(
            {name!r} AS name,
            count({value}) AS size,
            greatest(least(avg({value}), max({value})), min({value})) AS mean,
            stddev_samp({centered_exprs[name]}) * int(min({value}) < max({value})) AS deviation,
            min({value}) AS lowest,
            max({value}) AS highest,
            {quantile_brackets_sql(value, list(QUARTILES.values()))} AS ends
        )"""

    return doubles.selectExpr(
        f"array({', '.join(build_stats_sql(name, f'`{name}`') for name in doubles.columns)})"
    ).first()[0]


def _with_total(counts_df: DataFrame, name: str, aggregate: Column) -> DataFrame:
    """Add an aggregate over each attribute's categories. A free-text column can have as many categories as rows."""
    if fits_broadcast(counts_df):
        return counts_df.withColumn(
            name, aggregate.over(Window.partitionBy("attribute"))
        )
    counts_df = materialize(counts_df)
    totals_df = counts_df.groupBy("attribute").agg(aggregate.alias(name))
    return join_summary(counts_df, totals_df, ["attribute"], spread_by=["category"])
