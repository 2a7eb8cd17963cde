"""Pivoting, one-hot encoding and filling in missing dates."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMNS = 1000


def collect_categories(df: DataFrame, column: str) -> list[str]:
    """Collect the column's distinct non-null values, sorted. Raises if there are more than `spark.sql.pivotMaxValues`."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    categories = [
        row[0] for row in df.select(column).dropna().distinct().take(max_values + 1)
    ]
    if len(categories) > max_values:
        raise ValueError(
            f"{column} has more than {max_values} values; name the wanted ones"
        )
    return sorted(categories)


def column_names(prefix: str, categories: Sequence[str]) -> list[str]:
    """Build a lowercase column name per category. Collisions, such as `U91` and `u91`, get a numeric suffix."""
    names: dict[str, None] = {}
    for category in categories:
        base_name = prefix + re.sub(r"[^a-z0-9]", "_", category.lower())
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        names[next(name for name in candidates if name not in names)] = None
    return list(names)


def pivot_categories(
    df: DataFrame,
    index: str,
    column: str,
    value: str,
    prefix: str,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per index and one column per category. The input must be unique on index and category.

    Uses all categories unless `categories` is given. Missing combinations are null, and every index value
    keeps its row even if it has none of the selected categories.
    """
    pivot_values = (
        collect_categories(df, column)
        if categories is None
        else list(dict.fromkeys(categories))
    )
    # One map per row is much cheaper to plan than the per-column aggregates that `pivot` builds.
    position = F.array_position(
        F.from_json(F.lit(json.dumps(pivot_values)), "array<string>"), F.col(column)
    )
    values_by_position = F.map_from_entries(
        F.collect_list(F.when(F.col("_place") > 0, F.struct("_place", value)))
    )
    grouped_df = (
        df.withColumn("_place", position)
        .groupBy(index)
        .agg(values_by_position.alias("_cells"))
    )
    indexed_names = enumerate(column_names(prefix, pivot_values), 1)
    return grouped_df.selectExpr(
        index, *[f"_cells[{i}L] AS {name}" for i, name in indexed_names]
    )


def pivot_in_blocks(
    df: DataFrame,
    index: str,
    column: str,
    value: str,
    prefix: str,
    block_size: int = BLOCK_COLUMNS,
) -> Iterator[DataFrame]:
    """Pivot any number of categories, yielding DataFrames with the index and at most `block_size` category columns.

    Always yields at least one DataFrame, and usually only one. The input is rescanned for each block, so pass
    a materialized DataFrame.
    """
    remaining_df = df.select(column).dropna().distinct()
    while True:
        categories = [
            row[0] for row in remaining_df.orderBy(column).take(block_size + 1)
        ]
        yield pivot_categories(
            df, index, column, value, prefix, categories[:block_size]
        )
        if len(categories) <= block_size:
            return
        remaining_df = (
            df.select(column).filter(F.col(column) >= categories[-1]).distinct()
        )


def one_hot_encode(
    df: DataFrame, column: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Append a boolean column per category. A null or unlisted value is false in all of them."""
    selected_categories = (
        collect_categories(df, column) if categories is None else categories
    )
    names = column_names(f"{column}_", selected_categories)
    return df.withColumns(
        {
            name: F.col(column).eqNullSafe(value)
            for name, value in zip(names, selected_categories)
        }
    )


def fill_missing_dates(
    df: DataFrame, date_column: str, key: str, value: str
) -> DataFrame:
    """Return a row for every key on every date present in the input; added rows have a null value.

    The input must be unique on key and date, and is scanned twice. The collected dates are bounded by the date range.
    """
    dates_json = df.agg(F.to_json(F.collect_set(date_column))).first()[0]
    values_by_date = F.map_from_entries(
        F.collect_list(F.struct(date_column, value))
    ).alias("_by_date")
    return (
        df.groupBy(key)
        .agg(values_by_date)
        .withColumn(
            date_column, F.explode(F.from_json(F.lit(dates_json), "array<date>"))
        )
        .select(
            date_column, key, F.try_element_at("_by_date", date_column).alias(value)
        )
    )
