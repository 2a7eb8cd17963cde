"""Read input tables from `<folder>/<name>.parquet` using their declared schemas."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.numbers import finite
from forecourt.runtime.evaluation import repartition_for_parallelism
from forecourt.sources.buckets import read_parquet

_JSON_TABLES = ("snapshots", "feed_messages", "relay_messages")


def file_name(name: str) -> str:
    """Return the Parquet file name for a table."""
    return f"{name}.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{data_dir}/{file_name(name)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. NaN and infinite doubles are treated as missing and replaced with null."""
    df = read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])
    return (
        repartition_for_parallelism(df)
        if name in _JSON_TABLES
        else replace_non_finite_with_null(df)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: _finite_column(name) for name, dtype in df.dtypes if dtype == "double"}
    )


@cache
def _finite_column(name: str) -> Column:
    return finite(F.col(name))
