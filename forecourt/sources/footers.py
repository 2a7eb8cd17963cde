"""Read row counts and min/max statistics from Parquet footers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.runtime.files import escape_glob

# Only Spark's DataSource V2 Parquet reader supports aggregate pushdown.
_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def footer_maxima(
    spark: SparkSession, folders: Sequence[str], schema: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row with each column's maximum across all files under the folders, using only footer statistics.

    Every file must begin with the schema's columns, since Spark looks up footer statistics by position, and no
    requested column may be all null in any file. `timestamp_ntz` values are returned as raw microseconds, because
    Spark does not push down timestamp aggregates. A cloned session isolates the settings from other queries.
    """
    df = _read_with_aggregate_pushdown(
        spark, folders, schema, recursiveFileLookup="true"
    )
    return df.selectExpr(*[f"max({name}) AS {name}" for name in columns])


def read_footer_ranges(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: str,
    partition_schema: str,
    column: str,
) -> DataFrame:
    """Return each partition's row count (`rows`) and the column's minimum (`low`) and maximum (`high`).

    The caveats of `footer_maxima` apply. `partition_schema` must declare every partition column under `root`,
    since Spark does not push down any other grouping.
    """
    df = _read_with_aggregate_pushdown(
        spark, folders, f"{schema}, {partition_schema}", basePath=root
    )
    aggregates = (
        F.count("*").alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    return df.groupBy(*StructType.fromDDL(partition_schema).names).agg(*aggregates)


def _read_with_aggregate_pushdown(
    spark: SparkSession, folders: Sequence[str], schema: str, **options: str
) -> DataFrame:
    session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), _PUSHDOWN_CONF
    )
    paths = list(map(escape_glob, folders))
    physical_schema = schema.replace("timestamp_ntz", "bigint")
    return session.read.load(paths, "parquet", physical_schema, **options)
