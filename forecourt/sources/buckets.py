"""Tables bucketed by their join key, so that they can be joined without a shuffle.

A hot key is one that would skew its bucket. Its rows are written by many tasks, and the key is recorded in the
table's metadata so that a join can exclude it from the bucketed join and split it across tasks. Spark stores bucket
specs in its catalog, so a table is registered there temporarily while it is written or opened.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.skew import KNOWN_HOT_KEYS
from forecourt.runtime import files
from forecourt.runtime.evaluation import create_literal_df
from forecourt.sources.layout import Table

# Spark's file scans ignore directories whose names start with an underscore.
_BUCKETING_METADATA = Table(
    "_bucketing/notes", "key string, buckets int, hot_keys array<bigint>", "json"
)


@dataclass(frozen=True, eq=False, kw_only=True)
class BucketedTable(Table):
    """A Parquet table bucketed and sorted by an integer `key`. It remains readable by any Parquet reader."""

    key: str
    buckets: int
    hot_keys: Sequence[int] = ()

    def write(self, df: DataFrame, folder: str) -> StructType:
        spark, key = df.sparkSession, F.col(self.key)
        path = files.qualify_path(spark, f"{folder}/{self.name}")
        # This matches Spark's bucket hash, so one task writes each bucket as one file, except for hot and null keys.
        hot_row_hash = F.when(
            key.isNull() | key.isin(list(self.hot_keys)),
            F.hash("*", F.spark_partition_id()),
        )
        with_task_id = df.withColumn(
            "_task", F.pmod(hot_row_hash.otherwise(F.hash(key)), F.lit(self.buckets))
        )
        writer = (
            with_task_id.repartitionById(self.buckets, "_task")
            .drop("_task")
            .write.bucketBy(self.buckets, self.key)
        )
        with _temp_table_name(spark) as table_name:
            writer.sortBy(self.key).saveAsTable(
                table_name, "parquet", path=path, **files.NO_SUCCESS_MARKER_OPTIONS
            )
        _BUCKETING_METADATA.write(
            create_literal_df(
                spark,
                [(self.key, self.buckets, self.hot_keys)],
                _BUCKETING_METADATA.schema,
            ),
            path,
        )
        return df.schema


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table. For a `BucketedTable`, expose its bucket spec to Spark and its hot keys to `skew_join`."""
    if not files.exists(spark, f"{path}/{_BUCKETING_METADATA.name}"):
        return spark.read.schema(schema).parquet(path)
    key, num_buckets, hot_keys = _BUCKETING_METADATA.read(spark, [path]).first()
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name).withMetadata(key, {KNOWN_HOT_KEYS: hot_keys})


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"forecourt_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
