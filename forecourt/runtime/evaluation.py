"""Helpers that control when, how often and with what parallelism Spark evaluates a plan. None affects results."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_Result = TypeVar("_Result")

_MIN_TASK_BYTES = 128 << 10
_MIN_SPLIT_BYTES = 4 << 20
_SINGLE_PARTITION_MAX_BYTES = 1 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's size in bytes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input that is expensive to parse but too small to be parallelized by file splits alone."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_tasks = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES
        else rows
    )


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Repartition by `column` so that each value is written to few files. Spark splits skewed partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < parallelism * _MIN_SPLIT_BYTES
    return (
        rows.repartition(parallelism, column)
        if is_small
        else rows.hint("rebalance", column)
    )


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a DataFrame of up to 1 MiB to one partition, so that grouping and sorting need no shuffle."""
    return (
        rows.coalesce(1)
        if estimate_size_bytes(rows) <= _SINGLE_PARTITION_MAX_BYTES
        else rows
    )


def evaluate_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push down a filter on the output of a generator.
    """
    struct_col = F.named_struct(
        *[arg for name, expr in columns.items() for arg in (F.lit(name), expr)]
    )
    return rows.select("*", F.inline(F.array(struct_col)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def memoize(func: Callable[[], _Result]) -> Callable[[], _Result]:
    """Memoize a function shared by parallel actions. The first caller runs it, and all get its result or exception."""
    lock, future = Lock(), Future()

    def get_result() -> _Result:
        if lock.acquire(blocking=False):
            try:
                future.set_result(func())
            except BaseException as error:
                future.set_exception(error)
        return future.result()

    return get_result


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Embed a few rows of numbers and strings in the plan as a literal. `createDataFrame` would start Python workers."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) LIMIT 0"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
