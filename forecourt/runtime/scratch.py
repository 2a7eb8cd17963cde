"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt.runtime import files
from forecourt.runtime.evaluation import run_in_parallel

_scratch_dirs: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scratch_folders", default=None
)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path that every executor can access."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid4().hex}"
    if (tracked_dirs := _scratch_dirs.get()) is not None:
        tracked_dirs.append((spark, path))
    return path


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage with the given Parquet `options` and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = scratch_dir(rows.sparkSession, "stage")
    rows.write.options(**files.NO_SUCCESS_MARKER_OPTIONS, **(options or {})).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect bounded-size aggregates during the write to avoid an extra scan."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized, observation.get


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_in_parallel(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block or decorated function."""
    tracked_dirs: list[tuple[SparkSession, str]] = []
    token = _scratch_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for spark, path in tracked_dirs:
            files.remove_temp_dir(spark, path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    """Return the fallback scratch root for local-mode sessions with no checkpoint directory."""
    return tempfile.mkdtemp(prefix="forecourt-")
