"""Helpers for inspecting Spark physical plans and their scan and shuffle metrics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Scan(NamedTuple):
    columns: list[str]
    partition_filters: str
    partitions: int
    files: int
    rows: int


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the plan's operator names in pre-order: root first, and a join's left input before its right."""
    return re.findall(r"^[ :+-]*(\w+)", get_executed_plan(df), re.MULTILINE)


def collect_scan_metrics(df: DataFrame, column: str | None = None) -> list[Scan]:
    """Execute the plan and return metrics for each file scan, or only for scans that read `column` if given."""
    df.collect()
    scans = list(_iter_scans(df._jdf.queryExecution().executedPlan()))
    return [scan for scan in scans if column is None or column in scan.columns]


def _iter_scans(node: JavaObject) -> Iterator[Scan]:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        metrics = [
            node.metrics().get(name)
            for name in ("numPartitions", "numFiles", "numOutputRows")
        ]
        counts = [
            metric.get().value() if metric.isDefined() else 0 for metric in metrics
        ]
        yield Scan(
            list(node.requiredSchema().fieldNames()),
            node.partitionFilters().toString(),
            *counts,
        )
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_scans(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_scans(node.plan())
    for i in range(node.children().size()):
        yield from _iter_scans(node.children().apply(i))


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write record count of each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    record_counts = []
    yield record_counts
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = filter(
        None,
        map(
            tracker.getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
        ),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            record_counts.append(
                jvm_context.statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
