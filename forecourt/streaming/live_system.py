"""Orchestration of the streaming jobs that make up the live system."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.feed.topics import CLEAN_COMBINED, topic_path
from forecourt.sources.commits import CommitFolder
from forecourt.sources.store import Store
from forecourt.streaming.cleaner import start_cleaner
from forecourt.streaming.dashboard import start_dashboard
from forecourt.streaming.gatherer import start_gatherer
from forecourt.streaming.ingester import start_ingester
from forecourt.streaming.runner import Intake, Source
from forecourt.streaming.sinks import Sink

_MESSAGES_PER_SNAPSHOT = 100


def start_live_system(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    output_dir: str,
    progress_dir: str,
    as_of: datetime | None = None,
    intake: Intake = Intake(),
) -> list[StreamingQuery]:
    """Clean raw messages, upsert them into the store, and maintain a dashboard consistent with the store.

    The cleaner publishes to `<output_dir>/clean`, which the other two jobs consume, and the dashboard is written
    to `<output_dir>/dashboard`. Each job has its own checkpoint. With a trigger interval, the jobs run
    concurrently; without one, each processes all available data before the next starts.
    """
    store = Store(spark, store_dir).create()
    clean_dir = f"{output_dir}/clean"
    downstream_config = _get_downstream_config(intake)
    # Only on its first run is the cleaner guaranteed to know every stored station, and thus enrich every ingested price.
    history = None if CommitFolder(spark, clean_dir).commits else store
    stages = {
        "cleaner": partial(
            start_cleaner,
            source=source,
            output_dir=clean_dir,
            intake=intake,
            follow_announcements=True,
        ),
        "ingester": partial(
            start_ingester, source=topic_path(clean_dir), intake=downstream_config
        ),
        "dashboard": partial(
            start_dashboard,
            source=topic_path(clean_dir, CLEAN_COMBINED),
            output_dir=f"{output_dir}/dashboard",
            as_of=as_of,
            intake=downstream_config,
            history=history,
        ),
    }
    bound_stages = {
        name: partial(start_stage, spark, store_dir=store_dir)
        for name, start_stage in stages.items()
    }
    return _start_stages_in_order(bound_stages, progress_dir, intake)


def start_publishers(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    store_dir: str,
    progress_dir: str,
    output_dir: str | None = None,
    intake: Intake = Intake(),
) -> list[StreamingQuery]:
    """Split snapshots into messages, clean them, and publish the two raw and three clean topics to a sink.

    The jobs write messages, quarantined rows and state to the `raw` and `clean` subfolders of `output_dir`, which
    defaults to `progress_dir`. With a trigger interval, they run in parallel and may call the sink concurrently.
    """
    raw_dir, clean_dir = (
        f"{output_dir or progress_dir}/{name}" for name in ("raw", "clean")
    )
    # `max_records` counts snapshots, so scale it to a message count for the cleaner.
    downstream_config = replace(
        _get_downstream_config(intake),
        max_records=intake.max_records and intake.max_records * _MESSAGES_PER_SNAPSHOT,
    )
    stages = {
        "gatherer": partial(
            start_gatherer, spark, source, raw_dir, intake=intake, sink=sink
        ),
        "cleaner": partial(
            start_cleaner,
            spark,
            topic_path(raw_dir),
            store_dir,
            clean_dir,
            intake=downstream_config,
            sink=sink,
        ),
    }
    return _start_stages_in_order(stages, progress_dir, intake)


def _get_downstream_config(intake: Intake) -> Intake:
    """Return the config for consuming an upstream job's topics.

    The byte limit is disabled because a commit's files are unordered and must be read in the same batch.
    """
    return replace(intake, format="parquet", max_bytes=None)


def _start_stages_in_order(
    stages: Mapping[str, Callable[..., StreamingQuery]],
    progress_dir: str,
    intake: Intake,
) -> list[StreamingQuery]:
    queries = []
    for name, start_stage in stages.items():
        queries.append(start_stage(progress_dir=f"{progress_dir}/{name}"))
        if intake.interval_seconds is None:
            queries[-1].awaitTermination()
    return queries
