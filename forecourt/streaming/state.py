"""Scalar state that a job persists between micro-batches. Each value is stored as a single-row table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from forecourt.feed.archive import decode_topics
from forecourt.feed.gate import INITIAL_WATERMARK
from forecourt.runtime.evaluation import run_in_parallel
from forecourt.sources.commits import CommitFolder
from forecourt.sources.layout import Table
from forecourt.sources.store import Store
from forecourt.streaming.runner import Batch

WATERMARK = Table("mark", "mark timestamp_ntz")
OFFSET = Table("position", "last_seq bigint")


def get_initial_watermark(batch: Batch, store: Store) -> datetime:
    """Return the batch's starting watermark. A new stream uses the timestamp of the latest stored price."""
    return (
        batch.previous.read(WATERMARK).first().mark
        if batch.previous
        else store.latest_update(INITIAL_WATERMARK)
    )


def decode_raw_batch(
    batch: Batch, store: Store
) -> tuple[datetime, DataFrame, DataFrame]:
    """Return the initial watermark and the decoded stations and prices for a batch of raw messages."""
    watermark, decoded_dfs = run_in_parallel(
        store.spark,
        lambda: get_initial_watermark(batch, store),
        lambda: decode_topics(batch.rows),
    )
    return watermark, *decoded_dfs


def position(folder: CommitFolder) -> int:
    """Return the highest `seq` assigned in the folder, or 0 if there is none."""
    return folder.latest(OFFSET).first().last_seq if folder.last_holding(OFFSET) else 0
