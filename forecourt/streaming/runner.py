"""Shared streaming job logic: read a stream, process it in order, and commit the results exactly once.

A job transforms each batch into tables, including its own state. The tables are written in a single commit
labelled with the query id, the micro-batch id and the last processed offset. After a failure, Spark replays the
micro-batch and the job resumes after that offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.feed.snapshots import documents_to_snapshots
from forecourt.feed.topics import TOPICS
from forecourt.functions.times import from_micros, timestamp_literal, to_micros
from forecourt.operators.ordered import number_rows
from forecourt.runtime.evaluation import repartition_for_parallelism
from forecourt.runtime.scratch import scratch_scope
from forecourt.sources.commits import Commit, CommitFolder, Outputs
from forecourt.sources.layout import KeyedTable, Table
from forecourt.streaming.sinks import Sink

COMPACT_EVERY = 50

# A landing directory for input files, or any streaming DataFrame with the same columns.
Source = str | DataFrame
# The values of a record's ordering columns, with timestamps as microseconds. Empty before the first record.
_Offset = tuple[int, ...]

# Store state off-heap in RocksDB, and upload only each batch's changes when checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Intake:
    """Ingestion settings for a streaming job.

    Without `interval_seconds`, the job processes the available data and stops, which suits scheduled runs.
    With it, the job keeps running and polls for new data at that interval.

    `max_records` limits how many messages or snapshots are processed and committed at a time. The available
    data is split into consecutive offset ranges, regardless of file boundaries.

    `max_bytes` limits the size of a Spark micro-batch, which reads whole files from a directory, oldest first. Use
    it for order-independent jobs; it is only safe for order-dependent jobs if the files arrive in order.

    An order-dependent job fails on late data, meaning input at or before its committed offset. With
    `accept_late`, late data is processed as new input.

    `format` is `parquet` or `json` for files of rows, or `text` for one snapshot per file.
    """

    interval_seconds: float | None = None
    max_records: int | None = None
    format: str = "parquet"
    accept_late: bool = False
    max_bytes: int | None = None

    def __post_init__(self):
        if any(
            limit is not None and limit < 1
            for limit in (self.max_records, self.max_bytes)
        ):
            raise ValueError("max_records and max_bytes must be positive")


@dataclass(frozen=True)
class Batch:
    """A non-empty batch of input rows. `previous` is this stream's latest commit, if any."""

    rows: DataFrame
    previous: Commit | None


def read_message_stream(
    spark: SparkSession, source: Source, intake: Intake
) -> DataFrame:
    """Read a source as a stream of messages. Payloads may be text or UTF-8 bytes."""
    return _stream(spark, source, intake, schemas.MESSAGES)


def read_snapshot_stream(
    spark: SparkSession, source: Source, intake: Intake
) -> DataFrame:
    """Read a source as a stream of snapshots."""
    if intake.format == "text":
        return documents_to_snapshots(
            _stream(spark, source, intake, "value string", wholetext=True)
        )
    return _stream(spark, source, intake, schemas.SNAPSHOTS)


def start_batches(
    stream_df: DataFrame,
    process_batch: Callable[[Batch], Outputs | None],
    folder: CommitFolder,
    progress_dir: str,
    intake: Intake,
    tables_to_compact: Sequence[KeyedTable] = (),
    order: Sequence[str] = ("seq",),
    sink: Sink | None = None,
    outbox: Table = TOPICS,
) -> StreamingQuery:
    """Start a query that commits each batch's `process_batch` output and periodically compacts the given tables.

    If `sink` is set, each commit's `outbox` table is delivered to it before the next batch starts.
    """

    def deliver(commit: Commit) -> None:
        if sink is not None:
            sink(commit.name, commit.read(outbox))

    @scratch_scope()
    def commit_batch(rows: DataFrame, batch_id: int) -> None:
        folder.refresh()
        query_id = _get_query_id(folder)
        last_batch_id, committed_offset = _progress(folder.last_labelled(query_id))
        if last_batch_id == batch_id:
            deliver(folder.last_labelled(query_id))
            rows = rows.filter(_is_after_offset(rows, order, committed_offset))
        for batch_df, end_offset in _split_into_batches(
            rows, order, intake, committed_offset
        ):
            with scratch_scope():
                if outputs := process_batch(
                    Batch(
                        repartition_for_parallelism(batch_df),
                        folder.last_labelled(query_id),
                    )
                ):
                    deliver(
                        _commit(
                            folder,
                            outputs,
                            [query_id, batch_id, *end_offset],
                            tables_to_compact,
                        )
                    )

    return _start(stream_df, "append", commit_batch, progress_dir, intake)


def start_stateful(
    stateful_df: DataFrame,
    table: KeyedTable,
    folder: CommitFolder,
    progress_dir: str,
    intake: Intake,
    to_changes: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that applies `to_changes` to each batch of a stateful stream and commits it to a keyed table.

    State is stored in RocksDB with changelog checkpointing, unless the session is configured otherwise.
    """
    if intake.max_records:
        raise ValueError(
            "this job keeps its state in Spark, which admits whole files; limit it with max_bytes"
        )

    def commit_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = _get_query_id(folder)
        if _progress(folder.last_labelled(query_id))[0] == batch_id:
            # The replayed batch is already committed, but must still run to advance Spark's state store.
            rows.write.save(format="noop", mode="append")
        else:
            _commit(folder, {table: to_changes(rows)}, [query_id, batch_id], [table])

    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    conf = stateful_df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_CONF if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_CONF[key])
        return _start(stateful_df, "update", commit_batch, progress_dir, intake)
    finally:
        for key in unset_keys:
            conf.unset(key)


def await_termination(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all the given queries to terminate, raising the first failure."""
    running = [queries] if isinstance(queries, StreamingQuery) else queries
    while running:
        running = [query for query in running if not query.awaitTermination(1)]


def _stream(
    spark: SparkSession, source: Source, intake: Intake, schema: str, **options: bool
) -> DataFrame:
    if isinstance(source, str):
        rate_limit = (
            {"maxBytesPerTrigger": intake.max_bytes} if intake.max_bytes else {}
        )
        return spark.readStream.load(
            source,
            intake.format,
            schema,
            recursiveFileLookup=True,
            **rate_limit,
            **options,
        )
    # Invalid UTF-8 decodes to null, so it is quarantined like any other malformed payload.
    decoded_cols = {
        name: F.try_validate_utf8(F.col(name).cast("string"))
        for name, dtype in source.dtypes
        if dtype == "binary"
    }
    schema_cols = [
        F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    ]
    return source.withColumns(decoded_cols).select(schema_cols)


def _start(
    stream_df: DataFrame,
    mode: str,
    commit_batch: Callable[[DataFrame, int], None],
    progress_dir: str,
    intake: Intake,
) -> StreamingQuery:
    writer = stream_df.writeStream.foreachBatch(commit_batch).outputMode(mode)
    if intake.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{intake.interval_seconds} seconds")
    return writer.start(checkpointLocation=progress_dir)


def _get_query_id(folder: CommitFolder) -> str:
    # The query id is stored in the checkpoint directory, so it survives restarts and is unique to this stream.
    return folder.spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _commit(
    folder: CommitFolder,
    outputs: Outputs,
    label_parts: list[str | int],
    tables_to_compact: Sequence[KeyedTable],
) -> Commit:
    commit = folder.commit(outputs, "_".join(map(str, label_parts)))
    if tables_to_compact and commit.number % COMPACT_EVERY == 0:
        # If another job compacted concurrently, the next compaction picks up the remainder.
        with suppress(FileExistsError):
            folder.compact(*tables_to_compact)
    return commit


def _progress(commit: Commit | None) -> tuple[int | None, _Offset]:
    """Parse the micro-batch id and offset from a commit's label."""
    if commit is None:
        return None, ()
    batch_id, *offset = map(int, commit.label.split("_")[1:])
    return batch_id, tuple(offset)


def _split_into_batches(
    rows: DataFrame, order: Sequence[str], intake: Intake, committed_offset: _Offset
) -> Iterator[tuple[DataFrame, _Offset]]:
    """Split the rows into consecutive offset ranges, yielding each batch with its end offset.

    Rows with the same offset stay in the same batch. Rows without an offset go in the first batch.
    """
    sort_key = F.when(_has_offset(order), F.struct(*order))
    row_count, min_key, max_key = rows.agg(
        F.count("*"), F.min(sort_key), F.max(sort_key)
    ).first()
    if min_key is None:
        if row_count:
            yield rows, committed_offset
        return
    if not intake.accept_late and _to_offset(min_key) <= committed_offset:
        raise ValueError(
            f"new input at {min_key.asDict()} lies behind the committed position {committed_offset}. Taking it in would break"
            " the order; to do so anyway, start the job with accept_late"
        )
    batch_size = intake.max_records or row_count
    if row_count <= batch_size:
        yield rows, _to_offset(max_key)
        return

    # A single sorted copy lets each batch skip the files outside its offset range.
    numbered_df = number_rows(rows, "_record_no", order)
    boundaries = (
        numbered_df.filter(F.col("_record_no") % batch_size == 0)
        .select(*order)
        .dropna()
        .collect()
    )
    remaining_df = numbered_df.drop("_record_no")
    for end_offset in sorted({*map(_to_offset, boundaries), _to_offset(max_key)}):
        yield remaining_df.filter(
            ~_is_after_offset(rows, order, end_offset)
        ), end_offset
        remaining_df = numbered_df.drop("_record_no").filter(
            _is_after_offset(rows, order, end_offset)
        )


def _to_offset(values: Row) -> _Offset:
    return tuple(
        to_micros(value) if isinstance(value, datetime) else value for value in values
    )


def _is_after_offset(rows: DataFrame, order: Sequence[str], offset: _Offset) -> Column:
    """Build a predicate for rows after the offset, in a form that supports Parquet predicate pushdown."""
    if not offset:
        return _has_offset(order)
    dtypes = dict(rows.dtypes)
    *leading_bounds, (column, bound) = [
        (
            F.col(name),
            (
                timestamp_literal(from_micros(value))
                if dtypes[name] == "timestamp_ntz"
                else F.lit(value)
            ),
        )
        for name, value in zip(order, offset)
    ]
    is_after = column > bound
    for column, bound in reversed(leading_bounds):
        is_after = (column > bound) | (column == bound) & is_after
    return _has_offset(order) & is_after


def _has_offset(order: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in order))
