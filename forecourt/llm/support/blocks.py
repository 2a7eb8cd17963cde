"""Corpus-wide aggregation by word, shingle or substring, without creating a Spark row per key.

Documents are partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and shuffles them to
their hash buckets as packed arrays. Each bucket merges the partial aggregates and returns totals only for keys
found in multiple blocks. Even a hot key adds at most one entry per block to its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import (
    from_blobs,
    argsort_hashes,
    offsets_to_group_ids,
    find_run_offsets,
    to_blobs,
)
from forecourt.operators.skew import get_shuffle_partition_count
from forecourt.runtime.scratch import materialize

BLOCK_BYTES = 4 << 20
_MIN_BLOCK_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 32
_KEYS_PER_BUCKET = 1 << 20
# Maximum number of tasks used to re-expand the duplicates of a single row.
_DEALERS = 1024
_STAGE_SETTINGS = {
    # Delete shuffle files immediately instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


class BlockEntries(NamedTuple):
    """A block's 64-bit key hashes, their values, and any context needed for the second pass over the block."""

    hashes: np.ndarray
    values: np.ndarray
    context: Any


class KeyTotals(NamedTuple):
    """The corpus-wide aggregate for each entry's key, and whether any other entry shares that key."""

    values: np.ndarray
    repeated: np.ndarray


class CorpusSize(NamedTuple):
    """The size in bytes of all texts, and of the largest group of rows with a duplicate id."""

    total: int
    under_one_id: int


def estimate_column_bytes(rows: DataFrame, column: str) -> int:
    """Estimate a column's size in bytes, including per-row overhead."""
    return rows.agg(F.sum(_row_bytes(column))).first()[0] or 0


def measure_corpus_size(docs: DataFrame) -> CorpusSize:
    """Measure the corpus size in a single pass, without shuffling the text."""
    id_sizes = docs.groupBy(_doc_partition_key()).agg(
        F.sum(_row_bytes("text")).alias("bytes"), F.count("*").alias("rows")
    )
    return CorpusSize(
        *id_sizes.agg(F.sum("bytes"), F.max(F.when(F.col("rows") > 1, F.col("bytes"))))
        .fillna(0)
        .first()
    )


def choose_block_count(rows: DataFrame, size: int, block_bytes: int) -> int:
    """Return a block count targeting `block_bytes` per block, increased if cores would otherwise be idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(size / block_bytes), min(4 * cores, size // _MIN_BLOCK_BYTES), 1
    )


def assign_blocks(docs: DataFrame, blocks: int, corpus_size: CorpusSize) -> DataFrame:
    """Hash-partition documents into blocks by id, which spreads out both sources and duplicates.

    If a skewed id would overflow a block, identical rows are counted first and then distributed round-robin.
    In both cases the assignment depends only on the data, so it is deterministic across task retries.
    """
    if corpus_size.under_one_id * blocks <= corpus_size.total:
        return docs.withColumn(
            "block", F.pmod(F.xxhash64(_doc_partition_key()), F.lit(blocks))
        )

    max_block_offset = F.least("copies", F.lit(blocks)) - 1
    return (
        docs.groupBy(*docs.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("first_block", F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)))
        .withColumn(
            "dealer",
            F.explode(
                F.sequence(F.lit(0), F.least(max_block_offset, F.lit(_DEALERS - 1)))
            ),
        )
        .repartition(get_shuffle_partition_count(docs), "first_block", "dealer")
        .withColumn(
            "turn", F.explode(F.sequence("dealer", max_block_offset, F.lit(_DEALERS)))
        )
        .withColumn(
            "copy", F.explode(F.sequence("turn", F.col("copies") - 1, F.lit(blocks)))
        )
        .select(
            *docs.columns,
            ((F.col("first_block") + F.col("copy")) % blocks).alias("block"),
        )
    )


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Call `materialize` with temporary Spark config overrides that reduce executor disk and memory usage."""
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STAGE_SETTINGS}
    try:
        for name, value in _STAGE_SETTINGS.items():
            conf.set(name, value)
        return materialize(rows, options)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


class CorpusAggregator:
    """Aggregates values by key across all blocks with `reducer`, and joins the totals back to each block's entries.

    `expected_keys` is only used to size the buckets. Values are shuffled as `value_type`, which must fit a block's
    partial aggregate. Unless `exact` is set, keys are truncated to 32 bits within a bucket, so about one in 4,000
    collides. This halves the shuffle size and suits a prefilter whose matches are verified later.
    """

    def __init__(
        self, reducer: np.ufunc, value_type: type, expected_keys: int, *, exact: bool
    ):
        self._fold, self._value_type = reducer, value_type
        self._bucket_shift = 64 - max(
            (expected_keys // _KEYS_PER_BUCKET).bit_length(), 4
        )
        self._key_type, self._key_shift = (
            (np.uint64, 0) if exact else (np.uint32, self._bucket_shift - 32)
        )

    def apply(
        self,
        blocks: DataFrame,
        extract_entries: Callable[[pa.Table], BlockEntries],
        build_output: Callable[[pa.Table, BlockEntries, KeyTotals], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return the rows from `build_output` for each block. `extract_entries` runs twice on the same shuffle."""

        def pre_aggregate(block: pa.Table) -> pa.Table:
            keys, values, _, _ = self._aggregate(*extract_entries(block)[:2])
            offsets = find_run_offsets(keys >> self._bucket_shift)
            buckets = (keys[offsets[:-1]] >> self._bucket_shift).astype(np.int64)
            block_ids = np.full(len(buckets), block["block"][0].as_py())
            return self._pack(
                buckets, block_ids, keys, values.astype(self._value_type), offsets
            )

        def merge_partials(partials: pa.Table) -> pa.Table:
            keys, values, offsets = self._unpack(partials, self._value_type)
            _, totals, block_counts, key_indices = self._aggregate(keys, values)
            shared = np.flatnonzero(block_counts[key_indices] > 1)
            offsets = np.searchsorted(shared, offsets)
            merged = self._pack(
                partials["bucket"],
                partials["block"],
                keys[shared],
                totals[key_indices[shared]],
                offsets,
            )
            return merged.filter(np.diff(offsets) > 0)

        def finalize_block(block: pa.Table, merged: pa.Table) -> pa.Table:
            entries = extract_entries(block)
            keys, values, entry_counts, key_indices = self._aggregate(
                entries.hashes, entries.values
            )
            shared_keys, totals, _ = self._unpack(merged.sort_by("bucket"), np.int64)
            shared_indices = np.searchsorted(keys, shared_keys)
            is_repeated = entry_counts > 1
            values[shared_indices], is_repeated[shared_indices] = totals, True
            return build_output(
                block, entries, KeyTotals(values[key_indices], is_repeated[key_indices])
            )

        packed_schema = "bucket bigint, block bigint, keys binary, values binary"
        merged = (
            blocks.groupBy("block")
            .applyInArrow(pre_aggregate, packed_schema)
            .groupBy("bucket")
            .applyInArrow(merge_partials, packed_schema)
        )
        return (
            blocks.groupBy("block")
            .cogroup(merged.groupBy("block"))
            .applyInArrow(finalize_block, schema)
        )

    def _aggregate(
        self, hashes: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct keys, their aggregates and entry counts, and each entry's key index."""
        keys = hashes >> self._key_shift << self._key_shift
        order = argsort_hashes(keys)
        keys = keys[order]
        offsets = find_run_offsets(keys)
        key_indices = np.empty_like(order)
        key_indices[order] = offsets_to_group_ids(offsets)
        aggregates = self._fold.reduceat(values[order], offsets[:-1], dtype=np.int64)
        return keys[offsets[:-1]], aggregates, np.diff(offsets), key_indices

    def _pack(
        self,
        buckets: Any,
        blocks: Any,
        keys: np.ndarray,
        values: np.ndarray,
        rows: np.ndarray,
    ) -> pa.Table:
        keys = to_blobs((keys >> self._key_shift).astype(self._key_type), rows)
        return pa.table(
            {
                "bucket": buckets,
                "block": blocks,
                "keys": keys,
                "values": to_blobs(values, rows),
            }
        )

    def _unpack(self, packed: pa.Table, value_type: type) -> tuple[np.ndarray, ...]:
        keys, offsets = from_blobs(packed["keys"], self._key_type)
        buckets = np.repeat(
            packed["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        keys = buckets << self._bucket_shift | keys.astype(np.uint64) << self._key_shift
        return keys, from_blobs(packed["values"], value_type)[0], offsets


def _doc_partition_key() -> Column:
    return F.coalesce("doc_id", F.xxhash64("text"))


def _row_bytes(column: str) -> Column:
    return F.zeroifnull(F.octet_length(column)) + _ROW_OVERHEAD_BYTES
