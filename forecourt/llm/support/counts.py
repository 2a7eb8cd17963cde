"""Distributed count tables that scale with the corpus, for documents partitioned into blocks.

Each block counts its keys locally and shuffles them, as packed arrays, to the buckets that own them. A bucket returns
one value per key in request order, so the keys do not have to be shuffled back. A block must therefore produce exactly
the same keys when it looks up the values, even though row order after a shuffle is nondeterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.support.arrays import (
    from_blobs,
    lengths_to_offsets,
    find_run_offsets,
    to_blobs,
)
from forecourt.llm.support.memory import release_unused_memory
from forecourt.llm.support.numbering import unique_with_inverse, sum_by_index

_KEYS_PER_BUCKET = 1 << 20
_PARTIAL_COUNTS_SCHEMA = "kind bigint, bucket bigint, block bigint, size bigint, filled binary, steps binary, counts binary"
_LOOKUP_VALUES_SCHEMA = (
    "kind bigint, bucket bigint, block bigint, size bigint, values binary"
)

# Takes a key kind and all of a block's keys of that kind, and returns the value for each key.
Lookup = Callable[[int, np.ndarray], np.ndarray]


def map_blocks_with_counts(
    blocks: DataFrame,
    extract_keys: Callable[[pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]],
    compute_values: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    transform_block: Callable[[pa.Table, Lookup], pa.Table],
    schema: str,
    expected_keys: int,
) -> DataFrame:
    """Count keys across all blocks, then apply `transform_block` to each block with a lookup of the results.

    `extract_keys` yields a block's 64-bit keys and their weights for each key kind in turn. A weight of 0 requests a
    lookup without adding to the count. `compute_values` maps a kind, a bucket's sorted keys and their totals to one
    64-bit integer per key. Keys are bucketed by their high bits, so keys that differ only in their low bits are
    colocated. `expected_keys` estimates the keys of one kind across all blocks and is only used to size the buckets.
    """
    bucket_shift = 64 - max((expected_keys // _KEYS_PER_BUCKET).bit_length(), 4)

    def count_block_keys(block: pa.Table) -> pa.Table:
        partial_counts = []
        for kind, (keys, weights) in enumerate(extract_keys(_sort_block(block))):
            keys, inverse = unique_with_inverse(keys)
            counts = sum_by_index(inverse, weights, len(keys))
            offsets = find_run_offsets(keys >> bucket_shift)
            buckets = (keys[offsets[:-1]] >> bucket_shift).astype(np.int64)
            block_ids = np.full_like(buckets, block["block"][0].as_py())
            metadata = {
                "kind": np.full_like(buckets, kind),
                "bucket": buckets,
                "block": block_ids,
                "size": np.diff(offsets),
            }
            partial_counts.append(
                pa.table(
                    {
                        **metadata,
                        **_delta_encode_keys(keys, offsets),
                        "counts": _compress_rows(counts, offsets),
                    }
                )
            )
        release_unused_memory()
        return pa.concat_tables(partial_counts)

    def aggregate_bucket(partial_counts: pa.Table) -> pa.Table:
        offsets = lengths_to_offsets(partial_counts["size"].to_numpy())
        keys, inverse = unique_with_inverse(_delta_decode_keys(partial_counts, offsets))
        totals = np.bincount(
            inverse, _decompress_column(partial_counts, "counts", np.uint32)
        ).astype(np.int64)
        values = _compress_rows(
            compute_values(partial_counts["kind"][0].as_py(), keys, totals)[inverse],
            offsets,
        )
        return partial_counts.select(["kind", "bucket", "block", "size"]).append_column(
            "values", values
        )

    def finalize_block(block: pa.Table, lookup_values: pa.Table) -> pa.Table:
        def look_up(kind: int, keys: np.ndarray) -> np.ndarray:
            kind_rows = lookup_values.filter(
                pc.equal(lookup_values["kind"], kind)
            ).sort_by("bucket")
            values, (unique_keys, inverse) = _decompress_column(
                kind_rows, "values", np.int64
            ), unique_with_inverse(keys)
            if len(values) != len(unique_keys):
                raise ValueError(
                    f"a block looks up {len(unique_keys)} keys of kind {kind}, but has offered {len(values)}"
                )
            return values.take(inverse)

        result = transform_block(_sort_block(block), look_up)
        release_unused_memory()
        return result

    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block_keys, _PARTIAL_COUNTS_SCHEMA
    )
    lookup_values = partial_counts.groupBy("kind", "bucket").applyInArrow(
        aggregate_bucket, _LOOKUP_VALUES_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(lookup_values.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([(name, "ascending") for name in block.column_names])


def _delta_encode_keys(keys: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Delta-encode each row's sorted keys as the nonzero delta bytes (`steps`) and a bitmap locating them (`filled`)."""
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    is_nonzero = deltas.view(np.uint8) != 0
    bitmap = np.packbits(is_nonzero)
    byte_offsets = lengths_to_offsets(np.bitwise_count(bitmap))[offsets]
    return {
        "filled": _compress_rows(bitmap, offsets),
        "steps": to_blobs(deltas.view(np.uint8)[is_nonzero], byte_offsets),
    }


def _delta_decode_keys(packed: pa.Table, offsets: np.ndarray) -> np.ndarray:
    deltas = np.zeros(offsets[-1], np.uint64)
    is_nonzero = np.unpackbits(_decompress_column(packed, "filled", np.uint8)).view(
        bool
    )
    deltas.view(np.uint8)[is_nonzero] = from_blobs(packed["steps"])[0]
    return np.concatenate(
        [deltas[start:end].cumsum() for start, end in pairwise(offsets)]
    )


def _compress_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    codec = pa.Codec("zstd")
    return pa.array(
        [
            codec.compress(values[start:end], asbytes=True)
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )


def _decompress_column(packed: pa.Table, column: str, dtype: type) -> np.ndarray:
    codec = pa.Codec("zstd")
    sizes = packed["size"].to_numpy() * np.dtype(dtype).itemsize
    return np.frombuffer(
        b"".join(map(codec.decompress, packed[column].to_pylist(), sizes.tolist())),
        dtype,
    )
