"""Exact substring deduplication against earlier documents, using many small suffix arrays instead of a global one.

1. A window's anchor is its minimizer (the substring with the smallest hash), so equal windows have equal anchors.
   Anchors are counted across the corpus, and windows with a unique anchor are skipped.
2. Each repeated anchor gets a partition key, `home`, which identifies one of the text segments containing it.
   Adjacent windows with the same key are shuffled as one fragment, so all copies of a window are co-located.
3. Within each partition, the Burrows-Wheeler transform of the fragments identifies suffixes sharing a full window.
4. A partition too large for one task is salted into parts that are searched separately. The earliest occurrences
   of each window in each part are then compared across parts.

Hashes are used only for routing. Every match is verified against the actual bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.bwt import compute_bounded_lcp, build_suffix_array
from forecourt.llm.support.arrays import (
    GOLDEN_RATIO_64,
    from_blobs,
    mix,
    lengths_to_offsets,
    offsets_to_group_ids,
    iter_group_batches,
    concat_ranges,
    find_run_offsets,
    sliding_min,
)
from forecourt.llm.support.blocks import (
    BLOCK_BYTES,
    CorpusAggregator,
    BlockEntries,
    KeyTotals,
    choose_block_count,
    stage,
    estimate_column_bytes,
    measure_corpus_size,
    assign_blocks,
)
from forecourt.llm.support.columns import total_span_length, let, merge_spans, row_key
from forecourt.llm.support.words import sliding_8byte_view
from forecourt.operators.skew import join_summary

_FRAGMENT_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, home bigint, bytes binary"
)
_MATCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, undecided binary"
)
_MAX_DOC_ID = np.iinfo(np.int64).max
_SHARD_SPAN_BYTES = 8 << 10
_SLICE_BYTES = 32 << 10
# Below 2 ** 16 bytes, three ranks and a position fit into one sort key.
_INDEX_BYTES = 65_000


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_length: int = 50,
    part_bytes: int = 1 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of `min_length` UTF-8 bytes that also occurs in a document with a smaller id.

    Windows are matched against the original input, may overlap, and never cross documents. Each output row has
    `doc_id`, `n_bytes`, `n_removed`, `spans` (maximal removed ranges, as zero-based byte offsets) and `kept`
    (the remaining bytes). A span boundary may split a multi-byte character. `part_bytes` and `block_bytes` limit
    how much data a task holds in memory and do not affect the result.

    Null text is treated as empty, text shorter than a window is unchanged, and long text is searched in full.
    Duplicates within a document or between rows with the same id do not trigger removal. Null ids sort last.
    Empty input produces empty output. Columns other than `doc_id` and `text` are ignored.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(row_key().alias("row_key"), text.alias("text"))
    flat_texts = texts.select("row_key.*", "text")
    corpus_size = measure_corpus_size(flat_texts)
    expected_anchors = (
        2 * corpus_size.total // (min_length - _anchor_length(min_length) + 2)
    )
    fragments = stage(
        CorpusAggregator(np.minimum, np.uint32, expected_anchors, exact=False).apply(
            assign_blocks(
                flat_texts,
                choose_block_count(flat_texts, corpus_size.total, block_bytes),
                corpus_size,
            ),
            partial(_compute_anchors, min_length=min_length),
            partial(_build_fragments, min_length=min_length),
            _FRAGMENT_SCHEMA,
        )
    )
    matches = stage(_search_shards(fragments, min_length, part_bytes))
    duplicates = (
        matches.filter("undecided IS NULL")
        .drop("undecided")
        .union(_resolve_cross_part_duplicates(matches, min_length))
    )
    spans = duplicates.groupBy(F.struct("doc_id", "text_hash").alias("row_key")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return (
        texts.join(stage(spans), "row_key", "left")
        .withColumn("spans", merge_spans(F.col("spans")))
        .select(
            "row_key.doc_id",
            F.length("text").cast("bigint").alias("n_bytes"),
            total_span_length(F.col("spans")).alias("n_removed"),
            "spans",
            let(F.col("text"), partial(_remove_spans, F.col("spans"))).alias("kept"),
        )
    )


def _search_shards(fragments: DataFrame, min_length: int, part_bytes: int) -> DataFrame:
    part_counts = fragments.groupBy("home").agg(
        F.expr(f"ceil(sum(length(bytes)) / {part_bytes}) AS parts")
    )
    num_shards = choose_block_count(
        fragments, estimate_column_bytes(fragments, "bytes"), 2 * part_bytes
    )
    return (
        join_summary(
            fragments,
            part_counts.filter("parts > 1"),
            ["home"],
            "left",
            spread_by=["doc_id", "start"],
        )
        .withColumn(
            "part",
            F.coalesce(
                F.pmod(F.xxhash64("doc_id", "text_hash", "start"), "parts"), F.lit(-1)
            ),
        )
        .withColumn("shard", F.pmod(F.xxhash64("home", "part"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_duplicates(shard, min_length), _MATCH_SCHEMA
        )
    )


def _resolve_cross_part_duplicates(matches: DataFrame, min_length: int) -> DataFrame:
    """Return spans of `undecided` windows found in an earlier document. Each part emits a window for one id only."""
    shifts = F.explode(F.sequence(F.lit(0), F.length("undecided") - min_length))
    window = F.substring("undecided", F.col("shift") + 1, min_length)
    start = F.col("start") + F.col("shift")
    return (
        matches.filter("undecided IS NOT NULL")
        .withColumn("shift", shifts)
        .select("doc_id", "text_hash", start.alias("start"), window.alias("window"))
        .withColumn("earliest", F.min("doc_id").over(Window.partitionBy("window")))
        .filter(F.col("earliest") < F.coalesce("doc_id", F.lit(_MAX_DOC_ID)))
        .select("doc_id", "text_hash", "start", F.col("start") + min_length)
    )


def _remove_spans(spans: Column, text: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    # concat_ws requires strings. Casting between binary and string neither validates nor alters the bytes.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: text.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    return F.concat_ws("", parts).cast("binary")


def _anchor_length(min_length: int) -> int:
    """Return an anchor length that makes chance matches rare but lets many consecutive windows share an anchor."""
    return max(min_length * 3 // 5, 1)


def _compute_anchors(block: pa.Table, min_length: int) -> BlockEntries:
    """Return one entry per run of windows with the same anchor. The value identifies the run's text segment."""
    data, offsets = from_blobs(block["text"])
    uint64_view = sliding_8byte_view(
        np.concatenate([data, np.zeros(min_length + 8, np.uint8)])
    )
    start_limits = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = is_boundary[::_SLICE_BYTES] = (
        True
    )

    anchors = [np.empty(0, np.uint64)]
    for slice_start in range(0, len(data), _SLICE_BYTES):
        slice_is_boundary = is_boundary[
            slice_start : min(slice_start + _SLICE_BYTES, len(data))
        ]
        min_hashes = _min_window_hashes(
            uint64_view[slice_start:], len(slice_is_boundary), min_length
        )
        slice_is_boundary[1:] |= min_hashes[1:] != min_hashes[:-1]
        anchors.append(min_hashes[slice_is_boundary])

    run_offsets = np.flatnonzero(is_boundary)
    rows = offsets_to_group_ids(np.searchsorted(run_offsets, offsets))
    is_full_window = run_offsets[:-1] < start_limits[rows]
    rows = rows[is_full_window]
    starts = run_offsets[:-1][is_full_window]
    ends = run_offsets[1:][is_full_window]
    starts = starts - offsets[rows]
    ends = ends - offsets[rows]
    segment_ids = (
        mix(block["text_hash"].to_numpy()[rows] ^ starts // _SHARD_SPAN_BYTES) >> 32
    )
    return BlockEntries(
        mix(np.concatenate(anchors)[is_full_window]),
        segment_ids.view(np.int64),
        (rows, starts, ends),
    )


def _min_window_hashes(
    uint64_view: np.ndarray, num_windows: int, min_length: int
) -> np.ndarray:
    anchor_length = _anchor_length(min_length)
    chunk_hashes = (
        uint64_view[: num_windows + min_length] & (256 ** min(anchor_length, 8) - 1)
    ) * GOLDEN_RATIO_64
    chunk_hashes ^= chunk_hashes >> 32
    hashes = np.zeros(num_windows + min_length - anchor_length, np.uint64)
    for shift in [*range(0, anchor_length - 8, 8), max(anchor_length - 8, 0)]:
        hashes += chunk_hashes[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return sliding_min(hashes, min_length - anchor_length + 1)


def _build_fragments(
    block: pa.Table, anchors: BlockEntries, homes: KeyTotals, min_length: int
) -> pa.Table:
    rows, starts, ends = anchors.context
    run_offsets = find_run_offsets(
        rows, homes.repeated, homes.values, starts // _SLICE_BYTES
    )
    is_candidate = homes.repeated[run_offsets[:-1]]
    first_indices = run_offsets[:-1][is_candidate]
    last_indices = run_offsets[1:][is_candidate] - 1
    rows = rows[first_indices]
    starts = starts[first_indices]
    ends = ends[last_indices] + min_length - 1
    return pa.table(
        {
            "doc_id": block["doc_id"].take(rows),
            "text_hash": block["text_hash"].take(rows),
            "start": starts,
            "home": homes.values[first_indices],
            "bytes": _cut(block["text"], rows, starts, ends),
        }
    )


def _cut(
    column: pa.ChunkedArray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the byte range [start, end) of each selected row, or null if the range is empty."""
    data, offsets = from_blobs(column)
    data, byte_ranges = (
        data.tobytes(),
        np.column_stack([starts, ends]) + offsets[rows, None],
    )
    return pa.array(
        [data[start:end] or None for start, end in byte_ranges.tolist()], pa.binary()
    )


def _find_shard_duplicates(shard: pa.Table, min_length: int) -> pa.Table:
    """Return runs of duplicate windows. For salted partitions, also return the unresolved runs with their bytes."""
    shard = shard.sort_by([("home", "ascending"), ("part", "ascending")])
    doc_ids = shard["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    parts = shard["part"].to_numpy()
    fragments = shard["bytes"].combine_chunks()
    group_offsets = find_run_offsets(shard["home"].to_numpy(), parts)
    byte_offsets = from_blobs(fragments)[1]

    batch_results = []
    for start_group, end_group in iter_group_batches(
        byte_offsets[group_offsets], _INDEX_BYTES
    ):
        start = group_offsets[start_group]
        end = group_offsets[end_group]
        rows, *run_fields = _flag_duplicate_windows(
            fragments[start:end], doc_ids[start:end], min_length
        )
        batch_results.append((rows + start, *run_fields))
    rows, starts, ends, is_duplicate = map(np.concatenate, zip(*batch_results))
    fragment_starts = shard["start"].to_numpy()[rows]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "text_hash": shard["text_hash"].take(rows),
            "start": fragment_starts + starts,
            "end": fragment_starts + ends,
            "undecided": _cut(
                shard["bytes"], rows, starts, np.where(is_duplicate, starts, ends)
            ),
        }
    ).filter(is_duplicate | (parts[rows] >= 0))


def _flag_duplicate_windows(
    fragments: pa.Array, doc_ids: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Group windows into runs by whether they occur under a smaller id. Return (row, start, end, is_duplicate)."""
    encoded = fragments.dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), from_blobs(encoded.dictionary)
    window_counts = np.diff(offsets) - min_length + 1
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    window_min_ids = np.full(len(data), _MAX_DOC_ID)
    window_min_ids[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        min_doc_ids, window_counts
    )

    suffixes = build_suffix_array(data, min_length)
    intervals = np.append(
        np.flatnonzero(
            compute_bounded_lcp(data[suffixes - 1], min_length) < min_length
        ),
        len(data),
    )
    window_min_ids[suffixes] = np.repeat(
        np.minimum.reduceat(window_min_ids[suffixes], intervals[:-1]),
        np.diff(intervals),
    )

    row_offsets = lengths_to_offsets(window_counts[codes])
    rows = offsets_to_group_ids(row_offsets)
    is_duplicate = (
        window_min_ids[concat_ranges(offsets[codes], window_counts[codes])]
        < doc_ids[rows]
    )
    bounds = find_run_offsets(rows, is_duplicate)
    rows = rows[bounds[:-1]]
    return (
        rows,
        bounds[:-1] - row_offsets[rows],
        bounds[1:] - row_offsets[rows] + min_length - 1,
        is_duplicate[bounds[:-1]],
    )
