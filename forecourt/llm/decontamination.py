"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every window of words, the k-gram with the minimum hash is selected as a fingerprint. Two texts that
share a window select the same k-gram, so joining on fingerprints finds every shared window. Each candidate match
is then expanded in both directions to its surrounding windows, and is confirmed if the benchmark contains one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sliding_min,
    to_lists,
    to_structs,
)
from forecourt.llm.support.blocks import stage
from forecourt.llm.support.columns import (
    annotate,
    total_span_length,
    merge_spans,
    row_key,
    exclude_documents,
)
from forecourt.llm.support.words import (
    LETTERS_AND_DIGITS,
    WordHashes,
    ngram_hashes,
    tokenize_words,
)
from forecourt.operators.skew import join_summary, skew_join
from forecourt.runtime.scratch import materialize

# `before` and `after` hold the neighbouring word hashes needed to expand a fingerprint, nearest first.
_FINGERPRINT_SCHEMA = (
    "n_words bigint, fingerprints"
    " array<struct<hash: bigint, start: bigint, end: bigint, before: array<bigint>, after: array<bigint>>>"
)
_MAX_FILTER_WORDS = 1 << 22


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find every document span that matches `window` consecutive words of a benchmark item, or all of a shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are compared
    by 64-bit hashes. `gram` is the fingerprint length in words, and affects only performance. Returns per
    row `doc_id`, `n_words`, `n_hit` (the number of matched words), `spans` (merged matches, as zero-based
    word positions), `item_ids` (sorted, as strings) and `row_key`.

    A Bloom filter of at most 32 MB drops nearly all non-matching fingerprints before the join, so the texts
    are read once and never shuffled. The benchmark may be of any size. Documents are joined only to its distinct
    windows, however many items share a passage, and item lists are built once for documents with the same passages.

    Null and empty texts have no words, in either input. Long texts are not truncated. Rows with a null or
    duplicate `doc_id` are evaluated on their own text. Duplicate items count once, and an item with a null `item_id`
    produces matches but is not listed. An empty benchmark produces no matches, and empty `docs` produces no rows.
    Other columns are ignored.
    """
    word_counts, matches, item_set_members = _find_matching_windows(
        docs, benchmark, window, gram
    )
    spans = F.collect_set(F.struct("start", "end"))
    item_set_hashes = F.sort_array(F.collect_set("circle"))
    doc_matches = materialize(
        matches.groupBy("row_key").agg(
            spans.alias("spans"), item_set_hashes.alias("circles")
        )
    )
    doc_matches = doc_matches.withColumn("circles_hash", F.xxhash64("circles"))
    matched_item_sets = doc_matches.select(
        "circles_hash", F.explode("circles").alias("circle")
    ).distinct()
    items = skew_join(
        matched_item_sets,
        item_set_members,
        ["circle"],
        spread_by=["circles_hash"],
        dirty_lookup=True,
    )
    items = items.groupBy("circles_hash").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    annotated_docs = materialize(
        skew_join(
            word_counts,
            doc_matches.drop("circles"),
            ["row_key"],
            "left",
            spread_by=["row_key"],
        )
    )
    contaminated_docs = join_summary(
        annotated_docs.filter("circles_hash IS NOT NULL"),
        items,
        ["circles_hash"],
        spread_by=["row_key"],
    )
    return (
        contaminated_docs.unionByName(
            annotated_docs.filter("circles_hash IS NULL"), allowMissingColumns=True
        )
        .withColumn("spans", merge_spans(F.col("spans")))
        .select(
            "row_key.doc_id",
            "n_words",
            total_span_length(F.col("spans")).alias("n_hit"),
            "spans",
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "row_key",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 7
) -> DataFrame:
    """Return the documents, unchanged, in which `find_contamination` would find no matches."""
    return exclude_documents(
        docs, _find_matching_windows(docs, benchmark, window, gram)[1]
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's `n_words`, the windows it shares with the benchmark, and the items of each `circle`.

    The `circle` column hashes the set of items containing a window, so all windows of a shared passage have one value.
    """
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    gram = min(gram, window)
    items = annotate(
        benchmark.select(F.col("item_id").cast("string"), "text"),
        "text",
        partial(_fingerprint_items, window=window, gram=gram),
        _FINGERPRINT_SCHEMA,
    )
    items = items.select(
        "item_id",
        F.least("n_words", F.lit(window)).alias("needed"),
        F.inline("fingerprints"),
    )
    item_windows = materialize(
        _expand_to_windows(items)
        .select("hash", "needed", "window", "item_id")
        .distinct()
    )
    item_set_hash = F.xxhash64(F.bit_xor(F.xxhash64("item_id")), F.count("*")).alias(
        "circle"
    )
    benchmark_windows = materialize(
        item_windows.groupBy("hash", "needed", "window").agg(item_set_hash)
    )
    window_lengths, num_windows = benchmark_windows.agg(
        F.collect_set("needed"), F.count("*")
    ).first()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows, num_windows)
    )

    def fingerprint_batch(texts: pa.Array) -> pa.StructArray:
        return _fingerprint_documents(
            texts, sorted(window_lengths), gram, broadcast_filter.value
        )

    fingerprinted_docs = annotate(
        docs.select(row_key().alias("row_key"), "text"),
        "text",
        fingerprint_batch,
        _FINGERPRINT_SCHEMA,
    )
    fingerprinted_docs = stage(fingerprinted_docs.drop("text"))
    fingerprints = fingerprinted_docs.select("row_key", F.inline("fingerprints"))
    salt_columns = ["row_key", "start"]
    candidates = skew_join(
        fingerprints,
        benchmark_windows.select("hash", "needed").distinct(),
        ["hash"],
        spread_by=salt_columns,
    )
    matches = skew_join(
        _expand_to_windows(candidates),
        benchmark_windows.select("window", "circle"),
        ["window"],
        spread_by=salt_columns,
    )
    representative_windows = benchmark_windows.groupBy("circle").agg(
        F.min("window").alias("window")
    )
    item_set_members = skew_join(
        item_windows, representative_windows, ["window"], spread_by=["item_id"]
    ).select("circle", "item_id")
    return fingerprinted_docs.select("row_key", "n_words"), matches, item_set_members


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Expand each fingerprint to every `window` of `needed` words that contains it and fits within its text."""
    extra_words = F.col("needed") - (F.col("end") - F.col("start"))
    left = F.col("left")
    right = extra_words - F.col("left")
    window_hash = F.xxhash64(
        "hash", left, F.slice("before", 1, left), F.slice("after", 1, right)
    )
    return (
        fingerprints.withColumn("left", F.explode(F.sequence(F.lit(0), extra_words)))
        .filter((left <= F.size("before")) & (right <= F.size("after")))
        .withColumns(
            {
                "window": window_hash,
                "start": F.col("start") - left,
                "end": F.col("end") + right,
            }
        )
    )


def _build_bloom_filter(benchmark_windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter from a power-of-two number of 64-bit words, setting one bit per hash."""
    size = min(1 << (16 * num_windows).bit_length(), _MAX_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned("hash", 58).cast("int"),
    )
    word_index = F.col("hash").bitwiseAND(size - 1).alias("word")
    nonzero_words = (
        benchmark_windows.groupBy(word_index)
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _fingerprint_items(texts: pa.Array, window: int, gram: int) -> pa.StructArray:
    words = tokenize_words(texts, LETTERS_AND_DIGITS)
    window_lengths = np.minimum(np.diff(words.offsets), window)
    fingerprint_arrays = [
        _winnow(words, length, gram, window_lengths == length)
        for length in set(window_lengths.tolist()) - {0}
    ]
    return _with_context(words, fingerprint_arrays, window - gram)


def _fingerprint_documents(
    texts: pa.Array, window_lengths: Sequence[int], gram: int, bloom_filter: np.ndarray
) -> pa.StructArray:
    words = tokenize_words(texts, LETTERS_AND_DIGITS)
    fingerprint_arrays = []
    for length in window_lengths:
        fingerprints = _winnow(words, length, gram, True)
        hashes = fingerprints[0]
        fingerprint_arrays.append(
            fingerprints[
                :,
                bloom_filter[hashes & (len(bloom_filter) - 1)]
                >> (hashes.view(np.uint64) >> 58)
                & 1
                == 1,
            ]
        )
    return _with_context(words, fingerprint_arrays, max([gram, *window_lengths]) - gram)


def _winnow(
    words: WordHashes, window: int, gram: int, text_mask: np.ndarray | bool
) -> np.ndarray:
    """Return the hash, start and end of each window's minimum-hash k-gram in the selected texts, keeping all ties."""
    gram = min(gram, window)
    gram_hashes = ngram_hashes(words.hashes, gram).view(np.int64)
    min_hashes = sliding_min(gram_hashes, window - gram + 1)
    is_valid_window = np.zeros(len(min_hashes), bool)
    is_valid_window[
        concat_ranges(
            words.offsets[:-1],
            np.maximum(np.diff(words.offsets) - window + 1, 0) * text_mask,
        )
    ] = True
    is_fingerprint = np.zeros(len(gram_hashes), bool)
    for shift in range(window - gram + 1):
        is_fingerprint[shift : shift + len(min_hashes)] |= is_valid_window & (
            gram_hashes[shift : shift + len(min_hashes)] == min_hashes
        )
    starts = np.flatnonzero(is_fingerprint)
    return np.stack([gram_hashes[starts], starts, starts + gram])


def _with_context(
    words: WordHashes, fingerprint_arrays: list[np.ndarray], context_size: int
) -> pa.StructArray:
    merged = np.hstack([np.empty((3, 0), np.int64), *fingerprint_arrays])
    hashes, starts, ends = merged[:, np.argsort(merged[1], kind="stable")]
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    text_starts = words.offsets[text_indices]
    signed_hashes = words.hashes.view(np.int64)
    num_before = np.minimum(starts - text_starts, context_size)
    num_after = np.minimum(words.offsets[text_indices + 1] - ends, context_size)
    fingerprints = to_structs(
        hash=hashes,
        start=starts - text_starts,
        end=ends - text_starts,
        before=to_lists(
            signed_hashes[-concat_ranges(1 - starts, num_before)],
            lengths_to_offsets(num_before),
        ),
        after=to_lists(
            signed_hashes[concat_ranges(ends, num_after)], lengths_to_offsets(num_after)
        ),
    )
    fingerprints_by_text = to_lists(
        fingerprints, np.searchsorted(starts, words.offsets)
    )
    return to_structs(n_words=np.diff(words.offsets), fingerprints=fingerprints_by_text)
