"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway number partitioning."""

from __future__ import annotations

import math
import os
from heapq import heapify, heappop, heappush
from pathlib import Path
from string import ascii_letters
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import (
    from_blobs,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_offsets,
    to_blobs,
    to_lists,
    to_structs,
)
from forecourt.llm.support.blocks import measure_corpus_size, assign_blocks
from forecourt.llm.support.memory import release_unused_memory
from forecourt.llm.support.words import chunks

if TYPE_CHECKING:
    from tokenizers import Tokenizer

MAX_PADDING = 0.01

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary,"
    " pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_WORD_CACHE_SIZE = 750_000
_BYTES_PER_CALL = 16 << 10
_BYTES_PER_LOOKUP = 2 << 20


class Segments(NamedTuple):
    """Parallel arrays describing document segments and the context window each is assigned to."""

    docs: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = MAX_PADDING,
    by_word: bool = False,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the ids into sequences of at most `capacity` tokens.

    Returns one row per sequence: `sequence_id` (unique but not consecutive), `n_tokens`, `ids` as
    little-endian uint32 values, and `pieces`, which maps offsets in the sequence to document segments.

    Documents are partitioned by id into pools of about `pool_bytes`, and `plan_windows` packs each pool. The
    result is independent of input partitioning, so a retried task writes the same sequences. Set `by_word`
    if the tokenizer drops whitespace and never merges tokens across it, or across a letter and a following
    period or comma. Each worker then tokenizes a distinct word once and caches the result.

    A null or empty text encodes to just `end_id`. A long text is split into full sequences and a remainder.
    All rows are packed, including those with null or duplicate ids; length ties are broken by id and text.
    Empty input produces no sequences. Columns other than `doc_id` and `text` are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    sc = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    corpus_size = measure_corpus_size(docs)
    num_pools = max(math.ceil(corpus_size.total / pool_bytes), 1)
    tokenizer_bc = sc.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _CachingEncoder(
                tokenizer_bc.value["definition"]
            )
            release_unused_memory()
        encoder = tokenizer_bc.value["encoder"]
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = pool["text"].combine_chunks().cast(pa.string()).fill_null("")
        encoded = encoder.by_word(texts) if by_word else encoder.whole(texts)
        release_unused_memory()
        end_offsets = encoded.offsets.to_numpy()[1:]
        token_ids = np.insert(encoded.values.to_numpy(), end_offsets, end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(end_offsets, prepend=0).astype(np.int64) + 1
        return _build_sequences(
            pool,
            token_ids,
            doc_lengths,
            plan_windows(doc_lengths, capacity, max_padding),
        )

    return (
        assign_blocks(docs, num_pools, corpus_size)
        .groupBy("block")
        .applyInArrow(pack_pool, _SEQUENCE_SCHEMA)
    )


def plan_windows(
    doc_lengths: np.ndarray, capacity: int, max_padding: float = MAX_PADDING
) -> Segments:
    """Split documents of the given lengths into segments and assign each segment to a window.

    Each document first fills as many full windows as it can. The remainders are balanced across the minimum
    number of windows, and that number is increased until no window exceeds `capacity`. If the extra windows
    exceed `max_padding` as a fraction of the total (e.g. when every document is just over half a window), the
    smallest remainders are split into shorter segments and partitioning is retried.
    """
    full_counts, remainders = np.divmod(doc_lengths, capacity)
    num_full = int(full_counts.sum())
    partial_docs = np.flatnonzero(remainders)
    full_segments = Segments(
        offsets_to_group_ids(lengths_to_offsets(full_counts)),
        capacity * concat_ranges(0, full_counts),
        np.full(num_full, capacity),
        np.arange(num_full),
    )
    if not len(partial_docs):
        return full_segments

    unsplit = Segments(
        partial_docs,
        capacity * full_counts[partial_docs],
        remainders[partial_docs],
        np.zeros_like(partial_docs),
    )
    min_windows = math.ceil(remainders.sum() / capacity)
    split_size = capacity
    partial_segments = unsplit
    max_windows = min_windows + math.ceil(max_padding * (min_windows + num_full))
    while (
        windows := _assign_windows(partial_segments.lengths, min_windows, capacity)
    ).max() >= max_windows and split_size > 1:
        split_size = max(split_size // 4, 1)
        partial_segments = _split_for_balance(unsplit, min_windows, split_size)
    return Segments(
        *map(
            np.concatenate,
            zip(full_segments, partial_segments._replace(windows=windows + num_full)),
        )
    )


def partition_by_differencing(sizes: np.ndarray, num_windows: int) -> np.ndarray:
    """Return each item's window index using the largest differencing method.

    Each item starts in its own partition, with all other windows empty. The two most imbalanced partitions
    are repeatedly merged, pairing the heaviest windows of one with the lightest of the other, until one
    remains. A partition is a heap of its non-empty windows, stored as (load, representative item).
    """
    parents = np.arange(len(sizes))
    queue = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes.tolist())
    ]
    heapify(queue)
    while len(queue) > 1:
        (_, partition_id, max_load, first), (_, _, other_max_load, second) = heappop(
            queue
        ), heappop(queue)
        incoming, merged = sorted((first, second), key=len)
        incoming.sort(reverse=True)
        num_empty = num_windows - len(merged)
        lightest = [heappop(merged) for _ in incoming[num_empty:]]
        for window in incoming[:num_empty]:
            heappush(merged, window)
        max_load = max(max_load, other_max_load)
        for (load, item), (other_load, other_item) in zip(
            incoming[num_empty:], lightest
        ):
            parents[item] = other_item
            heappush(merged, (load + other_load, other_item))
            max_load = max(max_load, load + other_load)
        imbalance = max_load - (merged[0][0] if len(merged) == num_windows else 0)
        heappush(queue, (-imbalance, partition_id, max_load, merged))
    while (parents[parents] != parents).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def _assign_windows(sizes: np.ndarray, min_windows: int, capacity: int) -> np.ndarray:
    """Return each item's window index, adding windows in growing increments until none exceeds `capacity`."""
    num_windows = min_windows
    while (
        np.bincount(
            windows := partition_by_differencing(sizes, num_windows), sizes
        ).max()
        > capacity
    ):
        num_windows += 1 + (num_windows - min_windows) // 8
    return windows


def _split_for_balance(
    segments: Segments, num_windows: int, split_size: int
) -> Segments:
    """Split segments so that the smaller ones can even out the window loads.

    Each segment is capped at the larger of `split_size` and the total length of smaller segments per window.
    """
    splits, running_total = [], 0
    for doc, start, length, window in np.column_stack(segments)[
        np.argsort(segments.lengths, kind="stable")
    ].tolist():
        while length:
            size = min(length, max(split_size, running_total // num_windows))
            splits.append((doc, start, size, window))
            start = start + size
            length = length - size
            running_total = running_total + size
    return Segments(*np.array(splits).T)


def _build_sequences(
    pool: pa.Table, token_ids: np.ndarray, doc_lengths: np.ndarray, segments: Segments
) -> pa.Table:
    order = np.argsort(segments.windows, kind="stable")
    docs, starts, lengths, windows = (column[order] for column in segments)
    source_offsets = lengths_to_offsets(doc_lengths)[docs] + starts
    packed_ids = np.concatenate(
        [
            token_ids[offset : offset + length]
            for offset, length in zip(source_offsets, lengths)
        ]
    )
    token_offsets = lengths_to_offsets(lengths)
    window_offsets = find_run_offsets(windows)
    segment_metadata = to_structs(
        doc_id=pool["doc_id"].combine_chunks().take(docs),
        start=starts,
        length=lengths,
        doc_tokens=doc_lengths[docs],
        offset=token_offsets[:-1]
        - token_offsets[window_offsets][offsets_to_group_ids(window_offsets)],
    )
    return pa.table(
        {
            "sequence_id": (pool["block"][0].as_py() << 32)
            + windows[window_offsets[:-1]],
            "n_tokens": np.diff(token_offsets[window_offsets]),
            "ids": to_blobs(packed_ids, token_offsets[window_offsets]),
            "pieces": to_lists(segment_metadata, window_offsets),
        }
    )


def _space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that directly follows a lowercase ASCII letter."""
    data, offsets = from_blobs(texts)
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    return to_blobs(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    ).view(pa.string())


def _normalize_text(tokenizer: Tokenizer, text: str) -> str:
    return (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )


def _preserves_ascii_words(tokenizer: Tokenizer) -> bool:
    """Check whether words of ASCII letters reach the model unsplit, by probing every pair of letters."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.isalpha() for token in added_tokens
    ):
        return False
    probe_word = "".join(
        first + second for first in ascii_letters for second in ascii_letters
    )
    probe_text = _normalize_text(tokenizer, f"{probe_word} {probe_word}")
    pre_tokens = [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe_text)
    ]
    return (
        pre_tokens == probe_text.split() == [_normalize_text(tokenizer, probe_word)] * 2
    )


class _CachingEncoder:
    """Tokenizer wrapper with a bounded cache of token ids per word."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._keeps_letters = _preserves_ascii_words(self._tokenizer)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        batches = [self._ids[:0]]
        for chunk in chunks(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(batches)

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [self._ids[:0], *map(self._look_up, chunks(texts, _BYTES_PER_LOOKUP))]
        )

    def _plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words like `whole`, but skip the pre-tokenizer, which dominates the cost for short texts."""
        batches = [self._ids[:0]]
        model = self._tokenizer.model
        for chunk in chunks(words, _BYTES_PER_CALL):
            normalized = _normalize_text(
                self._tokenizer, " ".join(chunk.to_pylist())
            ).split()
            batches.append(
                pa.array(
                    [
                        [token.id for token in model.tokenize(word)]
                        for word in normalized
                    ],
                    self._ids.type,
                )
            )
        return pa.concat_arrays(batches)

    def _look_up(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(_space_before_punctuation(texts))
        dict_encoded = words.values.dictionary_encode()
        # Build the hash table on the batch's distinct words and probe it with the cache to keep the table small.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(dict_indices >= 0)
        is_new = np.ones(len(dict_encoded.dictionary), bool)
        is_new[dict_indices[cache_hits]] = False
        use_fast_path = (
            np.asarray(pc.ascii_is_alpha(dict_encoded.dictionary)) & self._keeps_letters
        )
        fast_indices = np.flatnonzero(is_new & use_fast_path)
        slow_indices = np.flatnonzero(is_new & ~use_fast_path)
        new_words = [
            dict_encoded.dictionary.take(fast_indices),
            dict_encoded.dictionary.take(slow_indices),
        ]
        new_ids = [self._plain(new_words[0]), self.whole(new_words[1])]

        dict_order = np.argsort(
            np.concatenate([dict_indices[cache_hits], fast_indices, slow_indices])
        )
        token_ids = (
            pa.concat_arrays([self._ids.take(cache_hits), *new_ids])
            .take(dict_order)
            .take(dict_encoded.indices)
        )
        self._remember(new_words, new_ids)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )

    def _remember(self, words: list[pa.Array], token_ids: list[pa.ListArray]) -> None:
        """Add words to the cache until it is full. Appending copies the cache, so unused memory is released first."""
        release_unused_memory()
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words = pa.concat_arrays([self._words, *words])[:_WORD_CACHE_SIZE]
            self._ids = pa.concat_arrays([self._ids, *token_ids])[:_WORD_CACHE_SIZE]
