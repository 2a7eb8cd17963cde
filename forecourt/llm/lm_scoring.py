"""Score documents by their code length in bits under a context-mixing language model trained on the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.context_mixing import (
    PREDICTOR_EVENTS,
    Prediction,
    ByteStream,
    to_byte_stream,
    compute_code_lengths,
    to_logits,
)
from forecourt.llm.support.arrays import lengths_to_offsets, sum_by_group
from forecourt.llm.support.blocks import (
    BlockEntries,
    choose_block_count,
    stage,
    measure_corpus_size,
    assign_blocks,
)
from forecourt.llm.support.counts import Lookup, map_blocks_with_counts
from forecourt.llm.support.memory import release_unused_memory
from forecourt.llm.support.numbering import sum_by_index
from forecourt.llm.support.words import NON_BLANKS, tokenize_words

_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, vocabulary_share double,"
    " n_bytes bigint, bits double"
)
# Key kind for words. The predictors' key kinds are numbered after it.
_WORD_KIND = 0
# Processing a block uses about 10x its size in memory. Larger blocks shuffle fewer keys per input byte.
_BLOCK_BYTES = 12 << 20
_BYTES_PER_DISTINCT_KEY = 8
_END_TOKEN = 0
_SHORT_BYTES = 2048
_LENGTH_GROWTH = 4
_ROW_BYTES = 32


def score_texts(
    docs: DataFrame, held_out: Column, *, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Train on the documents where `held_out` is false or null, then score all documents.

    Each text is split on ASCII whitespace, with A-Z lowercased and an end token appended.
    Returns one row per input row, with `doc_id`, `held_out` and:

    - `score`: the model's log10 probability of the text, along with `bits_per_byte` and `n_bytes`.
    - `base_score`: the same for a unigram baseline with add-one smoothing, along with `n_tokens`, `n_known` (tokens
      seen in training) and `train_tokens`. Its counts cover the full vocabulary, are keyed by 64-bit hash, and stay
      distributed.

    Counts are kept per context, keyed by a 56-bit hash. They grow with the corpus and also stay distributed: each
    block of documents receives only the logits for the bytes it contains.

    The counts include the training documents, so only held-out scores estimate performance on unseen text. The
    model adapts only within a document, so scores are independent of row order and partitioning.

    A null or empty text consists of just the end token, and long texts are not truncated. Every row is counted and
    scored regardless of its id, and identical texts get identical scores. With no training rows, each byte costs
    8 bits and `base_score` is 0. Empty input produces empty output. Other columns are only used by `held_out`.
    """
    held_out = held_out.eqNullSafe(True).alias("held_out")
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), held_out
    )
    corpus_size = measure_corpus_size(docs)
    blocks = assign_blocks(
        docs, choose_block_count(docs, corpus_size.total, block_bytes), corpus_size
    )
    blocks = blocks.withColumn("block", _block_by_length(docs))
    scored = stage(
        map_blocks_with_counts(
            blocks,
            _count_keys,
            _to_model_values,
            _score_block,
            _SCORE_SCHEMA,
            corpus_size.total // _BYTES_PER_DISTINCT_KEY,
        )
    )
    train_tokens, vocab_size = (
        scored.filter("NOT held_out")
        .agg(F.sum("n_tokens"), F.sum("vocabulary_share"))
        .fillna(0)
        .first()
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + round(vocab_size) + 1)
        ).alias("base_score"),
        (-math.log10(2) * F.col("bits")).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _block_by_length(docs: DataFrame) -> Column:
    """Return a new `block` id that groups texts of similar length.

    Scoring a block takes one step per byte of its longest text, so each block is split into length buckets.
    Splits in the same bucket are then merged up to the block size.
    """
    length = F.zeroifnull(F.octet_length("text"))
    length_bucket = F.ceil(
        F.log(float(_LENGTH_GROWTH), F.greatest(length / _SHORT_BYTES, F.lit(1)))
    )
    bucket_bytes = dict(
        docs.groupBy(length_bucket).agg(F.sum(length + _ROW_BYTES)).collect()
    )
    merge_factors = [
        max(sum(bucket_bytes.values()) // bucket_bytes.get(bucket, 1), 1)
        for bucket in range(max(bucket_bytes, default=0) + 1)
    ]
    return (
        F.floor(F.col("block") / F.lit(merge_factors)[length_bucket])
        * len(merge_factors)
        + length_bucket
    )


def _count_keys(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (keys, training counts) for the words, then for each predictor."""
    yield _extract_tokens(block)[:2]
    stream = to_byte_stream(block["text"])
    segment_lengths = np.diff(
        np.column_stack([stream.starts, stream.ends]).ravel(), prepend=0
    )
    train_mask = np.repeat(
        np.outer(~np.asarray(block["held_out"]), [False, True]), segment_lengths
    )
    for find_events, orders in PREDICTOR_EVENTS:
        events, event_indices = find_events(stream)
        counts = sum_by_index(event_indices, train_mask, len(events.history))
        del event_indices
        release_unused_memory()
        yield from ((events.keys(order), counts) for order in orders)


def _score_block(block: pa.Table, look_up: Lookup) -> pa.Table:
    metrics = _compute_word_metrics(block, look_up)
    stream = to_byte_stream(block["text"])
    metrics |= {
        "n_bytes": stream.ends - stream.starts,
        "bits": compute_code_lengths([*_iter_predictions(stream, look_up)], stream),
    }
    return pa.table(
        {"doc_id": block["doc_id"], "held_out": block["held_out"], **metrics}
    )


def _compute_word_metrics(block: pa.Table, look_up: Lookup) -> dict[str, np.ndarray]:
    tokens, train_mask, offsets = _extract_tokens(block)
    counts = look_up(_WORD_KIND, tokens)
    return {
        "n_tokens": np.diff(offsets),
        "n_known": sum_by_group(counts > 0, offsets),
        "log_counts": sum_by_group(np.log10(counts + 1), offsets, np.float64),
        # Each word's training occurrences sum to 1, so the total over all documents is the vocabulary size.
        "vocabulary_share": sum_by_group(
            train_mask / np.maximum(counts, 1), offsets, np.float64
        ),
    }


def _iter_predictions(stream: ByteStream, look_up: Lookup) -> Iterator[Prediction]:
    kinds = count(_WORD_KIND + 1)
    for find_events, orders in PREDICTOR_EVENTS:
        release_unused_memory()
        events, event_indices = find_events(stream)
        release_unused_memory()
        yield np.column_stack(
            [look_up(next(kinds), events.keys(order)) for order in orders]
        ), event_indices


def _to_model_values(kind: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts if kind == _WORD_KIND else to_logits(keys, counts)


def _extract_tokens(block: pa.Table) -> BlockEntries:
    """Return all word and end tokens, weighted 1 in training rows and 0 otherwise, with row offsets as context."""
    words = tokenize_words(block["text"], NON_BLANKS)
    token_counts = np.diff(words.offsets) + 1
    train_mask = np.repeat(~np.asarray(block["held_out"]), token_counts)
    return BlockEntries(
        np.insert(words.hashes, words.offsets[1:], _END_TOKEN),
        train_mask,
        lengths_to_offsets(token_counts),
    )
