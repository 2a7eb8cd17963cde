"""Token alignment counts between two vocabularies, A and B, over a corpus.

Every A token is linked to every B token in its alignment group. The most common group is an exact match: one token on
each side with identical bytes. These are detected with the `twins` array, which maps each A id to the matching B id,
and counted in a dense vector the size of A's vocabulary. Only the remaining, inexact links are shuffled as id pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.support.arrays import (
    from_blobs,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_offsets,
    sum_by_group,
)
from forecourt.llm.support.blocks import stage
from forecourt.llm.support.memory import release_unused_memory
from forecourt.llm.support.words import chunks
from forecourt.llm.tokenizer_pair import CLOSES, ID_SHIFT, OF_B, TokenizerPair
from forecourt.operators.skew import skew_join

_LOW_32_MASK = (1 << 32) - 1
# Each row holds either a block of aligned texts with its inexact pairs, or one task's vector of exact-match counts.
_BLOCK_SCHEMA = pa.schema(
    {
        "aligned": pa.binary(),
        "pairs": pa.list_(pa.int64()),
        "pair_docs": pa.list_(pa.int64()),
        "twin_docs": pa.list_(pa.int64()),
    }
)
# By default, Parquet would buffer and read 100 of these large rows at a time.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_DOCUMENT_STATS_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint,"
    " groups string"
)


class Alignment(NamedTuple):
    """Per-document statistics and token pair counts returned by `align_tokenizers`."""

    documents: DataFrame
    pairs: DataFrame


class _Links(NamedTuple):
    """Links grouped by word. Keys are A ids or packed pairs (`a_id << 32 | b_id`); weights are occurrence counts."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def align_tokenizers(
    docs: DataFrame, a_file: str, b_file: str, *, block_bytes: int = 2 << 20
) -> Alignment:
    """Align the byte-level BPE in `a_file` with the SentencePiece model in `b_file` on each space-prefixed `text`.

    `pairs` contains every linked (`a_id`, `b_id`) and its pair count, `documents`: the number of documents linking it.
    `documents` has one row per input row, with `doc_id`; the token, group and link counts (`n_a`, `n_b`,
    `n_groups`, `n_links`); `n_best`, the number of links with the highest pair count for their A id, including ties;
    `count_sum`, the sum of pair counts over its links; and `groups`, formatted as `a1,a2|b1;a3|b2,b3`.

    Texts are tokenized once and staged in blocks of `block_bytes`. Each pair shuffles one row per block,
    and only vocabulary-sized vectors are broadcast.

    Special token strings are treated as plain text. Texts that are null, empty or invalid UTF-8, or that do not
    round-trip byte for byte through both tokenizers, get zero counts and no groups. Long texts are not truncated,
    and long groups are linked by distinct id rather than token by token. Every row counts as a document, even with a
    null or duplicate id. Empty input produces no rows. Columns other than `doc_id` and `text` are ignored.
    """
    spark = docs.sparkSession
    file_contents = Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes()
    tokenizers = spark.sparkContext.broadcast({"files": file_contents})
    a_to_b = TokenizerPair(*file_contents).twins
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.try_validate_utf8(F.col("text").cast("string")).alias("text"),
    )
    encoded = texts.mapInArrow(
        partial(_encode, tokenizers, block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
    )
    blocks = stage(
        encoded.withColumn("block", F.monotonically_increasing_id()),
        _LARGE_ROW_PARQUET_OPTIONS,
    )

    block_pairs = blocks.select(
        "block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "pair_docs"))
    )
    inexact_counts = stage(
        block_pairs.groupBy("pair").agg(F.sum("pair_docs").alias("documents"))
    )
    partial_exact_counts = blocks.select(
        F.posexplode("twin_docs").alias("a_id", "documents")
    ).where("documents > 0")
    exact_counts = _to_dense_vector(
        partial_exact_counts.groupBy("a_id").agg(F.sum("documents")), len(a_to_b)
    )
    inexact_pairs = inexact_counts.selectExpr(
        "pair >> 32 AS a_id", f"pair & {_LOW_32_MASK} AS b_id", "documents"
    )
    max_counts = np.maximum(
        exact_counts,
        _to_dense_vector(
            inexact_pairs.groupBy("a_id").agg(F.max("documents")), len(a_to_b)
        ),
    )

    pair_counts = skew_join(
        block_pairs.select("block", "pair"),
        inexact_counts,
        ["pair"],
        spread_by=["block"],
    )
    broadcast_counts = spark.sparkContext.broadcast((exact_counts, max_counts))

    def finalize_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _compute_document_stats(
            _get_tokenizer_pair(tokenizers),
            _deserialize_block(block["aligned"][0]),
            counts.sort_by("pair"),
            *broadcast_counts.value,
        )

    grouped_blocks = blocks.select("block", "aligned").dropna().groupBy("block")
    matched_ids = np.flatnonzero(exact_counts)
    exact_pairs = pa.table(
        {
            "a_id": matched_ids,
            "b_id": a_to_b[matched_ids],
            "documents": exact_counts[matched_ids],
        }
    )
    return Alignment(
        grouped_blocks.cogroup(
            pair_counts.toDF("pair", "asker", "documents").groupBy("asker")
        ).applyInArrow(finalize_block, _DOCUMENT_STATS_SCHEMA),
        inexact_pairs.unionByName(spark.createDataFrame(exact_pairs)),
    )


def _get_tokenizer_pair(tokenizers: Broadcast) -> TokenizerPair:
    """Return the worker's tokenizer pair, stored on the broadcast value so it and its word cache persist across tasks."""
    if "pair" not in tokenizers.value:
        tokenizers.value["pair"] = TokenizerPair(*tokenizers.value["files"])
    release_unused_memory()
    return tokenizers.value["pair"]


def _to_dense_vector(counts: DataFrame, length: int) -> np.ndarray:
    ids, values = (column.to_numpy() for column in counts.toArrow().columns)
    vector = np.zeros(length, np.int64)
    vector[ids] = values
    return vector


def _encode(
    tokenizers: Broadcast, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer_pair = _get_tokenizer_pair(tokenizers)
    exact_counts = np.zeros(len(tokenizer_pair.twins), np.int64)
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in chunks(batch["text"], block_bytes):
            aligned = tokenizer_pair.align(texts)
            exact_links, inexact_links = _links(
                *from_blobs(aligned.values.dictionary, np.int32), tokenizer_pair.twins
            )
            doc_words = _distinct(
                offsets_to_group_ids(aligned.offsets.to_numpy()) << 32
                | aligned.values.indices.to_numpy()
            )
            exact_counts += _document_frequencies(
                exact_links.keys, exact_links.offsets, doc_words, len(exact_counts)
            )
            pairs, inverse = np.unique(inexact_links.keys, return_inverse=True)
            inexact_counts = _document_frequencies(
                inverse, inexact_links.offsets, doc_words, len(pairs)
            )
            serialized = _serialize_block(doc_ids[: len(texts)], aligned)
            doc_ids = doc_ids[len(texts) :]
            yield pa.RecordBatch.from_pylist(
                [{"aligned": serialized, "pairs": pairs, "pair_docs": inexact_counts}],
                _BLOCK_SCHEMA,
            )
        release_unused_memory()
    yield pa.RecordBatch.from_pylist([{"twin_docs": exact_counts}], _BLOCK_SCHEMA)


def _links(
    packed_tokens: np.ndarray, offsets: np.ndarray, a_to_b: np.ndarray
) -> tuple[_Links, _Links]:
    """Return each word's exact-match links, keyed by A id, and inexact links, keyed by packed id pair."""
    ids = (packed_tokens >> ID_SHIFT).astype(np.int64)
    flags = packed_tokens & (OF_B | CLOSES)
    group_offsets = np.concatenate([[0], np.flatnonzero(flags == OF_B | CLOSES) + 1])
    starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    word_ids = offsets_to_group_ids(np.searchsorted(starts, offsets))
    is_exact_group = (sizes == 2) & (a_to_b[ids[starts]] == ids[starts + 1])

    inexact_indices = concat_ranges(starts[~is_exact_group], sizes[~is_exact_group])
    group_ids, a_ids, b_ids, weights = _count_pairs_by_group(
        offsets_to_group_ids(group_offsets)[inexact_indices],
        ids[inexact_indices],
        flags[inexact_indices] >= OF_B,
        len(starts),
    )
    # Exact matches can also occur inside an inexact group. Count them in the vector so each document counts only once.
    is_exact_pair = a_to_b[a_ids] == b_ids
    one_to_one = (
        word_ids[is_exact_group],
        ids[starts[is_exact_group]],
        sizes[is_exact_group] - 1,
    )
    exact_links = zip(
        one_to_one,
        (
            word_ids[group_ids[is_exact_pair]],
            a_ids[is_exact_pair],
            weights[is_exact_pair],
        ),
    )
    return (
        _by_word(*map(np.concatenate, exact_links), len(offsets) - 1),
        _by_word(
            word_ids[group_ids[~is_exact_pair]],
            (a_ids << 32 | b_ids)[~is_exact_pair],
            weights[~is_exact_pair],
            len(offsets) - 1,
        ),
    )


def _count_pairs_by_group(
    group_ids: np.ndarray, ids: np.ndarray, is_b: np.ndarray, num_groups: int
) -> tuple[np.ndarray, ...]:
    """Return each distinct (group, A id, B id) with its number of token pairs."""
    keys = group_ids << 32 | ids
    (a_keys, a_counts), (b_keys, b_counts) = (
        np.unique(keys[mask], return_counts=True) for mask in (~is_b, is_b)
    )
    b_offsets = lengths_to_offsets(np.bincount(b_keys >> 32, minlength=num_groups))
    fanout = np.diff(b_offsets)[a_keys >> 32]
    left = np.repeat(np.arange(len(a_keys)), fanout)
    right = concat_ranges(b_offsets[a_keys >> 32], fanout)
    return (
        a_keys[left] >> 32,
        a_keys[left] & _LOW_32_MASK,
        b_keys[right] & _LOW_32_MASK,
        a_counts[left] * b_counts[right],
    )


def _by_word(
    word_ids: np.ndarray, keys: np.ndarray, weights: np.ndarray, num_words: int
) -> _Links:
    order = np.argsort(word_ids, kind="stable")
    return _Links(
        keys[order],
        weights[order],
        lengths_to_offsets(np.bincount(word_ids, minlength=num_words)),
    )


def _document_frequencies(
    keys: np.ndarray, offsets: np.ndarray, doc_words: np.ndarray, num_keys: int
) -> np.ndarray:
    """Count the documents containing each key below `num_keys`. `doc_words` is packed as `doc_index << 32 | word_id`."""
    word_ids = doc_words & _LOW_32_MASK
    sizes = np.diff(offsets)[word_ids]
    doc_keys = _distinct(
        np.repeat(doc_words - word_ids, sizes)
        | keys[concat_ranges(offsets[word_ids], sizes)]
    )
    return np.bincount(doc_keys & _LOW_32_MASK, minlength=num_keys)


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[find_run_offsets(values)[:-1]]


def _compute_document_stats(
    tokenizer_pair: TokenizerPair,
    block: pa.RecordBatch,
    pair_counts: pa.Table,
    exact_counts: np.ndarray,
    max_counts: np.ndarray,
) -> pa.Table:
    """Compute each statistic once per distinct word in the block, then sum over each document's words."""
    aligned = block["words"]
    packed_tokens, offsets = from_blobs(aligned.values.dictionary, np.int32)
    exact_links, inexact_links = _links(packed_tokens, offsets, tokenizer_pair.twins)
    inexact_counts = pair_counts["documents"].to_numpy()[
        np.searchsorted(pair_counts["pair"].to_numpy(), inexact_links.keys)
    ]
    links_with_counts = [
        (exact_links, exact_counts[exact_links.keys], exact_links.keys),
        (inexact_links, inexact_counts, inexact_links.keys >> 32),
    ]

    flags = packed_tokens & (OF_B | CLOSES)
    word_stats = {
        "n_a": sum_by_group(flags < OF_B, offsets),
        "n_b": sum_by_group(flags >= OF_B, offsets),
        "n_groups": sum_by_group(flags == CLOSES, offsets),
        "n_links": sum(
            sum_by_group(links.weights, links.offsets)
            for links, _, _ in links_with_counts
        ),
        "n_best": sum(
            sum_by_group(links.weights * (counts == max_counts[a_ids]), links.offsets)
            for links, counts, a_ids in links_with_counts
        ),
        "count_sum": sum(
            sum_by_group(links.weights * counts, links.offsets)
            for links, counts, _ in links_with_counts
        ),
    }
    word_ids = aligned.values.indices.to_numpy()
    doc_offsets = aligned.offsets.to_numpy()
    doc_stats = {
        name: sum_by_group(values[word_ids], doc_offsets)
        for name, values in word_stats.items()
    }
    return pa.table(
        {
            "doc_id": block["doc_id"],
            **doc_stats,
            "groups": tokenizer_pair.spell(aligned),
        }
    )


def _serialize_block(doc_ids: pa.Array, aligned: pa.ListArray) -> bytes:
    block = pa.record_batch({"doc_id": doc_ids, "words": aligned})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write(block)
    return sink.getvalue().to_pybytes()


def _deserialize_block(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        serialized.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
