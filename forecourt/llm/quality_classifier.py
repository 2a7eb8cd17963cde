"""Document quality classifier: a factorisation machine over word, text structure and metadata features.

Feature interactions let the effect of one feature depend on another. For example, a low ratio of distinct words
is normal in a long text but suggests low quality in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forecourt.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit,
    probabilities,
)
from forecourt.llm.support.arrays import (
    from_blobs,
    mix,
    lengths_to_offsets,
    offsets_to_group_ids,
    sum_by_group,
    to_blobs,
)
from forecourt.llm.support.blocks import stage
from forecourt.llm.support.columns import hash_uniform
from forecourt.llm.support.memory import release_unused_memory
from forecourt.llm.support.words import (
    LETTERS_AND_DIGITS,
    chunks,
    ngram_hashes,
    tokenize_words,
)

# Each character class is measured as a fraction of the text's bytes.
_STOPS = ".,"
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    _STOPS,
    "".join(sorted(set(punctuation) - set(_STOPS))),
    " \t",
    "\n",
)
_PHRASE_WORDS = 3
# One ratio per character class, plus the six statistics from `_word_statistics`.
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
_NUM_KNOTS = 9
_METADATA_SLOTS = 1 << 12
_FIRST_METADATA_SLOT = _NUM_STATISTICS * _NUM_KNOTS
_FIRST_WORD_SLOT = _FIRST_METADATA_SLOT + _METADATA_SLOTS


class QualityModel(NamedTuple):
    """A trained factorisation machine and the names of the metadata columns it uses as features."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    sample_docs: int = 8_000,
    sample_features: int = 4_000_000,
    word_slots: int = 1 << 16,
    rank: int = 8,
    epochs: int = 4,
) -> QualityModel:
    """Train the model on a bounded sample of the documents that have a `quality` label (0 or 1) in `labels`.

    Up to `sample_docs` labelled ids are sampled by hash before any text is read. Features are extracted from the
    full texts on the executors, and the sample is then capped at `sample_features` features in total, at eight
    bytes each. Numeric `metadata` columns are bucketed by order of magnitude and all others are categorical;
    null is a separate category.

    Null ids and null labels are ignored. Multiple labels for an id are averaged, and documents are deduplicated
    by id, keeping the text that sorts first. With no labelled documents, the model scores everything 0.5.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.withColumn("draw", hash_uniform("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(sample_docs)
    )
    inputs = F.struct(
        F.col("text").cast("string").alias("text"),
        _metadata_hashes(docs, metadata).alias("metadata"),
    )
    examples = docs.select("doc_id", inputs.alias("inputs")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = examples.groupBy("doc_id", "draw", "label").agg(
        F.min("inputs").alias("inputs")
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, features in _extract_features(
                batch["text"], batch["metadata"], word_slots
            ):
                packed = {
                    name: to_blobs(getattr(features, name), features.offsets)
                    for name in ("slots", "values")
                }
                passthrough = {
                    name: batch[name][row_slice] for name in ("draw", "label")
                }
                yield pa.record_batch(
                    {**passthrough, "size": np.diff(features.offsets), **packed}
                )

    schema = "draw double, label double, size bigint, slots binary, values binary"
    featurized = stage(
        examples.select("draw", "label", "inputs.*").mapInArrow(
            featurize_batches, schema
        )
    )
    sizes = featurized.select("draw", "size").toArrow().sort_by("draw")
    draws_in_budget = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= sample_features
    ]
    sample = (
        featurized.filter(F.col("draw") <= float(draws_in_budget.max(initial=-1)))
        .toArrow()
        .sort_by("draw")
    )

    (slots, offsets), (values, _) = from_blobs(sample["slots"], np.int32), from_blobs(
        sample["values"], np.float32
    )
    features = SparseRows(slots, values, offsets)
    targets = sample["label"].to_numpy()
    return QualityModel(
        fit(features, targets, _FIRST_WORD_SLOT + word_slots, rank, epochs),
        tuple(metadata),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1 given the full `text` and the metadata columns, without a shuffle.

    Null text is treated as empty and scored on structure and metadata only. Run time is linear in text length,
    and word features are normalised so that they carry no more total weight in a long text than in a short one.
    Rows are scored independently, so duplicate rows get equal scores. An existing `score` column is replaced and
    all other columns are preserved. Empty input produces empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(model.machine))

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        release_unused_memory()
        machine = FactorizationMachine(*broadcast_params.value)
        feature_chunks = _extract_features(
            texts, metadata, len(machine.weights) - _FIRST_WORD_SLOT
        )
        return pa.array(
            np.concatenate(
                [probabilities(machine, features) for _, features in feature_chunks]
            )
        )

    score = score_batch(
        F.col("text").cast("string"), _metadata_hashes(docs, model.metadata)
    )
    # Wrap the UDF in a generator expression so Catalyst does not duplicate the call in downstream filters.
    return docs.withColumn("score", F.explode(F.array(score)))


def _metadata_hashes(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        value = docs[f"`{name}`"]
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return value.cast("string")

    return F.array(
        *[F.xxhash64(F.lit(name), to_category(name)) for name in column_names]
    ).cast("array<bigint>")


def _extract_features(
    texts: pa.Array, metadata: pa.ListArray, word_slots: int
) -> Iterator[tuple[slice, SparseRows]]:
    """Yield (input row slice, sparse features) for each chunk of texts."""
    next_row = 0
    for chunk in chunks(texts):
        row_slice = slice(next_row, next_row + len(chunk))
        next_row = next_row + len(chunk)
        hashes, offsets = tokenize_words(chunk, LETTERS_AND_DIGITS)
        slots, counts, slot_offsets = _count_keys_per_text(
            hashes % word_slots, offsets_to_group_ids(offsets), len(chunk)
        )
        # Square roots of term frequencies give each text's word features unit L2 norm.
        values = np.sqrt(counts / np.diff(offsets)[offsets_to_group_ids(slot_offsets)])

        data, byte_offsets = from_blobs(chunk)
        stats = [
            *_character_class_ratios(data, byte_offsets),
            *_word_statistics(hashes, offsets, counts, slot_offsets, byte_offsets),
        ]
        knot_slots, knot_values = _interpolate_on_knots(np.column_stack(stats))
        categories = metadata[row_slice].flatten().to_numpy().reshape(len(chunk), -1)
        fixed_slots = np.hstack(
            [knot_slots, _FIRST_METADATA_SLOT + categories % _METADATA_SLOTS]
        )
        fixed_values = np.hstack([knot_values, np.ones(categories.shape)])

        num_fixed = fixed_slots.shape[1]
        insert_positions = np.repeat(slot_offsets[:-1], num_fixed)
        yield row_slice, SparseRows(
            np.insert(
                _FIRST_WORD_SLOT + slots.astype(np.int32),
                insert_positions,
                fixed_slots.ravel(),
            ),
            np.insert(
                values.astype(np.float32), insert_positions, fixed_values.ravel()
            ),
            lengths_to_offsets(np.diff(slot_offsets) + num_fixed),
        )


def _count_keys_per_text(
    keys: np.ndarray, text_ids: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct 32-bit keys, their counts, and the per-text offsets into both arrays."""
    pairs, counts = np.unique(
        text_ids.astype(np.uint64) << 32 | keys, return_counts=True
    )
    return (
        pairs.astype(np.uint32),
        counts,
        np.searchsorted(pairs, np.arange(texts + 1, dtype=np.uint64) << 32),
    )


def _character_class_ratios(
    data: np.ndarray, byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each character class's byte ratio per text, square-rooted because most ratios are small."""
    lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        lookup[list(characters.encode())] = class_id
    class_ids = np.frombuffer(data.tobytes().translate(lookup.tobytes()), np.uint8)
    sizes = np.maximum(np.diff(byte_offsets), 1)
    class_positions = (
        np.flatnonzero(class_ids == class_id)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    )
    return [
        np.sqrt(np.diff(np.searchsorted(positions, byte_offsets)) / sizes)
        for positions in class_positions
    ]


def _word_statistics(
    hashes: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    slot_offsets: np.ndarray,
    byte_offsets: np.ndarray,
) -> list[np.ndarray]:
    """Return length, bytes per word, type-token ratio, concentration, singleton and duplicate n-gram ratios (0-1)."""
    num_texts = len(offsets) - 1
    text_ids = offsets_to_group_ids(offsets)
    num_words = np.maximum(np.diff(offsets), 1)
    ngrams = mix(ngram_hashes(hashes, _PHRASE_WORDS)) >> 32
    valid_starts = np.flatnonzero(
        text_ids[: len(ngrams)] == text_ids[_PHRASE_WORDS - 1 :]
    )
    _, ngram_counts, ngram_offsets = _count_keys_per_text(
        ngrams[valid_starts], text_ids[valid_starts], num_texts
    )
    return [
        np.log2(num_words) / 16,
        np.log2(np.diff(byte_offsets) / num_words + 1) / 5,
        np.diff(slot_offsets) / num_words,
        np.sqrt(np.sqrt(sum_by_group(counts * (counts - 1), slot_offsets)) / num_words),
        sum_by_group(counts == 1, slot_offsets) / num_words,
        sum_by_group(ngram_counts - 1, ngram_offsets) / num_words,
    ]


def _interpolate_on_knots(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode each statistic as weights on its two nearest evenly spaced knots, so its effect can be non-linear."""
    positions = np.clip(stats, 0, 1) * (_NUM_KNOTS - 1)
    lower = np.minimum(positions.astype(np.int64), _NUM_KNOTS - 2)
    slots = lower + _NUM_KNOTS * np.arange(_NUM_STATISTICS)
    return np.hstack([slots, slots + 1]), np.hstack(
        [lower + 1 - positions, positions - lower]
    )
