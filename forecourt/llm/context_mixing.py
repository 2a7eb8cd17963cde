"""A PAQ-style bitwise context-mixing language model (Mahoney, 2005), vectorized across texts.

Each predictor counts next-byte frequencies per context hash and uses them to estimate the odds of the next bit.
A mixer computes a weighted sum of their log-odds, with weights selected by a gate and updated by gradient descent
after every byte. An adaptive probability map then calibrates the result for each confidence level.

All log-odds are signed in favour of the observed bit. The model is symmetric in that sign, so it
is still a proper distribution, and one table lookup covers eight bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.support.arrays import (
    from_blobs,
    mix,
    lengths_to_offsets,
    iter_group_batches,
    find_run_offsets,
    to_blobs,
)
from forecourt.llm.support.lanes import Lanes
from forecourt.llm.support.numbering import partially_deduplicate
from forecourt.llm.support.words import (
    NON_BLANKS,
    SPACE,
    chunks,
    sliding_8byte_view,
    normalize_texts,
)

# The contexts are the last 1, 3 and 5 bytes, plus the current word (up to its last 8 bytes).
CONTEXT_ORDERS = (1, 3, 5)
INITIAL_WEIGHTS = (0.05, 0.25, 0.2, 0.55)
NUM_PREDICTORS = len(INITIAL_WEIGHTS)
MIXER_RATE, MAP_RATE, MAP_LEVELS = 0.01, 0.02, 8
PRIOR_COUNT, LOGIT_STEPS = 0.2, 16

_HISTORY_BYTES = 8
# Chosen so that the smallest probabilities can be multiplied over a whole stride without underflow.
_WORST_LOGIT, _STRIDE = 60, 8
_BYTE_LSB_MASK = 0x0101010101010101
# These sizes keep the working arrays in the CPU cache. They do not affect results.
_SLICE_BYTES = 8 << 10
_PART_BYTES = 1 << 20
_MOST_LANES = 1200

# One per `PREDICTOR_EVENTS` entry: an (event, predictor) table of `to_logits` values, and each byte's event index.
Prediction = tuple[np.ndarray, np.ndarray]


class ByteStream(NamedTuple):
    """Normalized model input: lower-cased words, each followed by a space, with a newline ending each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Events(NamedTuple):
    """Target bytes (`following`), each with an eight-byte `history` whose most recent byte is least significant."""

    history: np.ndarray
    following: np.ndarray

    def keys(self, order: int | None) -> np.ndarray:
        """Return each event's key for one predictor: a 56-bit context hash followed by the target byte."""
        keys = np.empty_like(self.history)
        for start in range(0, len(keys), _SLICE_BYTES):
            batch = slice(start, start + _SLICE_BYTES)
            keys[batch] = (
                mix(_extract_contexts(self.history[batch], order)) << 8
                | self.following[batch]
            )
        return keys


def to_byte_stream(texts: pa.Array | pa.ChunkedArray) -> ByteStream:
    """Build a byte stream. Each text is left-padded with spaces, which are not predicted, to isolate its context."""
    words = pa.chunked_array(
        [to_blobs(*normalize_texts(chunk, NON_BLANKS)) for chunk in chunks(texts)],
        pa.binary(),
    )
    data, offsets = from_blobs(
        pc.binary_join_element_wise(b" " * _HISTORY_BYTES, words, b"\n", b"")
    )
    return ByteStream(data, offsets[:-1] + _HISTORY_BYTES, offsets[1:])


def gram_events(stream: ByteStream) -> tuple[Events, np.ndarray]:
    """Return the n-gram events for the `CONTEXT_ORDERS` predictors, and the event index of each stream byte."""
    unused_bits = 8 * (7 - max(CONTEXT_ORDERS))
    grams, event_indices = partially_deduplicate(
        sliding_8byte_view(np.concatenate([np.full(7, SPACE, np.uint8), stream.data])),
        unused_bits,
    )
    swapped_grams = (grams << unused_bits).view(">u8").astype(np.uint64)
    return Events(swapped_grams >> 8, swapped_grams.astype(np.uint8)), event_indices


def word_events(stream: ByteStream) -> tuple[Events, np.ndarray]:
    """Return the word predictor's events (the bytes of the distinct words), and the event index of each stream byte."""
    data = stream.data
    bounds = [
        (stream.starts[start] - _HISTORY_BYTES, stream.ends[end - 1])
        for start, end in _parts(stream)
    ]

    def split_words(batch: np.ndarray) -> pa.BinaryArray:
        return to_blobs(
            batch,
            np.concatenate(
                [[0], np.flatnonzero(batch[:-1] == SPACE) + 1, [len(batch)]]
            ),
        )

    vocabulary, word_id_batches = _dictionary_encode(
        split_words(data[start:end]) for start, end in bounds
    )
    vocab_bytes, offsets = from_blobs(
        pc.binary_join_element_wise(b" ", vocabulary, b"")
    )
    event_indices = np.zeros(len(data), np.int32)
    lengths = np.diff(offsets) - 1
    ends = offsets[1:].astype(np.int32)
    for (start, end), word_ids in zip(bounds, word_id_batches):
        word_lengths = lengths.take(word_ids)
        shifts = ends.take(word_ids) - word_lengths.cumsum(dtype=np.int32)
        np.add(
            np.repeat(shifts, word_lengths),
            np.arange(end - start, dtype=np.int32),
            out=event_indices[start:end],
        )
    padded = np.concatenate([np.full(_HISTORY_BYTES, SPACE, np.uint8), vocab_bytes])
    return (
        Events(sliding_8byte_view(padded, ">u8")[:-1].astype(np.uint64), vocab_bytes),
        event_indices,
    )


# Each event extractor, paired with the context orders of the predictors that share its events.
PREDICTOR_EVENTS = ((gram_events, CONTEXT_ORDERS), (word_events, (None,)))


def to_logits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the per-bit log-odds of each key's byte: eight int8s in steps of 1 / `LOGIT_STEPS`, packed in an int64.

    The keys must be sorted and distinct, and include all counted keys of their contexts.
    """
    logits = np.empty((len(keys), 8), np.int8)
    cumulative_counts = lengths_to_offsets(counts)

    def count_by_prefix(ignored_bits: int) -> np.ndarray:
        offsets = find_run_offsets(keys >> ignored_bits)
        return np.repeat(np.diff(cumulative_counts[offsets]), np.diff(offsets))

    total_counts = count_by_prefix(8)
    for bit in range(8):
        match_counts = count_by_prefix(7 - bit)
        odds = (match_counts + PRIOR_COUNT) / (
            total_counts - match_counts + PRIOR_COUNT
        )
        logits[:, bit] = np.rint(LOGIT_STEPS * np.log(odds)).clip(-127, 127)
        total_counts = match_counts
    return logits.view(np.int64).ravel()


def compute_code_lengths(
    predictions: Sequence[Prediction], stream: ByteStream
) -> np.ndarray:
    """Return each text's code length in bits. The mixer and map are reset for each text and adapt throughout it."""
    bits = np.empty(len(stream.starts))
    length_order = np.argsort(stream.starts - stream.ends)
    for text_indices in np.array_split(
        length_order, len(length_order) // _MOST_LANES + 1
    ):
        bits[text_indices] = _compute_lane_code_lengths(
            predictions,
            stream.data,
            Lanes(stream.starts[text_indices], stream.ends[text_indices]),
        )
    return bits


def _parts(stream: ByteStream) -> Iterator[tuple[int, int]]:
    return iter_group_batches(np.concatenate([[0], stream.ends]), _PART_BYTES)


def _dictionary_encode(
    batches: Iterable[pa.Array],
) -> tuple[pa.Array, Iterator[np.ndarray]]:
    """Return a shared dictionary and each batch's indices. Encodes per batch because small hash tables are faster."""
    encoded = [batch.dictionary_encode() for batch in batches]
    merged = pa.chunked_array(
        [batch.dictionary for batch in encoded]
    ).dictionary_encode()
    remapped_indices = (
        chunk.indices.take(encoded.pop(0).indices).to_numpy() for chunk in merged.chunks
    )
    return merged.chunks[-1].dictionary, remapped_indices


def _compute_lane_code_lengths(
    predictions: Sequence[Prediction], data: np.ndarray, lanes: Lanes
) -> np.ndarray:
    """Return each lane's code length in bits.

    Only the adaptive steps run byte by byte. Positions past a lane's end within a stride are computed but masked out.
    """
    mixer = _Mixer(lanes.count)
    confidence_map = _ConfidenceMap(lanes.count)
    nats = np.zeros(8 * lanes.count)
    for positions, padding_mask in lanes.strides(_STRIDE):
        logits = np.empty((_STRIDE, NUM_PREDICTORS, len(positions)), np.int64)
        gathered_logits = [
            table.take(event_indices.take(positions, mode="clip").T, axis=0)
            for table, event_indices in predictions
        ]
        np.concatenate(
            [part.transpose(0, 2, 1) for part in gathered_logits], axis=1, out=logits
        )
        gates = mixer.gates(data.take(positions - 1, mode="clip").T == SPACE)
        probs = np.empty((_STRIDE, 8 * len(positions)), np.float32)
        for inputs, weight_rows, step_probs in zip(logits.view(np.int8), gates, probs):
            confidence_map.refine(
                mixer.mix(inputs.astype(np.float32), weight_rows), step_probs
            )
        probs.reshape(_STRIDE, -1, 8)[padding_mask.T] = 1
        nats[: probs.shape[1]] -= np.log(probs.prod(axis=0, dtype=np.float64))
    return lanes.totals(nats.reshape(-1, 8).sum(axis=1)) / math.log(2)


def _extract_contexts(history: np.ndarray, order: int | None) -> np.ndarray:
    """Return the last `order` bytes, or the current word if `order` is None.

    `history` holds the last eight bytes, with the most recent as the least significant.
    """
    if order:
        return history & 256**order - 1
    # The lowest set bit of `space_mask` marks the most recent space byte.
    xored = history ^ SPACE * _BYTE_LSB_MASK
    space_mask = (xored - _BYTE_LSB_MASK) & ~xored & 0x80 * _BYTE_LSB_MASK
    return history & (space_mask ^ (space_mask - 1))


def _scaled_complement_probability(
    logits: np.ndarray, scale: float = 1, out: np.ndarray | None = None
) -> np.ndarray:
    """Return `scale * (1 - sigmoid(logits))`."""
    odds = np.exp(
        np.minimum(logits, _WORST_LOGIT) if logits.max() > _WORST_LOGIT else logits,
        out=out,
    )
    odds += 1
    return np.divide(scale, odds, out=odds)


class _Mixer:
    """A logistic mixer with per-lane weights, gated by bit position and by whether the byte starts a word."""

    def __init__(self, num_lanes: int):
        weights = np.repeat(
            np.float32(INITIAL_WEIGHTS) / LOGIT_STEPS, 2 * 8 * num_lanes
        )
        # View a byte's eight weights as one element, so they are gathered and scattered together.
        self._weights = weights.view("V32")
        self._rows = 2 * np.arange(NUM_PREDICTORS * num_lanes).reshape(
            NUM_PREDICTORS, num_lanes
        )

    def gates(self, is_word_start: np.ndarray) -> np.ndarray:
        """Return the weight row indices for the active lanes at each step."""
        return np.add(
            self._rows[:, : is_word_start.shape[1]],
            is_word_start[:, None].astype(np.intp),
            order="C",
        )

    def mix(self, inputs: np.ndarray, weight_rows: np.ndarray) -> np.ndarray:
        """Compute the mixed log-odds of the eight bits in each active lane, then update the weights."""
        packed_weights = self._weights.take(weight_rows, mode="wrap")
        weights = packed_weights.view(np.float32)
        mixed_logits = np.einsum("pb,pb->b", weights, inputs)
        inputs *= _scaled_complement_probability(
            mixed_logits, MIXER_RATE / LOGIT_STEPS**2
        )
        weights += inputs
        self._weights.put(weight_rows, packed_weights, mode="wrap")
        return mixed_logits


class _ConfidenceMap:
    """An adaptive probability map that corrects mixer overconfidence per lane and confidence level."""

    def __init__(self, num_lanes: int):
        self._corrections = np.zeros(MAP_LEVELS * num_lanes, np.float32)
        self._firsts = np.repeat(MAP_LEVELS * np.arange(num_lanes), 8)
        # NumPy compares two arrays several times faster than an array and a scalar.
        self._limits = np.repeat(
            np.float32([[MAP_LEVELS - 1], [1], [-1]]), 8 * num_lanes, axis=1
        )

    def refine(self, mixed_logits: np.ndarray, probs: np.ndarray) -> None:
        """Write the calibrated probability of each bit to `probs`, then update the corrections."""
        max_level, upper, lower = self._limits[:, : len(mixed_logits)]
        buffer = np.abs(mixed_logits)
        levels = np.minimum(buffer, max_level, out=buffer).astype(np.intp)
        levels += self._firsts[: len(mixed_logits)]
        direction = np.maximum(
            np.minimum(mixed_logits, upper, out=buffer), lower, out=buffer
        )
        negated_logits = self._corrections.take(levels, mode="wrap")
        negated_logits *= direction
        negated_logits -= mixed_logits
        _scaled_complement_probability(negated_logits, out=probs)
        direction *= MAP_RATE
        direction *= np.subtract(probs, 1, out=negated_logits)
        np.add.at(self._corrections, levels, direction)
