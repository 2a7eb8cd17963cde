"""Tests for context mixing against a bit-by-bit reference, and for the word model against brute-force counts."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm import context_mixing as model
from forecourt.llm import lm_scoring
from forecourt.llm.lm_scoring import score_texts
from forecourt.llm.support.counts import map_blocks_with_counts
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text

TRAINING_TEXT = generate_text(random.Random(8), 60)


def lockstep_bits(stream: model.ByteStream) -> np.ndarray:
    training = model.to_byte_stream(pa.array([TRAINING_TEXT]))
    predictions = []
    for find_events, orders in model.PREDICTOR_EVENTS:
        (train_events, train_indices), (query_events, query_indices), logits = (
            find_events(training),
            find_events(stream),
            [],
        )
        for order in orders:
            keys, key_indices = np.unique(
                np.concatenate([train_events.keys(order), query_events.keys(order)]),
                return_inverse=True,
            )
            counts = np.bincount(
                key_indices[train_indices[training.starts[0] :]], minlength=len(keys)
            )
            logits.append(
                model.to_logits(keys, counts)[key_indices[len(train_events.history) :]]
            )
        predictions.append((np.column_stack(logits), query_indices))
    return model.compute_code_lengths(predictions, stream)


def iter_bit_contexts(text: str):
    """Yield a word-start flag and a list of (bit, prediction contexts) pairs for each byte."""
    data = (
        b" " * 8
        + b"".join(word + b" " for word in brute_force.split_on_whitespace(text))
        + b"\n"
    )
    for i in range(8, len(data)):
        history, bits = data[i - 8 : i], f"{data[i]:08b}"
        contexts = [
            *(history[-order:] for order in model.CONTEXT_ORDERS),
            history.rpartition(b" ")[2],
        ]
        bit_contexts = [
            (int(bits[n]), [(*context, bits[:n]) for context in enumerate(contexts)])
            for n in range(8)
        ]
        yield history.endswith(b" "), bit_contexts


def plain_bits(text: str, training: Sequence[str] = (TRAINING_TEXT,)) -> float:
    counts = defaultdict(lambda: [model.PRIOR_COUNT] * 2)
    for bit, contexts in (
        event
        for sample in training
        for _, bit_contexts in iter_bit_contexts(sample)
        for event in bit_contexts
    ):
        for context in contexts:
            counts[context][bit] += 1
    weights = defaultdict(lambda: np.array(model.INITIAL_WEIGHTS))
    corrections = np.zeros(model.MAP_LEVELS)
    total = 0.0
    for is_word_start, bit_contexts in iter_bit_contexts(text):
        corrections_snapshot = corrections.copy()
        for bit_index, (bit, contexts) in enumerate(bit_contexts):
            odds = np.array(
                [counts[context][1] / counts[context][0] for context in contexts]
            )
            inputs = (
                np.rint(model.LOGIT_STEPS * np.log(odds)).clip(-127, 127)
                / model.LOGIT_STEPS
            )
            mixed_logit = weights[is_word_start, bit_index] @ inputs
            level = min(int(abs(mixed_logit)), model.MAP_LEVELS - 1)
            soft_sign = np.clip(mixed_logit, -1, 1)
            prob_one = 1 / (
                1 + math.exp(-mixed_logit - soft_sign * corrections_snapshot[level])
            )
            total -= math.log2(prob_one if bit else 1 - prob_one)
            weights[is_word_start, bit_index] += (
                model.MIXER_RATE * (bit - 1 / (1 + math.exp(-mixed_logit))) * inputs
            )
            corrections[level] += model.MAP_RATE * soft_sign * (bit - prob_one)
    return total


def test_vectorized_mixing_matches_bit_by_bit_reference():
    rng = random.Random(9)
    texts = [
        "",
        " A\tb ",
        generate_text(rng, 100),
        generate_text(rng, 30, "bb"),
        TRAINING_TEXT,
    ]
    actual = lockstep_bits(model.to_byte_stream(pa.array(texts)))
    assert actual.tolist() == pytest.approx(list(map(plain_bits, texts)), rel=0.01)


def test_adaptive_state_persists_through_long_text():
    rng = random.Random(12)
    texts = [generate_text(rng, 900, "bb"), generate_text(rng, 5)]
    actual = lockstep_bits(model.to_byte_stream(pa.array(texts)))
    assert actual.tolist() == pytest.approx(list(map(plain_bits, texts)), rel=1e-4)


def test_next_byte_probabilities_sum_to_one():
    prefix = b" " * 8 + b"tari moken sulv"
    data = np.frombuffer(
        b"".join(prefix + bytes([byte]) for byte in range(256)), np.uint8
    )
    starts = np.arange(256) * (len(prefix) + 1) + 8
    ends = starts + len(prefix) - 8
    prefix_bits, total_bits = (
        lockstep_bits(model.ByteStream(data, starts, ends + offset))
        for offset in (0, 1)
    )
    assert (2 ** (prefix_bits - total_bits)).sum() == pytest.approx(1, abs=1e-3)


def test_scores_corpus_with_edge_case_rows(spark):
    rng = random.Random(10)
    fluent_text = generate_text(rng, 300)
    edge_cases = [
        (-1, fluent_text),
        (-2, fluent_text[::-1]),
        (-3, generate_text(rng, 300, "bb")),
        (-4, None),
        (-5, ""),
        (-6, fluent_text.upper()),
    ]
    edge_cases += [
        (-7, generate_text(rng, 20_000)),
        (None, "ta RI"),
        (900, None),
        (901, "É é"),
        (901, "É é"),
        (902, "y" * 9000),
    ]
    docs = [*enumerate(generate_text(rng, 200) for _ in range(200)), *edge_cases]
    scored_df = score_texts(
        documents(spark, docs), F.col("doc_id") < 0, block_bytes=100_000
    )

    base_rows = rows_of(
        scored_df,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    assert_same_rows(
        base_rows,
        brute_force.score_with_word_model(docs, lambda doc_id: (doc_id or 0) < 0),
    )
    bits = dict(rows_of(scored_df, "doc_id", "bits_per_byte"))
    scores = dict(rows_of(scored_df, "doc_id", "score"))
    assert max(bits[-1], bits[-7]) < 1.6 and min(bits[-2], bits[-3]) > 4
    assert scores[-1] == pytest.approx(scores[-6]) and scores[-4] == scores[-5] < 0


def test_context_counts_do_not_collide_across_blocks(spark):
    rng = random.Random(11)
    # Use synthetic random letters so that nearly every higher-order context is unseen.
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz  ", k=500)) for _ in range(41)
    ]
    scored_df = score_texts(
        documents(spark, enumerate(texts)), F.col("doc_id") == 0, block_bytes=4000
    )
    scores = dict(rows_of(scored_df, "doc_id", "score"))
    expected = [-math.log10(2) * plain_bits(text, texts[1:]) for text in texts[:2]]
    assert [scores[0], scores[1]] == pytest.approx(expected, rel=1e-5)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_texts(documents(spark, [(1, "a b")]), F.lit(True))
    assert rows_of(scored_df, "n_bytes", "bits_per_byte", "base_score") == [
        (5, pytest.approx(8), 0)
    ]
    assert score_texts(documents(spark, []), F.lit(False)).count() == 0


class RecordingBlocksStub(list):
    """Stub for the blocks DataFrame that records the functions passed to applyInArrow."""

    def groupBy(self, *_):
        return self

    cogroup = groupBy

    def applyInArrow(self, function, _):
        self.append(function)
        return self


def test_block_scores_are_independent_of_row_order():
    emit_counts, aggregate_counts, score_block = map_blocks_with_counts(
        RecordingBlocksStub(),
        lm_scoring._count_keys,
        lm_scoring._to_model_values,
        lm_scoring._score_block,
        "",
        0,
    )
    texts = ["tari moken", "", "sulva pe", "ri ta sul"]
    block = pa.table(
        {"doc_id": range(4), "text": texts, "held_out": [False] * 4, "block": [0] * 4}
    )
    partial_counts = emit_counts(block)
    model_values = pa.concat_tables(
        aggregate_counts(partial_counts.slice(i, 1)) for i in range(len(partial_counts))
    )
    expected = pytest.approx([plain_bits(text, texts) for text in texts], rel=1e-5)
    for order in permutations(range(4)):
        assert (
            score_block(block.take(list(order)), model_values)
            .sort_by("doc_id")["bits"]
            .to_pylist()
            == expected
        )


def test_trailing_bytes_have_valid_event_indices(monkeypatch):
    stream = model.to_byte_stream(pa.array(["tari moken sulv"]))
    monkeypatch.setattr(
        np, "empty", lambda shape, dtype=float: np.full(shape, 127, dtype)
    )
    events, event_indices = model.word_events(stream._replace(ends=stream.ends - 1))
    assert event_indices.max() < len(events.following)
