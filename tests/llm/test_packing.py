"""Tests for sequence packing: Karmarkar-Karp differencing against a reference, and token round trips."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from forecourt.llm.packing import (
    partition_by_differencing,
    pack_sequences,
    plan_windows,
)
from tests.comparison import rows_of
from tests.llm.corpus import documents, generate_text


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_differencing(sizes: list[int], num_bins: int) -> list[int]:
    partitions = [[size] + [0] * (num_bins - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        first, second = partitions.pop(), partitions.pop()
        partitions.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    return sorted(partitions[0])


@pytest.mark.parametrize("ways", [1, 2, 3, 7, 20])
def test_differencing_matches_reference(ways):
    sizes = random.Random(ways).sample(range(1, 10**9), 60)
    assert sorted(
        np.bincount(partition_by_differencing(np.array(sizes), ways), sizes)
    ) == reference_differencing(sizes, ways)


def test_window_count_increases_when_capacity_is_exceeded():
    # Differencing produces a 14/16 split, although the optimal split is 15/15.
    pieces = plan_windows(np.array([8, 7, 6, 5, 4]), capacity=15)
    assert len(pieces.docs) == 5 and sorted(
        np.bincount(pieces.windows, pieces.lengths)
    ) == [8, 11, 11]


@pytest.mark.parametrize("size", [2049, 1400, 3000])
def test_hard_to_pack_remainders_are_split_and_assigned_by_differencing(size):
    pieces = plan_windows(np.full(300, size), capacity=4096)
    num_windows = pieces.windows.max() + 1
    assert (
        pieces.windows.tolist()
        == partition_by_differencing(pieces.lengths, num_windows).tolist()
    )
    assert (
        np.bincount(pieces.windows, pieces.lengths).max() <= 4096
        and 300 * size > 0.975 * 4096 * num_windows
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    sizes=st.lists(st.integers(1, 200) | st.just(33), min_size=1, max_size=80),
    padding=st.sampled_from([0, 0.05]),
)
def test_every_token_is_packed_once_within_capacity_and_padding_limits(sizes, padding):
    pieces = plan_windows(np.array(sizes), 64, padding)
    packed_tokens = [
        (doc, i)
        for doc, start, length, _ in zip(*pieces)
        for i in range(start, start + length)
    ]
    assert sorted(packed_tokens) == [
        (doc, i) for doc, size in enumerate(sizes) for i in range(size)
    ]
    loads = np.bincount(pieces.windows, pieces.lengths)
    assert loads.max() <= 64 and len(loads) <= math.ceil(
        math.ceil(sum(sizes) / 64) * (1 + padding)
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        " \n ",
        "ΟΔΟΣ é ́x it's 12,5 <|endoftext|>日本語",
        "z" * 3000,
        generate_text(rng, 20_000),
    ]
    texts = dict(
        enumerate(
            edge_cases
            + [generate_text(rng, rng.randint(1, 60), "bb") for _ in range(300)]
            + ["same"] * 3
        )
    )
    texts[None] = "a row without an id"
    options = {"end_id": 2, "capacity": 256, "by_word": by_word, "pool_bytes": 50_000}
    sequences = rows_of(
        pack_sequences(documents(spark, texts.items()), tokenizer_file(name), **options)
    )

    pieces_by_doc = defaultdict(dict)
    for _, n_tokens, data, pieces in sequences:
        ids, offset = np.frombuffer(data, "<u4").tolist(), 0
        for piece in pieces:
            assert piece["offset"] == offset
            pieces_by_doc[piece["doc_id"], piece["doc_tokens"]][piece["start"]] = ids[
                offset : offset + piece["length"]
            ]
            offset += piece["length"]
        assert offset == n_tokens == len(ids) <= 256
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in texts.items():
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [
            token_id
            for _, ids in sorted(pieces_by_doc[doc_id, len(expected)].items())
            for token_id in ids
        ] == expected
    assert len({sequence[0] for sequence in sequences}) == len(sequences)

    reordered_df = documents(spark, reversed(texts.items())).repartition(5)
    assert (
        rows_of(pack_sequences(reordered_df, tokenizer_file(name), **options))
        == sequences
    )


@pytest.mark.parametrize(
    "variant", ["as published", "no normalizer", "an added word", "short pieces"]
)
def test_per_word_tokenization_matches_full_text_tokenization(spark, tmp_path, variant):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    path = str(tmp_path / "tokenizer.json")
    if variant == "no normalizer":
        tokenizer.normalizer = None
    elif variant == "an added word":
        tokenizer.add_tokens(["ell"])
    elif variant == "short pieces":
        three_letter_splitter = pre_tokenizers.Split(Regex("[a-z]{3}"), "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Whitespace(), three_letter_splitter]
        )
    tokenizer.save(path)
    docs_df = documents(
        spark,
        enumerate(
            ["Hello, yellow camelCase WORLD.", "", ".it's naïve 4x4", "q" * 5000, "a"]
        ),
    )
    per_word_rows, full_text_rows = (
        rows_of(pack_sequences(docs_df, path, end_id=2, by_word=by_word))
        for by_word in (True, False)
    )
    assert per_word_rows == full_text_rows


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    (sequence,) = pack_sequences(
        documents(spark, [(1, None)] * 2), tokenizer_file(), end_id=2, by_word=True
    ).collect()
    assert [(piece.doc_id, piece.offset) for piece in sequence.pieces] == [
        (1, 0),
        (1, 1),
    ]
    assert pack_sequences(documents(spark, []), tokenizer_file(), end_id=2).count() == 0
