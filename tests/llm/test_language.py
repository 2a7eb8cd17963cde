"""Tests for language identification: cross-parsing against naive substring search, and held-out accuracy."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.language import (
    LanguageAutomaton,
    count_phrases,
    identify_language,
    filter_identified_language,
    build_suffix_automaton,
    train_languages,
)
from forecourt.llm.support.arrays import lengths_to_offsets
from tests.comparison import rows_of
from tests.llm.corpus import DOCUMENTS, SYLLABLES, documents, generate_text


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, database=None, derandomize=True)
@given(
    sample=st.text("abc", max_size=60).map(str.encode),
    texts=st.lists(st.text("abcd").map(str.encode), min_size=1),
)
def test_automaton_finds_longest_matches(sample, texts):
    language = LanguageAutomaton(
        "xx", len(sample), build_suffix_automaton(sample).tobytes()
    )
    counts = count_phrases(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        [language],
    )
    assert counts[0].tolist() == [
        reference_phrase_count(text, sample) for text in texts
    ]


def test_matches_are_not_split_in_long_texts():
    rng = random.Random(4)
    sample = generate_text(rng, 4000).encode()
    texts = [
        sample[:20_000],
        b"",
        generate_text(rng, 3000).encode(),
        b"tarix " * 2000,
        sample[5000:] + sample[:9000],
    ]
    language = LanguageAutomaton(
        "xx", len(sample), build_suffix_automaton(sample).tobytes()
    )
    counts = count_phrases(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        [language],
    )
    assert (
        counts[0].tolist() == [reference_phrase_count(text, sample) for text in texts]
        and counts[0, 0] == 1
    )


def test_predictions_match_reference_cross_parse(spark):
    rng = random.Random(3)
    samples = {
        lang: generate_text(rng, size, lang).encode()
        for lang, size in zip(SYLLABLES, (100, 400, 900))
    }
    texts = [
        ", ".join(
            generate_text(rng, rng.randint(1, 300), lang) for lang in SYLLABLES
        ).title()
        for _ in range(30)
    ]
    languages = [
        LanguageAutomaton(lang, len(sample), build_suffix_automaton(sample).tobytes())
        for lang, sample in samples.items()
    ]
    predictions_df = identify_language(documents(spark, enumerate(texts)), languages)
    for text, predicted, bits_per_byte in rows_of(
        predictions_df, "text", "lang_pred", "bits_per_byte"
    ):
        normalized = "".join(
            f"{word} " for word in re.findall(r"\w+", text.lower())
        ).encode()
        bits, lang = min(
            (reference_phrase_count(normalized, sample) * math.log2(len(sample)), lang)
            for lang, sample in samples.items()
        )
        assert (predicted, bits_per_byte) == (
            lang,
            pytest.approx(bits / len(normalized)),
        )


@pytest.fixture(scope="module")
def languages(spark) -> list[LanguageAutomaton]:
    rng = random.Random(5)
    labels = ["aa"] * 60 + ["bb"] * 15 + ["cc"] * 5
    rows = [
        (i, generate_text(rng, 150, lang), lang, None) for i, lang in enumerate(labels)
    ]
    edge_cases = [
        (100, None, "dd", None),
        (101, "123", "dd", None),
        (102, "no label", None, None),
        (None, *rows[0][1:]),
    ]
    return train_languages(
        documents(spark, rows + edge_cases, DOCUMENTS), sample_bytes=20_000
    )


def test_training_caps_sample_size_and_skips_unusable_rows(languages):
    assert [language.name for language in languages] == [
        "aa",
        "bb",
        "cc",
    ] and languages[0].sample_bytes == 20_000


def test_held_out_texts_are_identified(spark, languages):
    rng = random.Random(6)
    rows = [
        (i, generate_text(rng, rng.randint(4, 80), lang), lang, None)
        for i, lang in enumerate([*SYLLABLES] * 100)
    ]
    rows.append(
        (
            300,
            f"{generate_text(rng, 2000)} {generate_text(rng, 40_000, 'cc').upper()}",
            "cc",
            None,
        )
    )
    actual = rows_of(
        identify_language(documents(spark, rows, DOCUMENTS), languages),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        label == predicted and 0.5 < score <= 1 for label, predicted, score in actual
    )


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, languages):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 — ☃"),
        (4, "жыл фэщ"),
        (None, "tarimo kensul"),
        (None, "tarimo kensul"),
    ]
    docs_df = documents(spark, rows)
    actual = rows_of(
        identify_language(docs_df, languages),
        "doc_id",
        "lang_pred",
        "score",
        "bits_per_byte",
    )
    assert actual[:3] == [(doc_id, "und", 0.0, None) for doc_id in (1, 2, 3)]
    filtered_df = filter_identified_language(docs_df, languages)
    assert (
        filtered_df.columns == docs_df.columns
        and rows_of(filtered_df, "doc_id", "text") == rows[-2:]
    )


def test_ties_are_broken_alphabetically(spark, languages):
    tied_languages = [languages[0]._replace(name=name) for name in ("zz", "mm")]
    ((name, score),) = rows_of(
        identify_language(documents(spark, [(1, "tarimo kensul")]), tied_languages),
        "lang_pred",
        "score",
    )
    assert name == "mm" and 0.45 < score <= 0.5


def test_handles_empty_input_and_rejects_oversized_model(spark, languages):
    empty_df = documents(spark, [], DOCUMENTS)
    single_row_df = documents(spark, [(1, "tarimo", "aa", None)], DOCUMENTS)
    assert (
        train_languages(empty_df) == []
        and identify_language(empty_df, languages).count() == 0
    )
    assert rows_of(identify_language(single_row_df, []), "lang_pred") == [("und",)]
    with pytest.raises(ValueError, match="max_model_bytes"):
        train_languages(single_row_df, max_model_bytes=10)
