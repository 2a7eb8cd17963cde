"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training sample. The closer the
text is to that language, the fewer phrases it needs. A suffix automaton finds them in one transition per byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import to_structs
from forecourt.llm.support.columns import (
    annotate,
    hash_uniform,
    row_key,
    exclude_documents,
)
from forecourt.llm.support.lanes import Lanes
from forecourt.llm.support.words import LETTERS, normalize_texts
from forecourt.operators.skew import join_summary
from forecourt.runtime.scratch import materialize

UNDETERMINED = "und"
_LETTER = r"\p{L}"
# The lane and warm-up lengths only control how work is split; they do not affect phrase counts.
_STRETCH_BYTES, _RUN_UP_BYTES = 2048, 128
_CHUNK_BYTES = 4 << 20
_SPARE_DOCS = 20


class LanguageAutomaton(NamedTuple):
    """Suffix automaton for a language's training sample, stored as 32-bit (state, byte, next state) triples."""

    name: str
    sample_bytes: int
    edges: bytes


def train_languages(
    labelled_docs: DataFrame,
    *,
    sample_docs: int = 500,
    excerpt_chars: int = 1500,
    sample_bytes: int = 100_000,
    max_model_bytes: int = 512 << 20,
) -> list[LanguageAutomaton]:
    """Build a suffix automaton for each `lang` from a bounded sample of its `text`.

    Samples up to `sample_docs` documents by hash, takes the middle `excerpt_chars` characters of each and
    truncates the result to `sample_bytes`. An automaton uses at most 36 times that size. Raises ValueError if the
    total model size exceeds `max_model_bytes`, which suggests that `lang` does not contain language labels.

    Rows with no label or no letters are skipped, and excerpts are deduplicated. Empty input returns an empty list.
    """
    excerpt_start = (
        F.greatest((F.length("text") - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
    )
    excerpt = F.substring("text", excerpt_start, excerpt_chars)
    excerpts = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(
        F.col("lang").cast("string"),
        hash_uniform("doc_id", excerpt).alias("draw"),
        excerpt.alias("excerpt"),
    )
    # Pre-sample so that only about twice the sample size is shuffled, however many documents a language has.
    with_counts = join_summary(
        excerpts, excerpts.groupBy("lang").count(), ["lang"], spread_by=["draw"]
    )
    presampled = with_counts.filter(
        F.col("draw") * F.col("count") <= 2 * sample_docs + _SPARE_DOCS
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "excerpt")
    )
    sample = presampled.withColumn("place", row_number).filter(
        F.col("place") <= sample_docs
    )

    def build_model(rows: pa.Table) -> pa.Table:
        text = _normalize_letters(pc.unique(rows.sort_by("place")["excerpt"]))[0][
            :sample_bytes
        ].tobytes()
        edges = build_suffix_automaton(text).tobytes()
        return pa.table(
            {"name": rows["lang"][:1], "sample_bytes": [len(text)], "edges": [edges]}
        )

    models = materialize(
        sample.groupBy("lang").applyInArrow(
            build_model, "name string, sample_bytes bigint, edges binary"
        )
    )
    if (
        model_bytes := models.agg(F.sum(F.length("edges"))).first()[0] or 0
    ) > max_model_bytes:
        raise ValueError(
            f"the languages take {model_bytes} bytes; lower sample_bytes or raise max_model_bytes"
        )
    return sorted(LanguageAutomaton(**row) for row in models.toArrow().to_pylist())


def identify_language(docs: DataFrame, languages: list[LanguageAutomaton]) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, computed from the full `text` alone, without a shuffle.

    Each phrase costs log2(sample size) bits. The language with the lowest total cost is predicted, with ties
    broken by name. `bits_per_byte` is its estimated cross-entropy. `score`, from 0 to 1, is its softmax
    probability over the per-language costs, scaled by the expected noise for the text's length. The score falls
    to 0 as the mean phrase length drops from two bytes to one, as it does for unknown scripts. Case, ASCII digits
    and punctuation are ignored.

    Texts that are null, empty or have no letters get `und`, a score of 0 and null `bits_per_byte`, as do all texts
    if `languages` is empty. Rows are classified independently, regardless of ID. Existing columns are preserved
    unless they share a name with an output column. Empty input returns no rows.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        sorted(map(tuple, languages))
    )

    def predict(texts: pa.Array) -> pa.StructArray:
        return _identify_batch(
            texts, [LanguageAutomaton(*language) for language in broadcast_models.value]
        )

    return annotate(
        docs,
        "text",
        predict,
        "lang_pred string, score double, bits_per_byte double",
        _CHUNK_BYTES,
    )


def filter_identified_language(
    docs: DataFrame, languages: list[LanguageAutomaton], min_score: float = 0.5
) -> DataFrame:
    """Keep documents that `identify_language` identifies with a score of at least `min_score`. Rows are unchanged."""
    predictions = identify_language(
        docs.select(row_key().alias("row_key"), "text"), languages
    )
    return exclude_documents(
        docs,
        predictions.filter(
            (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
        ),
    )


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton, whose paths from state 0 are exactly the substrings of `text`."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    triples = [
        (state, byte, target)
        for state, outgoing in enumerate(edges)
        for byte, target in outgoing.items()
    ]
    return np.array(triples, np.int32).reshape(-1, 3)


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, languages: list[LanguageAutomaton]
) -> np.ndarray:
    """Count the greedy longest matches for each language and text. Each unknown byte counts as one phrase.

    Texts are split into lanes for vectorized parsing, and each lane's start state is guessed from a short warm-up.
    If the previous lane ends in a different state, the lane is reparsed from it, so counts match a sequential pass.
    """
    lanes = Lanes(offsets[:-1], offsets[1:], _STRETCH_BYTES)
    steps = [data.take(positions) for positions in lanes.steps()]
    lane_order = np.argsort(lanes.firsts)
    same_text_idx = np.flatnonzero(np.diff(lanes.texts[lane_order]) == 0)
    prev_lanes = lane_order[same_text_idx]
    next_lanes = lane_order[same_text_idx + 1]
    warmup_steps = [
        data.take(lanes.firsts[next_lanes] - lookback)
        for lookback in range(_RUN_UP_BYTES, 0, -1)
    ]
    counts = []
    for language in languages:
        symbols, table, no_match_state = _build_transition_table(
            np.frombuffer(language.edges, np.int32).reshape(-1, 3)
        )
        start_states = np.full(lanes.count, no_match_state)
        start_states[next_lanes] = _parse_lanes(
            warmup_steps, start_states[next_lanes], symbols, table
        )[1]
        phrase_counts, end_states = _parse_lanes(steps, start_states, symbols, table)
        for prev_lane, lane in zip(prev_lanes.tolist(), next_lanes.tolist()):
            if start_states[lane] != end_states[prev_lane]:
                lane_symbols = symbols.take(
                    data[lanes.firsts[lane] :][: lanes.lengths[lane]]
                )
                phrase_counts[lane], end_states[lane] = _parse_single_lane(
                    lane_symbols.tolist(), int(end_states[prev_lane]), memoryview(table)
                )
        counts.append(lanes.totals(phrase_counts))
    return np.array(counts)


def _parse_lanes(
    steps: list[np.ndarray],
    start_states: np.ndarray,
    symbols: np.ndarray,
    table: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of phrases starting in each lane and its end state, as a row offset into `table`."""
    phrase_counts = np.zeros(len(start_states), np.int32)
    states = start_states.copy()
    for step in steps:
        transitions = table.take(states[: len(step)] + symbols.take(step))
        phrase_counts[: len(step)] += transitions & 1
        states[: len(step)] = transitions >> 1
    return phrase_counts, states


def _parse_single_lane(
    symbols: list[int], state: int, table: memoryview
) -> tuple[int, int]:
    phrase_count = 0
    for symbol in symbols:
        transition = table[state + symbol]
        phrase_count = phrase_count + (transition & 1)
        state = transition >> 1
    return phrase_count, state


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the byte-to-column mapping, the flattened transition table and the row offset of a state with no edges.

    Each entry is 2 * the next row offset, plus 1 if the transition starts a new phrase.
    """
    states, edge_bytes, targets = edges.T
    in_alphabet = np.bincount(edge_bytes, minlength=256) > 0
    symbols = np.cumsum(in_alphabet) * in_alphabet
    width = int(in_alphabet.sum()) + 1
    no_match_state = int(targets.max(initial=0)) + 1
    restart_states = np.full(width, no_match_state, np.int32)
    restart_states[symbols[edge_bytes[states == 0]]] = targets[states == 0]
    table = np.tile(2 * width * restart_states + 1, no_match_state + 1)
    table[width * states + symbols[edge_bytes]] = 2 * width * targets
    return symbols, table, width * no_match_state


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return normalize_texts(pc.utf8_lower(texts), LETTERS)


def _identify_batch(
    texts: pa.Array, languages: list[LanguageAutomaton]
) -> pa.StructArray:
    is_scorable = np.asarray(
        pc.match_substring_regex(texts, _LETTER).fill_null(False)
    ) & bool(languages)
    predictions = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    entropies = np.zeros(len(texts))
    if is_scorable.any():
        data, offsets = _normalize_letters(texts.filter(is_scorable))
        lengths = np.diff(offsets)
        bits_per_phrase = np.log2(
            [[max(language.sample_bytes, 256)] for language in languages]
        )
        phrase_counts = count_phrases(data, offsets, languages)
        bits = phrase_counts * bits_per_phrase
        min_bits = bits.min(axis=0)
        match_ratio = (lengths - phrase_counts.min(axis=0)) / (lengths - 1)
        predictions[is_scorable], entropies[is_scorable] = (
            bits.argmin(axis=0),
            min_bits / lengths,
        )
        scores[is_scorable] = np.minimum(2 * match_ratio, 1) / np.exp(
            (min_bits - bits) / np.sqrt(lengths)
        ).sum(axis=0)
    names = pa.array([*(language.name for language in languages), UNDETERMINED])
    return to_structs(
        lang_pred=names.take(predictions),
        score=scores,
        bits_per_byte=pa.array(entropies, mask=~is_scorable),
    )
