"""Detect licence statements with a paragraph classifier and confirm its predictions by template matching."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.license_texts import (
    NOTICE_SUFFIXES,
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    TEMPLATES,
    UNLISTED_LICENSE_TEMPLATES,
)
from forecourt.llm.support.arrays import (
    from_blobs,
    offsets_to_group_ids,
    find_run_offsets,
    to_blobs,
    to_lists,
    to_structs,
)
from forecourt.llm.support.columns import annotate, hash_uniform
from forecourt.llm.support.words import LETTERS_AND_DIGITS, ngram_hashes, tokenize_words

UNKNOWN = "unknown"
_FINDINGS_SCHEMA = "findings array<struct<paragraph: bigint, family: string, probability: double, similarity: double>>"
_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
_RANKING_FIELDS = ("similarity", "probability", "family")
_VARIANTS, _LEAST_EXCERPT_WORDS = 40, 10
_EPOCHS, _LEARNING_RATE, _PENALTY = 60, 0.5, 0.02
_NAME = re.compile(r"\[(.*)\]")
# Matches a negation preceding a licence name, in text normalized by `_plain`.
_NEGATION = (
    " (?:not|never|no longer|isn t|nor)(?: licensed| released| distributed| available| covered)? (?:under|by)"
    "(?: the terms of)?(?: the| a)?(?: gnu| creative commons)?"
)


class Features(NamedTuple):
    """A sparse binary paragraph-by-n-gram matrix in coordinate (COO) format, sorted by paragraph."""

    paragraphs: np.ndarray
    ngrams: np.ndarray
    count: int


class LicenseModel(NamedTuple):
    """A multinomial logistic regression over word unigrams and bigrams. Class 0 is `unknown`."""

    families: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: Mapping[str, Sequence[str]]

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the calibrated class probabilities for each paragraph."""
        return _softmax(
            _sparse_matmul(_extract_features(paragraphs, self.vocabulary), self.weights)
            + self.bias
        )


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    sample_docs: int = 500,
    excerpt_chars: int = 1000,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on augmented templates, using corpus text as negative (`unknown`) examples.

    Negatives come from the first `excerpt_chars` characters of up to `sample_docs` hash-sampled documents,
    excluding paragraphs that match a template. Templates are augmented by rewording, cropping, word dropout and
    adding surrounding text. Notices for licences outside the known families are also labelled `unknown`.

    The temperature and the `unknown` logit offset are calibrated on examples held out from an initial fit: a third
    of the notices that share a licence name with another notice, and a third of the `unknown` examples. Null texts
    are skipped. If `docs` is empty, only the built-in sentences are used as negatives.
    """
    excerpt = F.substring("text", 1, excerpt_chars)
    excerpts = docs.select(
        hash_uniform("doc_id", excerpt).alias("draw"), excerpt.alias("excerpt")
    ).dropna()
    candidates = excerpts.filter(F.col("draw") * docs.count() <= 2 * sample_docs)
    sample = candidates.orderBy("draw", "excerpt").limit(sample_docs).collect()
    return fit_license_model(
        [line for row in sample for line in row["excerpt"].split("\n")], templates, seed
    )


def fit_license_model(
    lines: Sequence[str], templates: Mapping[str, Sequence[str]], seed: int
) -> LicenseModel:
    """Fit the model described in `train_license_model` from in-memory lines of corpus text."""
    matcher = _TemplateMatcher(templates)
    negatives = [line for line in lines if not matcher.resembles_any(_plain(line), 0.6)]

    rng = random.Random(seed)
    examples = [
        (paragraph, 0, i % 3 == 1)
        for i, paragraph in enumerate(negatives + [""] * _VARIANTS)
    ]
    base_examples = [
        (
            text,
            label,
            i % 3 == 1
            and (
                label == 0 or _NAME.findall(text) == (_NAME.findall(texts[0]) or None)
            ),
        )
        for label, texts in enumerate(
            [
                HARD_NEGATIVES
                + UNLISTED_LICENSE_TEMPLATES
                + NOTICE_PREFIXES
                + NOTICE_SUFFIXES,
                *templates.values(),
            ]
        )
        for i, text in enumerate(texts)
    ]
    for text, label, held_out in base_examples:
        notices = [
            other
            for other, _, other_held_out in base_examples
            if other_held_out == held_out and _NAME.search(other)
        ]
        variants = (
            _generate_variant(text, notices or [text], negatives or HARD_NEGATIVES, rng)
            for _ in range(_VARIANTS)
        )
        examples += [(variant, label, held_out) for variant in variants]
    texts, labels, holdout_mask = pa.array([text for text, _, _ in examples]), *map(
        np.array, list(zip(*examples))[1:]
    )

    # Exclude unlisted licence names from the vocabulary so that they represent any out-of-vocabulary name.
    vocabulary_texts = [
        text if label else _NAME.sub("", text) for text, label, _ in base_examples
    ]
    words = tokenize_words(pa.array(vocabulary_texts), LETTERS_AND_DIGITS)
    vocabulary = np.unique(
        np.concatenate([words.hashes, ngram_hashes(words.hashes, 2)])
    )
    shape = len(vocabulary), len(templates) + 1
    weights, bias = _fit(
        _extract_features(texts.filter(~holdout_mask), vocabulary),
        labels[~holdout_mask],
        *shape,
    )
    scale, shift = _calibrate(
        _sparse_matmul(
            _extract_features(texts.filter(holdout_mask), vocabulary), weights
        )
        + bias,
        labels[holdout_mask],
    )
    weights, bias = _fit(_extract_features(texts, vocabulary), labels, *shape)
    return LicenseModel(
        [UNKNOWN, *templates],
        vocabulary,
        scale * weights,
        scale * bias + shift,
        templates,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, *, min_similarity: float = 0.6
) -> DataFrame:
    """Classify each paragraph of `text` and add three result columns, without a shuffle.

    A paragraph ends at a blank line or a line that ends a sentence. Negated licence names ("not licensed under")
    are ignored. Once a family is confirmed, its matching text is removed and the paragraph is reclassified, so
    every licence in a multi-licence statement is detected.

    - `findings`: the paragraphs (zero-indexed) whose predicted class is a licence family, with its `probability`
      and their `similarity` to its closest template. Similarity is the fraction of the template's word bigrams
      found in the paragraph, or the reverse if that is higher and the paragraph is long enough to be an excerpt.
      A notice template scores 0 if its licence name is missing from the paragraph.
    - `licenses`: the sorted, distinct families confirmed by a similarity of at least `min_similarity`.
    - `license`: the top confirmed family by similarity, then probability, then name, or `unknown` if there is none.

    Null and empty texts have no findings, and long texts are not truncated. Rows are processed independently, so
    duplicates and null ids are preserved. Existing columns with these three names are overwritten; all others pass
    through. Empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        paragraphs = split_paragraphs(texts)
        detections = sorted(
            _detect_licenses(paragraphs.values, model, min_similarity),
            key=lambda finding: finding[0],
        )
        batch_indices = np.array([finding[0] for finding in detections], np.int64)
        offsets = paragraphs.offsets.to_numpy()
        indices_in_doc = (
            batch_indices - offsets[offsets_to_group_ids(offsets)[batch_indices]]
        ).tolist()
        findings = pa.array(
            [
                (index, *finding[1:])
                for index, finding in zip(indices_in_doc, detections)
            ],
            _FINDING_TYPE,
        )
        return to_structs(
            findings=to_lists(findings, np.searchsorted(batch_indices, offsets))
        )

    confirmed = F.filter(
        "findings", lambda finding: finding["similarity"] >= min_similarity
    )
    ranking_keys = F.transform(
        confirmed,
        lambda finding: F.struct(
            *[finding[name].alias(name) for name in _RANKING_FIELDS]
        ),
    )
    return annotate(docs, "text", scan_batch, _FINDINGS_SCHEMA).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(confirmed["family"])),
            "license": F.coalesce(F.array_max(ranking_keys)["family"], F.lit(UNKNOWN)),
        }
    )


def split_paragraphs(texts: pa.Array) -> pa.ListArray:
    """Split each text after every line that is blank or ends a sentence. Null and empty texts have no paragraphs."""
    data, offsets = from_blobs(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    line_ends = newlines - (data.take(newlines - 1, mode="clip") == ord("\r"))
    boundaries = np.union1d(
        offsets,
        newlines[np.isin(data.take(line_ends - 1, mode="clip"), list(b".!?\n"))] + 1,
    )
    return to_lists(
        to_blobs(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def _detect_licenses(
    paragraphs: pa.Array, model: LicenseModel, min_similarity: float
) -> Iterator[tuple]:
    """Yield (paragraph index, family, probability, similarity) for each detected licence family."""
    matcher = _TemplateMatcher(model.templates)
    candidate_indices = np.flatnonzero(model.probabilities(paragraphs).argmax(axis=1))
    texts = map(_plain, paragraphs.take(candidate_indices).to_pylist())
    pending = [
        (index, matcher.without_denied(text), ())
        for index, text in zip(candidate_indices.tolist(), texts)
    ]
    while pending:
        predictions, pending = (
            zip(
                pending, model.probabilities(pa.array([text for _, text, _ in pending]))
            ),
            [],
        )
        for (index, text, confirmed), probabilities in predictions:
            family = model.families[probabilities.argmax()]
            if family in (UNKNOWN, *confirmed):
                continue
            similarity = matcher.similarity(text, family)
            if similarity >= min_similarity:
                pending.append(
                    (index, matcher.struck_out(text, family), (*confirmed, family))
                )
            if similarity >= min_similarity or not confirmed:
                yield index, family, probabilities.max(), similarity


class _TemplateMatcher:
    """Matches text normalized by `_plain` against preprocessed licence templates."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self._templates = {
            family: [
                (_plain("".join(_NAME.findall(text))), _word_bigrams(_plain(text)))
                for text in texts
            ]
            for family, texts in templates.items()
        }
        # Try the longest names first so that CC BY-NC-ND does not match as CC BY-NC or CC BY.
        names = sorted(
            {
                name
                for entries in self._templates.values()
                for name, _ in entries
                if name
            },
            key=len,
            reverse=True,
        )
        name_pattern = f"(?:{'|'.join(map(re.escape, names))})(?!\\S)"
        self._names = re.compile(name_pattern)
        self._denied = re.compile(_NEGATION + name_pattern)

    def without_denied(self, text: str) -> str:
        return self._denied.sub("", text)

    def resembles_any(self, text: str, least: float) -> bool:
        bigrams = _word_bigrams(text)
        return any(
            _bigram_overlap(bigrams, template) >= least
            for entries in self._templates.values()
            for _, template in entries
        )

    def similarity(self, text: str, family: str) -> float:
        bigrams = _word_bigrams(text)
        names = {"", *self._names.findall(text)}
        return max(
            (
                _bigram_overlap(bigrams, template)
                for name, template in self._templates[family]
                if name in names
            ),
            default=0,
        )

    def struck_out(self, text: str, family: str) -> str:
        """Remove the family's licence names and any words matching its clauses from the text."""
        names = {name for name, _ in self._templates[family]}
        text = self._names.sub(
            lambda match: "" if match[0] in names else match[0], text
        )
        bigrams, words = _word_bigrams(text), text.split()
        clause_bigrams = set().union(
            *[
                template
                for name, template in self._templates[family]
                if not name and _bigram_overlap(bigrams, template) > 0.5
            ]
        )
        drop_indices = {
            i + offset
            for i, bigram in enumerate(pairwise(words))
            if bigram in clause_bigrams
            for offset in (0, 1)
        }
        return "".join(
            f" {word}" for i, word in enumerate(words) if i not in drop_indices
        )


def _plain(text: str) -> str:
    """Normalize text to lowercase words, each prefixed with a space."""
    words = (
        text.encode()
        .translate(LETTERS_AND_DIGITS)
        .replace(b"licence", b"license")
        .split()
    )
    return b" ".join([b"", *words]).decode()


def _word_bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(text.split()))


def _bigram_overlap(bigrams: set, template: set) -> float:
    return len(bigrams & template) / max(
        min(len(template), max(len(bigrams), _LEAST_EXCERPT_WORDS)), 1
    )


def _generate_variant(
    template: str, notices: Sequence[str], negatives: Sequence[str], rng: random.Random
) -> str:
    """Augment a template. Half of a notice's variants use another notice's wording, so only the name is predictive."""
    if (name_match := _NAME.search(template)) and rng.random() < 0.5:
        template = _NAME.sub(lambda _: name_match[0], rng.choice(notices))
    words = template.split()
    if not name_match and len(words) > 1.5 * _LEAST_EXCERPT_WORDS:
        start = rng.randrange(len(words) - _LEAST_EXCERPT_WORDS)
        words = words[start : rng.randint(start + _LEAST_EXCERPT_WORDS, len(words))]
    # Exempt capitalized words from dropout, since a notice cannot be classified without its licence name.
    words = [
        word
        for word in words
        if len(words) < 4 or not word.islower() or rng.random() > 0.1
    ]
    # Also use `unknown` text as context for positive examples, or its learned weights would outweigh the licence's.
    prefix = rng.choice(
        rng.choice(
            [
                [""],
                [""],
                NOTICE_PREFIXES,
                negatives,
                HARD_NEGATIVES + UNLISTED_LICENSE_TEMPLATES,
            ]
        )
    )
    suffix = rng.choice(
        rng.choice(
            [
                [""],
                [""],
                NOTICE_SUFFIXES,
                NOTICE_SUFFIXES,
                negatives,
                HARD_NEGATIVES + UNLISTED_LICENSE_TEMPLATES,
            ]
        )
    )
    return " ".join([prefix, *words, suffix])


def _extract_features(paragraphs: pa.Array, vocabulary: np.ndarray) -> Features:
    words = tokenize_words(paragraphs, LETTERS_AND_DIGITS)
    unigram_ids = np.searchsorted(vocabulary, words.hashes)
    known_positions = np.flatnonzero(
        vocabulary.take(unigram_ids, mode="clip") == words.hashes
    )
    rows = offsets_to_group_ids(words.offsets)[known_positions]
    # A bigram can only be in the vocabulary if both of its words are.
    bigrams = ngram_hashes(words.hashes[known_positions], 2)
    bigram_ids = np.searchsorted(vocabulary, bigrams)
    is_valid_bigram = (
        (vocabulary.take(bigram_ids, mode="clip") == bigrams)
        & (np.diff(known_positions) == 1)
        & (np.diff(rows) == 0)
    )
    packed_coords = np.sort(
        np.concatenate(
            [
                rows << 32 | unigram_ids[known_positions],
                (rows[:-1] << 32 | bigram_ids)[is_valid_bigram],
            ]
        )
    )
    return Features(
        *np.divmod(packed_coords[find_run_offsets(packed_coords)[:-1]], 1 << 32),
        len(paragraphs),
    )


def _sparse_matmul(features: Features, weights: np.ndarray) -> np.ndarray:
    """Multiply the sparse feature matrix by the dense weight matrix."""
    result = np.zeros((features.count, weights.shape[1]))
    row_starts = find_run_offsets(features.paragraphs)[:-1]
    for result_column, weight_column in zip(result.T, weights.T.copy()):
        result_column[features.paragraphs[row_starts]] = np.add.reduceat(
            weight_column.take(features.ngrams), row_starts
        )
    return result


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    features: Features, labels: np.ndarray, num_features: int, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and bias by minimizing L2-regularized cross-entropy with AdaGrad."""
    order = np.argsort(features.ngrams, kind="stable")
    transposed = Features(
        features.ngrams[order], features.paragraphs[order], num_features
    )
    parameters = np.zeros((num_features + 1, num_classes))
    squared_gradient_sum = 1.0
    targets = np.eye(num_classes)[labels]
    weights, bias = parameters[:-1], parameters[-1]
    for _ in range(_EPOCHS):
        errors = _softmax(_sparse_matmul(features, weights) + bias) - targets
        gradient = np.vstack(
            [
                _sparse_matmul(transposed, errors) + _PENALTY * weights,
                errors.sum(axis=0),
            ]
        )
        squared_gradient_sum = squared_gradient_sum + gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights, bias


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and `unknown` logit shift that maximize the held-out log-likelihood."""
    shifts = np.outer(np.linspace(-3, 3, 13), np.eye(logits.shape[1])[0])

    def log_likelihood(candidate: tuple[float, np.ndarray]) -> float:
        return np.log(
            _softmax(candidate[0] * logits + candidate[1])[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    return max(product(np.geomspace(0.5, 2, 7), shifts), key=log_likelihood)
