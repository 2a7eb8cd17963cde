"""Brute-force reference implementations that compute each operator's expected output from (id, text) pairs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

Docs = Sequence[tuple[int | None, str | None]]


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def windows(items: Sequence, size: int) -> list[tuple]:
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def find_true_runs(flags: Sequence[bool]) -> list[dict[str, int]]:
    runs = [
        [i for i, _ in run]
        for flag, run in groupby(enumerate(flags), lambda pair: pair[1])
        if flag
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def find_connected_components(
    docs: Docs, shingle_words: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return (id, shingle count, component id) per document, using all-pairs Jaccard similarity."""
    words_by_doc = {doc_id: split_on_whitespace(text) for doc_id, text in docs}
    shingles = {
        doc_id: set(windows(words, min(shingle_words, len(words)) or 1))
        for doc_id, words in words_by_doc.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and components[a] is not components[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                components[a] |= components[b]
                components.update(dict.fromkeys(components[a], components[a]))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


def remove_repeated_spans(docs: Docs, min_length: int = 50) -> list[tuple]:
    """Remove byte windows seen in earlier documents and return (id, byte count, removed count, spans, kept bytes)."""
    seen, results = set(), []
    sorted_docs = sorted(docs, key=lambda doc: math.inf if doc[0] is None else doc[0])
    for doc_id, rows in groupby(sorted_docs, lambda doc: doc[0]):
        texts = [(text or "").encode() for _, text in rows]
        for data in texts:
            duplicate_mask = [False] * len(data)
            for i in range(len(data) - min_length + 1):
                if data[i : i + min_length] in seen:
                    duplicate_mask[i : i + min_length] = [True] * min_length
            deduplicated = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
            results.append(
                (
                    doc_id,
                    len(data),
                    sum(duplicate_mask),
                    find_true_runs(duplicate_mask),
                    deduplicated,
                )
            )
        seen.update(
            data[i : i + min_length]
            for data in texts
            for i in range(len(data) - min_length + 1)
        )
    return results


def contamination(docs: Docs, benchmark_items: Docs, window: int = 10) -> list[tuple]:
    """Return (id, word count, matched word count, spans, item ids) per document by looking up every n-gram."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        for ngram in windows(tokenize(text), min(window, len(tokenize(text))) or 1):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        match_mask = [False] * len(words)
        matched_ids = set()
        for size in ngram_sizes:
            for i, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    match_mask[i : i + size] = [True] * size
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                sum(match_mask),
                find_true_runs(match_mask),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def score_with_word_model(
    docs: Docs, is_held_out: Callable[[int | None], bool]
) -> list[tuple]:
    """Return (id, held out, token count, known count, training token count, add-one unigram log10 probability)."""
    tokenized_docs = [
        (doc_id, [*split_on_whitespace(text), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def text_counts(text: str | None) -> tuple[int, ...]:
    """Return the counts of (words, word characters, symbols, duplicate lines, words in repeated 8-grams)."""
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngram_counts = Counter(windows(words, 8))
    starts = [i for i, ngram in enumerate(windows(words, 8)) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_tree(
    digests: list[str], fan_out: int = 8
) -> tuple[str, list[list[tuple[int, str]]]]:
    """Return the Merkle root and each digest's inclusion proof, with one (slot, siblings) pair per level."""
    positions, proofs = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        groups = [
            digests[start : start + fan_out]
            for start in range(0, len(digests), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            group, slot = groups[position // fan_out], position % fan_out
            proof.append((slot, "".join(group[:slot] + group[slot + 1 :])))
        digests, positions = [sha256(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return digests[0], proofs


def manifest_proofs(
    original_rows: list[tuple], current_rows: list[tuple], fan_out: int = 8
) -> list[tuple]:
    """Return the expected verifier output for original and current (doc_id, source, lang, n_chars, text) rows."""
    shards = {}
    for row, current_row in zip(original_rows, current_rows):
        shards.setdefault(row[2], []).append(
            (
                row[0] is not None,
                row[0] or 0,
                hash_leaf(row),
                row[0],
                hash_leaf(current_row),
            )
        )
    sorted_shards = [
        sorted(shards[lang])
        for lang in sorted(
            shards, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    trees = [
        merkle_tree([leaf[2] for leaf in leaves], fan_out) for leaves in sorted_shards
    ]
    root, shard_proofs = merkle_tree([shard_root for shard_root, _ in trees], fan_out)
    results = []
    for leaves, (shard_root, leaf_proofs), shard_proof in zip(
        sorted_shards, trees, shard_proofs
    ):
        for (_, _, leaf, doc_id, computed_hash), leaf_proof in zip(leaves, leaf_proofs):
            for slot, siblings in leaf_proof + shard_proof:
                computed_hash = sha256(
                    siblings[: 64 * slot], computed_hash, siblings[64 * slot :]
                )
            proof = [
                {"slot": slot, "siblings": siblings}
                for slot, siblings in leaf_proof + shard_proof
            ]
            results.append(
                (
                    doc_id,
                    leaf,
                    shard_root,
                    root,
                    proof,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return results
