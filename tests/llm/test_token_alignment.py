"""Tests for tokenizer alignment against a token-by-token reference over whole texts. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm import queries, tokenizer_pair
from forecourt.llm.token_alignment import align_tokenizers
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *"ab e's1.é語😀\n\t\r\0\x1c\x85\xa0 　",
    "  ",
    " ",
    " ",
    "'ll",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


def reference_alignment(
    rows: list[tuple], tokenizer_paths: list[str]
) -> tuple[list[tuple], list[tuple]]:
    tokenizer_a = Tokenizer.from_file(tokenizer_paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=tokenizer_paths[1])
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list, list]]:
        b_ids = tokenizer_b.encode(text or "")
        if b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        a_ends = list(
            accumulate(len(tokenizer_a.id_to_token(token_id)) for token_id in a_ids)
        )
        b_ends = list(accumulate(len(get_piece_bytes(token_id)) for token_id in b_ids))
        shared_boundaries = set(a_ends) & set(b_ends)
        groups = [([], []) for _ in shared_boundaries]
        for side, tokens in enumerate((zip(a_ids, a_ends), zip(b_ids, b_ends))):
            group_index = 0
            for token_id, end in tokens:
                groups[group_index][side].append(token_id)
                group_index += end in shared_boundaries
        return groups

    alignments = [align_text(text) for _, text in rows]
    links_per_doc = [
        Counter(link for group in groups for link in product(*group))
        for groups in alignments
    ]
    doc_freq = Counter(link for doc_links in links_per_doc for link in doc_links)
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    results = [
        (
            doc_id,
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            doc_links.total(),
            sum(
                occurrences
                for link, occurrences in doc_links.items()
                if doc_freq[link] == max_doc_freq[link[0]]
            ),
            sum(
                occurrences * doc_freq[link] for link, occurrences in doc_links.items()
            ),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for (doc_id, _), groups, doc_links in zip(rows, alignments, links_per_doc)
    ]
    return results, [(*link, count) for link, count in doc_freq.items()]


@pytest.mark.parametrize("by_word", [True, False])
def test_groups_and_counts_match_reference_alignment(
    spark, no_broadcast, monkeypatch, files, by_word
):
    if not by_word:
        monkeypatch.setattr(
            tokenizer_pair, "_splits_before_spaces", lambda definition: False
        )
    rng = random.Random(5)
    texts = [
        None,
        "",
        " ",
        "  a  ",
        "a▁b c",
        "ab" * 900,
        "=" * 999,
        "e" + "re" * 700,
        generate_text(rng, 30_000, "bb"),
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 14)))
        for _ in range(3000)
    ]
    rows = [
        *enumerate(texts),
        (None, "ta ri"),
        (None, "ta ri"),
        (3, "another text"),
        *[(9, texts[9])] * 40,
    ]
    result = align_tokenizers(
        documents(spark, rows).repartition(3), *files, block_bytes=4000
    )
    expected_docs, expected_pairs = reference_alignment(rows, files)
    assert_same_rows(rows_of(result.documents), expected_docs)
    assert_same_rows(rows_of(result.pairs), expected_pairs)


@pytest.mark.parametrize("texts", [[], [None], ["the"]])
def test_empty_and_trivial_inputs_match_reference_alignment(spark, files, texts):
    result = align_tokenizers(documents(spark, enumerate(texts)), *files)
    assert (rows_of(result.documents), rows_of(result.pairs)) == reference_alignment(
        list(enumerate(texts)), files
    )


def test_invalid_utf8_produces_no_tokens(spark, files):
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert rows_of(align_tokenizers(docs_df, *files).documents) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]


def test_query_hashes_alignment_groups_per_document(spark, small_dir, files):
    reference_rows, _ = reference_alignment(
        run_sql(small_dir, "SELECT doc_id, text FROM documents"), files
    )
    expected = [
        (*stats, groups and brute_force.sha256(groups))
        for *stats, groups in reference_rows
    ]
    assert_same_rows(rows_of(queries.token_alignments(spark, small_dir)), expected)
