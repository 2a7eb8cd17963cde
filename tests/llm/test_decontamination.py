"""Test winnowing-based decontamination against a brute-force lookup of every window."""

from __future__ import annotations

import random

import pytest

from forecourt.llm.decontamination import (
    _find_matching_windows,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("window, gram", [(10, 7), (10, 2), (4, 7)])
def test_find_contamination_matches_brute_force(spark, no_broadcast, window, gram):
    rng = random.Random(7)
    passages = [generate_text(rng, size, "cc") for size in (9, 10, 11, 30, 50)]
    small_vocab_texts = [
        " ".join(rng.choices("ab", k=rng.randint(8, 30))) for _ in range(60)
    ]
    items = list(
        enumerate(
            [
                *passages,
                *small_vocab_texts[:10],
                "Zebra",
                "a-b c",
                None,
                "?!",
                "q " * 12,
            ],
            8,
        )
    )
    items += [items[3], (45, passages[3]), (None, "no id here")]
    slices = [
        (text.split(), rng.randrange(4), rng.randint(8, 31)) for text in passages * 15
    ]
    texts = [
        f"{generate_text(rng, start)} {' '.join(words[start:end])} {generate_text(rng, 3)}"
        for words, start, end in slices
    ]
    texts += [
        None,
        "",
        "ZEBRA!",
        "zebras",
        "A, b... C",
        "No id, here",
        "q " * 9,
        "q " * 40,
        *small_vocab_texts[10:],
        *passages,
    ]
    texts += [" ".join(passages[1].split()[:5]), " ".join(passages[1].split()[5:])]
    texts.append(f"{generate_text(rng, 90_000)} {passages[4]}")
    docs = [
        *enumerate(texts),
        (None, "zebra"),
        (None, "horse"),
        (0, texts[0]),
        (1, "a zebra"),
    ]

    result_df = find_contamination(
        documents(spark, docs),
        documents(spark, items, ITEMS_SCHEMA),
        window=window,
        gram=gram,
    )
    assert_same_rows(
        rows_of(result_df.drop("row_key")),
        brute_force.contamination(docs, items, window),
    )


def test_prefix_shared_by_all_items_is_matched_once(spark):
    prefix = " ".join(f"w{i}" for i in range(12))
    items_df = documents(
        spark, [(i, f"{prefix} question{i}") for i in range(500)], ITEMS_SCHEMA
    )
    docs_df = documents(spark, [(i, f"text{i} {prefix}") for i in range(100)])
    _, matches_df, members_df = _find_matching_windows(docs_df, items_df, 10, 7)
    assert (
        matches_df.count() == 3 * 100
        and matches_df.select("circle").distinct().join(members_df, "circle").count()
        == 500
    )
    assert (
        find_contamination(docs_df, items_df)
        .filter("n_hit = 12 AND size(item_ids) = 500")
        .count()
        == 100
    )


def test_drops_only_contaminated_rows(spark):
    rows = [(1, "clean"), (2, None), (None, "clean"), (1, "a zebra"), (None, "zebra")]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(
        docs_df, documents(spark, [(1, "zebra")], ITEMS_SCHEMA)
    )
    assert (
        clean_df.columns == docs_df.columns
        and rows_of(clean_df, "doc_id", "text") == rows[:3]
    )


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), documents(spark, [], ITEMS_SCHEMA)
    )
    assert rows_of(result_df.drop("row_key")) == [(1, 2, 0, [], [])]
    assert (
        find_contamination(
            documents(spark, []), documents(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
