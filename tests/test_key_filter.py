"""Check key-prefiltered semi and anti joins against plain joins."""

from __future__ import annotations

import pytest

from forecourt.operators import key_filter
from forecourt.operators.key_filter import with_keys, without_keys
from tests.builders import table
from tests.comparison import assert_same_rows, rows_of


@pytest.mark.parametrize("most_words", [1, 1000], ids=["crowded", "roomy"])
def test_prefiltered_joins_match_plain_joins_with_null_and_duplicate_keys(
    spark, no_broadcast, monkeypatch, most_words
):
    monkeypatch.setattr(key_filter, "_MOST_WORDS", most_words)
    pairs = [
        (code, number) for code in ("a", "", None) for number in (*range(100), None)
    ]
    df = table(
        spark,
        [(*pair, copy) for pair in pairs for copy in (1, 1, 2)],
        "code string, number int, copy int",
    )
    for key_rows in (pairs[::4] * 2 + [("absent", 1)], []):
        keys_df = table(spark, key_rows, "code string, number int")
        for join, how in ((with_keys, "left_semi"), (without_keys, "left_anti")):
            assert_same_rows(
                rows_of(join(df, keys_df)),
                rows_of(df.join(keys_df, keys_df.columns, how)),
            )
