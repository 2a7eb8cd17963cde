"""Semi and anti joins against a much smaller key set that shuffle only the rows that may match.

A key set too large to broadcast still fits in a Bloom filter: an array of 64-bit words, where each key sets two bits
in one word. Spark builds no runtime filter for the left side of an anti join. Rows that pass the filter are joined
exactly, so false positives cost time but never change the result. The key columns must have the same types in
`rows` and `keys`. Both inputs may be read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import fits_broadcast
from forecourt.runtime.evaluation import estimate_size_bytes

# The filter is sent to every task, so cap it at 4 MB.
_MOST_WORDS = 1 << 19


def build_bloom_filter_sql(source: str, columns: Sequence[str], words: int) -> str:
    """Build a scalar query that returns a Bloom filter of a table's keys, as an array of length `words`."""
    return f"""
    SELECT sort_array(collect_list(struct(place, word))).word FROM (
        SELECT place, bit_or(word) AS word FROM (
            SELECT {_place(columns, words)} AS place, {_bit_mask_sql(columns)} AS word FROM {source}
            UNION ALL
            SELECT int(id), 0L FROM range(0, {words}, 1, 1)
        )
        GROUP BY place
    )"""


def may_match_sql(bloom_filter: str, columns: Sequence[str], words: int) -> str:
    """Return the `may_match` predicate as SQL, given an expression for the result of `build_bloom_filter_sql`."""
    return f"(~get({bloom_filter}, {_place(columns, words)}) & {_bit_mask_sql(columns)}) <=> 0"


def may_match(keys: DataFrame) -> Column:
    """Return a Bloom filter predicate that is true for every row matching `keys`, with few false positives."""
    columns = keys.columns
    words = min(estimate_size_bytes(keys) // 8 + 1, _MOST_WORDS)
    bloom_filter = keys.sparkSession.sql(
        build_bloom_filter_sql("{keys}", columns, words), keys=keys
    ).scalar()
    unset_bits = F.bitwise_not(F.get(bloom_filter, F.expr(_place(columns, words))))
    return unset_bits.bitwiseAND(F.expr(_bit_mask_sql(columns))).eqNullSafe(0)


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a key, using a semi join on all columns of `keys`."""
    candidates = rows if fits_broadcast(keys) else rows.filter(may_match(keys))
    return candidates.join(keys, keys.columns, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match no key, using an anti join on all columns of `keys`."""
    if fits_broadcast(keys):
        return rows.join(keys, keys.columns, "left_anti")
    is_candidate = may_match(keys)
    return (
        rows.filter(is_candidate)
        .join(keys, keys.columns, "left_anti")
        .unionByName(rows.filter(~is_candidate))
    )


def _place(columns: Sequence[str], words: int) -> str:
    return f"int(shiftrightunsigned(xxhash64({', '.join(columns)}), 12) % {words})"


def _bit_mask_sql(columns: Sequence[str]) -> str:
    bits = [
        f"shiftleft(1L, int(shiftright(xxhash64({', '.join(columns)}), {shift}) & 63))"
        for shift in (0, 6)
    ]
    return f"({' | '.join(bits)})"
