"""Skew-aware joins that stay balanced when a few hot keys account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.runtime.evaluation import estimate_size_bytes, run_in_parallel, union_all
from forecourt.runtime.scratch import materialize

# Metadata entry on a bucketed table's key column, listing the keys with too many rows for one bucket.
KNOWN_HOT_KEYS = "hot_keys"

_MAX_SHUFFLE_PARTITIONS = 20_000
# Headroom in case a lookup gains a column or two before the join.
_SIZE_MARGIN = 4
# Salts are hash-partitioned, so too few would be distributed unevenly across tasks.
_MIN_SALTS = 64


def get_shuffle_partition_count(rows: DataFrame) -> int:
    """Return the effective shuffle partition count. A key with more than one partition's share of the rows is hot."""
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(max(num_partitions, 8), _MAX_SHUFFLE_PARTITIONS)


def key_sketch(keys: Sequence[str], shares: int) -> list[Column]:
    """Build the fixed-size top-k and row count aggregates whose result row `extract_hot_key_hashes` reads."""
    top_k = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(shares), F.lit(16 * shares)
    )
    return [top_k.alias("frequent"), F.count("*").alias("row_count")]


def extract_hot_key_hashes(sketch: Row, shares: int) -> list[int]:
    """Return the `xxhash64` of each hot key; there are at most `shares` of them."""
    return [
        entry["item"]
        for entry in sketch["frequent"]
        if entry["count"] * shares > sketch["row_count"]
    ]


def hot_values(rows: DataFrame, key: str, shares: int) -> list[int]:
    """Return the values of the `key` column that each account for more than `1 / shares` of its non-null rows."""
    k = min(shares, _MAX_SHUFFLE_PARTITIONS)
    top_k = F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(16 * k))
    sketch_df = rows.dropna(subset=key).agg(
        top_k.alias("frequent"), F.count("*").alias("row_count")
    )
    return extract_hot_key_hashes(sketch_df.first(), shares)


def estimate_broadcast_fraction(rows: DataFrame) -> float:
    """The part of the rows that is within `spark.sql.autoBroadcastJoinThreshold`; 1 or more if all are."""
    threshold_bytes = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold_bytes / max(estimate_size_bytes(rows), 1)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough for Spark to broadcast."""
    return estimate_broadcast_fraction(rows) >= 1


def materialize_for_join(fact_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Materialize an expensive `fact_df`, unless the lookup is so small that `skew_join` is sure to scan it only once."""
    return (
        fact_df
        if estimate_broadcast_fraction(lookup_df) >= _SIZE_MARGIN
        else materialize(fact_df)
    )


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    dirty_lookup: bool = False,
) -> DataFrame:
    """Compute `fact_df.join(lookup_df, keys, how)`, handling skewed join keys in `fact_df`.

    If a side is small enough to broadcast, this relies on Spark's broadcast join, which is unaffected by skew.
    Otherwise one pass over the fact keys detects the hot ones. Their fact rows are salted with a hash of the
    `spread_by` columns, which is deterministic across task retries, and their lookup rows are replicated to every salt.

    With `dirty_lookup`, the lookup may also be skewed by null or duplicate keys, which are handled
    the same way with the sides swapped. Join keys of different types are cast to, and returned as, the wider type.

    Tables bucketed by the join key skip the detection pass, and only the rows with hot keys are shuffled.
    """
    keys = list(keys)
    if how not in (
        "inner",
        "left",
        "right",
        *(() if dirty_lookup else ("left_semi", "left_anti")),
    ):
        raise ValueError(f"unsupported join type: {how}")
    fact_df, lookup_df = _cast_keys_to_common_types(fact_df, lookup_df, keys)
    broadcast_candidates = {"inner": [lookup_df, fact_df], "right": [fact_df]}.get(
        how, [lookup_df]
    )
    if any(map(fits_broadcast, broadcast_candidates)):
        return fact_df.join(lookup_df, keys, how)
    known_hot_keys = [
        df.schema[keys[0]].metadata.get(KNOWN_HOT_KEYS) for df in (fact_df, lookup_df)
    ]
    if len(keys) == 1 and None not in known_hot_keys:
        return _bucket_join(
            fact_df, lookup_df, keys, how, spread_by, *map(set, known_hot_keys)
        )

    num_partitions = get_shuffle_partition_count(fact_df)
    hot_fact_hashes, hot_lookup_hashes = run_in_parallel(
        fact_df.sparkSession,
        partial(_hot_keys, fact_df, keys, num_partitions),
        partial(_hot_keys, lookup_df, keys, num_partitions) if dirty_lookup else set,
    )
    if not hot_fact_hashes and not hot_lookup_hashes:
        return fact_df.join(lookup_df, keys, how)
    hot_conditions = [
        F.xxhash64(*keys).isin(sorted(hashes)) if hashes else None
        for hashes in (hot_fact_hashes, hot_lookup_hashes - hot_fact_hashes)
    ]
    return _salted_join(fact_df, lookup_df, keys, how, spread_by, *hot_conditions)


def join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each row to its group's aggregates.

    The optimizer estimates an aggregate to be about as large as its input, so a summary that appears too
    large to broadcast is materialized first to get its actual size.
    """
    summary_df = summary_df if fits_broadcast(summary_df) else materialize(summary_df)
    return skew_join(rows, summary_df, keys, how, spread_by=spread_by)


def _bucket_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    hot_fact_keys: set[int],
    hot_lookup_keys: set[int],
) -> DataFrame:
    """Use a bucketed join for regular keys and a salted join for hot keys. Null keys bypass the join."""
    join_key = F.col(keys[0])
    # Buckets are sorted, so scans can skip the pages that hold the hot keys.
    is_regular_key = join_key.isNotNull() & ~join_key.isin(
        sorted(hot_fact_keys | hot_lookup_keys)
    )
    result_dfs = [
        fact_df.filter(is_regular_key).join(lookup_df.filter(is_regular_key), keys, how)
    ]
    for hot_keys, hot_conditions in (
        (hot_fact_keys, (F.lit(True), None)),
        (hot_lookup_keys - hot_fact_keys, (None, F.lit(True))),
    ):
        if hot_keys:
            is_hot_key = join_key.isin(sorted(hot_keys))
            result_dfs.append(
                _salted_join(
                    fact_df.filter(is_hot_key),
                    lookup_df.filter(is_hot_key),
                    keys,
                    how,
                    spread_by,
                    *hot_conditions,
                )
            )
    if how in ("left", "left_anti", "right"):
        result_dfs.append(
            (lookup_df if how == "right" else fact_df).filter(join_key.isNull())
        )
    return union_all(result_dfs)


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    is_hot_fact: Column | None,
    is_hot_lookup: Column | None,
) -> DataFrame:
    """Join after salting each side's hot keys and replicating the matching rows on the other side."""
    num_salts = max(get_shuffle_partition_count(fact_df), _MIN_SALTS)
    # Exact duplicates get the same hash. Spark's own skew handling splits them, except in a right join,
    # where the source partition ID must be part of the salt.
    partition_id = F.spark_partition_id()
    fact_salt = F.hash(*spread_by, *([partition_id] if how == "right" else []))
    lookup_salt = F.hash(*lookup_df.columns, partition_id)
    joined_df = _add_salt(
        fact_df, keys, num_salts, fact_salt, is_hot_fact, is_hot_lookup, "_fact_copied"
    ).join(
        _add_salt(
            lookup_df,
            keys,
            num_salts,
            lookup_salt,
            is_hot_lookup,
            is_hot_fact,
            "_lookup_copied",
        ),
        [*keys, "_salt"],
        how,
    )
    # A hot key matches under at least one salt, so the other side's unmatched replicas are spurious and can be dropped.
    if how == "right":
        joined_df = joined_df.filter("_fact_copied IS NOT NULL OR NOT _lookup_copied")
    elif how == "left":
        joined_df = joined_df.filter("_lookup_copied IS NOT NULL OR NOT _fact_copied")
    return joined_df.drop("_salt", "_fact_copied", "_lookup_copied")


def _cast_keys_to_common_types(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    if all(
        fact_df.schema[key].dataType == lookup_df.schema[key].dataType for key in keys
    ):
        return fact_df, lookup_df
    common_schema = fact_df.select(*keys).union(lookup_df.select(*keys)).schema
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in common_schema
    }
    return fact_df.withColumns(casts), lookup_df.withColumns(casts)


def _hot_keys(rows: DataFrame, keys: Sequence[str], shares: int) -> set[int]:
    return set(
        extract_hot_key_hashes(rows.agg(*key_sketch(keys, shares)).first(), shares)
    )


def _add_salt(
    rows: DataFrame,
    keys: list[str],
    num_salts: int,
    salt_hash: Column,
    should_salt: Column | None,
    should_replicate: Column | None,
    flag_column: str,
) -> DataFrame:
    """Assign one hashed `_salt` to `should_salt` rows. Replicate `should_replicate` rows to every salt and flag them."""
    row_salt = (
        F.lit(0)
        if should_salt is None
        else F.when(should_salt, F.pmod(salt_hash, F.lit(num_salts))).otherwise(0)
    )
    if should_replicate is None:
        return rows.withColumns({"_salt": row_salt, flag_column: F.lit(False)})
    # Rows with a null key are salted like any others, but never replicated because they cannot match.
    salted_df = rows.withColumns(
        {
            "_salt": row_salt,
            flag_column: should_replicate
            & ~F.array_contains(F.array(*map(F.isnull, keys)), True),
        }
    )
    all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1))
    return salted_df.withColumn(
        "_salt",
        F.explode(F.when(F.col(flag_column), all_salts).otherwise(F.array("_salt"))),
    )
