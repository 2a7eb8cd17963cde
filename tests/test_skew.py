"""Check that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from forecourt.operators.keyed import (
    first_per_key,
    last_per_key,
    split_affected_rows,
    top_per_key,
    with_unique_ids,
)
from forecourt.operators.ordered import last_before, max_before, number_rows, sum_before
from forecourt.operators.skew import skew_join
from forecourt.plans.wide import with_prices
from forecourt.runtime.evaluation import estimate_size_bytes
from tests.builders import table
from tests.comparison import assert_same_rows, rows_of

EVENTS_SCHEMA = "key string, seq bigint, value bigint"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(3)
    seq_numbers = rng.sample(range(-(10**6), 10**6), 2990) + [
        2**62 + offset for offset in range(10)
    ]
    keys = ["hot"] * 60 + [f"key{i}" for i in range(40)]
    return [
        (rng.choice(keys), seq, rng.choice([None, rng.randint(-50, 10**4)]))
        for seq in seq_numbers
    ]


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def largest_share_of_hot_rows(df) -> float:
    partition_counts = Counter(
        row.task
        for row in df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == "hot"
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize(
    "operator, fold",
    [
        (max_before, lambda preceding: max(preceding, default=None)),
        (sum_before, sum),
        (last_before, lambda preceding: preceding[-1] if preceding else None),
    ],
)
def test_preceding_rows_are_aggregated_across_range_partitions(
    spark, events, keys, operator, fold
):
    values_by_key, expected = defaultdict(list), []
    for key, seq, value in sorted(events, key=lambda event: event[1]):
        preceding = values_by_key[key if keys else None]
        expected.append((key, seq, value, fold(preceding)))
        preceding.extend([] if value is None else [value])
    assert_same_rows(
        rows_of(
            operator(
                table(spark, events, EVENTS_SCHEMA),
                "before",
                F.col("value"),
                keys,
                ["seq"],
            )
        ),
        expected,
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_max_distributes_hot_key_across_partitions(
    spark, fixed_partitions, events, keys
):
    running_max_df = max_before(
        table(spark, events, EVENTS_SCHEMA), "before", F.col("value"), keys, ["seq"]
    )
    assert largest_share_of_hot_rows(running_max_df) < 0.6


def test_ordered_operators_handle_empty_input(spark):
    empty_df = table(spark, [], EVENTS_SCHEMA)
    assert sum_before(empty_df, "before", F.lit(1), [], ["seq"]).count() == 0
    assert number_rows(empty_df, "row_no", ["seq"]).count() == 0


def test_row_numbers_are_contiguous_across_range_partitions(
    spark, fixed_partitions, events
):
    numbered_df = number_rows(
        table(spark, events, EVENTS_SCHEMA), "row_no", ["key", F.desc("seq")]
    )
    sorted_events = sorted(events, key=lambda event: (event[0], -event[1]))
    assert_same_rows(
        rows_of(numbered_df),
        [(row_no, *event) for row_no, event in enumerate(sorted_events, 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, events, how):
    duplicate_rows = [
        (key, 1, 1) for key in (None, "copied", "unmatched") for _ in range(1500)
    ]
    facts_df = table(spark, events + duplicate_rows, EVENTS_SCHEMA)
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("copied", "c"),
        ("key1", "d"),
        ("unused", "e"),
        (None, "f"),
    ]
    lookup_df = table(spark, lookup_rows, "key string, name string")
    salted_df = skew_join(facts_df, lookup_df, ["key"], how, spread_by=["seq"])
    assert_same_rows(rows_of(salted_df), rows_of(facts_df.join(lookup_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, fixed_partitions, events
):
    lookup_df = table(spark, [("hot", "a")], "key string, name string")
    assert (
        largest_share_of_hot_rows(
            skew_join(
                table(spark, events, EVENTS_SCHEMA),
                lookup_df,
                ["key"],
                spread_by=["seq"],
            )
        )
        < 0.6
    )


def test_right_join_distributes_exact_duplicates_across_partitions(
    spark, no_broadcast, fixed_partitions
):
    duplicates_df = spark.range(3200, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id)) AS key", "1 AS value"
    )
    lookup_df = table(spark, [("hot", "a")], "key string, name string")
    assert (
        largest_share_of_hot_rows(
            skew_join(duplicates_df, lookup_df, ["key"], "right", spread_by=["value"])
        )
        < 0.6
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_with_skewed_lookup_matches_unsalted_join(
    spark, no_broadcast, events, how
):
    facts_df = table(spark, [*events, (None, 1, 1)], EVENTS_SCHEMA)
    lookup_rows = [
        (key, str(i)) for key in (None, "key1", "unused") for i in range(50)
    ] + [("hot", "a")] * 30
    lookup_df = table(spark, lookup_rows, "key string, name string")
    salted_df = skew_join(
        facts_df, lookup_df, ["key"], how, spread_by=["seq"], dirty_lookup=True
    )
    assert_same_rows(rows_of(salted_df), rows_of(facts_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("number", ["NULL", "7"])
def test_observations_with_skewed_join_key_are_partitioned_evenly(
    spark, no_broadcast, fixed_partitions, number
):
    skewed_key = F.expr(f"IF(id % 3 = 0, {number}, id)")
    observations_df = spark.range(30_000, numPartitions=1).withColumn(
        "observation_no", skewed_key
    )
    prices_df = spark.range(30_000).selectExpr(
        "id AS observation", "'U91' AS fuel_code", "1D AS price"
    )
    sizes = [
        size
        for _, size in rows_of(
            with_prices(observations_df, prices_df)
            .groupBy(F.spark_partition_id())
            .count()
        )
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 1.5 * sum(sizes) / len(sizes)


def test_broadcast_and_salted_joins_agree_on_mismatched_key_types(spark, request):
    facts_df = spark.range(100).selectExpr("int(id % 3) AS key", "id")
    lookup_df = spark.range(2).toDF("key")
    broadcast_df = skew_join(facts_df, lookup_df, ["key"], spread_by=["id"])
    expected = rows_of(broadcast_df)
    request.getfixturevalue("no_broadcast")
    salted_df = skew_join(facts_df, lookup_df, ["key"], spread_by=["id"])
    assert (
        len(expected) == 67
        and rows_of(salted_df) == expected
        and salted_df.dtypes == broadcast_df.dtypes
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    df = table(
        spark, [("a", 1, 5), ("a", 3, None), ("a", 2, 9), ("b", 1, 1)], EVENTS_SCHEMA
    )
    assert rows_of(last_per_key(df, ["key"], ["seq"], rows=F.count("*"))) == [
        ("a", 3, None, 3),
        ("b", 1, 1, 1),
    ]
    assert rows_of(first_per_key(df, ["key"], ["seq"])) == [("a", 1, 5), ("b", 1, 1)]


@pytest.mark.parametrize("room, contested_rows", [(2.0, 42), (0.25, 102), (0.0, 300)])
def test_affected_rows_are_limited_to_high_volume_dates_and_changed_keys(
    spark, no_broadcast, room, contested_rows
):
    def make_timestamp_rows(day, count):
        return [
            (datetime(2024, 3, day) + timedelta(minutes=minute),)
            for minute in range(count)
        ]

    stored = [row for day in range(1, 6) for row in make_timestamp_rows(day, 100)]
    changed = (
        make_timestamp_rows(1, 1)
        + make_timestamp_rows(2, 1)
        + make_timestamp_rows(5, 40)
    )
    stored_df, changes_df = (
        table(spark, rows, "time timestamp_ntz")
        for rows in (stored, changed + changed[:1])
    )
    spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        int(room * estimate_size_bytes(changes_df)),
    )
    affected, unaffected = map(
        rows_of, split_affected_rows(stored_df, changes_df, ["time"], "time")
    )
    assert_same_rows(affected + unaffected, stored)
    assert set(changed) <= set(affected) and len(affected) == contested_rows


def test_top_per_key_applies_partial_limit_before_shuffle(spark, events):
    top_df = top_per_key(table(spark, events, EVENTS_SCHEMA), ["key"], ["seq"], 2)
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_ids_are_unique_nearly_dense_and_deterministic(spark, events):
    rows_with_ids = rows_of(
        with_unique_ids(
            table(spark, events, EVENTS_SCHEMA), "id", ["seq"], above=10**12
        ),
        "seq",
        "id",
    )
    ids = {row_id for _, row_id in rows_with_ids}
    assert (
        len(ids) == len(events)
        and 10**12 < min(ids)
        and max(ids) < 10**12 + 2 * len(events)
    )
    assert rows_with_ids == rows_of(
        with_unique_ids(
            table(spark, events[::-1], EVENTS_SCHEMA), "id", ["seq"], 10**12
        ),
        "seq",
        "id",
    )
