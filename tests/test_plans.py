"""Tests for physical plan properties that matter at scale: scan counts, sorts and row fan-out."""

from __future__ import annotations

import re

import pytest

from forecourt.jobs import feed
from forecourt.jobs.history import bucket_history
from forecourt.operators import profile, selection, skew
from forecourt.operators.correlation import correlation_matrix
from forecourt.plans import history_prices, history_quality
from forecourt.plans.wide import HISTORY_TABLES, observed_prices
from forecourt.queries import dashboard, history
from forecourt.runtime.evaluation import run_in_parallel, memoize
from forecourt.runtime.scratch import materialize
from forecourt.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows, rows_of
from tests.plans import get_executed_plan, get_plan_operators


def test_each_report_set_scans_wide_table_once(spark, small_dir, monkeypatch):
    wide_df = materialize(history.wide_prices(spark, small_dir))
    materialize_inputs = []
    monkeypatch.setattr(
        history_prices,
        "materialize",
        lambda df: materialize_inputs.append(df) or materialize(df),
    )
    prices = read_table(spark, small_dir, "prices")
    reports = [
        history_prices.analysis_reports(wide_df, prices),
        history_prices.market_reports(wide_df),
    ]
    assert [get_plan_operators(df).count("FileScan") for df in materialize_inputs] == [
        1,
        1,
    ]
    assert not {path for df in reports for path in df.inputFiles()} & set(
        wide_df.inputFiles()
    )


def test_correlation_matrix_aggregates_directly_after_single_scan(spark, small_dir):
    matrix = correlation_matrix(read_table(spark, small_dir, "stations"))
    operators = [op for op in get_plan_operators(matrix) if op != "Project"]
    assert (
        operators.count("FileScan") == 1
        and operators[operators.index("FileScan") - 1] == "HashAggregate"
    )
    assert (
        len(
            re.findall(
                r"isnull\(.*?\) AS _groupingexpression", get_executed_plan(matrix)
            )
        )
        == 3
    )


def test_bucketed_prices_are_not_shuffled_even_when_stations_are(
    spark, no_broadcast, small_dir, tmp_path
):
    bucketed = bucket_history(spark, small_dir, str(tmp_path))
    tables = read_tables(spark, bucketed.path, "observations", "prices", "stations")
    assert "Exchange" not in get_plan_operators(observed_prices(*tables[:2]))
    operators = get_plan_operators(observed_prices(*tables))
    assert (
        operators.count("SortMergeJoin") > 1
        and "Exchange" not in operators[: operators.index("FileScan")]
    )


def test_memoized_step_runs_once_even_if_it_fails(spark):
    calls = []
    step = memoize(lambda: calls.append(1) or 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, step, step, step)
    assert calls == [1]


def test_kpis_scan_prices_once_and_use_hash_aggregation(spark, small_dir):
    kpis = dashboard.dashboard_kpis(spark, small_dir)
    operators = get_plan_operators(kpis)
    pre_join_operators = operators[
        operators.index("BroadcastHashJoin") : operators.index("FileScan")
    ]
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*lastupdated", get_executed_plan(kpis)))
        == 1
    )
    assert "HashAggregate" in pre_join_operators and not any(
        "Sort" in op for op in pre_join_operators
    )
    assert pre_join_operators.count("Exchange") == 1


def test_null_profile_and_correlations_are_computed_during_wide_table_write(
    spark, small_dir
):
    stored = history_quality.store_wide(
        {name: read_table(spark, small_dir, name) for name in HISTORY_TABLES}
    )
    assert not stored.correlation_matrix.inputFiles()
    assert not set(stored.missing_values.inputFiles()) & set(stored.rows.inputFiles())
    assert_same_rows(
        rows_of(stored.correlation_matrix),
        rows_of(history.correlation_matrix(spark, small_dir)),
    )
    assert_same_rows(
        rows_of(stored.missing_values),
        rows_of(history.history_null_profile(spark, small_dir)),
    )


def test_describe_ranks_only_a_small_subset_of_unique_ids(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(
        selection,
        "materialize",
        lambda df: ranked.append(materialize(df)) or ranked[-1],
    )
    summary = profile.describe(
        {
            "t": spark.range(200_002, numPartitions=7).selectExpr(
                "id * 7919 % 200002 AS id"
            )
        }
    )
    assert rows_of(summary, "q1", "q2", "q3") == [(50_000.25, 100_000.5, 150_000.75)]
    assert ranked[0].count() < 4000


@pytest.mark.parametrize("job", [feed.export_combined_log, feed.report_orphans])
def test_hot_key_detection_does_not_parse_json(
    spark, no_broadcast, small_dir, tmp_path, monkeypatch, job
):
    captured_plans = []
    original_hot_keys = skew._hot_keys
    monkeypatch.setattr(
        skew,
        "_hot_keys",
        lambda df, *args: captured_plans.append(get_executed_plan(df))
        or original_hot_keys(df, *args),
    )
    job(spark, small_dir, small_dir, str(tmp_path))
    assert captured_plans and not any("from_json" in plan for plan in captured_plans)


@pytest.mark.parametrize("size", [0, 3000])
@pytest.mark.parametrize("report", [profile.distinct_values, profile.category_shares])
def test_high_cardinality_categories_are_counted_and_ranked_without_window(
    spark, request, report, size
):
    df = spark.range(size).selectExpr(
        "string(nullif(id % 700, 5)) AS brand", "string(id % 3) AS fuel"
    )
    attributes = {"brand": df, "fuel": df}
    windowed = materialize(report(attributes))
    request.getfixturevalue("no_broadcast")
    distributed = report(attributes)
    assert (
        "Window" not in get_plan_operators(distributed)
        and distributed.dtypes == windowed.dtypes
    )
    assert_same_rows(rows_of(distributed), rows_of(windowed))


def test_high_cardinality_companies_are_ranked_without_window(
    spark, small_dir, request
):
    wide_df = materialize(history.wide_prices(spark, small_dir))
    windowed = materialize(history_prices.market_reports(wide_df))
    request.getfixturevalue("no_broadcast")
    distributed = history_prices.market_reports(wide_df)
    assert (
        "Window" not in get_plan_operators(distributed)
        and distributed.dtypes == windowed.dtypes
    )
    assert_same_rows(rows_of(distributed), rows_of(windowed))
