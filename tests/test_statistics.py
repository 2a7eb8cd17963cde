"""Check the statistical and reshaping operators against NumPy and pandas."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from forecourt.operators import profile, reshape
from forecourt.operators.correlation import category_correlation, correlation_matrix
from forecourt.operators.distribution import density_curves, histogram
from forecourt.operators.quantiles import compute_box_plot_stats, value_counts
from tests.builders import column, table
from tests.comparison import assert_same_rows, rows_of


def kernel_density(values: np.ndarray) -> np.ndarray:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    return np.exp(-(distances**2) / 2).sum(axis=1) / (
        len(values) * bandwidth * np.sqrt(2 * np.pi)
    )


def test_describe_interpolates_quartiles_and_includes_all_null_columns(spark):
    values = np.random.default_rng(1).integers(0, 300, 1002).astype(float)
    rows = [
        (value, 7 if i == 0 else None, None, "text") for i, value in enumerate(values)
    ]
    summary_df = profile.describe(
        {"t": table(spark, rows, "many double, one int, none bigint, label string")}
    )
    assert_same_rows(
        rows_of(summary_df),
        [
            (
                "t",
                "many",
                1002,
                values.mean(),
                values.std(ddof=1),
                *np.percentile(values, [0, 25, 50, 75, 100]),
            ),
            ("t", "one", 1, 7.0, None, *[7.0] * 5),
            ("t", "none", 0, *[None] * 7),
        ],
    )


@pytest.mark.parametrize("size", [2999, 3000, 3001, 20_002])
def test_bracketed_quartiles_are_exact_across_distributions(spark, no_broadcast, size):
    rng = np.random.default_rng(size)
    distributions = {
        "smooth": rng.normal(180, 9, size),
        "rising": np.arange(size) ** 2.0,
        "tied": np.where(rng.random(size) < 0.6, 5.0, rng.random(size) * 10),
        "steps": np.arange(size) * 4 // size * 100.0,
    }
    df = table(
        spark,
        zip(*distributions.values()),
        ", ".join(f"{name} double" for name in distributions),
    ).repartition(9)
    assert_same_rows(
        rows_of(profile.describe({"t": df}), "column_name", "q1", "q2", "q3"),
        [
            (name, *np.percentile(values, [25, 50, 75]))
            for name, values in distributions.items()
        ],
    )


def test_correlation_matrix_matches_pandas_across_null_patterns(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.normal(size=(400, 4)).cumsum(axis=1) + 1e6, columns=list("abcd")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3 + 0.1 * (pdf - 1e6))
    df = table(
        spark,
        pdf.replace({np.nan: None}).values,
        "a double, b double, c double, d double",
    )
    expected = [
        (a, b, int((pdf[a] + pdf[b]).count()), pdf[a].corr(pdf[b]))
        for a in pdf
        for b in pdf
    ]
    assert_same_rows(rows_of(correlation_matrix(df.repartition(3))), expected)
    assert rows_of(correlation_matrix(df.limit(0))) == [
        (a, b, 0, None) for a in pdf for b in pdf
    ]


def test_constant_column_has_exactly_zero_stddev(spark):
    summary_df = profile.describe({"t": column(spark, [0.1] * 3, "double").drop("at")})
    assert rows_of(summary_df, "mean_value", "std_value") == [(0.1, 0.0)]


def test_box_plot_stats(spark):
    groups = {
        "wild": [1, 2, 3, 4, 100],
        "even": [1, 2, 3, 4],
        "low": [-100, 10, 10, 10],
    }
    prices = [(name, float(value)) for name in groups for value in groups[name]]
    df = table(spark, prices, "name string, price double")
    assert rows_of(
        compute_box_plot_stats(value_counts(df, ["name"], "price"), ["name"])
    ) == [
        ("even", 4, 1.75, 2.5, 3.25, 1.0, 4.0, 0, 0),
        ("low", 4, -17.5, 10.0, 10.0, -17.5, 10.0, 1, 0),
        ("wild", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 0, 1),
    ]


@pytest.mark.parametrize(
    "values", [[0.0, 2.0, 10.0], [4.0, 4.0], [step / 10 for step in range(1400, 1701)]]
)
def test_histogram_matches_numpy(spark, values):
    expected = []
    for bins in (5, 30):
        counts, edges = np.histogram(values, bins)
        expected += [
            (bins, i + 1, edges[i], edges[i + 1], int(counts[i])) for i in range(bins)
        ]
    assert_same_rows(
        rows_of(histogram(column(spark, [*values, None], "double"), "value", [5, 30])),
        expected,
    )


def test_all_null_histogram_and_constant_density_curve_are_empty(spark):
    assert histogram(column(spark, [None], "double"), "value", [5]).count() == 0
    assert density_curves(column(spark, [0.1] * 9, "double"), [], "value").count() == 0


@pytest.mark.parametrize("steps, allowed", [(None, 1e-12), (64, 3e-3)])
def test_density_matches_reference_kde(spark, steps, allowed):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.normal(180, 9, 3000),
        "spiked": np.append(rng.normal(180, 0.5, 8000), [-1, 9999]),
    }
    df = table(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "key string, value double",
    )
    curves = (
        density_curves(df, ["key"], "value", steps_per_bandwidth=steps)
        .toPandas()
        .sort_values("point_no")
    )
    for name, values in groups.items():
        expected = kernel_density(values)
        assert (
            np.abs(curves[curves.key == name].density.to_numpy() - expected).max()
            <= allowed * expected.max()
        )


def test_correlation_is_pairwise_and_null_for_constants(spark):
    rows = [
        (1, 1.0, 0.1, None),
        (2, 2.5, 0.1, None),
        (3, 2.0, 0.1, None),
        (None, 9.0, 0.1, None),
        (5, None, 0.1, None),
    ]
    pdf = pd.DataFrame(rows, columns=["a", "b", "flat", "none"], dtype=float)
    expected = [
        (
            a,
            b,
            int((pdf[a] + pdf[b]).count()),
            pdf[a].corr(pdf[b]) if {a, b} <= {"a", "b"} else None,
        )
        for a in pdf
        for b in pdf
    ]
    matrix_df = correlation_matrix(
        table(spark, rows, "a int, b double, flat double, none double").repartition(3)
    )
    assert_same_rows(rows_of(matrix_df), expected)
    assert set(rows_of(matrix_df.where("column_a = column_b"), "correlation")) == {
        (1.0,),
        (None,),
    }


def test_category_correlation_matches_one_hot_correlation(spark):
    rows = [
        ("x", 1.0, 0.1),
        ("x", 2.0, 0.1),
        ("y", 4.0, 0.1),
        (None, 9.0, 0.1),
        ("z", None, 0.1),
    ]
    correlations_df = category_correlation(
        table(spark, rows, "kind string, v double, flat double"), "kind", ["v", "flat"]
    )
    values = [1.0, 2.0, 4.0, 9.0]
    assert_same_rows(
        rows_of(correlations_df),
        [
            ("x", "v", 4, 2, np.corrcoef([1, 1, 0, 0], values)[0, 1]),
            ("y", "v", 4, 1, np.corrcoef([0, 0, 1, 0], values)[0, 1]),
            ("z", "v", 4, 0, None),
            *[
                (category, "flat", 5, count, None)
                for category, count in (("x", 2), ("y", 1), ("z", 1))
            ],
        ],
    )


def test_pivot_creates_distinct_columns_for_categories_differing_by_case(spark):
    long_df = table(
        spark,
        [(1, "U91", 1.0), (1, "u91", 2.0), (2, "U91 ", 3.0)],
        "day int, fuel string, mean double",
    )
    wide_df = reshape.pivot_categories(long_df, "day", "fuel", "mean", "price_")
    assert wide_df.columns == ["day", "price_u91", "price_u91_", "price_u91_2"]
    assert rows_of(wide_df) == [(1, 1.0, None, 2.0), (2, None, 3.0, None)]
    assert rows_of(
        reshape.pivot_categories(long_df, "day", "fuel", "mean", "price_", [])
    ) == [(1,), (2,)]


def test_one_hot_encodes_null_category_as_all_false(spark):
    encoded_df = reshape.one_hot_encode(column(spark, ["Gas", "Diesel", None]), "value")
    assert rows_of(encoded_df, "at", "value_diesel", "value_gas") == [
        (0, False, True),
        (1, True, False),
        (2, False, False),
    ]


def test_fill_missing_dates_adds_null_values_only_for_observed_dates(spark):
    first_date = date(2024, 3, 1)
    last_date = date(2024, 3, 5)
    rows = [(first_date, "DL", 1.0), (first_date, "E10", 2.0), (last_date, "DL", 3.0)]
    filled_df = reshape.fill_missing_dates(
        table(spark, rows, "day date, fuel string, mean double"), "day", "fuel", "mean"
    )
    assert_same_rows(rows_of(filled_df), [*rows, (last_date, "E10", None)])


def test_null_profile_handles_empty_table(spark):
    assert rows_of(profile.null_profile({"t": column(spark, [])})) == [
        ("t", "at", 0, 0),
        ("t", "value", 0, 0),
    ]
