"""Check sketches against their error bounds, and models against exact fits and held-out prices."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from forecourt import schemas
from forecourt.models import forecast, price_factors
from forecourt.models.suburb_levels import adjusted_prices
from forecourt.plans.estimates import busiest_stations
from forecourt.queries import estimates
from tests.builders import NOON, messages, price, stored_station, table, write_tables
from tests.comparison import assert_same_rows, connect, rows_of, run_sql


def test_quartile_rank_error_is_within_one_percent(spark, medium_dir):
    sql = """
        SELECT fueltype, month, list(price)
        FROM (SELECT *, unnest([strftime(lastupdated, '%Y-%m'), 'all']) AS month FROM store_prices)
        WHERE price IS NOT NULL GROUP BY ALL"""
    groups = {
        (fuel, month): np.array(prices)
        for fuel, month, prices in run_sql(medium_dir, sql)
    }
    for row in estimates.approx_price_quartiles(spark, medium_dir).collect():
        prices = groups.pop((row.fueltype, row.price_month))
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (prices < estimate).sum() <= (quantile + 0.01) * len(prices) + 1
            assert (prices <= estimate).sum() >= (quantile - 0.01) * len(prices) - 1
    assert not groups


def test_approx_station_counts_are_within_five_percent(spark, medium_dir):
    sql = """
        SELECT d.fueltype, day,
            count(DISTINCT stationcode) FILTER (lastupdated::DATE = day), count(DISTINCT stationcode)
        FROM (SELECT DISTINCT fueltype, lastupdated::DATE AS day FROM stored_prices) d
        JOIN stored_prices p ON p.fueltype = d.fueltype AND lastupdated::DATE BETWEEN day - 30 AND day
        GROUP BY ALL"""
    exact_counts = {row[:2]: row[2:] for row in run_sql(medium_dir, sql)}
    for row in estimates.approx_reporting_stations(spark, medium_dir).collect():
        assert (row.day_stations, row.period_stations) == pytest.approx(
            exact_counts.pop(row[:2]), rel=0.05, abs=2
        )
    assert not exact_counts


def test_finds_heavy_hitters_when_stations_exceed_sketch_capacity(spark):
    row_counts = {"huge": 20_000, "just over": 601, "just under half": 299}
    codes = [code for code, count in row_counts.items() for _ in range(count)]
    codes += [f"small {i}" for i in range(60_000 - len(codes))]
    random.Random(9).shuffle(codes)
    prices = table(
        spark, [("U91", code) for code in codes], "fueltype string, stationcode string"
    )
    actual = {
        row.stationcode: row.estimated_rows
        for row in busiest_stations(prices).collect()
    }
    assert actual == pytest.approx({"huge": 20_000, "just over": 601}, abs=300)


def test_suburb_levels_match_exact_ridge_fit(spark):
    rng = random.Random(10)
    # Two regions that share neither fuels nor dates make the fit ill-conditioned.
    rows = [
        (
            f"{region} {rng.randrange(12)}",
            f"{region}{rng.randrange(3)}",
            date(2023, month, rng.randint(1, 9)),
        )
        for region, month in (("north", 1), ("south", 2))
        for _ in range(600)
    ]
    prices = np.array(
        [
            rng.gauss(100 + 60 * day.month + 9 * int(fuel[-1]), 5)
            for _, fuel, day in rows
        ]
    )
    features = (
        pd.get_dummies(pd.DataFrame(rows).astype(str), prefix="", prefix_sep="")
        .assign(constant=True)
        .astype(float)
    )
    effects = np.linalg.solve(
        features.T @ features + np.diag(features.columns != "constant"),
        features.T @ prices,
    )
    expected = [
        (name, prices.mean() + effect)
        for name, effect in zip(features.columns, effects)
        if " " in name
    ]

    price_rows = [(*row, amount) for row, amount in zip(rows, prices)] + [
        (None, *rows[0][1:], 1.0),
        (*rows[0], None),
    ]
    fitted = adjusted_prices(
        table(
            spark,
            price_rows,
            "suburb string, fuel_code string, price_date date, price double",
        )
    )
    assert_same_rows(rows_of(fitted, "suburb", "adjusted_price"), expected)


def test_suburb_levels_collect_one_row_per_term_not_per_pair(
    spark, no_broadcast, monkeypatch
):
    rows = [
        (suburb, f"F{fuel}", date(2023, 1, day), 100.0 + 3 * fuel + day + level)
        for suburb, level in (("cheap", -5), ("dear", 5))
        for fuel in range(20)
        for day in range(1, 31)
    ]
    prices = table(
        spark, rows, "suburb string, fuel_code string, price_date date, price double"
    )
    row_counts, to_arrow = [], type(prices).toArrow

    def to_arrow_spy(df):
        row_counts.append(len(collected := to_arrow(df)))
        return collected

    monkeypatch.setattr(type(prices), "toArrow", to_arrow_spy)
    fitted = adjusted_prices(prices)
    assert max(row_counts) == 20 + 30
    # Both suburbs sell every fuel every day, so only the ridge penalty shrinks their levels toward the mean of 144.
    expected = [("cheap", 144 - 5 * 600 / 601), ("dear", 144 + 5 * 600 / 601)]
    assert_same_rows(rows_of(fitted, "suburb", "adjusted_price"), expected)


def test_price_model_beats_baseline_without_holdout_leakage(spark, small_dir, tmp_path):
    output = price_factors.train_price_model(spark, small_dir, str(tmp_path / "model"))
    errors = output.read("errors").first()
    assert errors.model_error <= 0.85 * errors.baseline_error

    holdout_sql = """
        SELECT observation_no FROM observations GROUP BY 1 HAVING bool_and(day(try_cast(price_date AS DATE)) % 5 = 0)"""
    with connect(small_dir) as connection:
        for name in ("observations", "stations"):
            connection.execute(f"COPY {name} TO '{tmp_path}/{name}.parquet'")
        perturbed_sql = f"SELECT * REPLACE (IF(observation IN ({holdout_sql}), price + 50, price) AS price) FROM prices"
        connection.execute(f"COPY ({perturbed_sql}) TO '{tmp_path}/prices.parquet'")
    columns = ["observation_no", "fuel_code", "predicted_price"]
    rerun_df = estimates.price_driver_model(spark, str(tmp_path))
    assert rows_of(rerun_df, *columns) == rows_of(output.read("predictions"), *columns)


def test_forecast_beats_previous_price_baseline_without_lookahead(
    spark, small_dir, tmp_path
):
    output = forecast.forecast_closing_prices(
        spark, small_dir, str(tmp_path / "model"), estimates.FIRST_FORECAST_DAY
    )
    errors = output.read("errors").first()
    assert errors.model_error <= 0.95 * errors.baseline_error

    prices = pq.read_table(f"{small_dir}/stored_prices.parquet").to_pandas()
    prices.loc[prices.lastupdated >= datetime(2023, 11, 1), "price"] += 40
    prices.to_parquet(tmp_path / "stored_prices.parquet")
    columns = [*schemas.SERIES_KEY, "price_day", "forecast_price"]
    date_filter = "price_day <= DATE '2023-11-01'"
    rerun_df = estimates.closing_price_forecast(spark, str(tmp_path)).where(date_filter)
    assert rows_of(rerun_df, *columns) == rows_of(
        output.read("forecasts").where(date_filter), *columns
    )


def test_segments_are_compact_converged_and_deterministic(spark, medium_dir):
    first, second = (
        estimates.station_pricing_segments(spark, medium_dir) for _ in range(2)
    )
    assert rows_of(first, "stationcode", "segment") == rows_of(
        second, "stationcode", "segment"
    )
    stations = first.toPandas()
    features = stations[["price_level", "price_spread"]].assign(
        activity=np.log(stations.price_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(stations.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.price_level.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == stations.segment).mean() >= 0.99
    assert (
        distances[stations.index, stations.segment - 1].sum()
        <= 0.6 * (features**2).to_numpy().sum()
    )


def test_anomalies_are_flagged_with_cause(spark, tmp_path):
    past_prices = [170.0 + step for step in range(20)] + [999.9]
    history = [
        (i, "1", "U91", amount, NOON - timedelta(days=i + 1))
        for i, amount in enumerate(past_prices)
    ]
    records = [
        price(amount=186.9),
        price(amount=17.99),
        price(amount=0),
        price(amount=420),
        price("2", amount=1.799, fueltype="u91 "),
        price("unknown", amount=178),
        price(fueltype="H70"),
    ]
    stations = [stored_station("1"), stored_station("2")]
    data_dir = write_tables(
        tmp_path,
        stored_prices=history,
        stored_stations=stations,
        feed_messages=messages(*records),
    )
    scores = estimates.price_anomaly_scores(spark, data_dir, NOON)
    assert rows_of(
        scores, "seq", "basis", "is_anomaly", "cause", "suggested_price"
    ) == [
        (1, "series", False, None, None),
        (2, "series", True, "decimal_slip", 179.9),
        (3, "series", True, "zero_price", None),
        (4, "series", True, "too_high", None),
        (5, "brand", True, "decimal_slip", 179.9),
        (6, "fuel", False, None, None),
        (7, None, False, None, None),
    ]


def test_anomaly_baseline_needs_only_three_old_prices_and_ignores_future_prices(
    spark, tmp_path
):
    old_prices = [
        (day, "1", "U91", 170.0, NOON - timedelta(days=400 + day)) for day in range(3)
    ]
    future_prices = [
        (9 + day, "1", "U91", 17.0, NOON + timedelta(days=1 + day)) for day in range(9)
    ]
    feed_rows = messages(price(amount=171), price(amount=17))
    stations = [stored_station("1")]
    data_dir = write_tables(
        tmp_path,
        stored_prices=old_prices + future_prices,
        stored_stations=stations,
        feed_messages=feed_rows,
    )
    scores = estimates.price_anomaly_scores(spark, data_dir, NOON)
    assert rows_of(scores, "seq", "usual_price", "cause") == [
        (1, 170.0, None),
        (2, 170.0, "decimal_slip"),
    ]


def test_detects_injected_decimal_errors_with_few_false_positives(
    spark, medium_dir, tmp_path
):
    # Inject synthetic errors by shifting the decimal point one place to the left in some messages.
    shift_expr = (
        r"""regexp_replace(payload, '"price": (\d\d)(\d)\.', '"price": \1.\2')"""
    )
    with connect(medium_dir) as connection:
        for name in ("stored_prices", "stored_stations"):
            connection.execute(f"COPY {name} TO '{tmp_path}/{name}.parquet'")
        feed_sql = f"SELECT * REPLACE (IF(hash(seq) % 20 = 0, {shift_expr}, payload) AS payload) FROM feed_messages"
        connection.execute(f"COPY ({feed_sql}) TO '{tmp_path}/feed_messages.parquet'")
        injected_seqs = [
            row[0]
            for row in connection.execute(
                f"{feed_sql} EXCEPT FROM feed_messages"
            ).fetchall()
        ]
    scores = estimates.price_anomaly_scores(spark, str(tmp_path)).toPandas()
    is_injected = scores.seq.isin(injected_seqs)
    assert (scores[is_injected].cause == "decimal_slip").mean() >= 0.99
    assert scores[~is_injected].is_anomaly.mean() <= 0.01
