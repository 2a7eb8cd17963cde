"""Test reports and side outputs on small synthetic datasets against hand-calculated expected values."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from forecourt import schemas
from forecourt.jobs.history import analyse_market, analyse_weeks
from forecourt.models.segments import segment_stations
from forecourt.queries import dashboard, feed, history, maps, store, streams
from forecourt.sources.commits import CommitFolder
from forecourt.streaming import gatherer
from tests.builders import (
    NOON,
    arrow_table,
    at,
    write_stream_input,
    messages,
    price,
    station,
    stored_station,
    write_tables,
)
from tests.comparison import assert_same_rows, rows_of

# A Sunday, a Monday, a Tuesday and a Friday.
DAYS = [date(2023, 2, day) for day in (19, 20, 21, 24)]


def assert_result_rows(
    result_df, *expected: tuple, columns: tuple[str, ...] = ()
) -> None:
    assert_same_rows(rows_of(result_df, *columns), expected)


@pytest.fixture(scope="module")
def history_dir(spark, tmp_path_factory) -> str:
    observations = [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 1),
        (4, 1, 2),
        (5, 1, 3),
        (6, 9, 3),
        (6, 9, 3),
    ]
    unleaded_prices = [
        (1, 100.0),
        (2, 140.0),
        (3, 130.0),
        (4, 150.0),
        (5, 150.0),
        (None, 180.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        fuels=[("U91", "Regular", "Unleaded"), ("DL", "Diesel", None)],
        companies=[("Alder", 1990, None, None), ("Cedar", None, "Norway", None)],
        stations=[
            (1, "Alder", "Elm", -33.0, 151.0),
            (2, "Birch", "Oak", None, math.nan),
        ],
        observations=[
            (observation_no, station_no, str(DAYS[day_index]), "9:00")
            for observation_no, station_no, day_index in observations
        ],
        prices=[
            *[
                (observation_no, "U91", amount)
                for observation_no, amount in unleaded_prices
            ],
            (1, "DL", 112.0),
            (3, "dl", math.nan),
        ],
    )


def test_brand_price_premium(spark, history_dir):
    assert_result_rows(
        history.brand_price_premium(spark, history_dir),
        ("Alder", "U91", 4, 132.5, 137.5, 100 * 132.5 / 137.5),
        ("Birch", "U91", 1, 140.0, 120.0, 100 * 140 / 120),
        ("Alder", "DL", 1, 112.0, 112.0, 100.0),
    )


def test_fuel_grade_spreads(spark, history_dir):
    assert_result_rows(
        history.fuel_grade_spreads(spark, history_dir), ("Alder", "DL", 1, 12.0)
    )


def test_price_trend_runs(spark, history_dir):
    assert_result_rows(
        history.price_trend_runs(spark, history_dir),
        ("U91", DAYS[0], DAYS[2], "rise", 2, 120.0, 150.0),
        ("U91", DAYS[2], DAYS[3], "flat", 1, 150.0, 150.0),
    )


def test_join_misses_count_unmatched_and_duplicate_keys(spark, history_dir):
    assert_result_rows(
        history.history_join_misses(spark, history_dir),
        ("observation_without_price", 7, 2),
        ("observation_without_station", 7, 2),
        ("repeated_observation_no", 7, 2),
        ("price_without_observation", 8, 1),
        ("price_without_fuel", 8, 1),
        ("station_without_company", 2, 1),
        ("repeated_station_no", 2, 0),
    )


def test_input_previews(spark, history_dir):
    assert_result_rows(
        history.history_input_previews(spark, history_dir, count=2).filter(
            "row_no = 2"
        ),
        ("companies", 2, "Cedar", None, None, None, None),
        ("fuels", 2, None, "U91", None, None, None),
        ("observations", 7, None, None, 2, None, None),
        ("prices", 8, None, None, None, 100.0, None),
        ("stations", 2, None, None, 2, None, None),
        columns=(
            "table_name",
            "table_rows",
            "company",
            "fuel",
            "service_station_no",
            "price",
            "longitude",
        ),
    )


def test_market_analysis_price_gaps_and_side_outputs(spark, history_dir, tmp_path):
    outputs = analyse_market(spark, history_dir, str(tmp_path))
    for gaps_df in (
        history.daily_price_gaps(spark, history_dir),
        outputs.read("price_gaps"),
    ):
        assert_result_rows(gaps_df, ("U91", 4, 4, 0), ("DL", 4, 1, 3), ("dl", 4, 0, 4))
    assert_result_rows(
        outputs.read("distinct_values"),
        *[("hq_country", country, 1) for country in ("Norway", None)],
        *[("main_component", component, 1) for component in ("Unleaded", None)],
    )
    assert_result_rows(
        outputs.read("null_profile").filter("missing_count > 0"),
        *[
            ("companies", column, 2, missing_count)
            for column, missing_count in (
                ("founded", 1),
                ("hq_country", 1),
                ("source", 2),
            )
        ],
        ("fuels", "main_component", 2, 1),
        *[("prices", column, 8, 1) for column in ("observation", "price")],
        *[("stations", column, 2, 1) for column in ("latitude", "longitude")],
    )
    assert_result_rows(
        outputs.read("country"), ("country", "Independent", 5, 128.4, 100.0, 150.0, 1)
    )


def test_weekly_analysis_side_outputs(spark, history_dir, tmp_path):
    outputs = analyse_weeks(spark, history_dir, str(tmp_path))
    expected_means = [(DAYS[1], 112.0, 370 / 3), (date(2023, 2, 27), None, 150.0)]
    assert_result_rows(
        outputs.read("weekly_means_by_fuel"),
        *expected_means,
        columns=("week_end", "price_dl", "price_u91"),
    )
    bin_counts = [
        count
        for _, count in sorted(
            rows_of(outputs.read("price_histogram"), "bin_no", "price_count")
        )
    ]
    assert bin_counts == [1, 0, 1, 0, 0, 1, 0, 1, 0, 2, 0, 0, 0, 0, 1]
    assert_result_rows(
        outputs.read("category_counts"),
        ("main_component", "Unleaded", 1, 100.0, 1),
        ("brand", "Alder", 1, 50.0, 1),
        ("brand", "Birch", 1, 50.0, 2),
        ("hq_country", "Norway", 1, 100.0, 1),
    )
    expected_quartiles = [("Regular", 130.0, 150.0), ("Diesel", 112.0, 112.0)]
    assert_result_rows(
        outputs.read("box_stats"),
        *expected_quartiles,
        columns=("fuel_name", "q1", "q3"),
    )


def combined_record(time_of_day: str, amount: object, brand: str) -> dict:
    return {
        "code": "10",
        "fueltype": "U91",
        "price": amount,
        "lastupdated": f"2/3/2024 {time_of_day}:0",
        "brand": brand,
    }


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory) -> str:
    # The first of March is a Friday. The two stations are a little over a kilometre apart.
    prices = [
        (9, "10", "U91", 100.0, at("18:00", day=1)),
        (2, "10", "U91", None, at("23:00", day=1)),
        (3, "10", "U91", 160.0, at("06:00")),
        (4, "9", "U91", 170.0, at("00:00")),
        (5, "9", "U91", 175.0, at("06:30")),
        (6, "9", "U91", 160.0, at("09:00")),
        (7, "9", "DL", 150.0, at("12:00")),
    ]
    snapshot_prices = [
        price("10", "06:00", 161),
        price("9", "10:00"),
        price("9", "12:00", 150, fueltype="DL"),
        price("7"),
    ]
    live_records = [
        combined_record("6:0", 165, "Birch"),
        combined_record("06:00", "165", "Cedar"),
        combined_record("06:00", 166, "Elm"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("store"),
        stored_stations=[
            stored_station("10", "Alder", -0.5, 0.5),
            stored_station("9", "Birch", -0.51, 0.5),
        ],
        stored_prices=prices,
        snapshots=[
            (
                1,
                NOON,
                json.dumps({"prices": [*snapshot_prices, price("10", fueltype="DL")]}),
            )
        ],
        relay_messages=messages(*live_records, prefix="clean", kind="combined"),
    )


def test_time_weighted_daily_price(spark, store_dir):
    second_day_mean = (6 * 100 + 6 * 160 + 6.5 * 170 + 2.5 * 175 + 3 * 160) / 24
    assert_result_rows(
        store.time_weighted_daily_price(spark, store_dir, NOON),
        ("U91", date(2024, 3, 1), 1, 6.0, 100.0),
        ("U91", date(2024, 3, 2), 2, 24.0, second_day_mean),
    )


def test_price_change_profile(spark, store_dir):
    assert_result_rows(
        store.price_change_profile(spark, store_dir),
        ("U91", 6, 6, 2, 0, 0, 32.5, None),
        ("U91", 6, 9, 0, 1, 0, None, 15.0),
    )


def test_cheapest_stations_by_fuel(spark, store_dir):
    assert_result_rows(
        dashboard.cheapest_stations_by_fuel(spark, store_dir, NOON, count=1),
        ("U91", 1, "10", 160.0, at("06:00"), "Alder", "Alder North", 160.0),
        ("DL", 1, "9", 150.0, NOON, "Birch", "Alder North", 150.0),
    )


def test_marker_grid_clusters(spark, store_dir):
    assert_result_rows(
        maps.marker_grid_clusters(spark, store_dir, NOON).filter(
            "cells_per_degree < 64"
        ),
        (1, -1, 0, 3, 2, -1.52 / 3, 0.5),
        (8, -4, 4, 1, 1, -0.5, 0.5),
        (8, -5, 4, 2, 1, -0.51, 0.5),
    )


def test_deduplication_keeps_first_record_and_last_record_overrides_history(
    spark, store_dir
):
    assert_result_rows(
        feed.dedupe_combined_prices(spark, store_dir),
        ("10", "U91", at("06:00"), 1, 165.0, "Birch", 3, 2),
    )
    assert_result_rows(
        dashboard.history_plus_live(spark, store_dir, NOON).filter("code = '10'"),
        (100.0, "Alder", -0.5, "history", 1),
        (None, "Alder", -0.5, "history", 1),
        (166.0, "Elm", None, "live", 4),
        columns=("price", "brand", "latitude", "origin", "versions"),
    )


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory) -> str:
    feed_messages = messages(
        price("1", "11:50"),
        price("7", "14:00"),
        price("1", "11:58"),
        price("1", "12:59"),
    )
    feed_messages[-1] = (4, "raw/price", at("13:00"), feed_messages[-1][3])
    store_tables = {
        "stored_stations": [stored_station("1")],
        "stored_prices": [(1, "1", "U91", 160.0, at("09:00"))],
    }
    return write_tables(
        tmp_path_factory.mktemp("feed"), feed_messages=feed_messages, **store_tables
    )


def test_clock_skew_and_feed_delays(spark, feed_dir):
    assert_result_rows(
        feed.clock_skew_by_station(spark, feed_dir),
        ("1", 3, 0, 0, 0),
        ("7", 1, 1, 7200, 2),
    )
    delays = rows_of(feed.feed_delay_profile(spark, feed_dir))
    assert delays == [
        (NOON, 3, -7200, -3540, 120, 360, 600),
        (at("13:00"), 1, 60, 60, 60, 60, 60),
    ]


def test_unknown_station_advances_watermark_only_until_restart(spark, feed_dir):
    assert_result_rows(
        streams.cleaner_restart_from_store(spark, feed_dir, at("13:00")),
        (1, 1, at("09:00"), "stored"),
        (2, 1, at("09:00"), "unknown_station"),
        (3, 1, at("09:00"), "stale"),
        (4, 2, at("11:50"), "stored"),
        columns=("seq", "session_no", "start_mark", "outcome"),
    )


def test_gatherer_quarantines_invalid_input(spark, tmp_path):
    body = json.dumps(
        {"stations": [station()], "prices": [price(), {"lastupdated": "soon"}]}
    )
    write_stream_input(
        tmp_path / "in",
        arrow_table([(1, NOON, body), (2, NOON, "cut off {")], schemas.SNAPSHOTS),
    )
    gatherer.start_gatherer(
        spark, *[str(tmp_path / name) for name in ("in", "out", "progress")]
    ).awaitTermination()
    assert_result_rows(
        CommitFolder(spark, str(tmp_path / "out")).appended(
            gatherer.SNAPSHOT_QUARANTINE
        ),
        (1, 1, '{"lastupdated":"soon"}', "bad_timestamp"),
        (2, None, "cut off {", "unreadable_snapshot"),
    )


def test_segment_centroids(spark, tmp_path):
    prices = [
        (code, str(code), "U91", amount, NOON)
        for code, amount in enumerate([89.0, 91.0, 109.0, 111.0])
    ]
    outputs = segment_stations(
        spark,
        write_tables(tmp_path / "store", stored_prices=prices),
        str(tmp_path / "out"),
        2,
    )
    assert_result_rows(
        outputs.read("segments"), (1, 2, 90.0, 0.0, 0.0), (2, 2, 110.0, 0.0, 0.0)
    )


def test_observation_date_range(spark, tmp_path):
    dates = [
        "2023-02-27",
        "2023-03-02",
        "2023-03-02",
        "2023-02-29",
        "2023-3-1",
        " 2023-01-01",
        "pending",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[
            (observation_no, 1, date_str, "9:00")
            for observation_no, date_str in enumerate(dates)
        ],
    )
    assert_result_rows(
        history.observation_date_range(spark, data_dir),
        (date(2023, 2, 27), date(2023, 3, 2), 2, 2, 3, 5),
    )


def test_suburb_centroid_is_weighted_by_rows_not_stations(spark, tmp_path):
    locations = [
        ("Elm", -33.0, 151.0),
        ("Elm", -36.0, math.nan),
        ("elm", None, None),
        (None, -30.0, 150.0),
    ]
    first_station_prices = [(0, "U91", 100.0), (0, "DL", math.nan), (0, "X", 50.0)]
    data_dir = write_tables(
        tmp_path,
        fuels=[
            ("U91", "", "Unleaded"),
            ("DL", "", "Diesel"),
            ("SY", "", "Synthetic"),
            ("X", "", None),
        ],
        stations=[
            (station_no, "Alder", *location)
            for station_no, location in enumerate(locations)
        ],
        observations=[
            (observation_no, station_no, "2023-02-23", "9:00")
            for observation_no, station_no in enumerate([0, 1, 2, 3, 1])
        ],
        prices=[
            *first_station_prices,
            (1, "U91", 100.01),
            (2, "SY", 80.0),
            (3, "U91", 1.0),
        ],
    )
    format_popup = "Suburb: {}<br>Main Component: {}<br>Avg Price: {}".format
    assert_result_rows(
        history.suburb_price_map(spark, data_dir),
        (
            "Elm",
            "Unleaded",
            100.005,
            -34.2,
            151.0,
            "blue",
            format_popup("Elm", "Unleaded", "100.01"),
        ),
        ("Elm", "Diesel", None, -34.2, 151.0, "green", None),
        (
            "elm",
            "Synthetic",
            80.0,
            None,
            None,
            "red",
            format_popup("elm", "Synthetic", "80.00"),
        ),
    )


def test_hourly_price_pivot(spark, tmp_path):
    observation_times = [
        *[
            ("2023-02-23", time_of_day)
            for time_of_day in ("9:05", "09:59", "23:00", "24:00")
        ],
        ("2023-02-24", "9:00"),
    ]
    morning_prices = [
        (0, "U91", 100.0),
        (1, "U91", 110.0),
        (1, "DL", 150.0),
        (1, "DL", math.inf),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[
            (observation_no, 1, *observed_at)
            for observation_no, observed_at in enumerate(observation_times)
        ],
        prices=[*morning_prices, (2, "u91", 1.0), (3, "U91", 1.0), (4, "U91", 1.0)],
    )
    assert_result_rows(
        history.hourly_price_pivot_on_day(spark, data_dir),
        (9, 150.0, *[None] * 6, 105.0),
        (23, *[None] * 8),
    )


def test_orphan_prices_and_late_arriving_stations(spark, tmp_path):
    zero_padded_records = [
        price("01"),
        station("01"),
        price("01", "08:00", fueltype="DL"),
        station("01"),
        price("01"),
    ]
    unknown_station_records = [
        price("7", "11:00", 2000),
        price("7", "10:00"),
        station("7", name=""),
    ]
    feed_messages = messages(*zero_padded_records, *unknown_station_records, price("1"))
    data_dir = write_tables(
        tmp_path, feed_messages=feed_messages, stored_stations=[stored_station("1")]
    )
    assert_result_rows(
        feed.orphan_prices(spark, data_dir),
        ("01", 3, 2, 1, at("09:30"), 2),
        ("7", 1, 1, 7, at("10:00"), None),
    )


def test_watermark_filter_loss_by_station(spark, tmp_path):
    earlier_records = [
        price("A", "10:00"),
        price("B", "09:00"),
        price("B", "08:00"),
        price("B", "10:00"),
    ]
    later_records = [
        price("A", "09:00", fueltype="DL"),
        price("A", "23:00", "high"),
        price("A", "10:00"),
    ]
    pre_watermark_record = price("C", lastupdated="01/01/2023 11:59:59")
    data_dir = write_tables(
        tmp_path,
        feed_messages=messages(pre_watermark_record, *earlier_records, *later_records),
    )
    assert_result_rows(
        feed.gate_loss_by_station(spark, data_dir),
        ("A", 3, 2, 3, 1),
        ("B", 3, 1, 2, 1),
        ("C", 1, 0, 0, 0),
    )


def test_missing_or_unparseable_series_values_default_to_zero(spark, tmp_path):
    price_records = [
        price(amount=amount) for amount in (" 1.729e2 ", "172,9", 0, None, -5)
    ]
    data_dir = write_tables(
        tmp_path,
        feed_messages=messages(
            *price_records, price(None), "[]", price("", amount="1d")
        ),
    )
    assert_result_rows(
        feed.series_values_or_zero(spark, data_dir),
        (1, "1", "U91", 0, 172.9, False),
        (2, "1", "U91", 1, 0.0, True),
        (3, "1", "U91", 2, 0.0, False),
        (4, "1", "U91", 3, 0.0, True),
        (5, "1", "U91", 4, -5.0, False),
        (8, "", "U91", 0, 0.0, True),
    )
