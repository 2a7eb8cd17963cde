"""Tests for dashboard edge cases: period boundaries, ties and days without data."""

from __future__ import annotations

from collections import ChainMap
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.jobs.dashboard import build_dashboard
from forecourt.queries import dashboard
from tests.builders import stored_station, write_tables
from tests.comparison import rows_of

AS_OF = datetime(2024, 3, 31, 12)


@pytest.fixture
def store_dir(spark, tmp_path) -> str:
    prices = [
        (1, "7", "DL", 1.0, datetime(2024, 3, 1)),
        (2, "9", "DL", 150.0, datetime(2024, 3, 1, 0, 0, 1)),
        (3, "10", "U91", 150.0, datetime(2024, 3, 5)),
        (4, "10", "U91", 150.0, datetime(2024, 3, 6)),
        (5, "10", "U91", None, datetime(2024, 4, 2)),
        (6, "unknown", "DL", 2.0, datetime(2024, 3, 31)),
    ]
    stations = [stored_station(code) for code in ("7", "9", "10", "never")]
    return write_tables(
        tmp_path / "store", stored_stations=stations, stored_prices=prices
    )


def test_kpis_break_ties_lexicographically_and_handle_empty_day(spark, store_dir):
    assert rows_of(dashboard.dashboard_kpis(spark, store_dir, AS_OF)) == [
        (
            "period",
            150.0,
            2,
            150.0,
            "10",
            "U91",
            datetime(2024, 3, 6),
            "$150.00/L",
            "$150.00/L - U91",
        ),
        ("today", None, 0, None, None, None, None, None, None),
    ]


def test_period_start_is_exclusive(spark, store_dir):
    inactive_df = dashboard.silent_stations(spark, store_dir, AS_OF)
    assert rows_of(inactive_df, "code", "price_rows", "silent_days") == [
        ("7", 1, 30),
        ("never", 0, None),
    ]
    backfill = dict(
        rows_of(
            dashboard.dashboard_kpi_backfill(spark, store_dir),
            "price_day",
            "period_stations",
        )
    )
    assert [
        backfill[day]
        for day in (date(2024, 3, 30), date(2024, 3, 31), date(2024, 4, 1))
    ] == [3, 2, 1]


def test_fuel_filter_selects_all_when_none_and_nothing_when_empty(spark, store_dir):
    assert dashboard.dashboard_trend_grid(spark, store_dir, AS_OF, None).count() == 6
    assert dashboard.dashboard_trend_grid(spark, store_dir, AS_OF, []).count() == 0


def test_build_dashboard_writes_every_panel(spark, store_dir, tmp_path):
    output = build_dashboard(
        spark, AS_OF, store_dir, str(tmp_path / "out"), fuels=["DL"]
    )
    expected_counts = {
        "daily": 4,
        "today": 0,
        "fuel": 2,
        "key_figures": 2,
        "daily_by_fuel": 4,
        "trend_grid": 1,
    }
    assert {
        name: output.read(name).count() for name in expected_counts
    } == expected_counts
    assert rows_of(output.read("latest_prices"), "code", "color", "popup") == [
        ("10", "lightgreen", None),
        (
            "9",
            "blue",
            "Fuel type: DL<br>Price: 150.00<br>Lastupdated At:2024-03-01 00:00:01",
        ),
    ]


def test_high_cardinality_fuel_pivot_is_written_in_column_blocks(spark, tmp_path):
    prices = [(i, "1", f"F{i}", float(i), AS_OF) for i in range(10_001)]
    store_dir = write_tables(
        tmp_path / "store", stored_stations=[stored_station("1")], stored_prices=prices
    )
    output = build_dashboard(spark, AS_OF, store_dir, str(tmp_path / "out"))
    for name in ("daily", "today", "fuel", "latest_prices", "trend_grid"):
        assert output.read(name).count() == 10_001
    columns = ChainMap(
        *[
            pq.read_table(block_path).to_pydict()
            for block_path in Path(output.path).glob("daily_by_fuel*")
        ]
    )
    assert columns == {
        "price_day": [AS_OF.date()],
        **{f"price_f{i}": [i] for i in range(10_001)},
    }
