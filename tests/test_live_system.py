"""Integration tests for the cleaner, ingester and dashboard when the station table is too large to broadcast."""

from __future__ import annotations

from unittest.mock import Mock

from forecourt import schemas
from forecourt.feed.enrichment import with_current_station
from forecourt.sources.commits import CommitFolder
from forecourt.streaming.dashboard import LiveDashboard
from forecourt.streaming.live_system import start_live_system
from forecourt.streaming.runner import await_termination
from tests.builders import (
    NOON,
    arrow_table,
    at,
    write_stream_input,
    messages,
    price,
    station,
    stored_station,
    table,
    write_tables,
)
from tests.comparison import assert_same_rows, rows_of
from tests.plans import get_plan_operators


def test_stored_stations_are_ordered_before_all_station_updates(spark, no_broadcast):
    codes = list(map(str, range(100)))
    stations = table(spark, map(stored_station, codes[1:]), schemas.STORED_STATIONS)
    station_updates = table(
        spark,
        [(500, *stored_station("1", None))],
        f"seq bigint, {schemas.STORED_STATIONS}",
    )
    prices = table(
        spark,
        [*enumerate(codes), (600, "1"), (700, None)],
        "seq bigint, stationcode string",
    )
    enriched = with_current_station(prices, station_updates, stations)
    assert not any("Join" in op for op in get_plan_operators(enriched))
    unmatched = [(seq, None, None, None) for seq in (0, 700)]
    matched = [
        *[(int(code), code, "Alder", None) for code in codes[1:]],
        (600, "1", None, 500),
    ]
    assert_same_rows(
        rows_of(enriched, "seq", "code", "brand", "station_seq"), unmatched + matched
    )


def test_new_prices_are_added_once_and_only_corrections_reread_history(
    spark, no_broadcast, tmp_path, monkeypatch
):
    stored_prices = [
        (1, "1", "U91", 150.0, at("08:00")),
        (2, "2", "U91", 160.0, at("08:00")),
    ]
    store_dir = write_tables(
        tmp_path / "store",
        stored_stations=[stored_station("1")],
        stored_prices=stored_prices,
    )
    feed_rows = messages(
        price("1", "09:00", 170),
        station("2"),
        price("2", "09:30", 180),
        price("2", "09:30", 200),
    )

    def ingest_and_read_stats(batch_rows: list[tuple]) -> list[tuple]:
        write_stream_input(tmp_path / "in", arrow_table(batch_rows, schemas.MESSAGES))
        await_termination(
            start_live_system(
                spark,
                f"{tmp_path}/in",
                store_dir,
                f"{tmp_path}/out",
                f"{tmp_path}/progress",
                NOON,
            )
        )
        return rows_of(
            CommitFolder(spark, f"{tmp_path}/out/dashboard").latest("daily"),
            "price_rows",
            "avg_price",
        )

    with monkeypatch.context() as patch:
        patch.setattr(
            LiveDashboard,
            "_with_earlier",
            Mock(side_effect=AssertionError("history was read again")),
        )
        assert ingest_and_read_stats(feed_rows[:3]) == [(4, 165.0)]
    assert ingest_and_read_stats(feed_rows[3:]) == [(4, 170.0)]
