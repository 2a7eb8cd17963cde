"""Tests for recovering quarantined prices into the store."""

from __future__ import annotations
from unittest.mock import Mock

import pytest

from forecourt import schemas
from forecourt.jobs.recovery import (
    read_unresolved_quarantine,
    recover_prices,
    read_recovery_outcomes,
)
from forecourt.runtime import files
from forecourt.sources.store import Store
from forecourt.streaming.cleaner import start_cleaner
from forecourt.streaming.ingester import start_feed_to_store, start_ingester
from tests.builders import (
    arrow_table,
    at,
    write_stream_input,
    messages,
    price,
    station,
    stored_station,
    write_tables,
)
from tests.comparison import rows_of


def test_recovery_covers_all_outcomes_and_late_arriving_station(
    spark, tmp_path, monkeypatch
):
    stored_prices = [
        (7, "1", "U91", 160.0, at("09:00")),
        (8, "1", "U91", 150.0, at("08:00")),
    ]
    store_dir = write_tables(
        tmp_path / "store",
        stored_stations=[stored_station("1")],
        stored_prices=stored_prices,
    )
    cases = [
        (price("2", "09:10", 100), ("unknown_station", "superseded", 101.0)),
        (station("2"), None),
        (price("2", "09:10", 101), None),
        (price("1", "09:00", 160), ("stale", "unchanged", 160.0)),
        (price("1", "08:00", 151), ("stale", "superseded", 152.0)),
        (price("1", "08:00", 152), ("stale", "updated", 152.0)),
        (price("1", "07:00", 140), ("stale", "inserted", 140.0)),
        (price("3", "09:20", 130), ("unknown_station", "waiting", None)),
        ("link down", None),
    ]
    input_messages = messages(*[record for record, _ in cases], station("3"))
    expected = [(seq, *outcome) for seq, (_, outcome) in enumerate(cases, 1) if outcome]

    def ingest_batch(batch):
        write_stream_input(tmp_path / "in", arrow_table(batch, schemas.MESSAGES))
        start_feed_to_store(
            spark, str(tmp_path / "in"), store_dir, str(tmp_path / "progress")
        ).awaitTermination()

    def collect_outcomes():
        return rows_of(
            read_recovery_outcomes(spark, store_dir),
            "seq",
            "reason",
            "outcome",
            "final_price",
        )

    ingest_batch(input_messages[:-1])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "rename", Mock(side_effect=OSError("made-up failure")))
        recover_prices(spark, store_dir)
    assert recover_prices(spark, store_dir) and recover_prices(spark, store_dir) is None
    assert collect_outcomes() == expected
    assert rows_of(read_unresolved_quarantine(spark, store_dir), "seq", "reason") == [
        (8, "unknown_station"),
        (9, "bad_json"),
    ]

    ingest_batch(input_messages[-1:])
    recover_prices(spark, store_dir)
    assert collect_outcomes() == [
        *expected[:-1],
        (8, "unknown_station", "inserted", 130.0),
    ]
    prices_by_id = dict(rows_of(Store(spark, store_dir).prices(), "price_id", "price"))
    assert sorted(prices_by_id.values()) == [101.0, 130.0, 140.0, 152.0, 160.0] and (
        prices_by_id[7],
        prices_by_id[8],
    ) == (160.0, 152.0)
