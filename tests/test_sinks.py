"""Tests for publishing to a caller-supplied sink."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from forecourt import schemas
from forecourt.feed.records import (
    QUARANTINE,
    filter_accepted,
    decode_stations,
    station_payload,
)
from forecourt.sources.commits import CommitFolder
from forecourt.sources.store import STATIONS, Store
from forecourt.streaming.gatherer import SNAPSHOT_QUARANTINE
from forecourt.streaming.live_system import start_publishers
from forecourt.streaming.runner import Intake, await_termination
from forecourt.streaming.sinks import FolderSink
from tests.builders import (
    NOON,
    arrow_table,
    write_stream_input,
    message_table,
    price,
    station,
    stored_station,
    table,
    write_tables,
)
from tests.comparison import rows_of


def test_delivery_is_exactly_once_when_sink_fails_before_and_after_write(
    spark, tmp_path
):
    store = Store(
        spark, write_tables(tmp_path / "store", stored_stations=[stored_station("1")])
    ).create()
    bodies = [
        json.dumps(
            {
                "stations": [station()],
                "prices": [price("1", "10:00"), price("9", "10:05")],
            }
        ),
        "cut off {",
        json.dumps(
            {"stations": [], "prices": [price("1", "10:00"), price("1", "10:10")]}
        ),
    ]
    snapshots = [
        (i, NOON + timedelta(minutes=i), body) for i, body in enumerate(bodies)
    ]
    folder_sink = FolderSink(str(tmp_path / "sink"))
    attempts_by_delivery = {}

    def flaky_sink(delivery_id, messages):
        """Fail each delivery once before writing, then once after writing to simulate a lost acknowledgement."""
        attempts = attempts_by_delivery.setdefault(delivery_id, [])
        attempts.append(rows_of(messages))
        if len(attempts) > 1:
            folder_sink(delivery_id, messages)
        if len(attempts) < 3:
            raise OSError("made-up failure")

    def publish(sink):
        publisher_args = (
            str(tmp_path / "in"),
            sink,
            store.path,
            str(tmp_path / "progress"),
        )
        await_termination(
            start_publishers(spark, *publisher_args, intake=Intake(max_records=2))
        )

    write_stream_input(tmp_path / "in", arrow_table(snapshots[:2], schemas.SNAPSHOTS))
    assert folder_sink.messages(spark).count() == 0
    for attempt in range(4):
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            publish(flaky_sink)
        store.folder.commit(
            {
                STATIONS: table(
                    spark, [stored_station("1", f"Brand {attempt}")], STATIONS.schema
                )
            }
        )
    publish(flaky_sink)
    assert len(attempts_by_delivery) == 2 and all(
        attempts == attempts[:1] * 3 for attempts in attempts_by_delivery.values()
    )

    write_stream_input(tmp_path / "in", arrow_table(snapshots[2:], schemas.SNAPSHOTS))
    for _ in range(2):
        publish(folder_sink)
    assert rows_of(folder_sink.messages(spark), "topic", "seq") == [
        *[("clean/combined", seq) for seq in (2, 5)],
        *[("clean/price", seq) for seq in (2, 3, 5)],
        ("clean/station", 1),
        *[("raw/price", seq) for seq in (2, 3, 4, 5)],
        ("raw/station", 1),
    ]
    raw_folder, clean_folder = (
        CommitFolder(spark, str(tmp_path / "progress" / name))
        for name in ("raw", "clean")
    )
    assert rows_of(
        raw_folder.appended(SNAPSHOT_QUARANTINE), "snapshot_id", "reason"
    ) == [(1, "unreadable_snapshot")]
    assert rows_of(clean_folder.appended(QUARANTINE), "seq", "reason") == [
        (3, "unknown_station"),
        (4, "stale"),
    ]


def test_station_payload_casts_coordinates_to_numbers_and_preserves_other_fields(spark):
    extra_fields = {
        "brandid": None,
        "tags": [1, "2", {"latitude": "3"}],
        "note": 'a "latitude": "4"',
    }
    locations = [
        {"latitude": " -33.5", "longitude": "1.5125e2", "datum": "5"},
        {"latitude": -33.5, "longitude": "151.25"},
    ]
    records = [station(location=location, **extra_fields) for location in locations]
    decoded_df = filter_accepted(
        decode_stations(message_table(spark, *records, station()))
    )
    *rewritten_rows, (_, unchanged_payload) = rows_of(
        decoded_df.select("seq", station_payload())
    )
    assert unchanged_payload == json.dumps(station())
    assert [json.loads(payload) for _, payload in rewritten_rows] == [
        station(
            location={**location, "latitude": -33.5, "longitude": 151.25},
            **extra_fields,
        )
        for location in locations
    ]
