"""Queries must preserve JSON values as written. The edge-case inputs are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from forecourt.queries import feed, streams
from tests.builders import NOON, messages, write_tables
from tests.comparison import rows_of

STATION = (
    r'{"code": 1.50, "brand": 7.10, "name": [1e2, "\u007b}"], "address": "a, 1.0, \"[", "huge": 1e999,'
    r' "long": 12345678901234567.891, "text": "\u007e[x", "location": {"latitude": -0.0, "longitude": 1E+2}}'
)
PRICE = '{"stationcode": %s, "fueltype": "U91", "price": 1.729e2, "lastupdated": "02/03/2024 09:30:00"}'
BODIES = [
    f'{{"stations": [{STATION}, "\\u007b}}"], "prices": [{PRICE % "1e2"}]}}',
    r'{"stations": "\u005b{},{}]", "prices": "[{}]"}',
]


def write_snapshots(folder) -> str:
    return write_tables(
        folder,
        snapshots=[
            (snapshot_id, NOON, body) for snapshot_id, body in enumerate(BODIES)
        ],
    )


def test_published_payloads_match_snapshot_elements(spark, tmp_path):
    published = rows_of(
        streams.snapshot_publish_stream(spark, write_snapshots(tmp_path)),
        "seq",
        "code",
        "payload",
    )
    assert [
        (code, json.loads(payload, parse_float=Decimal))
        for _, code, payload in published
    ] == [
        ("1.50", json.loads(STATION, parse_float=Decimal)),
        ("1e2", json.loads(PRICE % "1e2", parse_float=Decimal)),
    ]


def test_stringified_array_is_not_counted_as_array(spark, tmp_path):
    counts = feed.snapshot_counts(spark, write_snapshots(tmp_path))
    assert rows_of(counts, "snapshot_id", "station_count", "price_count") == [
        (0, 2, 1),
        (1, 0, 0),
    ]


def test_raw_tables_preserve_numeric_literals(spark, tmp_path):
    appended = feed.snapshot_raw_append(spark, write_snapshots(tmp_path))
    assert rows_of(
        appended, "brand", "name", "address", "latitude", "longitude", "stationcode"
    ) == [
        ("7.10", '[1e2,"{}"]', 'a, 1.0, "[', "-0.0", "1E+2", None),
        (None, None, None, None, None, "1e2"),
    ]


def test_numeric_codes_stay_distinct(spark, tmp_path):
    codes = ["1.50", "1.5", "1e2", "100.0", "100", "-0"]
    data_dir = write_tables(
        tmp_path, feed_messages=messages(*[PRICE % code for code in codes])
    )
    validated = rows_of(
        feed.price_message_validation(spark, data_dir), "seq", "stationcode", "price"
    )
    assert validated == [(seq, code, 172.9) for seq, code in enumerate(codes, 1)]
