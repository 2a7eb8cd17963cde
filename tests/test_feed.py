"""Tests for validation, watermark filtering, enrichment and snapshots. All records, valid or not, are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from forecourt import schemas
from forecourt.feed import snapshots
from forecourt.feed.archive import valid_prices, valid_stations
from forecourt.feed.enrichment import with_current_station, with_station_code
from forecourt.feed.gate import with_watermarks
from forecourt.feed.records import decode_combined, decode_prices, decode_stations
from forecourt.jobs import feed as jobs
from forecourt.plans import feed_reports
from forecourt.schemas import SERIES_KEY
from forecourt.sources.commits import CommitFolder
from tests.builders import (
    ABSENT,
    NOON,
    at,
    message_table,
    messages,
    price,
    station,
    stored_station,
    table,
    write_tables,
)
from tests.comparison import rows_of

WATERMARK_SCENARIO = [
    price("1", "08:59"),
    price("1", "09:00"),
    price("1", "10:00"),
    price("2", "09:30"),
    price("1", "23:00", -1),
    price("1", "10:00", 174),
    price("9", "11:00"),
    price("1", "10:30"),
]


def collect_in_seq_order(df, column_name):
    return [value for _, value in sorted(df.select("seq", column_name).collect())]


def assert_reject_reasons(spark, decode, cases):
    decoded = decode(message_table(spark, *[record for record, _ in cases]))
    assert (
        list(
            zip(
                [record for record, _ in cases],
                collect_in_seq_order(decoded, "reject_reason"),
            )
        )
        == cases
    )


def test_price_validation_rules_apply_in_order(spark):
    assert_reject_reasons(
        spark,
        decode_prices,
        [
            *[
                (price(amount=amount), None)
                for amount in (0, 1000, "172.9", " 1.729e2 ")
            ],
            (price(fueltype=" ", member=False, discount=0, tags=[]), None),
            *[
                (text, "bad_json")
                for text in (
                    None,
                    "link down",
                    json.dumps([price()]),
                    json.dumps(price()) + "x",
                )
            ],
            (price(amount=ABSENT, lastupdated="soon"), "missing_field"),
            (price(code=ABSENT), "missing_field"),
            *[
                (price(amount=amount), "bad_price")
                for amount in (-0.01, 1000.01, "nan", "1d", "", None, True, [1])
            ],
            (price(amount="abc", lastupdated="soon"), "bad_price"),
            *[
                (price(lastupdated=text), "bad_timestamp")
                for text in ("31/02/2024 00:00:00", "", None)
            ],
            (price(fueltype="", lastupdated="soon"), "bad_timestamp"),
            *[
                (record, "empty_field")
                for record in (price(fueltype=""), price(code=None), price(note=""))
            ],
        ],
    )


def test_station_validation_rules_apply_in_order(spark):
    def make_station(latitude, **extra_fields):
        return station(
            location={"latitude": latitude, "longitude": 151, **extra_fields}
        )

    assert_reject_reasons(
        spark,
        decode_stations,
        [
            (station(brandid=None, stationid=""), None),
            *[
                (record, None)
                for record in (make_station("-33.5"), make_station(999, altitude=None))
            ],
            *[
                (record, "missing_field")
                for record in (station(location={}), station(stationid=ABSENT))
            ],
            *[
                (record, "bad_coordinates")
                for record in (
                    make_station("n/a"),
                    make_station(None),
                    station(location="here"),
                )
            ],
            *[
                (station(location=value), "bad_coordinates")
                for value in ([], 0, json.dumps(station()["location"]))
            ],
            *[
                (record, "empty_field")
                for record in (
                    station(location=None),
                    station(location=""),
                    station(name=""),
                )
            ],
        ],
    )


def test_combined_records_require_only_key_and_price(spark):
    valid_record = {
        "code": "1",
        "fueltype": "U91",
        "price": 5000,
        "lastupdated": "2/3/2024 9:30:0",
    }
    cases = [
        (valid_record, None),
        ({**valid_record, "brand": "", "latitude": "n/a"}, None),
        ({**valid_record, "code": ""}, "empty_field"),
        ({**valid_record, "fueltype": None}, "empty_field"),
        ({**valid_record, "price": "free"}, "bad_price"),
    ]
    assert_reject_reasons(spark, decode_combined, cases)


def test_accepted_records_are_typed_and_rejected_records_have_null_fields(spark):
    duplicate_key_json = '{"stationcode": 7, "fueltype": "DL", "price": "x", "price": "1.5", "lastupdated": "2/3/2024 9:30:0"}'
    decoded = decode_prices(message_table(spark, duplicate_key_json, price(note=None)))
    assert rows_of(decoded, "seq", *schemas.PRICE_COLUMNS) == [
        (1, "7", "DL", 1.5, at("09:30")),
        (2, None, None, None, None),
    ]


def test_watermark_is_global_and_advanced_by_unknown_stations(spark):
    stations = table(
        spark, [stored_station("1"), stored_station("2")], schemas.STORED_STATIONS
    )
    outcomes = feed_reports.classify_messages(
        message_table(spark, *WATERMARK_SCENARIO), stations, at("09:00")
    )
    expected = [
        "stale",
        "accepted",
        "accepted",
        "stale",
        "bad_price",
        "accepted",
        "unknown_station",
        "stale",
    ]
    assert collect_in_seq_order(outcomes, "outcome") == expected


def test_dropped_messages_are_quarantined_with_payload_and_overwritten_on_rerun(
    spark, tmp_path
):
    feed_rows = messages(price(), price(amount="free"), price("9"), station(name=""))
    input_dir = write_tables(
        tmp_path / "in",
        feed_messages=feed_rows,
        stored_stations=[stored_station("1")],
        stored_prices=[],
    )
    reasons = {2: "bad_price", 3: "unknown_station", 4: "empty_field"}
    runs = [
        (jobs.validate_prices, [input_dir], [2]),
        (jobs.validate_stations, [input_dir], [4]),
        (jobs.report_orphans, [input_dir, input_dir], [3]),
        *[(jobs.account_for_messages, [input_dir, input_dir], [2, 3, 4])] * 2,
    ]
    for job, inputs, dropped_seqs in runs:
        output_dir = str(tmp_path / job.__name__)
        job(spark, *inputs, output_dir)
        expected = [
            (seq, topic, payload, reasons[seq])
            for seq, topic, _, payload in feed_rows
            if seq in dropped_seqs
        ]
        assert rows_of(CommitFolder(spark, output_dir).latest("quarantine")) == expected


def test_per_series_watermark_is_unaffected_by_other_stations(spark):
    prices = valid_prices(message_table(spark, *WATERMARK_SCENARIO))
    assert collect_in_seq_order(
        with_watermarks(prices, at("09:00"), SERIES_KEY), "passed"
    ) == [False, *[True] * 6]


def test_price_enrichment_uses_only_earlier_station_records(spark):
    records = [
        price("1"),
        price("2"),
        station("1", brand="Birch"),
        station("2", brand="Cedar"),
        price("1"),
        price("2"),
    ]
    feed = message_table(spark, *records, station("1", brand="Elm"), price("3"))
    inputs = (
        valid_prices(feed),
        valid_stations(feed),
        table(spark, [stored_station("1")], schemas.STORED_STATIONS),
    )
    enriched = with_current_station(*inputs)
    assert collect_in_seq_order(enriched, "brand") == [
        "Alder",
        None,
        "Birch",
        "Cedar",
        None,
    ]
    assert collect_in_seq_order(enriched, "station_seq") == [None, None, 3, 4, None]
    assert collect_in_seq_order(
        with_station_code(*inputs), "code"
    ) == collect_in_seq_order(enriched, "code")


def snapshot_table(spark, *bodies, fetched_at=NOON):
    texts = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    return table(
        spark,
        [(snapshot_id, fetched_at, text) for snapshot_id, text in enumerate(texts)],
        schemas.SNAPSHOTS,
    )


def test_snapshot_publishes_stations_then_recent_prices_in_time_order(spark):
    at_cutoff = price(lastupdated="01/03/2024 12:00:00")
    too_old = price(lastupdated="01/03/2024 11:59:59")
    prices = [
        price("a", "10:00"),
        None,
        too_old,
        price("b", "10:00", note=None),
        at_cutoff,
        price(lastupdated="soon"),
        "{}",
    ]
    bodies = [
        {"stations": [7, station()], "prices": prices},
        {"prices": prices},
        '{"stations": [',
        {"stations": []},
    ]
    extracted = snapshots.extract_messages(
        snapshot_table(spark, *bodies, fetched_at=datetime(2024, 3, 31, 12))
    )

    published = snapshots.explode_messages(extracted, after_seq=40)
    assert rows_of(published, "seq", "message_no", "topic", "element_no") == [
        (41, 1, "raw/station", 1),
        (42, 2, "raw/price", 4),
        (43, 3, "raw/price", 0),
        (44, 4, "raw/price", 3),
    ]
    assert [
        json.loads(text) for text in collect_in_seq_order(published, "payload")
    ] == [station(), at_cutoff, prices[0], prices[3]]
    assert rows_of(snapshots.last_seq(extracted, 40)) == [(44,)]
    assert rows_of(
        snapshots.extract_snapshot_rejects(extracted),
        "snapshot_id",
        "element_no",
        "reason",
    ) == [
        (0, 5, "bad_timestamp"),
        (1, None, "unreadable_snapshot"),
        (2, None, "unreadable_snapshot"),
    ]


def test_snapshot_counts_ignore_non_array_values(spark):
    parsed = snapshots.parse_snapshots(
        snapshot_table(
            spark, {"stations": "[1]", "prices": [None, price()]}, "[]", None
        )
    )
    assert rows_of(snapshots.snapshot_counts(snapshots.with_recent_prices(parsed))) == [
        (0, True, 0, 2, 1),
        (1, False, None, None, None),
        (2, False, None, None, None),
    ]


def test_raw_coordinates_are_preserved_verbatim(spark):
    body = """{"stations": [
        {"brand": "", "location": {"latitude": -33.50, "longitude": 1.5e2}},
        {"location": [{"latitude": 1}]},
        {"location": "{\\"latitude\\": 1}"}
    ]}"""
    stations = snapshots.extract_raw_stations(
        snapshots.parse_snapshots(snapshot_table(spark, body))
    )
    assert rows_of(stations, "element_no", "brand", "latitude", "longitude") == [
        (0, "", "-33.50", "1.5e2"),
        (1, None, None, None),
        (2, None, None, None),
    ]


def test_change_feed_skips_unchanged_and_missing_prices(spark):
    bodies = [
        {"prices": [price(amount=1), price(amount=2)]},
        {"prices": [price(amount="2.0")]},
        {"prices": []},
        {"prices": [price(amount=3)]},
        {"prices": [price(clock="08:00", amount=3)]},
    ]
    changes = feed_reports.price_changes(
        snapshots.extract_price_observations(snapshot_table(spark, *bodies))
    )
    assert rows_of(
        changes, "snapshot_id", "change_kind", "price", "previous_price"
    ) == [
        (0, "first", 2.0, None),
        (3, "revised", 3.0, 2.0),
        (4, "older", 3.0, 3.0),
    ]
