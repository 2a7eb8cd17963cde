"""Tests for the Parquet footer inventory, archive audits, and partitions scanned with uncompacted changes."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from forecourt.jobs import store as jobs
from forecourt.plans.store_health import find_archive_inconsistencies, day_inventory
from forecourt.sources.store import PRICES, Store
from tests.builders import at, stored_station, table, write_tables
from tests.comparison import rows_of
from tests.plans import collect_scan_metrics

# The first timestamp falls in a daylight saving gap in the test time zone.
OLD_TIMESTAMPS = [
    datetime(2023, 10, 1, 2, 30),
    datetime(2023, 10, 1, 23, 59, 59, 999999),
    datetime(2023, 10, 2),
]
FIRST = date(2023, 10, 1)
SECOND = date(2023, 10, 2)
TODAY = date(2024, 3, 2)
RECORDS_SCHEMA = "seq bigint, stationcode string, fueltype string, price double, lastupdated timestamp_ntz"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    prices = [
        (1, "1", "U91", 100.0, OLD_TIMESTAMPS[0]),
        (2, "1", "U91", 110.0, OLD_TIMESTAMPS[1]),
        (3, "1", "U91", None, OLD_TIMESTAMPS[2]),
    ]
    prices.append((4, "1", "U91", 160.0, at("09:00")))
    data_dir = write_tables(
        tmp_path / "in", stored_stations=[stored_station("1")], stored_prices=prices
    )
    return jobs.load_store(spark, data_dir, str(tmp_path / "a [store]"))


def upsert(store: Store, *timestamps: datetime) -> None:
    records = table(
        store.spark,
        [(seq, "1", "U91", 101.0, ts) for seq, ts in enumerate(timestamps)],
        RECORDS_SCHEMA,
    )
    store.folder.commit({PRICES: store.price_changes(records)})


def test_only_changed_partitions_are_scanned_for_superseded_rows(store):
    upsert(store, at("09:00"))
    assert rows_of(store.prices(), "price_id", "price") == [
        (1, 100.0),
        (2, 110.0),
        (3, None),
        (4, 101.0),
    ]
    base_scans = [
        scan
        for scan in collect_scan_metrics(store.prices(), "price_id")
        if "commit_no" not in scan.columns
    ]
    assert sorted(scan.partitions for scan in base_scans) == [1, 3]


def test_inventory_is_empty_for_new_store_and_rejects_plain_tables(
    spark, store, tmp_path
):
    assert day_inventory(Store(spark, str(tmp_path / "new")).create()).count() == 0
    with pytest.raises(ValueError, match="load its tables"):
        jobs.take_inventory(spark, str(tmp_path / "in"), str(tmp_path / "out"))
