"""Tests for store upserts, compaction, integrity checks and summaries."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count

import pytest

from forecourt.jobs import store as jobs
from forecourt.queries.store import store_archive_corrections
from forecourt.runtime import files
from forecourt.sources import store as store_module
from forecourt.sources.archive import Archive
from forecourt.sources.commits import CommitFolder
from forecourt.sources.footers import footer_maxima
from forecourt.sources.store import Store, open_store
from forecourt.streaming.ingester import start_ingester
from tests.builders import (
    at,
    messages,
    price,
    station,
    stored_station,
    table,
    write_tables,
)
from tests.comparison import rows_of
from tests.plans import get_executed_plan, collect_scan_metrics

JANUARY = datetime(2024, 1, 15, 8)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    batch = [
        price("1", "09:00", 171),
        price("1", "10:00", 172),
        price("1", "10:00", 174),
        price("9", "11:00"),
        price("1", "12:00", "free"),
        station("1", brand="Birch"),
        station("1", brand="Cedar", brandid=None),
        station("2"),
    ]
    return write_tables(
        tmp_path / "in",
        stored_stations=[stored_station("1"), stored_station("3")],
        stored_prices=[
            (70, "1", "U91", 160.0, at("09:00")),
            (50, "3", "DL", None, JANUARY),
        ],
        relay_messages=messages(*batch, prefix="clean"),
    )


@pytest.fixture
def store_dir(spark, data_dir, tmp_path) -> str:
    return jobs.load_store(spark, data_dir, str(tmp_path / "store")).path


def read_stored_prices(spark, store_dir):
    return rows_of(Store(spark, store_dir).prices(), "lastupdated", "price", "price_id")


def test_price_ids_are_stable_across_repeated_merges_and_compaction(
    spark, data_dir, store_dir
):
    first_commit = jobs.merge_prices(spark, data_dir, store_dir)
    assert rows_of(first_commit.read("merge_report"), "merge_action", "changes") == [
        ("inserted", 2),
        ("updated", 1),
    ]
    assert rows_of(first_commit.read("quarantine"), "seq", "reason") == [
        (4, "unknown_station"),
        (5, "bad_price"),
    ]
    merged = read_stored_prices(spark, store_dir)
    (new_id,) = {price_id for _, _, price_id in merged} - {50, 70}
    assert sorted(merged) == [
        (JANUARY, None, 50),
        (at("09:00"), 171.0, 70),
        (at("10:00"), 174.0, new_id),
    ]

    second_commit = jobs.merge_prices(spark, data_dir, store_dir)
    assert (
        rows_of(second_commit.read("merge_report"), "merge_action")
        == [("unchanged",)] * 2
    )
    assert read_stored_prices(spark, store_dir) == merged
    jobs.compact_store(spark, store_dir)
    jobs.load_store(spark, data_dir, store_dir)
    assert read_stored_prices(spark, store_dir) == merged
    jobs.check_store(spark, store_dir)


def test_station_upsert_keeps_latest_record_including_nulls(spark, data_dir, store_dir):
    expected = [("1", "Cedar", None), ("2", "Alder", "B1"), ("3", "Alder", "B1")]
    for _ in range(2):
        report = jobs.merge_stations(spark, data_dir, store_dir).read("merge_report")
        stations = Store(spark, store_dir).stations()
        assert rows_of(stations, "code", "brand", "brandid") == expected
        assert rows_of(report, *stations.columns) == rows_of(stations)


def test_timestamp_filter_is_pushed_down_after_merge(
    spark, data_dir, store_dir, capsys
):
    jobs.merge_prices(spark, data_dir, store_dir)
    recent_df = Store(spark, store_dir).prices_after(datetime(2024, 3, 1))
    recent_df.explain("formatted")
    plan = capsys.readouterr().out
    assert all(
        scan.partitions == 1 and ">= 2024-03-01" in scan.partition_filters
        for scan in collect_scan_metrics(recent_df)
    )
    assert plan.count("GreaterThan(lastupdated") == plan.count("PushedFilters") > 0
    assert recent_df.count() == 2


def test_daily_summary_rewrites_only_changed_dates(
    spark, data_dir, store_dir, tmp_path
):
    summary_dir = str(tmp_path / "summary")
    jobs.refresh_daily_summary(spark, store_dir, summary_dir)
    jobs.merge_prices(spark, data_dir, store_dir)
    for changed_dates in ([(date(2024, 3, 2),)], []):
        commit = jobs.refresh_daily_summary(spark, store_dir, summary_dir)
        assert (
            rows_of(commit.read(jobs.DAILY_SUMMARY.changes), "price_day")
            == changed_dates
        )
    assert rows_of(CommitFolder(spark, summary_dir).merged(jobs.DAILY_SUMMARY)) == [
        (JANUARY.date(), "DL", 1, None, None),
        (date(2024, 3, 2), "U91", 2, 172.5, 171.0),
    ]


def test_check_store_reports_key_violations(spark, tmp_path):
    prices = [
        (1, "1", "U91", 1.0, JANUARY),
        (2, "1", "U91", 2.0, JANUARY),
        (3, "9", "U91", 1.0, JANUARY),
    ]
    invalid_store_dir = write_tables(
        tmp_path, stored_stations=[stored_station("1")], stored_prices=prices
    )
    with pytest.raises(
        ValueError, match=r"price_station \(1 rows\), price_key \(2 rows\)"
    ):
        jobs.check_store(spark, invalid_store_dir)


def test_new_store_is_empty_and_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_store(spark, str(tmp_path / "store"))
    store = Store(spark, str(tmp_path / "store")).create()
    assert store.stations().count() == 0 and store.latest_update(JANUARY) == JANUARY


def test_spark_discovers_and_prunes_partitions_across_compactions(
    spark, data_dir, store_dir, monkeypatch
):
    patterns, original_find = [], files.find
    monkeypatch.setattr(
        files,
        "find",
        lambda *args: patterns.append("/".join(args[1:])) or original_find(*args),
    )
    for _ in range(2):
        jobs.merge_prices(spark, data_dir, store_dir)
        jobs.compact_store(spark, store_dir)
    prices = Store(spark, store_dir).prices()
    (scan,) = collect_scan_metrics(prices, "lastupdated")
    assert (
        len(prices.inputFiles()) == 4
        and scan.partitions == 2
        and scan.rows == 3
        and "day" in scan.partition_filters
    )
    assert patterns and not any("table=" in pattern for pattern in patterns)


def test_high_water_mark_and_last_id_are_read_from_parquet_footers(
    spark, data_dir, store_dir, monkeypatch
):
    jobs.merge_prices(spark, data_dir, store_dir)
    captured_dfs, store = [], Store(spark, store_dir)
    monkeypatch.setattr(
        store_module,
        "footer_maxima",
        lambda *args: captured_dfs.append(footer_maxima(*args)) or captured_dfs[-1],
    )
    assert store.latest_update(JANUARY) == at("10:00")
    assert (
        store.last_price_id()
        >= max(price_id for _, _, price_id in read_stored_prices(spark, store_dir))
        > 70
    )
    (maxima_df,) = captured_dfs
    assert "PushedAggregation: [MAX(price_id), MAX(lastupdated)]" in get_executed_plan(
        maxima_df
    )
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def january_price(hour: int, amount: float, day: int = 15) -> dict:
    return price("1", amount=amount, lastupdated=f"{day}/01/2024 {hour}:00:00")


@pytest.fixture
def aged(spark, tmp_path) -> tuple[str, str, str, str]:
    """Return input, store, archive and summary paths. The store has prices on three old dates and one recent date."""
    same_day_prices = [
        (hour, "1", "U91", 20.0 + 10 * hour, JANUARY.replace(hour=hour))
        for hour in (8, 9, 10)
    ]
    earlier_prices = [
        (90 + day, "1", "U91", 1.0, JANUARY.replace(day=day)) for day in (3, 4)
    ]
    data_dir = write_tables(
        tmp_path / "aged",
        stored_stations=[stored_station("1")],
        stored_prices=[
            *same_day_prices,
            *earlier_prices,
            (1, "1", "U91", 160.0, at("09:00")),
        ],
        relay_messages=messages(
            january_price(8, 101), january_price(8, 5, day=20), prefix="clean"
        ),
    )
    store_dir = jobs.load_store(spark, data_dir, str(tmp_path / "aged store")).path
    return data_dir, store_dir, str(tmp_path / "archive"), str(tmp_path / "summary")


def assert_corrected_once(spark, store_dir, archive_dir, summary_dir):
    day_filter = f"price_day = DATE '{JANUARY.date()}'"
    expected_avg = pytest.approx(331 / 3)
    archive = Archive(spark, archive_dir)
    all_prices = rows_of(Store(spark, store_dir).all_prices(), "price_id", "price")
    (new_id,) = {price_id for price_id, _ in all_prices} - {1, 8, 9, 10, 93, 94}
    assert (
        new_id > 94
        and len(all_prices) == 7
        and {(8, 101.0), (new_id, 5.0)} < set(all_prices)
    )
    assert rows_of(archive.prices().filter("price > 99"), "price_id", "price") == [
        (10, 120.0),
        (8, 101.0),
        (9, 110.0),
    ]
    for summary in (
        archive.days(),
        CommitFolder(spark, summary_dir).merged(jobs.DAILY_SUMMARY),
    ):
        assert rows_of(summary.filter(day_filter), "price_rows", "avg_price") == [
            (3, expected_avg)
        ]


@pytest.mark.parametrize(
    "step", [(Archive, "take"), (Store, "remove_prices")], ids=lambda step: step[1]
)
def test_merge_with_rollover_recovers_on_retry(spark, aged, monkeypatch, step):
    original_method = getattr(*step)
    call_counter = count(1)

    def fail_on_second_call(*args):
        if next(call_counter) == 2:
            raise OSError("made-up failure")
        return original_method(*args)

    monkeypatch.setattr(*step, fail_on_second_call)
    with pytest.raises(OSError, match="made-up"):
        jobs.merge_with_rollover(spark, at("12:00"), *aged)
    jobs.merge_with_rollover(spark, at("12:00"), *aged)
    assert_corrected_once(spark, *aged[1:])
    assert rows_of(Store(spark, aged[1]).prices(), "price_id") == [(1,)]


def test_price_ids_are_unique_across_store_and_archive(spark, small_dir):
    ids = rows_of(
        store_archive_corrections(spark, small_dir), "price_id", "stored_price_id"
    )
    assert len(dict(ids)) == len(ids) and all(
        stored_id in (None, price_id) for price_id, stored_id in ids
    )
