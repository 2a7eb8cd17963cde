"""The streaming jobs: batch cuts, restarts, replays and failures must not change what they write."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt import schemas
from forecourt.feed.archive import valid_combined
from forecourt.feed.bursts import BURSTS
from forecourt.feed.records import COMBINED_LOG, QUARANTINE
from forecourt.feed.topics import CLEAN_COMBINED, TOPICS, topic_path
from forecourt.queries import streams
from forecourt.sources.commits import CommitFolder
from forecourt.sources.store import Store
from forecourt.streaming import (
    audit,
    boards,
    cleaner,
    dashboard,
    enrichment,
    gatherer,
    ingester,
    runner,
)
from forecourt.streaming.live_system import start_live_system
from forecourt.streaming.runner import Batch, Intake, await_termination
from tests.builders import (
    NOON,
    arrow_table,
    at,
    write_stream_input,
    message_table,
    messages,
    price,
    station,
    stored_station,
    write_tables,
)
from tests.comparison import rows_of
from tests.plans import collect_scan_metrics

STREAM_QUERIES = [
    query
    for name, query in vars(streams).items()
    if name.endswith(("_stream", "_from_store"))
]


def fail_once(monkeypatch, after_committing: bool) -> None:
    """Make the next micro-batch fail, either just before its commit or just after it."""
    commit = CommitFolder.commit

    def failing(folder, outputs, label=None):
        if label is None:
            return commit(folder, outputs)
        monkeypatch.setattr(CommitFolder, "commit", commit)
        if after_committing:
            commit(folder, outputs, label)
        raise OSError("made-up failure")

    monkeypatch.setattr(CommitFolder, "commit", failing)


def write_unordered_stream_input(folder: Path, rows: pa.Table) -> None:
    """Land the rows as three files, each with rows from all over the range, backwards."""
    for first in (2, 0, 1):
        write_stream_input(folder, rows[first::3][::-1])


def assert_stream_fails(run: Callable[[], None]) -> None:
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run()


@pytest.fixture
def in_three_batches(monkeypatch, tmp_path):
    """Feeds the archive in three intakes from unordered files, with a crash and a replay, and a compaction."""

    def catch_up(start, spark, data_dir, name, **settings):
        root = tmp_path / uuid4().hex
        order = ["fetched_at", "snapshot_id"] if name == "snapshots" else ["seq"]
        rows = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(
            [(key, "ascending") for key in order]
        )
        size = len(rows) // 3 + 1
        # A session that begins late must get some of its rows before the crash.
        begins = settings.get("received_from")
        cut = (
            sum(time < begins for time in rows["received_at"].to_pylist()) + 50
            if begins
            else 2 * size
        )
        intake = (
            Intake()
            if start.__module__ == boards.__name__
            else Intake(max_records=size)
        )
        settings |= {
            "source": str(root / "in"),
            "progress_dir": str(root / "progress"),
            "intake": intake,
        }

        def run():
            await_termination(start(spark, **settings))

        write_unordered_stream_input(root / "in", rows[:cut])
        fail_once(monkeypatch, after_committing=True)
        assert_stream_fails(run)
        write_unordered_stream_input(root / "in", rows[cut:])
        run()
        assert len(list((root / "progress").rglob("commits/1"))) == 1

    monkeypatch.setattr(streams, "_catch_up", catch_up)
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)


def folders(root: Path, *names: str) -> list[str]:
    return [str(root / name) for name in names]


def test_the_cleaner_accounts_for_every_message_once_despite_a_failure(
    spark, tmp_path, monkeypatch
):
    stored = [(1, "1", "U91", 160.0, at("09:00"))]
    write_tables(
        tmp_path / "store",
        stored_stations=[stored_station("1", None)],
        stored_prices=stored,
    )
    story = [
        price("1", "08:59"),
        price("9", "11:00"),
        "link down",
        price("1", "10:30"),
        price("1", "11:00"),
        station(),
    ]
    sent = messages(*story) + [(7, "ops/echo", NOON, None), (None, None, None, None)]

    def run():
        cleaner.start_cleaner(
            spark, *folders(tmp_path, "in", "store", "out", "progress")
        ).awaitTermination()

    write_stream_input(tmp_path / "in", arrow_table(sent[:3], schemas.MESSAGES))
    run()
    write_stream_input(tmp_path / "in", arrow_table(sent[3:], schemas.MESSAGES))
    fail_once(monkeypatch, after_committing=False)
    assert_stream_fails(run)
    run()

    written = CommitFolder(spark, str(tmp_path / "out"))
    assert rows_of(written.appended(audit.AUDIT)) == sent
    assert rows_of(written.appended(TOPICS), "seq", "topic") == [
        (2, "clean/price"),
        (5, "clean/combined"),
        (5, "clean/price"),
        (6, "clean/station"),
    ]
    reasons = [(1, "stale"), (2, "unknown_station"), (3, "bad_json"), (4, "stale")]
    assert rows_of(written.appended(QUARANTINE), "seq", "reason") == reasons
    (line,) = [
        line
        for path in tmp_path.glob("out/c*/combined_log/*.json")
        for line in path.read_text().splitlines()
    ]
    assert (
        json.loads(line).items()
        >= {"seq": 5, "brand": None, "lastupdated": "02/03/2024 11:00:00"}.items()
    )


def test_landed_documents_flow_through_the_four_jobs_to_the_dashboard(spark, tmp_path):
    body = {
        "stations": [station("1")],
        "prices": [price("1", "10:00", 180), price("1", "09:00", 170), price("2")],
    }
    document = tmp_path / "landed" / "answer.json"
    document.parent.mkdir()
    document.write_text(json.dumps(body, indent=2))
    os.utime(document, (NOON.replace(tzinfo=timezone.utc).timestamp(),) * 2)
    landed, raw, clean, store, board = folders(
        tmp_path, "landed", "raw", "clean", "store", "board"
    )
    progress = iter(folders(tmp_path, "p1", "p2", "p3", "p4"))

    Store(spark, store).create()
    gatherer.start_gatherer(
        spark, landed, raw, next(progress), Intake(format="text")
    ).awaitTermination()
    cleaner.start_cleaner(
        spark, topic_path(raw), store, clean, next(progress)
    ).awaitTermination()
    ingester.start_ingester(
        spark, topic_path(clean), store, next(progress)
    ).awaitTermination()
    combined = topic_path(clean, CLEAN_COMBINED)
    dashboard.start_dashboard(
        spark, combined, store, board, next(progress), NOON, Intake()
    ).awaitTermination()

    assert (
        rows_of(CommitFolder(spark, raw).appended(TOPICS), "received_at")
        == [(NOON,)] * 4
    )
    assert rows_of(
        CommitFolder(spark, raw).appended(gatherer.SNAPSHOT_COUNTS).drop("snapshot_id")
    ) == [(1, 3)]
    figures = CommitFolder(spark, board).latest("key_figures")
    assert rows_of(figures, "span", "price_rows", "avg_price") == [
        ("period", 2, 175.0),
        ("today", 2, 175.0),
    ]


def test_gatherer_cleaner_and_ingester_give_the_same_store_under_any_limit(
    spark, small_dir, tmp_path, monkeypatch
):
    write_unordered_stream_input(
        tmp_path / "landed", pq.read_table(f"{small_dir}/snapshots.parquet")
    )

    def store_after(root: Path, snapshot_limit: int | None, message_limit: int | None):
        raw, clean, store = folders(root, "raw", "clean", "store")
        Store(spark, store).create()
        jobs = [
            (gatherer.start_gatherer, str(tmp_path / "landed"), raw),
            (cleaner.start_cleaner, topic_path(raw), store, clean),
            (ingester.start_ingester, topic_path(clean), store),
        ]
        for (start, *places), limit in zip(
            jobs, (snapshot_limit, message_limit, message_limit and 200)
        ):
            job = partial(
                start,
                spark,
                *places,
                str(root / start.__name__),
                Intake(max_records=limit),
            )
            if limit:
                fail_once(monkeypatch, after_committing=True)
                assert_stream_fails(lambda job=job: await_termination(job()))
            await_termination(job())
            assert (CommitFolder(spark, places[-1]).last_number > 1) == bool(limit)
        return rows_of(Store(spark, store).stations()), rows_of(
            Store(spark, store).prices().drop("price_id")
        )

    stations, prices = store_after(tmp_path / "whole", None, None)
    assert prices and store_after(tmp_path / "limited", 5, 500) == (stations, prices)


def test_an_intake_keeps_to_its_limit_and_input_behind_it_fails_unless_accepted(
    spark, tmp_path
):
    sent = messages(station(), *[price(clock=f"10:0{minute}") for minute in range(5)])
    places = folders(tmp_path, "in", "store", "progress")
    write_stream_input(
        tmp_path / "in", arrow_table([*sent[:1:-1], sent[0]], schemas.MESSAGES)
    )
    await_termination(
        ingester.start_feed_to_store(spark, *places, Intake(max_records=3))
    )
    _, *intakes = CommitFolder(spark, places[1]).commits
    assert [rows_of(commit.read(ingester.RECEIPTS), "seq") for commit in intakes] == [
        [(3,), (4,)],
        [(5,), (6,)],
    ]

    write_stream_input(tmp_path / "in", arrow_table(sent[1:2], schemas.MESSAGES))
    with pytest.raises(
        StreamingQueryException, match="lies behind the committed position"
    ):
        await_termination(ingester.start_feed_to_store(spark, *places))
    await_termination(
        ingester.start_feed_to_store(spark, *places, Intake(accept_late=True))
    )
    assert rows_of(
        CommitFolder(spark, places[1]).appended(QUARANTINE), "seq", "reason"
    ) == [(2, "stale")]


def test_the_ledger_counts_each_message_in_its_burst_across_intakes(spark, tmp_path):
    stored = [(1, "1", "U91", 160.0, at("09:00"))]
    write_tables(
        tmp_path / "store", stored_stations=[stored_station("1")], stored_prices=stored
    )
    first = [
        price("1", "09:00"),
        price("2", "09:10"),
        station("2"),
        price("2", "09:10"),
    ]
    second = [price("2", "09:10", 180), price("1", "09:05"), "link down"]
    write_stream_input(
        tmp_path / "in",
        arrow_table(messages(*first, *second, station("3")), schemas.MESSAGES),
    )
    places = folders(tmp_path, "in", "store", "progress")
    await_termination(
        ingester.start_backlog(spark, *places, Intake(max_records=5), burst_prices=3)
    )
    assert rows_of(CommitFolder(spark, places[1]).merged(BURSTS)) == [
        (1, 1, 4, 0, 1, 0, 1, 2, 1, at("09:10")),
        (2, 5, 7, 1, 0, 1, 0, 1, 0, at("09:10")),
        (3, 8, 8, 0, 1, 0, 0, 0, 0, at("09:10")),
    ]


def test_the_live_system_takes_a_callers_stream_of_bytes(spark, tmp_path):
    story = messages(
        price("1", "09:00"), station("1", brand="Ålder"), price("1", "09:30", 180), None
    )
    sent = [
        (*head, b"\xff{}" if payload is None else payload.encode())
        for *head, payload in story
    ]
    layout = "offset int, topic string, received_at timestamp_ntz, payload binary"
    write_stream_input(tmp_path / "in", arrow_table(sent, layout))
    stream = (
        spark.readStream.schema(layout)
        .parquet(str(tmp_path / "in"))
        .withColumnRenamed("offset", "seq")
    )
    store_dir, output_dir, progress_dir = folders(tmp_path, "store", "out", "progress")
    await_termination(
        start_live_system(spark, stream, store_dir, output_dir, progress_dir, NOON)
    )

    assert rows_of(Store(spark, store_dir).prices(), "price") == [(180.0,)]
    assert rows_of(
        CommitFolder(spark, f"{output_dir}/dashboard").latest("daily"), "avg_price"
    ) == [(180.0,)]
    quarantine = CommitFolder(spark, f"{output_dir}/clean").appended(QUARANTINE)
    assert rows_of(quarantine, "seq", "reason") == [
        (1, "unknown_station"),
        (4, "bad_json"),
    ]


def test_the_ingester_folds_only_touched_dates_and_keeps_reading_cheap(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    stored = [
        (7, "1", "U91", 150.0, at("09:00", day=1)),
        (8, "1", "U91", 160.0, at("09:00")),
    ]
    store = Store(
        spark,
        write_tables(
            tmp_path / "store",
            stored_stations=[stored_station("1")],
            stored_prices=stored,
        ),
    )
    store.create()
    sent = messages(
        *[price("1", "09:00", 170 + step) for step in range(7)], prefix="clean"
    )
    write_stream_input(tmp_path / "in", arrow_table(sent, schemas.MESSAGES))
    await_termination(
        ingester.start_ingester(
            spark, *folders(tmp_path, "in", "store", "progress"), Intake(max_records=1)
        )
    )

    prices = Store(spark, store.path).prices()
    assert rows_of(prices, "price_id", "price", "writes") == [
        (7, 150.0, 0),
        (8, 176.0, 7),
    ]
    assert sorted(
        {scan.files for scan in collect_scan_metrics(prices, "lastupdated")}
    ) == [1, 2]
    assert len(list(tmp_path.glob("store/*/table=prices/day=2024-03-01"))) == 1


def test_the_whole_system_logs_each_price_with_its_station_of_the_time(spark, tmp_path):
    bodies = [
        {
            "stations": [station(brand="Birch")],
            "prices": [price("1", "09:00"), price("2", "09:10"), price(amount=-1)],
        },
        {
            "stations": [station(brand="Cedar")],
            "prices": [price("1", "09:00"), price("1", "09:20")],
        },
    ]
    rows = [(number, NOON, json.dumps(body)) for number, body in enumerate(bodies)]
    write_stream_input(tmp_path / "in", arrow_table(rows, schemas.SNAPSHOTS))
    for _ in range(2):
        ingester.start_snapshots_to_store(
            spark, *folders(tmp_path, "in", "store", "progress")
        ).awaitTermination()
    written = CommitFolder(spark, str(tmp_path / "store"))
    assert rows_of(written.appended(COMBINED_LOG), "seq", "brand") == [
        (2, "Birch"),
        (7, "Cedar"),
    ]
    reasons = [(3, "unknown_station"), (4, "bad_price"), (6, "stale")]
    assert rows_of(written.appended(QUARANTINE), "seq", "reason") == reasons


def test_a_held_price_is_listed_and_then_published_once(spark, tmp_path):
    write_tables(tmp_path / "store", stored_stations=[])
    sent = messages(
        price("2"), station("2", brand="Birch"), station("2", brand="Cedar")
    )
    for batch, released in ((sent[:1], False), (sent[1:2], True), (sent[2:], True)):
        write_stream_input(tmp_path / "in", arrow_table(batch, schemas.MESSAGES))
        enrichment.start_orphan_release(
            spark, *folders(tmp_path, "in", "store", "out", "progress")
        ).awaitTermination()
        written = CommitFolder(spark, str(tmp_path / "out"))
        assert rows_of(enrichment.read_pending_prices(written), "seq", "released") == [
            (1, released)
        ]
    assert rows_of(
        valid_combined(written.appended(TOPICS)), "seq", "code", "brand"
    ) == [(1, "2", "Birch")]


def test_the_boards_take_redeliveries_corrections_and_late_prices_in_later_batches(
    spark, tmp_path, monkeypatch
):
    story = [
        price(amount=0),
        price(amount=0),
        price(amount="-0.0"),
        price(amount=30),
        price(clock="09:05", amount=60),
    ]
    sent = messages(*story)

    def run(start):
        settings = folders(tmp_path, "in", start.__name__, f"{start.__name__}_progress")
        start(spark, *settings).awaitTermination()
        assert (
            "RocksDBStateStoreProvider" in Path(settings[2], "offsets", "0").read_text()
        )
        return CommitFolder(spark, settings[1])

    write_stream_input(tmp_path / "in", arrow_table(sent[:2], schemas.MESSAGES))
    fail_once(monkeypatch, after_committing=False)
    assert_stream_fails(lambda: run(boards.start_hourly_prices))
    for batch in (sent[2:4], sent[4:]):
        run(boards.start_hourly_prices)
        run(boards.start_price_board)
        write_stream_input(tmp_path / "in", arrow_table(batch, schemas.MESSAGES))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    hours = run(boards.start_hourly_prices).merged(boards.HOURLY_PRICES)
    assert rows_of(hours) == [("U91", at("09:00"), 3, 30.0, 0.0, 60.0)]
    board = run(boards.start_price_board).merged(boards.PRICE_BOARD)
    assert rows_of(board) == [("1", "U91", 30.0, at("09:30"), 4, 5)]


def combined_record(clock: str, amount: float, day: str = "02/03/2024") -> dict:
    return {
        "code": "1",
        "fueltype": "U91",
        "price": amount,
        "lastupdated": f"{day} {clock}:00",
    }


def test_a_running_dashboard_starts_from_history_and_refreshes_only_on_news(
    spark, tmp_path
):
    stored = [
        (1, "1", "U91", 160.0, at("09:00")),
        (2, "1", "U91", 150.0, at("09:00", day=1)),
    ]
    write_tables(
        tmp_path / "store", stored_stations=[stored_station("1")], stored_prices=stored
    )
    (tmp_path / "in").mkdir()
    sent = messages(
        "not a record", combined_record("09:00", 170.0), prefix="clean", kind="combined"
    )

    def editions():
        written = CommitFolder(spark, str(tmp_path / "out"))
        newest_price = written.merged(dashboard.LATEST_PRICES).first().price
        return (
            len(written.commits),
            rows_of(written.latest("daily"), "avg_price"),
            newest_price,
        )

    running = dashboard.start_dashboard(
        spark, *folders(tmp_path, "in", "store", "out", "progress"), NOON, Intake(0.2)
    )
    try:
        for message, expected in zip(
            sent, [(1, [(150.0,), (160.0,)], 160.0), (2, [(150.0,), (170.0,)], 170.0)]
        ):
            write_stream_input(
                tmp_path / "in", arrow_table([message], schemas.MESSAGES)
            )
            running.processAllAvailable()
            assert editions() == expected
    finally:
        running.stop()


def test_the_dashboard_moves_its_period_when_the_date_changes(spark, tmp_path):
    stored = [(1, "1", "U91", 100.0, datetime(2024, 2, 1, 9))]
    store_dir = write_tables(
        tmp_path / "store", stored_stations=[stored_station("1")], stored_prices=stored
    )
    now = [NOON]
    board = dashboard.LiveDashboard(
        CommitFolder(spark, str(tmp_path / "out")), store_dir, lambda: now[-1]
    )
    assert rows_of(board.folder.latest("key_figures"), "span", "avg_price") == [
        ("period", 100.0),
        ("today", None),
    ]

    now.append(at("00:01", day=3))
    news = message_table(
        spark,
        combined_record("00:00", 170.0, "03/03/2024"),
        prefix="clean",
        kind="combined",
    )
    figures = board.folder.commit(board.refresh(Batch(news, None))).read("key_figures")
    assert rows_of(figures, "span", "avg_price") == [
        ("period", 170.0),
        ("today", 170.0),
    ]


def test_a_refresh_writes_only_changed_markers_and_no_record_from_before_the_period(
    spark, tmp_path
):
    stored = [(1, "1", "U91", 160.0, at("09:00")), (2, "1", "DL", 150.0, at("09:00"))]
    store_dir = write_tables(
        tmp_path / "store", stored_stations=[stored_station("1")], stored_prices=stored
    )
    board = dashboard.LiveDashboard(
        CommitFolder(spark, str(tmp_path / "out")), store_dir, lambda: NOON
    )
    records = [
        combined_record("10:00", 170.0),
        combined_record("10:00", 90.0, "01/01/2024"),
    ]
    news = message_table(spark, *records, prefix="clean", kind="combined")
    commit = board.folder.commit(board.refresh(Batch(news, None)))
    for changes in (dashboard.LATEST_PRICES.changes, dashboard.LIVE_PRICES.changes):
        assert rows_of(commit.read(changes), "fueltype", "price") == [("U91", 170.0)]
    assert rows_of(
        board.folder.merged(dashboard.LATEST_PRICES), "fueltype", "price"
    ) == [("DL", 150.0), ("U91", 170.0)]


def test_a_batch_of_records_without_seq_is_taken_once(spark, tmp_path, monkeypatch):
    sent = [
        (None, "raw/price", NOON, "first"),
        (1, "raw/price", NOON, "second"),
        (None, "raw/price", NOON, "third"),
    ]
    job = partial(audit.start_audit, spark, *folders(tmp_path, "in", "out", "progress"))
    for message in sent:
        write_stream_input(tmp_path / "in", arrow_table([message], schemas.MESSAGES))
        fail_once(monkeypatch, after_committing=True)
        assert_stream_fails(lambda: await_termination(job()))
    await_termination(job())
    assert set(
        rows_of(CommitFolder(spark, str(tmp_path / "out")).appended(audit.AUDIT))
    ) == set(sent)
    assert CommitFolder(spark, str(tmp_path / "out")).last_number == 3
