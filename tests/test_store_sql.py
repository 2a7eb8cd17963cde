"""Tests for querying store tables with Spark SQL."""

from __future__ import annotations

from datetime import datetime

import pytest

from forecourt import cli, schemas
from forecourt.jobs import store as jobs
from forecourt.sources.commits import CommitFolder
from forecourt.sources.store import PRICES
from forecourt.sources.store_views import ensure_tables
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
from tests.plans import collect_scan_metrics

JANUARY = datetime(2024, 1, 15, 8)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        stored_stations=[stored_station("1"), stored_station("3")],
        stored_prices=[
            (70, "1", "U91", 160.0, at("09:00")),
            (50, "1", "U91", None, JANUARY),
        ],
        relay_messages=messages(
            price("1", "09:00", 171),
            price("1", "10:00"),
            station(brandid=None),
            prefix="clean",
        ),
    )


def test_ensure_tables_creates_empty_tables_and_is_idempotent(spark, tmp_path):
    store_dir = tmp_path / "it's [a] `store`"
    ensure_tables(spark, str(store_dir))
    initial_paths = sorted(store_dir.rglob("*"))
    ensure_tables(spark, str(store_dir))
    assert sorted(store_dir.rglob("*")) == initial_paths
    for name, schema in (
        ("station", schemas.STORED_STATIONS),
        ("price", schemas.STORED_PRICES),
    ):
        assert (
            spark.table(name).dtypes == table(spark, [], schema).dtypes
            and spark.table(name).count() == 0
        )


def test_uncommitted_writes_are_not_visible_to_queries(
    spark, data_dir, tmp_path, monkeypatch
):
    store = jobs.load_store(spark, data_dir, str(tmp_path / "store"))
    ensure_tables(spark, store.path)
    row_counts = []
    original_unseen = CommitFolder._unseen
    monkeypatch.setattr(
        CommitFolder,
        "_unseen",
        lambda *args: row_counts.append(spark.table("price").count())
        or original_unseen(*args),
    )
    store.folder.commit(
        {PRICES: table(spark, [(71, "1", "DL", 1.0, at("09:00"), 1, 1)], PRICES.schema)}
    )
    assert row_counts == [2] and spark.table("price").count() == 3


def test_database_tables_persist_across_sessions_and_prune_partitions(
    spark, data_dir, tmp_path
):
    store_dir = jobs.load_store(spark, data_dir, str(tmp_path / "store")).path
    spark.sql(f"CREATE DATABASE fuel LOCATION '{tmp_path}/database'")
    try:
        ensure_tables(spark, store_dir, "fuel")
        recent_df = spark.newSession().sql(
            "SELECT price_id FROM fuel.dated_price WHERE day >= DATE '2024-03-01'"
        )
        assert (
            rows_of(recent_df) == [(70,)]
            and "2024-03-01"
            in collect_scan_metrics(recent_df, "price_id")[0].partition_filters
        )
    finally:
        spark.sql("DROP DATABASE fuel CASCADE")


def test_parameters_are_bound_as_values(spark, data_dir, tmp_path):
    store_dir = jobs.load_store(spark, data_dir, str(tmp_path / "store")).path
    sql = "SELECT price_id FROM price JOIN station ON code = stationcode WHERE lastupdated >= :since AND name <> :name"
    assert rows_of(
        jobs.query_store(
            spark, store_dir, sql, {"since": at("09:00"), "name": "' OR ''='"}
        )
    ) == [(70,)]
    options = [
        "--store-dir",
        store_dir,
        "--output-dir",
        str(tmp_path / "out"),
        "--sql",
        sql,
    ]
    cli.main(["sql", *options, "--parameters", "since=2024-01-15 08:00:00", "name=a=b"])
    assert rows_of(CommitFolder(spark, str(tmp_path / "out")).latest("result")) == [
        (50,),
        (70,),
    ]
