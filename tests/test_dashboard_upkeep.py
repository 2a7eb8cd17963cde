"""Incremental dashboard refreshes match a full rebuild, and their cost scales with the batch. Prices are synthetic."""

from __future__ import annotations

import random
import sys
from datetime import timedelta

import pytest
from pyspark.sql import SparkSession

from forecourt.functions.numbers import double_to_ordinal
from forecourt.sources.commits import CommitFolder
from forecourt.sources.store import PRICES, STATIONS, Store
from forecourt.streaming import dashboard
from forecourt.streaming.dashboard import (
    LATEST_PRICES,
    LIVE_PRICES,
    STATION_DAYS,
    LiveDashboard,
)
from forecourt.streaming.runner import Batch
from tests.builders import NOON, column, message_table, stored_station, write_tables
from tests.comparison import assert_same_rows, rows_of


def record(code: str, hours_ago: int, amount: float, fuel: str = "U91") -> dict:
    timestamp = (NOON - timedelta(hours=hours_ago)).strftime("%d/%m/%Y %H:%M:%S")
    return {"code": code, "fueltype": fuel, "price": amount, "lastupdated": timestamp}


def refresh(live_dashboard: LiveDashboard, *records: dict) -> None:
    batch_df = message_table(
        live_dashboard.folder.spark, *records, prefix="clean", kind="combined"
    )
    batch_df = batch_df.withColumn(
        "seq", batch_df.seq + 1000 * live_dashboard.folder.last_number
    )
    live_dashboard.folder.commit(live_dashboard.refresh(Batch(batch_df, None)))


def read_dashboard_tables(folder: CommitFolder) -> list[list[tuple]]:
    tables = [
        *map(folder.latest, ("day_figures", "key_figures")),
        *map(folder.merged, (LATEST_PRICES, STATION_DAYS)),
    ]
    return list(map(rows_of, tables))


def get_input_records_by_stage(spark: SparkSession) -> dict[int, int]:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)
    stages = (
        sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(min(stages.size(), 300)))
    }


@pytest.mark.parametrize("few_records", [200, 0])
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, monkeypatch, few_records
):
    monkeypatch.setattr(dashboard, "_FEW_RECORDS", few_records)
    rng = random.Random(few_records)
    price_keys = [
        (code, fuel, hours)
        for code in "1235"
        for fuel in ("U91", "DL")
        for hours in (0, 2, 20, 22, 45)
    ]
    stored_prices = [
        (
            price_id,
            code,
            fuel,
            rng.choice([None, 150.0, 160.0]),
            NOON - timedelta(hours=hours),
        )
        for price_id, (code, fuel, hours) in enumerate(rng.sample(price_keys, 22))
        if code != "3" or hours > 12
    ]
    stored_prices += [(90, "1", "LPG", 80.0, NOON), (91, "2", "LPG", 90.0, NOON)]
    stations = [stored_station(code) for code in "1234"]
    store_dir = write_tables(
        tmp_path / "store", stored_stations=stations, stored_prices=stored_prices
    )
    live_dashboard = LiveDashboard(
        CommitFolder(spark, str(tmp_path / "out")), store_dir, lambda: NOON
    )

    def sample_records() -> list[dict]:
        return [
            record(code, hours, rng.choice([150, 170]), fuel)
            for code, fuel, hours in rng.sample(price_keys, 12)
        ]

    refresh(
        live_dashboard,
        record("1", 0, 95, "LPG"),
        record("1", 70, 1e21),
        record("2", 70, 0.1),
        record("3", 1, 150),
    )
    live_dashboard.folder.compact(LIVE_PRICES, LATEST_PRICES, STATION_DAYS)
    refresh(
        live_dashboard,
        record("1", 70, 140),
        record("4", 30, 150),
        record("9", -40, 10),
        *sample_records(),
    )
    refresh(live_dashboard, record("9", -41, 10), *sample_records())
    refreshed = read_dashboard_tables(live_dashboard.folder)
    for actual, rebuilt in zip(
        refreshed,
        read_dashboard_tables(
            LiveDashboard(live_dashboard.folder, store_dir, lambda: NOON).folder
        ),
    ):
        assert_same_rows(actual, rebuilt)


def test_single_record_refresh_avoids_full_store_scan(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    stations = store.stations().unionByName(
        spark.range(100_000).selectExpr("string(id) AS code"), True
    )
    prices = spark.range(400_000).selectExpr(
        "id AS price_id",
        "string(id % 100000) AS stationcode",
        "'U91' AS fueltype",
        "100D + id % 89 AS price",
        f"TIMESTAMP_NTZ '{NOON}' - INTERVAL 1 HOUR * (id DIV 100000) AS lastupdated",
    )
    store.folder.replace({STATIONS: stations, PRICES: prices})
    live_dashboard = LiveDashboard(
        CommitFolder(spark, str(tmp_path / "out")), store.path, lambda: NOON
    )
    for hours_ago, price_rows in ((-1, 400_001), (2, 400_001)):
        last_stage = max(get_input_records_by_stage(spark))
        refresh(live_dashboard, record("4711", hours_ago, 150))
        assert (
            0
            < sum(
                count
                for stage, count in get_input_records_by_stage(spark).items()
                if stage > last_stage
            )
            < 40_000
        )
        assert rows_of(live_dashboard.folder.latest("fuel"), "price_rows") == [
            (price_rows,)
        ]


def test_double_to_ordinal_matches_ieee754_bit_order(spark):
    ordinals = [
        0,
        1,
        2,
        *(
            2**52 * exponent + offset
            for exponent in (1, 2, 1022, 1023, 1030, 2046)
            for offset in (-1, 0, 1)
        ),
    ]
    ordinals += [2**52 * 2047 - 1, *random.Random(1).sample(range(2**52 * 2047), 3000)]
    values = [
        memoryview(ordinal.to_bytes(8, sys.byteorder)).cast("d")[0]
        for ordinal in ordinals
    ]
    signed_df = column(spark, [*values, *(-value for value in values)], "double")
    actual = dict(rows_of(signed_df.select("value", double_to_ordinal("value"))))
    assert actual == {
        sign * value: sign * ordinal
        for value, ordinal in zip(values, ordinals)
        for sign in (1, -1)
    }
