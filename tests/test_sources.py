"""Tests for commit folders, scratch space, CSV exports and databases."""

from __future__ import annotations

import json
import random
import re
from contextvars import Context
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.jobs.feed import RAW_PRICES, RAW_STATIONS, append_snapshots
from forecourt.jobs.history import export_store, import_exports, load_exports
from forecourt.plans.wide import with_prices
from forecourt.queries.history import store_to_history_export, wide_prices
from forecourt.runtime import files
from forecourt.runtime.scratch import materialize, scratch_dir, scratch_scope
from forecourt.sources.commits import CommitFolder, publish
from forecourt.sources.csv_exports import read_export
from forecourt.sources.layout import KeyedTable, Table, oldest
from forecourt.sources.tables import read_tables
from tests.builders import NOON, price, table, write_tables
from tests.comparison import assert_same_rows, rows_of
from tests.plans import get_executed_plan

NOTES = Table("notes", "key string, note string")
TOTALS = KeyedTable(
    "totals",
    "key string, note string, total bigint, born int",
    ["key"],
    {"total": F.sum, "born": oldest},
)

# Synthetic CSV exports covering every kind of malformed input the loader must handle.
EXPORTS = {
    "fuels": 'Fuel,Name,MainComponent\nU91,"Everyday, ""Plain""",Unleaded\n',
    "companies": "Company,Founded,HQCountry,Source\nAlder,,,\nBirch,long ago,Norway,\n",
    "stations": '\ufeffNo,Brand,Suburb,latitude,longitude\r\n1,Alder,"Elm\\",-33.5,""\r\n2,Unlisted, Oak ,1e1,2\r\n',
    "observations": (
        "No,Station,Date,Time\n10,1,2023-04-01,9:5\n\n11,2,pending,24:00\n12,1,2023-04-01\nNo,Station,Date,Time\n"
    ),
    "prices": 'Observation,FuelCode,Price\n"10","U91","180.5"\n10,U91,NaN\n10,U91,1,checked\n1.0,U91,1\n99,U91,1\n',
}


@pytest.fixture
def folder(spark, tmp_path) -> CommitFolder:
    return CommitFolder(spark, str(tmp_path / "odd [name], {1}"))


def test_latest_and_appended_reads_use_snapshot_until_refresh(spark, folder):
    assert folder.appended(NOTES).count() == folder.latest(NOTES).count() == 0
    folder.commit({NOTES: table(spark, [("a", "first")], NOTES.schema)})
    publish(spark, folder.path, {NOTES: table(spark, [("b", "second")], NOTES.schema)})
    reopened = CommitFolder(spark, folder.path)
    assert rows_of(folder.latest(NOTES)) == [("a", "first")]
    assert rows_of(reopened.latest("notes")) == [("b", "second")]
    folder.refresh()
    assert rows_of(folder.appended(NOTES)) == [("a", "first"), ("b", "second")]


def test_failed_commit_leaves_no_partial_output(spark, folder):
    def raise_error():
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up"):
        folder.commit(
            {NOTES: table(spark, [("a", "lost")], NOTES.schema), "other": raise_error}
        )
    assert files.find(spark, folder.path, "*") == []


def test_concurrent_commit_is_rejected(spark, folder):
    notes = {NOTES: table(spark, [("a", "first")], NOTES.schema)}
    publish(spark, folder.path, notes)
    with pytest.raises(FileExistsError, match="another writer"):
        folder.commit(notes)


def test_keyed_tables_apply_merge_rules_with_concurrent_compaction(spark, folder):
    folder.replace(
        {TOTALS: table(spark, [("a", "old", 1, 0), ("b", "kept", 1, 0)], TOTALS.schema)}
    )
    folder.commit(
        {
            TOTALS: table(
                spark, [("a", "new", 2, 1), ("c", "added", 5, 1)], TOTALS.schema
            )
        }
    )
    compactor = CommitFolder(spark, folder.path)
    folder.commit({TOTALS: table(spark, [("a", None, 4, 2)], TOTALS.schema)})
    compactor.compact(TOTALS)
    expected = [("a", None, 7, 0), ("b", "kept", 1, 0), ("c", "added", 5, 1)]
    assert (
        rows_of(folder.merged(TOTALS))
        == rows_of(CommitFolder(spark, folder.path).merged(TOTALS))
        == expected
    )


def test_replace_from_stale_snapshot_is_rejected(spark, folder):
    totals = {TOTALS: table(spark, [("a", "old", 1, 0)], TOTALS.schema)}
    CommitFolder(spark, folder.path).replace(totals)
    with pytest.raises(FileExistsError, match="another writer"):
        folder.replace(totals)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_file, *_ = materialize(spark.range(3)).inputFiles()
        assert files.exists(spark, inner_file)
    assert not files.exists(spark, inner_file) and outer_df.count() == 3


def test_cluster_requires_shared_scratch_dir():
    def get_cluster_scratch_dir(conf):
        session = Mock(
            conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )
        # Run outside any scratch scope, since the mock session has no file system to clean up.
        return Context().run(scratch_dir, session, "stage")

    assert get_cluster_scratch_dir(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    ).startswith("hdfs:///shared/stage-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_cluster_scratch_dir({})


def write_exports(export_dir, **overrides):
    for name, text in {**EXPORTS, **overrides}.items():
        (export_dir / name).mkdir(parents=True)
        (export_dir / name / "part.csv").write_bytes(text.encode())
    return str(export_dir)


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(11)

    def generate_text():
        return "".join(
            rng.choices(
                ['"', ",", "\\", " ", "\t", "#", "'", "é", "\u2028", "a"],
                k=rng.randrange(5),
            )
        )

    def format_csv_field(text):
        should_quote = '"' in text or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    records = [
        [generate_text() for _ in range(rng.choice([3, 3, 3, 2, 4]))]
        for _ in range(3000)
    ]
    lines = [
        "fuel,name,component",
        *[",".join(map(format_csv_field, record)) for record in records],
    ]
    (tmp_path / "fuels.csv").write_text("\n".join(lines), encoding="utf-8")
    valid_df, malformed_df = read_export(spark, str(tmp_path), "fuels")
    expected = [
        tuple(text or None for text in record) for record in records if len(record) == 3
    ]
    assert_same_rows(rows_of(valid_df), expected)
    assert malformed_df.count() == len(records) - len(expected)


def test_every_line_is_loaded_or_quarantined_unchanged(spark, tmp_path):
    malformed_lines = ["   ", "\t", "2, U91 ,abc", '"3",U91', "#4,U91,1"]
    lines = [
        "observation,fuel_code,price",
        *malformed_lines,
        "",
        *[f"{i},U91,1.5" for i in range(400)],
    ]
    (tmp_path / "prices.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        valid_df, malformed_df = read_export(spark, str(tmp_path), "prices")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert valid_df.count() == 400
    assert_same_rows(rows_of(malformed_df, "line_text"), zip(malformed_lines))


def test_store_round_trips_through_csv_export(spark, tmp_path):
    stations = [
        (
            "0168",
            None,
            None,
            ' "Ålder",\r\n\\ ',
            None,
            "1 Test Road, Unit 2,\tElm Park 2000",
            -33.5,
            float("nan"),
        ),
        ("168", None, None, "", None, "no comma 2000", None, 1e-7),
    ]
    timestamps = [NOON.replace(second=second) for second in (1, 1, 59, 0, 0)]
    price_fields = [
        ("0168", "U91", 1e21),
        ("0168", " dl", None),
        ("0168", "U91", 2.0),
        ("168", "U91", 3.0),
        ("9", "DL", 4.0),
    ]
    prices = [
        (price_id, *fields, timestamp)
        for price_id, (fields, timestamp) in enumerate(zip(price_fields, timestamps))
    ]
    store_dir = write_tables(
        tmp_path / "store", stored_stations=stations, stored_prices=prices
    )

    station_fields = (' "Ålder",  \\ ', "Elm Park", -33.5, None)
    time_fields = ("2024-03-02", "12:00")
    assert rows_of(store_to_history_export(spark, store_dir)) == [
        (1, 1, "0168", *time_fields, " dl", None, *station_fields),
        (1, 1, "0168", *time_fields, "U91", 1e21, *station_fields),
        (2, 1, "0168", *time_fields, "U91", 2.0, *station_fields),
        (3, 2, "168", *time_fields, "U91", 3.0, None, None, None, 1e-7),
    ]
    assert (
        rows_of(
            export_store(spark, store_dir, str(tmp_path / "out")).read("quarantine")
        )
        == prices[-1:]
    )


def test_import_maps_columns_by_header_and_accepts_custom_date_format(spark, tmp_path):
    export_dir = write_exports(
        tmp_path / "in",
        stations="\ufeffSuburb,Postcode,Brand,ServiceStationNo,Longitude,Latitude\nElm,2000,Alder,1,151,-33.5\n",
        observations="ObservationNo,service_station_no,PriceDate,PriceTime\n10,1,1/4/2023,9:05\n11,1,pending,9:05\n",
    )
    tables_dir = import_exports(
        spark, export_dir, str(tmp_path / "out"), date_format="d/M/yyyy"
    ).path
    assert rows_of(
        wide_prices(spark, tables_dir),
        "observation_no",
        "price_date",
        "price",
        "suburb",
        "latitude",
    ) == [
        (10, date(2023, 4, 1), 180.5, "Elm", -33.5),
        (11, None, None, "Elm", -33.5),
    ]
    with pytest.raises(ValueError, match="lacks the columns"):
        import_exports(
            spark, write_exports(tmp_path / "other headers"), str(tmp_path / "out")
        )


def test_load_exports_joins_tables_quarantines_bad_lines_and_is_idempotent(
    spark, tmp_path
):
    write_exports(tmp_path / "in")
    for _ in range(2):
        load_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    output_folder = CommitFolder(spark, str(tmp_path / "out"))
    columns = [
        "observation_no",
        "price_hour",
        "price",
        "fuel_name",
        "suburb",
        "latitude",
        "longitude",
        "hq_country",
    ]
    assert rows_of(output_folder.latest("wide"), *columns) == [
        (10, 9, 180.5, 'Everyday, "Plain"', "Elm\\", -33.5, None, "Independent"),
        (11, None, None, None, " Oak ", 10.0, 2.0, None),
    ]
    assert rows_of(
        output_folder.latest("quarantine"), "dataset", "line_text", "reason"
    ) == [
        ("companies", "Birch,long ago,Norway,", "bad_number"),
        ("observations", "12,1,2023-04-01", "wrong_field_count"),
        ("observations", "No,Station,Date,Time", "bad_number"),
        ("prices", "1.0,U91,1", "bad_number"),
        ("prices", "10,U91,1,checked", "wrong_field_count"),
        ("prices", "10,U91,NaN", "bad_number"),
    ]


def test_landed_files_are_appended_once(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "answer.json").write_text(
        json.dumps({"prices": [price()]}, indent=2)
    )
    for _ in range(2):
        append_snapshots(
            spark, str(tmp_path / "landed"), str(tmp_path / "raw"), documents=True
        )
    assert rows_of(
        CommitFolder(spark, str(tmp_path / "raw")).appended(RAW_PRICES), "price"
    ) == [(172.9,)]


def test_read_export_avoids_materialization_and_skips_one_header_per_file(
    spark, tmp_path
):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            'fuel,name,component\nU91,"a\\",\0\nfuel,name,component\n\0x\n'
        )
    valid_df, malformed_df = read_export(spark, str(tmp_path), "fuels")
    assert {Path(path).name for path in valid_df.inputFiles()} == {
        "a.csv",
        "b.csv",
    } and "Exchange" not in get_executed_plan(valid_df)
    assert (
        rows_of(valid_df, "fuel", "name")
        == [("U91", "a\\")] * 2 + [("fuel", "name")] * 2
    )
    assert malformed_df.count() == 2


def write_imported_and_plain_tables(
    spark, base_dir: Path, observations: list[tuple], prices: list[tuple]
) -> tuple[str, str]:
    """Write the tables via the bucketed CSV import and as plain Parquet files, and return both paths."""
    tables = {
        "observations": observations,
        "prices": prices,
        "stations": [(1, "Alder", "Elm", -33.5, 151.0)],
    }
    csv_by_table = {
        name: "\n".join(
            ",".join("" if value is None else str(value) for value in row)
            for row in [StructType.fromDDL(schemas.TABLES[name]).names, *rows]
        )
        for name, rows in tables.items()
    }
    commit = import_exports(
        spark,
        write_exports(base_dir / "in", **csv_by_table),
        str(base_dir / "it's out"),
        buckets=8,
    )
    return commit.path, write_tables(base_dir / "plain", **tables)


@pytest.mark.parametrize("hot", [False, True])
def test_imported_tables_join_without_a_shuffle_except_for_hot_keys(
    spark, no_broadcast, tmp_path, hot
):
    observations = [
        (observation_no, 1, "2023-04-01", "9:05")
        for observation_no in [None, None, 5, *range(400), *[7] * 200 * hot]
    ]
    prices = [
        (observation_no, "U91", float(i))
        for i, observation_no in enumerate([None, *range(3, 900), *[9] * 500 * hot])
    ]
    table_dirs = write_imported_and_plain_tables(spark, tmp_path, observations, prices)
    for how in ("left", "inner"):
        bucketed_df, unbucketed_df = (
            with_prices(*read_tables(spark, path, "observations", "prices"), how)
            for path in table_dirs
        )
        exchanges = re.findall(r"Exchange (.*)", get_executed_plan(bucketed_df))
        # Bucket pruning reads the few rows matching each hot key from a single bucket.
        assert get_executed_plan(bucketed_df).count("Bucketed: true") == 2 + 2 * hot
        assert (
            get_executed_plan(bucketed_df).count("SelectedBucketsCount: 1 out of 8")
            == 2 * hot
        )
        assert len(exchanges) == 4 * hot and all("_salt" in keys for keys in exchanges)
        assert rows_of(bucketed_df) == rows_of(unbucketed_df)
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]
