"""Test data builders. All stations, prices and messages are synthetic."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import schemas

ABSENT = object()
NOON = datetime(2024, 3, 2, 12)

_input_file_counter = count(1)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def column(spark: SparkSession, values: Iterable, kind: str = "string") -> DataFrame:
    """Create a DataFrame with the values in column `value` and their indices in column `at`."""
    return table(spark, enumerate(values), f"at int, value {kind}")


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, schemas.TABLES[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_stream_input(input_dir: Path, rows: pa.Table) -> None:
    """Write a file to a stream's input directory, with a later modification time than all previous files."""
    file_number = next(_input_file_counter)
    input_dir.mkdir(parents=True, exist_ok=True)
    staging_path = input_dir / f"_{file_number}.parquet"
    pq.write_table(rows, staging_path)
    os.utime(staging_path, (time.time() + file_number,) * 2)
    staging_path.rename(input_dir / f"{file_number}.parquet")


def price(
    code: object = "1",
    clock: str = "09:30",
    amount: object = 172.9,
    **overrides: object,
) -> dict:
    record = {
        "stationcode": code,
        "fueltype": "U91",
        "price": amount,
        "lastupdated": f"02/03/2024 {clock}:00",
    }
    return _apply_overrides(record, overrides)


def station(code: object = "1", **overrides: object) -> dict:
    record = {
        "stationid": "S1",
        "brandid": "B1",
        "brand": "Alder",
        "code": code,
        "name": "Alder North",
        "address": "1 Test Road",
        "location": {"latitude": -33.5, "longitude": 151.25},
    }
    return _apply_overrides(record, overrides)


def stored_station(
    code: str,
    brand: str | None = "Alder",
    latitude: float = -33.5,
    longitude: float = 151.25,
) -> tuple:
    return code, "S1", "B1", brand, "Alder North", "1 Test Road", latitude, longitude


def at(clock: str, day: int = 2) -> datetime:
    return datetime.fromisoformat(f"2024-03-{day:02d} {clock}")


def messages(
    *records: dict | str | None, prefix: str = "raw", kind: str | None = None
) -> list[tuple]:
    """Build message rows from the records in the given order, assigning topics by record type."""

    def get_topic(record: dict | str | None) -> str:
        return f"{prefix}/{kind or ('station' if isinstance(record, dict) and 'code' in record else 'price')}"

    return [
        (
            seq,
            get_topic(record),
            NOON,
            json.dumps(record) if isinstance(record, dict) else record,
        )
        for seq, record in enumerate(records, 1)
    ]


def message_table(
    spark: SparkSession, *records: dict | str | None, **topic_options: str
) -> DataFrame:
    return table(spark, messages(*records, **topic_options), schemas.MESSAGES)


def _apply_overrides(record: dict, overrides: dict) -> dict:
    return {
        key: value
        for key, value in {**record, **overrides}.items()
        if value is not ABSENT
    }
