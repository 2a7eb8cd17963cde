"""Decode and validate the JSON records in a `payload` column.

The decoders preserve all rows and input columns. An invalid row has its first failed check in
`reject_reason` and nulls in the record fields. Downstream steps record rejections in the same column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.json_text import Layout, parse_record, to_json_object
from forecourt.functions.numbers import parse_decimal
from forecourt.functions.times import feed_time_text, parse_feed_time
from forecourt.runtime.evaluation import evaluate_once, union_all
from forecourt.schemas import (
    COMBINED_COLUMNS,
    COORDINATES,
    PRICE_COLUMNS,
    STATION_COLUMNS,
)
from forecourt.sources.layout import Table

# Minimum and maximum valid price, inclusive.
PRICE_RANGE = (0.0, 1000.0)
# Station fields that may be null or empty.
OPTIONAL_STATION_FIELDS = ("stationid", "brandid")

QUARANTINE = Table(
    "quarantine", "seq bigint, topic string, payload string, reason string"
)
COMBINED_LOG = Table(
    "combined_log",
    f"seq bigint, fueltype string, price double, lastupdated string, {schemas.STORED_STATIONS}",
    "json",
    options={"ignoreNullFields": "false"},
)

_NUMERIC_FIELDS = ("price", *COORDINATES)
_COLUMNS = {
    "price": PRICE_COLUMNS,
    "station": STATION_COLUMNS,
    "combined": COMBINED_COLUMNS,
}
_LAYOUTS: Mapping[str, Layout] = {
    "price": {
        name: float if name in _NUMERIC_FIELDS else str for name in PRICE_COLUMNS
    },
    "combined": {
        name: float if name in _NUMERIC_FIELDS else str for name in COMBINED_COLUMNS
    },
    "station": {
        **dict.fromkeys(
            ["brandid", "stationid", "brand", "code", "name", "address"], str
        ),
        "location": dict.fromkeys(COORDINATES, float),
    },
}


def extract_raw_fields(kind: str) -> Column:
    """Return a `price` or `station` record as a struct of unvalidated strings, preserving number formatting."""
    return _build_parse_expressions(kind)[0]


def with_price_fields(messages: DataFrame) -> DataFrame:
    """Add the four price columns without validation. Missing or unparseable values are null."""
    return _parse_messages(messages, "price").drop("record")


def decode_prices(
    messages: DataFrame, price_range: tuple[float, float] = PRICE_RANGE
) -> DataFrame:
    """Add `reject_reason` and the typed columns of a price record."""
    min_price, max_price = price_range
    reject_rules = {
        "bad_json": "record IS NULL",
        "missing_field": "NOT record.complete",
        "bad_price": f"price IS NULL OR price NOT BETWEEN double('{min_price}') AND double('{max_price}')",
        "bad_timestamp": "lastupdated IS NULL",
        "empty_field": "size(record.empty_keys) > 0",
    }
    return _validate_records(
        _parse_messages(messages, "price"),
        messages.columns,
        PRICE_COLUMNS,
        reject_rules,
    )


def decode_stations(messages: DataFrame) -> DataFrame:
    """Add `reject_reason` and the eight columns of a station record, with coordinates flattened from `location`."""
    reject_rules = {
        "bad_json": "record IS NULL",
        "missing_field": "NOT record.complete",
        "bad_coordinates": "latitude + longitude IS NULL AND NOT array_contains(record.empty_keys, 'location')",
        "empty_field": f"size(array_except(record.empty_keys, array{OPTIONAL_STATION_FIELDS})) > 0",
    }
    return _validate_records(
        _parse_messages(messages, "station"),
        messages.columns,
        STATION_COLUMNS,
        reject_rules,
    )


def decode_combined(messages: DataFrame) -> DataFrame:
    """Add `reject_reason` and the typed columns of a combined record. Only the key fields and price are required."""
    reject_rules = {
        "bad_json": "record IS NULL",
        "bad_price": "price IS NULL",
        "bad_timestamp": "lastupdated IS NULL",
        "empty_field": "coalesce(code, '') = '' OR coalesce(fueltype, '') = ''",
    }
    return _validate_records(
        _parse_messages(messages, "combined"),
        messages.columns,
        COMBINED_COLUMNS,
        reject_rules,
    )


def mark_rejected(df: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Set `reject_reason` on rows that match the condition, unless they are already rejected."""
    return df.withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(condition, reason))
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Keep the rows with a null `reject_reason` and drop that column."""
    return df.filter(F.isnull("reject_reason")).drop("reject_reason")


def to_quarantine_rows(*validated_dfs: DataFrame) -> DataFrame:
    """Return the rejected messages in the `QUARANTINE` schema."""
    columns = ["seq", "topic", "payload", "reject_reason AS reason"]
    return union_all(df.selectExpr(*columns) for df in validated_dfs).filter(
        "reason IS NOT NULL"
    )


def combined_fields() -> list[Column | str]:
    """Return the fields of a combined record, formatted for publishing and logging."""
    return [
        "fueltype",
        "price",
        feed_time_text(F.col("lastupdated")).alias("lastupdated"),
        *STATION_COLUMNS,
    ]


def combined_payload() -> Column:
    """Serialize a row's combined record to a JSON string."""
    return to_json_object(*combined_fields())


def station_payload() -> Column:
    """Cast string coordinates in a valid station's payload to numbers. Other payloads are left unchanged."""
    numeric_location = """to_variant_object(transform_values(
        try_cast(value AS map<string, variant>),
        (field, given) -> CASE field
            WHEN 'latitude' THEN latitude::variant WHEN 'longitude' THEN longitude::variant ELSE given END
    ))"""
    payload_map = "from_json(payload, 'map<string, variant>')"
    normalized = F.expr(
        f"to_json(transform_values({payload_map}, (key, value) -> IF(key = 'location', {numeric_location}, value)))"
    )
    return F.coalesce(
        F.when(F.col("payload").rlike(r'itude"\s*:\s*"'), normalized), "payload"
    )


def _parse_messages(messages: DataFrame, kind: str) -> DataFrame:
    record, columns = _build_parse_expressions(kind)
    return evaluate_once(evaluate_once(messages, record=record), **columns)


@cache
def _build_parse_expressions(kind: str) -> tuple[Column, Mapping[str, Column]]:
    """Build the parsed `record` and typed columns for `kind`. Cached because every micro-batch needs them."""
    columns = {name: F.col(f"record.{name}") for name in _COLUMNS[kind]}
    for name, parse in {
        **dict.fromkeys(_NUMERIC_FIELDS, parse_decimal),
        "lastupdated": parse_feed_time,
    }.items():
        if name in columns:
            columns[name] = parse(columns[name])
    return parse_record(F.col("payload"), _LAYOUTS[kind]), columns


def _validate_records(
    parsed: DataFrame,
    input_columns: Sequence[str],
    record_columns: Sequence[str],
    reject_rules: Mapping[str, str],
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    return parsed.withColumn(
        "reject_reason", F.expr(f"CASE {when_clauses} END")
    ).selectExpr(
        *input_columns,
        "reject_reason",
        *[
            f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
            for name in record_columns
        ],
    )
