"""Parse snapshots: price service responses, each a JSON object with `stations` and `prices` arrays.

Each snapshot is a single row, so its records can be filtered and sorted with array functions, without a shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.feed.records import filter_accepted, decode_prices, extract_raw_fields
from forecourt.feed.topics import RAW_PRICE, RAW_STATION
from forecourt.functions.json_text import parse_arrays_of_objects
from forecourt.functions.numbers import parse_decimal
from forecourt.functions.times import feed_date_text, parse_feed_time
from forecourt.operators.ordered import sum_before
from forecourt.runtime.evaluation import evaluate_once
from forecourt.runtime.scratch import materialize
from forecourt.schemas import COORDINATES, PRICE_COLUMNS

# Prices older than this at the snapshot's fetch time are not published.
RECENT_DAYS = 30

SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]


def documents_to_snapshots(documents: DataFrame) -> DataFrame:
    """Convert whole-text files to snapshots, using the path hash as id and the UTC modification time as fetch time."""
    return documents.selectExpr(
        "xxhash64(_metadata.file_path) AS snapshot_id",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MILLISECOND * unix_millis(_metadata.file_modification_time)"
        " AS fetched_at",
        "value AS body",
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each body into `stations` and `prices` arrays of JSON strings, and add a `readable` flag."""
    return evaluate_once(snapshots, _members=_members()).select(
        *snapshots.columns, F.isnotnull("_members").alias("readable"), "_members.*"
    )


def with_recent_prices(
    parsed_snapshots: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """Add price arrays of (`time`, `element_no`, `payload`): `recent` (sorted) and `untimed` (no valid timestamp)."""
    cutoff = F.col("fetched_at") - F.make_dt_interval(F.lit(days))
    timestamped_prices = F.transform(
        _dated_prices(),
        lambda price: F.struct(
            parse_feed_time(price["time_text"]).alias("time"),
            price["element_no"].alias("element_no"),
            price["payload"].alias("payload"),
        ),
    )
    return evaluate_once(parsed_snapshots, _timed=timestamped_prices).select(
        *parsed_snapshots.columns,
        F.sort_array(F.filter("_timed", lambda price: price["time"] >= cutoff)).alias(
            "recent"
        ),
        F.filter("_timed", lambda price: F.isnull(price["time"])).alias("untimed"),
    )


def snapshot_counts(snapshots: DataFrame) -> DataFrame:
    """Count stations, prices and recent prices per snapshot. Counts are null for unparseable snapshots."""
    count_columns = {
        "station_count": "stations",
        "price_count": "prices",
        "recent_price_count": "recent",
    }
    return snapshots.selectExpr(
        "snapshot_id",
        "readable",
        *[
            f"IF(readable, coalesce(array_size({array}), 0), NULL) AS {name}"
            for name, array in count_columns.items()
        ],
    )


def extract_messages(snapshots: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Extract each snapshot's `messages` (stations, then recent prices by timestamp), `rejects` and counts.

    A body without a `stations` array produces no messages, and the entire snapshot is rejected.
    """
    stations = F.transform(
        "stations", lambda payload, index: _message_struct(RAW_STATION, index, payload)
    )
    messages = F.concat(
        F.filter(stations, lambda message: F.isnotnull(message["payload"])),
        _price_messages(F.col("recent")),
    )
    price_rejects = F.transform(
        "untimed",
        lambda price: _reject_struct(
            price["element_no"], price["payload"], "bad_timestamp"
        ),
    )
    snapshot_reject = F.array(
        _reject_struct(F.lit(None).cast("int"), F.col("body"), "unreadable_snapshot")
    )
    extracted = with_recent_prices(parse_snapshots(snapshots), days).select(
        *SNAPSHOT_ORDER,
        messages.alias("messages"),
        F.when(F.isnull("stations"), snapshot_reject)
        .otherwise(price_rejects)
        .alias("rejects"),
        F.array_size("stations").alias("station_count"),
        F.array_size("recent").alias("recent_price_count"),
    )
    return _with_message_count(extracted)


def extract_same_day_messages(snapshots: DataFrame) -> DataFrame:
    """Build each snapshot's `messages` from the prices whose timestamp string contains the fetch date."""
    parsed_snapshots = evaluate_once(
        parse_snapshots(snapshots), _day=feed_date_text(F.col("fetched_at"))
    )
    same_day = F.filter(
        _dated_prices(), lambda price: price["time_text"].contains(F.col("_day"))
    )
    return _with_message_count(
        parsed_snapshots.select(
            *SNAPSHOT_ORDER, _price_messages(same_day).alias("messages")
        )
    )


def explode_messages(extracted: DataFrame, after_seq: int) -> DataFrame:
    """Explode `messages` into rows, with `seq` starting at `after_seq` + 1. `extracted` must be materialized."""
    offsets = sum_before(
        extracted, "_offset", F.col("message_count"), [], SNAPSHOT_ORDER
    )
    return (
        extracted.join(
            materialize(offsets.select("snapshot_id", "_offset")), "snapshot_id", "left"
        )
        .select(*SNAPSHOT_ORDER, "_offset", F.posexplode("messages"))
        .selectExpr(
            f"_offset + pos + {after_seq + 1} AS seq",
            "col.topic",
            "fetched_at AS received_at",
            "col.payload",
            "snapshot_id",
            "pos + 1 AS message_no",
            "col.element_no",
        )
    )


def last_seq(extracted: DataFrame, after_seq: int) -> DataFrame:
    """Return a single row with the highest `seq` in use after `explode_messages`."""
    return extracted.agg(
        (F.zeroifnull(F.sum("message_count")) + after_seq).alias("last_seq")
    )


def extract_snapshot_rejects(extracted: DataFrame) -> DataFrame:
    """Return one row per unparseable snapshot and per price with an unparseable timestamp."""
    return extracted.select("snapshot_id", F.inline("rejects"))


def extract_price_observations(snapshots: DataFrame) -> DataFrame:
    """Return every snapshot's valid price records, regardless of age, with their `element_no`."""
    decoded = decode_prices(_explode_elements(parse_snapshots(snapshots), "prices"))
    return filter_accepted(decoded).select(
        *SNAPSHOT_ORDER, "element_no", *PRICE_COLUMNS
    )


def extract_raw_stations(parsed_snapshots: DataFrame) -> DataFrame:
    """Extract each station's brand, name, address and coordinates as unvalidated strings."""
    parsed = evaluate_once(
        _explode_elements(parsed_snapshots, "stations"),
        record=extract_raw_fields("station"),
    )
    fields = [f"record.{name}" for name in ("brand", "name", "address", *COORDINATES)]
    return parsed.select("snapshot_id", "element_no", *fields)


def extract_raw_prices(parsed_snapshots: DataFrame) -> DataFrame:
    """Extract the four fields of each price record without validation. Only `price` is parsed as a number."""
    parsed = evaluate_once(
        _explode_elements(parsed_snapshots, "prices"),
        record=extract_raw_fields("price"),
    )
    raw_prices = parsed.select(
        "snapshot_id", "element_no", *[f"record.{name}" for name in PRICE_COLUMNS]
    )
    return raw_prices.withColumn("price", parse_decimal(F.col("price")))


@cache
def _members() -> Column:
    return parse_arrays_of_objects(F.col("body"), ["stations", "prices"])


def _with_message_count(extracted: DataFrame) -> DataFrame:
    return extracted.withColumn("message_count", F.array_size("messages"))


def _explode_elements(parsed_snapshots: DataFrame, array_column: str) -> DataFrame:
    elements = parsed_snapshots.select(
        *SNAPSHOT_ORDER, F.posexplode(array_column).alias("element_no", "payload")
    )
    return elements.dropna(subset="payload")


@cache
def _dated_prices() -> Column:
    # Parsing the whole array in one from_json call is much cheaper than one call per element.
    json_array = F.concat(F.lit("["), F.array_join("prices", ",", "null"), F.lit("]"))
    pairs = F.arrays_zip(
        "prices",
        F.from_json(json_array, "array<struct<lastupdated string>>").alias("fields"),
    )
    price_structs = F.transform(
        F.coalesce(pairs, F.array()),
        lambda pair, index: F.struct(
            pair["fields"]["lastupdated"].alias("time_text"),
            index.alias("element_no"),
            pair["prices"].alias("payload"),
        ),
    )
    return F.filter(price_structs, lambda price: F.isnotnull(price["payload"]))


def _price_messages(prices: Column) -> Column:
    return F.transform(
        prices,
        lambda price: _message_struct(RAW_PRICE, price["element_no"], price["payload"]),
    )


def _message_struct(topic: str, element_no: Column, payload: Column) -> Column:
    return F.struct(
        F.lit(topic).alias("topic"),
        element_no.alias("element_no"),
        payload.alias("payload"),
    )


def _reject_struct(element_no: Column, payload: Column, reason: str) -> Column:
    return F.struct(
        element_no.alias("element_no"),
        payload.alias("payload"),
        F.lit(reason).alias("reason"),
    )
