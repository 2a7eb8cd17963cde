"""Reports over an archive of messages or snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.feed.enrichment import reject_unknown_stations, with_station
from forecourt.feed.gate import INITIAL_WATERMARK, reject_stale, with_watermarks
from forecourt.feed.records import decode_prices, decode_stations
from forecourt.feed.series import add_entry_index, extract_series_entries
from forecourt.feed.snapshots import SNAPSHOT_ORDER
from forecourt.feed.topics import RAW_PRICE, RAW_STATION, filter_by_topic
from forecourt.functions.times import hour_start
from forecourt.operators.keyed import last_per_key
from forecourt.operators.ordered import last_before, max_before
from forecourt.operators.quantiles import QUARTILES, summarise, value_counts
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize
from forecourt.schemas import SERIES_KEY


def classify_messages(
    messages: DataFrame, stations: DataFrame, initial_watermark: datetime
) -> DataFrame:
    """Label each message with its cleaning `outcome` and, if rejected, its `reject_reason`."""
    checked_prices = reject_stale(
        with_watermarks(
            materialize(decode_prices(filter_by_topic(messages, RAW_PRICE))),
            initial_watermark,
        )
    )
    validated_dfs = [
        reject_unknown_stations(with_station(checked_prices, stations.select("code"))),
        decode_stations(filter_by_topic(messages, RAW_STATION)),
    ]
    processed = union_all(
        rows.select(*messages.columns, "reject_reason") for rows in validated_dfs
    )
    return union_all(
        [
            processed.withColumn(
                "outcome", F.coalesce("reject_reason", F.lit("accepted"))
            ),
            messages.filter(~F.col("topic").isin(RAW_PRICE, RAW_STATION)).withColumn(
                "outcome", F.lit("ignored")
            ),
        ]
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Return the message count and first `seq` per arrival date, topic and outcome."""
    return outcomes.groupBy(
        F.to_date("received_at").alias("received_day"), "topic", "outcome"
    ).agg(F.count("*").alias("messages"), F.min("seq").alias("first_seq"))


def orphan_stations(orphans: DataFrame, station_records: DataFrame) -> DataFrame:
    """Summarise orphan prices per station code, with the `seq` of its first station record, if any."""
    orphan_stats = orphans.groupBy("stationcode").agg(
        F.count("*").alias("messages"),
        F.count_distinct("fueltype").alias("fuel_count"),
        F.min("seq").alias("first_seq"),
        F.max("lastupdated").alias("latest_update"),
    )
    first_seen = station_records.groupBy(F.col("code").alias("stationcode")).agg(
        F.min("seq").alias("announced_seq")
    )
    return orphan_stats.join(first_seen, "stationcode", "left")


def compare_watermark_strategies(
    prices: DataFrame, initial_watermark: datetime = INITIAL_WATERMARK
) -> DataFrame:
    """Count each station's valid prices accepted under a global watermark and under per-series watermarks."""
    events = materialize(prices.drop("price"))
    global_results = with_watermarks(events, initial_watermark).selectExpr(
        "stationcode", "passed AS single"
    )
    series_results = with_watermarks(events, initial_watermark, SERIES_KEY).selectExpr(
        "stationcode", "passed AS series"
    )
    return (
        union_all([global_results, series_results])
        .groupBy("stationcode")
        .agg(
            F.expr("count(single) AS valid_prices"),
            F.expr("count_if(single) AS passed_single"),
            F.expr("count_if(series) AS passed_series"),
            F.expr("count_if(series) - count_if(single) AS lost_prices"),
        )
    )


def watermark_impact_by_station(prices: DataFrame) -> DataFrame:
    """Report each station's forward clock skew and how many other stations' prices its watermarks made stale.

    Expects valid prices. A watermark is attributed to the first price with that timestamp.
    """
    events = materialize(
        prices.select("seq", "stationcode", "lastupdated", _delay_seconds())
    )
    watermark_candidate = F.struct(
        "lastupdated", F.bitwise_not("seq").alias("earliness"), "stationcode"
    )
    watermarked = max_before(events, "mark", watermark_candidate, [], ["seq"])
    stale_prices = watermarked.filter(
        "lastupdated < mark.lastupdated AND stationcode <> mark.stationcode"
    )
    clock_skew = events.groupBy("stationcode").agg(
        F.count("*").alias("valid_prices"),
        F.expr("count_if(delay < 0) AS prices_ahead"),
        F.expr("greatest(-min(delay), 0) AS longest_lead_seconds"),
    )
    stale_counts = stale_prices.groupBy("mark.stationcode").agg(
        F.count("*").alias("silenced_prices")
    )
    return clock_skew.join(stale_counts, "stationcode", "left").fillna(
        0, ["silenced_prices"]
    )


def delay_profile(prices: DataFrame) -> DataFrame:
    """Summarise the ingestion delay of valid prices, in seconds, per hour of arrival."""
    delays = prices.select(
        hour_start(F.col("received_at")).alias("hour_start"), _delay_seconds()
    )
    return summarise(
        materialize(value_counts(delays, ["hour_start"], "delay")), ["hour_start"]
    ).selectExpr(
        "hour_start",
        "value_count AS prices",
        "min_value AS min_delay",
        *QUARTILES,
        "max_value AS max_delay",
    )


def series_values(messages: DataFrame) -> DataFrame:
    """Return each series' entries indexed from 0, with non-numeric values set to zero and flagged `defaulted`."""
    entries = materialize(extract_series_entries(messages).drop("lastupdated"))
    return add_entry_index(entries, "entry_no").selectExpr(
        "seq",
        *SERIES_KEY,
        "entry_no",
        "coalesce(price, 0) AS entry_value",
        "price IS NULL AS defaulted",
    )


def price_changes(snapshot_prices: DataFrame) -> DataFrame:
    """Return each series' first record and every record that differs from the previous one.

    Each snapshot is first deduplicated, keeping its last record per series.
    """
    deduplicated = materialize(
        last_per_key(snapshot_prices, [*SNAPSHOT_ORDER, *SERIES_KEY], ["element_no"])
    )
    change_kind = """CASE
        WHEN previous IS NULL THEN 'first'
        WHEN lastupdated > previous.lastupdated THEN 'newer'
        WHEN lastupdated < previous.lastupdated THEN 'older'
        WHEN price <> previous.price THEN 'revised'
    END AS change_kind"""
    return (
        last_before(
            deduplicated,
            "previous",
            F.struct("price", "lastupdated"),
            SERIES_KEY,
            SNAPSHOT_ORDER,
        )
        .selectExpr(
            "snapshot_id",
            *SERIES_KEY,
            change_kind,
            "price",
            "lastupdated",
            "previous.price AS previous_price",
            "previous.lastupdated AS previous_time",
        )
        .dropna(subset="change_kind")
    )


def _delay_seconds() -> Column:
    return F.expr("bigint(received_at - lastupdated) AS delay")
