"""Deduplicate combined records from the live feed and merge them with the stored history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.keyed import first_per_key, last_per_key, split_affected_rows
from forecourt.plans.dashboard import recent_prices, join_stations
from forecourt.runtime.evaluation import union_all
from forecourt.runtime.scratch import materialize
from forecourt.schemas import COMBINED_COLUMNS, COMBINED_KEY
from forecourt.sources.store import Store


def history_plus_live(store: Store, live_df: DataFrame, as_of: datetime) -> DataFrame:
    """Merge the period's stored prices and the live records into one row per key, preferring the latest live record."""
    live_df = materialize(live_df)
    history_df = join_stations(recent_prices(store, as_of), store.stations())
    affected_df, unaffected_df = split_affected_rows(
        history_df, live_df, COMBINED_KEY, "lastupdated"
    )
    candidates_df = union_all([live_df, affected_df]).withColumn(
        "is_live", F.isnotnull("seq")
    )
    latest_df = last_per_key(
        candidates_df, COMBINED_KEY, ["is_live", "seq"], versions=F.count("*")
    )
    return union_all([latest_df, unaffected_df]).selectExpr(
        *COMBINED_COLUMNS,
        "IF(is_live, 'live', 'history') AS origin",
        "coalesce(versions, 1) AS versions",
    )


def get_first_records(live_df: DataFrame) -> DataFrame:
    """Return the first combined record for each key, with the key's record count and distinct price count."""
    records_df = live_df.select(*COMBINED_KEY, "seq", "price", "brand")
    first_per_price_df = first_per_key(
        records_df, [*COMBINED_KEY, "price"], ["seq"], _copies=F.count("*")
    )
    return first_per_key(
        first_per_price_df,
        COMBINED_KEY,
        ["seq"],
        copies=F.sum("_copies"),
        distinct_prices=F.count("*"),
    ).drop("_copies")
