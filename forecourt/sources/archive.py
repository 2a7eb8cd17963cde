"""Archive of prices moved out of the live store, with a daily summary per series."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.operators.key_filter import may_match, with_keys
from forecourt.operators.skew import fits_broadcast, skew_join
from forecourt.runtime.scratch import materialize
from forecourt.schemas import PRICE_COLUMNS, PRICE_KEY, SERIES_KEY
from forecourt.sources.commits import Commit, CommitFolder
from forecourt.sources.layout import DAY, KeyedTable, oldest, day_partition_filter

ARCHIVED_PRICES = KeyedTable(
    "prices",
    f"{schemas.STORED_PRICES}, last_seq bigint",
    keys=PRICE_KEY,
    rules={"price_id": oldest},
    time_key="lastupdated",
)
ARCHIVED_DAYS = KeyedTable(
    "daily_summary",
    "stationcode string, fueltype string, price_day date, price_rows bigint, open_price double, close_price double, "
    "min_price double, max_price double, avg_price double",
    keys=[*SERIES_KEY, "price_day"],
    time_key="price_day",
)
ARCHIVED_COLUMNS = ["price_id", *PRICE_COLUMNS, "last_seq"]


def select_price_days(prices: DataFrame) -> DataFrame:
    """Select the date of each price's `lastupdated` as `day`."""
    return prices.select(F.to_date("lastupdated").alias(DAY))


class Archive:
    """A snapshot of an archive directory. Like the store, it holds one row per price key, with its original ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = CommitFolder(spark, path)

    def prices(self, predicate: Column | None = None) -> DataFrame:
        """Return the archived prices, optionally filtered by a predicate on the key columns and `day`."""
        return self.folder.merged(ARCHIVED_PRICES, predicate)

    def days(self) -> DataFrame:
        """Return the summary per series and date."""
        return self.folder.merged(ARCHIVED_DAYS)

    def ids_of(self, prices: DataFrame) -> DataFrame:
        """Return the key and `archived_id` of each given price that is already archived. Input keys must be unique.

        The distinct dates, a set bounded by the calendar, are broadcast so that Spark prunes the archive's partitions.
        """
        days = F.broadcast(select_price_days(prices).distinct())
        versions = self.folder.versions(
            ARCHIVED_PRICES, lambda scan: scan.join(days, DAY, "left_semi")
        )
        matched_versions = with_keys(versions, prices.select(*PRICE_KEY))
        # IDs increase monotonically, so the minimum is the original one.
        return matched_versions.groupBy(*PRICE_KEY).agg(
            F.min("price_id").alias("archived_id")
        )

    def take(self, prices: DataFrame, days: Collection[date]) -> Commit:
        """Upsert materialized prices, all dated within `days`, and recompute the affected daily summaries.

        This operation is idempotent.
        """
        summary_input = prices = prices.select(*ARCHIVED_COLUMNS)
        if not self.folder.versions(
            ARCHIVED_PRICES, lambda scan: scan.filter(day_partition_filter(days))
        ).isEmpty():
            summary_input = prices.unionByName(self._beside(prices, days))
        return self.folder.commit(
            {
                ARCHIVED_PRICES: prices,
                ARCHIVED_DAYS: build_daily_summaries(summary_input),
            }
        )

    def _beside(self, prices: DataFrame, days: Collection[date]) -> DataFrame:
        """Return the archived prices that share a series and date with `prices`, excluding those being replaced."""
        day = F.to_date("lastupdated").alias("price_day")
        affected_keys = prices.select(*SERIES_KEY, day).distinct()
        affected_keys = (
            affected_keys
            if fits_broadcast(affected_keys)
            else materialize(affected_keys)
        )
        archived = self.prices(day_partition_filter(days)).select("*", day)
        if not fits_broadcast(affected_keys):
            archived = materialize(archived.filter(may_match(affected_keys)))
        matched = skew_join(
            archived,
            affected_keys,
            ARCHIVED_DAYS.keys,
            "left_semi",
            spread_by=["lastupdated"],
        )
        return matched.join(prices, PRICE_KEY, "left_anti").drop("price_day")


def build_daily_summaries(prices: DataFrame) -> DataFrame:
    """Aggregate prices by series and date into `ARCHIVED_DAYS` rows."""
    priced_at = F.when(F.isnotnull("price"), F.col("lastupdated"))
    return prices.groupBy(*SERIES_KEY, F.to_date("lastupdated").alias("price_day")).agg(
        F.count("*").alias("price_rows"),
        F.min_by("price", priced_at).alias("open_price"),
        F.max_by("price", priced_at).alias("close_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )
