"""Live dashboard built from stored price history and updated incrementally from the combined topic."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.feed.archive import valid_combined
from forecourt.feed.topics import CLEAN_COMBINED, filter_by_topic
from forecourt.functions.times import timestamp_literal
from forecourt.jobs.dashboard import build_dashboard_tables, build_period_tables
from forecourt.operators.keyed import last_per_key, split_affected_rows
from forecourt.operators.skew import skew_join
from forecourt.plans import dashboard, dashboard_upkeep, maps
from forecourt.runtime.evaluation import memoize, union_all
from forecourt.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from forecourt.schemas import COMBINED_KEY
from forecourt.sources.commits import CommitFolder, Outputs
from forecourt.sources.layout import DAY, KeyedTable, day_partition_filter
from forecourt.sources.store import Store, open_store, updated_after
from forecourt.streaming.runner import (
    Batch,
    Intake,
    Source,
    read_message_stream,
    start_batches,
)

REFRESH_SECONDS = 60
# For batches up to this size, push a station code filter down to the scans to skip unrelated pages.
# A larger batch would hit most pages anyway, so it relies on the join alone.
_FEW_RECORDS = 200

_LIVE_VALUES = ["price", "latitude", "longitude", "seq"]
LIVE_PRICES = KeyedTable(
    "live_prices",
    "code string, fueltype string, lastupdated timestamp_ntz, price double, latitude double, longitude double, "
    "seq bigint",
    keys=COMBINED_KEY,
    rules=dict.fromkeys(_LIVE_VALUES, lambda column: F.max_by(column, "seq")),
    time_key="lastupdated",
)
LATEST_PRICES = KeyedTable(
    "latest_prices",
    f"{LIVE_PRICES.schema}, reported_today boolean, color string, popup string",
    keys=["code", "fueltype"],
)
STATION_DAYS = KeyedTable(
    "station_days",
    "code string, fueltype string, price_day date, price_rows bigint, priced_rows bigint, price_total double, "
    "low_price double, low_time timestamp_ntz, price double, lastupdated timestamp_ntz",
    keys=dashboard.STATION_DAY_KEYS,
    time_key="price_day",
)


class _StationDayVersions(NamedTuple):
    """Station-day aggregates affected by a batch, before and after the batch is applied."""

    old: DataFrame
    new: DataFrame


def start_dashboard(
    spark: SparkSession,
    source: Source,
    store_dir: str,
    output_dir: str,
    progress_dir: str,
    as_of: datetime | None = None,
    intake: Intake = Intake(interval_seconds=REFRESH_SECONDS),
    fuels: Sequence[str] | None = None,
    history: Store | None = None,
) -> StreamingQuery:
    """Build the dashboard from the store, then refresh it as new combined messages arrive.

    If `as_of` is omitted, the current time is used. `history` is an earlier snapshot of the store; the only changes
    since then must be prices that `source` also delivers. Starting from that snapshot applies those prices once,
    as inserts rather than corrections.
    """
    live_dashboard = LiveDashboard(
        CommitFolder(spark, output_dir),
        store_dir,
        lambda: as_of or datetime.now(),
        fuels,
        history,
    )
    stream = filter_by_topic(read_message_stream(spark, source, intake), CLEAN_COMBINED)
    # Late data is safe to accept: the record with the highest `seq` is kept regardless of arrival order.
    intake = replace(intake, accept_late=True)
    keyed_tables = [LIVE_PRICES, LATEST_PRICES, STATION_DAYS]
    return start_batches(
        stream,
        live_dashboard.refresh,
        live_dashboard.folder,
        progress_dir,
        intake,
        keyed_tables,
    )


class LiveDashboard:
    """Maintains the dashboard tables, with a full rebuild at startup and whenever the date changes.

    Between rebuilds, each refresh uses the same store snapshot and updates only the affected station-day aggregates.
    It retracts their old values from the daily totals and adds the new ones. Records newer than all others in their
    station-day are aggregated incrementally; only late or corrected records require rereading earlier prices.
    """

    def __init__(
        self,
        folder: CommitFolder,
        store_dir: str,
        clock: Callable[[], datetime],
        fuels: Sequence[str] | None = None,
        history: Store | None = None,
    ):
        self.folder = folder
        self._store_dir = store_dir
        self._clock = clock
        self._fuels = fuels
        self._rebuild(history)

    def refresh(self, batch: Batch) -> Outputs | None:
        """Return the updated tables and the batch's records, or None if no valid record is in the reporting period."""
        if self._clock().date() != self._today:
            self._rebuild()
        records = valid_combined(batch.rows).filter(
            F.col("lastupdated") > timestamp_literal(self._start)
        )
        records = last_per_key(
            records.select(*COMBINED_KEY, *_LIVE_VALUES), COMBINED_KEY, ["seq"]
        )
        updates, metrics = materialize_with_metrics(
            records, rows=F.count("*"), days=F.collect_set(F.to_date("lastupdated"))
        )
        if not metrics["rows"]:
            return None
        codes = (
            {row.code for row in updates.select("code").collect()}
            if metrics["rows"] <= _FEW_RECORDS
            else None
        )

        get_versions = memoize(
            lambda: self._station_days(updates, metrics["days"], codes)
        )
        get_latest_prices = memoize(
            lambda: self.folder.merged(LATEST_PRICES, _code_filter("code", codes)).drop(
                "color", "popup"
            )
        )

        def build_markers() -> DataFrame:
            previous_prices = get_latest_prices().join(
                updates, LATEST_PRICES.keys, "left_semi"
            )
            return maps.price_markers(
                dashboard.merge_series(
                    previous_prices, dashboard.latest_per_series(updates, self._today)
                )
            )

        def compute_station_counts() -> DataFrame:
            previous_kpis = self.folder.latest("key_figures")
            return dashboard_upkeep.update_station_counts(
                previous_kpis, get_latest_prices(), get_versions().new, self._today
            )

        return {
            **build_dashboard_tables(
                lambda: self._day_figures(*get_versions()),
                compute_station_counts,
                self._today,
                self._fuels,
            ),
            LIVE_PRICES: updates,
            LATEST_PRICES: build_markers,
            STATION_DAYS: lambda: get_versions().new,
        }

    @scratch_scope()
    def _rebuild(self, history: Store | None = None) -> None:
        """Rebuild the dashboard from stored stations, stored prices (from `history` if given) and live records."""
        as_of, self._store = self._clock(), open_store(
            self.folder.spark, self._store_dir
        )
        self._today, self._start = as_of.date(), dashboard.period_start(as_of)
        self._history = history or self._store
        codes = self._store.stations().select("code")
        prices = dashboard.join_stations(
            dashboard.recent_prices(self._history, as_of), codes
        )
        live_prices = self.folder.merged(LIVE_PRICES, updated_after(self._start))
        has_live_prices = bool(
            self.folder.changes_to(LIVE_PRICES) or self.folder.copies_of(LIVE_PRICES)
        )
        if has_live_prices:
            affected, unaffected = split_affected_rows(
                prices, live_prices, COMBINED_KEY, "lastupdated"
            )
            prices = union_all(
                [
                    unaffected,
                    affected.join(live_prices, COMBINED_KEY, "left_anti"),
                    live_prices,
                ]
            )
        station_days = materialize(dashboard.aggregate_station_days(prices))

        def build_markers() -> DataFrame:
            stored_prices = dashboard.latest_prices_for_stations(
                station_days, self._store.stations(), self._today
            )
            price_dfs = stored_prices, dashboard.latest_per_series(
                live_prices, self._today
            )
            return maps.price_markers(
                dashboard.merge_series(*price_dfs)
                if has_live_prices
                else union_all(price_dfs)
            )

        tables = build_period_tables(station_days, self._today, self._fuels)
        self.folder.replace(
            {**tables, LATEST_PRICES: build_markers, STATION_DAYS: station_days}
        )

    def _station_days(
        self, updates: DataFrame, days: Sequence[date], codes: set[str] | None
    ) -> _StationDayVersions:
        existing = self.folder.merged(
            STATION_DAYS, day_partition_filter(days) & _code_filter("code", codes)
        )
        reopened_days = F.collect_set(F.when(F.col("reopened"), F.col("price_day")))
        old, metrics = materialize_with_metrics(
            dashboard_upkeep.find_affected_station_days(existing, updates),
            days=reopened_days,
        )
        prices = (
            self._with_earlier(updates, old.filter("reopened"), metrics["days"], codes)
            if metrics["days"]
            else updates
        )
        base_aggregates = old.filter("NOT reopened").drop("reopened")
        return _StationDayVersions(
            old,
            materialize(dashboard.aggregate_station_days(prices, onto=base_aggregates)),
        )

    def _with_earlier(
        self,
        updates: DataFrame,
        reopened: DataFrame,
        days: Sequence[date],
        codes: set[str] | None,
    ) -> DataFrame:
        """Merge the updates with the existing prices of reopened station-days, keeping the highest `seq` per key."""
        time_filter = day_partition_filter(days) & updated_after(self._start)
        stored_prices = dashboard.to_combined_schema(
            self._history.prices(time_filter & _code_filter("stationcode", codes))
        )
        history = dashboard.join_stations(
            stored_prices,
            self._store.stations().select("code").filter(_code_filter("code", codes)),
        )
        live_prices = self.folder.versions(
            LIVE_PRICES, lambda df: df.filter(time_filter & _code_filter("code", codes))
        )
        existing = union_all([history.withColumn("seq", F.lit(-(2**63))), live_prices])
        existing = existing.withColumn("price_day", F.to_date("lastupdated"))
        reopened_keys = reopened.select(*STATION_DAYS.keys)
        existing = skew_join(
            existing,
            reopened_keys,
            STATION_DAYS.keys,
            "left_semi",
            spread_by=["lastupdated"],
        )
        return last_per_key(
            union_all([existing, updates]).select(*COMBINED_KEY, "price", "seq"),
            COMBINED_KEY,
            ["seq"],
        )

    def _day_figures(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Update daily stats per fuel type, recomputing a date from its station-days if retraction is insufficient."""
        updated_stats = dashboard_upkeep.update_daily_stats(
            self.folder.latest("day_figures"), old, new
        )
        daily_stats, metrics = materialize_with_metrics(
            updated_stats,
            days=F.collect_set(F.when(F.col("unsure"), F.col("price_day"))),
        )
        if not metrics["days"]:
            return daily_stats.drop("unsure")
        needs_recompute = day_partition_filter(metrics["days"])
        unchanged = self.folder.merged(STATION_DAYS, needs_recompute).join(
            new, STATION_DAYS.keys, "left_anti"
        )
        recomputed_stats = dashboard.day_figures(
            union_all(
                [
                    unchanged,
                    new.withColumn(DAY, F.col("price_day")).filter(needs_recompute),
                ]
            )
        )
        incremental_stats = (
            daily_stats.withColumn(DAY, F.col("price_day"))
            .filter(~needs_recompute)
            .drop(DAY, "unsure")
        )
        return materialize(incremental_stats.unionByName(recomputed_stats))


def _code_filter(column: str, codes: set[str] | None) -> Column:
    return F.lit(True) if codes is None else F.col(column).isin(sorted(codes))
