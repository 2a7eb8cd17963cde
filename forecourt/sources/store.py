"""The store: a station table keyed by code, and a price table keyed by series and timestamp."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.times import from_micros, timestamp_literal
from forecourt.operators.key_filter import without_keys
from forecourt.operators.keyed import last_per_key, with_unique_ids
from forecourt.runtime import files
from forecourt.runtime.evaluation import create_literal_df, union_all
from forecourt.runtime.scratch import materialize
from forecourt.schemas import PRICE_COLUMNS, PRICE_KEY, STATION_COLUMNS
from forecourt.sources.archive import ARCHIVED_COLUMNS, Archive
from forecourt.sources.commits import Commit, CommitFolder
from forecourt.sources.footers import footer_maxima
from forecourt.sources.layout import DAY, KeyedTable, oldest, day_partition_filter
from forecourt.sources.tables import read_table, table_path

STATIONS = KeyedTable("stations", schemas.STORED_STATIONS, keys=["code"])
# `writes` counts how often ingestion upserted the key, and `last_seq` identifies the last message that did so.
# A key keeps its originally assigned ID.
PRICES = KeyedTable(
    "prices",
    f"{schemas.STORED_PRICES}, writes bigint, last_seq bigint",
    keys=PRICE_KEY,
    rules={"price_id": oldest, "writes": F.sum},
    time_key="lastupdated",
)
# The archive path, the latest archived timestamp, and an upper bound on archived price IDs.
ARCHIVE_LINK = KeyedTable(
    "archive", "path string, until timestamp_ntz, last_id bigint", keys=["path"]
)


class Store:
    """A view of a store folder: its state when opened, plus any writes made through this object.

    An upsert writes only the changed rows, so its cost does not grow with the store. A folder containing
    the plain tables `stored_stations` and `stored_prices` can also be read as a store.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.folder = CommitFolder(spark, path)
        self._measured: set[str] = set()
        self._maxima: dict[str, int] = {}
        self._links: dict[str, Row] = {}

    def stations(self) -> DataFrame:
        """Return all stations."""
        plain_df = self._plain("stored_stations")
        return self.folder.merged(STATIONS) if plain_df is None else plain_df

    def prices(self, predicate: Column | None = None) -> DataFrame:
        """Return live prices, optionally filtered on their key columns and the `day` partition column."""
        plain_df = self._plain("stored_prices")
        if plain_df is None:
            return self.folder.merged(PRICES, predicate)
        if predicate is not None:
            plain_df = (
                plain_df.withColumn(DAY, F.to_date("lastupdated"))
                .filter(predicate)
                .drop(DAY)
            )
        return plain_df.selectExpr("*", "0L AS writes", "bigint(NULL) AS last_seq")

    def prices_after(self, cutoff: datetime) -> DataFrame:
        """Return live prices updated strictly after the cutoff. Earlier partitions are pruned."""
        return self.prices(updated_after(cutoff))

    def prices_until(self, cutoff: datetime) -> DataFrame:
        """Return live prices updated at or before the cutoff. Later partitions are pruned."""
        return self.prices(_updated_at_or_before(cutoff))

    def archive(self, path: str | None = None) -> Archive | None:
        """Return the linked archive, or the one at `path` if nothing is archived yet. A store can have only one."""
        if not (link := self._link()):
            return Archive(self.spark, path) if path else None
        if path and link.path != files.qualify_path(self.spark, path):
            raise ValueError(f"the store at {self.path} has its archive at {link.path}")
        return Archive(self.spark, link.path)

    def all_prices(self, predicate: Column | None = None) -> DataFrame:
        """Return live and archived prices, filtered as in `prices`, with one row per key and an `archived` flag.

        A correction to an archived price stays live, and overrides the archived row, until it is archived itself.
        """
        live_df = self.prices(predicate).select(
            *ARCHIVED_COLUMNS, F.lit(False).alias("archived")
        )
        if not (link := self._link()):
            return live_df
        in_archive_range = (
            _updated_at_or_before(link.until)
            if predicate is None
            else _updated_at_or_before(link.until) & predicate
        )
        override_keys = materialize(self.prices(in_archive_range).select(*PRICE_KEY))
        archived_df = without_keys(self.archive().prices(predicate), override_keys)
        return live_df.unionByName(archived_df.withColumn("archived", F.lit(True)))

    def latest_update(self, default: datetime) -> datetime:
        """Return the latest price timestamp, or `default` if there are no prices.

        Uses Parquet footer statistics. Plain tables are scanned instead, as their files may come from any writer.
        """
        if not self.folder.commits:
            return self.prices().agg(F.max("lastupdated")).first()[0] or default
        return (
            default
            if (micros := self._greatest("lastupdated")) is None
            else from_micros(micros)
        )

    def last_price_id(self) -> int:
        """Return an upper bound on all live and archived price IDs, computed the same way as `latest_update`."""
        if not self.folder.commits:
            return self.prices().agg(F.max("price_id")).first()[0] or 0
        return max(
            self._greatest("price_id") or 0,
            link.last_id if (link := self._link()) else 0,
        )

    def create(self, source: Store | None = None) -> Store:
        """Create any missing tables, either empty or copied from the `source` store."""
        source = source or self
        readers = {STATIONS: source.stations, PRICES: source.prices}
        if missing_tables := {
            table: reader
            for table, reader in readers.items()
            if not self.folder.copies_of(table)
        }:
            self.folder.replace(missing_tables)
        return self

    def station_changes(self, stations: DataFrame) -> DataFrame:
        """Return the rows to upsert into `STATIONS`: the latest record by `seq` for each code."""
        return last_per_key(
            stations.select("seq", *STATION_COLUMNS), ["code"], ["seq"]
        ).drop("seq")

    def price_changes(self, prices: DataFrame) -> DataFrame:
        """Return the rows to upsert into `PRICES`: the latest record by `seq` for each key.

        Rows with an archived key reuse the archived ID. All others get an unused ID, which takes effect only
        if the key is new.
        """
        latest_df = last_per_key(
            prices.select("seq", *PRICE_COLUMNS),
            PRICE_KEY,
            ["seq"],
            writes=F.count("*"),
        )
        latest_df = latest_df.withColumnRenamed("seq", "last_seq")
        changes = with_unique_ids(
            latest_df, "price_id", PRICE_KEY, self.last_price_id()
        )
        if not self._link():
            return changes
        changes = materialize(changes)
        joined_df = changes.join(self.archived_ids(changes), PRICE_KEY, "left")
        return joined_df.withColumn(
            "price_id", F.coalesce("archived_id", "price_id")
        ).drop("archived_id")

    def archived_ids(self, prices: DataFrame) -> DataFrame:
        """Look up `Archive.ids_of` for prices within the archived time range. The store must have an archive."""
        return self.archive().ids_of(
            prices.filter(F.col("lastupdated") <= timestamp_literal(self._link().until))
        )

    def corrections(self) -> DataFrame:
        """Return live prices whose key also exists in the archive. The store must have an archive."""
        candidates_df = materialize(self.prices_until(self._link().until))
        return candidates_df.join(
            self.archived_ids(candidates_df), PRICE_KEY, "left_semi"
        )

    def remove_prices(
        self,
        archived_df: DataFrame,
        archive: Archive,
        days: DataFrame,
        read_retained: Callable[[Column], DataFrame] | None = None,
    ) -> Commit:
        """Remove archived prices and update the archive link. Only their `days_to_rewrite` are rewritten.

        When most prices are removed, pass `read_retained` to avoid the anti join. It takes a predicate, like
        `prices`, and returns the rows to keep.
        """
        partition_filter = day_partition_filter(days)
        retained_df = (
            read_retained(partition_filter)
            if read_retained
            else without_keys(
                self.prices(partition_filter), archived_df.select("price_id")
            )
        )
        timestamps_df = union_all(
            [
                archived_df.selectExpr("lastupdated AS until"),
                self.folder.merged(ARCHIVE_LINK),
            ]
        )
        link = timestamps_df.agg(
            F.lit(files.qualify_path(self.spark, archive.folder.path)).alias("path"),
            F.max("until").alias("until"),
            F.lit(self.last_price_id()).cast("bigint").alias("last_id"),
        )
        return self.folder.replace({PRICES: retained_df, ARCHIVE_LINK: link}, days)

    def days_to_rewrite(self, archived_days: Collection[date]) -> DataFrame:
        """Return each `day` with prices to remove, plus those with changes that the same rewrite will compact."""
        archived_days_df = create_literal_df(
            self.spark, [(str(day),) for day in archived_days], f"{DAY} date"
        )
        return archived_days_df.union(self.folder.changed_days(PRICES))

    def _link(self) -> Row | None:
        for commit in self.folder.copies_of(ARCHIVE_LINK):
            if commit.name not in self._links:
                self._links = {commit.name: commit.read(ARCHIVE_LINK.full_copy).first()}
        return next(iter(self._links.values()), None)

    def _greatest(self, column: str) -> int | None:
        """Return the column's maximum. Commits are immutable, so footers are read only for new commits."""
        commits_by_table = {
            PRICES.full_copy: self.folder.copies_of(PRICES),
            PRICES.changes: self.folder.changes_to(PRICES),
        }
        folders = {
            f"{commit.path}/{table.name}"
            for table, commits in commits_by_table.items()
            for commit in commits
        }
        if new_folders := sorted(folders - self._measured):
            (maxima_row,) = footer_maxima(
                self.spark, new_folders, PRICES.schema, ["price_id", "lastupdated"]
            ).collect()
            new_maxima = {
                name: value
                for name, value in maxima_row.asDict().items()
                if value is not None
            }
            self._maxima |= {
                name: max(value, self._maxima.get(name, value))
                for name, value in new_maxima.items()
            }
            self._measured = folders
        return self._maxima.get(column)

    def _plain(self, name: str) -> DataFrame | None:
        if self.folder.commits or not files.exists(
            self.spark, table_path(self.path, name)
        ):
            return None
        return read_table(self.spark, self.path, name)


def open_store(spark: SparkSession, path: str) -> Store:
    """Open an existing store. Raise if the path is missing, so that a typo is not treated as an empty store."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no store at {path}")
    return Store(spark, path)


def updated_after(cutoff: datetime) -> Column:
    """Build a predicate for prices updated strictly after the cutoff that also prunes `day` partitions."""
    return F.expr(
        f"{DAY} >= DATE '{cutoff.date()}' AND lastupdated > TIMESTAMP_NTZ '{cutoff}'"
    )


def _updated_at_or_before(cutoff: datetime) -> Column:
    return F.expr(
        f"{DAY} <= DATE '{cutoff.date()}' AND lastupdated <= TIMESTAMP_NTZ '{cutoff}'"
    )
