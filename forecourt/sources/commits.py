"""Append-only output folders with atomic commits.

A commit is a subfolder, `commit=<number>-<label>`, containing all output of one run or micro-batch. It is written to
a hidden staging folder and then renamed, so its tables become visible atomically and failed or retried writes are
safe. Commits are never modified or deleted.

Keyed tables are stored in `commit=<...>/table=<name>/day=<date>`, which enables partition discovery and pruning.
A folder supports one writer at a time and, like Spark's checkpoints, requires a file system with atomic rename.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.key_filter import may_match
from forecourt.operators.keyed import split_affected_rows
from forecourt.operators.skew import fits_broadcast
from forecourt.runtime import files
from forecourt.runtime.evaluation import (
    create_empty_df,
    estimate_size_bytes,
    run_in_parallel,
    union_all,
)
from forecourt.sources.layout import (
    COMMIT_NO,
    DAY,
    Content,
    KeyedTable,
    Table,
    day_partition_filter,
)

_COMMIT_GLOB = "commit=" + "[0-9]" * 9
# Label prefix for snapshot commits. It sorts a snapshot after the commit whose number it shares.
_COPY_LABEL = "~"

Outputs = Mapping[str | Table | KeyedTable, Content]


@dataclass(frozen=True)
class Commit:
    """A completed commit. `schemas` holds its table schemas if this process wrote it."""

    spark: SparkSession
    folder: str
    name: str
    schemas: Mapping[str, StructType | None] = field(default_factory=dict)

    @property
    def number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def label(self) -> str:
        return self.name.partition("-")[2]

    @property
    def path(self) -> str:
        return f"{self.folder}/commit={self.name}"

    @cached_property
    def tables(self) -> set[str]:
        return set(self.schemas or files.find(self.spark, self.path, "*"))

    def read(self, table: str | Table) -> DataFrame:
        """Read a table as written by this commit."""
        table = _as_table(table)
        return table.read(self.spark, [self.path], self.schemas.get(table.name))


class CommitFolder:
    """A view of an output folder: the commits present when it was opened, plus those written through this view."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits: list[Commit] = []
        self.refresh()

    def refresh(self) -> None:
        """Discover commits made by other writers. Their contents are listed lazily."""
        self.commits += [
            Commit(self.spark, self.path, name)
            for name in self._unseen(f"{_COMMIT_GLOB}-*")
        ]
        self.commits.sort(key=lambda commit: commit.name)

    @property
    def last_number(self) -> int:
        return self.commits[-1].number if self.commits else 0

    def last_labelled(self, prefix: str) -> Commit | None:
        """Return the latest commit whose label starts with `prefix`, or None."""
        return next(
            (
                commit
                for commit in reversed(self.commits)
                if commit.label.startswith(prefix)
            ),
            None,
        )

    def last_holding(self, table: str | Table) -> Commit | None:
        """Return the latest commit that wrote the table, or None."""
        return next(
            (
                commit
                for commit in reversed(self.commits)
                if _as_table(table).name in commit.tables
            ),
            None,
        )

    def holding(self, table: Table, after: int = -1) -> list[Commit]:
        """Return the commits numbered above `after` that wrote the table."""
        return [
            commit
            for commit in self.commits
            if commit.number > after and table.name in commit.tables
        ]

    def copies_of(self, table: KeyedTable) -> list[Commit]:
        """Return the table's latest full snapshot commit, followed by any later partition overwrites."""
        snapshots = []
        for commit in reversed(self.commits):
            if (
                commit.label.startswith(_COPY_LABEL)
                and table.full_copy.name in commit.tables
            ):
                snapshots.append(commit)
                if table.editions.name not in commit.tables:
                    break
        return snapshots[::-1]

    def changes_to(self, table: KeyedTable) -> list[Commit]:
        """Return the commits whose changes have not yet been compacted into a snapshot."""
        snapshots = self.copies_of(table)
        return self.holding(table.changes, snapshots[-1].number if snapshots else -1)

    def commit(self, outputs: Outputs, label: str | None = None) -> Commit:
        """Write the tables as a single new commit. Rows for a keyed table must have unique keys."""
        number, tables = self.last_number + 1, {}
        for table, content in outputs.items():
            if isinstance(table, KeyedTable):
                table = table.changes
                content = partial(_with_commit_no, content, number)
            tables[_as_table(table)] = content
        return self._write(
            f"{number:09d}-{label or uuid4().hex}",
            tables,
            f"commit={number:09d}-[^{_COPY_LABEL}]*",
        )

    def replace(self, outputs: Outputs, days: DataFrame | None = None) -> Commit:
        """Write snapshots of keyed tables, superseding all of their changes in this view.

        With `days`, a table with a time key is overwritten only on those dates, which must include its `changed_days`.
        The snapshot reuses the number of the last commit in the view, so concurrent commits from a running job
        still apply on top of it.
        """
        name = f"{self.last_number:09d}-{_COPY_LABEL}{time.time_ns()}"
        tables = {}
        for table, content in outputs.items():
            tables[
                table.full_copy if isinstance(table, KeyedTable) else _as_table(table)
            ] = content
            if days is not None and isinstance(table, KeyedTable) and table.time_key:
                manifest_df = union_all(
                    [
                        days.select(DAY, F.lit(name).alias("edition")),
                        self._editions(table),
                    ]
                )
                tables[table.editions] = manifest_df.groupBy(DAY).agg(
                    F.max("edition").alias("edition")
                )
        return self._write(name, tables, f"{_COMMIT_GLOB}-{_COPY_LABEL}*")

    def compact(self, *tables: KeyedTable) -> Commit | None:
        """Compact the changes of keyed tables into snapshots, skipping unchanged tables and partitions."""
        self.refresh()
        changed_tables = [table for table in tables if self.changes_to(table)]
        changed_day_dfs = [
            self.changed_days(table) for table in changed_tables if table.time_key
        ]
        days = union_all(changed_day_dfs) if changed_day_dfs else None
        outputs = {
            table: partial(
                self.merged,
                table,
                day_partition_filter(days) if table.time_key else None,
            )
            for table in changed_tables
        }
        return self.replace(outputs, days) if outputs else None

    def changed_days(self, table: KeyedTable) -> DataFrame:
        """Return the `day` of every uncompacted change."""
        return self._partitioned(table.changes, self.changes_to(table)).select(DAY)

    def latest(self, table: str | Table) -> DataFrame:
        """Read the latest version of a table that each commit overwrites."""
        commit = self.last_holding(table)
        return commit.read(table) if commit else self.appended(table)

    def appended(self, table: str | Table, after: int = -1) -> DataFrame:
        """Read an append-only table from all commits numbered above `after`."""
        table = _as_table(table)
        return table.read(
            self.spark, [commit.path for commit in self.holding(table, after)]
        )

    def merged(self, table: KeyedTable, predicate: Column | None = None) -> DataFrame:
        """Read the current state of a keyed table, optionally filtered on its key columns and `day`."""
        if not self.copies_of(table) and self.changes_to(table)[1:]:
            return self._folded_changes(table, predicate)
        snapshot, changes = self._parts(table, predicate)
        if not self.changes_to(table):
            return snapshot.drop(DAY)
        if not self.copies_of(table):
            return changes.drop(DAY, COMMIT_NO)
        affected_df, unaffected_df = split_affected_rows(
            snapshot, changes, table.keys, table.time_key
        )
        if table.time_key:
            affected_df = affected_df.filter(
                day_partition_filter(self.changed_days(table))
            )
        versions = changes.unionByName(affected_df.withColumn(COMMIT_NO, F.lit(0)))
        return table.fold(versions.drop(DAY)).unionByName(unaffected_df.drop(DAY))

    def versions(
        self,
        table: KeyedTable,
        scan_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a keyed table's unmerged row versions. This is cheaper when duplicate keys are acceptable.

        `scan_filter` is applied directly to each scan, before the `day` column is dropped.
        """
        return union_all(
            scan_filter(df).drop(DAY, COMMIT_NO) for df in self._parts(table, None)
        )

    def in_newest_copy(self, table: KeyedTable) -> Column:
        """Build a partition filter on `commit` and `day` that selects the latest snapshot of each date."""
        snapshots = self.copies_of(table)
        if not snapshots[1:]:
            return F.lit(True)
        # The manifest has one row per date. Spark evaluates the subquery first and uses it to prune partitions.
        commit_by_day = (
            self._editions(table)
            .coalesce(1)
            .agg(F.map_from_entries(F.collect_list(F.struct("*"))))
        )
        return F.col("commit") == F.coalesce(
            F.try_element_at(commit_by_day.scalar(), F.col(DAY)),
            F.lit(snapshots[0].name),
        )

    def _parts(self, table: KeyedTable, predicate: Column | None) -> list[DataFrame]:
        """Return the latest snapshot of every date and the uncompacted changes."""
        snapshot = self._partitioned(table.full_copy, self.copies_of(table)).filter(
            self.in_newest_copy(table)
        )
        parts = snapshot, self._partitioned(table.changes, self.changes_to(table))
        return [
            (df if predicate is None else df.filter(predicate)).drop("commit", "table")
            for df in parts
        ]

    def _folded_changes(self, table: KeyedTable, predicate: Column | None) -> DataFrame:
        """Merge a table that has multiple commits and no snapshot.

        If the first commit is large and holds most of the data, only its potentially updated rows are merged.
        """
        commits = self.changes_to(table)
        parts = [
            self._partitioned(table.changes, commit_group)
            for commit_group in (commits[:1], commits[1:])
        ]
        base_df, updates_df = [
            (df if predicate is None else df.filter(predicate)).drop(
                "commit", "table", DAY
            )
            for df in parts
        ]
        if fits_broadcast(base_df) or estimate_size_bytes(
            base_df
        ) < estimate_size_bytes(updates_df):
            return table.fold(base_df.unionByName(updates_df))
        maybe_updated = may_match(updates_df.select(*table.keys))
        merged_df = table.fold(base_df.filter(maybe_updated).unionByName(updates_df))
        return merged_df.unionByName(base_df.filter(~maybe_updated).drop(COMMIT_NO))

    def _editions(self, table: KeyedTable) -> DataFrame:
        commit_paths = [
            commit.path
            for commit in self.copies_of(table)[-1:]
            if table.editions.name in commit.tables
        ]
        return table.editions.read(self.spark, commit_paths)

    def _partitioned(self, table: Table, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{table.schema}, commit string, table string" + (
            f", {DAY} date" if table.by_date_of else ""
        )
        paths = [files.escape_glob(f"{commit.path}/{table.name}") for commit in commits]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, table.format, schema, basePath=self.path)

    def _unseen(self, pattern: str) -> set[str]:
        commit_names = {
            name.removeprefix("commit=")
            for name in files.find(self.spark, self.path, pattern)
        }
        return commit_names - {commit.name for commit in self.commits}

    def _write(
        self, name: str, tables: Mapping[Table, Content], conflict_glob: str
    ) -> Commit:
        """Write a commit atomically, failing if another writer has made a conflicting commit.

        A snapshot must be based on all earlier snapshots, and any other commit must have a unique number.
        """
        with files.new_folder(self.spark, self.path, f"commit={name}") as staging:
            schemas = run_in_parallel(
                self.spark,
                *[
                    partial(table.write, content, staging)
                    for table, content in tables.items()
                ],
            )
            if conflicts := self._unseen(conflict_glob):
                raise FileExistsError(
                    f"another writer has committed {min(conflicts)} to {self.path}"
                )
        self.commits.append(
            Commit(
                self.spark,
                self.path,
                name,
                dict(zip((table.name for table in tables), schemas)),
            )
        )
        return self.commits[-1]


def publish(spark: SparkSession, output_dir: str, outputs: Outputs) -> Commit:
    """Write a batch job's tables as a new commit in its output folder."""
    return CommitFolder(spark, output_dir).commit(outputs)


def _with_commit_no(
    changes: DataFrame | Callable[[], DataFrame], number: int
) -> DataFrame:
    return (changes() if callable(changes) else changes).withColumn(
        COMMIT_NO, F.lit(number)
    )


def _as_table(table: str | Table) -> Table:
    return Table(table) if isinstance(table, str) else table
