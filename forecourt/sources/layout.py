"""Output table definitions: schemas, keys, partitioning and sort order."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.runtime.evaluation import create_empty_df, rebalance_by
from forecourt.runtime.files import NO_SUCCESS_MARKER_OPTIONS, escape_glob

DAY = "day"
COMMIT_NO = "commit_no"

# Parquet skips data at page level, so a lookup in a sorted table reads this many rows per requested key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# Use a callable when building the DataFrame triggers Spark jobs; it runs in parallel with the other table writes.
# An iterable of DataFrames holds the blocks of a very wide table, written as `name`, `name.2` and so on.
Content = DataFrame | Callable[[], DataFrame] | Iterable[DataFrame] | MLWritable


def newest(column: str) -> Column:
    """Merge rule: take the value from the latest commit containing the key, even if it is null."""
    return F.max_by(column, COMMIT_NO)


def oldest(column: str) -> Column:
    """Merge rule: take the value from the earliest commit containing the key."""
    return F.min_by(column, COMMIT_NO)


def day_partition_filter(days: Collection[date] | DataFrame) -> Column:
    """Build a partition filter from literal dates, or from a DataFrame's `day` column evaluated at query time."""
    if isinstance(days, DataFrame):
        return F.array_contains(days.agg(F.collect_set(DAY)).scalar(), F.col(DAY))
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{DAY} IN ({date_literals})" if days else "false")


@dataclass(frozen=True, eq=False)
class Table:
    """Read and write settings for a table. `by_date_of` names a timestamp or date column for daily partitioning."""

    name: str
    schema: str | None = None
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    by_date_of: str | None = None
    sort_by: Sequence[str] = ()

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        writer_schema: StructType | None = None,
    ) -> DataFrame:
        """Read the table from all given folders using its declared schema, falling back to `writer_schema`."""
        if folders:
            paths = [escape_glob(f"{folder}/{self.name}") for folder in folders]
            return spark.read.load(
                paths,
                self.format,
                self.schema or writer_schema,
                recursiveFileLookup=True,
                **self.options,
            )
        if self.schema is None:
            raise FileNotFoundError(f"the table {self.name} has not been written")
        return create_empty_df(spark, self.schema)

    def write(self, content: Content, folder: str) -> StructType | None:
        """Write the table to a folder where it does not exist yet. Return the schema if it is a single DataFrame."""
        path = f"{folder}/{self.name}"
        content = content() if callable(content) else content
        if isinstance(content, DataFrame):
            self._write_rows(content, path)
            return content.schema
        if isinstance(content, MLWritable):
            content.save(path)
        else:
            for number, block in enumerate(content, 1):
                self._write_rows(block, path if number == 1 else f"{path}.{number}")
        return None

    def _write_rows(self, df: DataFrame, path: str) -> None:
        partition_by = list(self.partition_by)
        if self.schema and not partition_by:
            df = df.to(StructType.fromDDL(self.schema))
        if self.by_date_of:
            df = rebalance_by(df.withColumn(DAY, F.to_date(self.by_date_of)), DAY)
            partition_by = [DAY]
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_by, *self.sort_by)
        df.write.save(
            path,
            self.format,
            partitionBy=partition_by,
            **NO_SUCCESS_MARKER_OPTIONS,
            **self.options,
        )


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table with one row per key. Each commit writes only the changed rows.

    A column without an entry in `rules` takes its latest value. Files are sorted by the first key column. For a
    table that grows over time, set `time_key` to its timestamp key column. The table is then partitioned by `day`,
    so reads can prune partitions and compaction rewrites only those that changed.
    """

    name: str
    schema: str
    keys: Sequence[str]
    rules: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    time_key: str | None = None

    @property
    def changes(self) -> Table:
        return self._part(".changes", f"{self.schema}, {COMMIT_NO} int")

    @property
    def full_copy(self) -> Table:
        return self._part("", self.schema)

    @property
    def editions(self) -> Table:
        """The manifest that maps each overwritten date to the commit containing its rows, if any remain."""
        return Table(f"table={self.name}.editions", f"{DAY} date, edition string")

    def fold(self, versions: DataFrame) -> DataFrame:
        """Merge row versions into one row per key using `rules`. The input must have a `commit_no` column."""
        columns = [name for name in versions.columns if name != COMMIT_NO]
        aggregates = [
            self.rules.get(name, newest)(name).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return versions.groupBy(*self.keys).agg(*aggregates).select(*columns)

    def _part(self, suffix: str, schema: str) -> Table:
        name = f"table={self.name}{suffix}"
        return Table(
            name,
            schema,
            options=_SMALL_PAGE_OPTIONS,
            by_date_of=self.time_key,
            sort_by=self.keys[:1],
        )
