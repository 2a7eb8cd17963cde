"""Daily partition statistics and consistency checks for a store and its archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.runtime.evaluation import create_empty_df, union_all
from forecourt.runtime.scratch import materialize
from forecourt.schemas import PRICE_KEY
from forecourt.sources.archive import (
    ARCHIVED_DAYS,
    ARCHIVED_PRICES,
    build_daily_summaries,
)
from forecourt.sources.commits import CommitFolder
from forecourt.sources.footers import read_footer_ranges
from forecourt.sources.layout import DAY, KeyedTable
from forecourt.sources.store import PRICES, Store

_PARTITION_SCHEMA = f"commit string, table string, {DAY} date"
_PARTITION_STATS_SCHEMA = (
    f"{_PARTITION_SCHEMA}, rows bigint, low bigint, high bigint, pending boolean"
)
# Tolerance for floating-point differences in means due to summation order, relative to the largest absolute price.
_ROUNDING_TOLERANCE = 1e-9


def day_inventory(store: Store) -> DataFrame:
    """Return row counts and the first and last update time per `price_day` and `archived` flag.

    `settled_rows` counts compacted rows. `pending_rows` await compaction in `pending_commits` commits and may supersede
    compacted rows or each other. Only file footers are read, so the cost scales with file count rather than row count.
    Requires an initialised store, since a plain table has no partitions.
    """
    stats_dfs = [
        _read_partition_stats(store.folder, PRICES).withColumn("archived", F.lit(False))
    ]
    if archive := store.archive():
        stats_dfs.append(
            _read_partition_stats(archive.folder, ARCHIVED_PRICES).withColumn(
                "archived", F.lit(True)
            )
        )
    by_day = union_all(stats_dfs).groupBy(F.col(DAY).alias("price_day"), "archived")
    return by_day.agg(
        F.expr("sum(IF(pending, 0, rows)) AS settled_rows"),
        F.expr("sum(IF(pending, rows, 0)) AS pending_rows"),
        F.expr("count_if(pending) AS pending_commits"),
        _micros_to_timestamp("min(low)").alias("first_update"),
        _micros_to_timestamp("max(high)").alias("last_update"),
    )


def find_archive_inconsistencies(store: Store) -> DataFrame:
    """Find violations of the one-to-one key-to-ID mapping across live and archived prices, and stale summaries.

    Returns the number of `cases` per series, `price_day` and `fault`. A `split_key` is a key with multiple IDs.
    A `shared_id` is an ID with multiple keys, reported under the smallest key. A `stale_summary` is a daily summary
    that is missing, has no source prices, or does not match them. A pending correction in the live table that reuses
    its archived ID is valid. The store must have an archive.
    """
    archive = store.archive()
    summary_keys = ARCHIVED_DAYS.keys
    ids = union_all(
        prices.select("price_id", *PRICE_KEY)
        for prices in (store.prices(), archive.prices())
    )
    key = F.struct(*PRICE_KEY)
    by_key = ids.groupBy(*PRICE_KEY).agg(
        (F.min("price_id") < F.max("price_id")).alias("faulty")
    )
    by_id = ids.groupBy("price_id").agg(
        F.min(key).alias("least"), (F.min(key) < F.max(key)).alias("faulty")
    )

    exact_match_cols = [
        "price_rows",
        "open_price",
        "close_price",
        "min_price",
        "max_price",
    ]
    metrics = F.struct(F.struct(*exact_match_cols).alias("exact"), "avg_price")
    summaries = {"kept": archive.days(), "due": build_daily_summaries(archive.prices())}
    stored_df, expected_df = (
        df.select(*summary_keys, metrics.alias(name)) for name, df in summaries.items()
    )
    max_abs_price = "greatest(abs(due.exact.min_price), abs(due.exact.max_price))"
    avg_matches = f"kept.avg_price <=> due.avg_price OR abs(kept.avg_price - due.avg_price) <= {_ROUNDING_TOLERANCE} * {max_abs_price}"

    price_day = F.to_date("lastupdated").alias("price_day")
    violations_by_type = {
        "split_key": by_key.filter("faulty").select("*", price_day),
        "shared_id": by_id.filter("faulty").select("least.*").select("*", price_day),
        "stale_summary": stored_df.join(expected_df, summary_keys, "full").filter(
            f"(kept.exact = due.exact AND ({avg_matches})) IS NOT TRUE"
        ),
    }
    violations = union_all(
        df.select(*summary_keys, F.lit(name).alias("fault"))
        for name, df in violations_by_type.items()
    )
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("cases"))


def _read_partition_stats(folder: CommitFolder, table: KeyedTable) -> DataFrame:
    """Read footer statistics for each active partition of the table."""
    stats_dfs = [create_empty_df(folder.spark, _PARTITION_STATS_SCHEMA)]
    for is_pending, dataset, commits in (
        (False, table.full_copy, folder.copies_of(table)),
        (True, table.changes, folder.changes_to(table)),
    ):
        if paths := [f"{commit.path}/{dataset.name}" for commit in commits]:
            footer_stats = read_footer_ranges(
                folder.spark,
                folder.path,
                paths,
                dataset.schema,
                _PARTITION_SCHEMA,
                table.time_key,
            )
            # Materialize first, or the subquery filter would be pushed below the aggregate and block aggregate pushdown.
            active_stats = materialize(footer_stats).filter(
                F.lit(True) if is_pending else folder.in_newest_copy(table)
            )
            stats_dfs.append(active_stats.withColumn("pending", F.lit(is_pending)))
    return union_all(stats_dfs)


def _micros_to_timestamp(micros_expr: str) -> Column:
    return F.expr(
        f"timestampadd(MICROSECOND, {micros_expr}, TIMESTAMP_NTZ '1970-01-01')"
    )
