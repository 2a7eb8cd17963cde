"""Expose the store in Spark's catalog as the SQL views `station`, `price` and `all_price`.

The views are defined in SQL directly over the store's files. Spark resolves them for every query, so a query sees
exactly the commits that completed before it started, regardless of which process wrote them.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import SparkSession

from forecourt.operators.key_filter import build_bloom_filter_sql, may_match_sql
from forecourt.runtime import files
from forecourt.runtime.evaluation import create_empty_df, run_in_parallel
from forecourt.schemas import PRICE_KEY, STATION_COLUMNS, STORED_PRICES
from forecourt.sources.archive import ARCHIVED_PRICES
from forecourt.sources.layout import DAY, Table
from forecourt.sources.store import ARCHIVE_LINK, PRICES, STATIONS, Store

_STORE_PARTS = {
    "station_copies": STATIONS.full_copy,
    "station_changes": STATIONS.changes,
    "price_copies": PRICES.full_copy,
    "price_changes": PRICES.changes,
    "price_editions": PRICES.editions,
    "archive_links": ARCHIVE_LINK.full_copy,
}
_ARCHIVE_PARTS = {
    "price_copies": ARCHIVED_PRICES.full_copy,
    "price_changes": ARCHIVED_PRICES.changes,
    "price_editions": ARCHIVED_PRICES.editions,
}
# Contains a zero-row file for every table, so Spark can infer its schema before any commit has written it.
_PLACEHOLDER_COMMIT = "commit=0-blank"
_FILTER_WORDS = 1 << 18

_STATION_SQL = """
WITH copies AS (FROM {station_copies}), changes AS (FROM {station_changes})
SELECT newest.* FROM (
    SELECT max_by(struct({station_columns}), commit) AS newest
    FROM (
        SELECT {station_columns}, commit FROM copies WHERE commit = (SELECT max(commit) FROM copies)
        UNION ALL
        SELECT {station_columns}, commit FROM changes WHERE commit > (SELECT coalesce(max(commit), '') FROM copies)
    )
    GROUP BY code
)"""
# The `editions` manifests are listed first, so they cannot reference a snapshot missing from later file listings.
_VERSIONS_CTE = """
WITH all_editions AS (FROM {price_editions}),
editions AS (FROM all_editions SELECT * WHERE commit = (SELECT max(commit) FROM all_editions)),
copy AS (
    SELECT price_id, stationcode, fueltype, price, lastupdated, day, 0 AS commit_no
    FROM {price_copies}
    WHERE commit = coalesce(
        try_element_at((SELECT map_from_entries(collect_list(struct(day, edition))) FROM editions), day),
        '{first_copy}'
    )
),
changes AS (
    SELECT price_id, stationcode, fueltype, price, lastupdated, day, commit_no
    FROM {price_changes}
    WHERE commit > (SELECT coalesce(max(commit), '') FROM all_editions)
)"""
# Only dates with uncompacted changes are shuffled.
_DATED_PRICE_SQL = f"""{_VERSIONS_CTE},
changed AS (SELECT collect_set(day) FROM changes)
SELECT * EXCEPT (commit_no) FROM copy WHERE NOT array_contains((FROM changed), day)
UNION ALL
SELECT min_by(price_id, commit_no), stationcode, fueltype, max_by(price, commit_no), lastupdated, day
FROM (SELECT * FROM copy WHERE array_contains((FROM changed), day) UNION ALL SELECT * FROM changes)
GROUP BY stationcode, fueltype, lastupdated, day"""
# An archive is empty before its first commit, so only keys in later commits can have multiple versions.
_MAYBE_REVISED_PREDICATE = may_match_sql("(FROM later_keys)", PRICE_KEY, _FILTER_WORDS)
_ARCHIVED_PRICE_SQL = f"""{_VERSIONS_CTE},
versions AS (SELECT * FROM copy UNION ALL SELECT * FROM changes),
later_keys AS ({build_bloom_filter_sql("(SELECT * FROM changes WHERE commit_no > 1)", PRICE_KEY, _FILTER_WORDS)})
SELECT * EXCEPT (commit_no) FROM versions WHERE NOT {_MAYBE_REVISED_PREDICATE}
UNION ALL
SELECT min_by(price_id, commit_no), stationcode, fueltype, max_by(price, commit_no), lastupdated, day
FROM versions
WHERE {_MAYBE_REVISED_PREDICATE}
GROUP BY stationcode, fueltype, lastupdated, day"""
_PRICE_SQL = "SELECT price_id, stationcode, fueltype, price, lastupdated FROM {prefix}dated_price"
# Returns no rows while the store has no archive. Once it has one, raises an error to avoid incomplete results.
_NO_ARCHIVE_SQL = f"""
SELECT failure.* FROM (
    SELECT CAST(
        raise_error('prices have moved to ' || path || '; set the tables up again') AS struct<{STORED_PRICES}, day date>
    ) AS failure
    FROM {{archive_links}}
)
WHERE failure.day IS NOT NULL"""
_ALL_PRICE_NO_ARCHIVE_SQL = """
SELECT *, false AS archived FROM {prefix}dated_price UNION ALL SELECT *, true FROM {prefix}archived_price"""
# Few live prices fall within the range of the last completed rollover, so a Bloom filter on their keys lets most
# archived rows skip the shuffle.
_NO_CONFLICT_PREDICATE = f"""coalesce(
    lastupdated <= (FROM moved) AND NOT {may_match_sql("(FROM lingering_keys)", PRICE_KEY, _FILTER_WORDS)}, false
)"""
# Prices are archived before they are removed from the store, so listing the store first ensures none are missed.
_ALL_PRICE_SQL = f"""
WITH moved AS (SELECT max(until) FROM {{archive_links}}),
live AS (FROM {{prefix}}dated_price),
old AS (FROM {{prefix}}archived_price),
lingering AS (SELECT * FROM live WHERE day <= date((FROM moved)) AND lastupdated <= (FROM moved)),
lingering_keys AS ({build_bloom_filter_sql("lingering", PRICE_KEY, _FILTER_WORDS)}),
last_day AS (SELECT max(day) FROM old WHERE day >= coalesce(date((FROM moved)), day))
SELECT *, false AS archived FROM live
UNION ALL
SELECT *, true FROM old WHERE {_NO_CONFLICT_PREDICATE}
UNION ALL
SELECT price_id, stationcode, fueltype, price, lastupdated, day, true
FROM (SELECT * FROM old WHERE NOT {_NO_CONFLICT_PREDICATE})
LEFT ANTI JOIN (SELECT * FROM live WHERE day <= (FROM last_day)) USING (day, stationcode, fueltype, lastupdated)"""


def ensure_tables(
    spark: SparkSession,
    store_dir: str,
    database: str | None = None,
    archive_dir: str | None = None,
) -> None:
    """Create the store if it does not exist, and register the `station` and `price` views. No data is copied.

    `dated_price` is `price` with the `day` partition column, for queries that need partition pruning.
    `archived_price` is the equivalent for the archive. `all_price` has one row per key across both, with an
    `archived` flag; it joins the two only on the queried dates. Before the first rollover, pass the `archive_dir`
    it will use. Otherwise `archived_price` and `all_price` fail after the rollover until they are registered again.

    The views are session-scoped by default. With a `database`, they are persisted in the catalog and visible to
    all sessions that share it. This function is idempotent.
    """
    store = Store(spark, store_dir).create()
    view_type, prefix = (
        ("VIEW", f"{_quote_identifier(database)}.")
        if database
        else ("TEMPORARY VIEW", "")
    )
    store_sources = _build_source_sql(spark, store_dir, _STORE_PARTS)
    if archive := store.archive(archive_dir):
        archived_sql = _ARCHIVED_PRICE_SQL.format(
            first_copy="",
            **_build_source_sql(spark, archive.folder.path, _ARCHIVE_PARTS),
        )
    else:
        archived_sql = _NO_ARCHIVE_SQL.format(**store_sources)
    views = {
        "station": _STATION_SQL.format(
            station_columns=", ".join(STATION_COLUMNS), **store_sources
        ),
        "dated_price": _DATED_PRICE_SQL.format(
            first_copy=store.folder.copies_of(PRICES)[0].name, **store_sources
        ),
        "price": _PRICE_SQL.format(prefix=prefix),
        "archived_price": archived_sql,
        "all_price": (_ALL_PRICE_SQL if archive else _ALL_PRICE_NO_ARCHIVE_SQL).format(
            prefix=prefix, **store_sources
        ),
    }
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE {view_type} {prefix}{name} AS {query}")


def _build_source_sql(
    spark: SparkSession, folder: str, tables: Mapping[str, Table]
) -> dict[str, str]:
    """Return the SQL that scans each table across all current and future commits in the folder."""
    root = files.qualify_path(spark, folder)
    if not files.exists(spark, f"{root}/{_PLACEHOLDER_COMMIT}"):
        with suppress(FileExistsError), files.new_folder(
            spark, root, _PLACEHOLDER_COMMIT
        ) as staging:
            run_in_parallel(
                spark,
                *[
                    partial(_write_placeholder, spark, table, staging)
                    for table in tables.values()
                ],
            )
    return {name: _build_scan_sql(root, table) for name, table in tables.items()}


def _write_placeholder(spark: SparkSession, table: Table, folder: str) -> None:
    partition = f"/{DAY}=1970-01-01" if table.by_date_of else ""
    Table(table.name + partition).write(create_empty_df(spark, table.schema), folder)


def _build_scan_sql(root: str, table: Table) -> str:
    pattern = f"{files.escape_glob(root)}/commit=*/{table.name}"
    base_path = root.replace("\\", "\\\\").replace("'", "\\'")
    return f"parquet.{_quote_identifier(pattern)} WITH (basePath = '{base_path}')"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
