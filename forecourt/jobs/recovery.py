"""Recovery of quarantined prices into the store.

The streaming jobs reject a valid price if it is older than the watermark or arrives before its station. The price
itself is still valid, so it can be replayed later, provided that this does not overwrite a subsequent correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.enrichment import with_station
from forecourt.feed.records import QUARANTINE, filter_accepted, decode_prices
from forecourt.jobs.archive import archive_corrections
from forecourt.operators.keyed import split_affected_rows
from forecourt.operators.skew import skew_join
from forecourt.runtime import files
from forecourt.runtime.evaluation import repartition_for_parallelism
from forecourt.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from forecourt.schemas import PRICE_KEY
from forecourt.sources.archive import select_price_days
from forecourt.sources.commits import Commit, CommitFolder
from forecourt.sources.layout import KeyedTable, day_partition_filter
from forecourt.sources.store import PRICES, Store, open_store

RECOVERABLE_REASONS = ("stale", "unknown_station")
RECOVERIES = KeyedTable(
    "recoveries",
    "seq bigint, stationcode string, fueltype string, lastupdated timestamp_ntz, price double, reason string, "
    "outcome string",
    keys=["seq"],
)

_RECORD_COLUMNS = ["seq", *PRICE_KEY, "price", "reason"]
_OUTCOME_EXPR = """CASE
    WHEN code IS NULL THEN 'waiting'
    WHEN seq < newest_seq THEN 'superseded'
    WHEN price_id IS NULL THEN 'inserted'
    WHEN price = stored_price THEN 'unchanged'
    ELSE 'updated'
END AS outcome"""


@scratch_scope()
def recover_prices(
    spark: SparkSession, store_dir: str, run_dir: str | None = None
) -> Commit | None:
    """Upsert quarantined stale and unknown-station prices into the store regardless of age, and record each outcome.

    `run_dir` is the output directory of the streaming run that fed the store: a cleaner's, or `store_dir` by default.
    Outcomes are written to the store's `recoveries` table. A price is `waiting` if its station is still unknown, and
    is retried on the next run. It is `superseded` if a later message has the same key, and otherwise `inserted`,
    `updated` or `unchanged`. Prices and outcomes are committed atomically, and only if there are new outcomes.
    """
    store = open_store(spark, store_dir).create()
    recoverable = repartition_for_parallelism(
        read_unresolved_quarantine(spark, store_dir, run_dir).filter(
            F.col("reason").isin(*RECOVERABLE_REASONS)
        )
    )
    outcomes = _with_outcomes(
        materialize(
            filter_accepted(decode_prices(recoverable.dropna(subset="seq"))).select(
                *_RECORD_COLUMNS
            )
        ),
        store,
    )
    new_outcomes = outcomes.join(
        store.folder.merged(RECOVERIES), ["seq", "outcome"], "left_anti"
    ).select(*outcomes.columns)
    new_outcomes, metrics = materialize_with_metrics(new_outcomes, rows=F.count("*"))

    commit = None
    if metrics["rows"]:
        changes = store.price_changes(
            new_outcomes.filter(F.col("outcome").isin("inserted", "updated"))
        )
        commit = store.folder.commit({PRICES: changes, RECOVERIES: new_outcomes})
    archive_corrections(spark, store_dir)
    return commit


def read_unresolved_quarantine(
    spark: SparkSession, store_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return a streaming run's unresolved quarantine rows: invalid records and prices pending recovery."""
    if run_dir and not files.exists(spark, run_dir):
        raise FileNotFoundError(f"there is no live run at {run_dir}")
    resolved = (
        open_store(spark, store_dir)
        .folder.versions(RECOVERIES)
        .filter("outcome <> 'waiting'")
    )
    return (
        CommitFolder(spark, run_dir or store_dir)
        .appended(QUARANTINE)
        .join(resolved, "seq", "left_anti")
    )


def read_recovery_outcomes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return every recovery outcome, with the currently stored price for its key as `final_price`."""
    store = open_store(spark, store_dir)
    outcomes = store.folder.merged(RECOVERIES)
    stored_prices = _join_stored_prices(
        materialize(outcomes.select(*PRICE_KEY).distinct()), store
    )
    joined = skew_join(outcomes, stored_prices, PRICE_KEY, spread_by=["seq"])
    return joined.selectExpr(*outcomes.columns, "stored_price AS final_price")


def _with_outcomes(prices: DataFrame, store: Store) -> DataFrame:
    keys = materialize(prices.groupBy(*PRICE_KEY).agg(F.max("seq").alias("newest_seq")))
    stored_prices = _join_stored_prices(keys, store).withColumn(
        "newest_seq", F.greatest("newest_seq", "last_seq")
    )
    enriched = with_station(prices, store.stations().select("code"))
    return skew_join(enriched, stored_prices, PRICE_KEY, spread_by=["seq"]).selectExpr(
        *_RECORD_COLUMNS, _OUTCOME_EXPR
    )


def _join_stored_prices(keys: DataFrame, store: Store) -> DataFrame:
    """Left-join distinct keys to their live or archived price rows.

    Only the keys' date partitions are read, and unaffected rows are not shuffled.
    """
    candidates, _ = split_affected_rows(
        store.all_prices(day_partition_filter(select_price_days(keys))),
        keys,
        PRICE_KEY,
        "lastupdated",
    )
    stored_prices = candidates.selectExpr(
        *PRICE_KEY, "price_id", "price AS stored_price", "last_seq"
    )
    return materialize(keys.join(stored_prices, PRICE_KEY, "left"))
