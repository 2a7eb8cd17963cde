"""Batch jobs that load and write the historical exports and run the three analyses on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import profile
from forecourt.operators.reshape import pivot_in_blocks
from forecourt.operators.skew import hot_values, get_shuffle_partition_count
from forecourt.plans import (
    history_distribution,
    history_export,
    history_prices,
    history_quality,
    maps,
)
from forecourt.plans.wide import (
    HISTORY_TABLES,
    observed_prices,
    build_wide_table,
    with_fuels,
)
from forecourt.runtime.evaluation import (
    estimate_size_bytes,
    run_in_parallel,
    memoize,
    union_all,
)
from forecourt.runtime.scratch import materialize, scratch_scope
from forecourt.sources.buckets import BucketedTable
from forecourt.sources.commits import Commit, Outputs, publish
from forecourt.sources.csv_exports import get_export_table, read_export
from forecourt.sources.store import open_store
from forecourt.sources.tables import file_name, read_table

LOOKUP_TABLES = ("fuels", "companies")
PREVIEW_ROWS = 5

_BUCKET_KEYS = {"observations": "observation_no", "prices": "observation"}
_BUCKET_BYTES = 512 << 20


@scratch_scope()
def load_exports(
    spark: SparkSession, input_dir: str, output_dir: str, lookup_dir: str | None = None
) -> Commit:
    """Join the CSV exports into the `wide` table, and write malformed lines to `quarantine`.

    `input_dir` has one subdirectory per historical table. If `lookup_dir` is set, fuels and
    companies are read from the Parquet tables in that directory instead.
    """
    lookups = (
        {name: read_table(spark, lookup_dir, name) for name in LOOKUP_TABLES}
        if lookup_dir
        else {}
    )
    datasets = [name for name in HISTORY_TABLES if name not in lookups]
    readers = [
        partial(read_export, spark, f"{input_dir}/{name}", name) for name in datasets
    ]
    tables, malformed_dfs = zip(*run_in_parallel(spark, *readers))
    wide_df = build_wide_table(**dict(zip(datasets, tables)), **lookups).drop(
        "company_source"
    )
    return publish(
        spark, output_dir, {"wide": wide_df, "quarantine": union_all(malformed_dfs)}
    )


@scratch_scope()
def import_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    date_format: str | None = None,
    buckets: int | None = None,
) -> Commit:
    """Convert the CSV exports into a directory of input tables for the analyses and named queries.

    Columns are resolved by name. `date_format` is a Spark pattern, such as `d/M/yyyy`, for exports
    whose dates are not `yyyy-MM-dd`. Observations and prices are bucketed by observation number so that
    downstream analyses can join them without a shuffle. By default, `buckets` is derived from the data size.
    """
    readers = [
        partial(read_export, spark, f"{input_dir}/{name}", name, by_name=True)
        for name in HISTORY_TABLES
    ]
    parsed_dfs, malformed_dfs = zip(*run_in_parallel(spark, *readers))
    tables = dict(zip(HISTORY_TABLES, parsed_dfs))
    if date_format:
        iso_date = F.coalesce(
            F.try_to_date("price_date", date_format).cast("string"), "price_date"
        )
        tables["observations"] = tables["observations"].withColumn(
            "price_date", iso_date
        )
    return publish(
        spark,
        output_dir,
        {
            **_build_bucketed_outputs(spark, tables, buckets),
            "quarantine": union_all(malformed_dfs),
        },
    )


def bucket_history(
    spark: SparkSession, input_dir: str, output_dir: str, buckets: int | None = None
) -> Commit:
    """Bucket the historical tables as `import_exports` does, so that their largest join is shuffled only once.

    The resulting commit can be used as the input directory for the analyses and named queries.
    """
    return publish(
        spark,
        output_dir,
        _build_bucketed_outputs(spark, _read_history(spark, input_dir), buckets),
    )


@scratch_scope()
def export_store(spark: SparkSession, store_dir: str, output_dir: str) -> Commit:
    """Export the live store as the CSV datasets `stations`, `observations` and `prices`, for the analyses.

    The resulting commit can be used as the input directory for `load_exports`. `station_codes` maps each station
    code to its exported number, and `quarantine` contains the prices whose station is not in the store.
    """
    store = open_store(spark, store_dir)
    export = history_export.build_history_export(store.stations(), store.prices())
    datasets = {get_export_table(name): df for name, df in export.datasets.items()}
    return publish(
        spark,
        output_dir,
        {**datasets, "station_codes": export.codes, "quarantine": export.orphans},
    )


def preview_inputs(
    spark: SparkSession, input_dir: str, output_dir: str, count: int = PREVIEW_ROWS
) -> Commit:
    """Write the first `count` rows of each historical table, in deterministic order, to `preview_<table>`."""
    return publish(
        spark, output_dir, _build_previews(_read_history(spark, input_dir), count)
    )


@scratch_scope()
def analyse_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    day: date = history_prices.FOCUS_DAY,
) -> Commit:
    """Profile the historical tables, and report mean prices by fuel, component, company, suburb, date and hour."""
    tables = _read_history(spark, input_dir)
    prices = tables["prices"]
    get_wide_table = memoize(partial(history_quality.store_wide, tables))
    reports = memoize(
        lambda: materialize(
            history_prices.analysis_reports(get_wide_table().rows, prices, day)
        )
    )
    outputs = {
        **{
            name: partial(_filter_report, reports, name)
            for name in history_prices.ANALYSIS_REPORTS
        },
        "null_profile": lambda: get_wide_table().missing_values,
        "summary_statistics": lambda: history_quality.summary_statistics(
            prices, get_wide_table().rows
        ),
        "correlation_matrix": lambda: get_wide_table().correlation_matrix,
        "suburb_markers": lambda: maps.suburb_markers(get_wide_table().rows),
        "date_range": lambda: history_quality.date_range(tables["observations"]),
        "price_histogram": lambda: history_distribution.price_histogram(prices, [30]),
        "price_density": lambda: history_distribution.price_density(prices, 30),
        "component_shares": lambda: profile.category_shares(
            {"main_component": tables["fuels"]}
        ),
    }
    return publish(
        spark, output_dir, {**outputs, **_build_previews(tables, PREVIEW_ROWS)}
    )


@scratch_scope()
def analyse_market(spark: SparkSession, input_dir: str, output_dir: str) -> Commit:
    """Report the mean, minimum and maximum price by headquarters country, company, suburb and hour of day."""
    tables = _read_history(spark, input_dir)
    required_columns = [
        *history_prices.MARKET_REPORTS.values(),
        "price_date",
        "fuel_code",
        "price",
    ]
    wide_df = materialize(build_wide_table(**tables).select(*required_columns))
    reports = memoize(lambda: materialize(history_prices.market_reports(wide_df)))
    tables_by_column = {
        "hq_country": tables["companies"],
        "main_component": tables["fuels"],
    }
    outputs = {
        "null_profile": profile.null_profile(tables),
        "distinct_values": profile.distinct_values(tables_by_column),
        "price_gaps": lambda: history_prices.price_gaps(wide_df),
        **{
            name: partial(_filter_report, reports, name)
            for name in history_prices.MARKET_REPORTS
        },
    }
    return publish(spark, output_dir, outputs)


@scratch_scope()
def analyse_weeks(spark: SparkSession, input_dir: str, output_dir: str) -> Commit:
    """Report the weekly mean price per fuel, the price distribution and counts by category."""
    tables = _read_history(spark, input_dir)
    prices = with_fuels(
        observed_prices(tables["observations"], tables["prices"], how="inner"),
        tables["fuels"],
    )
    prices = materialize(prices.select("price_date", "fuel_code", "fuel_name", "price"))
    weekly_means = materialize(history_prices.weekly_means(prices))
    tables_by_column = {
        "main_component": tables["fuels"],
        "brand": tables["stations"],
        "hq_country": tables["companies"],
    }
    outputs = {
        "weekly_means": weekly_means,
        "weekly_means_by_fuel": pivot_in_blocks(
            weekly_means, "week_end", "fuel_code", "avg_price", "price_"
        ),
        "price_histogram": lambda: history_distribution.price_histogram(
            tables["prices"], [15]
        ),
        "category_counts": profile.category_shares(tables_by_column),
        "box_stats": lambda: history_distribution.box_stats(prices),
    }
    return publish(spark, output_dir, outputs)


def _read_history(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, input_dir, name) for name in HISTORY_TABLES}


def _build_bucketed_outputs(
    spark: SparkSession, tables: Mapping[str, DataFrame], buckets: int | None
) -> Outputs:
    buckets = buckets or max(
        get_shuffle_partition_count(tables["prices"]),
        estimate_size_bytes(tables["prices"]) // _BUCKET_BYTES,
    )
    hot_keys_per_table = run_in_parallel(
        spark,
        *[
            partial(hot_values, tables[name], key, buckets)
            for name, key in _BUCKET_KEYS.items()
        ],
    )
    bucketed_tables = {
        name: BucketedTable(
            file_name(name), key=key, buckets=buckets, hot_keys=hot_keys
        )
        for (name, key), hot_keys in zip(_BUCKET_KEYS.items(), hot_keys_per_table)
    }
    return {
        bucketed_tables.get(name, file_name(name)): df for name, df in tables.items()
    }


def _build_previews(
    tables: Mapping[str, DataFrame], count: int
) -> dict[str, DataFrame]:
    return {
        f"preview_{name}": profile.preview(df, count=count)
        for name, df in tables.items()
    }


def _filter_report(reports: Callable[[], DataFrame], name: str) -> DataFrame:
    return reports().filter(F.col("report") == name)
