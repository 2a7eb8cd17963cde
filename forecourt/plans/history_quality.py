"""Data quality reports on the completeness and consistency of the historical tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import parse_date
from forecourt.operators.correlation import (
    correlation_matrix_from_moments,
    pair_moments,
)
from forecourt.operators.key_checks import KeyCheck, run_checks, count_rows_by_key
from forecourt.operators.profile import describe, null_profile, null_counts_agg
from forecourt.plans.wide import build_wide_table
from forecourt.runtime.evaluation import union_all, repartition_for_parallelism
from forecourt.runtime.scratch import materialize_with_metrics

WIDE_NUMERIC_COLUMNS = [
    "observation_no",
    "service_station_no",
    "price",
    "latitude",
    "longitude",
]

# `price_hour` serves as a proxy for `price_time` in the null profile.
_PROFILED_AS = {"price_hour": "price_time"}
_UNPROFILED = ("price_minute", "company_source")


class MaterializedWideTable(NamedTuple):
    """The materialized wide table and two reports built from metrics collected during the write."""

    rows: DataFrame
    missing_values: DataFrame
    correlation_matrix: DataFrame


def store_wide(tables: Mapping[str, DataFrame]) -> MaterializedWideTable:
    """Join and materialize the historical tables, collecting null counts and moments in the same pass."""
    wide = build_wide_table(
        **{
            **tables,
            "observations": repartition_for_parallelism(tables["observations"]),
        }
    ).drop("company_source")
    profiled_columns = [name for name in wide.columns if name not in _UNPROFILED]
    moments = pair_moments(WIDE_NUMERIC_COLUMNS, tables["observations"])
    wide, metrics = materialize_with_metrics(
        wide, nulls=null_counts_agg(profiled_columns), moments=moments
    )
    null_counts = [
        (_PROFILED_AS.get(name, name), *counts) for name, *counts in metrics["nulls"]
    ]
    correlations = correlation_matrix_from_moments(
        wide.sparkSession, WIDE_NUMERIC_COLUMNS, metrics["moments"]
    )
    return MaterializedWideTable(
        wide, null_profile(tables, {"wide": null_counts}), correlations
    )


def missing_values(tables: Mapping[str, DataFrame], wide: DataFrame) -> DataFrame:
    """Count missing values per column of `tables` and `wide`. In `wide`, invalid dates and times count as missing."""
    return null_profile(
        {**tables, "wide": wide.drop(*_UNPROFILED).withColumnsRenamed(_PROFILED_AS)}
    )


def summary_statistics(prices: DataFrame, wide: DataFrame) -> DataFrame:
    """Summarise each numeric column, with dates as days since the Unix epoch and times as minutes since midnight."""
    wide_numeric = wide.selectExpr(
        *WIDE_NUMERIC_COLUMNS,
        "unix_date(price_date) AS price_date",
        "price_hour * 60 + price_minute AS price_time",
    )
    return describe({"prices": prices, "wide": wide_numeric})


def date_range(observations: DataFrame) -> DataFrame:
    """Return one row with the first and last valid date, day coverage, and valid and invalid row counts."""
    # Each date has only one valid string form, so grouping by string parses it once and yields distinct days.
    date_counts = (
        observations.groupBy("price_date")
        .count()
        .withColumn("day", parse_date(F.col("price_date")))
    )
    return date_counts.selectExpr(
        "min(day) AS first_date",
        "max(day) AS last_date",
        "count(day) AS days_observed",
        "coalesce(datediff(max(day), min(day)) + 1 - count(day), 0) AS days_missing",
        "coalesce(sum(count) FILTER (WHERE day IS NOT NULL), 0) AS valid_rows",
        "coalesce(sum(count) FILTER (WHERE day IS NULL), 0) AS invalid_rows",
    )


def check_join_integrity(
    observations: DataFrame,
    prices: DataFrame,
    fuels: DataFrame,
    stations: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Count rows with unmatched or duplicate join keys across the joins of the wide table."""

    def build_unmatched_check(name: str, table: str, reference_table: str) -> KeyCheck:
        return KeyCheck(
            {"check_name": name}, table, f"key IS NULL OR {reference_table} = 0"
        )

    def build_duplicate_check(name: str, table: str) -> KeyCheck:
        return KeyCheck({"check_name": name}, table, f"key IS NOT NULL AND {table} > 1")

    results = [
        run_checks(
            count_rows_by_key(
                ["key"],
                observations=observations.select("observation_no"),
                prices=prices.select("observation"),
            ),
            [
                build_unmatched_check(
                    "observation_without_price", "observations", "prices"
                ),
                build_unmatched_check(
                    "price_without_observation", "prices", "observations"
                ),
                build_duplicate_check("repeated_observation_no", "observations"),
            ],
        ),
        run_checks(
            count_rows_by_key(
                ["key"],
                observations=observations.select("service_station_no"),
                stations=stations.select("service_station_no"),
            ),
            [
                build_unmatched_check(
                    "observation_without_station", "observations", "stations"
                ),
                build_duplicate_check("repeated_station_no", "stations"),
            ],
        ),
        run_checks(
            count_rows_by_key(
                ["key"], prices=prices.select("fuel_code"), fuels=fuels.select("fuel")
            ),
            [build_unmatched_check("price_without_fuel", "prices", "fuels")],
        ),
        run_checks(
            count_rows_by_key(
                ["key"],
                stations=stations.select("brand"),
                companies=companies.select("company"),
            ),
            [build_unmatched_check("station_without_company", "stations", "companies")],
        ),
    ]
    return union_all(results).drop("failing_keys")
