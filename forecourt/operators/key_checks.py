"""Validate primary, unique and foreign keys using per-key row counts, which avoids skew from hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.runtime.evaluation import union_all


@dataclass(frozen=True)
class KeyCheck:
    """A SQL constraint on per-key counts: `rows` is the number of rows checked, `fails` the violation predicate."""

    labels: Mapping[str, str]
    rows: str
    fails: str


def count_rows_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count the rows per key in each table, including null keys. Tables must contain only their key columns."""
    tagged = union_all(
        df.toDF(*keys).withColumn("_table", F.lit(index))
        for index, df in enumerate(tables.values())
    )
    return tagged.groupBy(*keys).agg(
        *[
            F.expr(f"count_if(_table = {index}) AS {name}")
            for index, name in enumerate(tables)
        ]
    )


def run_checks(counts: DataFrame, checks: Sequence[KeyCheck]) -> DataFrame:
    """Return one row per check, even for empty input: labels, `checked_rows`, `failing_rows` and `failing_keys`."""
    results = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in check.labels.items()],
            F.expr(f"coalesce(sum({check.rows}), 0) AS checked_rows"),
            F.expr(
                f"coalesce(sum({check.rows}) FILTER (WHERE {check.fails}), 0) AS failing_rows"
            ),
            F.expr(f"count_if(({check.rows}) > 0 AND ({check.fails})) AS failing_keys"),
        )
        for check in checks
    ]
    return counts.agg(F.array(*results).alias("results")).select(F.inline("results"))
