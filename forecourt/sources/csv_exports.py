"""Read and write historical tables as CSV exports with a header and one record per line."""

from __future__ import annotations

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StructType

from forecourt import schemas
from forecourt.functions.numbers import parse_decimal, parse_integer
from forecourt.runtime.evaluation import evaluate_once, union_all
from forecourt.sources.layout import Table

# Embedded quotes are escaped by doubling, and backslashes are literal.
_CSV_DIALECT = {"escape": '"'}
_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_export_table(dataset: str) -> Table:
    """Return a table definition compatible with `read_export`. String values must not contain line breaks."""
    return Table(
        dataset,
        schemas.TABLES[dataset],
        "csv",
        options={**_CSV_DIALECT, **_NO_TRIM_OPTIONS, "header": "true"},
    )


def read_export(
    spark: SparkSession, path: str, dataset: str, by_name: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return a dataset's typed rows and its raw malformed lines, the latter with file path and rejection reason.

    Both DataFrames scan the files lazily. Every line except headers and empty lines appears in one of them.
    Columns are matched by position. With `by_name`, they are matched against the files' shared header, ignoring
    case and underscores, and extra columns are dropped.
    """
    schema = StructType.fromDDL(schemas.TABLES[dataset])
    columns = schema.names
    if by_name:
        header = spark.read.csv(
            path, header=True, recursiveFileLookup=True, **_CSV_DIALECT
        ).columns
        columns = _match_header(header, columns)
    raw_schema = ", ".join(f"{name} string" for name in [*columns, "_broken"])
    fields = F.from_csv(
        "line_text",
        raw_schema,
        {**_CSV_DIALECT, "columnNameOfCorruptRecord": "_broken"},
    )
    lines = evaluate_once(_read_non_blank_lines(spark, path), _fields=fields).select(
        "file_path", "line_text", "_fields.*"
    )

    numeric_columns = _parse_numeric_columns(schema)
    reason = F.when(F.isnotnull("_broken"), "wrong_field_count")
    for name, parsed_value in numeric_columns.items():
        reason = reason.when(F.isnotnull(name) & F.isnull(parsed_value), "bad_number")
    validated_df = union_all(
        [lines.withColumn("reason", reason), _read_blank_lines(spark, path)]
    )
    rejected_df = validated_df.select(
        F.lit(dataset).alias("dataset"), "file_path", "line_text", "reason"
    )
    return lines.filter(F.isnull(reason)).withColumns(numeric_columns).select(
        *schema.names
    ), rejected_df.dropna(subset="reason")


def _read_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every non-blank line verbatim, excluding file headers.

    Spark's CSV source skips headers during the scan. Disabling quoting and using a random delimiter prevents it
    from splitting the remaining lines.
    """
    raw_line_options = {
        "sep": token_hex(10),
        "quote": "",
        "escape": "",
        "header": True,
        "recursiveFileLookup": True,
    }
    return spark.read.csv(path, "line_text string", **raw_line_options).select(
        "_metadata.file_path", "line_text"
    )


def _read_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read whitespace-only lines, which the CSV source skips, and tag them with a rejection reason."""
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        F.col("value").rlike(r"\A[\x00-\x20]++\z")
    )
    return lines.selectExpr(
        "_metadata.file_path", "value AS line_text", "'wrong_field_count' AS reason"
    )


def _match_header(header: Sequence[str], expected_columns: Sequence[str]) -> list[str]:
    unmatched = {name.replace("_", ""): name for name in expected_columns}
    columns = [
        unmatched.pop(header_name.lower().replace("_", ""), f"_other_{i}")
        for i, header_name in enumerate(header)
    ]
    if unmatched:
        raise ValueError(
            f"the header {list(header)} lacks the columns {list(unmatched.values())}"
        )
    return columns


def _parse_numeric_columns(schema: StructType) -> dict[str, Column]:
    numeric_columns = {}
    for field in schema:
        if isinstance(field.dataType, DoubleType):
            numeric_columns[field.name] = parse_decimal(F.col(field.name))
        elif isinstance(field.dataType, IntegralType):
            numeric_columns[field.name] = parse_integer(
                F.col(field.name), field.dataType.simpleString()
            )
    return numeric_columns
