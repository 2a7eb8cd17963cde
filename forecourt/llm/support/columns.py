"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm.support.blocks import stage
from forecourt.llm.support.memory import release_unused_memory
from forecourt.llm.support.words import chunks

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def row_key() -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. Only exact duplicates share a key."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the `row_key` column of `excluded_docs`."""
    excluded_keys = stage(excluded_docs.select("row_key").distinct())
    keyed_docs = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    return keyed_docs.join(excluded_keys, "row_key", "left_anti").select("doc.*")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open (start, end) spans into a sorted array. Null gives an empty array."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.coalesce(let(bounds, merge), F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def annotate(
    df: DataFrame,
    column: str,
    annotate_fn: Callable[[pa.Array], pa.StructArray],
    schema: str,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply `annotate_fn` to a text column in chunks and add its output fields, replacing columns of the same name."""
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        release_unused_memory()
        return pa.concat_arrays(
            [annotate_fn(chunk) for chunk in chunks(texts, chunk_bytes)]
        )

    passthrough_columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in output_schema.names
    ]
    # Using a generator prevents Catalyst from duplicating the UDF call in downstream filters.
    return df.select(
        *passthrough_columns,
        F.inline(F.array(annotate_udf(F.col(column).cast("string")))),
    )
