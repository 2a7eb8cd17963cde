"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of input tables. Its output is written to
Parquet and read back as the next stage's input. Every stage except the last preserves the document columns, including
extra columns of any name; the last stage ignores extra columns. All stages process the full text without truncation
and return no rows for an empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.language import filter_identified_language, train_languages
from forecourt.llm.pii import pseudonymize
from forecourt.llm.queries import (
    explode_sequence_pieces,
    get_pseudonym_key,
    read_corpus_table,
    build_training_sequences,
)
from forecourt.llm.support.blocks import stage
from forecourt.runtime.scratch import scratch_scope
from forecourt.session import build_session


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts it cannot classify confidently.

    Null and empty texts are dropped, as are all rows if none is labelled. A null label alone does not drop a row.
    Long texts are scored in full, and duplicate rows are kept or dropped together. Ties resolve to the first language
    by name, with a score of at most 0.5. Extra columns of any name are preserved.
    """
    return filter_identified_language(docs, train_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Rows with no words or no id are kept.

    If several rows share that id, a single row is kept: the one whose text sorts first. Long texts are compared on
    all their shingles. Extra columns of any name are preserved.
    """
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept.

    Long texts are scanned in full. Each row is checked on its own text, regardless of id, so duplicate rows are kept
    or dropped together. Extra columns of any name are preserved.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in every text and adjust `n_chars` accordingly. No rows are dropped, and nulls stay null.

    Long texts are scanned in full, and empty texts stay empty. Pseudonyms are deterministic, so duplicate rows stay
    identical. When matches overlap, the leftmost is used. Extra columns of any name are preserved.
    """
    pseudonymized = pseudonymize(
        docs.select(F.struct("*").alias("doc"), "text"), get_pseudonym_key(spark)
    )
    n_chars = F.col("doc.n_chars") + F.zeroifnull(
        F.length("text") - F.length("doc.text")
    )
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return pseudonymized.select(doc.alias("doc")).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into sequences, returning each piece with its ids and position.

    Null and empty texts produce only the end-of-text token, and long texts are split into several pieces. Duplicate
    rows are each packed, and length ties are broken by id and text. Only `doc_id` and `text` are used.
    """
    return explode_sequence_pieces(build_training_sequences(docs))


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("pii", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. An empty table produces no rows."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, transform in cleaning_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


@scratch_scope()
def main() -> None:
    """Run the pipeline on a directory of tables and write the packed sequence pieces to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session(), args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
