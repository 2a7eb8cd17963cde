"""Named queries that apply each corpus operator to a full table and summarise its output per row."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.html_text import render_pages
from forecourt.llm.jaccard import jaccard_components
from forecourt.llm.language import identify_language, train_languages
from forecourt.llm.licenses import scan_licenses, train_license_model
from forecourt.llm.lm_scoring import score_texts
from forecourt.llm.packing import pack_sequences
from forecourt.llm.pii import pseudonymize
from forecourt.llm.quality import evaluate_quality
from forecourt.llm.quality_classifier import score_quality, train_quality_model
from forecourt.llm.suffix_dedup import remove_duplicate_substrings
from forecourt.llm.support.columns import in_fold
from forecourt.llm.token_alignment import align_tokenizers
from forecourt.runtime.evaluation import repartition_for_parallelism
from forecourt.sources.tables import table_path

# Spark redacts the value of any config key containing "secret".
PSEUDONYM_KEY_SETTING = "spark.forecourt.pseudonyms.secret"
_DEMO_PSEUDONYM_KEY = "a public key, for trials only"
_TOKENIZER_FILE, _END_ID = "word_bpe_49k.json", 2
_ALIGNMENT_TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
_QUALITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, name))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in `spark.forecourt.pseudonyms.secret`, falling back to an insecure public demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return _DEMO_PSEUDONYM_KEY


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 word-BPE ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    return pack_sequences(docs, tokenizer_file, end_id=_END_ID, by_word=True)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its source, position, token `ids` and their CRC-32."""
    ids = F.col("ids").substr(
        (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    return (
        sequences.select("sequence_id", "ids", F.inline("pieces"))
        .withColumn("ids", ids)
        .withColumn("ids_crc32", F.crc32("ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return explode_sequence_pieces(
        build_training_sequences(read_corpus_table(spark, data_dir), tokenizer_dir)
    ).drop("ids")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's passages of 50+ bytes that duplicate an earlier document, and hash the remainder."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of three of four folds."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    predictions = identify_language(
        repartition_for_parallelism(docs), train_languages(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs = repartition_for_parallelism(read_corpus_table(spark, data_dir))
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, plus the replacement count and PII types."""
    return pseudonymize(
        repartition_for_parallelism(read_corpus_table(spark, data_dir)),
        get_pseudonym_key(spark),
    ).select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("replaced")), ",").alias("kinds"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's likelihood under a language model trained on six of seven folds."""
    return score_texts(read_corpus_table(spark, data_dir), in_fold(7, 2))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence, with the classifier probability and template similarity."""
    docs = read_corpus_table(spark, data_dir)
    matching_findings = F.filter(
        "findings", lambda finding: finding["family"] == F.col("license")
    )
    return scan_licenses(
        repartition_for_parallelism(docs), train_license_model(docs)
    ).select(
        "doc_id",
        "license",
        F.array_max(matching_findings["probability"]).alias("probability"),
        F.array_max(matching_findings["similarity"]).alias("similarity"),
        F.array_join("licenses", ",").alias("licenses"),
        F.size("findings").cast("bigint").alias("n_findings"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    pages = repartition_for_parallelism(read_corpus_table(spark, data_dir, "pages"))
    return render_pages(pages).select("page_id", "url", "title", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(
        repartition_for_parallelism(read_corpus_table(spark, data_dir))
    ).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels of three of four folds."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_quality_model(
        docs, labels.filter(~in_fold(4, 2)), metadata=["n_chars"]
    )
    predicted = (F.col("score") >= _QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(repartition_for_parallelism(docs), model)
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", predicted)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align byte-level and SentencePiece tokens for each document, and hash the alignment groups."""
    files = [
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        for name in _ALIGNMENT_TOKENIZER_FILES
    ]
    aligned = align_tokenizers(
        repartition_for_parallelism(read_corpus_table(spark, data_dir)), *files
    ).documents
    return aligned.selectExpr(
        "* EXCEPT (groups)", "IF(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    )
