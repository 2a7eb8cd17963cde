"""Document quality filtering with adaptive thresholds per language and source, using only Spark SQL functions.

Each metric's distribution is stored as counts in logarithmic buckets (DDSketch: Masson, Rim and Lee, 2019).
Sketches merge by adding counts, so they are independent of partitioning, and their size does not depend on
the number of documents in a source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.support.columns import let, row_key, exclude_documents
from forecourt.operators.skew import join_summary, skew_join
from forecourt.runtime.scratch import materialize

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 8

# Each bucket is 2% wider than the previous one. Values below the floor are clamped to it.
_BUCKET_GROWTH, _FLOOR = 1.02, 1e-4


class Rule(NamedTuple):
    """Quality rule on the ratio of two SQL expressions, `count / per`. One occurrence adds `step` to the count."""

    name: str
    count: str
    per: str
    step: int = 1
    two_sided: bool = False

    @property
    def measure(self) -> str:
        return f"({self.count}) / ({self.per})"


RULES = (
    Rule("word_length", "word_chars", "n_words", two_sided=True),
    Rule("symbols", "n_symbols", "n_words"),
    Rule("duplicate_lines", "n_dup_lines", "n_lines"),
    Rule("repeated_words", "n_repeat_words", "n_words", step=2 * _REPEAT_NGRAM_SIZE),
)
# Quantiles to extract from each sketch, in eighths.
_OCTILES = {"q1": 2, "median": 4, "q3": 6, "tail": 7}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    reach: float = 3.0,
    prior_docs: int = 50,
) -> DataFrame:
    """Return the `compute_text_metrics` counts, `base_failed`, `failed_rules` and `kept` for each document.

    A document fails the base check if it has fewer than `min_words` words, or more than `max_repeat_percent`
    of its words are in repeated n-grams. The remaining documents determine the thresholds for their `lang` and
    `source` (see `compute_adaptive_thresholds`) and are kept if they fall within them. Thresholds are inclusive,
    so a source of identical documents is kept. Means over few words have higher variance, so for documents
    shorter than their source's upper quartile, the spread is scaled by the square root of the ratio of those
    lengths. A single occurrence never fails a rule.

    Null and empty texts have no words and fail the base check. Long texts are not truncated. A null language or
    source forms its own group. Every row is counted and evaluated regardless of its id. Empty input produces
    no rows. Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError(
            "min_words must be positive, since the measures are shares of the words"
        )
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    stratum = F.struct("lang", "source").cast("struct<lang: string, source: string>")
    keyed_df = docs.select(row_key().alias("row_key"), stratum.alias("stratum"), "text")
    metrics_df = materialize(
        keyed_df.select(
            "row_key", "stratum", F.inline(F.array(compute_text_metrics(F.col("text"))))
        )
    )
    metrics_df = metrics_df.withColumn("base_failed", base_failed)
    thresholds_df = materialize(
        compute_adaptive_thresholds(
            metrics_df.filter("NOT base_failed"), rules, reach, prior_docs
        )
    )

    def check_rule(rule: Rule) -> Column:
        value = F.expr(rule.measure)
        limits = F.col("limits")[rule.name]
        length_ratio = F.greatest(limits["long"] / F.expr(rule.per), F.lit(1))
        tolerance = reach * limits["spread"] * (F.sqrt(length_ratio) - 1)
        too_high = (value > limits["high"] + tolerance) & (
            F.expr(rule.count) > rule.step
        )
        return F.when(
            too_high | F.lit(rule.two_sided) & (value < limits["low"] - tolerance),
            rule.name,
        )

    failed_rules = F.when(F.col("base_failed"), F.array()).otherwise(
        F.array_compact(F.array(*map(check_rule, rules)))
    )
    return (
        skew_join(metrics_df, thresholds_df, ["stratum"], "left", spread_by=["row_key"])
        .select(
            "row_key.doc_id",
            *metrics_df.columns[2:],
            failed_rules.alias("failed_rules"),
            "row_key",
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, unchanged."""
    return exclude_documents(docs, evaluate_quality(docs, rules).filter("NOT kept"))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text counts, splitting words on ASCII whitespace.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols` (occurrences of `#*$%&|<>`),
    `n_lines` (non-blank lines), `n_dup_lines` (duplicates of an earlier line), and `n_repeat_words` (words
    covered by any occurrence of a repeated word 8-gram).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE}]+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_counts)


def compute_adaptive_thresholds(
    metrics_df: DataFrame, rules: Sequence[Rule], reach: float, prior_docs: int
) -> DataFrame:
    """Compute each rule's `limits` per `stratum` (a struct of language and source).

    `low` and `high` are Tukey fences, `reach` times the `spread` beyond the quartiles. Unlike a percentile cutoff,
    they drop nothing from a clean source. The spread is the interquartile range (IQR). When the IQR is zero, as
    for a mostly-zero metric, it falls back to the range from the upper quartile to the seventh octile, but is at
    least the effect of one occurrence in the source's median-length document. `long` is the upper quartile of
    the rule's denominator.

    Each source's sketch is smoothed with a prior of `prior_docs` pseudo-documents at its language's quartiles,
    so small sources shrink toward the language's distribution while large sources are barely affected.
    """
    metric_exprs = list(
        dict.fromkeys(expr for rule in rules for expr in (rule.measure, rule.per))
    )
    buckets = [
        F.ceil(F.ln(F.greatest(F.expr(expr), F.lit(_FLOOR))) / math.log(_BUCKET_GROWTH))
        for expr in metric_exprs
    ]
    sketches_df = materialize(
        metrics_df.withColumn("language", F.struct("stratum.lang"))
        .select(
            "stratum",
            "language",
            F.posexplode(F.array(*buckets)).alias("measure", "bucket"),
        )
        .groupBy("stratum", "language", "measure", "bucket")
        .agg(F.count("*").alias("docs"))
    )
    join_keys = ["language", "measure"]
    language_sketches_df = sketches_df.groupBy(*join_keys, "bucket").agg(
        F.sum("docs").alias("docs")
    )
    strata_df = sketches_df.select("stratum", *join_keys).distinct()
    priors_df = join_summary(
        strata_df,
        _quantiles(language_sketches_df, *join_keys),
        join_keys,
        spread_by=["stratum"],
    )
    priors_df = priors_df.select(
        *strata_df.columns, F.explode(F.array("q1", "q3")), F.lit(prior_docs // 2)
    )
    quantile_values = F.struct(
        *[
            F.pow(F.lit(_BUCKET_GROWTH), F.col(name) - 0.5).alias(name)
            for name in _OCTILES
        ]
    )
    quantiles = _quantiles(sketches_df.union(priors_df), "stratum", "measure").groupBy(
        "stratum"
    )
    quantiles = quantiles.agg(
        F.map_from_entries(F.collect_list(F.struct("measure", quantile_values))).alias(
            "quantiles"
        )
    )

    def compute_limits(rule: Rule) -> Column:
        stats, length_stats = (
            F.col("quantiles")[metric_exprs.index(expr)]
            for expr in (rule.measure, rule.per)
        )
        # Values in the same bucket can differ by up to the bucket width.
        fallback_spreads = (
            stats["tail"] - stats["q3"],
            rule.step / length_stats["median"],
            stats["q3"] * (_BUCKET_GROWTH - 1),
        )
        spread = F.when(stats["q3"] > stats["q1"], stats["q3"] - stats["q1"]).otherwise(
            F.greatest(*fallback_spreads)
        )
        low = stats["q1"] - reach * spread
        high = stats["q3"] + reach * spread
        return F.struct(
            low.alias("low"),
            high.alias("high"),
            spread.alias("spread"),
            length_stats["q3"].alias("long"),
        )

    limits_by_rule = F.create_map(
        *[col for rule in rules for col in (F.lit(rule.name), compute_limits(rule))]
    )
    return quantiles.select("stratum", limits_by_rule.alias("limits"))


def _quantiles(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Return the bucket index of each quantile in `_OCTILES` for each sketch."""
    window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "so_far": F.sum("docs").over(window.orderBy("bucket")),
            "total": F.sum("docs").over(window),
        }
    )
    quantile_sql = "min(IF(8 * so_far >= {1} * total, bucket, NULL)) AS {0}"
    return cumulative_df.groupBy(*keys).agg(
        *[F.expr(quantile_sql.format(*quantile)) for quantile in _OCTILES.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["passage"].isin(
                F.get(sorted_ngrams, index - 1)["passage"],
                F.get(sorted_ngrams, index + 1)["passage"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, index: F.struct(ngram.alias("passage"), index.alias("start")),
        )
        # Most texts have no duplicate n-grams, so run a cheap hash-based check before sorting.
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            let(
                let(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - _REPEAT_NGRAM_SIZE + 1)
    return let(
        F.transform(
            starts,
            lambda start: F.concat_ws(" ", F.slice(words, start, _REPEAT_NGRAM_SIZE)),
        ),
        count_from_ngrams,
    )
