"""Tests for quality rules: text metrics against a Python reference, and per-source adaptive thresholds."""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from functools import cache
from operator import truediv

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.quality import (
    Rule,
    compute_adaptive_thresholds,
    evaluate_quality,
    filter_by_quality,
    compute_text_metrics,
)
from tests.builders import table
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS,
    documents,
    generate_text,
    has_no_python_operators,
)


def test_text_metrics_and_base_rules_match_reference(spark):
    rng = random.Random(14)
    line = generate_text(rng, 12)
    nine_words = generate_text(rng, 9)
    texts = [
        None,
        "",
        " \n\n \n",
        "a b 😀 #<x>\r\na\n a\na\x0b\na",
        "a " * 8,
        "a " * 9,
        f"{line}\n" * 3,
    ]
    texts += [
        generate_text(rng, 19),
        generate_text(rng, 20),
        f"{line} {generate_text(rng, 60_000)} {line}",
    ]
    texts += [
        f"{nine_words} x {generate_text(rng, gap_words)} y {nine_words}"
        for gap_words in (39, 40)
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "\n"], [9, 4, 1], k=rng.randrange(90)))
        for _ in range(80)
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)] + [
        (None, line, "aa", None)
    ] * 2
    counts = [(doc_id, *brute_force.text_counts(text)) for doc_id, text, _, _ in rows]

    evaluated_df = evaluate_quality(documents(spark, rows, DOCUMENTS))
    actual = rows_of(evaluated_df.drop("n_lines", "failed_rules", "row_key", "kept"))
    assert_same_rows(
        actual, [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    )
    assert evaluated_df.filter("base_failed AND kept").count() == 0


def test_markup_is_accepted_only_in_sources_where_it_is_typical(spark, no_broadcast):
    rng = random.Random(15)

    def generate_markup() -> str:
        return " ".join(
            f"<{word}>" if i % 4 == 0 else word
            for i, word in enumerate(generate_text(rng, 100).split())
        )

    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(20, 200)),
            "aa",
            "books" if doc_id % 5 else None,
        )
        for doc_id in range(1000)
    ]
    rows += [
        (doc_id, generate_markup(), "aa", "markup") for doc_id in range(1000, 1200)
    ]
    rows += [(1200, generate_text(rng, 50), None, "copies")] * 3
    outliers = [
        (-1, generate_markup(), "aa", "books"),
        (-2, generate_markup(), "aa", None),
        (-3, generate_markup(), "aa", "tiny"),
    ]
    outliers.append(
        (
            -4,
            " ".join(generate_text(rng, 5).replace(" ", "") for _ in range(30)),
            "aa",
            "books",
        )
    )
    docs_df = documents(spark, rows + outliers, DOCUMENTS)

    evaluated_df = evaluate_quality(docs_df)
    expected_failures = {
        -1: ["symbols"],
        -2: ["symbols"],
        -3: ["symbols"],
        -4: ["word_length"],
    }
    assert (
        dict(rows_of(evaluated_df.filter("NOT kept"), "doc_id", "failed_rules"))
        == expected_failures
    )
    assert_same_rows(
        rows_of(
            filter_by_quality(docs_df.repartition(7)),
            "doc_id",
            "text",
            "lang",
            "source",
        ),
        rows,
    )
    assert has_no_python_operators(evaluated_df) and has_no_python_operators(
        docs_df.repartition(2).select(compute_text_metrics(F.col("text")))
    )


def test_low_variance_source_gets_tight_thresholds(spark):
    rng = random.Random(17)

    def generate_with_symbols(n_words: int, n_symbols: int) -> str:
        return generate_text(rng, n_words).replace(" ", "# ", n_symbols)

    rows = [
        (doc_id, generate_with_symbols(400, 3 + doc_id % 3), "aa", "even")
        for doc_id in range(90)
    ]
    rows += [
        (doc_id, generate_with_symbols(400, 0), "bb", "bare")
        for doc_id in range(100, 190)
    ]
    # A ratio of one symbol per 20 words fails the rule only for long texts.
    rows += [
        (-1, generate_with_symbols(400, 20), "aa", "even"),
        (-2, generate_with_symbols(20, 1), "aa", "even"),
    ]
    rows += [(-3, generate_with_symbols(400, 20), "bb", "bare")]
    rejected_df = evaluate_quality(documents(spark, rows, DOCUMENTS)).filter("NOT kept")
    assert rows_of(rejected_df, "doc_id", "failed_rules") == [
        (-1, ["symbols"]),
        (-3, ["symbols"]),
    ]


def test_approximate_quartiles_are_within_one_percent(spark):
    values = np.random.default_rng(16).lognormal(0, 2, 4000)
    metrics_df = table(spark, zip(values.tolist()), "x double").withColumn(
        "stratum", F.struct(F.lit("aa").alias("lang"))
    )
    thresholds = (
        compute_adaptive_thresholds(
            metrics_df.repartition(5), [Rule("x", "x", "1")], reach=0, prior_docs=50
        )
        .first()
        .limits
    )
    assert thresholds["x"][:2] == pytest.approx(
        np.quantile(values, [0.25, 0.75], method="inverted_cdf"), rel=0.01
    )


def test_mostly_symbol_free_sources_get_source_specific_thresholds(spark):
    def make_metric_rows(source: str, n_words: int, n_symbols: int) -> list[tuple]:
        return [
            ({"lang": "aa", "source": source}, n_words, n_symbols * (i % 5 == 0))
            for i in range(500)
        ]

    rows = (
        make_metric_rows("forum", 200, 10)
        + make_metric_rows("news", 200, 0)
        + make_metric_rows("books", 2000, 0)
    )
    metrics_df = table(
        spark,
        rows,
        "stratum struct<lang string, source string>, n_words bigint, n_symbols bigint",
    )
    thresholds_df = compute_adaptive_thresholds(
        metrics_df, [Rule("symbols", "n_symbols", "n_words")], reach=3, prior_docs=50
    )
    upper_bounds = dict(
        rows_of(thresholds_df.selectExpr("stratum.source", "limits.symbols.high"))
    )
    assert upper_bounds == pytest.approx(
        {"forum": 3 * 10 / 200, "news": 3 / 200, "books": 3 / 2000}, rel=0.1
    )


def reference_verdicts(rows: list[tuple]) -> list[tuple]:
    """Return the expected (doc_id, kept) pairs, using quantiles of sorted values rounded to the sketch buckets."""
    metrics_by_doc = {}
    for doc_id, text, lang, source in rows:
        n_words, n_chars, n_symbols, n_duplicates, n_repeats = brute_force.text_counts(
            text
        )
        n_lines = sum(bool(line.split()) for line in (text or "").encode().split(b"\n"))
        if n_words >= 20 and 100 * n_repeats <= 30 * n_words:
            metrics_by_doc[doc_id] = (
                lang,
                source,
                [
                    (n_chars, n_words),
                    (n_symbols, n_words),
                    (n_duplicates, n_lines),
                    (n_repeats, n_words),
                ],
            )

    def compute_quantiles(values: list[float]) -> list[float]:
        rounded = sorted(
            1.02 ** (math.ceil(math.log(max(value, 1e-4)) / math.log(1.02)) - 0.5)
            for value in values
        )
        return [
            rounded[math.ceil(len(rounded) * octile / 8) - 1] for octile in (2, 4, 6, 7)
        ]

    @cache
    def compute_stratum_quantiles(
        lang: str, source: str, rule_index: int, metric_fn: Callable
    ) -> list[float]:
        values = [
            (doc_source, metric_fn(*counts[rule_index]))
            for doc_lang, doc_source, counts in metrics_by_doc.values()
            if doc_lang == lang
        ]
        q1, _, q3, _ = compute_quantiles([value for _, value in values])
        return compute_quantiles(
            [value for doc_source, value in values if doc_source == source]
            + [q1, q3] * 25
        )

    def get_denominator(_: int, denominator: int) -> int:
        return denominator

    def passes_rule(
        lang: str, source: str, rule_index: int, count: int, denominator: int
    ) -> bool:
        (q1, _, q3, upper_octile), (_, median_length, q3_length, _) = (
            compute_stratum_quantiles(lang, source, rule_index, fn)
            for fn in (truediv, get_denominator)
        )
        step = 16 if rule_index == 3 else 1
        margin = (
            3
            * (q3 - q1 or max(upper_octile - q3, step / median_length, 0.02 * q3))
            * math.sqrt(max(q3_length / denominator, 1))
        )
        return (count <= step or count / denominator <= q3 + margin) and (
            rule_index > 0 or count / denominator >= q1 - margin
        )

    passed_by_doc = {
        doc_id: all(
            passes_rule(lang, source, rule_index, *pair)
            for rule_index, pair in enumerate(counts)
        )
        for doc_id, (lang, source, counts) in metrics_by_doc.items()
    }
    return [(row[0], passed_by_doc.get(row[0], False)) for row in rows]


def test_quality_verdicts_match_reference(spark, medium_dir):
    rows = run_sql(medium_dir, "SELECT doc_id, text, lang, source FROM documents")
    assert_same_rows(
        rows_of(evaluate_quality(documents(spark, rows, DOCUMENTS)), "doc_id", "kept"),
        reference_verdicts(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [], DOCUMENTS)).count() == 0
