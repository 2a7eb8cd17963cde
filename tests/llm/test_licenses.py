"""Tests for license detection on notices not seen in training. The copyright holders are fictional."""

from __future__ import annotations

import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.licenses import (
    LicenseModel,
    split_paragraphs,
    scan_licenses,
    train_license_model,
)
from forecourt.llm.support.words import LETTERS_AND_DIGITS, ngram_hashes, tokenize_words
from tests.comparison import rows_of
from tests.llm.corpus import documents, generate_text

UNSEEN_LICENSE_TEXTS = {
    "This project is licensed under the terms of the MIT license.": "MIT",
    " * Permission is hereby granted, free of charge, to any person obtaining a copy": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "you can modify it under the terms of the GNU General Public License as published by the FSF": "GPL",
    "This library is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photos licensed under CC BY 4.0 by Jo Doe": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; more terms apply.": "CC-BY-SA",
    "All posts are licensed under CC BY-NC 3.0": "CC-BY-NC",
    "© 2031 Example Widgets Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Figures are licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND",
    "The course is licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA",
    "This code is NOT licensed under the MIT License.": "unknown",
    "It is no longer released under the GNU GPL, but released under the BSD License.": "BSD",
    "Licensed under the European Union Public License, version 1.2.": "unknown",
    "Their fishing license expired under the new rules.": "unknown",
    "The Apache helicopter landed near MIT.": "unknown",
    "All the rights of the general public were discussed.": "unknown",
    "Licensed under the Example Widgets Agreement.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> LicenseModel:
    rng = random.Random(11)
    texts = [
        generate_text(rng, 40) + "\nAll rights reserved." * (i % 2) for i in range(200)
    ]
    return train_license_model(documents(spark, enumerate([*texts, None, ""])))


def test_classifies_unseen_notices_without_false_positives(spark, model):
    assert (
        dict(
            rows_of(
                scan_licenses(documents(spark, enumerate(UNSEEN_LICENSE_TEXTS)), model),
                "text",
                "license",
            )
        )
        == UNSEEN_LICENSE_TEXTS
    )


def test_detects_notice_regardless_of_line_break_position(spark, model):
    prefix = " * The widget library, with all of its examples and tools, is"
    notices = {
        "licensed under the GNU Lesser General Public License.": "LGPL",
        "released under the MIT License.": "MIT",
    }
    expected = {
        f"{prefix} {notice[:i]}\r\n *{notice[i:]}\r\n * All rights reserved.": [
            family,
            "proprietary",
        ]
        for notice, family in notices.items()
        for i, character in enumerate(notice)
        if character == " "
    }
    assert (
        dict(
            rows_of(
                scan_licenses(documents(spark, enumerate(expected)), model),
                "text",
                "licenses",
            )
        )
        == expected
    )


def test_detects_notices_at_any_wrap_width_and_with_multiple_licenses(spark, model):
    notice = (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation."
    )
    expected = {textwrap.fill(notice, width): ["LGPL"] for width in (12, 30, 72, 140)}
    expected[
        "Licensed under the Apache License, Version 2.0 or the MIT license, at your option."
    ] = ["Apache", "MIT"]
    expected["All rights reserved\nReleased under the GNU AGPL"] = [
        "AGPL",
        "proprietary",
    ]
    assert (
        dict(
            rows_of(
                scan_licenses(documents(spark, enumerate(expected)), model),
                "text",
                "licenses",
            )
        )
        == expected
    )


def test_unseen_license_families_are_classified_as_unknown(model):
    unseen = [
        "Licensed under the European Union Public License",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications,"
        " and to alter it and redistribute it freely, subject to the following restrictions",
    ]
    assert model.probabilities(pa.array(unseen))[:, 0].min() > 0.5


def test_probabilities_match_reference_softmax(model):
    for text, actual in zip(
        UNSEEN_LICENSE_TEXTS, model.probabilities(pa.array(list(UNSEEN_LICENSE_TEXTS)))
    ):
        word_hashes = tokenize_words(pa.array([text]), LETTERS_AND_DIGITS).hashes
        feature_mask = np.isin(
            model.vocabulary,
            np.concatenate([word_hashes, ngram_hashes(word_hashes, 2)]),
        )
        exp_logits = np.exp(model.weights[feature_mask].sum(axis=0) + model.bias)
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


def test_split_paragraphs_joins_only_wrapped_lines_within_a_text():
    short_line, long_line = "é\n", "x" * 500 + "\n"
    expected = [
        [short_line + "a.\r\n", "b"],
        [short_line],
        [],
        [long_line + "\n", long_line + "x!\n", "\n"],
        ["c"],
    ]
    assert split_paragraphs(pa.array([*map("".join, expected), None])).to_pylist() == [
        *expected,
        [],
    ]


def test_non_license_text_is_unknown_with_high_confidence(model):
    rng = random.Random(12)
    probabilities = model.probabilities(
        pa.array([generate_text(rng, size, "cc") for size in range(100)])
    )
    assert (
        probabilities.sum(axis=1) == pytest.approx(1)
        and probabilities[:, 0].min() > 0.9
    )


def test_scans_all_paragraphs_and_filters_licenses_by_min_similarity(spark, model):
    rng = random.Random(13)
    lines = [f"{generate_text(rng, 50)}." for _ in range(3000)]
    lines[7], lines[2999] = (
        "All rights reserved.",
        f"{lines[0]} released under the MIT License {lines[1]}",
    )
    docs_df = documents(spark, [(1, "\n".join(lines))])
    lenient, strict = (
        scan_licenses(docs_df, model, min_similarity=threshold).first()
        for threshold in (0.6, 1.1)
    )
    findings = [
        (finding.paragraph, finding.family, finding.similarity)
        for finding in lenient.findings
    ]
    assert findings == [(7, "proprietary", 1), (2999, "MIT", 1)]
    assert lenient.licenses == ["MIT", "proprietary"]
    assert (
        lenient.license
        == max(lenient.findings, key=lambda finding: finding.probability).family
    )
    assert strict.findings == lenient.findings and (
        strict.licenses,
        strict.license,
    ) == ([], "unknown")


def test_handles_nulls_duplicates_and_empty_input(spark):
    model = train_license_model(documents(spark, []))
    rows = [(1, ""), (1, ""), (None, None)]
    scanned_df = scan_licenses(documents(spark, rows), model)
    assert rows_of(scanned_df, "doc_id", "text", "findings", "license") == [
        (*row, [], "unknown") for row in rows
    ]
    assert scan_licenses(documents(spark, []), model).count() == 0
