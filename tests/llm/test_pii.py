"""Tests for PII pseudonymization. All addresses, numbers, dates and keys are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
import xxhash
from pyspark.sql import functions as F

from forecourt.llm.pii import feistel_permute, pseudonymize
from tests.comparison import rows_of
from tests.llm.brute_force import passes_luhn
from tests.llm.corpus import documents, has_no_python_operators

FORMAT_VARIANTS = {
    "email": ["jo.doe+7@mail.example.com", "Jo.Doe+7@Mail.Example.com"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "ssn": ["078-05-1120"],
    "ip": ["192.0.2.44"],
    "phone": ["212-555-0142", "(212) 555-0142", "+1 (212) 555-0142", "+12125550142"],
}
DATE_FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%d/%m/%Y", "%d %B %Y", "%B %d, %Y"]


def rewrite(spark, texts, key="made-up key", **options) -> list[tuple]:
    rows = rows_of(
        pseudonymize(documents(spark, enumerate(texts)), key, **options),
        "doc_id",
        "text",
        "replaced",
    )
    return [row[1:] for row in sorted(rows)]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub(r"\d", "9", text.lower()))


def test_feistel_permute_is_bijective_and_key_dependent(spark):
    digits = F.array(F.col("id") % 7, F.expr("id DIV 7 % 10"), F.expr("id DIV 70"))
    rows = rows_of(
        spark.range(1820).select(
            digits,
            *[feistel_permute(digits, F.lit([7, 10, 26]), F.lit(key)) for key in "ab"],
        )
    )
    original, permuted_a, permuted_b = zip(*rows)
    assert sorted(original) == sorted(permuted_a) == sorted(permuted_b)
    assert sum(len(set(map(tuple, row))) < 3 for row in rows) < 20


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    values = [
        (pii_type, value)
        for pii_type, variants in FORMAT_VARIANTS.items()
        for value in variants
    ]
    results = rewrite(spark, [f"é [{value}]." for _, value in values])
    pseudonyms = {}
    for (pii_type, value), (text, replaced) in zip(values, results):
        pseudonym = text.removeprefix("é [").removesuffix("].")
        assert (
            replaced == [pii_type]
            and pseudonym.lower() != value.lower()
            and shape(pseudonym) == shape(value)
        )
        assert re.sub(r"\W", "", pseudonym).endswith(
            re.sub(r"\W", "", pseudonyms.setdefault(pii_type, pseudonym))
        )

    assert pseudonyms["card"][0] == "4" and passes_luhn(pseudonyms["card"])
    assert (
        int(
            "".join(
                str(int(char, 36))
                for char in pseudonyms["iban"][4:] + pseudonyms["iban"][:4]
            )
        )
        % 97
        == 1
    )
    assert (
        IPv4Address(pseudonyms["ip"])
        and pseudonyms["email"].endswith(".com")
        and re.match(r"[2-9]\d\d-[2-9]", pseudonyms["phone"])
    )
    assert (
        rewrite(spark, FORMAT_VARIANTS["card"][:1], key="another made-up key")[0][0]
        != pseudonyms["card"]
    )


def test_date_maps_to_same_valid_date_in_every_format(spark):
    texts = [date(1984, 11, 12).strftime(fmt) for fmt in DATE_FORMATS]
    *results, (timestamp_text, _) = rewrite(spark, [*texts, "1984-11-12T08:30"])
    (mapped,) = {
        datetime.strptime(text, fmt) for (text, _), fmt in zip(results, DATE_FORMATS)
    }
    assert (
        mapped.date() != date(1984, 11, 12)
        and 1900 <= mapped.year <= 2099
        and timestamp_text == f"{mapped:%Y-%m-%d}T08:30"
    )
    assert rewrite(spark, ["11/12/1984"], day_first=False) == [
        (f"{mapped:%m/%d/%Y}", ["date"])
    ]


def test_distinct_values_get_distinct_pseudonyms(spark):
    addresses = [
        f"1.{a}.{b}.{c}" for a in range(10) for b in range(10) for c in range(10)
    ]
    ((text, replaced),) = rewrite(spark, [" ".join(addresses)])
    assert len(set(text.split())) == len(replaced) == 1000


def test_detects_adjacent_values_at_end_of_long_text(spark):
    padding = "word " * 200_000 + "x" * 100_000 + " "
    values = (
        "+1 (212) 555-0142 4111111111111111 10.0.0.1, +44 20 7946 0958 4111111111111111"
    )
    ((text, replaced),) = rewrite(spark, [padding + values])
    assert replaced == ["phone", "card", "ip", "phone", "card"]
    assert (
        text.startswith(padding)
        and shape(text) == shape(padding + values)
        and " +44 " in text
    )


def reference_card_pseudonym(card: str, key: str) -> str:
    digits = list(map(int, card[1:-1]))
    for round_num in range(1, 11):
        message = f"{hashlib.sha256(key.encode()).hexdigest()}|card|{round_num}|{[10] * len(digits)}|{digits[round_num % 2 :: 2]}"
        seed = xxhash.xxh64_intdigest(
            hashlib.sha256(message.encode()).hexdigest().encode(), 42
        )
        for position in range(1 - round_num % 2, len(digits), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(position.to_bytes(4, "little"), seed),
                "big",
                signed=True,
            )
            digits[position] = (digits[position] + shift) % 10
    return next(
        filter(
            passes_luhn,
            (
                f"{card[0]}{''.join(map(str, digits))}{check_digit}"
                for check_digit in range(10)
            ),
        )
    )


def test_card_pseudonyms_match_reference_feistel_network(spark):
    rng = random.Random(1)
    numbers = [
        str(rng.randrange(2 * 10**exponent, 10 ** (exponent + 1)))
        for exponent in [12, 14, 15, 18] * 100
    ]
    expected = [
        (
            reference_card_pseudonym(number, "made-up key")
            if passes_luhn(number)
            else number
        )
        for number in numbers
    ]
    assert (
        rewrite(spark, [", ".join(numbers)])[0][0]
        == ", ".join(expected)
        != ", ".join(numbers)
    )


def test_pseudonym_is_independent_of_trailing_text(spark):
    values = ["BE68 5390 0754 7034", "+44 20 7946 0958"]
    suffixes = ["", " 2024", " BANK", " 12 people"]
    results = iter(
        rewrite(spark, [value + suffix for value in values for suffix in suffixes])
    )
    for value in values:
        (pseudonym,) = {
            text.removesuffix(suffix) for suffix, (text, _) in zip(suffixes, results)
        }
        assert pseudonym != value and shape(pseudonym) == shape(value)


def test_month_first_dates_get_distinct_pseudonyms(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 9)]
    ((text, replaced),) = rewrite(spark, [" ".join(f"{day:%m/%d/%Y}" for day in days)])
    assert len(set(text.split())) == len(replaced) == len(days)


def test_long_and_non_ascii_emails_are_fully_replaced(spark):
    addresses = [
        f"john.{'x' * 65}@example.com",
        "josé@example.com",
        "müller@bücher.de",
        "иван@пример.рф",
        "用户@a.cn",
    ]
    *results, (phone_email_text, pii_types) = rewrite(
        spark, [*addresses, "(212) 555-0142.jo.doe@example.com " + "a." * 200_000]
    )
    for address, (text, replaced) in zip(addresses, results):
        assert replaced == ["email"] and text[:2] != address[:2]
        assert re.sub(r"\w", "a", text) == re.sub(r"\w", "a", address)
    assert pii_types == ["phone", "email"] and "jo.doe" not in phone_email_text


def test_text_without_valid_pii_is_unchanged(spark):
    texts = [
        None,
        "",
        "no digits",
        "4111111111111112",
        "GB00WEST12345698765432",
        "666-12-3456",
    ]
    texts += ["256.1.1.1", "1.2.3.4.5"]
    texts += [
        "2023-02-29",
        "31/31/2020",
        "Version 2.0. of 1999",
        "a@b",
        "id4111111111111111",
        "3.4111111111111111",
    ]
    assert rewrite(spark, texts) == [(text, []) for text in texts]


def test_preserves_rows_and_columns_without_python_udfs(spark):
    docs_df = documents(spark, [(None, "10.0.0.1")] * 2)
    result_df = pseudonymize(docs_df, "made-up key")
    first, second = rows_of(result_df)
    assert (
        first == second
        and result_df.columns == docs_df.columns
        and has_no_python_operators(result_df)
    )
    assert pseudonymize(documents(spark, []), "made-up key").count() == 0
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs_df, "")
