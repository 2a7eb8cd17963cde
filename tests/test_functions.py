"""Tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import json_text, labels, numbers, times
from tests.builders import column


def apply(spark, function, values, data_type="string"):
    rows = (
        column(spark, values, data_type)
        .select("at", function(F.col("value")))
        .collect()
    )
    return [result for _, result in sorted(rows, key=lambda row: row.at)]


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_parse_decimal(spark):
    valid = {"172.9": 172.9, " 1.729e2 ": 172.9, "+.5": 0.5, "-3.": -3.0, "007": 7.0}
    invalid = [
        "nan",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "172,9",
        "1_0",
        "",
        " ",
        ".",
        "1e999",
        "1\n",
        "\t1",
        "١",
        None,
    ]
    assert_cases(spark, numbers.parse_decimal, {**valid, **dict.fromkeys(invalid)})


def test_parse_integer(spark):
    assert_cases(
        spark,
        numbers.parse_integer,
        {"-12": -12, "+7": 7, "1.0": None, "1e3": None, "9" * 20: None},
    )


def test_nan_and_infinities_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert apply(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_feed_time(spark):
    valid = {
        "8/11/2023 9:05:0": datetime(2023, 11, 8, 9, 5),
        "29/02/2024   23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "01/10/2023 02:30:00": datetime(2023, 10, 1, 2, 30),
    }
    invalid = [
        "31/02/2024 00:00:00",
        "02/03/24 09:30:00",
        "02/03/0000 09:30:00",
        "02/03/2024 24:00:00",
        "02/03/2024 09:30:60",
        "02/03/2024 09:30:00 PM",
        " 02/03/2024 09:30:00",
        "02/03/2024 09:30:00\n",
        "2024-03-02 09:30:00",
        "",
    ]
    assert_cases(spark, times.parse_feed_time, {**valid, **dict.fromkeys(invalid)})


def test_parse_date_hour_and_minute(spark):
    invalid = [
        "2023-02-30",
        "2023-2-3",
        " 2023-02-03",
        "2023-02-03 10:00",
        "0000-00-00",
        "pending",
    ]
    assert_cases(
        spark,
        times.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )
    assert_cases(
        spark,
        times.parse_hour,
        {
            "9:5": 9,
            "23:59": 23,
            "24:00": None,
            "12:60": None,
            "12.30": None,
            "1:2:3": None,
        },
    )
    assert_cases(spark, times.parse_minute, {"9:5": 5, "23:59": 59, "24:00": None})


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    gap_time = datetime(2023, 10, 1, 2, 30, 5, 250_000)
    for function, expected in (
        (times.feed_time_text, "01/10/2023 02:30:05"),
        (times.iso_time_text, "2023-10-01 02:30:05"),
        (times.feed_date_text, "01/10/2023"),
        (times.hour_start, datetime(2023, 10, 1, 2)),
        (
            times.epoch_micros,
            (gap_time - datetime(1970, 1, 1)) // timedelta(microseconds=1),
        ),
    ):
        assert_cases(spark, function, {gap_time: expected}, "timestamp_ntz")


def test_twelve_hour_format(spark):
    cases = {
        datetime(2024, 3, 2, 0, 5): "02/03/2024 12:05:00 AM",
        datetime(2024, 3, 2, 12): "02/03/2024 12:00:00 PM",
        datetime(2024, 3, 2, 21, 7, 9): "02/03/2024 09:07:09 PM",
        None: None,
    }
    assert_cases(
        spark,
        lambda time: times.feed_time_text(time, twelve_hour=True),
        cases,
        "timestamp_ntz",
    )


def test_weeks_end_on_monday(spark):
    cases = {
        date(2023, 2, day): date(2023, 2, end)
        for day, end in ((20, 20), (21, 27), (26, 27))
    }
    assert_cases(spark, times.week_end, cases, "date")


def test_money_rounds_half_up(spark):
    cases = {
        2.675: "2.68",
        2.6749999999: "2.68",
        79.9: "79.90",
        -0.001: "0.00",
        None: None,
    }
    assert_cases(spark, labels.money, cases, "double")


def test_parse_object_accepts_only_a_single_strict_json_object(spark):
    invalid = [
        None,
        "",
        "null",
        "7",
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1} trailing',
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"seal": "0"}]',
        '{"a": [1,,2], "b": 1}',
    ]
    valid = {
        " {}\n": {},
        '{"a": 1, "b": "x", "a": null}': {"a": None, "b": "x"},
        '{"a": [1, "x"], "b": false}': {"a": '[1,"x"]', "b": "false"},
    }
    assert_cases(spark, json_text.parse_object, {**valid, **dict.fromkeys(invalid)})


def test_parse_object_matches_python_json_on_fuzzed_input(spark):
    rng = random.Random(5)
    valid_json = (
        '{"a": [1, {"b": "x\\n"}, -2.5e3], "c": {"d": null}, "e": true, "f": "[]"}'
    )
    texts = []
    for _ in range(4000):
        chars = list(valid_json)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                ["", *"{}[]\",:\\ 0e.'"]
            )
        texts.append("".join(chars))

    def get_expected_keys(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return sorted(value) if isinstance(value, dict) else None

    actual = apply(
        spark,
        lambda text: F.sort_array(F.map_keys(json_text.parse_object(text))),
        texts,
    )
    assert [
        text for text, keys in zip(texts, actual) if keys != get_expected_keys(text)
    ] == []


def test_parse_record_fast_path_matches_full_parse(spark):
    layout = {
        "name": str,
        "place": {"x": float, "y": float},
        "note": str,
        "amount": float,
    }
    records = [
        {"name": name, "place": {"x": x, "y": 2}, "note": ": , }", "amount": -1.5}
        for name in ("plain", " é ", "", 'a"b', None, 7)
        for x in (0.25, "0.25", None)
    ]
    texts = [
        json.dumps(record, ensure_ascii=False, separators=seps)
        for record in records
        for seps in (None, ",:")
    ]
    fast_path, full_parse = (
        apply(
            spark,
            lambda text: json_text.parse_record(text, layout),
            [padding + text for text in texts],
        )
        for padding in ("", " ")
    )
    assert fast_path == full_parse and fast_path[0] == (
        "plain",
        "0.25",
        "2",
        ": , }",
        "-1.5",
        True,
        [],
    )


TEXTS = st.text(alphabet='~{}[]"\\ aé', max_size=4) | st.sampled_from(
    ["{}", "[{}]", '{"a":1}']
)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | TEXTS,
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(TEXTS, inner, max_size=3),
    max_leaves=8,
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    members=st.lists(VALUES | st.lists(VALUES, max_size=5), min_size=40, max_size=40)
)
def test_array_elements_keep_their_value_and_position(spark, members):
    bodies = [json.dumps({"items": member}) for member in members]
    actual = apply(
        spark,
        lambda text: json_text.parse_arrays_of_objects(text, ["items"])["items"],
        bodies,
    )
    for member, elements in zip(members, actual):
        expected = (
            [item if isinstance(item, dict) else None for item in member]
            if isinstance(member, list)
            else None
        )
        assert (
            elements and [text and json.loads(text) for text in elements]
        ) == expected
