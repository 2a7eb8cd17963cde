"""Parsing and cleaning of numeric values in double and string columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "1d", "0x1p3", "nan" and control characters, so validate the text first.
_DECIMAL_TEXT = r"\A *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INTEGER_TEXT = r"\A *+[+-]?[0-9]++ *+\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string such as `172.9` or `1.729e2` as a finite double, or return null."""
    return F.when(text.rlike(_DECIMAL_TEXT), finite(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string as an integer, returning null if it is invalid or overflows `data_type`."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(data_type))


def round_mean(mean: Column) -> Column:
    """Round a mean half up to six decimal places, independent of summation order."""
    # The inner round removes floating-point error that could move the mean off an exact tie.
    return F.round(F.round(mean, 10), 6)


def double_to_ordinal(column: str) -> Column:
    """Map a finite double to its signed ordinal among all doubles (0.0 maps to 0), for exact integer arithmetic."""
    magnitude = f"abs({column})"
    approx_exponent = f"greatest(floor(log2({magnitude}) + 0.5D), -1022)"
    exponent = f"greatest({approx_exponent} - int(pow(2, {approx_exponent}) > {magnitude}), -1022)"
    abs_ordinal = f"({exponent} + 1022) * {2**52} + bigint({magnitude} / pow(2, {exponent}) * {2**52})"
    return F.expr(f"bigint(signum({column})) * ({abs_ordinal})")


def number_array(values: Sequence[float], data_type: str = "double") -> Column:
    """Build a constant array, sending it to the JVM in a single call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{data_type}>")
