"""Text and colours for captions, popups and map markers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.numbers import round_mean


def money(amount: Column) -> Column:
    """Format the amount to two decimal places, rounding half up and preserving nulls."""
    return F.when(
        amount.isNotNull(), F.format_string("%.2f", F.round(round_mean(amount), 2))
    )


def label(*parts: str | Column) -> Column:
    """Concatenate string literals and columns, returning null if any column is null."""
    return F.concat(*[F.lit(part) for part in parts])


def lookup_colour(key: Column, colours: Mapping[str, str], default: str) -> Column:
    """Look up the colour for the key, falling back to the default."""
    colour_map = F.create_map(
        *[F.lit(text) for pair in colours.items() for text in pair]
    )
    return F.coalesce(F.try_element_at(colour_map, key), F.lit(default))
