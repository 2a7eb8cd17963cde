"""Strict JSON parsing on top of Spark's lenient `from_json`.

Objects are parsed as `map<string,string>`, because validation must detect unknown fields and distinguish
a missing field from a null one. Non-string values are returned as their JSON text.

On its own, `from_json` converts numbers to doubles, so `1.50` becomes `1.5`, and it does not distinguish the
string `"[]"` from the array `[]`. Numbers are therefore quoted before parsing, and both they and such strings
are prefixed with a tag that is stripped afterwards. The tag is random to avoid collisions with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps field names, in the order producers usually write them, to `str`, `float` or a nested layout.
Layout = Mapping[str, "type | Layout"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_PLAIN_STRING = r'"[^"\\\x00-\x1f]++"'
_TAG = token_hex(10)
# Matches from the end of the previous match to the next numeric value, skipping string literals.
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_NUMBER})(?=\s*+[,\]}}])'
_STRING_WITH_BRACKET = r'"(?=[\[{]|\\u00[57][bB])'


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map, or return null. Duplicate keys keep their last value."""
    members = F.transform_keys(
        _parse_tagged_members(text), lambda key, _: _strip_tags(key)
    )
    return F.transform_values(members, lambda _, value: _strip_tags(value))


def parse_record(text: Column, layout: Layout) -> Column:
    """Parse a JSON object into a struct, or return null if the text is not an object.

    The struct contains every layout field as a string, including nested fields; a `complete` flag for
    whether all their keys are present; and `empty_keys`, the keys of any null or empty members.

    Most records match the layout exactly, with no escapes or empty values. These take a fast path that
    splits on quotes, producing the same struct at a fraction of the parser's cost.
    """
    return F.when(
        text.rlike(rf"\A{_build_layout_regex(layout)}\z"),
        _parse_record_by_split(text, layout),
    ).otherwise(
        _let(
            _parse_tagged_members(text),
            lambda members: F.when(
                members.isNotNull(), _build_record_struct(members, layout)
            ),
        )
    )


def parse_arrays_of_objects(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named array fields of a JSON object into a struct, or return null if the text is not an object.

    Missing and non-array fields are null. Object elements are returned as JSON text, and all other
    elements become null so that positions are preserved.
    """

    def parse_elements(member: Column) -> Column:
        values = F.from_json(member, "array<string>")
        objects = F.transform(
            values, lambda value: F.when(value.startswith("{"), _strip_tags(value))
        )
        return F.when(member.startswith("["), objects)

    return _let(
        _parse_tagged_members(text),
        lambda members: F.when(
            members.isNotNull(),
            F.struct(
                *[parse_elements(members[name]).alias(name) for name in field_names]
            ),
        ),
    )


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _parse_tagged_members(text: Column) -> Column:
    """Parse like `parse_object` but keep the tags, so that only arrays and objects start with a bracket."""
    tagged = F.regexp_replace(
        F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_TAG}$2"'),
        _STRING_WITH_BRACKET,
        f'"{_TAG}',
    )
    # `from_json` ignores trailing content after the first value. To detect it, wrap the text in an array
    # with a sentinel appended, and accept it only if the sentinel is parsed as the second element.
    wrapped = F.concat(F.lit("["), tagged, F.lit(f',{{"seal":"{_TAG}"}}]'))
    return _let(
        F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        lambda values: F.when(
            F.get(values, 1)["seal"] == _TAG, _deduplicate_keys(F.get(values, 0))
        ),
    )


def _strip_tags(value: Column) -> Column:
    untagged = F.replace(
        F.regexp_replace(value, f'"{_TAG}({_NUMBER})"', "$1"), F.lit(_TAG)
    )
    return F.when(value.contains(_TAG), untagged).otherwise(value)


def _build_record_struct(members: Column, layout: Layout) -> Column:
    is_complete = _has_keys(members, layout)
    fields = []
    for name, field_type in layout.items():
        if isinstance(field_type, Mapping):
            nested = _let(
                F.from_json(members[name], "map<string,string>"), _deduplicate_keys
            )
            nested = F.when(members[name].startswith("{"), nested)
            is_complete &= F.coalesce(_has_keys(nested, field_type), F.lit(True))
            fields += [
                _let(nested[field], _strip_tags).alias(field) for field in field_type
            ]
        else:
            fields.append(_strip_tags(members[name]).alias(name))
    empty_keys = F.map_keys(
        F.map_filter(members, lambda _, value: F.coalesce(value, F.lit("")) == "")
    )
    return F.struct(
        *fields, is_complete.alias("complete"), empty_keys.alias("empty_keys")
    )


def _has_keys(members: Column, layout: Layout) -> Column:
    return F.array_size(F.array_except(F.lit(list(layout)), F.map_keys(members))) == 0


def _deduplicate_keys(members: Column) -> Column:
    keys, size = F.map_keys(members), F.size(members)
    last_entries = F.filter(
        F.map_entries(members),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, size), entry["key"]
        ),
    )
    return F.when(
        F.size(F.array_distinct(keys)) < size, F.map_from_entries(last_entries)
    ).otherwise(members)


def _build_layout_regex(field_type: type | Layout) -> str:
    if not isinstance(field_type, Mapping):
        return _PLAIN_STRING if field_type is str else _NUMBER
    return (
        r"\{"
        + ", ?".join(
            f'"{name}": ?{_build_layout_regex(child_type)}'
            for name, child_type in field_type.items()
        )
        + r"\}"
    )


def _parse_record_by_split(text: Column, layout: Layout) -> Column:
    def extract_fields(
        tokens: Column, layout: Layout, separator_indices: Iterator[int]
    ) -> Iterator[Column]:
        # Even-indexed tokens separate the quoted strings. A number is in the separator that follows its key.
        for (name, field_type), separator_index in zip(
            layout.items(), separator_indices
        ):
            if isinstance(field_type, Mapping):
                yield from extract_fields(tokens, field_type, separator_indices)
            elif field_type is str:
                yield F.get(tokens, next(separator_indices) - 1).alias(name)
            else:
                yield F.btrim(F.get(tokens, separator_index), F.lit(":, }")).alias(name)

    validation_fields = [
        F.expr("true AS complete"),
        F.expr("CAST(array() AS array<string>) AS empty_keys"),
    ]
    return _let(
        F.split(text, '"'),
        lambda tokens: F.struct(
            *extract_fields(tokens, layout, count(2, 2)), *validation_fields
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)
