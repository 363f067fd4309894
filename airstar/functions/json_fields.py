"""Column functions for inspecting and flattening valid JSON with an unknown schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_repeat,
    concat,
    contains,
    exists,
    flatten,
    from_json,
    get_json_object,
    left,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from airstar.functions.binding import let
from airstar.functions.json_text import ARRAY, OBJECT

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_FIELDS_SCHEMA = "array<struct<name: string, value: string>>"
_TYPICAL_DEPTH = 2


def json_shape(text: Column) -> Column:
    """Normalize valid JSON by emptying string values and replacing non-exponent numbers with 55 (whole) or 5.5.

    Payloads with the same fields and value types share a shape, so a large feed reduces to a few distinct shapes.
    """
    without_strings = regexp_replace(
        text,
        rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")',
        "$1$2$3",
    )
    prefix_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}"|[\d.-]++[eE][+-]?\d++)*+)'
    )
    return regexp_replace(
        without_strings, prefix_pattern + r"-?\d++(?:(\.)0*+\d++|\.0++)?", r"$1\5$2\5"
    )


def flatten_json(
    text: Column, array_name: Column, element_name: Column, prefix: str = ""
) -> Column:
    """Flatten a valid JSON object of unknown schema into an array of ``(name, value)`` structs, dropping nulls.

    Nested objects are flattened to any depth, with names joined by underscores. On a name collision, the first value
    is kept. The top-level array ``array_name`` is replaced by its first object, named ``element_name``. Other arrays
    are not flattened. Values are JSON text, except that strings are unescaped and keep only their opening quote.
    Top-level fields whose name does not start with ``prefix`` are skipped.
    """

    def unwrap_array(field: Column) -> Column:
        first = when(
            field["value"].startswith(ARRAY + OBJECT),
            get_json_object(field["value"], "$[0]"),
        )
        is_target_array = (field["name"] == array_name) & field["value"].startswith(
            ARRAY
        )
        return when(
            is_target_array, struct(element_name.alias("name"), first.alias("value"))
        ).otherwise(field)

    def flatten_remaining(fields: Column) -> Column:
        # The number of opening braces is an upper bound on the nesting depth.
        return _flatten_nested_fields(
            fields,
            when(exists(fields, _is_object), regexp_count(text, lit(r"\{"))).otherwise(
                0
            ),
        )

    # "5" and 5 are indistinguishable once parsed as strings, so prefix every string (and key) with an escaped quote.
    marked_json = regexp_replace(text, f'"({_STRING_CONTENT_PATTERN}")', r'"\\"$1')
    top_level = transform(
        _parse_object_fields(marked_json, lit("")), unwrap_array
    ).cast(_FIELDS_SCHEMA)
    selected_fields = F.filter(
        top_level, lambda field: field["name"].startswith(prefix)
    )
    leaves = let(
        _flatten_nested_fields(selected_fields, _TYPICAL_DEPTH), flatten_remaining
    )
    return let(
        F.filter(leaves, lambda leaf: leaf["value"].isNotNull()), _deduplicate_fields
    )


def parse_json_number(value: Column) -> Column:
    """Cast a value from ``flatten_json`` to double, returning null if it is not a JSON number."""
    return when(contains(lit("-0123456789"), left(value, lit(1))), value.cast("double"))


def _parse_object_fields(json: Column, name_prefix: Column) -> Column:
    def to_field(entry: Column) -> Column:
        return struct(concat(name_prefix, substr(entry["key"], lit(2))), entry["value"])

    return transform(
        map_entries(from_json(json, "map<string, string>")), to_field
    ).cast(_FIELDS_SCHEMA)


def _is_object(field: Column) -> Column:
    return field["value"].startswith(OBJECT)


def _flatten_nested_fields(fields: Column, max_depth: Column | int) -> Column:
    def expand_field(field: Column) -> Column:
        children = _parse_object_fields(field["value"], concat(field["name"], lit("_")))
        return when(_is_object(field), children).otherwise(array(field))

    def flatten_one_level(acc: Column, _: Column) -> Column:
        return when(
            exists(acc, _is_object), flatten(transform(acc, expand_field))
        ).otherwise(acc)

    return aggregate(array_repeat(lit(0), max_depth), fields, flatten_one_level)


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["name"]
    deduplicated = F.filter(
        fields, lambda field, index: array_position(names, field["name"]) == index + 1
    )
    return when(size(array_distinct(names)) == size(fields), fields).otherwise(
        deduplicated
    )
