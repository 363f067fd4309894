"""Column expressions for splitting CSV lines and parsing their fields into typed values.

Incoming data must be validated field by field. ``from_csv`` is unsuitable: it tolerates malformed quoting, accepts
``NaN`` and padded numbers, and rejects ``10000.0``, which is how many writers format integers in a column with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL = rf"\A{_MANTISSA}(?:[eE][+-]?\d+)?\z"
_SCIENTIFIC = rf"\A{_MANTISSA}[eE][+-]?\d{{1,3}}\z"
_INTEGER = r"\A[+-]?\d+(?:\.0*)?\z"
_DATE = r"\A\d{4}-\d\d-\d\d\z"
_TIMESTAMP = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(text, r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), transform(quoted_fields, unquote)
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is empty or invalid for that type."""
    match data_type.typeName():
        case "string":
            return when(field != "", field)
        case "long" | "integer":
            return _parse_integer(field, data_type)
        case "double":
            number = field.try_cast(data_type)
            return when(field.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
        case "boolean":
            return when(lower(field).isin("true", "false"), field.try_cast(data_type))
        case "date":
            return when(field.rlike(_DATE), field.try_cast(data_type))
        case "timestamp_ntz":
            return when(field.rlike(_TIMESTAMP), field.try_cast(data_type))
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}.")


def _parse_integer(field: Column, data_type: DataType) -> Column:
    rounded = field.try_cast("decimal(38, 0)")
    return when(
        field.rlike(_INTEGER), substring_index(field, ".", 1).try_cast(data_type)
    ).when(
        field.rlike(_SCIENTIFIC) & (rounded == field.try_cast("double")),
        rounded.try_cast(data_type),
    )
