"""Column functions for validating, parsing and serializing JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    ltrim,
    rint,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from airstar.functions.binding import let

# Spark accepts 'single quotes' and NaN by default; standard JSON allows neither.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

OBJECT, ARRAY = "{", "["
VALID = "valid"
EMPTY = "empty"
MALFORMED = "malformed"
WRONG_SHAPE = "wrong_shape"


def is_json(text: Column) -> Column:
    """Return whether the entire string is exactly one standard JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the input is parsed as the first
    element of an array whose second element must equal a sentinel. The sentinel is the input's own hash, so the input
    cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return get(elements, 1).eqNullSafe(sentinel)


def validate_json(text: Column, root_type: str) -> Column:
    """Return ``valid`` for a single JSON value of ``root_type`` (``OBJECT`` or ``ARRAY``), else the failure reason."""
    trimmed = ltrim(text, lit(" \t\r\n"))
    return (
        when(text.isNull() | (trimmed == ""), EMPTY)
        .when(~is_json(text), MALFORMED)
        .when(~trimmed.startswith(root_type), WRONG_SHAPE)
        .otherwise(VALID)
    )


def encode_json(value: Column) -> Column:
    """Serialize a nested value to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def decode_json(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse valid JSON with ``schema``. Missing or mistyped fields become null without affecting other fields.

    Integer fields accept any whole number, including ``5.0``, and are exact up to 2**53.
    """
    return let(
        from_json(text, _to_lenient_schema(schema), STRICT_JSON_OPTIONS),
        lambda value: _cast_to_schema(value, schema),
    )


def _to_lenient_schema(schema: DataType) -> DataType:
    """Build the parsing schema: longs become doubles, and structs in arrays become strings to parse individually."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, _to_lenient_schema(field.dataType))
                for field in schema
            ]
        )
    if _is_struct_array(schema):
        return ArrayType(StringType())
    return DoubleType() if isinstance(schema, LongType) else schema


def _cast_to_schema(value: Column, schema: DataType) -> Column:
    if _to_lenient_schema(schema) == schema:
        return value
    if isinstance(schema, StructType):
        fields = [
            _cast_to_schema(value[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return when(value.isNotNull(), struct(*fields))
    if _is_struct_array(schema):
        return transform(
            value, lambda element: decode_json(element, schema.elementType)
        )
    return when(value == rint(value), value.try_cast(schema))


def _is_struct_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )
