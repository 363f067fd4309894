"""Parse staged CSV files, which arrive as rows with a ``file_id`` and the full ``file_text``.

The first line of a file is its header and every subsequent non-empty line is a record. All other file columns are
passed through to its records. Casting fields costs far more than shuffling lines, so large files are repartitioned
across many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    split,
    transform,
)
from pyspark.sql.types import DataType, StructType

from airstar.functions.csv_text import parse_field, split_fields, split_lines
from airstar.operators.columns import columns_except

_BLOCK_LINES = 10_000


def records_by_position(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into ``schema`` by field position, ignoring the header. Unparseable fields become null.

    Also adds ``line_no``, ``is_aligned`` (the field count matches the schema) and ``is_valid`` (the record is aligned
    and every field is empty or parses as its type).
    """
    typed_df = _with_typed_fields(
        _parse_records(files), schema, lambda col_index: col_index
    )
    is_aligned = array_size("fields").eqNullSafe(len(schema))
    field_checks = [
        f"(`{name}` IS NOT NULL OR get(fields, {i}) = '')"
        for i, name in enumerate(schema.names)
    ]
    flags = {
        "is_aligned": is_aligned,
        "is_valid": is_aligned & expr(" AND ".join(field_checks)),
    }
    return typed_df.withColumns(flags).drop("line", "fields")


def records_by_name(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into ``schema``, matching columns by the names in each file's header.

    Missing columns and unparseable fields become null. Records whose field count differs from the header's are dropped.
    """
    records = lines_by_name(files, schema, header_names()).filter("is_aligned")
    return records.select(*columns_except(files, ["file_text"]), *schema.names)


def header_names() -> Column:
    return split_fields(get(split("file_text", r"\r?\n", 2), 0))


def lines_by_name(files: DataFrame, schema: StructType, header: Column) -> DataFrame:
    """Parse every record into ``schema``, matching columns by the field names in ``header``.

    Also adds ``line_no``, the raw ``line`` and ``is_aligned`` (the field count matches the header).
    """
    positions = transform(
        lit(schema.names), lambda name: array_position("header", name).cast("int") - 1
    )
    annotated_df = (
        files.withColumn("header", header)
        .withColumns({"positions": positions, "width": array_size("header")})
        .drop("header")
    )
    typed_df = _with_typed_fields(
        _parse_records(annotated_df),
        schema,
        lambda col_index: get("positions", col_index),
    )
    is_aligned = coalesce(array_size("fields") == col("width"), lit(False))
    return typed_df.withColumn("is_aligned", is_aligned).drop(
        "positions", "width", "fields"
    )


def _with_typed_fields(
    records: DataFrame, schema: StructType, position: Callable[[Column], Column]
) -> DataFrame:
    """Add the ``schema`` columns, using one parsing expression per data type to keep the query plan small."""

    def parse_columns(data_type: DataType, indices: list[int]) -> Column:
        return transform(
            lit(indices), lambda i: parse_field(get("fields", position(i)), data_type)
        )

    indices_by_type: dict[DataType, list[int]] = defaultdict(list)
    exprs = []
    for col_index, field in enumerate(schema):
        exprs.append(
            f"get(_{field.dataType.typeName()}, {len(indices_by_type[field.dataType])}) AS `{field.name}`"
        )
        indices_by_type[field.dataType].append(col_index)
    arrays = {
        f"_{dtype.typeName()}": parse_columns(dtype, indices)
        for dtype, indices in indices_by_type.items()
    }
    return records.withColumns(arrays).selectExpr("*", *exprs).drop(*arrays)


def _parse_records(files: DataFrame) -> DataFrame:
    passthrough_cols = columns_except(files, ["file_text"])
    lines = files.select(
        *passthrough_cols,
        posexplode(split_lines(col("file_text"))).alias("line_no", "line"),
    )
    block_id = expr(f"line_no DIV {_BLOCK_LINES}")
    records = lines.filter("line_no > 0 AND line != ''").repartition(
        "file_id", block_id
    )
    # Use a generator so the split runs once; a plain column expression would be inlined into every downstream filter.
    return records.select(
        "*", explode(array(split_fields(col("line")))).alias("fields")
    )
