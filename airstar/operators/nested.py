"""Flatten nested columns. These are projections, so there is no shuffle and unused fields are pruned."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import get
from pyspark.sql.types import StructType


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten struct columns, joining field names with ``separator``. Arrays and maps are left as is."""
    paths = list(_leaf_paths(df.schema, ()))
    flat_names = [separator.join(path) for path in paths]
    duplicate_names = sorted(
        name for name, count in Counter(flat_names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"Several fields flatten to the same name: {', '.join(duplicate_names)}."
        )
    return df.selectExpr(
        *[".".join(map(_quote_identifier, path)) for path in paths]
    ).toDF(*flat_names)


def extract_first_element(df: DataFrame, array_col: str, name: str) -> DataFrame:
    """Replace an array column with its first element, renamed to ``name``. A null or empty array gives null."""
    return df.withColumn(array_col, get(array_col, 0)).withColumnRenamed(
        array_col, name
    )


def _leaf_paths(
    schema: StructType, parent_path: tuple[str, ...]
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
