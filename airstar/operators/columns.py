"""Helpers for selecting and reordering columns, aligning schemas and unioning DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return column names matching ``pattern``. Unlike ``colRegex``, matching is case-sensitive and may be partial."""
    return [name for name in df.columns if re.search(pattern, name)]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, preserving their order."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def move_keys_to_front(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move ``keys`` to the front, preserving the order of the other columns."""
    return df.select(*keys, *columns_except(df, keys))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any columns of ``schema`` that are missing from ``df`` as typed nulls."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in missing_fields
    ]
    return df.selectExpr("*", *null_exprs) if missing_fields else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows is empty and can prune from joins and unions."""
    return with_missing_columns(spark.range(1).select(), schema).limit(0)
