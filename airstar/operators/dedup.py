"""Deduplication operators that keep one row per key.

These use aggregations rather than window functions. Partial aggregation runs before the shuffle, so even a heavily
skewed key shuffles only one row per task. Nulls compare equal, as they do in any grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from airstar.operators.columns import columns_except


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``."""
    return _extreme_by_key(df, keys, order_cols, F.min)


def last_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``."""
    return _extreme_by_key(df, keys, order_cols, F.max)


def distinct_rows(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows that differ only in ``order_cols``, keeping the first occurrence."""
    return first_by_key(df, columns_except(df, order_cols), order_cols)


def deduplicate_with_counts(
    df: DataFrame, row_id: str, incidental: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows that differ only in ``row_id`` and the ``incidental`` columns, keeping the lowest id.

    Adds a ``copies`` column with the number of rows in each group, including the retained row.
    """
    deduped_df = df.groupBy(*columns_except(df, [row_id, *incidental])).agg(
        F.min(row_id).alias(row_id),
        *[min_by(name, row_id).alias(name) for name in incidental],
        count("*").alias("copies"),
    )
    return deduped_df.select(*df.columns, "copies")


def _extreme_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    row_struct = struct(*order_cols, *columns_except(df, [*keys, *order_cols]))
    return (
        df.groupBy(*keys)
        .agg(agg_func(row_struct).alias("_kept"))
        .select("*", "_kept.*")
        .select(*df.columns)
    )
