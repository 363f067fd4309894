"""Joins that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from airstar.operators.columns import columns_except, union_by_name
from airstar.operators.dedup import last_by_key
from airstar.runtime import materialize, shuffle_partitions

# A hash table of narrow rows takes about five times their measured size.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_GROUP_ROWS = 1_000_000
MAX_IN_LIST_VALUES = 2_000

_WORD_BYTES = 8
_TOLERANCES_PER_PERIOD = 12


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the join key columns of ``left``.

    Also use this join for keys that may be skewed. Adaptive query execution (AQE) splits a skewed partition only if
    the join shares its shuffles with no other operator. Unlike a plain join, this one never shares them with an
    aggregation or a window. It does share them with a directly adjacent null-safe join on the same key, so avoid that.
    """
    right_key_aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(
            f"`{name}` <=> `{alias}`" for name, alias in right_key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_key_aliases), condition, how).drop(
        *right_key_aliases.values()
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Like ``join_null_safe``, but salt the join key with a hash of column ``by`` to spread it across all tasks.

    A ``lookup_df`` row is replicated only for the salts that occur with its key, so rare keys add no overhead. ``df``
    is read twice, and ``how`` must not keep unmatched ``lookup_df`` rows.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(by), lit(shuffle_partitions(df.sparkSession)))
    )
    salted_lookup_df = join_null_safe(
        salted_df.select(*on, "_salt").distinct(), lookup_df, on
    )
    return join_null_safe(salted_df, salted_lookup_df, [*on, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key: broadcast the flat, materialized ``lookup_df`` if it fits, else salt on ``by``."""
    if measure_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return join_null_safe(df, broadcast(lookup_df), on, how)
    return join_salted(df, lookup_df, on, by, how)


def anti_join_null_safe(
    df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``existing_df`` on the ``on`` columns. Nulls compare equal.

    ``existing_df`` is deduplicated first, because Spark can split only the left side of a skewed anti join.
    """
    return join_null_safe(df, existing_df.select(*on).distinct(), on, "left_anti")


def build_pushdown_filter(
    batch_df: DataFrame, column: str, max_values: int = MAX_IN_LIST_VALUES
) -> Column:
    """Build a predicate that matches every value of the numeric or temporal ``column`` in the batch.

    It compares against literals and is pushed down to the scan, skipping history that cannot match the batch. An IN
    list keeps one old outlier from pulling in all later data; above ``max_values`` it falls back to a min/max range.
    """

    def to_sql_literal(value: str) -> str:
        return f"CAST('{value}' AS {batch_df.schema[column].dataType.simpleString()})"

    distinct_df = batch_df.select(column).distinct().select(col(column).cast("string"))
    values = [value for (value,) in distinct_df.take(max_values + 1)]
    if len(values) > max_values:
        low, high = batch_df.agg(
            F.min(column).cast("string"), F.max(column).cast("string")
        ).first()
        return expr(
            f"`{column}` BETWEEN {to_sql_literal(low)} AND {to_sql_literal(high)}"
        ) | isnull(column)
    in_list = ", ".join(to_sql_literal(value) for value in values if value is not None)
    return expr(f"`{column}` IN ({in_list or 'NULL'})") | (
        isnull(column) & (None in values)
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``max_bytes``; otherwise it will be shuffled."""
    return broadcast(df) if measure_bytes(df) <= max_bytes else df


def measure_bytes(df: DataFrame) -> int:
    """Return an upper bound on the size of a DataFrame in Spark's row format."""
    field_sizes = (
        _field_bytes(col(f"`{field.name}`"), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(sum(field_sizes, lit(_WORD_BYTES)))).first()[0] or 0


def _field_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 2 * _WORD_BYTES
    if isinstance(data_type, StructType):
        return sum(
            (_field_bytes(value[field.name], field.dataType) for field in data_type),
            2 * _WORD_BYTES,
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        array_bytes = aggregate(
            value, zero, lambda acc, x: acc + _field_bytes(x, data_type.elementType)
        )
        return coalesce(array_bytes, zero) + 3 * _WORD_BYTES
    if isinstance(data_type, AtomicType):
        return _WORD_BYTES
    raise TypeError(f"A column of type {data_type.simpleString()} cannot be measured.")


def join_as_of(
    df: DataFrame,
    events_df: DataFrame,
    *,
    key: str,
    time: str,
    row_id: str,
    tolerance: int,
    name: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the struct ``name``: the latest event for each row's key, at or before its time and within ``tolerance``.

    Both DataFrames must have the non-null columns ``key``, ``time`` (an integer) and ``row_id``. Ties on event time
    are broken by the highest id, and rows without a matching event get null. Duplicate rows are returned once.

    To avoid a range join, rows and events are unioned and the last event is forward-filled over a window per key and
    time bucket. A bucket holds at most one event per unit of time. Buckets with more than ``max_group_rows`` rows are
    salted, and their events are replicated for each salt.
    """

    def to_time_bucket(time_col: Column) -> Column:
        return floor(time_col / (max(tolerance, 1) * _TOLERANCES_PER_PERIOD))

    group_cols = [key, "_period"]
    bucketed_df = df.withColumn("_period", to_time_bucket(col(time)))
    salt_counts_df = bucketed_df.groupBy(*group_cols).agg(
        ceil(count("*") / max_group_rows).alias("_parts")
    )
    skewed_groups_df = broadcast_if_small(
        materialize(salt_counts_df.filter("_parts > 1"))
    )
    num_salts = coalesce("_parts", lit(1))

    salt = pmod(xxhash64(row_id), num_salts)
    salted_df = join_null_safe(
        bucketed_df.distinct(), skewed_groups_df, group_cols, "left"
    ).withColumn("_part", salt)
    buckets_in_tolerance = explode(
        sequence(to_time_bucket(col(time)), to_time_bucket(col(time) + tolerance))
    )
    bucketed_events_df = last_by_key(events_df, [key, time], [row_id]).withColumn(
        "_period", buckets_in_tolerance
    )
    replicated_events_df = join_null_safe(
        bucketed_events_df, skewed_groups_df, group_cols, "left"
    ).select(
        *group_cols,
        time,
        explode(sequence(lit(0), num_salts - 1)).alias("_part"),
        struct(*columns_except(events_df, [key])).alias("_event"),
    )
    fill_window = (
        Window.partitionBy(*group_cols, "_part")
        .orderBy(time, isnull("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_event = col("_latest")
    return (
        union_by_name([salted_df, replicated_events_df])
        .withColumn("_latest", last("_event", ignorenulls=True).over(fill_window))
        .filter(isnull("_event"))
        .select(
            *df.columns,
            when(col(time) - latest_event[time] <= tolerance, latest_event).alias(name),
        )
    )
