"""Order-dependent operations on a table or very large group: row numbering, running maxima and run-length encoding.

A plain window would send the whole table or group to one task. Here the rows are range-partitioned by the sort order,
which balances the partitions regardless of skew. Each partition is processed independently, and only boundary state is
exchanged. The partitions are materialized because Spark samples the range boundaries, so recomputing could change them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from airstar.operators.columns import columns_except
from airstar.operators.joins import join_null_safe
from airstar.runtime import materialize

_RANGE_ID = "_slice"

# monotonically_increasing_id stores the row index in this many low bits, and the partition id in the bits above.
_ROW_INDEX_BITS = 33


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    start: int = 0,
    keep: Sequence[str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Assign consecutive keys from ``start``, sorted by the ``order`` columns, which must uniquely identify each row.

    The result has ``key`` followed by the ``keep`` columns, which default to all columns not in ``order``.

    With ``distinct``, rows are first deduplicated within each partition, with no extra shuffle. No ``order`` column may
    then be a literal, or Spark reshuffles the rows for the aggregation; one struct of all those columns is always safe.
    """
    keep = columns_except(df, order) if keep is None else keep
    ranged_df = df.repartitionByRange(*order)
    sorted_df = (
        _ensure_range_partitioned(ranged_df.distinct(), order)
        if distinct
        else ranged_df
    ).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.select(monotonically_increasing_id().alias(key), *keep)
    )
    return indexed_df.withColumn(
        key, _to_dense_key(col(key), _partition_start_keys(indexed_df, start))
    )


def assign_keys_single_partition(
    df: DataFrame, key: str, order: Sequence[str], start: int = 0
) -> DataFrame:
    """Add ``key``, numbering the rows from ``start`` in one task. Use only if the row count has a small fixed bound."""
    return (
        df.coalesce(1)
        .sortWithinPartitions(*order)
        .withColumn(key, monotonically_increasing_id() + start)
    )


def explode_with_keys(
    df: DataFrame,
    key: str,
    array_col: str,
    *,
    group: Sequence[str],
    order: Sequence[str] = (),
    crowded: Column | bool = False,
    start: int = 0,
) -> DataFrame:
    """Explode the non-null elements of ``array_col`` and assign consecutive keys from ``start``.

    Keys are ordered by ``group``, then by array position, then by ``order``. This is equivalent to exploding and then
    calling ``assign_surrogate_keys``, but rows are shuffled, sorted and materialized before the explode. That requires
    each group to stay in one partition, so ``crowded`` must be true for every row of any group that may be too large
    for one; those skewed groups are exploded before the shuffle. The ``group`` and ``order`` columns are dropped.
    """
    keep_cols = columns_except(df, [array_col, *group, *order])
    is_skewed = lit(crowded)
    range_key = struct(
        *group, "_position", *[when(is_skewed, col(name)) for name in order]
    ).alias("_cut")
    # The window is partitioned by the range partitioning key, so it needs no extra shuffle.
    group_window = Window.partitionBy("_cut").orderBy(*(order or ["_cut"]))
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grouped_df = (
        _explode_where(df, array_col, is_skewed)
        .select(range_key, *order, array_col, *keep_cols)
        .repartitionByRange("_cut")
        .withColumn(
            "_filled",
            coalesce(
                transform(array_col, lambda element: element.isNotNull()), array()
            ),
        )
        .select(
            "*",
            (row_number().over(group_window) - 1).cast("bigint").alias("_row"),
            count("*").over(unbounded_window).alias("_rows"),
            (
                F.min("_filled").over(unbounded_window)
                != F.max("_filled").over(unbounded_window)
            ).alias("_is_ragged"),
        )
    )
    ranged_df = materialize(
        _explode_where(
            _ensure_range_partitioned(grouped_df, ["_cut"]),
            array_col,
            col("_is_ragged"),
        )
        .sortWithinPartitions("_cut", "_position", *order)
        .select("_row", "_rows", array_compact(array_col).alias(array_col), *keep_cols)
    )
    exploded_df = ranged_df.withColumn("_columns", size(array_col)).select(
        "_row",
        "_rows",
        "_columns",
        posexplode(array_col).alias("_column", "_element"),
        *keep_cols,
    )
    # A group whose arrays have the same non-null positions forms a matrix. Convert its row-major ids to column-major.
    col_major_offset = col("_column") * (col("_rows") - 1) - col("_row") * (
        col("_columns") - 1
    )
    indexed_df = exploded_df.select(
        (monotonically_increasing_id() + col_major_offset).alias(key),
        col("_element").alias(array_col),
        *keep_cols,
    )
    return indexed_df.withColumn(
        key, _to_dense_key(col(key), _partition_start_keys(exploded_df, start))
    )


def _ensure_range_partitioned(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Repartition if ``order`` contains floating-point types; grouping by it otherwise preserves range partitioning."""
    schema_json = df.select(*order).schema.json()
    return (
        df.repartitionByRange(*order)
        if '"double"' in schema_json or '"float"' in schema_json
        else df
    )


def _explode_where(df: DataFrame, array_col: str, condition: Column) -> DataFrame:
    """Explode rows matching ``condition`` into single-element arrays, with the original index in ``_position``."""
    exploded_df = df.drop("_position").select(
        "*",
        posexplode_outer(when(condition, col(array_col))).alias(
            "_position", "_element"
        ),
    )
    return exploded_df.withColumn(
        array_col, when(condition, array("_element")).otherwise(col(array_col))
    ).drop("_element")


def _partition_start_keys(df: DataFrame, start: int) -> list[int]:
    """Return the first key of each partition. Only one row count per partition is collected to the driver."""
    num_partitions = df.rdd.getNumPartitions()
    counts = (
        dict(df.groupBy(spark_partition_id()).count().collect())
        if num_partitions > 1
        else {}
    )
    return list(
        accumulate(
            (counts.get(partition_id, 0) for partition_id in range(num_partitions - 1)),
            initial=start,
        )
    )


def _to_dense_key(row_id: Column, start_keys: list[int]) -> Column:
    offsets = expr(f"array({', '.join(f'{start_key}L' for start_key in start_keys)})")
    return get(offsets, shiftright(row_id, _ROW_INDEX_BITS).cast("int")) + row_id % (
        1 << _ROW_INDEX_BITS
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add column ``name``: the maximum of ``value_col`` over the group's preceding rows, or null for its first row."""
    ranged_df = _range_partition(df, [*keys, *order])
    partition_cols = [*keys, _RANGE_ID]
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        ranged_df.groupBy(*partition_cols)
        .agg(F.max(value_col).alias(value_col))
        .select(
            *partition_cols,
            F.max(value_col).over(preceding_partitions).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    # Only one group can span each partition boundary, so the broadcast has fewer rows than there are partitions.
    return join_null_safe(
        ranged_df, broadcast(preceding_max_df), partition_cols, "left"
    ).select(
        *df.columns,
        greatest("_carried", F.max(value_col).over(preceding_rows)).alias(name),
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each group's consecutive rows with equal ``value_cols`` into one row per run (gaps and islands).

    The result has ``keys``, ``value_cols``, ``run_no`` (from 1), ``run_rows``, ``run_start`` and ``run_end`` (the first
    ``order`` column of the run's first and last row) and ``next_start`` (the next run's start, null for the last run).
    """
    partition_cols = [*keys, _RANGE_ID]
    partition_window = Window.partitionBy(*partition_cols).orderBy(*order)
    is_run_start = ~col("_value").eqNullSafe(lag("_value").over(partition_window))
    local_runs_df = materialize(
        _range_partition(
            df.select(*keys, *order, struct(*value_cols).alias("_value")),
            [*keys, *order],
        )
        .withColumn("_change", is_run_start.cast("int"))
        .withColumn(
            "run_no",
            F.sum("_change").over(
                partition_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*partition_cols, "run_no", "_value")
        .agg(
            count("*").alias("run_rows"),
            F.min(order[0]).alias("run_start"),
            F.max(order[0]).alias("run_end"),
        )
        .withColumn(
            "next_start",
            lead("run_start").over(
                Window.partitionBy(*partition_cols).orderBy("run_no")
            ),
        )
    )
    # Only groups that span a partition boundary need merging, so the broadcast has at most two rows per partition.
    return (
        join_null_safe(
            local_runs_df,
            broadcast(_partition_boundaries(local_runs_df, keys)),
            partition_cols,
            "left",
        )
        .groupBy(
            *keys,
            (col("run_no") + coalesce("_runs_before", lit(0))).alias("run_no"),
            "_value",
        )
        .agg(
            F.sum("run_rows").alias("run_rows"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            max_by(coalesce("next_start", "_next_slice_start"), _RANGE_ID).alias(
                "next_start"
            ),
        )
        .select(
            *keys,
            "run_no",
            "_value.*",
            "run_rows",
            "run_start",
            "run_end",
            "next_start",
        )
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order).withColumn(_RANGE_ID, spark_partition_id())
    )


def _partition_boundaries(local_runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the run number offset and the next partition's start for each partition of a multi-partition group."""
    group_window = Window.partitionBy(*keys).orderBy(_RANGE_ID)
    continues_previous_run = (
        col("_first").eqNullSafe(lag("_last").over(group_window)).cast("int")
    )
    return (
        local_runs_df.groupBy(*keys, _RANGE_ID)
        .agg(
            min_by("_value", "run_no").alias("_first"),
            max_by("_value", "run_no").alias("_last"),
            F.max("run_no").alias("_fragments"),
            F.min("run_start").alias("_start"),
        )
        .withColumn("_new_runs", col("_fragments") - continues_previous_run)
        .select(
            *keys,
            _RANGE_ID,
            (F.sum("_new_runs").over(group_window) - col("_fragments")).alias(
                "_runs_before"
            ),
            lead("_start").over(group_window).alias("_next_slice_start"),
        )
        .filter("_runs_before > 0 OR _next_slice_start IS NOT NULL")
    )
