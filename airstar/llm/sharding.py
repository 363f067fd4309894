"""Sharding with a k-d tree over document metadata, using only built-in Spark functions.

Each node is split along its widest dimension at the byte-weighted median until the leaves reach the target size. Shards
are therefore balanced and hold documents with similar metadata. Shard assignment reads the text once and never shuffles
it. Medians are found by iterative histogram refinement, for all nodes of a level at once, so skewed values do not
overload a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    get,
    lit,
    log1p,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from airstar.llm.corpus import read_documents
from airstar.operators.joins import join_null_safe, join_salted
from airstar.runtime import materialize_as_table, shuffle_partitions

ROW_OVERHEAD_BYTES = 16

# A document's split key for a dimension is its coordinate followed by tie-breaker bits.
_COORDINATE_BITS, _TIE_BITS = 16, 46
_HISTOGRAM_CELLS, _MIN_BINS = 8192, 8
_MAX_ROWS_PER_HASH_RANGE = 1_000_000


@dataclass
class _KdTreeNode:
    """A region of the key space covering ``shards`` shards, numbered from ``first``. Keys <= ``cut`` go left.

    During the split search, ``low`` and ``high`` bound the split and ``wanted`` is the left child's target byte size.
    """

    first: int
    shards: int
    dimension: int = 0
    cut: int = -1
    low: int = 0
    high: int = 0
    wanted: float = 0.0

    def children(self) -> list[_KdTreeNode]:
        left_shards = self.shards // 2
        return [
            _KdTreeNode(self.first, left_shards),
            _KdTreeNode(self.first + left_shards, self.shards - left_shards),
        ]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    tolerance: float = 0.002,
    max_group_fraction: float = 0.1,
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` per input row. Pass either ``shards`` or ``target_bytes``.

    Numeric dimensions are min-max scaled, with nulls and non-finite values lowest; others are categorical and ordered
    by hash. Each split deviates from its median by at most ``tolerance`` of a shard or half a group of duplicate texts.
    Such a group stays in one shard unless it exceeds ``max_group_fraction`` of a shard and a split falls within it.
    Shards can be empty if a document exceeds the shard size. Slots are zero-based per shard, in pseudo-random order.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive number of either shards or target bytes."
        )
    manifest = materialize_as_table(_build_manifest(docs, dimensions))
    axes = [name for name in manifest.columns if name.startswith("axis_")]
    ranges = [struct(F.min(axis), F.max(axis)).alias(axis) for axis in axes]
    stats = manifest.agg(
        count("*").alias("rows"), expr("coalesce(sum(size), 1) AS size"), *ranges
    ).first()
    shards = shards or math.ceil(stats.size / target_bytes)
    shard_bytes = stats.size / shards

    points = materialize_as_table(
        _compute_split_keys(manifest, axes, stats, max_group_fraction * shard_bytes)
    )
    tree = _build_kd_tree(points, len(axes), shards, tolerance * shard_bytes)
    shard = _table(node.first for node in tree)[_leaf_index(tree)].cast("int")
    num_hash_ranges = math.ceil(
        max(
            stats.rows / _MAX_ROWS_PER_HASH_RANGE,
            8 * shuffle_partitions(docs.sparkSession),
        )
        / shards
    )
    return _with_slots(
        points.select("doc_id", "size", "text_crc32", shard.alias("shard")),
        num_hash_ranges,
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` and sorted by ``slot``. Rows sharing an id use its first assignment."""
    first = F.min(struct("shard", "slot"))
    first_assignments = assignments.groupBy("doc_id").agg(
        first["shard"].alias("shard"), first["slot"].alias("slot")
    )
    assigned_docs = join_null_safe(
        docs.drop("shard", "slot"), first_assignments, ["doc_id"]
    )
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _build_manifest(docs: DataFrame, dimensions: Sequence[Column | str]) -> DataFrame:
    def to_coordinate(dimension: Column | str) -> Column:
        value = col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(docs.select(value).schema[0].dataType, NumericType):
            return xxhash64(value).cast("double")
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))

    text = coalesce("text", lit(""))
    return docs.select(
        "doc_id",
        (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
        *[
            to_coordinate(dimension).alias(f"axis_{i}")
            for i, dimension in enumerate(dimensions)
        ],
    )


def _compute_split_keys(
    manifest: DataFrame, axes: list[str], ranges: Row, max_group_bytes: float
) -> DataFrame:
    """Compute each document's ``keys``. Duplicate texts share keys, except for the low bits in oversized groups."""
    group_coordinates = [F.min(axis).alias(f"shared_{axis}") for axis in axes]
    groups = manifest.groupBy("text_hash").agg(
        count("*").alias("copies"), F.sum("size").alias("weight"), *group_coordinates
    )
    salt = shiftrightunsigned(xxhash64("doc_id"), 64 - _TIE_BITS // 2)
    tie_breaker = shiftrightunsigned("text_hash", 64 - _TIE_BITS).bitwiseXOR(
        when(col("weight") > max_group_bytes, salt).otherwise(0)
    )

    def build_key(axis: str) -> Column:
        low, high = (bound or 0.0 for bound in ranges[axis])
        scaled = (coalesce(f"shared_{axis}", axis, lit(low)) - low) / (
            high - low or 1.0
        )
        return (
            shiftleft(floor(scaled * ((1 << _COORDINATE_BITS) - 1)), _TIE_BITS)
            + tie_breaker
        )

    return join_salted(
        manifest, groups.filter("copies > 1"), ["text_hash"], "doc_id", "left"
    ).select("doc_id", "size", "text_crc32", array(*map(build_key, axes)).alias("keys"))


def _build_kd_tree(
    points: DataFrame, num_dimensions: int, shards: int, tolerance_bytes: float
) -> list[_KdTreeNode]:
    """Build the tree as a level-order list, where node ``n`` has children ``2n + 1`` and ``2n + 2``."""
    tree = [_KdTreeNode(0, shards)]
    for _ in range((shards - 1).bit_length()):
        node_points = points.select("size", "keys", _leaf_index(tree).alias("node"))
        bounds = [
            array(F.min(col("keys")[dim]), F.max(col("keys")[dim]))
            for dim in range(num_dimensions)
        ]
        pending_ids = set()
        for node_id, size, *extents in (
            node_points.groupBy("node").agg(F.sum("size"), *bounds).collect()
        ):
            if (node := tree[node_id]).shards > 1:
                node.dimension = max(
                    range(num_dimensions),
                    key=lambda dim: extents[dim][1] - extents[dim][0],
                )
                node.low, node.high = extents[node.dimension]
                node.wanted = size * (node.shards // 2) / node.shards
                pending_ids.add(node_id)
        while pending_ids:
            pending_ids = _refine_splits(
                node_points, tree, pending_ids, tolerance_bytes
            )
        tree += [child for node in tree[len(tree) // 2 :] for child in node.children()]
    return tree


def _refine_splits(
    node_points: DataFrame,
    tree: list[_KdTreeNode],
    pending_ids: set[int],
    tolerance_bytes: float,
) -> set[int]:
    """Narrow each pending node's range to the histogram bin containing its median. Return the unconverged node ids."""
    num_bins = max(_MIN_BINS, _HISTOGRAM_CELLS // len(pending_ids))
    node_col = col("node")
    keyed_points = node_points.select(
        "node",
        "size",
        get(
            "keys", _table(node.dimension for node in tree)[node_col].cast("int")
        ).alias("key"),
        _table(node.low for node in tree)[node_col].alias("low"),
        _table(node.high for node in tree)[node_col].alias("high"),
        _table(int(node_id in pending_ids) for node_id in range(len(tree)))[
            node_col
        ].alias("unsettled"),
    )
    bin_sql = f"""CASE WHEN unsettled = 0 OR key < low THEN -1 WHEN key > high THEN {num_bins}
                      ELSE (key - low) DIV ((high - low) DIV {num_bins} + 1) END"""
    histograms = (
        keyed_points.groupBy("node", expr(bin_sql))
        .agg(F.sum("size"), F.min("key"), F.max("key"))
        .collect()
    )
    return {
        node_id
        for node_id, histogram in groupby(sorted(histograms), key=lambda row: row.node)
        if node_id in pending_ids
        and not _update_split(tree[node_id], histogram, tolerance_bytes)
    }


def _update_split(
    node: _KdTreeNode, histogram: Iterable[Row], tolerance_bytes: float
) -> bool:
    """Move the split to the nearer edge of the median's bin and return whether the search has converged."""
    remaining_bytes = node.wanted
    for _, _, bin_bytes, node.low, node.high in histogram:
        if bin_bytes >= remaining_bytes:
            break
        remaining_bytes -= bin_bytes
    node.cut = node.high if remaining_bytes >= bin_bytes / 2 else node.low - 1
    return node.low == node.high or bin_bytes <= tolerance_bytes


def _leaf_index(tree: list[_KdTreeNode]) -> Column:
    """Return the index of the last-level node reached by traversing the tree with a row's keys."""
    dimensions = _table(node.dimension for node in tree)
    splits = _table(node.cut for node in tree)

    def descend(node_id: Column, _: Column) -> Column:
        return (
            2 * node_id
            + 1
            + (get("keys", dimensions[node_id].cast("int")) > splits[node_id]).cast(
                "int"
            )
        )

    return aggregate(array_repeat(lit(0), len(tree).bit_length() - 1), lit(0), descend)


def _table(values: Iterable[int]) -> Column:
    """Build a constant array column from a single string, because a literal per element is slow for large trees."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _with_slots(assignments: DataFrame, num_hash_ranges: int) -> DataFrame:
    """Number each shard's rows in hash order, windowing by hash range so that no task has to hold a whole shard."""
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text_crc32"), 32)
    bucketed = assignments.withColumn(
        "lane", shiftright(row_hash * num_hash_ranges, 32)
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    range_offsets = (
        bucketed.groupBy("shard", "lane")
        .count()
        .withColumn("start", cumulative_count - col("count"))
    )
    range_window = Window.partitionBy("shard", "lane").orderBy(
        row_hash, "doc_id", "text_crc32", "size"
    )
    slot = col("start") + row_number().over(range_window) - 1
    return bucketed.join(range_offsets, ["shard", "lane"]).select(
        *assignments.columns, slot.alias("slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, split by language, source and length."""
    dimensions = ["lang", "source", log1p("n_chars")]
    return assign_shards(read_documents(spark, data_dir), dimensions, shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
