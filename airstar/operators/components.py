"""Connected components by iterative graph contraction.

Each pass merges the nodes that are connected within one partition of the edges, then rewrites the edges to the merged
nodes. Representatives are picked in a new pseudo-random order on each pass, which shrinks even a long chain by a
constant factor per pass (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Edges are
range-partitioned by node, so two or three passes are enough when adjacent nodes have nearby ids. Large partitions are
processed in bounded chunks, and the edges of a high-degree node are distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from airstar.operators.joins import MAX_GROUP_ROWS, join_lookup
from airstar.runtime import materialize_as_table, scratch_folder, pickle_by_value


def connected_components(
    edges: DataFrame, edges_at_once: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute ``(node, component)`` labels from undirected edges ``(a, b)`` between bigint nodes.

    Each component is labelled by one of its nodes. Nodes with no edge to another node are omitted.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        checkpoint = partial(materialize_as_table, folder=scratch_dir)
        edges, node_mappings = checkpoint(_distinct_edges(edges)), []
        while not edges.isEmpty():
            node_mapping = checkpoint(
                _merge_within_partitions(edges, edges_at_once, seed=len(node_mappings))
            )
            edges = checkpoint(
                _distinct_edges(_relabel_nodes(edges, ["a", "b"], node_mapping))
            )
            node_mappings.append(node_mapping)
        # Compose the mappings in reverse. The tables grow at each step, so the last join dominates the total cost.
        labels = (
            node_mappings.pop() if node_mappings else edges.toDF("node", "component")
        )
        for node_mapping in reversed(node_mappings):
            labels = _relabel_nodes(node_mapping, ["component"], checkpoint(labels))
        return materialize_as_table(labels)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.distinct().repartitionByRange("a", "b")


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], node_mapping: DataFrame
) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives from ``node_mapping``."""
    df = df.withColumn("_spread", xxhash64(*df.columns))
    for column in columns:
        joined_df = join_lookup(
            df, node_mapping.toDF(column, "_merged"), [column], by="_spread", how="left"
        )
        df = joined_df.withColumn(column, coalesce("_merged", column)).drop("_merged")
    return df.drop("_spread")


def _merge_within_partitions(
    edges: DataFrame, edges_at_once: int, seed: int
) -> DataFrame:
    ranked_edges = edges.select(
        "a",
        "b",
        *[xxhash64(endpoint, lit(seed)).alias(f"rank_{endpoint}") for endpoint in "ab"],
    )
    find_candidates = partial(
        pickle_by_value(_propose_in_batches), edges_at_once=edges_at_once
    )
    candidates = ranked_edges.mapInArrow(
        find_candidates, "node bigint, component bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(
        min_by("component", "rank").alias("component")
    )


def _propose_in_batches(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= edges_at_once:
            yield _propose_representatives(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _propose_representatives(pa.Table.from_batches(buffer))


def _propose_representatives(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable through ``edges``."""
    a, b, rank_a, rank_b = (column.to_numpy() for column in edges.columns)
    nodes, first_indices, inverse_indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([rank_a, rank_b])[first_indices]
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    left, right = np.argsort(rank_order)[inverse_indices].reshape(2, -1)

    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch(
        {"node": nodes, "component": nodes[root], "rank": ranks[root]}
    )
