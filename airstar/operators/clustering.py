"""Deterministic k-means clustering.

MLlib's version initializes by sampling partitions and may return fewer clusters than requested. Here initialization
depends only on row ids, and empty clusters are reseeded. Each step is one aggregation that returns a row per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
    xxhash64,
)

Centroid = Sequence[float]


def k_means(
    df: DataFrame, row_id: str, vector_col: str, k: int, tolerance: float = 0.005
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to the cluster mean. Materialize ``df`` first; it is scanned repeatedly.

    Produces ``k`` clusters, or one per distinct vector if there are fewer. Iteration stops once the fraction of rows
    closer to another cluster's mean than to their own is at most ``tolerance``.
    """
    initial_centroids = _seeds(df, row_id, vector_col, k)
    if not initial_centroids:
        return df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    # Invariant: ``means`` holds the means of the clusters formed by assigning rows to ``centroids``.
    centroids = initial_centroids
    means, _ = _update_centroids(df, vector_col, centroids, centroids)
    while True:
        had_empty_cluster = len(means) < len(initial_centroids)
        while len(means) < len(initial_centroids):
            means.append(_find_farthest_point(df, vector_col, means))
        next_means, reassigned_fraction = _update_centroids(
            df, vector_col, means, centroids
        )
        if reassigned_fraction <= tolerance and not had_empty_cluster:
            break
        centroids, means = means, next_means

    clustered_df = df.withColumn("cluster_no", _nearest_centroid(vector_col, centroids))
    return clustered_df.withColumn(
        "distance", sqrt(get(_squared_distances(vector_col, means), "cluster_no"))
    )


def _seeds(df: DataFrame, row_id: str, vector_col: str, k: int) -> list[Centroid]:
    """Sample up to ``k`` distinct vectors by row id hash.

    Hashing the vectors would be nondeterministic because their last digits vary with partitioning.
    """
    sampled_rows = (
        df.groupBy(vector_col)
        .agg(F.min(xxhash64(row_id)).alias("lot"))
        .orderBy("lot")
        .take(k)
    )
    return [row[vector_col] for row in sampled_rows]


def _update_centroids(
    df: DataFrame,
    vector_col: str,
    centroids: list[Centroid],
    prev_centroids: list[Centroid],
) -> tuple[list[Centroid], float]:
    """Assign rows to ``centroids`` and return the non-empty clusters' means and the fraction of rows reassigned."""
    clusters = (
        df.withColumns(
            {
                "cluster_no": _nearest_centroid(vector_col, centroids),
                "earlier_no": _nearest_centroid(vector_col, prev_centroids),
            }
        )
        .groupBy("cluster_no")
        .agg(
            array(
                *[avg(get(vector_col, axis)) for axis in range(len(centroids[0]))]
            ).alias("mean"),
            count("*").alias("members"),
            count_if(col("cluster_no") != col("earlier_no")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
        cluster.members for cluster in clusters
    )
    return [cluster.mean for cluster in sorted(clusters)], reassigned_fraction


def _find_farthest_point(
    df: DataFrame, vector_col: str, centroids: list[Centroid]
) -> Centroid:
    sort_key = struct(array_min(_squared_distances(vector_col, centroids)), vector_col)
    return df.agg(max_by(vector_col, sort_key)).first()[0]


def _nearest_centroid(vector_col: str, centroids: list[Centroid]) -> Column:
    indexed_distances = transform(
        _squared_distances(vector_col, centroids),
        lambda distance, i: struct(distance, i.alias("no")),
    )
    return array_min(indexed_distances)["no"]


def _squared_distances(vector_col: str, centroids: list[Centroid]) -> Column:
    # A single array literal keeps the centroids out of the generated code, so Spark can reuse it across iterations.
    literals = ", ".join(
        "array(" + ", ".join(f"{value!r}D" for value in centroid) + ")"
        for centroid in centroids
    )
    squared_diffs = f"zip_with(`{vector_col}`, centre, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform(array({literals}), centre -> aggregate({squared_diffs}, 0D, (sum, square) -> sum + square))"
    )
