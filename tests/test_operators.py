"""Tests for generic operators against brute-force results. Low thresholds force the large-group code paths."""

import math
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, get, lit, when

from airstar.operators import clustering, joins
from airstar.operators.clustering import k_means
from airstar.operators.columns import (
    columns_matching,
    move_keys_to_front,
    union_by_name,
)
from airstar.operators.components import connected_components
from airstar.operators.dedup import deduplicate_with_counts, first_by_key, last_by_key
from airstar.operators.joins import (
    broadcast_if_small,
    join_as_of,
    join_null_safe,
    anti_join_null_safe,
    build_pushdown_filter,
)
from airstar.operators.neighbours import with_neighbourhoods
from airstar.operators.nested import flatten_structs, extract_first_element
from airstar.operators.ordered import (
    assign_surrogate_keys,
    collapse_runs,
    explode_with_keys,
    with_preceding_max,
)
from tests.compare import assert_same_rows, final_plan, normalized_rows
from tests.rows import HOUR, START, from_epoch, make_df, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def random_skewed_key(rng):
    return rng.choice(["hot"] * 6 + ["a", "z", None])


def collect_components(node_labels):
    nodes_by_label = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values()}


def compute_expected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_flatten_structs_concatenates_field_names_and_preserves_arrays(spark):
    schema = (
        "a struct<`b.c`: struct<d: int>, e: array<int>>, items array<struct<f: int>>"
    )
    df = make_df(
        spark, schema, [({"b.c": {"d": 1}, "e": [2]}, [{"f": 3}, {"f": 4}]), (None, [])]
    )
    flattened_df = flatten_structs(extract_first_element(df, "items", "item"))
    assert flattened_df.columns == ["a_b.c_d", "a_e", "item_f"]
    assert_same_rows(flattened_df, [(1, [2], 3), (None, None, None)])


def test_flatten_structs_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten_structs(make_df(spark, "a struct<b: int>, a_b int", []))


def test_column_matching_reordering_and_union_by_name(spark):
    df = make_df(spark, "main_a int, Main_b int, domain int, id int", [(1, 2, 3, 4)])
    assert columns_matching(df, "^main") == ["main_a"]
    assert move_keys_to_front(df, ["id"]).columns == [
        "id",
        "main_a",
        "Main_b",
        "domain",
    ]
    assert_same_rows(
        union_by_name([df.select("id"), df.select("domain", "id")]), [(4, None), (4, 3)]
    )


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = make_df(
        spark,
        "key int, n int, a string, b string",
        [(None, 2, "x", None), (None, 1, None, "y")] * 2,
    )
    assert_same_rows(first_by_key(df, ["key"], ["n"]), [(None, 1, None, "y")])
    assert_same_rows(last_by_key(df, ["key"], ["n"]), [(None, 2, "x", None)])
    assert_same_rows(
        deduplicate_with_counts(df, "n", incidental=["a", "b"]),
        [(None, 1, None, "y", 4)],
    )


def test_null_safe_joins_match_null_keys(spark):
    left_df = make_df(spark, "key int", [(None,), (0,), (1,)])
    right_df = make_df(spark, "key int, v int", [(None, 7), (1, 8)])
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"], "left"),
        [(None, 7), (0, None), (1, 8)],
    )
    assert_same_rows(anti_join_null_safe(left_df, right_df, ["key"]), [(0,)])


@pytest.mark.parametrize(
    ("batch", "kept"),
    [([], []), ([None], [None]), ([4, 1, 4], [1, 4]), ([1, 2, 4], [None, 1, 2, 3, 4])],
)
def test_pushdown_filter_uses_batch_values_or_falls_back_to_range(spark, batch, kept):
    def make_hours_df(values):
        return make_df(
            spark,
            "hour timestamp_ntz",
            [(value and from_epoch(START + value * HOUR),) for value in values],
        )

    history_df = make_hours_df([None, 1, 2, 3, 4, 5])
    assert_same_rows(
        history_df.filter(
            build_pushdown_filter(make_hours_df(batch), "hour", max_values=2)
        ),
        make_hours_df(kept),
    )


def test_broadcast_if_small_respects_size_threshold(spark):
    lookup_df = make_df(spark, "id bigint, name string", [(1, "x" * 1000), (2, None)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in final_plan(
            spark.range(5).join(broadcast_if_small(lookup_df, max_bytes=2000), "id")
        )
        assert "Broadcast" not in final_plan(
            spark.range(5).join(broadcast_if_small(lookup_df, max_bytes=1000), "id")
        )


def test_null_safe_join_splits_skewed_partition_without_broadcast(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        "id", when(col("id") % 3 > 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("member"))
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in final_plan(
            join_null_safe(skewed_df, lookup_df, ["key"], "left").groupBy("key").sum()
        )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_surrogate_keys_are_consecutive_and_follow_sort_order(spark, size):
    rng = Random(size)
    rows = [
        (rng.choice([0, 0, 0, -1, 9]), n, f"row {n}")
        for n in rng.sample(range(10**6), size)
    ]
    expected = [(2**40 + rank, name) for rank, (_, _, name) in enumerate(sorted(rows))]
    shuffled_df = make_df(spark, "a int, b int, name string", rows).repartition(5)
    assert_same_rows(
        assign_surrogate_keys(shuffled_df, "sk", ["a", "b"], start=2**40), expected
    )


@pytest.mark.parametrize("crowded", ["false", "g = 3", "true"])
def test_explode_with_keys_matches_assigning_keys_after_explode(spark, crowded):
    rng = Random(1)
    rows = [
        (
            rng.choice([3] * 10 + list(range(8))),
            n,
            [rng.choice([None, 10 * n + k]) for k in range(n % 5)],
            n,
        )
        for n in range(200)
    ]
    exploded = sorted(
        (g, pos, n, item)
        for g, n, items, _ in rows
        for pos, item in enumerate(items)
        if item is not None
    )
    source_df = make_df(
        spark, "g int, n int, items array<int>, kept int", [*rows, (3, 999, None, 999)]
    )
    keyed_df = explode_with_keys(
        source_df,
        "sk",
        "items",
        group=["g"],
        order=["n"],
        crowded=expr(crowded),
        start=5,
    )
    expected = [(5 + rank, item, n) for rank, (_, _, n, item) in enumerate(exploded)]
    assert_same_rows(keyed_df, expected)
    assert_same_rows(
        keyed_df.filter("kept > 150"), [row for row in expected if row[2] > 150]
    )
    assert_same_rows(keyed_df.union(keyed_df).coalesce(1), expected * 2)


@pytest.mark.parametrize("constant", [1, 0.5])
def test_explode_with_keys_avoids_sort_after_explode(spark, constant):
    rows = [
        (n % 7, n, [None if k == n % 7 else 10 * n + k for k in range(4)])
        for n in range(60)
    ]
    exploded = sorted(
        (g, pos, n, item)
        for g, n, items in rows
        for pos, item in enumerate(items)
        if item is not None
    )
    source_df = make_df(spark, "g int, n int, items array<int>", rows).withColumn(
        "same", lit(constant)
    )
    keyed_df = explode_with_keys(
        source_df, "sk", "items", group=["same", "g"], order=["n"]
    )
    assert_same_rows(
        keyed_df, [(rank, item) for rank, (*_, item) in enumerate(exploded)]
    )
    assert "Sort" not in final_plan(keyed_df)


def test_preceding_max_spans_partitions(spark):
    rng = Random(2)
    rows = [
        (random_skewed_key(rng), n, rng.choice([None, n + rng.randrange(90)]))
        for n in range(300)
    ]
    expected = [
        (
            *row,
            max(
                (
                    v
                    for key, n, v in rows
                    if key == row[0] and n < row[1] and v is not None
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    source_df = make_df(spark, "key string, n int, v int", rows)
    assert_same_rows(
        with_preceding_max(source_df, ["key"], ["n"], "v", "before"), expected
    )


@pytest.mark.parametrize("run_length", [1, 7, 120, 1000])
def test_collapse_runs_merges_across_partitions(spark, run_length):
    rng = Random(run_length)
    rows = [
        (random_skewed_key(rng), n // 3, n, [None, 1][n // run_length % 2])
        for n in range(400)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        runs = [
            (v, list(run))
            for v, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[3]
            )
        ]
        starts = [run[0][1] for _, run in runs] + [None]
        expected += [
            (key, n + 1, v, len(run), starts[n], run[-1][1], starts[n + 1])
            for n, (v, run) in enumerate(runs)
        ]
    source_df = make_df(spark, "key string, time int, n int, v int", rows)
    assert_same_rows(collapse_runs(source_df, ["key"], ["time", "n"], ["v"]), expected)


@pytest.mark.parametrize("max_group_rows", [5, 10**6])
def test_as_of_join(spark, max_group_rows):
    rng = Random(3)
    rows, events = (
        [(random_skewed_key(rng) or "", rng.randrange(150), n) for n in range(size)]
        for size in (300, 90)
    )

    def find_latest_event(key, time):
        return max(
            ((t, n) for k, t, n in events if k == key and 0 <= time - t <= 3),
            default=(None, None),
        )

    schema = "key string, time bigint, id int"
    joined_df = join_as_of(
        make_df(spark, schema, rows + rows[:9]),
        make_df(spark, schema, events),
        key="key",
        time="time",
        row_id="id",
        tolerance=3,
        name="event",
        max_group_rows=max_group_rows,
    )
    expected = [(n, *find_latest_event(key, time)) for key, time, n in rows]
    assert_same_rows(
        joined_df.selectExpr("id", "event.time", "event.id AS event_id"), expected
    )


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = Random(4).sample(range(-(10**12), 10**12), 400)
    edges = [
        *zip(nodes[:250], nodes[1:251], strict=True),
        *[(nodes[300], node) for node in nodes[301:]],
    ]
    with settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        labels_df = connected_components(
            make_df(spark, "a bigint, b bigint", [*edges, *edges[:5], (7, 7)])
        )
    assert collect_components(
        normalized_rows(labels_df)
    ) == compute_expected_components(edges)


def test_connected_components_with_small_batches_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "measure_bytes", lambda df: 2**62)
    edges = [
        *[(50, node) for node in range(100) if node != 50],
        *[(node, node + 1) for node in range(200, 260)],
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        labels_df = connected_components(
            make_df(spark, "a bigint, b bigint", edges), edges_at_once=10
        )
    assert collect_components(
        normalized_rows(labels_df)
    ) == compute_expected_components(edges)


def test_connected_components_converges_on_long_path_with_hashed_ids(spark):
    edges_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        labels_df = connected_components(edges_df)
    assert_same_rows(
        labels_df.agg(F.count("*"), count_distinct("component")), [(20_001, 1)]
    )


@pytest.mark.parametrize("max_compared", [2, 1000])
def test_neighbourhoods_handle_dense_clusters_pole_and_antimeridian(
    spark, max_compared
):
    rng = Random(5)
    coords = [(rng.gauss(50, 0.15), rng.gauss(8, 0.2)) for _ in range(150)] + [
        (50.0, 8.0)
    ] * 60
    coords += [(90 - rng.random() * 0.5, rng.uniform(-180, 180)) for _ in range(15)] + [
        (90.0, 0.0),
        (90.0, 77.0),
    ]
    coords += [(0.0, (179 + 0.22 * step + 180) % 360 - 180) for step in range(12)] + [
        (0.0, 0.0),
        (0.2249, 0.0),
    ]

    def is_within_radius(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(
                min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
            )
            <= 25
        )

    adjacency = {
        i: [j for j, b in enumerate(coords) if is_within_radius(a, b)]
        for i, a in enumerate(coords)
    }
    points_df = make_df(
        spark,
        "id int, lat double, lon double",
        [(i, *coord) for i, coord in enumerate(coords)],
    )
    actual = normalized_rows(
        with_neighbourhoods(points_df, 25, max_compared).select(
            "id", "neighbours", "neighbourhood"
        )
    )
    assert [count for _, count, _ in actual] == [
        len(neighbours) - 1 for neighbours in adjacency.values()
    ]
    assert collect_components(
        (i, label) for i, _, label in actual
    ) == compute_expected_components((i, j) for i in adjacency for j in adjacency[i])


def test_k_means_assigns_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    df = make_df(
        spark, "id int, v array<double>", [(n, [n % 2 * 1e-7, 5.0]) for n in range(10)]
    )
    actual = normalized_rows(
        k_means(df, "id", "v", 4).select("id", "cluster_no", "distance")
    )
    assert [cluster for _, cluster, _ in actual] in ([0, 1] * 5, [1, 0] * 5)
    assert np.allclose([distance for _, _, distance in actual], 0, atol=1e-15)


def test_k_means_reseeds_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_seeds", lambda *_: [[0.0], [1.0], [18.5]])
    df = make_df(
        spark,
        "id int, v array<double>",
        list(enumerate([[0.0], [1.0], [9.0], *[[10.0]] * 4, [18.5]])),
    )
    actual = normalized_rows(
        k_means(df, "id", "v", 3).select(get("v", 0), "cluster_no")
    )
    assert collect_components(actual) == {
        frozenset([0.0, 1.0]),
        frozenset([9.0, 10.0]),
        frozenset([18.5]),
    }
