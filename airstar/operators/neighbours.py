"""Exact geospatial neighbour counts and connected components, without enumerating all neighbour pairs.

Locations are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special handling. They
are indexed in a cubic grid, and each is compared with the bounding boxes of the surrounding cells. A box fully within
range is counted in bulk and one out of range is pruned. Only boxes on the boundary are expanded: compared pairwise if
they hold few locations, otherwise subdivided into eight cells. The cost in a dense area therefore scales with the
circumference of each search circle, not its area.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, floor, lit, when

from airstar.functions.geo import EARTH_RADIUS_KM, to_cartesian_km
from airstar.operators.columns import union_by_name
from airstar.operators.components import connected_components
from airstar.operators.joins import join_null_safe
from airstar.runtime import materialize

MAX_POINTS_COMPARED = 512

_AXES = ("x", "y", "z")
_POINT_COLUMNS = ("lat", "lon", *_AXES, "clique")

# A cell's three indexes are packed into one bigint, which leaves room for this many cells along each axis.
_CELLS_PER_AXIS = 1 << 21
_MIN_SIDE_KM = 2 * EARTH_RADIUS_KM / (_CELLS_PER_AXIS - 4)


def with_neighbourhoods(
    points_df: DataFrame, radius_km: float, max_compared: int = MAX_POINTS_COMPARED
) -> DataFrame:
    """Add a neighbour count and a component label to points with ``lat`` and ``lon``.

    ``neighbours`` counts the other points within a great-circle distance of ``radius_km``. ``neighbourhood``
    identifies the point's connected component in the neighbour graph. ``max_compared`` affects only performance.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    # All locations in a cube of this size are mutual neighbours, so connected components can be computed over cubes.
    clique_side_km = 0.999 * chord_km / math.sqrt(3)
    if clique_side_km < _MIN_SIDE_KM:
        raise ValueError(f"A radius of {radius_km} km is too small.")
    locations_df = materialize(
        points_df.groupBy("lat", "lon")
        .agg(count("*").alias("weight"))
        .withColumns(to_cartesian_km("lat", "lon"))
        .withColumn("clique", _cell_id(clique_side_km))
    )
    matches_df = _find_cliques_in_range(
        locations_df, chord_km, 2 * clique_side_km, max_compared
    )
    labels_df = connected_components(
        matches_df.select(col("clique").alias("a"), col("other_clique").alias("b"))
    )
    counts_df = matches_df.groupBy("lat", "lon", "clique").agg(
        (F.sum("weight") - 1).alias("neighbours")
    )
    labelled_df = join_null_safe(
        counts_df, labels_df.toDF("clique", "chain"), ["clique"], "left"
    ).select(
        "lat", "lon", "neighbours", coalesce("chain", "clique").alias("neighbourhood")
    )
    return join_null_safe(points_df, labelled_df, ["lat", "lon"])


def _find_cliques_in_range(
    locations_df: DataFrame, chord_km: float, side_km: float, max_compared: int
) -> DataFrame:
    """Count the points in range per location and ``other_clique`` as ``weight``, including the location's own."""
    match_dfs = []
    probes_df = _probe(locations_df, _cell_id(side_km), steps=(-1, 0, 1))
    while True:
        grid_df = locations_df.withColumn("cell", _cell_id(side_km))
        can_split = side_km / 2 >= _MIN_SIDE_KM
        cells_df = materialize(
            _classify_probed_cells(
                probes_df, grid_df, chord_km, max_compared if can_split else math.inf
            )
        )
        match_dfs.append(cells_df.filter("action = 'count'"))
        match_dfs.append(
            _count_neighbours_pairwise(
                cells_df.filter("action = 'compare'"), grid_df, chord_km
            )
        )
        dense_cells_df = cells_df.filter("action = 'split'")
        if dense_cells_df.isEmpty():
            return materialize(_sum_clique_weights(union_by_name(match_dfs)))
        probes_df = _probe(dense_cells_df, 2 * col("cell"), steps=(0, 1))
        side_km = side_km / 2


def _sum_clique_weights(matches_df: DataFrame) -> DataFrame:
    return matches_df.groupBy("lat", "lon", "clique", "other_clique").agg(
        F.sum("weight").alias("weight")
    )


def _probe(locations_df: DataFrame, cell: Column, steps: tuple[int, ...]) -> DataFrame:
    """Return one row per location and cell to probe, offsetting ``cell`` by each combination of ``steps`` per axis."""
    offsets = lit(
        [_pack_cell_coordinates(*step) for step in product(steps, repeat=len(_AXES))]
    )
    exploded_df = locations_df.select(*_POINT_COLUMNS, cell.alias("cell")).withColumn(
        "offset", explode(offsets)
    )
    return exploded_df.select(
        *_POINT_COLUMNS, (col("cell") + col("offset")).alias("cell")
    )


def _classify_probed_cells(
    probes_df: DataFrame, grid_df: DataFrame, chord_km: float, max_compared: float
) -> DataFrame:
    """Decide for each location and probed cell in range whether to count, compare or split the cell."""
    bounding_boxes_df = grid_df.groupBy("cell").agg(
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
        count("*").alias("places"),
        F.sum("weight").alias("weight"),
        when(F.min("clique") == F.max("clique"), F.min("clique")).alias("other_clique"),
    )
    min_distance_sq = _squared_length("greatest(low_{0} - {0}, {0} - high_{0}, 0D)")
    max_distance_sq = _squared_length("greatest({0} - low_{0}, high_{0} - {0})")
    action = (
        when(
            (max_distance_sq <= chord_km**2) & col("other_clique").isNotNull(), "count"
        )
        .when(col("places") <= max_compared, "compare")
        .otherwise("split")
    )
    cells_df = join_null_safe(probes_df, bounding_boxes_df, ["cell"]).filter(
        min_distance_sq <= chord_km**2
    )
    return cells_df.select(
        *_POINT_COLUMNS, "cell", "other_clique", "weight", action.alias("action")
    )


def _count_neighbours_pairwise(
    cells_df: DataFrame, grid_df: DataFrame, chord_km: float
) -> DataFrame:
    other_df = grid_df.select(
        "cell",
        "weight",
        *[col(name).alias(f"other_{name}") for name in (*_AXES, "clique")],
    )
    pairs_df = cells_df.select(*_POINT_COLUMNS, "cell").join(other_df, "cell")
    return _sum_clique_weights(
        pairs_df.filter(_squared_length("{0} - other_{0}") <= chord_km**2)
    )


def _squared_length(component_sql: str) -> Column:
    """Return the squared length of the vector whose component along each axis is ``component_sql.format(axis)``."""
    return expr(
        " + ".join(
            f"({component_sql}) * ({component_sql})".format(axis) for axis in _AXES
        )
    )


def _cell_id(side_km: float) -> Column:
    return _pack_cell_coordinates(*[floor(col(axis) / side_km) for axis in _AXES])


def _pack_cell_coordinates(
    x: Column | int, y: Column | int, z: Column | int
) -> Column | int:
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
