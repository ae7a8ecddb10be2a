"""Cluster stations that alert in the same hour into zones connected by overlapping map rings.

Stations are indexed on a 3D grid whose cells are small enough that any two stations in one cell
have overlapping rings. Each cell is then a single graph node regardless of its station count, and
only neighbouring cells need to be compared.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    shiftright,
    size,
    struct,
    timestamp_seconds,
)

from airlens.functions.geo import EARTH_RADIUS_M, to_cartesian, chord_length
from airlens.functions.numbers import total
from airlens.functions.times import HOUR, time_bucket_index
from airlens.operators.relational import lookup_join, broadcast_if_small, union_by_name
from airlens.operators.staging import with_coordinates
from airlens.scratch import materialize

_AXES = ("x", "y", "z")
# Distances are in cell sides. Rings overlap up to one cell diagonal apart, i.e. two cells per axis.
_REACH_SQUARED = 3.0
_OFFSETS = range(-2, 3)

# A cell id bit-packs its three coordinates, so masking the low bits of each gives its tile id.
_AXIS_BITS = 20
_AXIS_WEIGHTS = (1 << 2 * _AXIS_BITS, 1 << _AXIS_BITS, 1)
# Connected components are merged over progressively larger tiles; the last covers the whole Earth.
# Each entry is (cells per tile side, hours of a tile processed per task).
_TILINGS = ((1 << 7, 24), (1 << 11, 6), (1 << _AXIS_BITS, 1))

# Boxes with more distinct positions than this are subdivided instead of compared pairwise.
MAX_COMPARED_POINTS = 32


def alert_zones(
    alerts: DataFrame,
    live: DataFrame,
    ring_radius_m: float = 1000.0,
    max_compared_points: int = MAX_COMPARED_POINTS,
) -> DataFrame:
    """Return the zone id (lowest station id) and zone size per alerting station and UTC hour.

    A station's position is the maximum latitude and longitude of its live readings. Stations
    without a position are excluded.
    """
    if not 10 <= ring_radius_m <= EARTH_RADIUS_M:
        raise ValueError("ring_radius_m must be between 10 m and the Earth's radius")
    station_cells = _assign_grid_cells(
        live, cell_side_m=chord_length(2 * ring_radius_m) / math.sqrt(3)
    )
    alert_hours = alerts.select(
        time_bucket_index("alert_ts", HOUR).alias("hour"), "station_id"
    ).distinct()
    members = materialize(
        alert_hours.join(broadcast_if_small(station_cells), "station_id")
    )

    edges = _find_touching_cells(
        members, _find_neighbouring_cells(station_cells), max_compared_points
    )
    labelled = materialize(
        _merge_connected_cells(members.select("hour", "station_id", "cell"), edges)
    )
    zones = labelled.groupBy("hour", "cell").agg(
        F.min("station_id").alias("zone_id"), count("*").alias("zone_size")
    )
    return lookup_join(labelled, zones, ["hour", "cell"]).select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_ts"),
        "station_id",
        "zone_id",
        "zone_size",
    )


def _assign_grid_cells(live: DataFrame, cell_side_m: float) -> DataFrame:
    """Return each located station's ``point`` (shifted to be non-negative) and grid ``cell``."""
    reported_points = materialize(live.select("station_id", "point").distinct())
    by_station = with_coordinates(reported_points).groupBy("station_id")
    positions = by_station.agg(F.max("lat").alias("lat"), F.max("lon").alias("lon"))
    coords_m = to_cartesian(col("lat"), col("lon"))
    point = _to_vector_struct(
        (coord + EARTH_RADIUS_M) / cell_side_m for coord in coords_m
    )
    cell = total(
        floor(f"point.{axis}") * weight for axis, weight in zip(_AXES, _AXIS_WEIGHTS)
    )
    station_points = positions.dropna().select("station_id", point.alias("point"))
    return materialize(station_points.withColumn("cell", cell))


def _find_neighbouring_cells(station_cells: DataFrame) -> DataFrame:
    """Return the pairs of occupied cells close enough for rings to overlap, independent of hour."""
    steps = [
        int(np.dot(offset, _AXIS_WEIGHTS)) for offset in product(_OFFSETS, repeat=3)
    ]
    forward_steps = lit([step for step in steps if step > 0]).cast("array<long>")
    cells = station_cells.select("cell").distinct()
    candidate_pairs = cells.select("cell", explode(forward_steps).alias("step")).select(
        col("cell").alias("cell_a"), (col("cell") + col("step")).alias("cell_b")
    )
    return candidate_pairs.join(cells.toDF("cell_b"), "cell_b", "left_semi")


def _find_touching_cells(
    members: DataFrame, neighbours: DataFrame, max_points: int
) -> DataFrame:
    """Return, per hour, the pairs of neighbouring cells whose stations have overlapping rings.

    Comparing a few points from each side resolves nearly every pair. If that finds no overlap and
    either side has more points, both are subdivided into boxes of half the size. Only boxes still
    within range are compared again, until an overlap is found or all points have been checked.
    """
    edge_key = ["hour", "cell_a", "cell_b"]
    neighbours = materialize(neighbours)
    # A cell without an occupied neighbour has no edges, so skip grouping its points into boxes.
    paired_cells = neighbours.select(
        explode(array("cell_a", "cell_b")).alias("cell")
    ).distinct()
    candidate_members = members.join(
        broadcast_if_small(paired_cells), "cell", "left_semi"
    )
    points = candidate_members.select("hour", "cell", "point")
    boxes = _boxes(points, 0, max_points).drop("parent")
    pairs = (
        _add_side_suffix(boxes, "a")
        .join(broadcast_if_small(neighbours), "cell_a")
        .join(_add_side_suffix(boxes, "b"), ["hour", "cell_b"])
    )
    edges_by_depth = []
    depth = 0
    while True:
        candidates = materialize(_filter_candidate_pairs(pairs, depth, max_points))
        edges_by_depth.append(candidates.filter("touching").select(*edge_key))
        unresolved = candidates.filter(~col("touching"))
        if unresolved.isEmpty():
            return union_by_name(edges_by_depth)
        unresolved = unresolved.join(edges_by_depth[-1], edge_key, "left_anti").select(
            *edge_key, col("box_a").alias("parent_a"), col("box_b").alias("parent_b")
        )
        parents = unresolved.select(
            "hour", explode(array("parent_a", "parent_b")).alias("parent")
        )
        with_parent = points.withColumn("parent", _box_of_point(depth))
        points = materialize(
            with_parent.join(parents, ["hour", "parent"], "left_semi").distinct()
        )
        depth += 1
        boxes = _boxes(points, depth, max_points)
        pairs = unresolved.join(
            _add_side_suffix(boxes, "a"), ["hour", "cell_a", "parent_a"]
        ).join(_add_side_suffix(boxes, "b"), ["hour", "cell_b", "parent_b"])


def _boxes(points: DataFrame, depth: int, max_points: int) -> DataFrame:
    """Collect up to ``max_points + 1`` points per hour and box; the extra one signals overflow."""
    group_key = ["hour", "cell", "box"]
    row_number = F.row_number().over(Window.partitionBy(*group_key).orderBy("point"))
    return (
        points.withColumn("box", _box_of_point(depth))
        .withColumn("place", row_number)
        .filter(col("place") <= max_points + 1)
        .groupBy(*group_key)
        .agg(collect_list("point").alias("points"))
        .withColumn(
            "parent", _to_vector_struct(shiftright(f"box.{axis}", 1) for axis in _AXES)
        )
    )


def _filter_candidate_pairs(pairs: DataFrame, depth: int, max_points: int) -> DataFrame:
    """Keep the box pairs that are ``touching``, or could be through points not yet compared."""

    def is_within_range(a: Column, b: Column) -> Column:
        return total((a[axis] - b[axis]) ** 2 for axis in _AXES) <= _REACH_SQUARED

    def count_boxes_between(axis: str) -> Column:
        return greatest(F.abs(col("box_a")[axis] - col("box_b")[axis]) - 1, lit(0))

    is_touching = exists(
        "points_a", lambda a: exists("points_b", lambda b: is_within_range(a, b))
    )
    has_overflow = greatest(size("points_a"), size("points_b")) > max_points
    gap_squared = total(count_boxes_between(axis) ** 2 for axis in _AXES) / 4.0**depth
    return (
        pairs.withColumn("touching", is_touching)
        .filter(col("touching") | (has_overflow & (gap_squared <= _REACH_SQUARED)))
        .drop("points_a", "points_b")
    )


def _merge_connected_cells(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``cell`` to all members of a connected component.

    Each task finds the components within one tile, and the few cross-tile edges are deferred to
    the next, larger tiling. Task size is therefore bounded by geometry, regardless of zone size.
    """

    def find_connected_components(tile: pa.Table) -> pa.Table:
        hours, hour_index = np.unique(tile["hour"].to_numpy(), return_inverse=True)
        endpoints = np.stack([tile["cell_a"].to_numpy(), tile["cell_b"].to_numpy()])
        cells = np.unique(endpoints)
        endpoints = hour_index * len(cells) + cells.searchsorted(endpoints)
        nodes = np.unique(endpoints)
        src, dst = nodes.searchsorted(endpoints)

        # Union-find: attach each root to its lowest neighbour and compress paths until convergence.
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        cell = cells[nodes % len(cells)]
        return pa.table(
            {"hour": hours[nodes // len(cells)], "cell": cell, "root": cell[root]}
        )

    for tile_side, n_hours in _TILINGS:
        mask = ~sum((tile_side - 1) * weight for weight in _AXIS_WEIGHTS)
        tile_a, tile_b = (
            col(endpoint).bitwiseAND(mask) for endpoint in ("cell_a", "cell_b")
        )
        group_cols = {"tile": tile_a, "hours": floor(col("hour") / n_hours)}
        by_tile = (
            edges.filter(tile_a == tile_b).withColumns(group_cols).groupBy(*group_cols)
        )
        roots = materialize(
            by_tile.applyInArrow(
                find_connected_components, "hour long, cell long, root long"
            )
        )
        members = _relabel_with_roots(members, "cell", roots)
        cross_tile_edges = edges.filter(tile_a != tile_b)
        if cross_tile_edges.isEmpty():
            break
        edges = _relabel_with_roots(
            _relabel_with_roots(cross_tile_edges, "cell_a", roots), "cell_b", roots
        ).distinct()
    return members


def _relabel_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        roots.withColumnRenamed("cell", column), ["hour", column], "left"
    )
    return joined.withColumn(column, coalesce("root", column)).drop("root")


def _add_side_suffix(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.toDF(
        *(name if name == "hour" else f"{name}_{side}" for name in boxes.columns)
    )


def _box_of_point(depth: int) -> Column:
    return _to_vector_struct(floor(col("point")[axis] * 2.0**depth) for axis in _AXES)


def _to_vector_struct(components) -> Column:
    return struct(
        *(component.alias(axis) for axis, component in zip(_AXES, components))
    )
