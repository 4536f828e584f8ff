"""Exact nearest-neighbor and colocation searches that avoid all-pairs comparison in dense areas.

Stations are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no
special handling, and grouped into *tiles*: the non-empty cubes of a hierarchical grid that is four
times finer at each level. Each tile stores its station count and bounding box, which bounds the
distance to any of its stations. Searches compare tiles and refine only those that the bounds can't
resolve, so cost scales with the number of stations rather than quadratically with their density.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    chord_km,
    great_circle_km,
)
from thermoload.operators.components import connected_components
from thermoload.operators.joins import lookup_join
from thermoload.runtime.scratch import materialize, materialize_with_size

AXES = ("x", "y", "z")
# At this level, the cube size reaches the rounding error of a double-precision coordinate.
FINEST_LEVEL = 20
STATIONS_PER_TILE = 64
PLACES_PER_TASK = 8000
METRE_KM = 0.001
BITS_PER_AXIS = 21


@dataclass(frozen=True)
class Grid:
    """A hierarchical 3D grid whose level 0 cubes have side length ``side_km``."""

    side_km: float

    def index(self, coordinate: str, level: int | str) -> str:
        """Return the SQL expression for the cube index along one axis."""
        return f"floor(({coordinate}) / {self.side_km}D * pow(4, {level}))"

    def cube(self, level: int | str) -> Column:
        """Return the indices of the cube containing the point in columns ``x``, ``y``, ``z``."""
        return F.expr(
            f"struct({', '.join(f'{self.index(a, level)} AS {a}' for a in AXES)})"
        )

    def tiles(self, points: DataFrame, level: int) -> DataFrame:
        """Compute each tile's ``parent``, point count ``size`` and bounds ``low`` and ``high``."""
        tile = self.cube(level).alias("tile")
        parent = self.cube(level - 1).alias("parent")
        return points.groupBy(tile, parent).agg(
            F.count("*").alias("size"),
            F.expr("struct(min(x) AS x, min(y) AS y, min(z) AS z) AS low"),
            F.expr("struct(max(x) AS x, max(y) AS y, max(z) AS z) AS high"),
        )

    def probe(self, rows: DataFrame, radius_km: float) -> DataFrame:
        """Explode each row by the level -1 cubes (``parent``) near its ``own_*`` bounding box."""
        for axis in AXES:
            min_index = self.index(f"own_low.{axis} - {radius_km}D", -1)
            max_index = self.index(f"own_high.{axis} + {radius_km}D", -1)
            rows = rows.withColumn(
                axis, F.expr(f"explode(sequence({min_index}, {max_index}))")
            )
        return rows.withColumn("parent", F.struct(*AXES)).drop(*AXES)


def _distance_bounds() -> dict[str, Column]:
    """Return the min and max Euclidean distance between the ``own_*`` and tile bounding boxes."""

    def euclidean_norm(axis_template: str) -> Column:
        return F.expr(
            f"sqrt({' + '.join(f'pow({axis_template.format(a=a)}, 2)' for a in AXES)})"
        )

    return {
        "near": euclidean_norm(
            "greatest(low.{a} - own_high.{a}, own_low.{a} - high.{a}, 0D)"
        ),
        "far": euclidean_norm(
            "greatest(high.{a} - own_low.{a}, own_high.{a} - low.{a})"
        ),
    }


def _find_search_depth(points: DataFrame, grid: Grid, stations_per_tile: int) -> int:
    """Find the first level with no tile above ``stations_per_tile``, capped at metre resolution."""
    max_depth = max(0, math.ceil(math.log(grid.side_km / METRE_KM, 4)))
    last_overfull_level = (
        points.withColumn("level", F.expr(f"explode(sequence(0, {max_depth}))"))
        .groupBy("level", grid.cube("level"))
        .count()
        .filter(F.col("count") > stations_per_tile)
        .agg(F.max("level"))
        .first()[0]
    )
    return 0 if last_overfull_level is None else min(last_overfull_level + 1, max_depth)


def nearest_stations(
    locations: DataFrame,
    stations: DataFrame,
    count: int,
    max_km: float,
    stations_per_tile: int = STATIONS_PER_TILE,
) -> DataFrame:
    """Find the ``count`` nearest stations within ``max_km`` of each location.

    Both inputs need ``latitude`` and ``longitude``. The other columns of ``locations`` form its key
    and are returned, along with the 1-based rank ``nearness``. Distances are compared at metre
    precision, with ties broken by the lowest station ID.

    At each level, a location's tiles are sorted by maximum distance to find a radius guaranteed to
    contain ``count`` stations. Tiles and stations outside that radius are pruned.
    """
    keys = [name for name in locations.columns if name not in ("latitude", "longitude")]
    radius = chord_km(max_km) + METRE_KM
    grid = Grid(radius / 2)
    # Among stations with identical coordinates, only the first ``count`` by ID can be selected.
    position_window = Window.partitionBy("latitude", "longitude").orderBy("station")
    points = materialize(
        stations.select("station", "latitude", "longitude")
        .withColumn("turn", F.row_number().over(position_window))
        .filter(F.col("turn") <= count)
        .withColumns(cartesian_km())
    )
    depth = _find_search_depth(points, grid, stations_per_tile)

    position = F.struct(
        *(column.alias(axis) for axis, column in cartesian_km().items())
    )
    query_points = locations.withColumns({"own_low": position, "own_high": position})
    location_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("size").over(location_window.orderBy("far"))
    distance_bound = F.min(F.when(F.col("covered") >= count, F.col("far"))).over(
        location_window
    )
    within_bound = f"reach IS NULL OR near <= reach + {2 * METRE_KM}"
    # Each location fans out to many tiles per level, so size partitions by row count, not bytes.
    parallelism = locations.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(locations.count() / PLACES_PER_TASK))
    frontier = grid.probe(query_points, radius)
    for level in range(depth + 1):
        frontier = (
            frontier.join(grid.tiles(points, level), "parent")
            .withColumns(_distance_bounds())
            .filter(F.col("near") <= radius)
            .repartition(num_partitions, *keys)
            .withColumn("covered", cumulative_count)
            .withColumn("reach", distance_bound)
            .filter(within_bound)
            .select(*query_points.columns, "reach", F.col("tile").alias("parent"))
        )

    leaf_stations = points.select(
        grid.cube(depth).alias("parent"),
        "station",
        F.col("latitude").alias("station_lat"),
        F.col("longitude").alias("station_lon"),
        *(F.struct(*AXES).alias(corner) for corner in ("low", "high")),
    )
    coords = (
        F.col(name) for name in ("latitude", "longitude", "station_lat", "station_lon")
    )
    return (
        frontier.join(leaf_stations, "parent")
        .withColumns(_distance_bounds())
        .filter(within_bound)
        .select(*keys, "station", great_circle_km(*coords).alias("distance_km"))
        .filter(F.col("distance_km") <= max_km)
        .withColumn(
            "nearness",
            F.row_number().over(location_window.orderBy("distance_km", "station")),
        )
        .filter(F.col("nearness") <= count)
        .select(*keys, "nearness", "station", "distance_km")
    )


def _encode_node_id(cube: Column) -> Column:
    """Pack the indices of a level 0 cube into a single integer node ID."""
    return sum(
        F.shiftleft(cube[axis], BITS_PER_AXIS * n) for n, axis in enumerate(AXES)
    )


def _with_own_prefix(tiles: DataFrame) -> DataFrame:
    return tiles.toDF(*(f"own_{name}" for name in tiles.columns))


def _build_cube_edges(points: DataFrame, grid: Grid, radius: float) -> DataFrame:
    """Build edges (``a``, ``b``) between level 0 cubes with points at most ``radius`` apart."""
    tiles = grid.tiles(points, 0)
    pairs = (
        grid.probe(_with_own_prefix(tiles), radius)
        .join(tiles, "parent")
        .withColumns(
            {
                "a": _encode_node_id(F.col("own_tile")),
                "b": _encode_node_id(F.col("tile")),
            }
        )
        .filter("a < b")
    )
    edges = []
    for level in range(FINEST_LEVEL + 1):
        is_linked = (F.col("far") <= radius) | F.lit(level == FINEST_LEVEL)
        candidates = (
            pairs.withColumns(_distance_bounds())
            .filter(F.col("near") <= radius)
            .select("a", "b", "own_tile", "tile", is_linked.alias("linked"))
        )
        candidates, num_unresolved = materialize_with_size(
            candidates, F.expr("int(NOT linked)")
        )
        edges.append(candidates.filter("linked").select("a", "b"))
        if not num_unresolved:
            break
        child_tiles = grid.tiles(points, level + 1)
        pairs = (
            candidates.join(edges[-1], ["a", "b"], "left_anti")
            .selectExpr("a", "b", "own_tile AS own_parent", "tile AS parent")
            .join(_with_own_prefix(child_tiles), "own_parent")
            .join(child_tiles, "parent")
        )
    return reduce(DataFrame.unionByName, edges)


def group_colocated_stations(stations: DataFrame, max_km: float = 0.5) -> DataFrame:
    """Group stations by single-linkage clustering with a distance threshold of ``max_km``.

    The diagonal of a level 0 cube equals the threshold, so all stations in a cube share a group.
    Connected components therefore run on the cubes, which have few neighbors however dense the
    stations are. Each station is returned with its group's lowest station ID and size.
    """
    radius = chord_km(max_km)
    grid = Grid(radius / math.sqrt(3))
    if EARTH_RADIUS_KM >= grid.side_km * 2 ** (BITS_PER_AXIS - 1):
        raise ValueError(
            f"max_km is below the precision of station coordinates: {max_km}"
        )
    points = materialize(stations.withColumns(cartesian_km()).select("station", *AXES))
    station_nodes = points.select(
        "station", _encode_node_id(grid.cube(0)).alias("node")
    )

    components = connected_components(_build_cube_edges(points, grid, radius))
    labelled = lookup_join(station_nodes, components, ["node"], "left").select(
        "station", F.coalesce("component", "node").alias("component")
    )
    multi_station_groups = (
        labelled.groupBy("component")
        .agg(F.min("station").alias("group_station"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(
        labelled, multi_station_groups, ["component"], "left"
    ).selectExpr(
        "station",
        "coalesce(group_station, station) AS group_station",
        "coalesce(group_size, 1) AS group_size",
    )
