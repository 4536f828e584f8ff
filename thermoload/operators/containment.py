"""Spatial join of points to many overlapping bounding boxes, as an equi-join on grid cells.

Grid cells at a given ``level`` are ``2 ** level`` degrees wide. Each box is split into at most nine
*fragments* on the grid whose cells are about half its size, so boxes can be of any size. Each point
probes its cell at every level in use. Bounds outside a fragment's cell are set to infinity and
identical fragments are merged, so all boxes that fully cover a cell join as a single row. Cells that
still have many fragments and many points are subdivided to avoid a large Cartesian product.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.functions.geo import BOUND_COLUMNS, IS_IN_BOX, IS_VALID_BOX
from thermoload.operators.joins import lookup_join
from thermoload.runtime.scratch import materialize, materialize_with_size

CELL_KEY = ["level", "row", "column"]
# Coordinates beyond GRID_LIMIT are clamped to the outermost cells, leaving only about twenty levels.
GRID_LIMIT = 1024.0
FINEST_CELL_DEGREES = 2.0**-10
# Each refinement splits a cell into 4 x 4. After the last, cells are far smaller than a millimetre.
LEVELS_PER_REFINEMENT = 2
MAX_REFINEMENTS = 20
CROWD = 256


def _clamp_to_grid(coordinate: str) -> str:
    return f"least(greatest({coordinate}, -{GRID_LIMIT}D), {GRID_LIMIT}D)"


def _cell_index(coordinate: str) -> str:
    return f"floor({_clamp_to_grid(coordinate)} / pow(2, level))"


def _assign_box_levels(boxes: DataFrame) -> DataFrame:
    """Keep valid boxes and assign each a grid level, leaving its cell indices null."""
    side_lengths = (
        f"{_clamp_to_grid(f'{axis}_max')} - {_clamp_to_grid(f'{axis}_min')}"
        for axis in ("lat", "lon")
    )
    half_size = f"greatest({', '.join(side_lengths)}) / 2"
    return boxes.filter(IS_VALID_BOX).selectExpr(
        f"int(ceil(log2(greatest({half_size}, {FINEST_CELL_DEGREES}D)))) AS level",
        "bigint(NULL) AS row",
        "bigint(NULL) AS column",
        *BOUND_COLUMNS,
        "1L AS copies",
        "struct(priority, box_id, region_code) AS best",
    )


def _split_into_cells(fragments: DataFrame) -> DataFrame:
    """Split boxes, or fragments from a coarser cell, into the grid cells at their ``level``."""
    subdivisions = 2**LEVELS_PER_REFINEMENT
    for index_col, min_col, max_col in (
        ("row", "lat_min", "lat_max"),
        ("column", "lon_min", "lon_max"),
    ):
        first_cell = f"greatest({_cell_index(min_col)}, {index_col} * {subdivisions})"
        last_cell = f"least({_cell_index(max_col)}, {index_col} * {subdivisions} + {subdivisions - 1})"
        cells = fragments.withColumn(
            index_col, F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
        fragments = cells.withColumns(
            {
                min_col: F.expr(
                    f"IF({index_col} > {_cell_index(min_col)}, double('-inf'), {min_col})"
                ),
                max_col: F.expr(
                    f"IF({index_col} < {_cell_index(max_col)}, double('inf'), {max_col})"
                ),
            }
        )
    return fragments.groupBy(*CELL_KEY, *BOUND_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.min("best").alias("best")
    )


def _assign_cells(probes: DataFrame) -> DataFrame:
    return probes.withColumns(
        {
            "row": F.expr(_cell_index("latitude")),
            "column": F.expr(_cell_index("longitude")),
        }
    )


def _find_dense_cells(rows: DataFrame, density_threshold: int) -> DataFrame:
    return (
        rows.groupBy(*CELL_KEY)
        .count()
        .filter(F.col("count") > density_threshold)
        .drop("count")
    )


def _refine_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    matched_rows = lookup_join(rows, cells, CELL_KEY, "left_semi")
    return matched_rows.withColumn("level", F.col("level") - LEVELS_PER_REFINEMENT)


def _join_points_to_boxes(probes: DataFrame, fragments: DataFrame) -> DataFrame:
    """Join points to the box fragments that contain them.

    One cell of a very large box may contain every point, which would skew a plain shuffle join.
    """
    return (
        lookup_join(probes, fragments, CELL_KEY)
        .filter(IS_IN_BOX)
        .drop(*CELL_KEY, *BOUND_COLUMNS)
    )


def assign_areas(
    points: DataFrame, boxes: DataFrame, density_threshold: int = CROWD
) -> DataFrame:
    """Add ``matching_boxes`` and the best match's ``box_id`` and ``region_code`` to distinct points.

    The best match has the lowest priority value, with ties broken by lowest ID. A cell is refined
    while its fragment count and point count both exceed ``density_threshold``.
    """
    fragments = materialize(_split_into_cells(_assign_box_levels(boxes)))
    max_count_by_level = dict(
        fragments.groupBy(*CELL_KEY)
        .count()
        .groupBy("level")
        .agg(F.max("count"))
        .collect()
    )
    has_dense_cells = any(
        count > density_threshold for count in max_count_by_level.values()
    )
    points = materialize(points)
    levels = F.lit(list(max_count_by_level)).cast("array<int>")
    points_with_coords = points.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    probes = _assign_cells(points_with_coords.withColumn("level", F.explode(levels)))

    matches = []
    for _ in range(MAX_REFINEMENTS if has_dense_cells else 0):
        dense_cells = _find_dense_cells(fragments, density_threshold).join(
            _find_dense_cells(probes, density_threshold), CELL_KEY
        )
        dense_cells, remaining_size = materialize_with_size(dense_cells)
        if not remaining_size:
            break
        matches.append(
            _join_points_to_boxes(
                probes, fragments.join(dense_cells, CELL_KEY, "left_anti")
            )
        )
        fragments = materialize(
            _split_into_cells(_refine_cells(fragments, dense_cells))
        )
        probes = materialize(_assign_cells(_refine_cells(probes, dense_cells)))
    matches.append(_join_points_to_boxes(probes, fragments))
    return (
        reduce(DataFrame.unionByName, matches)
        .unionByName(points, allowMissingColumns=True)
        .groupBy(*points.columns)
        .agg(
            F.min("best").alias("best"),
            F.expr("coalesce(sum(copies), 0) AS matching_boxes"),
        )
        .select(*points.columns, "best.box_id", "best.region_code", "matching_boxes")
    )
