"""Hotspot regions: connected components of dense grid cells.

Components are computed in two stages, regardless of their diameter. The grid is partitioned into square tiles that
overlap by one row and column of cells, and each tile's components are found in parallel. Components that share a
cell are then merged across tiles. The input to both stages is bounded by the grid size, not by the photo count.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumenfold.functions.positions import has_valid_coordinates
from lumenfold.functions.sql import exprs
from lumenfold.session import ship_package

CELLS_PER_DEGREE = 4
GRID_COLUMNS = 360 * CELLS_PER_DEGREE
TILE_SIDE = 120

# A component is identified by its minimum cell ID (``lowest``); ``rim`` lists the cells it shares with other tiles.
COMPONENT_SCHEMA = "lowest bigint, n_cells bigint, n_photos bigint, peak_photos bigint, rim array<bigint>"
COMPONENT_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["lowest", "n_cells", "n_photos", "peak_photos"], pa.int64()),
        "rim": pa.list_(pa.int64()),
    }
)


def hotspot_regions(catalog: DataFrame, min_photos: int = 5) -> DataFrame:
    """Return one row per region of 8-connected quarter-degree cells that each hold at least ``min_photos`` photos.

    Regions wrap around the antimeridian. Each is identified by its minimum cell, ordered by latitude, then longitude.
    """
    ship_package(catalog.sparkSession)
    min_cell_lat = -90 * CELLS_PER_DEGREE
    min_cell_lon = -180 * CELLS_PER_DEGREE
    cell_keys = exprs(
        f"floor({CELLS_PER_DEGREE} * latitude) - {min_cell_lat} AS row",
        f"(floor({CELLS_PER_DEGREE} * longitude) - {min_cell_lon}) % {GRID_COLUMNS} AS column",
    )
    dense_cells = (
        catalog.filter(has_valid_coordinates())
        .groupBy(*cell_keys)
        .count()
        .filter(f"count >= {min_photos}")
    )
    components = (
        _assign_to_tiles(dense_cells)
        .groupBy("tile_row", "tile_column")
        .applyInArrow(_find_tile_components, COMPONENT_SCHEMA)
    )
    # Components without boundary cells are already complete, so only the rest must be shuffled into a single group.
    merge_key = expr(
        f"if(size(rim) > 0, -1, lowest div {TILE_SIDE * GRID_COLUMNS}) AS stitch_group"
    )
    regions = (
        components.select("*", merge_key)
        .groupBy("stitch_group")
        .applyInArrow(_merge_across_tiles, COMPONENT_SCHEMA)
    )
    return regions.selectExpr(
        f"lowest div {GRID_COLUMNS} + {min_cell_lat} AS cell_lat",
        f"lowest % {GRID_COLUMNS} + {min_cell_lon} AS cell_lon",
        "n_cells",
        "n_photos",
        "peak_photos",
    )


def _assign_to_tiles(dense_cells: DataFrame) -> DataFrame:
    """Assign each cell a tile and ``y, x`` offset, replicating a tile's first row and column to the preceding tiles."""
    offsets_template = "explode(if({0} % {1} = 0, array(0L, {1}), array({0} % {1})))"
    return dense_cells.selectExpr(
        "*",
        offsets_template.format("row", TILE_SIDE) + " AS y",
        offsets_template.format("column", TILE_SIDE) + " AS x",
    ).selectExpr(
        "row - y AS tile_row",
        f"pmod(column - x, {GRID_COLUMNS}) AS tile_column",
        f"row * {GRID_COLUMNS} + column AS cell",
        f"y < {TILE_SIDE} AND x < {TILE_SIDE} AS is_own",
        f"y % {TILE_SIDE} = 0 OR x % {TILE_SIDE} = 0 AS on_rim",
        "y",
        "x",
        "count",
    )


def _find_tile_components(cells: pa.Table) -> pa.Table:
    """Find a tile's components by linking cells that share a corner. Each cell is counted only in its owning tile."""
    components = [
        {
            "lowest": cell["cell"],
            "n_cells": int(cell["is_own"]),
            "n_photos": cell["count"] * cell["is_own"],
            "peak_photos": cell["count"],
            "rim": [cell["cell"]] * cell["on_rim"],
            "corners": [
                (cell["y"] + dy, cell["x"] + dx) for dy in (0, 1) for dx in (0, 1)
            ],
        }
        for cell in cells.to_pylist()
    ]
    return _merge_connected_components(
        components, lambda component: component["corners"]
    )


def _merge_across_tiles(pieces: pa.Table) -> pa.Table:
    return _merge_connected_components(
        pieces.to_pylist(), lambda component: component["rim"]
    )


def _merge_connected_components(
    pieces: list[dict], get_link_keys: Callable[[dict], Iterable[Hashable]]
) -> pa.Table:
    """Merge components that are transitively connected by shared link keys, using breadth-first search."""
    indices_by_key = defaultdict(list)
    for index, component in enumerate(pieces):
        for key in get_link_keys(component):
            indices_by_key[key].append(index)
    unvisited, merged = dict(enumerate(pieces)), []
    while unvisited:
        members = [unvisited.popitem()[1]]
        for member in members:
            for key in get_link_keys(member):
                members.extend(
                    [
                        unvisited.pop(index)
                        for index in indices_by_key.pop(key, ())
                        if index in unvisited
                    ]
                )
        merged.append(
            {
                "lowest": min(member["lowest"] for member in members),
                "n_cells": sum(member["n_cells"] for member in members),
                "n_photos": sum(member["n_photos"] for member in members),
                "peak_photos": max(member["peak_photos"] for member in members),
                "rim": [cell for member in members for cell in member["rim"]],
            }
        )
    return pa.Table.from_pylist(merged, schema=COMPONENT_ARROW_SCHEMA)
