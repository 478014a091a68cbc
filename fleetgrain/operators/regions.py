"""Connected components of grid cells, computed in three passes regardless of component diameter.

The grid is partitioned into tiles, and each task finds the components within one tile. Only nodes on
tile borders enter the next pass, whose tiles are 16 times as wide. Task size is therefore bounded by
geometry rather than data volume: at most about a million edges at 100 cells per degree.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, shiftleft, shiftright

from fleetgrain.sources.scratch import materialize

CELL = ("cell_x", "cell_y")
# Log2 of the tile width in each pass. The final tile covers every cell from -32768 to 32767.
TILE_BITS = (8, 12, 16)

_AXIS_BITS = TILE_BITS[-1]
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)
_TILE = ("tile_x", "tile_y")
# Each cell has an edge to itself and to the four of its eight neighbours that sort after it.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def with_regions(cells: DataFrame) -> DataFrame:
    """Add ``area_x`` and ``area_y``, the coordinates of the minimum cell in each cell's 8-connected component."""
    nodes = cells.withColumn(
        "node",
        _encode_node_id(col("cell_x") + _AXIS_OFFSET, col("cell_y") + _AXIS_OFFSET),
    )
    x, y = _decode_node_id(col("node"))
    nodes = nodes.withColumns(
        {"tile_x": shiftright(x, TILE_BITS[0]), "tile_y": shiftright(y, TILE_BITS[0])}
    )
    neighbour = explode(
        array(*[_encode_node_id(x + dx, y + dy) for dx, dy in _NEIGHBOUR_OFFSETS])
    )
    edges = nodes.select(
        *_TILE, col("node").alias("root"), neighbour.alias("node")
    ).join(nodes, "node", "left_semi")

    roots = materialize(_find_components_per_tile(edges))
    labelled = nodes.join(roots, [*_TILE, "node"])
    for bits, parent_bits in zip(TILE_BITS, TILE_BITS[1:]):
        parent_tile = {name: shiftright(name, parent_bits - bits) for name in _TILE}
        on_border = ((x + 1) % (1 << bits) <= 1) | ((y + 1) % (1 << bits) <= 1)
        roots = _find_components_per_tile(
            roots.filter(on_border).withColumns(parent_tile)
        )
        root_mapping = roots.select(
            *_TILE, col("node").alias("root"), col("root").alias("wider_root")
        )
        labelled = labelled.withColumns(parent_tile).join(
            root_mapping, [*_TILE, "root"], "left"
        )
        labelled = labelled.withColumn("root", coalesce("wider_root", "root")).drop(
            "wider_root"
        )

    area_x, area_y = (
        (axis - _AXIS_OFFSET).cast("int") for axis in _decode_node_id(col("root"))
    )
    return labelled.select(
        *cells.columns, area_x.alias("area_x"), area_y.alias("area_y")
    )


def _encode_node_id(x: Column, y: Column) -> Column:
    """Pack cell coordinates into a single ID that sorts by x, then y."""
    return shiftleft(x.cast("bigint"), 32) + y


def _decode_node_id(node: Column) -> tuple[Column, Column]:
    return shiftright(node, 32), node.bitwiseAND((1 << 32) - 1)


def _find_components_per_tile(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return one row per tile and node with its component's minimum node as ``root``."""

    # Nested so that Spark serializes it by value and executors don't need this package installed.
    def label_components(tile: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [tile["node"].to_numpy(), tile["root"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while ((roots := parent[endpoints])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        tile_columns = {
            name: np.full(len(nodes), tile[name][0].as_py())
            for name in ("tile_x", "tile_y")
        }
        return pa.table({**tile_columns, "node": nodes, "root": nodes[parent]})

    return edges.groupBy(*_TILE).applyInArrow(
        label_components, "tile_x bigint, tile_y bigint, node bigint, root bigint"
    )
