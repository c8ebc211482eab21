"""Exact k-NN search in two dimensions, implemented as a sort and an equi-join.

1. The points adjacent to a point on a Z-order curve give an upper bound on the distance to its
   k-th neighbour (Connor and Kumar, "Fast Construction of k-Nearest Neighbor Graphs for Point
   Clouds", 2010).
2. Each point is assigned a grid whose cells are somewhat larger than that bound, and is joined
   with the points in the cells that its search radius overlaps (at most four).

Dense clusters therefore use fine grids and isolated points use coarse ones. The number of points
that probe any one cell is bounded, because more points would give each other tighter bounds.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    log,
    rint,
    sqrt,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tallymill.functions.vectors import vector_literal
from tallymill.operators.neighbours.curve import sort_along_curve
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import BROADCAST_BYTES
from tallymill.plans.skew import many_to_one_join

_GRID_CELL_KEYS = ["_side", "_column", "_row"]

# Ratio between the cell sizes of consecutive grids.
_GRID_RATIO = 4.0

# Smaller distances underflow when squared, so a nonzero distance may be computed as 0.
_MIN_SEARCH_RADIUS = 1e-150

_CURVE_STEPS_PER_NEIGHBOUR = 4

# Size of one query's four cells in a broadcast hash table.
_QUERY_BYTES = 1024


def plane_candidates(
    points: DataFrame, is_query: Column, neighbours: DataFrame, x: str, y: str, k: int
) -> DataFrame:
    """Return candidate pairs that include the k nearest neighbours of each query in ``points``.

    ``neighbours`` holds the same points, with every column except the coordinates renamed. Each
    pair has its ``distance``, and the squared distance as ``score``.
    """
    radius = greatest(sqrt("_bound") * (1 + 1e-9), lit(_MIN_SEARCH_RADIUS))
    cell_size = F.pow(lit(_GRID_RATIO), ceil(log(_GRID_RATIO, 2 * radius)))
    bounded = _with_distance_bound(points, x, y, k).filter(is_query)
    queries = materialize(bounded.withColumns({"_reach": radius, "_side": cell_size}))
    pairs = _join_on_grid_cells(
        queries, neighbours.withColumnsRenamed({x: "_x", y: "_y"}), x, y
    )

    dx = col(x) - col("_x")
    dy = col(y) - col("_y")
    sq_dist = dx * dx + dy * dy
    payload_cols = [
        name for name in (*points.columns, *neighbours.columns) if name not in (x, y)
    ]
    return pairs.filter(sq_dist <= col("_bound")).select(
        *payload_cols, sqrt(sq_dist).alias("distance"), sq_dist.alias("score")
    )


def _with_distance_bound(points: DataFrame, x: str, y: str, k: int) -> DataFrame:
    """Add an upper bound on the squared distance to the k-th neighbour, or infinity if unknown."""
    steps = _CURVE_STEPS_PER_NEIGHBOUR * k

    def add_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        preceding = padding = np.full((steps, 2), np.inf)
        for batch in batches:
            coords = np.column_stack([batch[x], batch[y]])
            padded = np.vstack([preceding, coords, padding])
            preceding = padded[len(coords) : len(coords) + steps]
            deltas = (
                sliding_window_view(padded, 2 * steps + 1, axis=0) - coords[:, :, None]
            )
            sq_dist = deltas[:, 0] * deltas[:, 0] + deltas[:, 1] * deltas[:, 1]
            yield batch.append_column(
                "_bound", pa.array(np.partition(sq_dist, k, axis=1)[:, k])
            )

    schema = StructType([*points.schema, StructField("_bound", DoubleType())])
    return sort_along_curve(points, x, y).mapInArrow(add_bounds, schema)


def _join_on_grid_cells(
    queries: DataFrame, neighbours: DataFrame, x: str, y: str
) -> DataFrame:
    """Join each query to the points in the cells it overlaps, on the grid of cell size ``_side``.

    Most grids have only a few queries. Those queries are broadcast, up to the broadcast threshold,
    so the points are shuffled only once for each of the few heavily queried grids.
    """

    def get_query_cells(cell_sizes: list[float]) -> DataFrame:
        on_grids = queries.filter(col("_side").isin(cell_sizes))
        return on_grids.withColumn("_column", _reached(x)).withColumn(
            "_row", _reached(y)
        )

    def get_point_cells(cell_sizes: list[float]) -> DataFrame:
        on_grids = neighbours.withColumn("_side", explode(vector_literal(cell_sizes)))
        return on_grids.withColumns(
            {"_column": _grid_index(col("_x")), "_row": _grid_index(col("_y"))}
        )

    # Safe to collect: cell sizes are powers of the ratio, and only a few hundred fit in a double.
    grids = sorted(
        queries.groupBy("_side").count().collect(), key=lambda grid: grid["count"]
    )
    max_queries = BROADCAST_BYTES.get(queries.sparkSession) // _QUERY_BYTES
    num_broadcast = sum(
        total <= max_queries for total in accumulate(grid["count"] for grid in grids)
    )
    cell_sizes = [grid["_side"] for grid in grids]
    broadcast_grids = cell_sizes[:num_broadcast]
    shuffle_grids = cell_sizes[num_broadcast:]

    pairs = get_point_cells(broadcast_grids).join(
        broadcast(get_query_cells(broadcast_grids)), _GRID_CELL_KEYS
    )
    if shuffle_grids:
        pairs = pairs.unionByName(
            many_to_one_join(
                get_point_cells(shuffle_grids),
                get_query_cells(shuffle_grids),
                _GRID_CELL_KEYS,
            )
        )
    return pairs


def _grid_index(coordinate: Column) -> Column:
    """Return the grid column or row index, as a double to avoid overflow, and never -0.0."""
    return rint(coordinate / col("_side")) + 0.0


def _reached(axis: str) -> Column:
    coord, radius = col(axis), col("_reach")
    return explode(
        array_distinct(
            array(
                _grid_index(coord - radius),
                _grid_index(coord),
                _grid_index(coord + radius),
            )
        )
    )
