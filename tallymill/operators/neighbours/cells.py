"""Partition vectors into Voronoi cells around centroids, for searches with two large inputs."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, greatest, lit
from pyspark.sql.types import StructType

from tallymill.operators.clustering import (
    assign_clusters,
    collect_vectors,
    draw_rows,
    update_centres,
)
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import BLOCK_BYTES, BROADCAST_BYTES
from tallymill.plans.shaping import TableSize, task_slots
from tallymill.plans.skew import GRID, key_counts, salt_left, salt_right

MIN_CELL_ROWS = 64


def max_broadcast_centroids(train: DataFrame, features: str, size: TableSize) -> int:
    """Return the number of centroids that fit the broadcast budget."""
    bytes_as_doubles = size.bytes * (
        8 if dict(train.dtypes)[features] == "string" else 1
    )
    return max(
        1, BROADCAST_BYTES.get(train.sparkSession) * size.rows // bytes_as_doubles
    )


def sample_centroids(
    train: DataFrame, features: str, size: TableSize, max_count: int
) -> np.ndarray:
    """Sample up to ``max_count`` centroids within the broadcast budget and run one k-means step."""
    count = min(
        max_count,
        max_broadcast_centroids(train, features, size),
        size.rows // MIN_CELL_ROWS,
    )
    initial_centroids = collect_vectors(
        draw_rows(train, max(count, 1), size.rows), features
    )
    step = update_centres(train, features, initial_centroids)
    return step.centres[step.sizes > 0]


def with_cell(vectors: DataFrame, features: str, centroids: np.ndarray) -> DataFrame:
    """Add the ``cell`` of the nearest centroid and the ``distance`` to that centroid."""
    return assign_clusters(vectors, features, centroids).withColumnRenamed(
        "cluster", "cell"
    )


def rows_per_block(train: DataFrame, size: TableSize) -> int:
    """Return the largest block size that fits a task's memory budget and keeps all slots busy."""
    spark = train.sparkSession
    max_rows_in_memory = BLOCK_BYTES.get(spark) * size.rows // size.bytes
    return max(1, min(max_rows_in_memory, math.ceil(size.rows / task_slots(spark))))


def cogroup_by_cell(
    probes: DataFrame,
    targets: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    block_rows: int,
    whole_hosts: bool = False,
) -> DataFrame:
    """Apply ``func`` to each ``cell``'s probes and targets, in blocks of about ``block_rows``.

    The broadcast salt grid only includes cells larger than one block. Set ``whole_hosts`` to keep
    each cell's targets in a single block.
    """
    keys = ["cell", *GRID]
    left_splits, right_splits = (
        ceil(greatest(column, lit(1)) / block_rows)
        for column in ("left_rows", "right_rows")
    )
    splits = {
        "left_ways": left_splits,
        "right_ways": lit(1) if whole_hosts else right_splits,
    }
    salt_grid = key_counts(probes, targets, "cell").withColumns(splits)
    salt_grid = materialize(salt_grid.filter(greatest(*splits) > 1))

    def apply_to_blocks(probe_block: pa.Table, target_block: pa.Table) -> pa.Table:
        return func(probe_block.drop_columns(keys), target_block.drop_columns(keys))

    num_partitions = task_slots(probes.sparkSession)
    salted_dfs = salt_left(probes, salt_grid, "cell"), salt_right(
        targets, salt_grid, "cell"
    )
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df in salted_dfs
    )
    return left.cogroup(right).applyInArrow(apply_to_blocks, schema)
