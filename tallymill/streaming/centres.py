"""Single-pass streaming k-means clustering."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.points import (
    AXES,
    filter_finite_points,
    build_grid_centres,
    centres_to_matrix,
)
from tallymill.operators.clustering import centres_table, update_centres
from tallymill.sources import tables
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming.feed import AVAILABLE_NOW, Feed, Pace, start_foreach_batch


def stream_centres(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    per_side: int = 3,
    spacing: float = 60.0,
    pace: Pace = AVAILABLE_NOW,
) -> Feed:
    """Update cluster centres after each micro-batch from a Parquet stream of points.

    Centres are initialized on a square grid. Each point is assigned to the nearest centre on
    arrival and is never reassigned. Each centre is the running mean of its ``n`` points.
    """
    table = VersionedTable(spark, output, "cluster int, x double, y double, n bigint")

    def write_centres(centres: np.ndarray, sizes: np.ndarray, version: int) -> None:
        table.replace(centres_table(spark, centres, AXES, n=sizes).coalesce(1), version)

    def write_batch(points_df: DataFrame, version: int) -> None:
        current_state = table.read().toArrow().sort_by("cluster")
        centres = centres_to_matrix(current_state)
        update = update_centres(points_df, AXES, centres)
        sizes = current_state["n"].to_numpy() + update.sizes
        batch_weight = (update.sizes / np.maximum(sizes, 1))[:, None]
        write_centres(
            (1 - batch_weight) * centres + batch_weight * update.centres, sizes, version
        )

    initial_centres = build_grid_centres(per_side, spacing)
    write_centres(initial_centres, np.zeros(len(initial_centres), np.int64), 0)
    stream_df = filter_finite_points(
        pace.reader(spark).schema(tables.POINTS_SCHEMA).parquet(source)
    )
    return Feed([start_foreach_batch(stream_df, table, write_batch, pace)], table)
