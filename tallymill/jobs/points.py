"""Clustering jobs for 2D points. Text inputs contain one ``x y`` point per line."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill import storage
from tallymill.arguments import require_positive
from tallymill.functions.numbers import all_finite, unordered_checksum
from tallymill.jobs.run import JobRun, write_table
from tallymill.operators.clustering import (
    Step,
    centres_table,
    equal_start,
    kmeans,
    learn_centres,
    to_float32,
    update_centres,
)
from tallymill.operators.relational import union_all
from tallymill.plans.scratch import cached
from tallymill.sources.layouts import POINT
from tallymill.sources.outputs import write_key_value
from tallymill.sources.records import read_tokens

AXES = ["x", "y"]


def cluster_points(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    k: int = 2,
    iterations: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Run k-means on point files for a fixed number of iterations.

    All centres are initialised to (1/k, 1/k) and rounded to float32 between iterations. Writes
    ``cluster<TAB>x y`` for each cluster that is non-empty after the final iteration.
    """
    with JobRun(spark, [source], output, strict) as run:
        points = _read_points(run, source)
        result = kmeans(
            points, AXES, equal_start(k, len(AXES)), iterations, float32_centres=True
        )
        return _write_centres(spark, result.last, output)


def cluster_points_resumably(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    k: int = 2,
    iterations: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Run k-means as in ``cluster_points``, checkpointing each iteration so a rerun can resume.

    Iteration r is saved to ``<output>/<r>``. Cluster sizes are written before centres, so committed
    centres mark a completed iteration. Returns all iterations, numbered by ``round_no``.
    Raises ``ValueError`` if existing checkpoints were computed from different points.
    """
    require_positive(iterations=iterations)
    centres, history = equal_start(k, len(AXES)), []
    run = JobRun(spark, [source], output, strict)
    with run, cached(_read_points(run, source)) as points:
        _require_same_points(points, output)
        for iteration in range(1, iterations + 1):
            path = f"{output}/{iteration:04d}"
            if not storage.is_committed(spark, f"{path}/centres"):
                _store_iteration(
                    spark, update_centres(points, AXES, to_float32(centres)), path
                )
            centres, sizes = _load_iteration(spark, path, centres)
            centres_df = centres_table(spark, centres, AXES, n=sizes).filter(
                col("n") > 0
            )
            history.append(centres_df.select(lit(iteration).alias("round_no"), "*"))
    return union_all(*history)


def load_points(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load point files into a Parquet table, recording each point's source file."""
    with JobRun(spark, [source], output, strict) as run:
        return write_table(run.accept(POINT.read(spark, source)), output)


def learn_point_centres(
    spark: SparkSession, table: str, model: str, k: int
) -> DataFrame:
    """Fit k centres to a Parquet table of points with automatic initialisation, and save them."""
    with JobRun(spark, [table], model):
        centres = learn_centres(
            filter_finite_points(spark.read.parquet(table)), AXES, k
        )
        return write_table(centres_table(spark, centres, AXES).coalesce(1), model)


def score_points(spark: SparkSession, table: str, model: str) -> DataFrame:
    """Return each saved centre with its point count ``n`` and sum of squared distances ``cost``."""
    centres = centres_to_matrix(spark.read.parquet(model).toArrow())
    sizes, costs = np.empty(0, np.int64), np.empty(0)
    if len(centres):
        step = update_centres(
            filter_finite_points(spark.read.parquet(table)), AXES, centres
        )
        sizes, costs = step.sizes, step.costs
    return centres_table(spark, centres, AXES, n=sizes, cost=costs)


def filter_finite_points(points: DataFrame) -> DataFrame:
    """Return the rows whose coordinates are all finite."""
    return points.filter(all_finite(AXES))


def centres_to_matrix(centres: pa.Table) -> np.ndarray:
    """Convert a table of centres to a matrix with one row per cluster."""
    sorted_centres = centres.sort_by("cluster")
    return np.column_stack([sorted_centres[axis].to_numpy() for axis in AXES])


def build_grid_centres(per_side: int = 3, spacing: float = 60.0) -> np.ndarray:
    """Build a square grid of centres around the origin, in row-major order from the lower left."""
    coords = (np.arange(per_side) - (per_side - 1) / 2) * spacing
    return np.array([(x, y) for y in coords for x in coords])


def _read_points(run: JobRun, source: str) -> DataFrame:
    """Read points for clustering, skipping lines with fewer than two tokens."""
    return run.accept(
        replace(POINT, skip_miscounted=True).read(run.spark, source)
    ).select(*AXES)


def _require_same_points(points: DataFrame, output: str) -> None:
    """Validate that the input's row count and checksum match those of the checkpointed run."""
    spark = points.sparkSession
    metadata_path = f"{output}/_input"
    count, checksum = map(
        str, points.agg(F.count("*"), unordered_checksum(*AXES)).first()
    )
    if not storage.is_committed(spark, f"{output}/0001/centres"):
        storage.write_metadata_file(spark, metadata_path, f"{count} {checksum}")
    saved_count, _, saved_checksum = storage.read_metadata_file(
        spark, metadata_path
    ).partition(" ")
    if saved_count != count:
        raise ValueError(
            f"{output} holds a run over {saved_count or 'other'} points, not {count}"
        )
    if saved_checksum != checksum:
        raise ValueError(f"{output} holds a run over {count} other points")


def _write_centres(spark: SparkSession, step: Step, path: str) -> DataFrame:
    non_empty_df = centres_table(spark, step.centres, AXES, n=step.sizes).filter(
        col("n") > 0
    )
    write_key_value(non_empty_df.coalesce(1), path, "cluster", AXES, value_sep=" ")
    return non_empty_df


def _store_iteration(spark: SparkSession, step: Step, path: str) -> None:
    sizes_df = centres_table(spark, step.centres, AXES, n=step.sizes).coalesce(1)
    write_key_value(sizes_df, f"{path}/sizes", "cluster", "n")
    _write_centres(spark, step, f"{path}/centres")


def _load_iteration(
    spark: SparkSession, path: str, prev_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Load checkpointed centres and cluster sizes. Empty clusters keep their previous centres."""
    sizes = sorted(
        read_tokens(spark, f"{path}/sizes", "cluster int, n bigint").collect()
    )
    if len(sizes) != len(prev_centres):
        raise ValueError(
            f"{path} holds a run with k = {len(sizes)}, not {len(prev_centres)}"
        )
    centres = prev_centres.copy()
    centres_df = read_tokens(
        spark, f"{path}/centres", "cluster int, x double, y double"
    )
    for cluster, *coords in centres_df.collect():
        centres[cluster] = coords
    return centres, np.array([size for _, size in sizes])
