"""Caching, checkpointing and materialization of intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallymill import storage

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all nodes in the cluster.

    Falls back to a temporary directory only in local mode, where everything runs on one machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new shared directory that is deleted on application exit."""
    temp_dir = storage.make_temporary_folder(
        spark, get_scratch_root(spark), f"tallymill-{uuid.uuid4()}"
    )
    return f"{temp_dir}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    path = create_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def computed(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but populate the cache eagerly so downstream plans have size stats."""
    with cached(df) as cached_df:
        cached_df.count()
        yield cached_df
