"""Helpers for running streaming queries that commit each micro-batch as a table version."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallymill import storage
from tallymill.sources.versioned import KeyedTable, VersionedTable

# Callback that writes a micro-batch as the given table version.
BatchWriter = Callable[[DataFrame, int], None]

_CHECKPOINT = "_checkpoint"
_STREAM_ID = "_stream_id"

# Aggregations have no watermark because late rows must always count. Their state grows with the
# number of keys, so it is kept on disk in RocksDB. Explicit session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and per-batch file limit for a stream.

    ``every`` is a processing-time interval such as "1 minute". If unset, the stream processes all
    available files and then stops, which suits scheduled runs.
    """

    every: str | None = None
    files_per_batch: int = 10_000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Feed:
    """Running streaming queries, their output table, and an optional table of rejected rows."""

    queries: list[StreamingQuery]
    table: VersionedTable
    rejected: VersionedTable | None = None

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the output. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def start_foreach_batch(
    df: DataFrame,
    table: VersionedTable,
    write_batch: BatchWriter,
    trigger: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch.

    ``write_batch`` must commit the given version of ``table`` as its last step. Versions start at
    1, with 0 reserved for the table's initial rows. A checkpoint that does not match the table is
    rejected, since new rows would be skipped as replays or old rows would be lost.
    """
    _validate_checkpoint(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            storage.write_metadata_file(
                table.spark, f"{table.path}/{_STREAM_ID}", _read_stream_id(table)
            )
        write_batch_idempotently(table, write_batch, batch_df, batch_id + 1)

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.path}/{_CHECKPOINT}")
        .trigger(**trigger_options)
    )
    with _query_start_lock, _use_rocksdb_state_store(df.sparkSession):
        return writer.start()


def write_batch_idempotently(
    table: VersionedTable, write_batch: BatchWriter, df: DataFrame, version: int
) -> None:
    """Write a micro-batch, unless it is a replay of an already committed version."""
    if version > table.latest():
        write_batch(df, version)
    else:
        # Spark commits a micro-batch's state only if all its rows are consumed.
        df.write.format("noop").mode("append").save()


def start_upserts(
    aggregated_df: DataFrame, table: KeyedTable, trigger: Pace
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only the rows each micro-batch changed."""
    return start_foreach_batch(aggregated_df, table, table.upsert, trigger, "update")


def _read_stream_id(table: VersionedTable) -> str:
    return storage.read_metadata_file(
        table.spark, f"{table.path}/{_CHECKPOINT}/metadata"
    )


def _validate_checkpoint(table: VersionedTable) -> None:
    """Raise ``ValueError`` if the checkpoint does not match the table.

    Version n corresponds to batch n - 1. The checkpoint must belong to the same stream, have
    started the table's latest batch, and have committed no later batch.
    """
    spark = table.spark
    checkpoint = f"{table.path}/{_CHECKPOINT}"
    latest_version = max(table.latest(), 0)
    if latest_version and not storage.exists(
        spark, f"{checkpoint}/offsets/{latest_version - 1}"
    ):
        raise ValueError(
            f"{checkpoint} is missing, or does not know the table's last batch"
        )
    if latest_version and storage.read_metadata_file(
        spark, f"{table.path}/{_STREAM_ID}"
    ) != _read_stream_id(table):
        raise ValueError(f"{checkpoint} is the checkpoint of another stream")
    if storage.exists(spark, f"{checkpoint}/commits/{latest_version}"):
        raise ValueError(f"{checkpoint} has finished batches that the table lacks")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the session has not set.

    A query copies the session config at startup, so they can be unset once it has started.
    """
    added_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
