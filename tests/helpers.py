"""Test helpers for comparing results and creating small inputs."""

import math
import re
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Config that forces small inputs through the code paths meant for very large ones.
STRESS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.tallymill.hotKeyRows": "20",
    "spark.tallymill.broadcastBytes": "1500",
    "spark.tallymill.blockBytes": "20000",
}

# Datasets that every query is tested against, mapped to their Spark config overrides.
DATA_SETS = {"sample": {}, "awkward": STRESS_CONF, "empty": {}}

_UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}

_INJECTED_FAILURE_COUNT = 6
_FAILURE_INTERVAL_SECONDS = 0.4


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate repeated executor loss by dropping all shuffle outputs and cached partitions."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(_INJECTED_FAILURE_COUNT):
            if stop_event.wait(_FAILURE_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def write_parquet(path: Path, rows: Iterable[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return "".join(part_file.read_bytes().decode() for part_file in part_files).split(
        "\n"
    )[:-1]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as out, settings(
        df.sparkSession, _UNTRUNCATED_PLAN_CONF
    ):
        df.explain()
    return out.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


def _sort_key(row: tuple) -> tuple:
    exact = [(v is None, v) for v in row if not isinstance(v, float | list | None)]
    rounded = [
        round(v, 6) if math.isfinite(v) else 0.0 for v in row if isinstance(v, float)
    ]
    return [v is None for v in row], exact, rounded


def _is_close(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return False
