"""Locate and read Parquet tables in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas for tables that are also read as streams, where Spark does not infer them.
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz"
PRODUCTS_SCHEMA = "product_id bigint, price int, code string"
MATRIX_CELLS_SCHEMA = "matrix_name string, i bigint, j bigint, v int"
POINTS_SCHEMA = "point_id bigint, x double, y double"
DAILY_TRIPS_SCHEMA = "region string, trip_date string, vehicles int, trips int"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def table_pattern(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, which a file stream requires to read a single file."""
    return table_path(data_dir, "{" + name + "}")
