"""Helpers for adding computed columns to a DataFrame of texts without a shuffle."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

# Kernels process about this many bytes or list items at a time to keep their arrays in CPU cache.
_SLICE_SIZE = 1 << 19

# Maximum serialized size of a model, vocabulary or automaton broadcast to the executors.
_MAX_BROADCAST_BYTES = 256 << 20


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def clean_text_col(name: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_rows(df: DataFrame, text: str) -> DataFrame:
    """Pack each row into a ``row`` struct next to ``text`` so temporary columns cannot collide."""
    return df.select(F.struct("*").alias("row"), quoted_col(text).alias("text"))


def add_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The ``explode`` stops Spark from inlining the expression into later filters and projections.
    """
    temp_col = unique_column_name(df, "_fields")
    with_struct = df.withColumn(temp_col, explode(array(struct)))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def sliced_udf(kernel: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Build a struct-valued Arrow UDF that passes its arguments to ``kernel`` in small slices.

    Results are streamed per slice, so neither Python nor the JVM buffers a whole batch's output.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            args = batch.flatten()
            for row_slice in iter_slices(args[0]):
                columns = kernel(*(arg[row_slice] for arg in args))
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    kernel_udf = arrow_udf(apply_kernel, result_type)
    return lambda *args: kernel_udf(F.struct(*args))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of strings or lists into similarly sized slices, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes + 1, dtype=np.int64) // _SLICE_SIZE
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Group flat values into one list per row using ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object after a size check. Each Python worker unpickles it once and caches it."""
    payload = cloudpickle.dumps(value)
    if len(payload) > _MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a {type(value).__name__} of {len(payload)} bytes is too large to share"
        )
    return spark.sparkContext.broadcast(_Pickled(payload))


class _Pickled:
    """Wraps an object pickled with its class, which a plain broadcast pickles only by reference."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)
