"""Feature ranges and min-max scaling to [0, 1]."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    get,
    lit,
    nanvl,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tallymill.functions.numbers import is_finite
from tallymill.functions.vectors import vector_literal
from tallymill.operators.blocks import as_matrix, as_vectors

# Maps each vector position to its (min, max).
_Ranges = dict[int, tuple[float, float]]


def feature_ranges(df: DataFrame, features: str) -> DataFrame:
    """Compute ``n``, ``min_value``, ``max_value`` and ``value_range`` per vector position ``pos``.

    The vector is a digit string or an array. Arrays may differ in length, and non-finite elements
    are ignored.
    """
    if _is_digit_string(df, features):
        stats = _digit_min_max(df, features)
    else:
        values = df.select(
            posexplode(col(features).cast("array<double>")).alias("pos", "x")
        )
        stats = values.filter(is_finite("x")).selectExpr(
            "pos", "1 AS n", "x AS low", "x AS high"
        )
    ranges = stats.groupBy("pos").agg(
        F.sum("n").alias("n"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    return ranges.withColumn("value_range", col("max_value") - col("min_value"))


def min_max_scale(df: DataFrame, features: str, constant: float = 0.0) -> DataFrame:
    """Replace each vector with an array of (x - min) / (max - min), computed per position.

    The vector is an array or a digit string. Zero-variance features are set to ``constant``. Only
    the per-position ranges are collected to the driver, and the input rows are not shuffled.
    """
    scaled = _scale_features(df, features, feature_ranges(df, features), constant)
    return df.withColumn(features, scaled["values"])


def scale_by_ranges(
    df: DataFrame, features: str, ranges: DataFrame, constant: float = 0.0
) -> DataFrame:
    """Apply min-max scaling with precomputed ``feature_ranges``, such as those of a training set.

    Values are not clipped, and ``out_of_range`` counts those outside their range. Positions
    without a range are set to null.
    """
    scaled = _scale_features(df, features, ranges, constant)
    return df.withColumns(
        {features: scaled["values"], "out_of_range": scaled["out_of_range"]}
    )


def min_max_scale_columns(
    df: DataFrame, columns: Sequence[str], constant: float = 0.0
) -> DataFrame:
    """Min-max scale features stored in separate columns, adding ``scaled_<column>`` for each."""
    finite = [when(is_finite(name), col(name).cast("double")) for name in columns]
    mins, maxs = df.agg(array(*map(F.min, finite)), array(*map(F.max, finite))).first()
    return df.withColumns(
        {
            f"scaled_{name}": _scale(
                col(name), lit(low), lit(high) - lit(low), constant
            )
            for name, low, high in zip(columns, mins, maxs, strict=True)
        }
    )


def _scale(x: Column, low: Column, value_range: Column, constant: float) -> Column:
    return when(value_range == 0, constant).otherwise(
        (x.cast("double") - low) / value_range
    )


def _is_digit_string(df: DataFrame, features: str) -> bool:
    """Check whether the features are digit strings, which are processed in NumPy.

    Just parsing the digits in the JVM would take longer than the whole computation in NumPy.
    """
    return dict(df.dtypes)[features] == "string"


def _digit_min_max(df: DataFrame, features: str) -> DataFrame:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch[features])
            positions = np.arange(matrix.shape[1], dtype=np.int32)
            mins = matrix.min(axis=0).astype(float)
            maxs = matrix.max(axis=0).astype(float)
            counts = np.full(len(positions), len(matrix), np.int64)
            yield pa.record_batch(
                {"pos": positions, "n": counts, "low": mins, "high": maxs}
            )

    return df.select(features).mapInArrow(
        summarize, "pos int, n bigint, low double, high double"
    )


def _scale_features(
    df: DataFrame, features: str, ranges: DataFrame, constant: float
) -> Column:
    """Return a struct of the scaled ``values`` and the ``out_of_range`` count."""
    ranges_by_pos = {
        row.pos: (row.min_value, row.max_value) for row in ranges.collect()
    }
    scaler = _scale_digit_string if _is_digit_string(df, features) else _scale_array
    return scaler(features, ranges_by_pos, constant)


def _scale_digit_string(features: str, known: _Ranges, constant: float) -> Column:
    @arrow_udf("values array<double>, out_of_range int")
    def scale_digits(digits: pa.Array) -> pa.Array:
        matrix = as_matrix(digits)
        mins, maxs = _min_max_arrays(known, matrix.shape[1])
        scaled = (matrix - mins) / np.where(maxs == mins, 1, maxs - mins)
        scaled[:, maxs == mins] = constant
        out_of_range = ((matrix < mins) | (matrix > maxs)).sum(axis=1, dtype=np.int32)
        values = as_vectors(np.ma.masked_invalid(scaled, copy=False))
        return pa.StructArray.from_arrays(
            [values, out_of_range], ["values", "out_of_range"]
        )

    return scale_digits(features)


def _scale_array(features: str, known: _Ranges, constant: float) -> Column:
    literals = [
        vector_literal(bound)
        for bound in _min_max_arrays(known, max(known, default=-1) + 1)
    ]

    def range_at(pos: Column) -> list[Column]:
        return [nanvl(get(bound, pos), lit(None)) for bound in literals]

    def scale(x: Column, pos: Column) -> Column:
        low, high = range_at(pos)
        return _scale(x, low, high - low, constant)

    out_of_range = size(F.filter(features, lambda x, pos: ~x.between(*range_at(pos))))
    return struct(
        transform(features, scale).alias("values"), out_of_range.alias("out_of_range")
    )


def _min_max_arrays(known: _Ranges, width: int) -> np.ndarray:
    return (
        np.array([known.get(pos, (np.nan, np.nan)) for pos in range(width)])
        .reshape(-1, 2)
        .T
    )
