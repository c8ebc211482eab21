"""Element-wise means of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tallymill.arguments import Names, as_names
from tallymill.operators.blocks import as_matrix, as_vectors, group_sums


def mean_vectors(df: DataFrame, keys: Names, features: str) -> DataFrame:
    """Compute the row count ``n`` and mean vector per group, for any number of groups.

    Each task shuffles one partial sum per group and position, so even a single group is
    aggregated in parallel.
    """
    keys = as_names(keys)
    columns = [*keys, "n", features]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            matrix = as_matrix(batch[features])[row_indices.flatten().to_numpy()]
            sums = group_sums(
                matrix, row_indices.value_parent_indices().to_numpy(), len(groups)
            )
            counts = row_indices.value_lengths().cast(pa.int64())
            partial = pa.table(
                [*groups.select(keys).columns, counts, as_vectors(sums)], columns
            )
            yield from partial.to_batches()

    schema = StructType(df.select(*keys).schema.fields)
    schema = schema.add("n", LongType()).add(features, ArrayType(DoubleType()))
    partials = df.select(*keys, features).mapInArrow(sum_batches, schema)
    exploded = partials.select(
        *keys, "n", posexplode(features).alias("_position", "_sum")
    )
    means = exploded.groupBy(*keys, "_position").agg(
        F.sum("n").alias("n"), (F.sum("_sum") / F.sum("n")).alias("_mean")
    )
    mean_vector = sort_array(collect_list(struct("_position", "_mean")))["_mean"]
    return means.groupBy(*keys).agg(F.max("n").alias("n"), mean_vector.alias(features))
