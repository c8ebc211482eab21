"""Connected components by iterative contraction, for graphs too large for a single machine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallymill.plans.scratch import materialize
from tallymill.plans.settings import Setting
from tallymill.plans.shaping import create_empty_df
from tallymill.plans.skew import many_to_one_join

# Approximate number of edges each task holds in memory at a time.
LINKS_PER_TASK = Setting("spark.tallymill.linksPerTask", 500_000)

LINKS_SCHEMA = "a bigint, b bigint"
_LABELS_SCHEMA = "node bigint, label bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in the edge list (``a``, ``b``).

    Edges are hash-partitioned evenly, and each task contracts its local components. The edges
    between contracted nodes form the next, smaller graph. Component representatives are chosen
    randomly in each iteration, so that even a long path shrinks by a constant factor.
    """
    spark = edges.sparkSession
    edges = materialize(edges.filter(col("a") != col("b")))
    mappings = []
    while num_edges := edges.count():
        num_partitions = math.ceil(num_edges / LINKS_PER_TASK.get(spark))
        label_fn = partial(_label_partition, seed=len(mappings))
        labels = edges.repartition(num_partitions, "a", "b").mapInArrow(
            label_fn, _LABELS_SCHEMA
        )
        label = min_by("label", xxhash64("label", lit(len(mappings))))
        mappings.append(materialize(labels.groupBy("node").agg(label.alias("label"))))
        if num_partitions == 1:
            break
        edges = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        edges = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        edges = materialize(edges.filter(col("a") != col("b")).distinct())

    labels = mappings.pop() if mappings else create_empty_df(spark, _LABELS_SCHEMA)
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "label", labels))
    return labels


def label_local_components(edges: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute the connected components of a 2 x n edge array in memory.

    Returns two rows: the nodes and their component representatives, chosen randomly by ``seed``.
    """
    hash_multiplier = np.random.default_rng(seed).integers(1 << 62, 1 << 63) | 1
    encoded = pa.array(edges.ravel()).dictionary_encode()
    order = np.argsort(encoded.dictionary.to_numpy() * hash_multiplier)
    nodes = encoded.dictionary.to_numpy()[order]
    parent = np.arange(len(order))
    endpoints = order.argsort()[encoded.indices.to_numpy()].reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[parent]])


def _label_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    if edges := [np.array([batch["a"], batch["b"]]) for batch in batches]:
        yield pa.record_batch(
            list(label_local_components(np.hstack(edges), seed)), ["node", "label"]
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unmatched nodes unchanged."""
    lookup_df = labels.select("node", "label").toDF(column, "new")
    joined_df = many_to_one_join(df, lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("new", column)).select(*df.columns)
