"""Blockwise k-NN search: match query blocks against training blocks and merge the results.

Pairwise distances stay local to a task, which emits at most k candidate rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tallymill.operators.blocks import (
    as_matrix,
    first_k_per_group_mask,
    find_nearest_rows,
)
from tallymill.operators.ranking import top_k_per_group


@dataclass(frozen=True)
class SearchSpec:
    """Parameters of a k-NN search. Candidates are ranked by ascending ``score``, then training id.

    The score is the distance, rounded if ``decimals`` is given.
    """

    query_id: str
    train_id: str
    features: str
    k: int
    decimals: int | None = None

    @property
    def tie_width(self) -> float:
        """The maximum difference between two distances with the same score."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def candidate_schema(self, queries: DataFrame, train: DataFrame) -> StructType:
        """Return a schema of both sides' non-feature columns, then ``distance`` and ``score``."""
        payload_fields = [
            f for f in (*queries.schema, *train.schema) if f.name != self.features
        ]
        metric_fields = [
            StructField(name, DoubleType()) for name in ("distance", "score")
        ]
        return StructType(
            [StructField(f.name, f.dataType) for f in payload_fields] + metric_fields
        )

    def match(self, queries: pa.Table, train: pa.Table) -> pa.Table:
        """Return each query's top k candidates within one block of training rows."""
        train = train.sort_by(self.train_id)
        train_indices = np.empty((0, 1), np.int64)
        distances = np.empty(0)
        if len(queries) and len(train):
            matrices = (as_matrix(table[self.features]) for table in (queries, train))
            train_indices, distances = find_nearest_rows(
                *matrices, self.k, self.decimals
            )
        query_indices = np.arange(len(train_indices)).repeat(train_indices.shape[1])
        return self.pair_up(
            queries, query_indices, train, train_indices.ravel(), distances.ravel()
        )

    def pair_up(
        self,
        queries: pa.Table,
        query_indices: np.ndarray,
        train: pa.Table,
        train_indices: np.ndarray,
        distances: np.ndarray,
    ) -> pa.Table:
        """Build a candidate table from paired query and training row indices."""
        left = queries.drop_columns(self.features).take(query_indices)
        right = train.drop_columns(self.features).take(train_indices)
        scores = distances if self.decimals is None else distances.round(self.decimals)
        return pa.table(
            [*left.columns, *right.columns, distances, scores],
            [*left.column_names, *right.column_names, "distance", "score"],
        )

    def with_few_queries(self, queries: DataFrame, train: DataFrame) -> DataFrame:
        """Find candidates by broadcasting the queries and scanning the training rows once."""
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            queries.toArrow()
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = None
            for batch in batches:
                matches = self.match(broadcast_queries.value, pa.table(batch))
                best = (
                    matches
                    if best is None
                    else self.keep_best(pa.concat_tables([best, matches]))
                )
            if best is not None:
                yield from best.to_batches()

        return train.mapInArrow(scan, self.candidate_schema(queries, train))

    def with_few_training_rows(self, queries: DataFrame, train: DataFrame) -> DataFrame:
        """Find candidates by broadcasting the training rows and scanning the queries once."""
        broadcast_train = train.sparkSession.sparkContext.broadcast(train.toArrow())

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self.match(
                    pa.table(batch), broadcast_train.value
                ).to_batches()

        return queries.mapInArrow(scan, self.candidate_schema(queries, train))

    def best(self, candidates: DataFrame) -> DataFrame:
        """Return each query's top k candidates, with their rank as ``place``."""
        order = ["score", self.train_id]
        return top_k_per_group(candidates, self.query_id, order, self.k).drop("score")

    def keep_best(self, candidates: pa.Table) -> pa.Table:
        """Return each query's top k candidates within a single task."""
        order = [
            (name, "ascending") for name in (self.query_id, "score", self.train_id)
        ]
        ranked = candidates.sort_by(order)
        query_codes = (
            ranked[self.query_id]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        return ranked.filter(first_k_per_group_mask(query_codes, self.k))
