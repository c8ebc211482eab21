"""Exact kNN search between two large inputs that shuffles each vector once.

Training rows are partitioned by cell and stored in blocks. A task takes a block of queries from one
cell, searches that cell, and then reads every other block that the triangle inequality cannot prune
(Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012).
The number of blocks read depends on how clustered the vectors are. Digit strings are stored with
sketches, which also prune most pairs within those blocks.
"""

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, pmod, xxhash64

from tallymill import storage
from tallymill.functions.vectors import vector_literal
from tallymill.operators.blocks import DistanceEstimator, as_matrix, row_chunks
from tallymill.operators.clustering import collect_vectors, draw_rows, update_centres
from tallymill.operators.neighbours.cells import (
    max_broadcast_centroids,
    rows_per_block,
    sample_centroids,
    with_cell,
)
from tallymill.operators.neighbours.digits import (
    SKETCH_COLUMNS,
    DigitBlock,
    Sketcher,
    knn_within_radius,
)
from tallymill.operators.neighbours.search import SearchSpec
from tallymill.plans.scratch import create_scratch_path
from tallymill.plans.shaping import TableSize, task_slots
from tallymill.plans.skew import hashable_columns

# Maximum number of candidate tables to buffer before reducing them to the top k per query.
_MAX_BUFFERED_TABLES = 64

# Maximum sample size for fitting sketch axes. The axes affect performance, not results.
_AXIS_SAMPLE_ROWS = 2048


def exact_candidates(
    spec: SearchSpec,
    queries: DataFrame,
    train: DataFrame,
    size: TableSize,
    extract_queries: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Return each query's exact nearest neighbours, unordered. ``size`` describes ``train``.

    If the queries are a subset of the training rows, ``extract_queries`` can select them from a
    stored block and rename their columns. This avoids reading, assigning and shuffling them again.
    """
    block_rows = rows_per_block(train, size)
    centroids = sample_centroids(
        train, spec.features, size, math.ceil(2 * size.rows / block_rows)
    )
    has_digit_features = all(
        dict(df.dtypes)[spec.features] == "string" for df in (queries, train)
    )
    if has_digit_features and spec.decimals is None:
        store = DigitCellStore(spec, train, size, centroids, block_rows)
    else:
        store = CellStore(train, spec.features, centroids, block_rows)
    schema = spec.candidate_schema(queries, train)

    def search_block(block: pa.Table) -> pa.Table:
        return store.search(spec, _drop_helper_columns(block), block["cell"][0].as_py())

    if extract_queries is None:
        return _group_into_blocks(
            queries, spec.features, centroids, block_rows
        ).applyInArrow(search_block, schema)

    parts = store.parts()
    num_tasks = min(len(parts), task_slots(train.sparkSession))

    def search_stored_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["task"].to_pylist()
        ):
            for part, cell in parts[task_id::num_tasks]:
                if len(query_block := extract_queries(store.read_part(cell, part))):
                    yield from store.search(spec, query_block, cell).to_batches()

    return _create_task_partitions(train.sparkSession, num_tasks, size.rows).mapInArrow(
        search_stored_blocks, schema
    )


class CellStore:
    """Training rows in shared scratch storage, partitioned by cell with one file per block."""

    def __init__(
        self, train: DataFrame, features: str, centroids: np.ndarray, block_rows: int
    ):
        spark = train.sparkSession
        uri = storage.arrow_uri(spark, create_scratch_path(spark, "cells"))
        self._file_system, self._folder = FileSystem.from_uri(uri)
        self._file_system.create_dir(self._folder)
        self._centres = centroids
        self._radii = np.zeros(len(centroids))
        self._parts = [[] for _ in centroids]
        block_metadata = _group_into_blocks(
            train, features, centroids, block_rows
        ).applyInArrow(
            lambda block: self._write(block), "cell long, part long, radius double"
        )
        cell_metadata = block_metadata.groupBy("cell").agg(
            collect_list("part"), F.max("radius")
        )
        for cell, parts, radius in cell_metadata.collect():
            self._parts[cell], self._radii[cell] = parts, radius

    def parts(self) -> list[tuple[int, int]]:
        """Return the (part, cell) ids of every block, largest blocks first."""
        return sorted(
            (part, cell) for cell, parts in enumerate(self._parts) for part in parts
        )

    def read(self, cell: int) -> Iterator[pa.Table]:
        """Lazily read the blocks of a cell."""
        return (self.read_part(cell, part) for part in self._parts[cell])

    def read_part(self, cell: int, part: int) -> pa.Table:
        """Read one block of a cell."""
        with self._file_system.open_input_stream(
            f"{self._folder}/{cell}-{part}"
        ) as stream:
            return pa.ipc.open_stream(stream).read_all()

    def search(self, spec: SearchSpec, queries: pa.Table, home: int) -> pa.Table:
        """Find the nearest neighbours of queries that all belong to the cell ``home``."""
        query_matrix = as_matrix(queries[spec.features])
        top_k_dists = np.full((len(queries), spec.k), np.inf)
        candidates: list[pa.Table] = []

        def get_search_radii() -> np.ndarray:
            return top_k_dists[:, -1:] + spec.tie_width

        def scan_cell(cell: int, rows: np.ndarray) -> None:
            for block in self.read(cell) if len(rows) else ():
                matches = spec.match(queries.take(rows), block)
                distances = matches["distance"].to_numpy().reshape(len(rows), -1)
                top_k_dists[rows] = np.sort(np.hstack([top_k_dists[rows], distances]))[
                    :, : spec.k
                ]
                candidates.append(
                    matches.filter((distances <= get_search_radii()[rows]).ravel())
                )
                if (
                    sum(map(len, candidates)) > 2 * top_k_dists.size
                    or len(candidates) > _MAX_BUFFERED_TABLES
                ):
                    candidates[:] = [spec.keep_best(pa.concat_tables(candidates))]

        scan_cell(home, np.arange(len(queries)))
        for cell in self._cells_in_reach(query_matrix, get_search_radii(), home):
            in_radius = np.vstack(
                list(self._reached(query_matrix, get_search_radii(), [home, cell]))
            )
            scan_cell(cell, np.flatnonzero(in_radius[:, 1]))
        return spec.keep_best(pa.concat_tables(candidates))

    def _cells_in_reach(
        self, queries: np.ndarray, search_radii: np.ndarray, home: int
    ) -> np.ndarray:
        """Return the other candidate cells, nearest first so that search radii shrink early."""
        is_candidate = np.zeros(len(self._centres), bool)
        for in_radius in self._reached(queries, search_radii, slice(None)):
            is_candidate |= in_radius.any(axis=0)
        is_candidate[home] = False
        cells = np.flatnonzero(is_candidate)
        return cells[
            np.linalg.norm(self._centres[cells] - self._centres[home], axis=1).argsort()
        ]

    def _reached(
        self, queries: np.ndarray, search_radii: np.ndarray, cells: list[int] | slice
    ) -> Iterator[np.ndarray]:
        centroids = self._centres[cells]
        cell_radii = self._radii[cells]
        for chunk in row_chunks(len(queries), max(centroids.shape)):
            yield _cells_within_radius(
                queries[chunk], search_radii[chunk], centroids, cell_radii
            )

    def _stored_form(self, rows: pa.Table) -> pa.Table:
        return rows

    def _write(self, block: pa.Table) -> pa.Table:
        """Write a block to a temporary file and then rename it, so that task retries are safe."""
        cell = block["cell"][0].as_py()
        part = block["part"][0].as_py()
        rows = self._stored_form(_drop_helper_columns(block))
        temp_path = f"{self._folder}/{uuid.uuid4()}"
        with self._file_system.open_output_stream(temp_path) as stream:
            with pa.ipc.new_stream(stream, rows.schema) as writer:
                writer.write_table(rows)
        self._file_system.move(temp_path, f"{self._folder}/{cell}-{part}")
        radius = block["distance"].to_numpy().max()
        return pa.table({"cell": [cell], "part": [part], "radius": [radius]})


class DigitCellStore(CellStore):
    """Cell store for digit strings, encoded as bitmaps and sketches and sorted by id per block."""

    def __init__(
        self,
        spec: SearchSpec,
        train: DataFrame,
        size: TableSize,
        centroids: np.ndarray,
        block_rows: int,
    ):
        self._id = spec.train_id
        self._features = spec.features
        sample_size = min(
            _AXIS_SAMPLE_ROWS, max_broadcast_centroids(train, spec.features, size)
        )
        sample = collect_vectors(
            draw_rows(train, sample_size, size.rows), spec.features
        )
        self._sketcher = Sketcher.fit(sample)
        super().__init__(train, spec.features, centroids, block_rows)

    def search(self, spec: SearchSpec, queries: pa.Table, home: int) -> pa.Table:
        """Find the nearest neighbours of raw or encoded queries that all belong to cell ``home``."""
        features = spec.features
        width = self._centres.shape[1]
        if not set(SKETCH_COLUMNS) <= set(queries.column_names):
            queries = self._sketcher.encode(queries, features)
        query_block, queries = DigitBlock(
            queries, features, width
        ), queries.drop_columns(SKETCH_COLUMNS)
        top_k_sq_dists = np.full((len(queries), spec.k), np.inf)
        candidates: list[pa.Table] = []

        def scan_cell(cell: int) -> None:
            for block in self.read(cell):
                targets = DigitBlock(block, features, width)
                query, target, sq_dists = knn_within_radius(
                    query_block, targets, top_k_sq_dists[:, -1], spec.k
                )
                _merge_distances(top_k_sq_dists, query, sq_dists)
                in_radius = sq_dists <= top_k_sq_dists[query, -1]
                train = block.drop_columns(SKETCH_COLUMNS)
                distances = np.sqrt(sq_dists[in_radius])
                candidates.append(
                    spec.pair_up(
                        queries, query[in_radius], train, target[in_radius], distances
                    )
                )
                if sum(map(len, candidates)) > 2 * top_k_sq_dists.size:
                    candidates[:] = [spec.keep_best(pa.concat_tables(candidates))]

        scan_cell(home)
        query_matrix = query_block.digits(np.arange(len(query_block)))
        for cell in self._cells_in_reach(
            query_matrix, np.sqrt(top_k_sq_dists[:, -1:]), home
        ):
            scan_cell(cell)
        return spec.keep_best(pa.concat_tables(candidates))

    def _stored_form(self, rows: pa.Table) -> pa.Table:
        return self._sketcher.encode(rows.sort_by(self._id), self._features)


def _merge_distances(
    top_k_dists: np.ndarray, query: np.ndarray, distances: np.ndarray
) -> None:
    """Merge up to k new distances per query into ``top_k_dists`` in place. ``query`` is sorted."""
    rows, starts, inverse = np.unique(query, return_index=True, return_inverse=True)
    new_dists = np.full((len(rows), top_k_dists.shape[1]), np.inf)
    new_dists[inverse, np.arange(len(query)) - starts[inverse]] = distances
    top_k_dists[rows] = np.sort(np.hstack([top_k_dists[rows], new_dists]))[
        :, : top_k_dists.shape[1]
    ]


def _group_into_blocks(
    vectors: DataFrame, features: str, centroids: np.ndarray, block_rows: int
) -> GroupedData:
    """Assign each row a ``cell`` and group by ``part``, splitting large cells into several parts."""
    cell_sizes = update_centres(vectors, features, centroids).sizes
    part_counts = np.maximum(np.ceil(cell_sizes / block_rows), 1)
    largest_first = np.argsort(-cell_sizes / part_counts)
    offsets = np.empty(len(part_counts))
    offsets[largest_first] = (
        np.cumsum(part_counts[largest_first]) - part_counts[largest_first]
    )
    offset, num_parts = (
        get(vector_literal(values), "cell").cast("int")
        for values in (offsets, part_counts)
    )
    part = offset + pmod(xxhash64(*hashable_columns(vectors)), num_parts).cast("int")
    assigned = with_cell(vectors, features, centroids).withColumn("part", part)
    # Parts are few and expensive, so partition round-robin rather than by hash, and never coalesce.
    num_partitions = min(int(part_counts.sum()), task_slots(vectors.sparkSession))
    return assigned.repartitionById(num_partitions, "part").groupBy("part")


def _create_task_partitions(
    spark: SparkSession, num_tasks: int, num_stored_rows: int
) -> DataFrame:
    """Create a DataFrame with one ``task`` id per partition.

    Spark estimates a result's size from its input and would broadcast a result derived from so few
    rows. To prevent that, the ids are filtered from a range sized to the rows that the tasks read.
    """
    rows_per_task = math.ceil(num_stored_rows / num_tasks)
    first_rows = spark.range(0, num_tasks * rows_per_task, 1, num_tasks).filter(
        col("id") % rows_per_task == 0
    )
    return first_rows.select((col("id") / rows_per_task).cast("int").alias("task"))


def _drop_helper_columns(block: pa.Table) -> pa.Table:
    return block.drop_columns(["cell", "part", "distance"])


def _cells_within_radius(
    queries: np.ndarray,
    search_radii: np.ndarray,
    centroids: np.ndarray,
    cell_radii: np.ndarray,
) -> np.ndarray:
    """Return a query-by-cell mask of cells that may contain a row within the search radius.

    A cell lies inside its bounding ball and beyond the hyperplane midway between its centroid and
    the query's nearest centroid. Bounds are conservative, so rounding errors never prune a cell.
    """
    estimator = DistanceEstimator(centroids)
    sq_dists, error = estimator.estimate(queries)
    pruned_by_ball = sq_dists - 2 * error > (cell_radii + search_radii) ** 2 * (
        1 + 1e-9
    )

    centroid_sq_dists, centroid_error = estimator.estimate(
        centroids[sq_dists.argmin(axis=1)]
    )
    margin = sq_dists - sq_dists.min(axis=1, keepdims=True) - 4 * error
    pruned_by_plane = margin > 2 * search_radii * np.sqrt(
        centroid_sq_dists + 2 * centroid_error
    ) * (1 + 1e-9)
    return ~(pruned_by_ball | pruned_by_plane)
