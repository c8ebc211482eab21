"""Approximate kNN search: partition n rows into about sqrt(n) cells and probe the nearest few.

If the cell centroids fit the broadcast budget, every task gets all of them. Otherwise the index has
two levels: broadcast centroids define regions, and each region's cells are defined by sampled rows
(leaders) that stay distributed. A query is then routed to its nearest regions and, within each, to
the cells of the nearest leaders.
"""

import math
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, explode, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallymill.operators.blocks import (
    DistanceEstimator,
    as_matrix,
    as_vectors,
    find_nearest_rows,
)
from tallymill.operators.clustering import draw_rows
from tallymill.operators.neighbours import cells
from tallymill.operators.neighbours.search import SearchSpec
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.scratch import materialize
from tallymill.plans.shaping import TableSize


def approximate_candidates(
    spec: SearchSpec,
    queries: DataFrame,
    train: DataFrame,
    size: TableSize,
    recall: float,
    confidence: float,
) -> DataFrame:
    """Return neighbour candidates, tuned on a query sample to reach about ``recall`` or better."""
    index = CellIndex(spec, train, size)
    sample = draw_rows(
        queries, tuning_sample_size(recall, confidence), queries.count(), seed=-(2**31)
    )
    return index.candidates(queries, *index.visits_needed(sample.toArrow(), recall))


def tuning_sample_size(recall: float, confidence: float) -> int:
    """Return the sample size that keeps the miss rate within 1.5x its target at ``confidence``.

    Per-query recall lies in [0, 1], so its variance is at most recall * (1 - recall).
    """
    standard_error = (1 - recall) / 2 / NormalDist().inv_cdf(confidence)
    return math.ceil(recall * (1 - recall) / standard_error**2)


class CellIndex:
    """Training ``rows`` indexed by ``region`` and ``cell``, which are equal in a one-level index."""

    def __init__(self, spec: SearchSpec, train: DataFrame, size: TableSize):
        features = spec.features
        num_cells = min(math.isqrt(size.rows), size.rows // cells.MIN_CELL_ROWS)
        self._search = spec
        self._block_rows = cells.rows_per_block(train, size)
        self._leaders = None
        self._centres = cells.sample_centroids(train, features, size, num_cells)
        assigned = cells.with_cell(train, features, self._centres).drop("distance")
        self.rows = materialize(assigned.withColumn("region", col("cell")))
        if num_cells > cells.max_broadcast_centroids(train, features, size):
            self._leaders = materialize(self._draw_leaders(num_cells / size.rows))
            self.rows = materialize(_explode_cells(self._with_led_cells(self.rows, 1)))

    def candidates(
        self, queries: DataFrame, num_regions: int, cells_per_region: int
    ) -> DataFrame:
        """Return each query's nearest candidates from every cell that it probes."""
        spec = self._search
        targets = self.rows.drop("region")
        probes = _explode_cells(materialize(self._with_regions(queries, num_regions)))
        if self._leaders is not None:
            probes = _explode_cells(
                materialize(self._with_led_cells(probes, cells_per_region))
            )
        schema = spec.candidate_schema(queries, targets.drop("cell"))
        return cells.cogroup_by_cell(
            probes, targets, spec.match, schema, self._block_rows
        )

    def visits_needed(self, sample: pa.Table, recall: float) -> tuple[int, int]:
        """Return the cheapest (regions, cells per region) that reach ``recall`` on a query sample."""
        if not len(sample):
            return 1, 1
        spec, spark = self._search, self.rows.sparkSession
        candidates = spec.with_few_queries(spark.createDataFrame(sample), self.rows)
        ground_truth = (
            spec.best(candidates).select(spec.query_id, "region", "cell").toArrow()
        )
        vectors = sample[spec.features].take(
            pc.index_in(ground_truth[0], sample[spec.query_id])
        )
        sq_dists, _ = DistanceEstimator(self._centres).estimate(as_matrix(vectors))
        true_region_sq_dists = np.take_along_axis(
            sq_dists, ground_truth["region"].to_numpy()[:, None], axis=1
        )
        region_ranks = (sq_dists <= true_region_sq_dists).sum(axis=1)
        cell_ranks = np.ones_like(region_ranks)
        if self._leaders is not None:
            columns = [
                vectors,
                ground_truth["region"],
                ground_truth["cell"],
                region_ranks,
            ]
            probes = pa.table(columns, [spec.features, "cell", "wanted", "by_region"])
            ranked = self._with_led_cells(spark.createDataFrame(probes), None)
            ranks = ranked.select("by_region", array_position("cells", col("wanted")))
            region_ranks, cell_ranks = (
                column.to_numpy() for column in ranks.toArrow().columns
            )

        required_hits = math.ceil(recall * len(region_ranks))
        probe_configs = []
        for num_regions in np.unique(region_ranks):
            hit_ranks = np.sort(cell_ranks[region_ranks <= num_regions])
            if len(hit_ranks) >= required_hits:
                probe_configs.append(
                    (int(num_regions), int(hit_ranks[required_hits - 1]))
                )
        return min(probe_configs, key=math.prod)

    def _draw_leaders(self, fraction: float) -> DataFrame:
        """Sample ``fraction`` of each region's rows (at least one), with a hashed ``leader`` id."""
        id_hash = xxhash64(self._search.train_id)
        hashed = self.rows.select(
            "cell", self._search.features, id_hash.alias("leader")
        )
        first_per_region = top_k_per_group(hashed, "cell", ["leader"], 1).select(
            *hashed.columns
        )
        return (
            hashed.filter(col("leader") / 2.0**64 + 0.5 < fraction)
            .union(first_per_region)
            .distinct()
        )

    def _with_regions(self, queries: DataFrame, count: int) -> DataFrame:
        """Add each query's ``count`` nearest regions as ``cells``."""
        centroids = self._centres

        @arrow_udf("array<int>")
        def find_nearest_regions(vectors: pa.Array) -> pa.Array:
            regions, _ = find_nearest_rows(as_matrix(vectors), centroids, count)
            return as_vectors(regions.astype(np.int32))

        return queries.withColumn("cells", find_nearest_regions(self._search.features))

    def _with_led_cells(self, probes: DataFrame, count: int | None) -> DataFrame:
        """Replace the region in ``cell`` with its ``count`` nearest ``cells``, or all if None."""
        cells_field = StructField("cells", ArrayType(LongType()))
        schema = StructType([*probes.drop("cell").schema, cells_field])
        assign_cells = partial(
            _with_nearest_cells, features=self._search.features, count=count
        )
        return cells.cogroup_by_cell(
            probes,
            self._leaders,
            assign_cells,
            schema,
            self._block_rows,
            whole_hosts=True,
        )


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", explode("cells")).drop("cells")


def _with_nearest_cells(
    visitors: pa.Table, leaders: pa.Table, features: str, count: int | None
) -> pa.Table:
    cell_ids = np.empty((0, 1), np.int64)
    if len(visitors):
        leaders = leaders.sort_by("leader")
        matrices = as_matrix(visitors[features]), as_matrix(leaders[features])
        cell_ids = leaders["leader"].to_numpy()[
            find_nearest_rows(*matrices, count or len(leaders))[0]
        ]
    return visitors.append_column("cells", as_vectors(cell_ids))
