"""Exact Hamming distance search over 64-bit fingerprints using multi-index hashing.

Fingerprints are split into segments, each with its own hash table and search radius. The sum of
(radius + 1) over all segments exceeds the maximum distance, so any matching pair is within the
radius in at least one segment. The search enumerates the Hamming ball around each segment value,
probes the corresponding buckets, and verifies each candidate's distance over all 64 bits.

Skewed buckets are split into bounded-size blocks that are verified by separate tasks. Each task
emits only enough links to preserve its connected components, rather than all pairs.
"""

import json
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.components import (
    LINKS_SCHEMA,
    LINKS_PER_TASK,
    label_local_components,
)
from tallymill.llm.words import sizes_to_offsets, segment_ids
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import Setting
from tallymill.plans.shaping import task_slots
from tallymill.plans.skew import many_to_one_join

# Target number of fingerprints per block. Larger buckets are split into several blocks.
BLOCK_FINGERPRINTS = Setting("spark.tallymill.blockFingerprints", 2048)

# Shuffling one probe costs about as much as verifying this many candidates.
_CANDIDATES_PER_PROBE = 200

_SMALL_TILE_PAIRS = 1 << 12
_PAIRS_PER_BATCH = 1 << 18


class Segment(NamedTuple):
    """A fingerprint segment, defined by its bit positions (``places``) and search ``radius``."""

    places: range
    radius: int

    def value(self, fingerprint: Column) -> Column:
        """Return the fingerprint with all bits outside this segment cleared."""
        return fingerprint.bitwiseAND(lit(_mask(self.places)).cast("bigint"))

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` bits of this segment."""
        counts = range(self.radius + 1)
        return [
            _mask(positions)
            for count in counts
            for positions in combinations(self.places, count)
        ]

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the search cost in probes, assuming uniformly distributed fingerprints."""
        width = len(self.places)
        num_probes = num_fingerprints * sum(
            math.comb(width, count) for count in range(self.radius + 1)
        )
        return num_probes * (1 + num_fingerprints / 2**width / _CANDIDATES_PER_PROBE)


def build_segments(
    count: int, max_distance: int, interleaved: bool = False
) -> list[Segment]:
    """Build up to ``count`` near-equal-width segments with the smallest radii for full recall."""
    boundaries = [math.ceil(64 * i / count) for i in range(count + 1)]
    return [
        Segment(
            (
                range(i, 64, count)
                if interleaved
                else range(boundaries[i], boundaries[i + 1])
            ),
            (max_distance - i) // count,
        )
        for i in range(min(count, max_distance + 1))
    ]


def rank_segmentations(
    num_fingerprints: int, max_distance: int
) -> list[tuple[float, list[Segment]]]:
    """Return candidate ``(cost, segments)`` pairs, cheapest first, assuming no skew.

    Larger tables favour wider segments: for a distance of 4, three segments are cheapest, dropping
    to two at a few billion fingerprints.
    """
    counts = range(2, max(3, max_distance // 2 + 1) + 1)
    candidates = [
        build_segments(count, max_distance, interleaved)
        for count in counts
        for interleaved in (False, True)
    ]
    estimates = [
        (sum(segment.cost(num_fingerprints) for segment in segments), segments)
        for segments in candidates
    ]
    return sorted(estimates, key=lambda estimate: estimate[0])


def choose_segments(fingerprints: DataFrame, max_distance: int) -> list[Segment]:
    """Choose the cheapest segmentation, accounting for bucket skew.

    All segmentations find the same links. Fingerprints in a skewed bucket differ outside that
    segment, so wider or interleaved segments spread them across more buckets.
    """
    best_cost, best_segments = math.inf, []
    for uniform_cost, segments in rank_segmentations(
        fingerprints.count(), max_distance
    ):
        if best_cost <= 2 * uniform_cost:
            break
        skewed_df = _find_skewed_buckets(_build_index_entries(fingerprints, segments))
        num_pairs = (
            skewed_df.agg(F.sum(col("size").cast("double") ** 2)).first()[0] or 0
        )
        if (cost := uniform_cost + num_pairs / _CANDIDATES_PER_PROBE) < best_cost:
            best_cost, best_segments = cost, segments
    return best_segments


def hamming_links(
    fingerprints: DataFrame, max_distance: int, segments: list[Segment]
) -> DataFrame:
    """Return links ``a``, ``b`` with the same connected components as all pairs within the distance.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column, and is read twice.
    """
    spark = fingerprints.sparkSession
    entries_df = _build_index_entries(fingerprints, segments)
    bucket_keys = ["segment", "value"]
    skewed_df = materialize(_find_skewed_buckets(entries_df).drop("size"))

    def add_block_counts(df: DataFrame) -> DataFrame:
        return many_to_one_join(df, skewed_df, bucket_keys, "left").fillna(1, "blocks")

    block_id = pmod(xxhash64("fingerprint"), col("blocks")).alias("block")
    block_agg = struct(
        collect_list("fingerprint").alias("fingerprints"),
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
    )
    index_df = materialize(
        add_block_counts(entries_df)
        .groupBy(*bucket_keys, block_id)
        .agg(block_agg.alias("found"))
    )

    probes_df = _expand_probes_to_blocks(
        add_block_counts(_generate_probes(index_df, segments))
    )
    # An explicit partition count stops AQE from coalescing a skewed bucket's blocks by byte size.
    join_keys = [*bucket_keys, "block"]
    num_partitions = task_slots(spark)
    tiles = probes_df.repartition(num_partitions, *join_keys).join(
        index_df.repartition(num_partitions, *join_keys), join_keys
    )
    tiles = tiles.filter(
        _distance_lower_bound(col("asking"), col("found")) <= max_distance
    )
    verify = partial(
        _verify_candidates,
        max_distance=max_distance,
        most_links=LINKS_PER_TASK.get(spark),
    )
    fingerprint_cols = [
        col(f"{side}.fingerprints").alias(side) for side in ("asking", "found")
    ]
    return tiles.select(*fingerprint_cols).mapInArrow(verify, LINKS_SCHEMA)


def _mask(positions: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in positions)


def _build_index_entries(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    values = array(*(segment.value(col("fingerprint")) for segment in segments))
    return fingerprints.select(
        "fingerprint", posexplode(values).alias("segment", "value")
    )


def _find_skewed_buckets(entries_df: DataFrame) -> DataFrame:
    sizes_df = entries_df.groupBy("segment", "value").agg(F.count("*").alias("size"))
    num_blocks = ceil(col("size") / BLOCK_FINGERPRINTS.get(entries_df.sparkSession))
    return sizes_df.withColumn("blocks", num_blocks).filter(col("blocks") > 1)


def _generate_probes(index_df: DataFrame, segments: list[Segment]) -> DataFrame:
    """Generate probes from each block to the segment values in its Hamming ball.

    Only values up to the block's own are probed, so each pair of buckets is compared once.
    """
    flip_masks = from_json(
        lit(json.dumps([s.ball() for s in segments])), "array<array<bigint>>"
    )
    exploded_df = index_df.withColumn("flips", explode(flip_masks[col("segment")]))
    neighbour = col("value").bitwiseXOR(col("flips"))
    return exploded_df.filter(neighbour <= col("value")).select(
        "segment",
        neighbour.alias("value"),
        when(col("flips") == 0, col("block")).alias("own_block"),
        col("found").alias("asking"),
    )


def _expand_probes_to_blocks(probes_df: DataFrame) -> DataFrame:
    """Replicate each probe to its target bucket's blocks, skipping later ones in its own bucket."""
    last_block = coalesce("own_block", col("blocks") - 1)
    block_id = explode(sequence(lit(0).cast("bigint"), last_block)).alias("block")
    return probes_df.select("segment", "value", block_id, "asking")


def _distance_lower_bound(a: Column, b: Column) -> Column:
    """Count the bits that differ in every pair across two blocks. Exact for single fingerprints."""
    only_a = a["in_all"].bitwiseAND(bitwise_not(b["in_any"]))
    only_b = b["in_all"].bitwiseAND(bitwise_not(a["in_any"]))
    return bit_count(only_a.bitwiseOR(only_b))


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int, most_links: int
) -> Iterator[pa.RecordBatch]:
    buffer, count = [np.zeros((2, 0), np.int64)], 0
    for batch in tiles:
        for links in _find_close_pairs(batch["asking"], batch["found"], max_distance):
            buffer.append(links[:, links[0] != links[1]])
            count += buffer[-1].shape[1]
            if count > most_links:
                yield _compact_links(buffer)
                buffer, count = buffer[:1], 0
    yield _compact_links(buffer)


def _find_close_pairs(
    queries: pa.ListArray, candidates: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs within the distance, batching small tiles and comparing large ones as matrices."""
    sizes = (
        queries.value_lengths().to_numpy().astype(np.int64)
        * candidates.value_lengths().to_numpy()
    )
    is_small = sizes < _SMALL_TILE_PAIRS
    for pairs in _iter_candidate_pairs(
        queries.filter(is_small), candidates.filter(is_small)
    ):
        yield pairs[:, _hamming_distances(*pairs) <= max_distance]
    for tile in np.flatnonzero(~is_small):
        query_values = queries[tile].values.to_numpy()
        candidate_values = candidates[tile].values.to_numpy()
        for chunk in np.array_split(query_values, sizes[tile] // _PAIRS_PER_BATCH + 1):
            matches = np.flatnonzero(
                _hamming_distances(chunk[:, None], candidate_values) <= max_distance
            )
            yield np.array(
                [
                    chunk[matches // len(candidate_values)],
                    candidate_values[matches % len(candidate_values)],
                ]
            )


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _iter_candidate_pairs(
    queries: pa.ListArray, candidates: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield the Cartesian product of each tile's queries and candidates in bounded batches."""
    query_values = queries.flatten().to_numpy()
    candidate_values = candidates.flatten().to_numpy()
    tile_ids = segment_ids(sizes_to_offsets(queries.value_lengths().to_numpy()))
    bounds = sizes_to_offsets(candidates.value_lengths().to_numpy())
    starts = bounds[tile_ids]
    sizes = np.diff(bounds)[tile_ids]
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS_PER_BATCH)) + 1
    for rows in np.split(np.arange(len(query_values)), split_points):
        offsets = sizes_to_offsets(sizes[rows])
        indices = np.arange(offsets[-1]) + np.repeat(
            starts[rows] - offsets[:-1], sizes[rows]
        )
        yield np.array(
            [np.repeat(query_values[rows], sizes[rows]), candidate_values[indices]]
        )


def _compact_links(links: list[np.ndarray]) -> pa.RecordBatch:
    components = label_local_components(np.hstack(links))
    return pa.record_batch(
        list(components[:, components[0] != components[1]]), ["a", "b"]
    )
