"""Tests for SimHash fingerprints, multi-index Hamming search and near-duplicate grouping."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, shiftleft, when, xxhash64

from tallymill.llm import queries
from tallymill.llm.components import (
    LINKS_SCHEMA,
    LINKS_PER_TASK,
    connected_components,
    label_local_components,
)
from tallymill.llm.hamming_index import (
    BLOCK_FINGERPRINTS,
    choose_segments,
    build_segments,
    hamming_links,
    rank_segmentations,
)
from tallymill.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.helpers import assert_same_rows, make_df, settings
from tests.llm.brute_force import compute_simhash, find_connected_components
from tests.llm.texts import EDGE_CASE_TEXTS, collect_in_doc_order, numbered, prose


def get_duplicate_groups(labels) -> set[frozenset]:
    nodes_by_label = {}
    for node, label in labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return {frozenset(group) for group in nodes_by_label.values() if len(group) > 1}


def make_clustered_fingerprints(distance: int) -> list[int]:
    """Generate test fingerprints for the given Hamming distance threshold.

    Includes chains with steps at or just above the threshold, a dense cluster, and
    unrelated fingerprints that share their low 32 bits.
    """
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}

    def flip_bits(bits: int, count: int, positions=range(64)) -> int:
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    for _ in range(100):
        bits = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(
                bits := flip_bits(bits, rng.choice([distance, distance, distance + 1]))
            )
    fingerprints.update(
        flip_bits(1 << 63, rng.randint(1, 5), range(0, 64, 3)) for _ in range(200)
    )
    fingerprints.update(rng.getrandbits(32) << 32 | 12345 for _ in range(200))
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_near_duplicate_report_matches_brute_force(spark, corpus_dir, corpus):
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in corpus.items()}
    component_ids = find_connected_components(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in corpus
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("size", [1, 5])
def test_simhash_matches_brute_force_on_edge_case_and_long_texts(spark, size):
    texts = [*EDGE_CASE_TEXTS, prose(150_000), "again " * 70_000]
    fingerprints = collect_in_doc_order(
        numbered(spark, texts).withColumn("bits", simhash("text", size)), "bits"
    )
    assert [bits % 2**64 for bits in fingerprints] == [
        compute_simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize(("mixed", "block"), [(False, 16), (True, 16), (False, 100)])
@pytest.mark.parametrize(("distance", "segments"), [(4, 2), (4, 3), (1, 3), (7, 4)])
def test_each_segmentation_finds_all_components_with_split_buckets(
    spark, distance, segments, mixed, block
):
    fingerprints = make_clustered_fingerprints(distance)
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    with settings(spark, {BLOCK_FINGERPRINTS.key: str(block)}):
        links = hamming_links(
            fingerprints_df, distance, build_segments(segments, distance, mixed)
        ).toArrow()
    expected = find_connected_components(
        dict(zip(fingerprints, fingerprints)), distance
    )
    assert get_duplicate_groups(
        label_local_components(np.array(links.columns)).T.tolist()
    ) == get_duplicate_groups(expected.items())
    assert links.num_rows < 4 * len(fingerprints)


def test_segment_width_grows_with_corpus_size():
    assert [len(rank_segmentations(n, 4)[0][1]) for n in (1, 10**8, 10**11)] == [
        3,
        3,
        2,
    ]


def test_choose_segments_avoids_skewed_buckets(spark):
    bits = xxhash64("id")
    skewed_bits = when(col("id") % 3 == 0, shiftleft(bits, 22)).otherwise(bits)
    fingerprints_df = spark.range(300_000).select(skewed_bits.alias("fingerprint"))
    for segment in choose_segments(fingerprints_df, 4):
        bucket_counts_df = fingerprints_df.groupBy(
            segment.value(col("fingerprint"))
        ).count()
        assert bucket_counts_df.agg(F.max("count")).first()[0] < 50


def test_finds_chain_and_star_components_across_tasks(spark, strained):
    chain = [(i, i + 1) for i in range(300)]
    star = [(-1, -i) for i in range(2, 200)]
    links_df = make_df(
        spark, [*chain, *star, *star, (999, 999), (None, 5)], LINKS_SCHEMA
    )
    with settings(spark, {LINKS_PER_TASK.key: "60"}):
        labels = connected_components(links_df).select("node", "label").collect()
    assert get_duplicate_groups(labels) == {
        frozenset(range(301)),
        frozenset(range(-199, 0)),
    }


def test_deduplication_handles_null_keys_duplicate_keys_and_extra_columns(
    spark, strained
):
    text_a, text_b, text_c = (prose(400, seed) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (3, text_a),
        (None, text_a),
        (7, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (9, None), (8, " "), *[(10, "")] * 50]
    extra_columns = [
        "key",
        "fingerprint",
        "first",
        "wins",
        "count",
        "_identity",
        "component_id",
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string")
    docs_df = docs_df.withColumns(dict.fromkeys(extra_columns, lit("mine")))
    component_ids = [3, 3, 3, 3, 3, 7, None, None, *[8] * 52]
    expected = [
        (doc_id, component_id)
        for (doc_id, _), component_id in zip(rows, component_ids, strict=True)
    ]
    assert_same_rows(near_duplicate_groups(docs_df).drop("fingerprint"), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, text_a), (7, text_b), (None, text_c), (8, " ")]
    assert_same_rows(deduplicated_df.select("doc_id", lower("text")), expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(numbered(spark, [])).collect() == []
