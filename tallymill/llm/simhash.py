"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from tallymill.arguments import require_positive
from tallymill.llm.components import connected_components
from tallymill.llm.hamming_index import choose_segments, hamming_links
from tallymill.llm.rows import (
    quoted_col,
    sliced_udf,
    clean_text_col,
    unique_column_name,
)
from tallymill.llm.words import NON_SPACE, Words, sizes_to_offsets, segment_ids
from tallymill.plans.scratch import materialize
from tallymill.plans.skew import many_to_one_join

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 14


def simhash(text: str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half
    the XXH64 hashes of the space-joined shingles, duplicates included. A text shorter than
    ``shingle_words`` words forms one shingle. Nulls and texts without words get fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    fingerprint_udf = sliced_udf(
        lambda t: {"bits": _compute_fingerprints(t, shingle_words)}, "bits bigint"
    )
    return fingerprint_udf(clean_text_col(text))["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest key in the row's connected component. Texts without words are linked like any others.
    All rows are preserved, including duplicates. Null keys are ignored when taking the minimum, so
    the id is null only if all keys in the component are null. Other columns are ignored.
    """
    fingerprints = docs.select(
        quoted_col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    grouped = many_to_one_join(
        fingerprints,
        _group_fingerprints(fingerprints, max_distance),
        "fingerprint",
        "left",
    )
    component_id = coalesce("first", "key").alias("component_id")
    return grouped.select(col("key").alias(key), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row, with all its columns, per ``near_duplicate_groups`` group.

    The row with the smallest key is kept, nulls last. Ties are broken by a hash of the text, and
    any remaining ties arbitrarily. ``docs`` is read more than once.
    """
    row_key = struct(
        quoted_col(key).isNull().alias("is_null"),
        quoted_col(key).alias("id"),
        xxhash64(quoted_col(text)).alias("text_hash"),
    )
    fingerprints = docs.select(
        row_key.alias("key"), simhash(text, shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    grouped = many_to_one_join(
        fingerprints, _group_fingerprints(fingerprints, max_distance), "fingerprint"
    )
    key_counts = grouped.groupBy(
        "key", (col("key") == col("first")).alias("wins")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("wins") | (col("count") > 1)))

    join_key = unique_column_name(docs, "_identity")
    keyed_docs = docs.withColumn(join_key, row_key)
    duplicate_keys = duplicate_keys.select(col("key").alias(join_key), "wins")
    deduplicated = keyed_docs.join(
        duplicate_keys.select(join_key), join_key, "left_anti"
    )
    tied_keys = duplicate_keys.filter("wins").select(join_key)
    if not tied_keys.isEmpty():
        tied_docs = keyed_docs.join(tied_keys, join_key, "left_semi")
        deduplicated = deduplicated.union(tied_docs.dropDuplicates([join_key]))
    return deduplicated.drop(join_key)


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's smallest key, ``first``.

    Identical fingerprints are combined map-side before any shuffle, so the search sees each once.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, got {max_distance}")
    aggregated = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("own"), count("*").alias("rows")
    )
    nodes = materialize(aggregated)
    edges = hamming_links(nodes, max_distance, choose_segments(nodes, max_distance))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = nodes.join(components, "fingerprint", "left")
    members = members.filter(col("label").isNotNull() | (col("rows") > 1))
    members = materialize(members.withColumn("label", coalesce("label", "fingerprint")))
    min_keys = materialize(members.groupBy("label").agg(F.min("own").alias("first")))
    return materialize(
        many_to_one_join(members, min_keys, "label").select("fingerprint", "first")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    buffer, starts, ends, offsets = _build_shingles(Words(texts), shingle_words)
    doc_indices = segment_ids(offsets)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = [
            buffer[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        batch_docs, doc_starts = np.unique(doc_indices[batch], return_index=True)
        # Sum four 16-bit counters per uint64. Batches are too small to overflow them.
        lanes = bits.astype(np.uint16).view(np.uint64)
        bit_counts[batch_docs] += np.add.reduceat(lanes, doc_starts).view(np.uint16)
    return np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)


def _build_shingles(
    words: Words, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined words, shingle start and end bytes, and per-text shingle offsets."""
    data = np.frombuffer(words.data.lower(), np.uint8).copy()
    keep_mask = words.flags(NON_SPACE).copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    byte_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    n_words = np.diff(words.offsets)
    shingle_sizes = np.minimum(n_words, shingle_words)
    offsets = sizes_to_offsets(n_words - shingle_sizes + (n_words > 0))
    doc_indices = segment_ids(offsets)
    first_words = np.arange(offsets[-1]) + (words.offsets - offsets)[doc_indices]
    ends = byte_offsets[first_words + shingle_sizes[doc_indices]] - 1
    return data[keep_mask].tobytes(), byte_offsets[first_words], ends, offsets
