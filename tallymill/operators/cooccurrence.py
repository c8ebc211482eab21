"""Exact top-k co-occurring items per item, ranked by shared groups, with no cap on group size.

A self-join on the group would shuffle a row for every pair of its items. Instead:

* Each item is joined to the item lists of its groups. These are counted within one task, which
  emits only the top k partners. Lists are varint-encoded for the shuffle, and long ones are chunked.
* Hot items with too many list entries for one task fall back to a distributed aggregation.
* The largest groups, such as bots that rated the whole catalogue, are encoded in a per-item bitmask,
  and intersecting two masks gives the number shared. Items with equal masks form an equivalence
  class, and only a few representatives of each class are compared. A cost estimate determines how
  many groups get a bit. Large groups with little overlap do not benefit, and remain as lists.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_repeat,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymill.arguments import require_positive
from tallymill.operators.blocks import first_k_per_group_mask, rebatch_by_key
from tallymill.operators.ordering import number_rows
from tallymill.operators.packed_lists import encode_varints, decode_varints
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import HOT_KEY_ROWS
from tallymill.plans.shaping import task_count_for_rows
from tallymill.plans.skew import many_to_many_join, many_to_one_join

# A group is a bitmask candidate if its item list would have more chunks than this.
_BITMASK_THRESHOLD_CHUNKS = 4

# Approximate cost of counting a pair by distributed aggregation, relative to within a task.
_AGGREGATE_COST = 20

# This many entries of an encoded list cost about as much to process as one row.
_ENTRIES_PER_ROW = 20

_WORD_BITS = 64


def top_cooccurring_items(
    df: DataFrame, group: str, item: str, k: int, size: str | None = None
) -> DataFrame:
    """Return the top k co-occurring items for each integer ``item``.

    Each row has the ``item``, its ``partner``, the rank ``place`` and the number of ``shared``
    groups. Duplicate (group, item) rows count once. Ties go to the smaller partner id, and pairs
    with no shared group are omitted.

    ``size`` optionally names a column holding an upper bound on the group's item count, or null if
    unknown. Size estimation is skipped for groups that this bound shows to be small.
    """
    require_positive(k=k)
    link_cols = col(group).alias("group"), col(item).cast("long").alias("item")
    links = df.select(*link_cols).dropna()
    possibly_large = (
        df
        if size is None
        else df.filter(isnull(size) | (col(size) > _max_chunk_size(df)))
    )
    long_groups = _find_large_groups(possibly_large.select(*link_cols).dropna())
    bitmask_groups, width = _select_bitmask_groups(links, long_groups, k)
    if width:
        tagged = many_to_one_join(links, bitmask_groups, "group", "left")
        bitmask_links = tagged.filter(isnotnull("bit"))
        list_links = tagged.filter(isnull("bit"))
        masks = materialize(_build_item_masks(bitmask_links, width))
        links_with_masks = many_to_one_join(
            list_links.drop("bit"), masks, "item", "left"
        )
        counts = (
            _count_cooccurrences(links_with_masks, long_groups, k, width)
            .unionByName(_top_pairs_by_mask(bitmask_links, masks, k))
            .groupBy("item", "partner")
            .agg(F.max("shared").alias("shared"))
        )
    else:
        counts = _count_cooccurrences(links, long_groups, k)
    top_pairs = top_k_per_group(counts, "item", [desc("shared"), "partner"], k)
    return top_pairs.withColumnRenamed("item", item)


def _max_chunk_size(links: DataFrame) -> int:
    """Return the maximum list length for which all pairs fit in one task."""
    return math.isqrt(HOT_KEY_ROWS.get(links.sparkSession))


def _max_entries_per_item(links: DataFrame) -> int:
    """Return the maximum number of list entries per item that can be counted in one task."""
    return _ENTRIES_PER_ROW * HOT_KEY_ROWS.get(links.sparkSession)


def _sizes(links: DataFrame) -> DataFrame:
    """Estimate group sizes. They only select the execution strategy, so need not be exact."""
    return links.groupBy("group").agg(approx_count_distinct("item", 0.2).alias("size"))


def _find_large_groups(links: DataFrame) -> DataFrame:
    return materialize(_sizes(links).filter(col("size") > _max_chunk_size(links)))


def _select_bitmask_groups(
    links: DataFrame, long_groups: DataFrame, k: int
) -> tuple[DataFrame | None, int]:
    """Return the groups assigned a ``bit``, and the mask width in 64-bit words.

    Compares the estimated cost of encoding no groups and of encoding the largest 1, 2, 4, 8...
    """
    eligible = long_groups.filter(
        col("size") > _BITMASK_THRESHOLD_CHUNKS * _max_chunk_size(links)
    )
    if eligible.isEmpty():
        return None, 0
    ranked = number_rows(eligible, [desc("size"), "group"], "rank")
    ranked = materialize(ranked.withColumn("tier", ceil(log2("rank"))))
    needs_aggregate = col("size") > _max_entries_per_item(links)
    pair_cost = F.sum(
        when(needs_aggregate, _AGGREGATE_COST).otherwise(1) * col("size") ** 2
    )
    tiers = (
        ranked.groupBy("tier").agg(F.max("rank"), pair_cost).orderBy("tier").collect()
    )

    # Two items count as one equivalence class if the XOR of their group hashes is equal.
    members = (
        many_to_one_join(links, ranked, "group")
        .select("item", "rank", "tier")
        .distinct()
    )
    hashes = {
        f"up_to_{t}": when(col("tier") <= t, xxhash64("rank")) for t, _, _ in tiers
    }
    signatures = members.groupBy("item").agg(
        *(bit_xor(h).alias(name) for name, h in hashes.items())
    )
    class_counts = signatures.agg(
        *map(approx_count_distinct, signatures.columns[1:])
    ).first()
    total_cost = _sizes(links).agg(pair_cost).first()[0]

    candidates, masked_cost = [(total_cost, 0, 0)], 0
    for (_, num_groups, tier_cost), num_classes in zip(
        tiers, class_counts, strict=True
    ):
        width = math.ceil(num_groups / _WORD_BITS)
        masked_cost = masked_cost + tier_cost
        representative_cost = min(
            masked_cost, num_groups * ((k + 1) * num_classes) ** 2
        )
        candidates.append(
            (
                representative_cost + (1 + width) * (total_cost - masked_cost),
                num_groups,
                width,
            )
        )
    _, num_groups, width = min(candidates)
    selected = ranked.filter(col("rank") <= num_groups)
    return selected.select("group", (col("rank") - 1).cast("int").alias("bit")), width


def _build_item_masks(bitmask_links: DataFrame, width: int) -> DataFrame:
    """Build a group membership ``mask`` for each item that belongs to a bitmask group."""
    word = floor(col("bit") / _WORD_BITS).cast("int").alias("word")
    bits = bit_or(expr(f"shiftleft(1L, bit % {_WORD_BITS})")).alias("bits")
    bits_by_word = map_from_entries(collect_list(struct("word", "bits"))).alias("words")
    items = (
        bitmask_links.groupBy("item", word).agg(bits).groupBy("item").agg(bits_by_word)
    )
    positions = sequence(lit(0), lit(width - 1))
    mask = transform(positions, lambda i: coalesce(col("words")[i], lit(0)))
    return items.select("item", mask.alias("mask"))


def _top_pairs_by_mask(bitmask_links: DataFrame, masks: DataFrame, k: int) -> DataFrame:
    """Return each item's top partners, counting only the bitmask groups.

    Any other partner that co-occurs only in bitmask groups ranks below these. Within a class of
    equal masks the k + 1 smallest ids outrank the rest, so only those representatives are compared.
    Each item is then paired with its class's first representative and that item's partners.
    """
    representatives = materialize(top_k_per_group(masks, "mask", ["item"], k + 1))
    first_per_class = representatives.filter(col("place") == 1).select("item", "mask")
    rep_links = many_to_one_join(
        bitmask_links.select("group", "item"), representatives.select("item"), "item"
    )
    rep_links = materialize(rep_links.distinct())
    counts = _count_cooccurrences(rep_links, _find_large_groups(rep_links), k)
    top_pairs = top_k_per_group(counts, "item", [desc("shared"), "partner"], k)
    same_class = first_per_class.select(
        "mask", col("item").alias("partner"), _count_shared_bits("mask", "mask")
    )
    class_partners = (
        top_pairs.join(first_per_class, "item")
        .select("mask", "partner", "shared")
        .union(same_class)
    )
    pairs = many_to_one_join(masks, materialize(class_partners), "mask").drop("mask")
    return pairs.filter(col("item") != col("partner"))


def _count_cooccurrences(
    links: DataFrame, long_groups: DataFrame, k: int, width: int = 0
) -> DataFrame:
    """Return exact counts for at least each item's top k partners within its groups.

    If ``width`` is non-zero, ``links`` has a nullable ``mask`` of that many words, and shared bits
    are added to the counts.
    """
    max_entries = _max_entries_per_item(links) // min(1 + width, _ENTRIES_PER_ROW)
    lists = _lists(links, long_groups, width)
    # Chunks are on both sides of a join, so materialize them separately from the many unsplit lists.
    unsplit = lists.filter(isnull("size"))
    chunks = materialize(lists.filter(isnotnull("size")))
    chunk_items = _explode_members(chunks, "item", width).select(
        "group", "item", "item_mask"
    )
    joined_chunks = many_to_many_join(chunk_items, chunks, "group")
    item_lists = (
        _explode_members(unsplit, "item", width)
        .unionByName(joined_chunks)
        .drop("group", "size")
    )

    entries = coalesce("size", F.size("partners"))
    item_entries = lists.select(
        explode("partners").alias("item"), entries.alias("entries")
    )
    volumes = item_entries.groupBy("item").agg(
        F.count("*").alias("lists"), F.sum("entries").alias("volume")
    )
    load = col("lists") + (1 + width) * col("volume") / _ENTRIES_PER_ROW
    observation = Observation()
    volumes = volumes.observe(observation, F.sum(load).alias("load")).drop("lists")
    hot_items = materialize(volumes.filter(col("volume") > max_entries))
    num_partitions = task_count_for_rows(
        links.sparkSession, observation.get["load"] or 0
    )
    item_lists = many_to_one_join(item_lists, hot_items, "item", "left")
    counts = _count_in_partitions(
        item_lists.filter(isnull("volume")), k, width, num_partitions
    )
    return counts.unionByName(
        _count_by_aggregate(item_lists.filter(isnotnull("volume")), width)
    )


def _lists(links: DataFrame, long_groups: DataFrame, width: int) -> DataFrame:
    """Collect each group's distinct items as ``partners`` and ``packed``, with flattened ``masks``.

    A large group has one row per chunk, each with the ``size`` of the whole group. For other groups
    ``size`` is null.
    """
    chunk_id = pmod(F.hash("item"), ceil(col("size") / _max_chunk_size(links)))
    zero_mask = array_repeat(lit(0).cast("long"), width)
    member = (
        struct("item", coalesce("mask", zero_mask).alias("mask")) if width else "item"
    )
    columns = (
        ("members.item", flatten("members.mask")) if width else ("members", zero_mask)
    )
    lists = (
        many_to_one_join(links, long_groups, "group", "left")
        .groupBy("group", "size", chunk_id)
        .agg(sort_array(collect_set(member)).alias("members"))
        .select("group", "size", *columns)
        .toDF("group", "size", "partners", "masks")
    )
    return materialize(lists.withColumn("packed", encode_varints("partners")))


def _explode_members(lists: DataFrame, name: str, width: int) -> DataFrame:
    """Explode each list to one row per item, adding the columns ``name`` and ``<name>_mask``."""
    members = lists.select("*", posexplode("partners").alias("_at", name))
    mask = F.slice("masks", col("_at") * width + 1, width)
    return members.withColumn(f"{name}_mask", mask).drop("_at")


def _count_by_aggregate(visits: DataFrame, width: int) -> DataFrame:
    pairs = _explode_members(visits, "partner", width).filter(
        col("item") != col("partner")
    )
    shared_bits = F.max(_count_shared_bits("item_mask", "partner_mask")) if width else 0
    return pairs.groupBy("item", "partner").agg(
        (F.count("*") + shared_bits).alias("shared")
    )


def _count_shared_bits(mask: str, other_mask: str) -> Column:
    counts = zip_with(mask, other_mask, lambda a, b: bit_count(a.bitwiseAND(b)))
    return aggregate(counts, lit(0), lambda total, count: total + count)


def _count_in_partitions(
    visits: DataFrame, k: int, width: int, tasks: int
) -> DataFrame:
    get_top_pairs = partial(_top_pairs_in_batch, k=k)
    return (
        visits.select("item", "packed", *(["item_mask", "masks"] if width else []))
        .repartition(tasks, "item")
        .sortWithinPartitions("item")
        .mapInArrow(
            lambda batches: map(get_top_pairs, rebatch_by_key(batches, "item")),
            "item long, partner long, shared long",
        )
    )


def _top_pairs_in_batch(visits: pa.Table, k: int) -> pa.RecordBatch:
    """Return the top k partners per item. The batch must hold every list for each of its items."""
    partner_ids, lengths = decode_varints(visits["packed"])
    items, item_masks, item_codes = _dictionary_encode(
        visits["item"].to_numpy(), visits, "item_mask"
    )
    partners, partner_masks, partner_codes = _dictionary_encode(
        partner_ids, visits, "masks"
    )

    pair_codes = item_codes.repeat(lengths) * len(partners) + partner_codes
    pairs, counts = np.unique(pair_codes, return_counts=True)
    item, partner = np.divmod(pairs, len(partners))
    for item_word, partner_word in zip(item_masks.T, partner_masks.T, strict=True):
        counts += np.bitwise_count(item_word[item] & partner_word[partner])

    # Pairs are already sorted by item and partner, so a stable sort breaks ties by partner id.
    order = np.argsort(item * (counts.max() + 1) - counts, kind="stable")
    order = order[(items[item] != partners[partner])[order]]
    top = order[first_k_per_group_mask(item[order], k)]
    return pa.record_batch(
        {
            "item": items[item[top]],
            "partner": partners[partner[top]],
            "shared": counts[top],
        }
    )


def _dictionary_encode(
    ids: np.ndarray, visits: pa.Table, mask_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique ids, their masks, and each input's index into the unique ids."""
    unique_ids, codes = np.unique(ids, return_inverse=True)
    if mask_col not in visits.column_names:
        return unique_ids, np.empty((len(unique_ids), 0), np.uint64), codes
    words = visits[mask_col].combine_chunks().flatten().to_numpy().view(np.uint64)
    masks = np.empty((len(unique_ids), len(words) // len(codes)), np.uint64)
    masks[codes] = words.reshape(len(codes), masks.shape[1])
    return unique_ids, masks, codes
