"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which is not the case when one is an aggregate. It also measures skew in input bytes, so
it misses keys that fan out. These joins detect hot keys themselves and salt each one across a grid
of left and right buckets. Other keys are unaffected.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
)

from tallymill.arguments import Names, as_names
from tallymill.plans.scratch import materialize
from tallymill.plans.settings import HOT_KEY_ROWS
from tallymill.plans.shaping import fits_broadcast, task_slots

# Salt columns that identify a row's cell in its key's grid. Used as two additional join keys.
LEFT_PART, RIGHT_PART = GRID = ["_left_part", "_right_part"]

# Any key outside the top (4 x tasks) accounts for less than a quarter of the average task load.
_KEYS_PER_SLOT = 4

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 200

# Maximum fan-out allowed in a broadcast join.
_MAX_BROADCAST_ROWS_PER_KEY = 32


def sample_for_skew(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a materialized sample and the total row count, computed in a single pass.

    The sample can be passed as ``probe`` to detect hot keys in any columns.
    """
    observation = Observation()
    observed = df.observe(observation, count("*").alias("rows"))
    sample = materialize(observed.sample(_skew_sample_fraction(df), seed=0))
    return sample, observation.get["rows"]


def find_hot_keys(
    df: DataFrame, keys: Names, probe: DataFrame | None = None
) -> DataFrame | None:
    """Return the hot keys and their salt bucket counts (``_ways``), or None if there are none.

    The result is a local table with at most four rows per task slot, so it can be broadcast.
    Key counts are estimates, but they only affect partitioning, never correctness. If a ``probe``
    from ``sample_for_skew`` is given, counts are estimated from it and ``df`` is not scanned.
    """
    keys = as_names(keys)
    fraction = _skew_sample_fraction(df)
    probe = (
        df.select(*keys).sample(fraction, seed=0)
        if probe is None
        else probe.select(*keys)
    )
    counts = probe.groupBy(*probe.columns).agg(count("*").alias("_rows"))
    return _collect_hot_keys(counts, col("_rows") / fraction)


def split_hot_keys(
    df: DataFrame, keys: Names, probe: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows with non-hot keys and rows with hot keys, in that order."""
    hot_keys = find_hot_keys(df, keys, probe)
    if hot_keys is None:
        return df, df.limit(0)
    is_hot = [df[key].eqNullSafe(hot_keys[key]) for key in as_names(keys)]
    return tuple(
        df.join(broadcast(hot_keys), is_hot, how) for how in ("left_anti", "left_semi")
    )


def build_lookup_salt_grid(
    df: DataFrame, on: Names, probe: DataFrame | None = None
) -> DataFrame | None:
    """Build a grid that salts the hot keys of ``df`` and replicates the lookup to each bucket."""
    hot_keys = find_hot_keys(df, on, probe)
    if hot_keys is None:
        return None
    return hot_keys.withColumns({"left_ways": col("_ways"), "right_ways": lit(1)})


def salt_left(df: DataFrame, grid: DataFrame, on: Names) -> DataFrame:
    """Assign each row one left salt and replicate it across all right salts for its key."""
    return _add_salt(df, grid, as_names(on), "left", "right")


def salt_right(df: DataFrame, grid: DataFrame, on: Names) -> DataFrame:
    """Assign each row one right salt and replicate it across all left salts for its key."""
    return _add_salt(df, grid, as_names(on), "right", "left")


def many_to_one_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "inner",
    merge: bool = False,
    tasks: int | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup with few rows per key (``inner`` or ``left`` only).

    A lookup within Spark's broadcast threshold is broadcast and needs no salting, unless ``merge``
    forces a sort-merge join. ``tasks`` sets the partition count for a shuffle join. Detecting hot
    keys takes an extra scan of ``df``, unless a sample is passed as ``probe``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    on = as_names(on)
    if not merge and fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)
    if not merge and how == "left":
        lookup = prefilter_lookup(lookup, df, on)
    grid = build_lookup_salt_grid(df, on, probe)
    if grid is not None:
        df = salt_left(df, grid, on)
        lookup = salt_right(lookup, grid, on)
        on = on + GRID
    if tasks is not None:
        df = df.repartition(tasks, *on)
        lookup = lookup.repartition(tasks, *on)
    return df.join(lookup.hint("merge") if merge else lookup, on, how).drop(*GRID)


def many_to_many_join(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    A side within the broadcast threshold with few rows per key is broadcast to avoid a shuffle.
    Otherwise both sides are scanned twice, first to detect hot keys by join output size. Each hot
    key's salt grid is proportional to its left and right row counts, which minimizes replication.
    """
    on = as_names(on)
    if _should_broadcast(right, on):
        return left.join(broadcast(right), on)
    if _should_broadcast(left, on):
        return broadcast(left).join(right, on)
    left_rows, right_rows = (
        greatest(side, lit(1)).cast("double") for side in ("left_rows", "right_rows")
    )
    hot_keys = _collect_hot_keys(key_counts(left, right, on), left_rows * right_rows)
    if hot_keys is None:
        return left.join(right, on)

    buckets = col("_ways")
    left_buckets = least(buckets, ceil(sqrt(buckets * left_rows / right_rows)))
    grid = hot_keys.withColumns(
        {"left_ways": left_buckets, "right_ways": ceil(buckets / left_buckets)}
    )
    # An explicit partition count stops AQE from coalescing small inputs that fan out.
    slots = task_slots(left.sparkSession)
    keys = on + GRID
    left = salt_left(left, grid, on).repartition(slots, *keys)
    right = salt_right(right, grid, on).repartition(slots, *keys)
    return left.join(right, keys).drop(*GRID)


def prefilter_lookup(lookup: DataFrame, df: DataFrame, on: Names) -> DataFrame:
    """Filter a large lookup to the join keys of a small DataFrame before a left join.

    Spark cannot broadcast the preserved side of an outer join and would shuffle the whole lookup.
    """
    if fits_broadcast(lookup) or not fits_broadcast(df):
        return lookup
    on = as_names(on)
    return lookup.join(broadcast(df.select(*on).distinct()), on, "left_semi")


def key_counts(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Count the rows per join key on each side, as ``left_rows`` and ``right_rows``."""
    on = as_names(on)
    sides = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    return sides.groupBy(*on).agg(
        count_if("_is_left").alias("left_rows"),
        count_if(~col("_is_left")).alias("right_rows"),
    )


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns Spark can hash, excluding those that contain maps or variants."""
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _skew_sample_fraction(df: DataFrame) -> float:
    return min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / HOT_KEY_ROWS.get(df.sparkSession))


def _should_broadcast(df: DataFrame, on: list[str]) -> bool:
    counts = df.groupBy(*on).agg(count("*").alias("_rows"))
    return (
        fits_broadcast(df)
        and counts.filter(col("_rows") > _MAX_BROADCAST_ROWS_PER_KEY).isEmpty()
    )


def _collect_hot_keys(counts: DataFrame, num_rows: Column) -> DataFrame | None:
    """Collect hot keys to the driver so both join sides and all retries see the same set."""
    spark = counts.sparkSession
    threshold = HOT_KEY_ROWS.get(spark)
    slots = task_slots(spark)
    buckets = least(ceil(num_rows / threshold), lit(_KEYS_PER_SLOT * slots))
    hot_keys = (
        counts.filter(num_rows > threshold)
        .orderBy(num_rows.desc())
        .limit(_KEYS_PER_SLOT * slots)
    )
    collected = hot_keys.withColumn("_ways", buckets).toArrow()
    return spark.createDataFrame(collected) if collected.num_rows else None


def _add_salt(
    df: DataFrame, grid: DataFrame, on: list[str], side: str, other_side: str
) -> DataFrame:
    grid = grid.select(
        *(col(key).alias(f"_hot_{key}") for key in on),
        col(f"{side}_ways").cast("int").alias("_parts"),
        col(f"{other_side}_ways").cast("int").alias("_copies"),
    )
    is_hot = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in on]
    buckets, replicas = (coalesce(name, lit(1)) for name in ("_parts", "_copies"))
    # Adding the partition ID spreads duplicate rows while keeping the salt stable across retries.
    salt = (
        pmod(F.hash(*hashable_columns(df)), buckets) + spark_partition_id()
    ) % buckets
    salted = df.join(broadcast(grid), is_hot, "left").withColumn(f"_{side}_part", salt)
    return salted.select(
        *df.columns,
        f"_{side}_part",
        explode(sequence(lit(0), replicas - 1)).alias(f"_{other_side}_part"),
    )
