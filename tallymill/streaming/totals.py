"""Streaming aggregations. Rows are pre-aggregated before the shuffle, so hot keys are cheap."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tallymill.jobs import trips
from tallymill.jobs.films import FEATURED_GENRE, RATING_TOTALS_SCHEMA, rating_totals
from tallymill.jobs.run import REJECTED_DIR
from tallymill.jobs.words import COUNTS_SCHEMA
from tallymill.operators.aggregates import group_mean, word_count
from tallymill.operators.joins import join_totals
from tallymill.operators.matrix import matrix_add
from tallymill.operators.ranking import rank_by_avg_rating
from tallymill.operators.relational import filter_contains
from tallymill.plans.scratch import computed, materialize
from tallymill.sources import tables
from tallymill.sources.records import aggregate_with_errors, split_valid_and_errors
from tallymill.sources.text import load_lines
from tallymill.sources.versioned import KeyedTable, VersionedTable
from tallymill.streaming.feed import (
    AVAILABLE_NOW,
    Feed,
    Pace,
    start_foreach_batch,
    start_upserts,
)


def stream_word_counts(
    spark: SparkSession, source: str, output: str, *, pace: Pace = AVAILABLE_NOW
) -> Feed:
    """Maintain running word counts over a stream of text files."""
    table = KeyedTable(spark, output, COUNTS_SCHEMA, "word")
    counts_df = word_count(load_lines(pace.reader(spark), source), "line")
    return Feed([start_upserts(counts_df, table, pace)], table)


def stream_weekday_trips(
    spark: SparkSession, source: str, output: str, *, pace: Pace = AVAILABLE_NOW
) -> Feed:
    """Maintain totals per region and weekday over a Parquet stream of trip reports.

    Invalid reports are quarantined in the same pass, each with its ``reason``.
    """
    table = KeyedTable(spark, output, trips.TOTALS_SCHEMA, trips.KEYS)
    rejected_table = VersionedTable(
        spark, f"{output}/{REJECTED_DIR}", f"{tables.DAILY_TRIPS_SCHEMA}, reason string"
    )
    reports_df = pace.reader(spark).schema(tables.DAILY_TRIPS_SCHEMA).parquet(source)

    def write_batch(validated_df: DataFrame, version: int) -> None:
        error_cols = [*reports_df.columns, "reason"]
        agg_df = aggregate_with_errors(
            validated_df, trips.region_weekday_keys(), trips.sum_measures(), error_cols
        )
        with computed(agg_df) as agg_df:
            increments_df, invalid_df = split_valid_and_errors(agg_df)
            rejected_table.append(invalid_df, version)
            table.upsert(table.plus(increments_df), version)

    return Feed(
        [
            start_foreach_batch(
                trips.validate_reports(reports_df), table, write_batch, pace
            )
        ],
        table,
        rejected_table,
    )


def stream_matrix_sum(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    matrices: list[str] | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> Feed:
    """Maintain a running element-wise sum over a Parquet stream of matrix entries.

    ``matrices`` optionally restricts the sum to the named matrices.
    """
    table = KeyedTable(spark, output, "i bigint, j bigint, v bigint", ["i", "j"])
    entries_df = pace.reader(spark).schema(tables.MATRIX_CELLS_SCHEMA).parquet(source)
    if matrices is not None:
        entries_df = entries_df.filter(col("matrix_name").isin(matrices))
    return Feed([start_upserts(matrix_add(entries_df), table, pace)], table)


def stream_daily_ratings(
    spark: SparkSession, source: str, output: str, *, pace: Pace = AVAILABLE_NOW
) -> Feed:
    """Maintain each movie's daily rating count and mean over a Parquet stream of ratings.

    Events are deduplicated however far apart they arrive, and late events update the day they
    occurred on. The trade-off is that every distinct event stays in the state store.
    """
    keys = ["movie_id", "rating_day"]
    schema = "movie_id bigint, rating_day date, n bigint, avg_rating double"
    table = KeyedTable(spark, output, schema, keys)
    ratings_df = pace.reader(spark).schema(tables.RATINGS_SCHEMA).parquet(source)
    valid_df = ratings_df.dropna(subset=["movie_id", "rating", "rated_at"])
    deduplicated_df = valid_df.mapInArrow(
        _deduplicate_locally, valid_df.schema
    ).dropDuplicates()
    daily_df = group_mean(
        deduplicated_df.withColumn("rating_day", to_date("rated_at")), keys, "rating"
    )
    return Feed([start_upserts(daily_df, table, pace)], table)


def stream_top_movies(
    spark: SparkSession,
    source: str,
    movies: str,
    output: str,
    *,
    k: int = 10,
    genre: str = FEATURED_GENRE,
    pace: Pace = AVAILABLE_NOW,
) -> Feed:
    """Maintain a leaderboard of a genre's k top-rated movies over a Parquet stream of ratings.

    Totals are stored for every movie in the genre, so one that leaves the top k can re-enter it.
    """
    totals_table = KeyedTable(
        spark, f"{output}/_totals", RATING_TOTALS_SCHEMA, "movie_id"
    )
    schema = "place int, movie_id bigint, title string, n bigint, avg_rating double"
    leaderboard = VersionedTable(spark, output, schema)
    movies_df = spark.read.parquet(movies)
    candidates_df = materialize(
        filter_contains(movies_df, "genres", genre)["movie_id", "title"]
    )

    def write_leaderboard(version: int) -> None:
        rated_df = join_totals(candidates_df, totals_table.read(), "movie_id", "rating")
        leaderboard.replace(rank_by_avg_rating(rated_df, "movie_id", k), version)

    def write_batch(updates_df: DataFrame, version: int) -> None:
        # Spark commits a micro-batch's state only if all its rows are consumed; a join may skip some.
        with computed(updates_df) as updates_df:
            totals_table.upsert(
                updates_df.join(candidates_df, "movie_id", "left_semi"), version
            )
        write_leaderboard(version)

    write_leaderboard(0)
    ratings_df = pace.reader(spark).schema(tables.RATINGS_SCHEMA).parquet(source)
    return Feed(
        [
            start_foreach_batch(
                rating_totals(ratings_df), leaderboard, write_batch, pace, "update"
            )
        ],
        leaderboard,
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming ``dropDuplicates`` would otherwise shuffle every copy of a row to the same task.
    """
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()
