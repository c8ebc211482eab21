"""Jobs for movie and rating files.

Each line is a movie (``movie_id::title::genres``) or a rating (``user::movie_id::rating::time``).
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tallymill.arguments import require_positive
from tallymill.jobs.run import JobRun, write_table
from tallymill.operators.aggregates import count_and_sum, partial_sums, tag_count
from tallymill.operators.joins import join_totals, deduplicate_lookup
from tallymill.operators.ordering import sort_by_key
from tallymill.operators.ranking import reverse_ranking, rank_by_avg_rating
from tallymill.plans.scratch import checkpoint, materialize
from tallymill.sources.layouts import FILM, GENRE_SEP, MOVIE_AS_TEXT
from tallymill.sources.outputs import read_tuples, write_key_value, write_tuples

# Default genre for leaderboards.
FEATURED_GENRE = "Fantasy"

RATING_TOTALS_SCHEMA = "movie_id bigint, n bigint, rating_sum bigint"


def genre_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count movies per genre.

    Writes ``genre<TAB>movies`` sorted by genre. Lines without exactly three fields are skipped.
    """
    layout = replace(MOVIE_AS_TEXT, exact=True, skip_miscounted=True)
    with JobRun(spark, [source], output):
        counts = materialize(count_genres(layout.read(spark, source)))
        write_key_value(sort_by_key(counts, "genre"), output, "genre", "movies")
    return counts


def genre_count_tuples(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Count movies per genre and write ``(genre,movies)`` lines to a new directory.

    Extra fields are allowed. Lines with fewer than three fields are rejected.
    """
    template = "({genre},{movies})"
    with JobRun(spark, [source], output, strict, replace=False) as run:
        write_tuples(
            count_genres(run.accept(MOVIE_AS_TEXT.read(spark, source))),
            output,
            template,
        )
    return read_tuples(spark, output, template, "genre string, movies bigint")


def top_movies(
    spark: SparkSession,
    source: str,
    output: str,
    k: int,
    *,
    genre: str = FEATURED_GENRE,
    strict: bool = False,
) -> DataFrame:
    """Find the k top-rated movies of a genre in a directory of movie and rating records.

    Writes ``title<TAB>avg_rating`` in reverse rank order. The genre is matched as a substring, and
    unrated movies are ranked with a rating of 0. If an id has several titles, the maximum is used.
    """
    require_positive(k=k)
    layout = replace(FILM, skip_miscounted=True)
    with JobRun(spark, [source], output, strict) as run:
        matches_genre = col("genres").contains(genre)
        parsed_df = layout.read(spark, source)
        filtered_df = parsed_df.filter(
            matches_genre | isnotnull("rating") | isnotnull("reason")
        )
        # Ratings have a null title, so they aggregate separately from each movie's title rows.
        records = run.combine(
            filtered_df, ["movie_id", "title"], *count_and_sum("rating")
        )
        candidates = deduplicate_lookup(
            records.filter(isnotnull("title")), "movie_id", "title"
        )
        totals = records.filter(isnull("title")).drop("title")
        movie_ratings = join_totals(candidates, totals, "movie_id", "rating").drop("n")
        top_k_df = checkpoint(rank_by_avg_rating(movie_ratings, "movie_id", k))
        write_key_value(reverse_ranking(top_k_df), output, "title", "avg_rating")
    return top_k_df


def load_films(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Route input lines by field count into the ``movies`` and ``ratings`` Parquet tables."""
    with JobRun(spark, [source], output, strict) as run:
        records = run.accept(FILM.read(spark, source))
        movies = write_table(FILM.records_of(records, "movie"), f"{output}/movies")
        return movies, write_table(
            FILM.records_of(records, "rating"), f"{output}/ratings"
        )


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and ``rating_sum`` for each movie."""
    return partial_sums(
        ratings.dropna(subset=["movie_id", "rating"]), "movie_id", "rating"
    )


def count_genres(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each ``genre`` in ``movies``."""
    return tag_count(movies, "genres", GENRE_SEP, "genre", "movies")
