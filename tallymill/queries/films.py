"""Queries on movies, their genres and their ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
)

from tallymill.functions.numbers import round_half_up
from tallymill.functions.text import tokenize
from tallymill.jobs import deliveries, sorting
from tallymill.jobs import films as jobs
from tallymill.operators.aggregates import distinct_rows, group_mean, partial_sums
from tallymill.operators.cooccurrence import top_cooccurring_items
from tallymill.operators.joins import inner_join, join_aggregate
from tallymill.operators.ranking import rank_by_avg_rating, top_k_per_group, top_rated
from tallymill.operators.recommend import recommend
from tallymill.operators.relational import explode_field
from tallymill.operators.sketches import distinct_estimate
from tallymill.plans.shaping import task_count_for_rows
from tallymill.plans.skew import many_to_one_join, split_hot_keys
from tallymill.queries.inputs import new_output_path, restore_text_folder
from tallymill.sources.layouts import GENRE_SEP
from tallymill.sources.tables import read_table, table_path, table_pattern
from tallymill.streaming import totals


def genre_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre in the movie file."""
    return jobs.genre_counts(
        spark, _restore_movie_file(spark, data_dir), new_output_path(spark)
    )


def genre_count_tuples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre, allowing extra input fields, and include each row's output tuple."""
    return jobs.genre_count_tuples(
        spark, _restore_movie_file(spark, data_dir), new_output_path(spark)
    )


def top_fantasy_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten Fantasy movies by mean rating from the film files."""
    return jobs.top_movies(
        spark, restore_text_folder(spark, data_dir, "films"), new_output_path(spark), 10
    )


def load_film_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie and rating tables from the film files and return their union."""
    source = restore_text_folder(spark, data_dir, "films")
    movies, ratings = jobs.load_films(spark, source, new_output_path(spark))
    return movies.select(lit("movie").alias("relation"), "*").unionByName(
        ratings.withColumn("relation", lit("rating")), allowMissingColumns=True
    )


def merge_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the film files into each movie's stored rating totals and return the result."""
    source = restore_text_folder(spark, data_dir, "films")
    history = table_path(data_dir, "ratings")
    return deliveries.merge_movie_means(
        spark, source, new_output_path(spark), history=history
    )


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten Fantasy movies by mean rating from the movies table."""
    movies, ratings = _load_movies_and_ratings(spark, data_dir)
    return top_rated(movies, ratings, "movie_id", "genres", jobs.FEATURED_GENRE, 10)


def top_movies_with_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating among those with at least 20 ratings."""
    movies, ratings = _load_movies_and_ratings(spark, data_dir)
    eligible = group_mean(ratings, "movie_id", "rating").filter(col("n") >= 20)
    return rank_by_avg_rating(
        movies.drop("genres").join(eligible, "movie_id"), "movie_id", 10
    )


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each genre in the movies table."""
    return jobs.count_genres(read_table(spark, data_dir, "movies"))


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre list into one row per genre, with its position in the list."""
    movies = read_table(spark, data_dir, "movies").filter(col("genres") != "")
    exploded = explode_field(movies, "genres", GENRE_SEP, "genre", position="pos")
    return exploded.select("movie_id", "pos", "genre", "title")


def movie_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with its rating count and mean rating, which is 0 if unrated."""
    return _load_rated_movies(spark, data_dir).drop("genres")


def titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to movie titles, dropping ratings with no matching movie."""
    movies, ratings = _load_movies_and_ratings(spark, data_dir)
    return inner_join(ratings, movies.drop("genres"), "movie_id")


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rating records, with the occurrence count of each in ``copies``."""
    return distinct_rows(read_table(spark, data_dir, "ratings"), copies="copies")


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings, numbered per movie from newest to oldest."""
    return sorting.rating_history(
        spark, table_path(data_dir, "ratings"), new_output_path(spark)
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating in each genre."""
    movie_genres = _explode_movie_genres(_load_rated_movies(spark, data_dir))
    top_movies = top_k_per_group(
        movie_genres, "genre", [desc("avg_rating"), "movie_id"], 10
    )
    return top_movies.withColumn("avg_rating", round_half_up("avg_rating", 1))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, rated movie count, rating count and mean rating per genre."""
    movies, ratings = _load_movies_and_ratings(spark, data_dir)
    movie_genres = _explode_movie_genres(
        movies.join(jobs.rating_totals(ratings), "movie_id", "left")
    )
    summary = movie_genres.groupBy("genre").agg(
        count("*").alias("movies"),
        count("n").alias("rated_movies"),
        F.sum("n").alias("n"),
        (F.sum("rating_sum") / F.sum("n")).alias("avg_rating"),
    )
    return summary.fillna(0, ["n", "avg_rating"])


def user_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequently rated genre, breaking ties by higher mean rating.

    Ratings are repartitioned by user into partitions of a fixed target size before aggregation.
    The few most active users are hot keys, so their ratings are pre-aggregated map-side instead.
    """
    movies, ratings = _load_movies_and_ratings(spark, data_dir)
    tasks = task_count_for_rows(spark, ratings.count())
    non_hot, hot = split_hot_keys(ratings.filter(isnotnull("user_id")), "user_id")
    by_user = _with_genres(non_hot, movies, tasks).repartition(tasks, "user_id")
    return _top_genre_per_user(by_user).union(
        _top_genre_per_user(_with_genres(hot, movies, tasks))
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rating count and approximate distinct user count per genre."""
    movies, ratings = _load_movies_and_ratings(spark, data_dir)
    enriched = _with_genres(
        ratings, movies, task_count_for_rows(spark, ratings.count())
    )
    return (
        _explode_rating_genres(enriched)
        .groupBy("genre")
        .agg(count("*").alias("n"), distinct_estimate("user_id").alias("users"))
    )


def movies_rated_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, find the five other movies with the most raters in common."""
    ratings = read_table(spark, data_dir, "ratings").filter(isnotnull("rating"))
    co_rated = top_cooccurring_items(ratings, "user_id", "movie_id", 5)
    return co_rated.withColumnsRenamed(
        {"partner": "other_movie_id", "shared": "shared_users"}
    )


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies each user has not rated, based on item co-occurrence."""
    return recommend(
        read_table(spark, data_dir, "ratings"), "user_id", "movie_id", "rating", 5
    )


def stream_top_fantasy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings and return the final Fantasy leaderboard."""
    source = table_pattern(data_dir, "ratings")
    movies_path = table_path(data_dir, "movies")
    return totals.stream_top_movies(
        spark, source, movies_path, new_output_path(spark)
    ).wait()


def stream_daily_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings and return each movie's daily count and mean after deduplication."""
    source = table_pattern(data_dir, "ratings")
    return totals.stream_daily_ratings(spark, source, new_output_path(spark)).wait()


def _restore_movie_file(spark: SparkSession, data_dir: str) -> str:
    return restore_text_folder(
        spark, data_dir, "films", col("file_name") == "movies.dat"
    )


def _load_movies_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")


def _load_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_aggregate(
        *_load_movies_and_ratings(spark, data_dir), "movie_id", "rating"
    )


def _distinct_genres() -> Column:
    return array_distinct(tokenize("genres", GENRE_SEP))


def _explode_movie_genres(movies: DataFrame) -> DataFrame:
    return movies.withColumn("genre", explode(_distinct_genres())).drop("genres")


def _with_genres(ratings: DataFrame, movies: DataFrame, tasks: int) -> DataFrame:
    """Join ratings to their movie's ``genres``, dropping rows with a null user, movie or rating."""
    genres = movies.select("movie_id", _distinct_genres().alias("genres"))
    return many_to_one_join(
        ratings.drop("rated_at").dropna(), genres, "movie_id", tasks=tasks
    )


def _explode_rating_genres(ratings: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per rating and genre."""
    return ratings.select("user_id", explode("genres").alias("genre"), "rating")


def _top_genre_per_user(ratings: DataFrame) -> DataFrame:
    sums = partial_sums(_explode_rating_genres(ratings), ["user_id", "genre"], "rating")
    top_genres = top_k_per_group(
        sums, "user_id", [desc("n"), desc("rating_sum"), "genre"], 1
    )
    mean = col("rating_sum") / col("n")
    return top_genres.select(
        "user_id", "genre", col("n").alias("votes"), mean.alias("avg_rating")
    )
