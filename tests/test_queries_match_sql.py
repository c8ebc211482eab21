"""Test that each query expressible in SQL matches DuckDB's result for its reference SQL."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallymill.queries import (
    digits,
    digits_sql,
    employees,
    employees_sql,
    films,
    films_sql,
    matrices,
    matrices_sql,
    points,
    points_sql,
    products,
    products_sql,
    text,
    text_sql,
    trips,
    trips_sql,
    vectors,
    vectors_sql,
    videos,
    videos_sql,
)
from tests.helpers import DATA_SETS, assert_same_rows, run_sql, settings

REFERENCE_SQL = {
    digits.digit_error_sweep_job: digits_sql.ERROR_RATES,
    digits.load_bitmaps: digits_sql.LOADED_BITMAPS,
    digits.min_max_scale: digits_sql.SCALED_BITMAPS,
    digits.scale_by_stored_ranges: digits_sql.BITMAPS_SCALED_BY_TRAINING_RANGES,
    digits.digit_nearest_neighbours: digits_sql.NEAREST_BITMAPS,
    digits.digit_classify: digits_sql.KNN_PREDICTIONS,
    digits.digit_leave_one_out_sweep: digits_sql.LEAVE_ONE_OUT_ERROR_RATES,
    digits.digit_confusion_matrix: digits_sql.CONFUSION_MATRIX,
    digits.digit_nearest_centre_classify: digits_sql.NEAREST_CENTROID_PREDICTIONS,
    employees.high_earners_job: employees_sql.HIGH_EARNERS,
    employees.top_earners_job: employees_sql.TOP_EARNERS,
    employees.load_employees: employees_sql.LOADED_EMPLOYEES,
    employees.stream_high_earners: employees_sql.HIGH_EARNERS_WITH_DEPARTMENT,
    employees.export_employee_lines: employees_sql.EXPORTED_LINES,
    employees.top_earners_per_department: employees_sql.TOP_EARNERS_PER_DEPARTMENT,
    employees.earners_above_department_mean: employees_sql.EARNERS_ABOVE_DEPARTMENT_MEAN,
    employees.high_earners: employees_sql.HIGH_EARNING_RECORDS,
    employees.top_earners: employees_sql.TOP_EARNING_RECORDS,
    films.genre_count_job: films_sql.GENRE_COUNTS,
    films.genre_count_tuples_job: films_sql.GENRE_COUNT_TUPLES,
    films.top_fantasy_movies_job: films_sql.TOP_FANTASY_MOVIE_LINES,
    films.load_film_tables: films_sql.LOADED_FILMS,
    films.merge_movie_means: films_sql.MERGED_MOVIE_MEANS,
    films.top_rated_movies: films_sql.TOP_FANTASY_MOVIES,
    films.movie_genre_rows: films_sql.MOVIE_GENRE_ROWS,
    films.movie_mean_ratings: films_sql.MOVIE_MEAN_RATINGS,
    films.top_movies_with_min_ratings: films_sql.TOP_OFTEN_RATED_MOVIES,
    films.titled_ratings: films_sql.TITLED_RATINGS,
    films.distinct_ratings: films_sql.DISTINCT_RATINGS,
    films.movie_rating_history: films_sql.MOVIE_RATING_HISTORY,
    films.top_movies_per_genre: films_sql.TOP_MOVIES_PER_GENRE,
    films.genre_rating_summary: films_sql.GENRE_RATING_SUMMARY,
    films.user_favourite_genre: films_sql.USER_FAVOURITE_GENRE,
    films.movies_rated_together: films_sql.MOVIES_RATED_TOGETHER,
    films.recommend_movies: films_sql.RECOMMENDED_MOVIES,
    films.stream_top_fantasy_movies: films_sql.TOP_FANTASY_MOVIES,
    films.stream_daily_movie_ratings: films_sql.DAILY_MOVIE_RATINGS,
    films.genre_counts: films_sql.CATALOGUE_GENRE_COUNTS,
    matrices.matrix_add_job: matrices_sql.SUM_OF_FILES,
    matrices.matrix_multiply_job: matrices_sql.PRODUCT_OF_FILES,
    matrices.matrix_multiply_staged_job: matrices_sql.PRODUCT_OF_FILES_WITH_TERMS,
    matrices.matrix_multiply_sized_job: matrices_sql.DENSE_PRODUCT,
    matrices.matrix_cell_product: matrices_sql.CELL_PRODUCTS,
    matrices.matrix_cells_in_key_order: matrices_sql.CELLS_IN_KEY_ORDER,
    matrices.matrix_times_small: matrices_sql.TALL_TIMES_SMALL,
    matrices.matrix_shape_audit: matrices_sql.SHAPES,
    matrices.matrix_multiply_add: matrices_sql.PRODUCT_PLUS_MATRIX,
    matrices.matrix_chain_product: matrices_sql.CHAIN_PRODUCT,
    matrices.matrix_gram: matrices_sql.GRAM_MATRIX,
    matrices.matrix_power_iteration: matrices_sql.DOMINANT_INDICES,
    matrices.stream_matrix_sum: matrices_sql.SUM_OF_SQUARE_MATRICES,
    matrices.load_matrices: matrices_sql.LOADED_MATRICES,
    matrices.matrix_add: matrices_sql.SUM_OF_SQUARE_MATRICES,
    matrices.matrix_multiply: matrices_sql.PRODUCT,
    points.kmeans_job: points_sql.FINAL_CENTROIDS,
    points.kmeans_resume_job: points_sql.CENTROIDS_BY_ITERATION,
    points.assign_clusters: points_sql.ASSIGNED_CLUSTERS,
    points.update_centres: points_sql.UPDATED_CENTROIDS,
    points.cluster_outliers: points_sql.CLUSTER_OUTLIERS,
    points.point_nearest_neighbours: points_sql.NEAREST_POINTS,
    points.load_points: points_sql.LOADED_POINTS,
    products.product_lookup_job: products_sql.DESCRIBED_PRODUCT_LINES,
    products.product_merge_lookup_job: products_sql.DESCRIBED_PRODUCT_LINES,
    products.product_code_join_job: products_sql.PRODUCT_CODE_PAIRS,
    products.load_relation_tables: products_sql.LOADED_RELATIONS,
    products.product_descriptions: products_sql.PRODUCT_DESCRIPTIONS,
    products.price_summary_by_description: products_sql.PRICE_SUMMARY_BY_DESCRIPTION,
    products.stream_product_lookup: products_sql.FLAGGED_PRODUCT_DESCRIPTIONS,
    products.product_code_audit: products_sql.CODE_MATCHES,
    text.word_count_job: text_sql.WORD_COUNTS,
    text.stream_word_count: text_sql.WORD_COUNTS,
    text.top_words_per_language: text_sql.TOP_WORDS_PER_LANGUAGE,
    text.field_count_audit: text_sql.FIELD_COUNTS,
    text.document_word_count: text_sql.DOCUMENT_WORD_COUNTS,
    trips.weekday_trips_job: trips_sql.WEEKDAY_TOTALS_OF_LINES,
    trips.weekday_trips_tuples_job: trips_sql.WEEKDAY_TOTAL_TUPLES,
    trips.quarantine_trip_lines: trips_sql.QUARANTINED_LINES,
    trips.merge_weekday_totals: trips_sql.MERGED_WEEKDAY_TOTALS,
    trips.merge_corrected_delivery: trips_sql.CORRECTED_WEEKDAY_TOTALS,
    trips.region_weekday_grid: trips_sql.REGION_WEEKDAY_GRID,
    trips.busiest_weekday_per_region: trips_sql.BUSIEST_WEEKDAY_PER_REGION,
    trips.stream_weekday_trips: trips_sql.WEEKDAY_TOTALS_OF_REPORTS,
    trips.weekday_totals: trips_sql.WEEKDAY_TOTALS_OF_REPORTS,
    vectors.feature_ranges: vectors_sql.FEATURE_RANGES,
    vectors.scaled_knn_leave_one_out: vectors_sql.LEAVE_ONE_OUT_PREDICTIONS,
    vectors.label_spread: vectors_sql.LABEL_SPREAD,
    videos.top_video_categories_job: videos_sql.TOP_CATEGORIES,
    videos.load_videos: videos_sql.LOADED_VIDEOS,
    videos.merge_partial_means: videos_sql.CATEGORY_MEANS,
    videos.uploader_majority_category: videos_sql.UPLOADER_MAJORITY_CATEGORY,
    videos.top_video_topics: videos_sql.TOP_TOPICS,
    videos.category_mean_ratings: videos_sql.CATEGORY_MEAN_RATINGS,
}


@pytest.fixture(scope="module", params=DATA_SETS)
def runs(request, spark) -> tuple[str, dict[Callable, Future]]:
    """Run the selected queries and return the data directory and a future for each query.

    Queries run concurrently because Spark planning dominates their runtime on small inputs.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in cases if case["runs"] == request.param
    ]

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with settings(spark, DATA_SETS[request.param]), ThreadPoolExecutor(5) as pool:
        return data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(runs, query):
    data_dir, futures = runs
    actual = futures[query].result()
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_reference_sql_returns_multiple_rows_on_edge_case_data(awkward_dir, query):
    assert run_sql(REFERENCE_SQL[query], awkward_dir).num_rows > 1
