"""Test k-means against a NumPy reference and check the quality guarantees of trained models."""

import numpy as np
import pytest
from pyspark.sql.functions import array

from tallymill.jobs.points import build_grid_centres
from tallymill.operators import clustering
from tallymill.queries import digits, points, vectors, videos
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows, run_sql

SIX_POINTS = [(0.0, 0.0), (0.0, 2.0), (2.0, 0.0), (8.0, 8.0), (8.0, 10.0), (12.0, 10.0)]


@pytest.fixture(params=[["x", "y"], "vector"], ids=["columns", "vector"])
def features(request):
    return request.param


def make_points_df(spark, coordinates):
    return make_df(spark, coordinates, "x double, y double").withColumn(
        "vector", array("x", "y")
    )


def test_ties_pick_highest_cluster_id_and_empty_cluster_keeps_centre(spark, features):
    df = make_points_df(spark, SIX_POINTS)
    initial_centres = clustering.equal_start(2, 2)
    first_update = clustering.update_centres(df, features, initial_centres)
    assert first_update.centres.tolist() == [[0.5, 0.5], [5, 5]]
    assert first_update.sizes.tolist() == [0, 6]

    result = clustering.kmeans(df, features, initial_centres, 10, tolerance=0)
    assert result.last.centres.ravel() == pytest.approx([2 / 3, 2 / 3, 28 / 3, 28 / 3])
    assert (result.iterations, result.converged) == (3, True)


def test_single_precision_centres_can_change_an_assignment(spark, features):
    df = make_points_df(spark, [(0.0, 0.0)])
    initial_centres = [[1, 0], [1 + 1e-12, 0]]
    assert clustering.kmeans(df, features, initial_centres, 1).last.sizes.tolist() == [
        1,
        0,
    ]
    float32_result = clustering.kmeans(
        df, features, initial_centres, 1, float32_centres=True
    )
    assert float32_result.last.sizes.tolist() == [0, 1]


@pytest.mark.parametrize("k", [1, 3, 200])
def test_rows_with_null_or_non_finite_features_are_unassigned(spark, k):
    rows = [(1, 0.0, 3.0), (2, None, 1.0), (3, np.nan, 1.0), (4, 1.0, -np.inf)]
    df = make_df(spark, rows, "id int, x double, y double")
    centres = [[4 + n, 0] for n in range(k)]
    assigned_df = clustering.assign_clusters(df, ["x", "y"], centres).drop("x", "y")
    assert_same_rows(
        assigned_df, [(1, 0, 5.0), (2, None, None), (3, None, None), (4, None, None)]
    )


def test_centre_dimension_mismatch_raises(spark):
    with pytest.raises(ValueError, match="3 dimensions"):
        clustering.update_centres(
            make_points_df(spark, SIX_POINTS), ["x", "y"], [[1, 2, 3]]
        )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_training_produces_no_empty_clusters(spark, features, distinct):
    coordinates = [(0.1, 0.1)] * 3000 + [
        (0.1 + 1e-3 * n, 0.1) for n in range(1, distinct)
    ]
    centres = clustering.learn_centres(make_points_df(spark, coordinates), features, 5)
    assignments = brute_force.nearest_centre(np.array(coordinates), centres)
    assert len(set(assignments)) == len(centres) == min(distinct, 5)


def test_non_convergence_raises(spark):
    noise_df = make_points_df(
        spark, np.random.default_rng(0).random((3000, 2)).tolist()
    )
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.learn_centres(noise_df, ["x", "y"], 5, min_gain=0, max_iterations=1)


def test_extreme_coordinates_get_nearest_centre_and_finite_distance(spark, features):
    df = make_points_df(spark, [(-1e200, -1e200), (3e300, -4e300), (1e160, 0.0)])
    assigned_df = clustering.assign_clusters(df, features, build_grid_centres())
    expected = [(0, 2**0.5 * 1e200), (2, 5e300), (5, 1e160)]
    assert_same_rows(assigned_df.select("cluster", "distance"), expected)


def test_cluster_silhouette(spark, data_dir):
    data = brute_force.read_finite_points(data_dir)
    expected = []
    squared_distances = brute_force.squared_distances(data, data)
    for k in range(2, 9) if len(data) else []:
        _, assignments = brute_force.run_lloyd_kmeans(data, np.full((k, 2), 1 / k), 10)
        score = brute_force.silhouette(squared_distances, assignments)
        expected.append(
            (
                k,
                len(set(assignments)),
                brute_force.within_cluster_sum_of_squares(data, assignments),
                score,
            )
        )
    assert_same_rows(points.cluster_silhouette(spark, data_dir), expected)


def test_silhouette_is_zero_for_singleton_and_null_for_single_cluster(spark):
    df = make_points_df(spark, [(0.0, 0.0), (0.0, 0.0), (9.0, 0.0)])
    models = [np.array([[0.0, 0], [9, 0], [99, 0]]), np.zeros((1, 2))]
    scores_df = clustering.silhouettes(df, ["x", "y"], models)
    assert_same_rows(scores_df, [(0, 2, 0.0, 2 / 3), (1, 1, 54.0, None)])


def test_kmeans_until_stable(spark, data_dir):
    data, centres = brute_force.read_finite_points(data_dir), build_grid_centres()
    for iteration in range(1, 31):
        previous_centres, (centres, assignments) = (
            centres,
            brute_force.run_lloyd_kmeans(data, centres),
        )
        converged = bool(
            np.linalg.norm(centres - previous_centres, axis=1).max() <= 0.01
        )
        if converged:
            break
    expected = [
        (c, *centres[c], sum(assignments == c), iteration, converged) for c in range(9)
    ]
    assert_same_rows(points.kmeans_until_stable(spark, data_dir), expected)


def test_kmeans_k_sweep(spark, data_dir):
    data = brute_force.read_finite_points(data_dir)
    expected = []
    for k in range(2, 9) if len(data) else []:
        _, assignments = brute_force.run_lloyd_kmeans(data, np.full((k, 2), 1 / k), 10)
        cost = brute_force.within_cluster_sum_of_squares(data, assignments)
        expected.append(
            (k, len(set(assignments)), np.bincount(assignments).max(), cost)
        )
    assert_same_rows(points.kmeans_k_sweep(spark, data_dir), expected)


def test_kmeans_scaled_videos(spark, data_dir):
    data = brute_force.query_matrix(
        "SELECT age_days, length_s, view_count, rating FROM videos", data_dir
    )
    data, expected = data[np.isfinite(data).all(axis=1)], []
    if len(data):
        feature_ranges = np.ptp(data, axis=0)
        scaled = (data - data.min(axis=0)) / np.where(
            feature_ranges == 0, 1, feature_ranges
        )
        _, assignments = brute_force.run_lloyd_kmeans(scaled, np.full((4, 4), 0.25), 10)
        expected = [
            (c, sum(assignments == c), *data[assignments == c].mean(axis=0))
            for c in set(assignments)
        ]
    assert_same_rows(videos.kmeans_scaled_videos(spark, data_dir), expected)


def test_kmeans_vectors(spark, data_dir):
    valid_predicate = "len(embedding) = 64 AND len(list_filter(embedding, lambda e: isfinite(e))) = 64"
    table = run_sql(
        f"FROM embeddings WHERE {valid_predicate} ORDER BY vec_id", data_dir
    )
    expected = []
    if len(table):
        data = np.array(table["embedding"].to_pylist())
        centres, _ = brute_force.run_lloyd_kmeans(data, data[:10], 5)
        assignments = brute_force.nearest_centre(data, centres)
        distances = np.linalg.norm(data - centres[assignments], axis=1)
        expected = zip(table["vec_id"].to_pylist(), assignments, distances)
    assert_same_rows(vectors.kmeans_vectors(spark, data_dir), expected)


def test_one_streaming_kmeans_batch_matches_one_lloyd_iteration(spark, data_dir):
    centres, assignments = brute_force.run_lloyd_kmeans(
        brute_force.read_finite_points(data_dir), build_grid_centres()
    )
    expected = [(c, *centres[c], sum(assignments == c)) for c in range(9)]
    assert_same_rows(points.stream_moving_centres(spark, data_dir), expected)


def test_point_cluster_model_converges_and_beats_grid_baseline(spark, data_dir):
    data = brute_force.read_finite_points(data_dir)
    rows = collect_sorted_rows(points.point_cluster_model(spark, data_dir))
    assert [row[0] for row in rows] == list(range(12 if len(data) else 0))
    if rows:
        centres = np.array([row[1:3] for row in rows])
        assignments = brute_force.nearest_centre(data, centres)
        costs = np.bincount(
            assignments, np.square(data - centres[assignments]).sum(axis=1)
        )
        assert_same_rows(
            [row[3:] for row in rows], zip(np.bincount(assignments), costs)
        )
        assert np.bincount(assignments).min() >= 1
        assert (
            brute_force.within_cluster_sum_of_squares(data, assignments)
            >= 0.98 * costs.sum()
        )
        assert costs.sum() <= brute_force.within_cluster_sum_of_squares(
            data, np.digitize(data, [-30, 30]) @ [1, 3]
        )


def test_digit_cluster_cost_does_not_exceed_label_baseline(spark, data_dir):
    names, labels, data = brute_force.bitmaps(data_dir, "valid AND dataset = 'train'")
    rows = collect_sorted_rows(digits.digit_cluster_model(spark, data_dir))
    assert [row[:2] for row in rows] == list(zip(names, labels))
    assignments = np.array([row[2] for row in rows])
    assert set(assignments) <= set(range(20))
    assert brute_force.within_cluster_sum_of_squares(
        data, assignments
    ) <= brute_force.within_cluster_sum_of_squares(data, labels)
    for _, _, cluster, majority_label in rows:
        assert majority_label == np.bincount(labels[assignments == cluster]).argmax()
