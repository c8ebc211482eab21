"""Test neighbour searches against brute-force results, and classifiers on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from tallymill.operators import classify, neighbours
from tallymill.operators.blocks import as_matrix, find_nearest_rows
from tallymill.operators.neighbours import digits as digit_search
from tallymill.operators.neighbours.approximate import CellIndex, tuning_sample_size
from tallymill.operators.neighbours.exact import (
    CellStore,
    DigitCellStore,
    exact_candidates,
)
from tallymill.operators.neighbours.search import SearchSpec
from tallymill.plans.shaping import measure_size
from tallymill.queries import digits, digits_sql
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    count_shuffles,
)

_rng = np.random.default_rng(0)

POINT_DATASETS = {
    "none": np.empty((0, 2)),
    "one": np.zeros((1, 2)),
    "fewer than k": np.array([[0.0, 0], [0, 0], [5, -5]]),
    "all equal": np.ones((50, 2)),
    "lattice with copies": _rng.integers(-6, 6, (400, 2)).astype(float),
    "one line": np.column_stack([np.full(200, 1e9), _rng.random(200)]),
    "every scale": _rng.normal(size=(300, 2))
    * 10.0 ** _rng.integers(-40, 40, (300, 1)),
    "far clumps": _rng.normal(size=(300, 2)) + _rng.choice([-1e12, 0, 1e12], (300, 2)),
}

VECTOR_DATASETS = {
    "fewer than k": np.eye(3),
    "all equal": np.ones((50, 3)),
    "zeros of both signs": _rng.choice([0.0, -0.0], (40, 2)),
    "ties everywhere": _rng.integers(0, 3, (500, 5)).astype(float),
    "clumps far from the origin": 1e7
    + _rng.normal(size=(500, 4))
    + _rng.choice([0, 30], (500, 4)),
}


@pytest.fixture
def rng():
    return np.random.default_rng(0)


def shuffled_ids(count: int) -> list[int]:
    return np.random.default_rng(count).permutation(count).tolist()


@pytest.mark.parametrize("name", POINT_DATASETS)
def test_nearest_others_in_plane(spark, strained, name):
    data = POINT_DATASETS[name]
    ids = shuffled_ids(len(POINT_DATASETS[name]))
    df = make_df(spark, zip(ids, *data.T), "id int, x double, y double")
    result = neighbours.nearest_others_in_plane(df, "id", 3)
    assert_same_rows(result, brute_force.nearest_others(ids, data, 3))


@pytest.mark.parametrize("name", VECTOR_DATASETS)
def test_nearest_others(spark, strained, name):
    data = VECTOR_DATASETS[name]
    ids = shuffled_ids(len(VECTOR_DATASETS[name]))
    df = make_df(spark, zip(ids, data.tolist()), "id int, features array<double>")
    with settings(spark, {"spark.tallymill.blockBytes": "3000"}):
        result = neighbours.nearest_others(df, "id", 3)
    assert_same_rows(result, brute_force.nearest_others(ids, data, 3))


@pytest.mark.parametrize(
    ("query_rows", "train_rows"), [(5, 300), (300, 5), (300, 300), (300, 0)]
)
def test_knn_join_matches_brute_force_across_input_sizes(
    spark, strained, rng, query_rows, train_rows
):
    queries = rng.integers(0, 4, (query_rows, 3))
    train = rng.integers(0, 4, (train_rows, 3))
    names = [f"{'aｚ𝓋'[n % 3]}{n}" for n in range(train_rows)]
    expected = [
        (query, rank + 1, name, sq_dist**0.5)
        for query, row in enumerate(
            brute_force.squared_distances(queries, train).tolist()
        )
        for rank, (sq_dist, name) in enumerate(sorted(zip(row, names))[:7])
    ]
    query_df = make_df(spark, enumerate(queries.tolist()), "q int, features array<int>")
    train_df = make_df(
        spark, zip(names, train.tolist()), "t string, features array<int>"
    )
    assert_same_rows(
        neighbours.knn_join(query_df, train_df.coalesce(2), 7, "q", "t"), expected
    )


def make_disc_bitmaps(count: int) -> np.ndarray:
    """Generate noisy 16x16 disc bitmaps, mostly binary but a few with greyscale pixels."""
    rng = np.random.default_rng(count)
    x, y, radius = rng.uniform([2, 2, 3], [14, 14, 7], (count, 3)).T[..., None]
    row, column = np.divmod(np.arange(256), 16)
    mask = (np.hypot(row - y, column - x) < radius) ^ (rng.random((count, 256)) < 0.01)
    return mask * np.where(
        rng.random((count, 1)) < 0.03, rng.integers(1, 10, mask.shape), 1
    )


def to_digit_strings(data: np.ndarray) -> list[str]:
    return ["".join(map(str, row)) for row in data]


DIGIT_DATASETS = {
    "discs": make_disc_bitmaps(700),
    "ties and copies": _rng.integers(0, 2, (500, 7)),
    "every shade": _rng.integers(0, 10, (300, 100)),
}


@pytest.mark.parametrize("name", DIGIT_DATASETS)
def test_nearest_others_on_digit_strings(spark, name):
    data = DIGIT_DATASETS[name]
    ids = shuffled_ids(len(DIGIT_DATASETS[name]))
    df = make_df(spark, zip(ids, to_digit_strings(data)), "id int, features string")
    result = neighbours.nearest_others(df, "id", 5)
    assert_same_rows(result, brute_force.nearest_others(ids, data, 5))


def test_bitmap_search_prunes_most_pairs_within_single_cell(spark, monkeypatch):
    data = make_disc_bitmaps(2500)
    spec = SearchSpec("q", "t", "features", 3)
    train_df = make_df(
        spark, enumerate(to_digit_strings(data)), "t int, features string"
    )
    store = DigitCellStore(
        spec, train_df, measure_size(train_df), data.mean(axis=0, keepdims=True), 1500
    )
    pair_counts = []
    original_squared_distances = digit_search.squared_distances

    def spy_squared_distances(queries, query_indices, *args):
        pair_counts.append(len(query_indices))
        return original_squared_distances(queries, query_indices, *args)

    monkeypatch.setattr(digit_search, "squared_distances", spy_squared_distances)
    queries = pa.table({"q": range(300), "features": to_digit_strings(data[:300])})
    expected = [
        (query, target, sq_dist**0.5)
        for query in range(300)
        for sq_dist, target in sorted(
            zip(((data - data[query]) ** 2).sum(axis=1), range(2500))
        )[:3]
    ]
    assert_same_rows(store.search(spec, queries, 0).drop_columns("score"), expected)
    assert sum(pair_counts) < len(queries) * len(data) / 10


def make_digit_block(data: np.ndarray) -> digit_search.DigitBlock:
    """Build a DigitBlock with one-dimensional sketches, which prune few candidates."""
    sketcher = digit_search.Sketcher(data.mean(axis=0), np.eye(data.shape[1], 1))
    encoded = sketcher.encode(
        pa.table({"features": to_digit_strings(data)}), "features"
    )
    return digit_search.DigitBlock(encoded, "features", data.shape[1])


def test_few_greyscale_pairs_need_per_digit_comparison(rng, monkeypatch):
    data = np.minimum(make_disc_bitmaps(600), 1)
    data[np.arange(600), rng.integers(0, 256, 600)] = 2
    pair_counts = []
    original_by_digits = digit_search._by_digits

    def spy_by_digits(queries, query_indices, *args):
        pair_counts.append(len(query_indices))
        return original_by_digits(queries, query_indices, *args)

    monkeypatch.setattr(digit_search, "_by_digits", spy_by_digits)
    block = make_digit_block(data)
    sq_dists = brute_force.squared_distances(data, data)
    _, target_indices, _ = digit_search.knn_within_radius(
        block, block, np.sort(sq_dists)[:, 2] * 1.0, 3
    )
    assert (target_indices == sq_dists.argsort(kind="stable")[:, :3].ravel()).all()
    assert sum(pair_counts) < sq_dists.size / 20


@pytest.mark.parametrize("shaded_share", [0.002, 0.05, 1.0])
def test_greyscale_pruning_keeps_all_pairs_within_radius(rng, shaded_share):
    mask = np.minimum(make_disc_bitmaps(40), 1).repeat(5, axis=0)
    data = mask * np.where(
        rng.random(mask.shape) < shaded_share, rng.integers(1, 10, (200, 1)), 1
    )
    block = make_digit_block(data)
    sq_dists = brute_force.squared_distances(data, data)
    sq_radii = np.sort(sq_dists)[:, 8]
    query_indices, target_indices = np.nonzero(sq_dists <= sq_radii[:, None])
    result = digit_search.squared_distances(
        block, query_indices, block, target_indices, sq_radii
    )
    assert (result == sq_dists[query_indices, target_indices]).all()


def test_distances_can_tie_after_rounding():
    targets = np.array([[1 + 1e-11], [1.0]])
    query = np.zeros((1, 1))
    assert find_nearest_rows(query, targets, 1)[0].tolist() == [[1]]
    assert find_nearest_rows(query, targets, 1, decimals=9)[0].tolist() == [[0]]


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e25])
@pytest.mark.parametrize("clump_width", [1.0, 1e-5, 1e-11])
def test_candidate_selection_is_robust_to_floating_point_error(rng, scale, clump_width):
    data = scale * (
        rng.integers(0, 2, (900, 3)) + clump_width * rng.normal(size=(900, 3))
    )
    indices, _ = find_nearest_rows(data[:100], data, 4)
    assert (
        indices
        == brute_force.squared_distances(data[:100], data).argsort(axis=1)[:, :4]
    ).all()


@pytest.mark.parametrize(
    ("width", "decimals"), [(3, None), (3, 9), (1024, None), (60_000, None)]
)
def test_digit_string_distances_are_exact(rng, width, decimals):
    data = rng.choice([0, 1, 9], (40, width))
    matrix = as_matrix(pa.array(["".join(map(str, row)) for row in data]))
    sq_dists = brute_force.squared_distances(data, data)
    indices, distances = find_nearest_rows(matrix, matrix, 5, decimals)
    assert (indices == sq_dists.argsort(axis=1, kind="stable")[:, :5]).all()
    assert (distances == np.sort(sq_dists, axis=1)[:, :5] ** 0.5).all()


@pytest.mark.parametrize("vectors", [[[1.0], [1.0, 2.0]], [[1.0], None], ["01", "0"]])
def test_as_matrix_rejects_ragged_vectors(vectors):
    with pytest.raises(ValueError, match="one length"):
        as_matrix(pa.array(vectors))


def test_error_sweep_matches_knn_classify_for_each_k(spark):
    def make_bitmap_df(pixel_counts):
        rows = [
            (name, int(name[0]), ("1" * n).ljust(64, "0"))
            for name, n in pixel_counts.items()
        ]
        return make_df(spark, rows, "name string, label int, features string")

    train_df = make_bitmap_df({"1_0": 10, "1_1": 40, "7_0": 13, "7_1": 15})
    test_df = make_bitmap_df({"1_8": 11, "1_9": 38, "7_9": 16})
    expected = [(1, 0, 3, 0), (2, 0, 3, 0), (3, 2, 3, 66), (4, 0, 3, 0), (5, 0, 3, 0)]
    assert_same_rows(
        classify.knn_error_sweep(train_df, test_df, "name", max_k=5), expected
    )
    for k, errors, *_ in expected:
        predictions = collect_sorted_rows(
            classify.knn_classify(train_df, test_df, "name", k)
        )
        assert (
            sum(label != predicted for _, label, predicted, _ in predictions) == errors
        )


def test_leave_one_out_sweep_shuffles_only_aggregates_after_exploding_k(spark):
    rows = [(0, 1, [0.0]), (1, 1, [1.0]), (2, 7, [3.0]), (3, 7, [7.0])]
    df = make_df(spark, rows, "id int, label int, features array<double>")
    errors_df = classify.leave_one_out_sweep(df, "id", max_k=3)
    plan_after_explode, *_ = get_query_plan(errors_df).split("Generate")
    assert_same_rows(
        errors_df, [(1, 1, 4, 25, True), (2, 1, 4, 25, False), (3, 4, 4, 100, False)]
    )
    assert plan_after_explode.count("Exchange ") == 1


def test_error_sweep_groups_duplicate_ids_and_excludes_null_labels_from_errors(spark):
    schema = "id int, label int, features array<double>"
    train_df = make_df(
        spark, [(0, 1, [0.0]), (1, 7, [4.0]), (2, 7, [5.0]), (3, None, [90.0])], schema
    )
    duplicate_id_rows = [(1, 1, [0.0]), (1, 1, [0.0]), (2, 1, [0.0]), (2, 7, [1.0])]
    test_df = make_df(
        spark,
        [*duplicate_id_rows, (3, 1, [0.0]), (4, None, [0.0]), (5, 1, [90.0])],
        schema,
    )
    expected = [(1, 0, 5, 0), (2, 1, 6, 16), (3, 3, 6, 50)]
    assert_same_rows(
        classify.knn_error_sweep(train_df, test_df, "id", max_k=3), expected
    )
    assert (
        collect_sorted_rows(
            classify.leave_one_out_sweep(train_df.filter("id = 0"), "id")
        )
        == []
    )


def test_leave_one_out_predicts_null_for_single_row(spark):
    df = make_df(spark, [(1, 4, [0.5])], "id int, label int, features array<double>")
    assert_same_rows(classify.knn_leave_one_out(df, "id", 5), [(1, 4, None, 0)])


def test_approximate_search_returns_all_pairs_for_small_input(spark):
    df = make_df(spark, enumerate(np.eye(6).tolist()), "id int, features array<double>")
    result = neighbours.approximate_nearest_others(df, "id", 5)
    assert_same_rows(result, brute_force.nearest_others(list(range(6)), np.eye(6), 5))


def test_approximate_search_maintains_recall_on_unclustered_data(spark, rng):
    data = rng.normal(size=(1500, 30))
    df = make_df(spark, enumerate(data.tolist()), "id int, features array<double>")
    result = collect_sorted_rows(
        neighbours.approximate_nearest_others(df, "id", 5, recall=0.9)
    )
    kth_dists = np.sort(brute_force.squared_distances(data, data), axis=1)[:, 5] ** 0.5
    assert (
        sum(distance <= kth_dists[query] + 1e-9 for query, _, _, distance in result)
        >= 0.87 * 5 * 1500
    )


def test_approximate_digit_neighbours_have_high_recall(spark, data_dir):
    names, _, data = brute_force.bitmaps(data_dir, "valid AND dataset = 'train'")
    distances = brute_force.squared_distances(data, data) ** 0.5
    index_by_name = {name: n for n, name in enumerate(names)}
    matches = {}
    for name, rank, neighbour, distance in collect_sorted_rows(
        digits.approx_digit_neighbours(spark, data_dir)
    ):
        assert (
            neighbour != name
            and distance == distances[index_by_name[name], index_by_name[neighbour]]
        )
        matches.setdefault(name, []).append((distance, neighbour))
        assert rank == len(matches[name]) <= 5
    assert all(ranked == sorted(set(ranked)) for ranked in matches.values())
    hits = sum(
        d <= np.sort(distances[index_by_name[name]])[5]
        for name in matches
        for d, _ in matches[name]
    )
    assert hits >= 0.9 * 5 * len(names)


def test_prototype_model_error_is_within_tolerance_of_centroid_baseline(
    spark, data_dir
):
    predictions = collect_sorted_rows(digits.digit_classifier_model(spark, data_dir))
    baseline = collect_sorted_rows(
        run_sql(digits_sql.NEAREST_CENTROID_PREDICTIONS, data_dir)
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    errors, baseline_errors = (
        sum(r[1] != r[2] for r in rows) for rows in (predictions, baseline)
    )
    assert errors <= baseline_errors + 0.03 * len(baseline)


def test_streaming_classifier_emits_prediction_or_null_for_every_file(spark, data_dir):
    _, labels, train = brute_force.bitmaps(data_dir, "valid AND dataset = 'train'")
    names, _, queries = brute_force.bitmaps(
        data_dir, "features IS NOT NULL AND dataset = 'test'"
    )
    expected = dict.fromkeys(
        run_sql("FROM test_bitmaps", data_dir)["file_name"].to_pylist()
    )
    for name, row in zip(names, brute_force.squared_distances(queries, train)):
        expected[name] = brute_force.majority_vote(
            labels[np.argsort(row, kind="stable")[:3]]
        )
    assert_same_rows(digits.stream_digit_classify(spark, data_dir), expected.items())


def test_exact_search_shuffles_each_query_once(spark, rng):
    vectors = rng.normal(size=(500, 20)).tolist()
    train_df = make_df(spark, enumerate(vectors), "t int, features array<double>")
    query_df = train_df.withColumnRenamed("t", "q")
    result = exact_candidates(
        SearchSpec("q", "t", "features", 3), query_df, train_df, measure_size(train_df)
    )
    assert count_shuffles(result) == 1 and "Generate" not in get_query_plan(result)
    assert result.count() == 3 * len(vectors)


def test_knn_self_join_reuses_stored_blocks(spark):
    data = DIGIT_DATASETS["discs"]
    df = make_df(spark, enumerate(to_digit_strings(data)), "id int, features string")
    plan = get_query_plan(neighbours.nearest_others(df, "id", 3))
    assert "ArrowEvalPython" not in plan and "FlatMapGroupsInArrow" not in plan


def test_votes_from_stored_blocks_are_not_broadcast(spark, rng):
    rows = [
        (n, n % 3, vector)
        for n, vector in enumerate(rng.normal(size=(3000, 4)).tolist())
    ]
    df = make_df(spark, rows, "id int, label int, features array<double>")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        predictions_df = classify.knn_leave_one_out(df, "id", 3)
        assert len(predictions_df.collect()) == len(rows)
    final_plan, _ = get_query_plan(predictions_df).split("== Initial Plan ==")
    assert "BroadcastHashJoin" not in final_plan


@pytest.mark.parametrize("as_text", [True, False])
def test_nearest_others_with_identical_vectors_duplicate_rows_and_null_labels(
    spark, as_text
):
    rows = [(n, 0, "0000") for n in range(1, 5)] + [(5, None, "0001"), (8, 1, "1190")]
    rows += 2 * [(7, None, "1100")]
    vectors = [
        (n, label, text if as_text else list(map(int, text))) for n, label, text in rows
    ]
    schema = f"id int, label int, features {'string' if as_text else 'array<int>'}"
    result = neighbours.nearest_others(make_df(spark, vectors, schema), "id", 2)
    nearest = {1: (2, 3), 2: (1, 3), 3: (1, 2), 4: (1, 2), 5: (1, 2), 8: (7, 7)}
    labels = {n: label for n, label, _ in rows}
    distances = {5: 1.0, 8: 9.0}
    expected = [
        (n, labels[n], rank, neighbour_id, labels[neighbour_id], distances.get(n, 0.0))
        for n, neighbour_ids in nearest.items()
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]
    assert_same_rows(result, expected)


def test_exact_search_prunes_most_cells_for_clustered_vectors(spark, rng):
    centroids = 50 * rng.normal(size=(30, 4))
    data = centroids.repeat(40, axis=0) + rng.normal(size=(1200, 4))
    train_df = make_df(spark, enumerate(data.tolist()), "t int, features array<double>")
    store = CellStore(train_df, "features", centroids, 25)
    visited = []
    store.read = lambda cell, read=store.read: visited.append(cell) or read(cell)
    queries = pa.table({"q": range(40), "features": data[:40].tolist()})
    result = store.search(SearchSpec("q", "t", "features", 3), queries, home=0)
    nearest = brute_force.squared_distances(data[:40], data).argsort(axis=1)[:, :3]
    assert result["t"].to_pylist() == nearest.ravel().tolist() and len(visited) <= 3


def test_cells_stay_small_when_few_centroids_can_be_broadcast(spark, rng):
    data = rng.normal(size=(6400, 4))
    df = make_df(spark, enumerate(data.tolist()), "id int, features array<double>")
    with settings(spark, {"spark.tallymill.broadcastBytes": "200"}):
        index = CellIndex(
            SearchSpec("query", "id", "features", 3), df, measure_size(df)
        )
        result = collect_sorted_rows(neighbours.approximate_nearest_others(df, "id", 3))
    assert index.rows.select("region").distinct().count() == 4
    assert (
        max(row["count"] for row in index.rows.groupBy("cell").count().collect())
        < 4 * 80
    )
    kth_dists = (
        np.partition(brute_force.squared_distances(data, data), 3, axis=1)[:, 3] ** 0.5
    )
    assert (
        sum(distance <= kth_dists[query] + 1e-9 for query, _, _, distance in result)
        >= 0.92 * 3 * 6400
    )


def test_tuning_sample_size_grows_with_stricter_targets():
    targets = [(0.9, 0.95), (0.9, 0.99), (0.99, 0.99)]
    assert [tuning_sample_size(*target) for target in targets] == [98, 195, 2144]


@pytest.mark.parametrize(("limit", "labels"), [(6, {0, 1, 2}), (2, {0, 1})])
def test_prototype_limit_prioritises_label_coverage(spark, rng, caplog, limit, labels):
    rows = [
        (label, rng.random(2).tolist()) for label in [0] * 2000 + [1] * 500 + [2] * 3
    ]
    train_df = make_df(spark, rows, "label int, features array<double>")
    model = classify.train_prototypes(train_df, max_prototypes=limit).collect()
    assert len(model) == limit and {row.label for row in model} == labels
    assert ("1 rarest labels" in caplog.text) == (2 not in labels)
