"""Test that streaming output does not depend on micro-batch boundaries or restarts."""

import shutil
import time
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymill import storage
from tallymill.jobs.films import RATING_TOTALS_SCHEMA
from tallymill.jobs.points import build_grid_centres
from tallymill.queries import (
    employees_sql,
    films_sql,
    matrices_sql,
    products_sql,
    text_sql,
    trips_sql,
)
from tallymill.queries.digits import stream_digit_classify
from tallymill.sources.tables import table_path, table_pattern
from tallymill.sources.versioned import KeyedTable, VersionedTable
from tallymill.streaming import records, totals
from tallymill.streaming.centres import stream_centres
from tallymill.streaming.feed import Feed, Pace
from tests import brute_force
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql, write_files

INPUT_BATCH_COUNT = 3


@pytest.fixture
def rough_ride(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in batches, injecting one failure before a commit and one just after."""
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    source.mkdir()
    original_commit = VersionedTable._commit

    def write_input_batch(
        table_name: str, folder: str | None, batch_index: int
    ) -> None:
        table = pq.read_table(table_path(awkward_dir, table_name))
        table = table.take(np.arange(batch_index, len(table), INPUT_BATCH_COUNT))
        if folder is not None:
            lines = table.filter(pc.field("folder") == folder)["line"].to_pylist()
            write_files(source, {f"{batch_index}.txt": lines})
        elif "content" in table.column_names:
            for row in table.to_pylist():
                if row["file_name"].endswith(".txt"):
                    (source / row["file_name"]).write_bytes(row["content"].encode())
        else:
            pq.write_table(table, source / f"{batch_index}.parquet")

    def make_failing_commit(after: bool) -> Callable:
        def failing_commit(table, *args):
            if after or table.path != output:
                original_commit(table, *args)
            if table.path == output and args[1] > 0:
                raise RuntimeError("power cut")

        return failing_commit

    def run_with_failures(
        start_stream: Callable[..., Feed], table_name: str, folder: str | None = None
    ) -> Feed:
        start_pipeline = partial(start_stream, spark, str(source), output=output)
        for batch_index in range(INPUT_BATCH_COUNT - 1):
            write_input_batch(table_name, folder, batch_index)
            with monkeypatch.context() as patch:
                patch.setattr(
                    VersionedTable,
                    "_commit",
                    make_failing_commit(after=batch_index == 0),
                )
                with pytest.raises(StreamingQueryException, match="power cut"):
                    start_pipeline().wait()
        write_input_batch(table_name, folder, INPUT_BATCH_COUNT - 1)
        pipeline = start_pipeline()
        pipeline.wait()
        assert pipeline.table.latest() == INPUT_BATCH_COUNT
        return pipeline

    return run_with_failures


def test_word_counts(rough_ride, awkward_dir):
    pipeline = rough_ride(totals.stream_word_counts, "input_lines", "prose")
    assert_same_rows(pipeline.table.read(), run_sql(text_sql.WORD_COUNTS, awkward_dir))


def test_high_earners_and_rejected_lines(spark, rough_ride, awkward_dir, tmp_path):
    pipeline = rough_ride(records.stream_high_earners, "input_lines", "employees")
    expected = run_sql(employees_sql.HIGH_EARNERS_WITH_DEPARTMENT, awkward_dir)
    assert_same_rows(pipeline.table.read(), expected)
    baseline = records.stream_high_earners(
        spark, str(tmp_path / "in"), str(tmp_path / "again")
    )
    baseline.wait()
    assert baseline.rejected.read().count() > 0
    assert_same_rows(pipeline.rejected.read(), baseline.rejected.read())


def test_weekday_totals_and_rejected_reports(rough_ride, awkward_dir):
    pipeline = rough_ride(totals.stream_weekday_trips, "daily_trips")
    assert_same_rows(
        pipeline.table.read(), run_sql(trips_sql.WEEKDAY_TOTALS_OF_REPORTS, awkward_dir)
    )
    valid_count = sum(
        run_sql(trips_sql.REGION_WEEKDAY_GRID, awkward_dir)["reports"].to_pylist()
    )
    assert (
        pipeline.rejected.read().count()
        == len(run_sql("FROM daily_trips", awkward_dir)) - valid_count
    )


def test_matrix_sum(rough_ride, awkward_dir):
    pipeline = rough_ride(
        partial(totals.stream_matrix_sum, matrices=["a", "b", "c"]), "matrix_cells"
    )
    assert_same_rows(
        pipeline.table.read(), run_sql(matrices_sql.SUM_OF_SQUARE_MATRICES, awkward_dir)
    )


def test_daily_ratings_with_duplicates_across_batches(rough_ride, awkward_dir):
    pipeline = rough_ride(totals.stream_daily_ratings, "ratings")
    assert_same_rows(
        pipeline.table.read(), run_sql(films_sql.DAILY_MOVIE_RATINGS, awkward_dir)
    )


def test_leaderboard(rough_ride, awkward_dir):
    start_stream = partial(
        totals.stream_top_movies, movies=table_path(awkward_dir, "movies")
    )
    expected = run_sql(films_sql.TOP_FANTASY_MOVIES, awkward_dir)
    assert_same_rows(rough_ride(start_stream, "ratings").table.read(), expected)


def test_product_lookup(rough_ride, awkward_dir):
    start_stream = partial(
        records.stream_product_lookup, codes=table_path(awkward_dir, "product_codes")
    )
    expected = run_sql(products_sql.FLAGGED_PRODUCT_DESCRIPTIONS, awkward_dir)
    assert_same_rows(rough_ride(start_stream, "products").table.read(), expected)


def test_digit_predictions(spark, rough_ride, awkward_dir):
    start_stream = partial(
        records.stream_digit_predictions, train=table_path(awkward_dir, "train_bitmaps")
    )
    baseline = collect_sorted_rows(stream_digit_classify(spark, awkward_dir))
    expected = [
        row
        for row in baseline
        if row[0].endswith(".txt") and not row[0].startswith("_")
    ]
    assert_same_rows(rough_ride(start_stream, "test_bitmaps").table.read(), expected)


def test_streaming_kmeans_counts_each_point_exactly_once(rough_ride, awkward_dir):
    rows = np.array(
        collect_sorted_rows(rough_ride(stream_centres, "points").table.read())
    )
    points = brute_force.read_finite_points(awkward_dir)
    centres = rows[:, 1:3]
    sizes = rows[:, 3]
    assert sizes.sum() == len(points)
    assert sizes @ centres == pytest.approx(points.sum(axis=0))
    batch_centres, _ = brute_force.run_lloyd_kmeans(points, build_grid_centres())
    costs = [
        brute_force.squared_distances(points, c).min(axis=1).sum()
        for c in (centres, batch_centres)
    ]
    assert costs[0] <= 1.1 * costs[1]


def test_running_stream_ingests_new_files_without_changing_session_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    source = write_files(tmp_path / "in", {"1": ["a b"], "2": ["a"]})
    trigger = Pace(every="100 milliseconds", files_per_batch=1)
    pipeline = totals.stream_word_counts(
        spark, source, str(tmp_path / "out"), pace=trigger
    )
    try:
        write_files(tmp_path, {"3": ["c a"]})
        Path(source, "3").hardlink_to(tmp_path / "3")
        deadline = time.monotonic() + 120
        while pipeline.table.latest() < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        pipeline.stop()
    assert_same_rows(pipeline.table.read(), [("a", 3), ("b", 1), ("c", 1)])
    assert spark.conf.getAll == original_conf


def test_mismatched_table_and_checkpoint_are_rejected(spark, tmp_path):
    source = write_files(tmp_path / "in", {"staff": ["1|D|4000000|x"]})
    records.stream_high_earners(spark, source, str(tmp_path / "out")).wait()

    def copy_output(name: str, *excluded: str) -> str:
        shutil.copytree(
            tmp_path / "out", tmp_path / name, ignore=shutil.ignore_patterns(*excluded)
        )
        return str(tmp_path / name)

    with pytest.raises(ValueError, match="is missing"):
        records.stream_high_earners(spark, source, copy_output("table", "_checkpoint"))
    with pytest.raises(ValueError, match="the table lacks"):
        records.stream_high_earners(spark, source, copy_output("checkpoint", "v0*"))
    mismatched_dir = copy_output("foreign")
    storage.write_metadata_file(
        spark, f"{mismatched_dir}/_checkpoint/metadata", '{"id":"another"}'
    )
    with pytest.raises(ValueError, match="another stream"):
        records.stream_high_earners(spark, source, mismatched_dir)


def test_leaderboard_stores_totals_only_for_candidate_movies(
    spark, awkward_dir, tmp_path
):
    source = table_pattern(awkward_dir, "ratings")
    movies_path = table_path(awkward_dir, "movies")
    totals.stream_top_movies(spark, source, movies_path, str(tmp_path)).wait()
    totals_df = KeyedTable(
        spark, f"{tmp_path}/_totals", RATING_TOTALS_SCHEMA, "movie_id"
    ).read()
    rated_candidates_sql = """
        SELECT DISTINCT movie_id FROM movies JOIN ratings USING (movie_id)
        WHERE contains(genres, 'Fantasy') AND rating IS NOT NULL
    """
    assert_same_rows(
        totals_df.select("movie_id"), run_sql(rated_candidates_sql, awkward_dir)
    )


def test_empty_files_are_processed_once_without_rereading_predictions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    train_path = table_path(awkward_dir, "train_bitmaps")
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "read", lambda table: None)
        for name in ("first", "second"):
            source = write_files(tmp_path / "in", {name: []})
            pipeline = records.stream_digit_predictions(
                spark, source, train_path, output
            )
            pipeline.wait()
    assert_same_rows(pipeline.table.read(), [("first", None), ("second", None)])
