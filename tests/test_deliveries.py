"""Tests for exactly-once merges of delivered files into stored totals. Bad lines are synthetic."""

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallymill.jobs import corrections, deliveries, trips
from tallymill.jobs.run import BadRecordError
from tallymill.sources import tables
from tallymill.sources.layouts import TRIP
from tallymill.sources.versioned import KeyedTable
from tests.helpers import assert_same_rows, write_files, write_parquet


def test_merge_is_idempotent_for_redelivered_files(spark, tmp_path):
    history = write_parquet(
        tmp_path / "old", [("A", "1/1/2015", 1, 10)], tables.DAILY_TRIPS_SCHEMA
    )
    first_delivery = {"one.csv": ["A,1/8/2015,2,20", "B,1/5/2015,3,30", "B,soon,1,1"]}
    table_path = str(tmp_path / "totals")

    def merge_delivery(dir_name, files):
        source = write_files(tmp_path / dir_name, files)
        return deliveries.merge_weekday_totals(
            spark, source, table_path, history=history
        )

    assert_same_rows(
        merge_delivery("monday", first_delivery),
        [("A", "THR", 30, 3), ("B", "MON", 30, 3)],
    )
    assert_same_rows(
        merge_delivery("monday", first_delivery),
        [("A", "THR", 30, 3), ("B", "MON", 30, 3)],
    )
    merged_df = merge_delivery(
        "tuesday", first_delivery | {"two.csv": ["B,1/5/2015,1,-5"]}
    )
    assert_same_rows(merged_df, [("A", "THR", 30, 3), ("B", "MON", 25, 4)])
    rejected_df = deliveries.open_weekday_totals_table(spark, table_path).rejected()
    assert_same_rows(rejected_df, [("one.csv", "B,soon,1,1", "bad_date")])


def test_change_to_already_merged_file_is_logged(spark, tmp_path, caplog):
    for lines in ([], ["A,1/1/2015,2,20"], ["A,1/1/2015,2,200"]):
        assert not caplog.text
        source = write_files(tmp_path / "in", {"one.csv": lines})
        totals_df = deliveries.merge_weekday_totals(
            spark, source, str(tmp_path / "totals")
        )
    assert_same_rows(totals_df, [("A", "THR", 20, 2)])
    assert "one.csv has changed" in caplog.text


def test_failed_merge_commits_nothing(spark, tmp_path):
    source = write_files(tmp_path / "in", {"one.csv": ["A,1/1/2015,2,20", "bad"]})
    table_path = str(tmp_path / "totals")
    totals_table = deliveries.open_weekday_totals_table(spark, table_path)

    def fail_while_writing(reports_df):
        failing_expr = when(col("trips") > 0, raise_error("executor lost")).cast(
            "bigint"
        )
        return trips.total_by_weekday(reports_df).withColumn("trips", failing_expr)

    with pytest.raises(Exception, match="executor lost"):
        totals_table.merge(source, TRIP, fail_while_writing)
    with pytest.raises(BadRecordError):
        deliveries.merge_weekday_totals(spark, source, table_path, strict=True)
    assert totals_table.read().count() == totals_table.rejected().count() == 0
    assert_same_rows(
        deliveries.merge_weekday_totals(spark, source, table_path),
        [("A", "THR", 20, 2)],
    )
    assert totals_table.rejected().count() == 1


def test_merge_outcomes_reflect_latest_delivery_with_new_files(spark, tmp_path):
    history = write_parquet(
        tmp_path / "old", [(1, 1, 4, None), (1, 2, 2, None)], tables.RATINGS_SCHEMA
    )

    def merge_delivery(files):
        source = write_files(tmp_path / "in", files)
        return deliveries.merge_movie_means(
            spark, source, str(tmp_path / "means"), history=history
        )

    expected = [
        (1, 1, 4, 4.0, "unchanged"),
        (2, 2, 7, 3.5, "updated"),
        (3, 1, 1, 1.0, "inserted"),
    ]
    assert_same_rows(
        merge_delivery({"a": ["u::2::5::t", "u::3::1::t", "9::Title::Drama"]}), expected
    )
    assert_same_rows(merge_delivery({}), expected)
    outcomes_df = merge_delivery({"b": ["u::1::1::t"]}).select("movie_id", "outcome")
    assert_same_rows(outcomes_df, [(1, "updated"), (2, "unchanged"), (3, "unchanged")])


def test_same_size_change_is_logged_but_identical_redelivery_is_not(
    spark, tmp_path, caplog
):
    for count in (10, 10, 99):
        assert not caplog.text
        source = write_files(tmp_path / "in", {"one.csv": [f"A,1/1/2015,2,{count}"]})
        totals_df = deliveries.merge_weekday_totals(
            spark, source, str(tmp_path / "totals")
        )
    assert_same_rows(totals_df, [("A", "THR", 10, 2)])
    assert "one.csv has changed" in caplog.text


@pytest.fixture
def deliver(spark, tmp_path):
    def merge_delivery(delivery_number: int, files: dict, **options):
        source = write_files(tmp_path / str(delivery_number), files)
        table_path = str(tmp_path / "totals")
        return corrections.merge_corrected_delivery(
            spark, source, table_path, delivery_number, **options
        )

    return merge_delivery


def test_corrected_file_replaces_its_previous_contribution(spark, tmp_path, deliver):
    first_delivery = {
        "a": ["A,1/1/2015,1,10", "B,1/1/2015,1,5"],
        "b": ["A,1/8/2015,1,-99"],
        "c": ["bad"],
    }
    assert_same_rows(
        deliver(1, first_delivery), [("A", "THR", 2, -89, 2), ("B", "THR", 1, 5, 1)]
    )
    corrected_totals = [("A", "THR", 2, 0, 2), ("C", "THR", 1, 5, 1)]
    assert_same_rows(
        deliver(5, {"a": ["A,1/1/2015,1,99", "C,1/1/2015,1,5"]}), corrected_totals
    )
    for replayed_number in (1, 5):
        assert_same_rows(deliver(replayed_number, {}), corrected_totals)
    assert_same_rows(deliver(6, {"a": []}), [("A", "THR", 1, -99, 1)])
    rejected_df = corrections.read_rejected_lines(spark, str(tmp_path / "totals"))
    assert_same_rows(rejected_df, [("c", "bad", "field_count")])


def test_interrupted_correction_is_applied_once_on_retry(deliver, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(KeyedTable, "upsert", None)
        deliver(1, {"a": ["A,1/1/2015,1,10", "bad"]})
    with pytest.raises(BadRecordError):
        deliver(1, {}, strict=True)
    assert_same_rows(deliver(1, {}), [("A", "THR", 1, 10, 1)])
    assert_same_rows(deliver(2, {"a": ["A,1/1/2015,1,7"]}), [("A", "THR", 1, 7, 1)])
