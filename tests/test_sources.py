"""Test readers, writers and versioned tables. Malformed lines and unusual names are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallymill import storage
from tallymill.sources.archive import restore_files, restore_lines
from tallymill.sources.bitmaps import read_bitmaps
from tallymill.sources.files import read_files
from tallymill.sources.outputs import (
    read_key_value,
    read_tuples,
    write_key_value,
    write_tuples,
)
from tallymill.sources.records import read_delimited, read_tokens
from tallymill.sources.text import (
    read_file_metadata,
    read_lines,
    read_lines_since,
    route_by_filename,
)
from tallymill.sources.versioned import KeyedTable, VersionedTable
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_query_plan,
    settings,
    write_files,
    read_output_lines,
)


def test_read_lines_returns_decoded_file_names(spark, tmp_path):
    files = {
        "a b+%41é.txt": ["1", ""],
        "plain": ["2"],
        "_SUCCESS": ["x"],
        ".hidden": ["y"],
    }
    lines = read_lines(spark, write_files(tmp_path, files))
    assert_same_rows(
        lines, [("a b+%41é.txt", "1"), ("a b+%41é.txt", ""), ("plain", "2")]
    )
    sizes = read_file_metadata(spark, str(tmp_path)).drop("modified")
    assert_same_rows(sizes, [("a b+%41é.txt", 3), ("plain", 2)])


@pytest.mark.parametrize("names", [["007", "7"], ["2024-01-02"], ["a:b=c%2F*", "é +"]])
def test_restore_lines_round_trips_lines_and_file_names(spark, tmp_path, names):
    rows = [(name, line) for name in names for line in ["", "x", "x", " \t𝓋"]]
    restore_lines(
        make_df(spark, rows, "file_name string, line string"), str(tmp_path / "in")
    )
    lines = read_lines(spark, str(tmp_path / "in"))
    assert_same_rows(lines, rows)
    sizes = read_file_metadata(spark, str(tmp_path / "in")).drop("modified")
    assert_same_rows(sizes, [(name, 12) for name in names])


def test_restore_lines_preserves_byte_order_mark(spark, tmp_path):
    rows = [("f", "\ufeffid"), ("f", "1")]
    archive_df = make_df(spark, rows, "file_name string, line string").coalesce(1)
    restore_lines(archive_df, str(tmp_path / "in"))
    assert_same_rows(read_lines(spark, str(tmp_path / "in")), rows)


def test_restore_files_round_trips_including_empty_and_hidden_files(spark, tmp_path):
    rows = [
        ("1_a.txt", "x\r\ny"),
        ("empty", ""),
        ("_a", "é\n"),
        ("..", ""),
        ("a:%41+.gz", "z"),
    ]
    restore_files(
        make_df(spark, rows, "file_name string, content string"), str(tmp_path / "a b")
    )
    assert_same_rows(read_files(spark, str(tmp_path / "a b")), rows)
    assert (tmp_path / "a b" / "1_a.txt").read_bytes() == b"x\r\ny"


def test_read_bitmaps_reports_validation_errors(spark, tmp_path):
    files = {
        "7_0.txt": ["01", "90"],
        "note.txt": ["11", "11"],
        "1_0.txt": ["01"],
        "2_0.txt": [],
    }
    parsed_df = read_bitmaps(spark, write_files(tmp_path, files), height=2, width=2)
    expected = [
        ("7_0.txt", 7, "0190", None),
        ("note.txt", None, "1111", "bad_label"),
        ("1_0.txt", 1, None, "bad_grid"),
        ("2_0.txt", 2, None, "bad_grid"),
    ]
    assert_same_rows(parsed_df.drop("line"), expected)


def test_routing_by_exact_or_partial_file_name(spark, tmp_path):
    lines = read_lines(
        spark, write_files(tmp_path, {"a": ["1"], "a.old": ["2"], "b": ["3"]})
    )
    assert_same_rows(
        route_by_filename(lines, {"a": "A"}, exact=True), [("a", "1", "A")]
    )
    partial_match_df = route_by_filename(lines, {"a": "A"}, default="other").drop(
        "file_name"
    )
    assert_same_rows(partial_match_df, [("1", "A"), ("2", "A"), ("3", "other")])


def test_malformed_records_raise_or_are_dropped_regardless_of_column_pruning(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path, {"f": ['1::"a::2/1/24', "2::::1/1/2024::more", "x::b::1/1/1", "3"]}
    )
    schema = "id int, name string, day date"
    valid_df = read_delimited(spark, input_dir, "::", schema, on_bad="drop")
    assert_same_rows(valid_df, [(1, '"a', date(24, 2, 1)), (2, "", date(2024, 1, 1))])
    assert valid_df.select("name").count() == 2
    with pytest.raises(PySparkException, match="bad_id in f: x::b"):
        read_delimited(spark, input_dir, "::", schema).select("name").count()
    with pytest.raises(ValueError, match="on_bad"):
        read_delimited(spark, input_dir, "::", schema, on_bad="ignore")


def test_read_tokens_collapses_consecutive_delimiters(spark, tmp_path):
    input_dir = write_files(tmp_path, {"f": [" 1 \t 2.5 more"]})
    assert_same_rows(read_tokens(spark, input_dir, "n bigint, x double"), [(1, 2.5)])


@pytest.mark.parametrize(
    ("values", "line"),
    [(["b", "c"], "1\t,x y"), (["b"], "1\t"), ([], "1\t"), (None, "1")],
)
def test_key_value_line_format(spark, tmp_path, values, line):
    df = make_df(spark, [(1, None, "x\ny")], "a int, b string, c string")
    write_key_value(df, str(tmp_path), "a", values)
    assert read_output_lines(tmp_path) == [line]


def test_key_value_and_tuple_formats_round_trip_with_delimiters_in_first_field(
    spark, tmp_path
):
    rows = [
        (text, -n, 0.1 * n) for n, text in enumerate(["", "a,b\tc", "((𝓋),(", " ", ")"])
    ]
    schema = "t string, n bigint, x double"
    df = make_df(spark, rows, schema)
    template = "(({t},{n}),({x}))"
    pairs_path = str(tmp_path / "pairs")
    tuples_path = str(tmp_path / "tuples")
    write_key_value(df, pairs_path, ["t", "n"], "x")
    write_tuples(df, tuples_path, template)
    assert_same_rows(
        read_key_value(spark, pairs_path, "t string, n bigint", "x double"), rows
    )
    assert_same_rows(
        read_tuples(spark, tuples_path, template, schema).drop("out_line"), rows
    )
    with pytest.raises(PySparkException, match="already exists"):
        write_tuples(df, tuples_path, template)


def test_version_commits_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v-table"), "n int")
    assert table.read().count() == 0
    table.append(
        make_df(spark, [(1,)], "n int"),
        0,
        {"_note": make_df(spark, [("a",)], "t string")},
    )
    table.append(make_df(spark, [(9,)], "n int"), 0)
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("n"))
    with pytest.raises(Exception, match="disk full"):
        table.append(failing_df, 1, {"_note": make_df(spark, [("lost",)], "t string")})
    assert table.latest() == 0
    table.append(make_df(spark, [(2,)], "n int"), 1)
    assert_same_rows(table.read(), [(1,), (2,)])
    table.replace(make_df(spark, [(3,)], "n int"), 2)
    assert_same_rows(table.read(), [(3,)])
    assert_same_rows(table.attachments("_note", "t string"), [("a",)])


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    schema = "v int, k string, w int"
    table = KeyedTable(spark, str(tmp_path), schema, "k", compact_every=2)
    expected = {}
    for version, keys in enumerate(["abc", "b", "cd", "a", "be"]):
        rows = [(version if version % 2 else None, key, version) for key in keys]
        table.upsert(make_df(spark, rows, schema), version)
        expected |= dict(zip(keys, rows))
        assert_same_rows(table.read(), expected.values())
    assert [version.number for version in table.versions() if version.is_whole] == [
        4,
        2,
    ]
    assert len(table.superseded()) == 4
    for version_dir in table.superseded():
        for part_file in Path(version_dir).glob("part-*"):
            part_file.unlink()
    assert_same_rows(table.read(), expected.values())


def test_read_lines_since_does_not_open_older_files(spark, tmp_path):
    input_dir = write_files(tmp_path, {"old.gz": ["not gzip"], "new": ["1"]})
    os.utime(tmp_path / "old.gz", (1000, 1000))
    assert_same_rows(read_lines_since(spark, input_dir, 2000 * 10**6), [("new", "1")])


def test_read_files_scans_once_and_scales_partitions_with_input_size(spark, tmp_path):
    files = {f"{n}.txt": ["x"] * (n % 100) for n in range(300)}
    df = read_files(spark, write_files(tmp_path, files | {"_SUCCESS": []}))
    assert_same_rows(df, [(name, "x\n" * len(lines)) for name, lines in files.items()])
    assert get_query_plan(df).count("FileScan") == 1 and "Join" not in get_query_plan(
        df
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        assert read_files(spark, str(tmp_path)).rdd.getNumPartitions() == 151


def test_key_with_leading_byte_order_mark_round_trips(spark, tmp_path):
    rows = [(f"\ufeffkey{n}", n) for n in range(6)]
    write_key_value(
        make_df(spark, rows, "k string, v int").repartition(3), str(tmp_path), "k", "v"
    )
    assert_same_rows(read_key_value(spark, str(tmp_path), "k string", "v int"), rows)


def test_long_version_history_is_compacted_and_read_without_listing(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(200):
        table.append(spark.range(version, version + 1, numPartitions=1), version)
        monkeypatch.setattr(storage, "matching", None)
    assert_same_rows(table.read(), zip(range(200)))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 16
    assert spark.read.parquet(f"{tmp_path}/v*").count() < 4 * 200


@pytest.mark.parametrize("pointer", ["", "v0000000006-chan"])
def test_table_recovers_from_truncated_pointer_file(spark, tmp_path, pointer):
    table = VersionedTable(spark, str(tmp_path), "id bigint", compact_every=2)
    for version in range(6):
        table.append(spark.range(version, version + 1, numPartitions=1), version)
        storage.write_metadata_file(spark, f"{tmp_path}/_live", pointer)
    assert_same_rows(table.read(), zip(range(6)))
    (tmp_path / "_live").write_text("at odds with its checksum\n")
    assert table.latest() == 5
