"""End-to-end tests for file-based batch jobs. All input, including bad lines, is synthetic."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.jobs import (
    digits,
    employees,
    films,
    matrices,
    points,
    products,
    sorting,
    trips,
    videos,
    words,
)
from tallymill.jobs.run import BadRecordError, read_rejected
from tallymill.sources.tables import table_path
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    write_files,
    read_output_lines,
)

STAFF = {
    "staff.txt": [
        "1|D10|3499999|clerk",
        "02|D10|3500000|analyst",
        "3|D20|5200000|manager",
        "3|D20|5200000|manager",
        "4| D20 | 4100000 |engineer",
        "6|D30||temp",
        "7|D30|lots|owner",
    ]
}
RELATIONS = {
    "x_relation_a": ["4|150|Z9", "3|900|B2", "1|500|A1", "5|10"],
    "codes": ["A1|Books", "A1|Comics, old", "B2|Games", "C3|Tools"],
}
MOVIES = [
    "1::Amber Gate::War|Fantasy",
    "2::Dry Dock::Drama",
    "4::Unseen Isle::Fantasy",
    "6::Blank::",
]
FILMS = {
    "movies": MOVIES,
    "ratings": ["1::1::5::9", "2::1::4::9", "1::2::5::9", "1::1::3.5::9"],
}
TRIPS = {
    "t.csv": [
        "B1,1/1/2015,10,100",
        "B1,1/8/2015,20,250",
        "B1 ,1/4/2015,5,40",
        "B2,2/30/2015,3,3",
    ],
    "u.csv": ["B2,01/05/2015,7,70,extra"],
}
VIDEOS = {
    "v": [
        "a|u|1|Music|1|1|4.5",
        "b|u|1|Music|1|1|3.5",
        "c|u|1|A & B|1|1|4.75",
        "d|u|1|X|1|1|",
    ]
}
MATRICES = {
    "matrix_a": ["2 0 1", "2 1 2", "10 0 3", "10 1 4", "1 1"],
    "matrix_b": ["0 0 5", "1 0 7"],
    "matrix_a.old": ["2 0 100"],
}
POINTS = {"xy": ["0 0", "0 3", "3 0", "8 8", "8 12", "14 10", "7", "1 NaN"]}


@dataclass
class JobCase:
    job: Callable
    files: dict[str, list[str]]
    lines: list[str]
    bad: list[str]
    ordered: bool = True
    replaces: bool = True


CASES = {
    "high earners": JobCase(
        employees.high_earners,
        STAFF,
        ["02|3500000\t", "3|5200000\t", "3|5200000\t", "4|4100000\t"],
        ["7|D30|lots|owner"],
    ),
    "top earners": JobCase(
        employees.top_earners,
        STAFF,
        ["2|D10|3500000|analyst", "4|D20|4100000|engineer", "3|D20|5200000|manager"],
        ["6|D30||temp", "7|D30|lots|owner"],
    ),
    "product lookup": JobCase(
        products.product_lookup,
        RELATIONS,
        ["1\t500 Comics, old", "3\t900 Games", "4\t150 "],
        ["5|10"],
    ),
    "genre counts": JobCase(
        films.genre_counts, {"m": MOVIES}, ["Drama\t1", "Fantasy\t2", "War\t1"], []
    ),
    "genre tuples": JobCase(
        films.genre_count_tuples,
        {"m": MOVIES},
        ["(Drama,1)", "(Fantasy,2)", "(War,1)"],
        ["6::Blank::"],
        ordered=False,
        replaces=False,
    ),
    "top movies": JobCase(
        partial(films.top_movies, k=5),
        FILMS,
        ["Unseen Isle\t0.0", "Amber Gate\t4.5"],
        ["1::1::3.5::9"],
    ),
    "weekday trips": JobCase(
        trips.weekday_trips,
        TRIPS,
        ["B1 ,SUN\t40,5", "B1,THR\t350,30"],
        ["B2,2/30/2015,3,3"],
    ),
    "weekday tuples": JobCase(
        trips.weekday_trip_tuples,
        TRIPS,
        ["((B1 ,SUN),(40,5))", "((B1,THR),(350,30))", "((B2,MON),(70,7))"],
        ["B2,2/30/2015,3,3"],
        ordered=False,
        replaces=False,
    ),
    "top categories": JobCase(
        partial(videos.top_categories, k=2),
        VIDEOS,
        ["Music\t4.0", "A & B\t4.75"],
        ["d|u|1|X|1|1|"],
    ),
    "word counts": JobCase(
        words.word_counts,
        {"w": ["to  be", "to "]},
        ["(,1)", "(be,1)", "(to,2)"],
        [],
        ordered=False,
        replaces=False,
    ),
    "matrix sum": JobCase(
        matrices.add_matrices,
        MATRICES,
        ["0,0\t5", "1,0\t7", "10,0\t3", "10,1\t4", "2,0\t101", "2,1\t2"],
        ["1 1"],
    ),
    "matrix product": JobCase(
        matrices.multiply_matrices,
        MATRICES,
        ["10,0\t43", "2,0\t19"],
        ["1 1"],
        ordered=False,
    ),
    "k-means": JobCase(
        points.cluster_points, POINTS, ["0\t1.0 1.0", "1\t10.0 10.0"], ["1 NaN"]
    ),
}


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_job_output_rejected_lines_and_reruns(spark, tmp_path, case):
    source = write_files(tmp_path / "in", case.files)
    output = str(tmp_path / "out")

    def read_actual_lines():
        return (
            read_output_lines(output)
            if case.ordered
            else sorted(read_output_lines(output))
        )

    if case.replaces:
        write_files(tmp_path / "out", {"part-00000-of-an-earlier-run": ["stale"]})
    case.job(spark, source, output)
    assert read_actual_lines() == case.lines

    if not case.replaces:
        with pytest.raises(FileExistsError):
            case.job(spark, source, output)
    if case.bad:
        with pytest.raises(BadRecordError):
            case.job(
                spark, source, output if case.replaces else f"{output}2", strict=True
            )
        assert (
            sorted(row.line for row in read_rejected(spark, output).collect())
            == case.bad
        )
    assert read_actual_lines() == case.lines


def test_strict_mode_rejects_nothing_on_valid_input(spark, tmp_path):
    source = write_files(tmp_path / "in", {"s": ["1|D|5|x"]})
    output = str(tmp_path / "out")
    assert_same_rows(
        employees.load_employees(spark, source, output, strict=True),
        [("s", 1, "D", 5, "x")],
    )
    assert read_rejected(spark, output).count() == 0


@pytest.mark.parametrize(
    ("job", "files"),
    [
        (employees.load_employees, STAFF),
        (products.load_relations, RELATIONS),
        (films.load_films, FILMS),
        (trips.load_trips, TRIPS),
        (videos.load_videos, VIDEOS),
        (matrices.load_matrices, MATRICES),
        (points.load_points, POINTS),
    ],
    ids=["employees", "relations", "films", "trips", "videos", "matrices", "points"],
)
def test_rerun_loads_or_rejects_each_line_exactly_once(
    spark, tmp_path, caplog, job, files
):
    source = write_files(tmp_path / "in", files)
    output = str(tmp_path / "out")
    job(spark, source, output)
    loaded = job(spark, source, output)
    dfs = [
        *(loaded if isinstance(loaded, tuple) else [loaded]),
        read_rejected(spark, output),
    ]
    counts = [df.count() for df in dfs]
    assert all(counts) and sum(counts) == sum(map(len, files.values()))
    assert f"set aside in {output}/_rejected: {counts[-1]}" in caplog.text


@pytest.mark.parametrize(
    ("source", "output"), [("in", "in"), ("in", "."), ("in", "in/out"), ("i*", "in")]
)
def test_overlapping_input_and_output_paths_raise(spark, tmp_path, source, output):
    write_files(tmp_path / "in", STAFF)
    with pytest.raises(ValueError, match="overlaps"):
        employees.high_earners(spark, f"{tmp_path}/{source}", f"{tmp_path}/{output}")
    assert (tmp_path / "in" / "staff.txt").exists()


@pytest.mark.parametrize("job", [employees.high_earners, employees.load_employees])
@pytest.mark.parametrize("output", ["home", "home/thesis.tex"])
def test_does_not_overwrite_files_that_are_not_job_output(spark, tmp_path, job, output):
    write_files(tmp_path / "home", {"thesis.tex": ["draft"]})
    with pytest.raises(FileExistsError, match="not the output of an earlier job"):
        job(spark, write_files(tmp_path / "in", STAFF), str(tmp_path / output))
    assert (tmp_path / "home" / "thesis.tex").read_text() == "draft\n"


@pytest.mark.parametrize(
    "job", [films.top_movies, videos.top_categories, employees.top_earners]
)
def test_k_below_one_is_rejected(spark, tmp_path, job):
    with pytest.raises(ValueError, match="at least 1"):
        job(spark, str(tmp_path / "in"), str(tmp_path / "out"), k=0)


def test_join_output_includes_field_names(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"p": ["1|+500|A1", "2|7|Z9"], "c": ["A1|Books"]}
    )
    products.product_code_join(
        spark, f"{source}/p", f"{source}/c", str(tmp_path / "out")
    )
    expected = "(A1,(id : 1, price : 500, code : A1,code : A1, desc: Books))"
    assert read_output_lines(tmp_path / "out") == [expected]


def test_multiply_sized_writes_dense_output_and_rejects_out_of_range_cells(
    spark, tmp_path
):
    source = write_files(tmp_path / "in", MATRICES)
    output = str(tmp_path / "out")
    matrices.multiply_sized(
        spark, f"{source}/matrix_a", f"{source}/matrix_b", 3, 2, 1, output
    )
    assert sorted(read_output_lines(output)) == ["(0 0,0)", "(1 0,0)", "(2 0,19)"]
    reason_counts_df = read_rejected(spark, output).groupBy("reason").count()
    assert_same_rows(reason_counts_df, [("out_of_range", 2), ("field_count", 1)])


def test_staged_multiply_resumes_using_only_partial_products(spark, tmp_path):
    source = write_files(tmp_path / "in", MATRICES)
    partials_dir = write_files(tmp_path / "mid", {"part-cut-short": ["2,0\t9"]})
    output = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="finished first phase"):
        matrices.sum_partial_products(spark, partials_dir, str(output))
    matrices.multiply_in_stages(spark, source, partials_dir, str(output), resume=True)
    assert sorted(read_output_lines(partials_dir)) == [
        "10,0\t15",
        "10,0\t28",
        "2,0\t14",
        "2,0\t5",
    ]

    write_files(tmp_path / "in", {"matrix_b": ["0 0 1"]})
    matrices.multiply_in_stages(spark, source, partials_dir, str(output), resume=True)
    assert read_output_lines(output) == ["10,0\t43", "2,0\t19"]
    matrices.multiply_in_stages(spark, source, partials_dir, str(output))
    assert read_output_lines(output) == ["10,0\t3", "2,0\t1"]


def test_kmeans_resume_skips_completed_iterations(spark, tmp_path):
    source = write_files(tmp_path / "in", POINTS)
    output = tmp_path / "out"
    points.cluster_points_resumably(spark, source, str(output), iterations=1)
    first_iteration_files = sorted((output / "0001").rglob("part-*"))
    write_files(output / "0002" / "centres", {"part-cut-short": ["0\t99.0 99.0"]})

    resumed_df = points.cluster_points_resumably(spark, source, str(output))
    converged_rows = [
        (n, *row) for n in (2, 3) for row in [(0, 1.0, 1.0, 3), (1, 10.0, 10.0, 3)]
    ]
    assert_same_rows(resumed_df, [(1, 1, 5.5, 5.5, 6), *converged_rows])
    assert sorted((output / "0001").rglob("part-*")) == first_iteration_files
    with pytest.raises(ValueError, match="k = 2, not 3"):
        points.cluster_points_resumably(spark, source, str(output), k=3)
    write_files(tmp_path / "in", {"more": ["1 1"]})
    with pytest.raises(ValueError, match="6 points, not 7"):
        points.cluster_points_resumably(spark, source, str(output))


def test_kmeans_resume_rejects_different_input_with_same_row_count(spark, tmp_path):
    source = write_files(tmp_path / "a", POINTS)
    output = str(tmp_path / "out")
    points.cluster_points_resumably(spark, source, output, iterations=1)
    other_source = write_files(tmp_path / "b", {"xy": ["1 1"] * 6})
    with pytest.raises(ValueError, match="6 other points"):
        points.cluster_points_resumably(spark, other_source, output)


@pytest.mark.parametrize(
    ("job", "line", "stored_rows"),
    [
        (employees.high_earners, lambda n: f"{n}|D|{3_500_000 + 4 - n}|x", 5),
        (employees.top_earners, lambda n: f"{n}|D|{n}|x", 3),
        (partial(films.top_movies, k=1), lambda n: f"{n}::{n % 3}::5::9", 3),
        (partial(videos.top_categories, k=1), lambda n: f"{n}|u|1|C{n % 4}|1|1|4.5", 4),
        (trips.weekday_trips, lambda n: f"B,1/{1 + n % 28}/2015,1,{n}", 7),
        (matrices.add_matrices, lambda n: f"0 {n % 5} {n}", 5),
        (matrices.multiply_matrices, lambda n: f"0 {n % 5} {n}", 5),
    ],
    ids=[
        "filter",
        "top k",
        "top movies",
        "top groups",
        "totals",
        "matrix sum",
        "matrix product",
    ],
)
def test_only_reduced_rows_and_bad_lines_are_materialized(
    spark, tmp_path, job, line, stored_rows
):
    bad_lines = ["x|D|x|x::b::c::d,e,f,g"] * 2
    source = write_files(
        tmp_path / "in", {"matrix_a": [*map(line, range(1000)), *bad_lines]}
    )
    files_before = list_scratch_files(spark)
    job(spark, source, str(tmp_path / "out"))
    row_count = sum(
        pq.read_metadata(path).num_rows
        for path in list_scratch_files(spark) - files_before
    )
    assert row_count == stored_rows + len(bad_lines)
    assert read_rejected(spark, str(tmp_path / "out")).count() == len(bad_lines)


def test_loader_writes_no_scratch_files(spark, tmp_path):
    files_before = list_scratch_files(spark)
    films.load_films(spark, write_files(tmp_path / "in", FILMS), str(tmp_path / "out"))
    assert list_scratch_files(spark) == files_before


def list_scratch_files(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rows/*.parquet"))


def test_overlapping_new_output_paths_raise(spark, awkward_dir, tmp_path):
    source = table_path(awkward_dir, "employees")
    output = tmp_path / "out"
    with pytest.raises(ValueError, match="overlaps"):
        employees.export_employees(spark, source, str(output), str(output))
    assert not output.exists()


@pytest.mark.parametrize(
    ("job", "line", "row"),
    [
        (films.genre_counts, "1::T::\ufeffDrama", ("\ufeffDrama", 1)),
        (employees.high_earners, "\ufeff7|D|3500000|x", ("\ufeff7", 3_500_000)),
        (trips.weekday_trips, "\ufeffB,1/1/2015,1,2", ("\ufeffB", "THR", 2, 1)),
        (words.word_counts, "\ufeffword", ("\ufeffword", 1)),
    ],
)
def test_byte_order_mark_in_key_is_preserved(spark, tmp_path, job, line, row):
    source = write_files(tmp_path / "in", {"f": ["", line]})
    assert row in collect_sorted_rows(job(spark, source, str(tmp_path / "out")))


def test_sorted_outputs_are_ordered_across_part_files(
    spark, strained, awkward_dir, tmp_path
):
    sorting.order_cells(
        spark, table_path(awkward_dir, "matrix_cells"), "a", str(tmp_path / "cells")
    )
    keys = [line.split("\t")[0] for line in read_output_lines(tmp_path / "cells")]
    assert len(list((tmp_path / "cells").glob("part-*"))) > 1 and keys == sorted(keys)

    sorting.rating_history(
        spark, table_path(awkward_dir, "ratings"), str(tmp_path / "history")
    )
    part_files = sorted((tmp_path / "history").glob("part-*"))
    rows = [row for path in part_files for row in pq.read_table(path).to_pylist()]
    sequences = [
        [row["seq"] for row in group]
        for _, group in groupby(rows, key=lambda row: row["movie_id"])
    ]
    assert len(sequences) == len({row["movie_id"] for row in rows})
    assert all(sequence == list(range(1, len(sequence) + 1)) for sequence in sequences)


def make_bitmap_files(set_bit_counts: dict[str, int]) -> dict[str, list[str]]:
    bitmaps = {
        name: ("1" * count).ljust(1024, "0") for name, count in set_bit_counts.items()
    }
    return {
        name: [bits[i : i + 32] for i in range(0, 1024, 32)]
        for name, bits in bitmaps.items()
    }


def test_error_sweep_writes_percentages_ordered_by_k(spark, tmp_path):
    train_dir = write_files(
        tmp_path / "a", make_bitmap_files({"1_0": 10, "1_1": 40, "7_0": 13, "7_1": 15})
    )
    test_dir = write_files(
        tmp_path / "b",
        make_bitmap_files({"1_0": 11, "1_9": 38, "7_9": 16}) | {"7_x": []},
    )
    output = str(tmp_path / "out")
    digits.error_sweep(spark, train_dir, test_dir, output, max_k=4)
    assert read_output_lines(output) == ["0", "0", "66", "0"]
    assert_same_rows(read_rejected(spark, output), [("7_x", "", "bad_grid")])
    with pytest.raises(BadRecordError, match="bad_grid in 7_x"):
        digits.error_sweep(spark, train_dir, test_dir, output, strict=True)


def test_saved_model_classifies_unlabelled_files(spark, tmp_path):
    train_dir = write_files(
        tmp_path / "a", make_bitmap_files({"1_0": 10, "1_1": 40, "7_0": 500})
    )
    scans_dir = write_files(
        tmp_path / "b", make_bitmap_files({"scan-a": 30, "scan-b": 480})
    )
    digits.train_digit_model(spark, train_dir, str(tmp_path / "model"))
    predictions_df = digits.predict_digits(
        spark, str(tmp_path / "model"), scans_dir, str(tmp_path / "out")
    )
    assert [row[:2] for row in collect_sorted_rows(predictions_df)] == [
        ("scan-a", 1),
        ("scan-b", 7),
    ]
