"""CLI tests, run in-process using the test Spark session."""

import pytest

from tallymill import cli
from tallymill.queries.catalogue import QUERIES
from tests.helpers import write_files, read_output_lines


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run-query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.splitlines())


def test_arguments_and_options_are_passed_to_job(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"v": ["a|u|1|A & B|1|1|4.25", "b|u|1|A|1|1|1"]}
    )
    argv = [
        "top-categories",
        source,
        str(tmp_path / "out"),
        "1",
        "--by-topic",
        "--digits",
        "1",
    ]
    assert cli.main(argv) == 0
    assert read_output_lines(tmp_path / "out") == ["B\t4.3"]


def test_streaming_job_processes_all_available_input(spark, tmp_path):
    source = write_files(tmp_path / "in", {"1": ["a"], "2": ["a"]})
    argv = ["stream-word-counts", source, f"{tmp_path}/out", "--files-per-batch", "1"]
    assert cli.main(argv) == 0
    assert len(list(tmp_path.glob("out/v*/_SUCCESS"))) == 2


def test_existing_output_fails_with_error_message(spark, tmp_path, capsys):
    source = write_files(tmp_path / "in", {"w": ["a"]})
    output = write_files(tmp_path / "out", {})
    assert cli.main(["word-counts", source, output]) == 1
    assert "already exists" in capsys.readouterr().err


def test_runs_query_by_name(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["run-query", "top_rated_movies", sample_dir, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 10
    assert cli.main(["run-query", "best_movies", sample_dir, str(tmp_path)]) == 1
    assert "top_rated_movies" in capsys.readouterr().err
