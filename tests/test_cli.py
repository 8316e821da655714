"""Tests for the command-line interface."""

from itertools import combinations
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, assert_rows
from tritally.cli import main
from tritally.plans.catalog import JOBS
from tritally.plans.streams_sql import STREAM_FREQUENCY_REPORT
from tritally.sources.tables import get_table_path


@pytest.fixture
def k5_file(tmp_path):
    path = tmp_path / "k5.txt"
    path.write_text("".join(f"{u},{v}\n" for u, v in combinations(range(5), 2)))
    return str(path)


@pytest.fixture
def saved(spark, tmp_path):
    """Return a helper that runs a command with ``--save`` and reads its output as a DataFrame."""

    def run_command(*args: str):
        main([*args, "--save", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


@pytest.mark.parametrize(
    "command",
    [
        "",
        "estimate 4 5",
        "estimate 0 5 edges.txt",
        "count 4 -1 0 edges.txt",
        "count 4 5 2 edges.txt",
        "stream 5 64 1 9",
        "stream 5 0 1 9 --text inbox",
        "stream 5 64 1 9 --socket 8886",
        "run no_such_job tables",
        "run triangle_trials tables colours=3",
        "run live_socket_frequency_report tables port=8886",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_jobs_command_lists_names_and_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(JOBS)
    assert "triangle_count: Count the graph's triangles exactly." in lines


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


def test_estimate_command_prints_report(spark, k5_file, capsys):
    main(["estimate", "1", "2", k5_file, "--prime", "8191"])
    assert "|k5.txt|10|0|1|2|10|10|" in capsys.readouterr().out.replace(" ", "")


def test_count_command_reports_exact_count(saved, k5_file):
    assert_rows(
        saved("count", "3", "2", "1", k5_file), [("k5.txt", 10, 0, 3, 2, "exact", 10)]
    )


def test_load_command_reports_edge_count(saved, k5_file, tmp_path):
    assert_rows(saved("load", k5_file, str(tmp_path / "archive")), [("k5.txt", 10)])


def test_stream_command_reads_text_files(saved, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "items.txt").write_text("-3\n-3\n-4\n-4\n7\n")
    report_df = saved(
        "stream", "5", "4096", "-5", "0", "--text", str(tmp_path / "inbox")
    )
    assert_rows(report_df, [(5, 4, 2, -3, 0.5, 0.5)])


def test_stream_command_reads_archive(saved, small_dir):
    report_df = saved(
        *"stream 5 1024 10 100000000 --skip-bad-lines".split(),
        *["--archive", get_table_path(small_dir, "stream_lines")],
        *["--coefficients", get_table_path(small_dir, "hash_coefficients")],
    )
    assert_matches_sql(report_df, small_dir, STREAM_FREQUENCY_REPORT)


def test_run_command_forwards_options_to_job(saved, small_dir):
    assert_matches_sql(
        saved("run", "filter_range", small_dir, "left=-5", "right=20"),
        small_dir,
        "SELECT record_id, port, item FROM stream_items WHERE item BETWEEN -5 AND 20",
    )
