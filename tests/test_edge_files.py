"""Tests for reading and loading edge text files, and for the two triangle reports."""

import gzip
import math
from collections import defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.errors import PySparkException

from tests import brute_force, made_up_tables
from tests.support import HASHES, assert_rows, connect_duckdb, collect_sorted_rows
from tritally.operators.reports import (
    build_triangle_count_report,
    build_triangle_estimates_report,
)
from tritally.plans import edge_files as jobs
from tritally.plans.edge_files_sql import EDGE_FILE_LOAD, TRIANGLE_COUNT_REPORT_EXACT
from tritally.sources.edge_files import EdgeArchive, read_edges

K10_CSV = "".join(f"{u},{v}\n" for u, v in combinations(range(1, 11), 2))


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def graphs(folder) -> dict[str, list]:
    edges_by_dataset = defaultdict(list)
    for dataset, *edge in connect_duckdb(folder).sql(EDGE_FILE_LOAD).fetchall():
        edges_by_dataset[dataset].append(tuple(edge))
    return edges_by_dataset


def test_uses_file_name_as_dataset_name(spark, tmp_path):
    (tmp_path / "a b+c%.txt").write_bytes(b"\xef\xbb\xbf1,2\r\n 2 ,+3,9\r\n")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"-4,005"))
    expected = [("a b+c%.txt", 1, 2), ("a b+c%.txt", 2, 3), ("packed.txt.gz", -4, 5)]
    assert_rows(read_edges(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("line", ["", "src,dst", "1", "1,2.5", "1,9223372036854775808"])
def test_malformed_line_fails_job_unless_skipped(spark, tmp_path, line):
    path = tmp_path / "edges.txt"
    path.write_text(f"1,2\n{line}\n3,4\n")
    with pytest.raises(PySparkException, match=f"bad edge line in edges.txt: '{line}'"):
        read_edges(spark, str(path)).count()
    assert read_edges(spark, str(path), skip_bad_lines=True).count() == 2


def test_reloading_dataset_overwrites_its_edges_and_quarantine(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("1,2\n1,2\noops\n")
    (input_dir / "b.txt").write_text("5,5\n5,x\n")
    archive = EdgeArchive(spark, str(tmp_path / "archive"))
    archive.load(str(input_dir), skip_bad_lines=True)
    assert_rows(
        archive.quarantine(),
        [("a.txt", "oops", "one_field"), ("b.txt", "5,x", "not_integer")],
    )

    (input_dir / "a.txt").write_text("8,9\n")
    archive.load(str(input_dir / "a.txt"))
    with pytest.raises(PySparkException, match="bad edge line in b.txt"):
        archive.load(str(input_dir))
    reopened_archive = EdgeArchive(spark, str(tmp_path / "archive"))
    assert_rows(reopened_archive.edges(), [("a.txt", 8, 9), ("b.txt", 5, 5)])
    assert_rows(reopened_archive.quarantine(), [("b.txt", "5,x", "not_integer")])


@pytest.mark.parametrize("file", ["a b.txt", "dataset=a%20b.txt/part-0"])
def test_reloading_emptied_file_removes_its_rows(spark, tmp_path, file):
    archive = EdgeArchive(spark, str(tmp_path / "archive"))
    path = tmp_path / "inbox" / file
    path.parent.mkdir(parents=True)
    for text, expected in (("1,2\nbad\n", [("a b.txt",)]), ("", [])):
        path.write_text(text)
        archive.load(str(tmp_path / "inbox"), skip_bad_lines=True)
        for df in (archive.edges(), archive.quarantine()):
            assert_rows(df.select("dataset"), expected)


def test_lines_with_byte_order_marks_are_quarantined_unchanged(spark, tmp_path):
    texts = ["\ufeff1,2", "\ufeff\ufeff3,4", "\ufeff", "5\ufeff,6", None]
    lines = [
        (str(offset), text)
        for offset in range(5)
        for text in texts[offset:] + texts[:offset]
    ]
    data_dir = made_up_tables.write(
        tmp_path, {"edge_lines": [(0, *line) for line in lines]}
    )
    assert_rows(jobs.edge_file_load(spark, data_dir, output=f"{data_dir}/archive"), [])
    quarantine_df = EdgeArchive(spark, f"{data_dir}/archive").quarantine().drop("fault")
    assert_rows(quarantine_df, [(dataset, text or "") for dataset, text in lines])


def test_reports_log_elapsed_time(spark, tmp_path, caplog):
    caplog.set_level("INFO", "tritally")
    path = tmp_path / "k10.txt"
    path.write_text(K10_CSV)
    estimates_df = build_triangle_estimates_report(spark, str(path), 1, 3)
    assert_rows(estimates_df, [("k10.txt", 45, 0, 1, 3, 120, 120)])
    assert (
        "vertex coloring: 3 run(s)" in caplog.text
        and "edge buckets: 1 run(s)" in caplog.text
    )
    approx_df = build_triangle_count_report(spark, str(path), 2, 1, 0, hashes=HASHES)
    assert_rows(approx_df, [("k10.txt", 45, 0, 2, 1, "approx", 80)])
    exact_df = build_triangle_count_report(spark, str(path), 9, 2, 1)
    assert_rows(exact_df, [("k10.txt", 45, 0, 9, 2, "exact", 120)])
    assert "exact count" in caplog.text and "per run" in caplog.text


def test_count_report_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("src,dst\n" + K10_CSV)
    with pytest.raises(PySparkException, match="bad edge line"):
        build_triangle_count_report(spark, str(tmp_path), 2, 1, 1)


@pytest.mark.parametrize(
    "arguments",
    [("x", 0, 1, 0), ("x", 1, -1, 1), ("x", 1, 1, 2), ("x", None, 1, 0), ("", 1, 1, 0)],
)
def test_count_report_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        build_triangle_count_report(spark, *arguments)


def test_estimates_report_matches_reference(spark, folder, graphs):
    connection = connect_duckdb(folder)
    coefficients = connection.sql(
        "SELECT a, b FROM hash_coefficients ORDER BY j LIMIT 5"
    ).fetchall()
    exact_rows = sorted(connection.sql(TRIANGLE_COUNT_REPORT_EXACT).fetchall())
    rows = collect_sorted_rows(jobs.triangle_estimates_report(spark, folder))
    for row, (dataset, num_edges, num_bad_lines, *_, exact_count) in zip(
        rows, exact_rows, strict=True
    ):
        triangles = brute_force.triangles(graphs[dataset])
        monochromatic_counts = [
            sum(
                len({(a * v + b) % 8191 % 4 for v in triangle}) == 1
                for triangle in triangles
            )
            for a, b in coefficients
        ]
        assert row[:6] == (
            dataset,
            num_edges,
            num_bad_lines,
            4,
            5,
            16 * median(monochromatic_counts),
        )
        assert abs(row[6] - exact_count) <= 25 * math.sqrt(exact_count)


def test_unbiased_estimates_are_within_error_bound(spark, folder, graphs):
    rows = collect_sorted_rows(jobs.unbiased_triangle_estimate(spark, folder))
    datasets = (
        connect_duckdb(folder).sql("SELECT DISTINCT dataset FROM edge_lines").fetchall()
    )
    assert [row[:1] for row in rows] == sorted(datasets)
    for dataset, estimate in rows:
        exact_count = len(brute_force.triangles(graphs[dataset]))
        shared_edge_pairs = brute_force.count_triangle_pairs_sharing_edge(
            graphs[dataset]
        )
        assert abs(estimate - exact_count) <= 3 * math.sqrt(
            15 * exact_count + 6 * shared_edge_pairs
        )
