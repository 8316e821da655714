"""Tests that every job with a reference SQL query returns the same rows as that query.

Jobs without one run on empty tables and must return no rows or only zeros. Every job's output
schema must match the documented column names and types.
"""

import re
from importlib import import_module
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tritally.plans.catalog import JOBS

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

COLUMNS_DOC_PATH = Path(__file__).parents[1] / "docs" / "columns.md"
DOCUMENTED_COLUMNS = dict(
    re.findall(r"\| `(\w+)` \| `(.+)` \|", COLUMNS_DOC_PATH.read_text())
)

# Jobs whose query plan depends on the configured size thresholds.
SIZE_DEPENDENT_JOBS = [
    "triangle_count_report_exact",
    "compact_edge_export",
    "triangle_listing",
    "triangle_trials",
    "color_group_sizes",
    "copurchase_triangles",
    "edge_triangle_support",
    "pair_common_neighbors",
    "triangle_closing_suggestions",
    "edge_table_merge",
    "vertex_triangles_upsert",
    "fake_vertex_purge",
    "triangles_per_color_class",
    "frequency_moments_by_range",
    "heavy_changers",
    "signed_frequency_estimates",
    "top_k_sketch_error",
    "histogram_upsert_restart",
    "stream_triangle_count",
]

JOBS_BY_SCENARIO = {
    "cluster plans": SIZE_DEPENDENT_JOBS,
    "sample": SQL_BY_JOB,
    "hostile": SQL_BY_JOB,
    "empty": [name for name in JOBS if "socket" not in name],
}


def check_job(open_scenario, scenario: str, name: str) -> None:
    session, data_dir = open_scenario(scenario)
    result_df = JOBS[name](session, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == DOCUMENTED_COLUMNS[name]
    if name in SQL_BY_JOB:
        assert_matches_sql(result_df, data_dir, SQL_BY_JOB[name])
    else:
        assert all(row[-1] == 0 for row in result_df.drop("elapsed_ms").collect())


@pytest.mark.parametrize(
    ("scenario", "name"),
    [
        (scenario, name)
        for scenario, names in JOBS_BY_SCENARIO.items()
        for name in names
    ],
)
def test_job_returns_expected_schema_and_rows(
    concurrently, open_scenario, scenario, name
):
    concurrently(check_job, open_scenario)
