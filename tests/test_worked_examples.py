"""Check jobs against hand-computed results on small input tables."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests import made_up_tables
from tests.support import assert_rows
from tritally.plans.catalog import JOBS

MONDAY, TUESDAY = (datetime(2025, 3, day, tzinfo=UTC) for day in (3, 4))
HALF_A_MINUTE_LATER = TUESDAY + timedelta(seconds=30.5)

INPUT_TABLES = {
    # With these coefficients, a value hashes to its remainder and small values have sign +1.
    "hash_coefficients": [(j, 1, 0, 2, 1) for j in range(32)],
    # Triangle (0, 2, 4) with pendant edge (4, 5), plus a duplicate, a self-loop and a null endpoint.
    "graph_edges": [(0, 2), (2, 4), (4, 0), (4, 5), (2, 0), (7, 7), (None, 1)],
    "triangle_settings": [(1, 2, 1, 0), (2, 3, 1, 0)],
    # Item 1 arrives three times on Monday and once on Tuesday; 17 is one record, delivered twice.
    "stream_items": [
        *[(record_id, 1, 1, MONDAY, MONDAY) for record_id in range(3)],
        (3, 1, 1, MONDAY, TUESDAY),
        *[(4, 1, 17, None, TUESDAY)] * 2,
        (5, 1, None, TUESDAY, HALF_A_MINUTE_LATER),
    ],
    # At sketch width 16, items 1 and 17 collide in a counter with value 6.
    "sketch_settings": [(1, 3, 16, 0, 99, 2, 1), (2, 3, 32, 0, 99, 1, 1)],
}

EXPECTED_RESULTS = {
    "graph_profile": [(7, 1, 1, 1, 4, 4, 3, 5, 1, 0.6)],
    "clustering_by_degree": [(1, 1, 0, 0.0), (2, 2, 2, 1.0), (3, 1, 1, 1 / 3)],
    "edge_triangle_support": [
        (0, 2, 1, 1.0),
        (0, 4, 1, 0.5),
        (2, 4, 1, 0.5),
        (4, 5, 0, 0.0),
    ],
    "color_group_sizes": [(2, 3, 3, 4), (3, 0, 0, 4)],
    "triangle_accuracy_grid": [(1, 1, 4, 4.0, 3.0), (2, 1, 0, 0.0, 1.0)],
    "compact_edge_export": [(0, 2, 0, 1), (0, 4, 0, 2), (2, 4, 1, 2), (4, 5, 2, 3)],
    "frequency_spectrum": [(1, 2, 1, 0.2), (1, 4, 1, 0.8)],
    "heavy_changers": [(date(2025, 3, 4), 1, -2), (date(2025, 3, 4), 17, 2)],
    "top_k_sketch_error": [
        (1, 1, 4, 6.0, 0.5),
        (1, 17, 2, 6.0, 2.0),
        (2, 1, 4, 4.0, 0.0),
    ],
    "sketch_width_search": [(1, 32, True, 20.0, 20.0)],
    "stream_delivery_audit": [
        (1, date(2025, 3, 3), 3, 0, 0, 0, 0, None, 1.0),
        (1, date(2025, 3, 4), 3, 1, 1, 1, 1, 86400.0, 2.5),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


def check_job(spark, folder: str, name: str) -> None:
    assert_rows(JOBS[name](spark, folder), EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(concurrently, spark, folder, name):
    concurrently(check_job, spark, folder)
