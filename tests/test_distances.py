"""Tests for the cumulative hop-distance distribution against brute-force all-pairs distances."""

from itertools import accumulate, pairwise

import pytest

from tests import brute_force
from tests.made_up_tables import make_adversarial_graph
from tests.support import (
    CLUSTER_PLAN_CONF,
    connect_duckdb,
    make_edge_df,
    collect_sorted_rows,
)
from tritally.operators.distances import (
    RESIDUAL_FRACTION,
    estimate_distance_distribution,
)
from tritally.plans import structure as jobs
from tritally.settings import PIECE_ROWS


def make_path_graph(start: int, num_vertices: int) -> list[tuple]:
    return list(pairwise(range(start, start + num_vertices)))


def assert_cumulative_shares_close(
    rows, expected_histogram: dict, tolerance: float
) -> None:
    hops, shares, pair_totals = zip(*rows)
    cumulative_counts = list(
        accumulate(count for _, count in sorted(expected_histogram.items()))
    )
    assert hops == tuple(range(1, len(rows) + 1)) and len(rows) <= len(
        cumulative_counts
    )
    assert (
        set(pair_totals) == {cumulative_counts[-1]}
        and shares[-1] == 1
        and sorted(shares) == list(shares)
    )
    assert all(
        abs(share - expected / cumulative_counts[-1]) <= tolerance
        for share, expected in zip(shares, cumulative_counts)
    )


# Maps each test case name to its edge list and Spark config overrides.
SMALL_GRAPHS = {
    "one edge": ([(1, 2), (2, 1), (3, 3)], {}),
    "awkward": (make_adversarial_graph(), {}),
    "shallow, nothing broadcast": (
        [*make_path_graph(0, 4), *((n, -1) for n in range(50))],
        CLUSTER_PLAN_CONF,
    ),
    "one chain too long for a task": (
        [*make_path_graph(0, 18), *make_path_graph(100, 16)],
        {PIECE_ROWS.key: 15},
    ),
}


def check_small_graph(spark, name: str) -> None:
    (edges, conf), session = SMALL_GRAPHS[name], spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    result_df = estimate_distance_distribution(
        make_edge_df(session, edges), sources=128
    )
    assert_cumulative_shares_close(
        collect_sorted_rows(result_df),
        brute_force.distance_histogram(edges),
        RESIDUAL_FRACTION,
    )


@pytest.mark.parametrize("name", SMALL_GRAPHS)
def test_distribution_is_exact_for_small_components(concurrently, spark, name):
    concurrently(check_small_graph, spark)


def test_sampled_estimate_for_long_path_is_within_tolerance(spark):
    result_df = estimate_distance_distribution(
        make_edge_df(spark, make_path_graph(0, 4000))
    )
    assert_cumulative_shares_close(
        collect_sorted_rows(result_df),
        {hops: 4000 - hops for hops in range(1, 4000)},
        0.03,
    )


def test_job_is_within_tolerance_and_deterministic(spark, small_dir):
    edges = connect_duckdb(small_dir).sql("FROM graph_edges").fetchall()
    rows = collect_sorted_rows(
        jobs.degrees_of_separation(spark, small_dir, sources=256)
    )
    assert_cumulative_shares_close(rows, brute_force.distance_histogram(edges), 0.03)
    assert (
        collect_sorted_rows(
            estimate_distance_distribution(make_edge_df(spark, edges[::-1]), 256)
        )
        == rows
    )
