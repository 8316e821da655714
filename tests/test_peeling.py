"""Tests for k-core and k-truss decomposition of graphs that span multiple partitions (pieces)."""

import random
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import assert_rows, make_edge_df, executed_plan
from tritally.functions import pieces
from tritally.operators import cohesion
from tritally.settings import PIECE_ROWS
from tritally.sources.scratch import write_table

SPARSE_EDGES = [
    pair
    for pair in combinations(range(60), 2)
    if random.Random(str(pair)).random() < 0.2
]


@pytest.fixture
def step_plans(monkeypatch):
    """Capture the physical plan of each peeling iteration, truncated at its first table scan."""
    plans = []

    def capture_plan_and_write(df, path):
        if "sender" in df.columns and "CoGroups" in (plan := executed_plan(df)):
            plans.append(plan.partition("Scan")[0])
        return write_table(df, path)

    monkeypatch.setattr("tritally.sources.scratch.write_table", capture_plan_and_write)
    return plans


def assert_cells_not_shuffled(step_plans: list[str]) -> None:
    assert len(step_plans) > 1
    assert all(
        plan.endswith("InMemoryTable") and "Exchange" not in plan for plan in step_plans
    )


def test_k_truss_does_not_reshuffle_triangles(spark, configure, step_plans):
    configure({PIECE_ROWS.key: 400})
    edges = SPARSE_EDGES + list(combinations(range(5), 2))
    expected = [
        (*edge, support) for edge, support in brute_force.k_truss(edges, 4).items()
    ]
    assert_rows(cohesion.k_truss(make_edge_df(spark, edges), 4), expected)
    assert_cells_not_shuffled(step_plans)


def test_truss_handles_edge_support_exceeding_partition_capacity(
    spark, configure, step_plans
):
    configure({PIECE_ROWS.key: 100})
    hubs = [-3, -2, -1]
    edges = [
        *combinations(hubs, 2),
        *((hub, neighbor) for hub in hubs for neighbor in range(55)),
    ]
    edges += [(0, 1), (1, 2), (0, 2), (3, 4), (-1, 70), (-2, 70)]
    expected_numbers = brute_force.truss_numbers(edges)
    expected_truss = brute_force.k_truss(edges, 4)
    edges_df = make_edge_df(spark, edges)
    assert_rows(
        cohesion.truss_numbers(edges_df),
        [(*edge, n) for edge, n in expected_numbers.items()],
    )
    assert_rows(
        cohesion.k_truss(edges_df, 4),
        [(*edge, n) for edge, n in expected_truss.items()],
    )
    assert_cells_not_shuffled(step_plans)


def test_core_numbers_handle_degree_exceeding_partition_capacity(
    spark, configure, step_plans
):
    configure({PIECE_ROWS.key: 200})
    edges = [
        *SPARSE_EDGES,
        (-1, -2),
        *((hub, neighbor) for hub in (-1, -2) for neighbor in range(40, 150)),
    ]
    expected = brute_force.core_numbers(edges).items()
    assert_rows(cohesion.core_numbers(make_edge_df(spark, edges)), expected)
    assert_cells_not_shuffled(step_plans)


def test_decreased_value_is_sent_only_to_affected_partitions():
    owner_columns = {"home0": [0] * 8, "home1": [1] * 4 + [2] * 4}
    star_batch = pa.record_batch(
        {"piece": [0] * 8, "src": [0] * 8, "dst": range(1, 9)} | owner_columns
    )
    piece_table = pa.Table.from_batches(
        pieces.build_piece([star_batch], (("src",), ("dst",)))
    )
    advance = partial(
        pieces.advance_piece, piece_table, giant_values=np.int32([]), limits=(0, 99)
    )
    first_output = advance(
        pieces.REPORT_SCHEMA.empty_table(), is_first=True, save=False
    ).to_pylist()
    assert {message["piece"]: message["values"] for message in first_output} == {
        0: [8],
        1: [8],
        2: [8],
    }

    incoming_messages = [
        message for message in first_output if message["piece"] == 0
    ] + [
        {
            "piece": 0,
            "sender": sender,
            "count": 4,
            "gaps": [0, 1, 1, 1],
            "values": [value] * 4,
        }
        for sender, value in ((1, 4), (2, 5))
    ]
    second_output = advance(
        pa.Table.from_pylist(incoming_messages, pieces.REPORT_SCHEMA),
        is_first=False,
        save=False,
    )
    assert {
        message["piece"]: message["values"]
        for message in second_output.to_pylist()
        if message["piece"]
    } == {2: [4]}
