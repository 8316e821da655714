"""Test graph partitioning based on edge blocks."""

import random
from collections import Counter
from itertools import combinations

from tests import brute_force
from tests.support import assert_rows, make_edge_df
from tritally.operators import cohesion
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.zones import LinkBlocks
from tritally.settings import PIECE_ROWS

VERTEX_IDS = [-(2**63), -1, 2**63 - 1, *range(57)]
EDGES = [
    pair
    for pair in combinations(VERTEX_IDS, 2)
    if random.Random(str(pair)).random() < 0.3
]


def test_truss_join_input_does_not_exceed_partition_size(spark, configure, monkeypatch):
    configure({PIECE_ROWS.key: 250})
    original_attach = SkewAwareLookup.attach
    join_sizes = []

    def spy_attach(lookup, rows, **kwargs):
        if "strength" in rows.columns:
            join_sizes.append(rows.count())
        return original_attach(lookup, rows, **kwargs)

    monkeypatch.setattr(SkewAwareLookup, "attach", spy_attach)
    expected = [
        (*edge, truss) for edge, truss in brute_force.truss_numbers(EDGES).items()
    ]
    assert_rows(cohesion.truss_numbers(make_edge_df(spark, EDGES)), expected)
    assert max(join_sizes, default=0) <= 250


def test_rows_are_preserved_when_task_writes_multiple_blocks(spark, configure):
    configure({PIECE_ROWS.key: 400, "spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rows = [(*edge, apex) for edge in EDGES for apex in (7, 2**40)]
    blocks = LinkBlocks.of(
        spark.createDataFrame(rows, "src long, dst long, apex long"), 200
    )
    labels = {vertex: label for label, vertex in enumerate(VERTEX_IDS[:40], start=1)}
    labeled_df = blocks.cells_with(
        spark.createDataFrame(labels.items(), "vertex long, mark int")
    )
    assert_rows(
        labeled_df,
        [(*row, *(labels.get(vertex, 0) for vertex in row[:2])) for row in rows],
    )
    expected_weights = Counter(
        vertex for src, dst, _ in rows for vertex in (src, src, dst)
    )
    assert_rows(blocks.weights(2, 1), expected_weights.items())
