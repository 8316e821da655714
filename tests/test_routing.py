"""Tests for triangle shuffle volume and count correctness as the number of partitions grows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.made_up_tables import HIGHEST, LOWEST, make_adversarial_graph
from tests.support import HASHES, assert_rows, make_edge_df, executed_plan
from tritally.functions import parcels
from tritally.functions.bundles import (
    BUNDLE_SCHEMA,
    MAX_BUNDLE_EDGES,
    bundle,
    bundle_sizes,
    unbundle,
)
from tritally.functions.hashing import MixedHashes
from tritally.operators import coloring
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.routing import MAX_COLORS_PER_LEVEL, Routing, map_per_graph
from tritally.operators.subgraphs import count_whole, count_subgraph_triangles
from tritally.settings import BROADCAST_ROWS, HOT_KEY_ROWS, PIECE_EDGES
from tritally.sources.scratch import materialize

VERTEX_IDS = [LOWEST, HIGHEST, -1, 2**31 - 1, 2**31, 2**32, 2**32 + 1, *range(8)]
graphs = st.lists(st.tuples(*[st.sampled_from(VERTEX_IDS)] * 2), max_size=80).map(
    lambda edges: sorted(brute_force.simple([*edges, (20, 21)]))
)

DENSE_EDGES = [
    pair
    for pair in combinations(range(400), 2)
    if random.Random(str(pair)).random() < 0.4
]


@pytest.fixture(scope="module")
def dense(spark):
    """Return edges and triangles of a graph whose adjacency lists span every partition."""
    return materialize(make_edge_df(spark, DENSE_EDGES)), brute_force.triangles(
        DENSE_EDGES
    )


def batches_to_tuples(batches) -> list[tuple]:
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def simulate_shuffle(batches) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches))
    return table.sort_by(
        [(name, "ascending") for name in parcels.ROUTING_COLUMNS]
    ).to_batches(3)


@given(graphs, st.lists(st.integers(1, 3), min_size=1, max_size=3), st.randoms())
@settings(deadline=None, max_examples=60)
def test_finds_each_triangle_once_for_any_levels_and_ranking(
    edges, colors_per_level, rng
):
    rank = {vertex: (rng.random(), vertex) for vertex in brute_force.neighbors(edges)}
    vertex, neighbor = zip(*(sorted(edge, key=rank.get) for edge in edges * 2))
    oriented = pa.record_batch({"vertex": vertex, "neighbor": neighbor})
    shuffled = simulate_shuffle(
        parcels.send([oriented], [], colors_per_level[0], listed=True)
    )
    for level, num_colors in enumerate(colors_per_level[1:], start=1):
        shuffled = simulate_shuffle(parcels.relay(shuffled, [], num_colors, level))
    triangles = batches_to_tuples(parcels.list_pieces(shuffled, []))
    assert sorted(tuple(sorted(row)) for row in triangles) == sorted(
        brute_force.triangles(edges)
    )
    assert all(row[0] == min(row, key=rank.get) for row in triangles)
    counts = pa.Table.from_batches(list(parcels.count_pieces(shuffled, [])))
    assert (np.sum(counts["edges"]), np.sum(counts["triangles"])) == (
        len(edges),
        len(triangles),
    )


@given(st.lists(graphs, min_size=1, max_size=4))
@settings(deadline=None, max_examples=60)
def test_graphs_sharing_a_task_and_vertex_ids_are_counted_separately(edge_lists):
    rows = [
        (str(n % 2), n // 2, *edge)
        for n, edges in enumerate(edge_lists)
        for edge in edges * 2
    ]
    rows.sort(key=lambda row: row[2:])
    batch = pa.record_batch(
        list(map(list, zip(*rows))), ["name", "number", "src", "dst"]
    )
    keys = ["name", "number"]
    partitions = (batch[: len(rows) // 2], batch[len(rows) // 2 :])
    actual = batches_to_tuples(
        count_whole(
            [packed for part in partitions for packed in bundle([part], keys)], keys
        )
    )
    assert sorted(actual) == sorted(
        (str(n % 2), n // 2, len(edges), len(brute_force.triangles(edges)))
        for n, edges in enumerate(edge_lists)
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 3), *[st.sampled_from(VERTEX_IDS)] * 2), min_size=1
    )
)
@settings(deadline=None)
def test_bundle_round_trip_preserves_edges_and_graph_ids(rows):
    batch = pa.record_batch(list(map(list, zip(*rows))), ["graph", "src", "dst"])
    bundles = pa.Table.from_batches(bundle([batch], ["graph"]))
    graph_ids = bundles["graph"].to_numpy()
    assert dict(zip(graph_ids, bundle_sizes(bundles))) == Counter(
        row[0] for row in rows
    )
    assert sorted(zip(*unbundle(bundles, graph_ids))) == sorted(rows)


def test_large_graph_is_split_into_bundles_of_bounded_size():
    ids = np.arange(10_000)
    batches = [pa.record_batch({"graph": ids * 0, "src": ids, "dst": ids + 1})] * 100
    sizes = bundle_sizes(pa.Table.from_batches(bundle(batches, ["graph"])))
    assert sizes.sum() == 100 * len(ids) and sizes.max() < MAX_BUNDLE_EDGES + len(ids)


@pytest.mark.parametrize(("colors", "runs"), [(2, 3), (4, 5), (16, 5)])
def test_estimate_shuffles_one_row_per_class_and_eight_bytes_per_sampled_edge(
    dense, colors, runs
):
    class_edges_df = coloring.explode_color_classes(colors, MixedHashes.draw(runs))(
        dense[0].coalesce(1)
    )
    bundles_df = map_per_graph(class_edges_df, bundle, ["class"], BUNDLE_SCHEMA)
    row_count, total_bytes = bundles_df.selectExpr(
        "count(*)", "sum(4 * size(ids) + 8 * size(wide_ids))"
    ).first()
    assert (
        row_count == colors * runs
        and total_bytes / len(DENSE_EDGES) < 1.1 * 8 * runs / colors
    )


@pytest.mark.parametrize(
    ("colors", "pieces"), [(2, 3), (5, 15), (10, 55), (20, 210), (45, 1225)]
)
def test_messages_and_bytes_stay_bounded_as_partition_count_grows(
    spark, dense, colors, pieces
):
    edges_df, triangles = dense
    graph = RankedGraph(edges_df, min_colors=colors)
    total_bytes = 0
    assert graph.routing.pieces == pieces and len(graph.routing.shades) == 1 + (
        colors > 10
    )
    size_expr = "8 * size(concat(lows, wide_ids)) + 4 * size(concat(left_sizes, right_sizes, ids))"
    for level_df in graph.parcels():
        task_stats_df = level_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum(F.expr(size_expr))
        )
        _, message_counts, byte_counts = zip(*task_stats_df.collect())
        assert max(message_counts) <= 2 * MAX_COLORS_PER_LEVEL**2
        total_bytes += sum(byte_counts)
    # The bound is about half the cost of replicating each 16-byte edge once per color.
    assert total_bytes / len(DENSE_EDGES) <= 16 * (colors / 2 + 1.5)
    assert_rows(graph.triangle_totals(), [(len(triangles),)])
    assert_rows(
        coloring.count_exact_triangles_by_color(edges_df, colors, HASHES),
        [(len(triangles),)],
    )


def test_color_triple_counts_with_multilevel_routing(spark, dense):
    edges_df, triangles = dense
    _, a, b, *_ = HASHES.rows[0]
    counts = Counter(brute_force.color_signatures(triangles, a, b, 8191, 12))
    actual_df = coloring.count_triangles_per_color_triple(edges_df, 12, HASHES).filter(
        "triangles > 0"
    )
    assert_rows(actual_df, [(*triple, count) for triple, count in counts.items()])


def test_small_partitions_use_multilevel_routing_with_many_senders(
    spark, configure, dense
):
    configure({PIECE_EDGES.key: 500})
    edges_df, triangles = dense
    graph = RankedGraph(edges_df)
    assert len(graph.routing.shades) == 2 and graph.routing.senders > 200
    totals_df = (
        graph.piece_counts()
        .groupBy("left_color", "right_color")
        .sum("edges", "triangles")
    )
    _, _, edge_counts, triangle_counts = zip(*totals_df.collect())
    assert (sum(edge_counts), sum(triangle_counts)) == (
        len(DENSE_EDGES),
        len(triangles),
    ) and max(edge_counts) < 2 * 500


@pytest.mark.parametrize("rows", [10**8, 10**9, 10**11, 5 * 10**12])
def test_routing_plan_bounds_partition_size_for_large_graphs(spark, rows):
    routing = Routing.plan(spark, rows, rows)
    assert 2 * rows / routing.colors**2 <= PIECE_EDGES.default
    assert len(routing.shades) <= 3 and max(routing.shades) <= MAX_COLORS_PER_LEVEL
    required_tasks = max(
        rows / PIECE_EDGES.default, spark.sparkContext.defaultParallelism
    )
    assert routing.closers <= 2 * required_tasks


def test_high_degree_vertex_does_not_overload_any_partition(spark, configure):
    configure({PIECE_EDGES.key: 2000})
    wheel_df = spark.range(1, 20_001).selectExpr(
        "id AS src", "explode(array(0, id % 20000 + 1)) dst"
    )
    counts_df = RankedGraph(wheel_df).piece_counts()
    totals = (
        counts_df.groupBy("left_color", "right_color")
        .sum("edges", "triangles")
        .collect()
    )
    assert (
        max(edge_count for color, _, edge_count, _ in totals if color is not None)
        <= 2000
    )
    assert [sum(row[column] for row in totals) for column in (2, 3)] == [40_000, 20_000]


def test_wedges_between_two_hubs_are_distributed_across_tasks(spark, configure):
    configure({PIECE_EDGES.key: 10_000, HOT_KEY_ROWS.key: 200, BROADCAST_ROWS.key: 100})
    configure({"spark.sql.adaptive.enabled": "false"})
    hub_edges_df = spark.range(40_000).selectExpr(
        "id AS src", "explode(array(-1L, -2L)) AS dst"
    )
    graph = RankedGraph(hub_edges_df.union(make_edge_df(spark, [(-1, -2)])))
    task_counts = graph.corners().groupBy(F.spark_partition_id()).count().collect()
    assert (
        max(row[1] for row in task_counts) < 40_000 / 6
        and sum(row[1] for row in task_counts) == 40_000
    )


def test_trials_with_few_colors_shuffle_edges_once_and_reduce_wedges(
    spark, dense, monkeypatch
):
    edges_df, hashes = dense[0], MixedHashes.draw(5)
    # Disable checkpointing so the whole job appears in a single plan.
    monkeypatch.setattr("tritally.operators.subgraphs.checkpoint", lambda df: df)
    plan = executed_plan(coloring.triangle_trials(edges_df, 4, hashes))
    # One exchange shuffles the edges; the other aggregates the counts.
    assert plan.count("- Exchange ") == 2 and "Join" not in plan

    def count_wedges(df, *group_cols: str) -> int:
        return (
            df.groupBy(*group_cols, "src")
            .count()
            .selectExpr("sum(count * (count - 1))")
            .first()[0]
        )

    assert count_wedges(
        coloring.explode_color_classes(4, hashes)(edges_df), "class"
    ) < 0.35 * count_wedges(edges_df)


def test_subgraph_too_large_for_one_task_is_partitioned(spark, configure):
    configure({PIECE_EDGES.key: 200})
    edge_lists = [
        make_adversarial_graph(),
        *(list(combinations(range(size), 2)) for size in range(2, 9)),
    ]
    rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(edge_lists) for edge in edges
    ]
    counts_df = count_subgraph_triangles(
        spark.createDataFrame(rows, "g int, src long, dst long"), ["g"]
    )
    expected = [
        (
            graph_id,
            len(brute_force.simple(edges)),
            len(brute_force.triangles(edges)),
            graph_id == 0,
        )
        for graph_id, edges in enumerate(edge_lists)
    ]
    totals_df = counts_df.groupBy("g").agg(
        F.sum("edges"), F.sum("triangles"), F.count("*") > 1
    )
    assert_rows(totals_df, expected)
