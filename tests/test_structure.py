"""Check cores, trusses, components and sampled clustering against brute-force results."""

import math
import random
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.made_up_tables import make_adversarial_graph
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_edge_df,
    executed_plan,
    collect_sorted_rows,
)
from tritally.functions.kernels import pick_in_pieces, settle_piece
from tritally.functions.numeric import binomial_coefficient
from tritally.operators import clustering, cohesion, components, motifs, neighbors
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.routing import CORNER_SCHEMA
from tritally.plans import structure as jobs
from tritally.plans.structure_sql import VERTEX_CLUSTERING
from tritally.settings import PIECE_ROWS, TILE_ROWS

small_graphs = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=90
).map(lambda edges: sorted(brute_force.simple([*edges, (20, 21)])))


def component_rows(edges) -> list[tuple]:
    labels = brute_force.connected_components(edges)
    sizes = Counter(labels.values())
    edge_counts = Counter(labels[src] for src, _ in brute_force.simple(edges))
    triangle_counts = Counter(
        labels[vertex] for vertex, *_ in brute_force.triangles(edges)
    )
    return [
        (label, size, edge_counts[label], triangle_counts[label])
        for label, size in sizes.items()
    ]


def community_rows(edges) -> list[tuple]:
    triangle_edges = (
        combinations(triangle, 2) for triangle in brute_force.triangles(edges)
    )
    labels = brute_force.connected_components(
        pair for sides in triangle_edges for pair in combinations(sides, 2)
    )
    return [(*edge, *min_edge) for edge, min_edge in labels.items()]


def edge_rows(values: dict) -> list[tuple]:
    return [(*edge, value) for edge, value in values.items()]


EXPECTED = {
    "core_numbers": lambda edges: brute_force.core_numbers(edges).items(),
    "truss_numbers": lambda edges: edge_rows(brute_force.truss_numbers(edges)),
    "k_truss": lambda edges: edge_rows(brute_force.k_truss(edges, 4)),
    "component_triangles": component_rows,
    "triangle_communities": community_rows,
}


def check_iterative_job(open_scenario, scenario: str, name: str) -> None:
    session, data_dir = open_scenario(scenario)
    edges = connect_duckdb(data_dir).sql("FROM graph_edges").fetchall()
    assert_rows(getattr(jobs, name)(session, data_dir), EXPECTED[name](edges))


@pytest.mark.parametrize("name", EXPECTED)
@pytest.mark.parametrize("scenario", ["cluster plans", "sample", "hostile"])
def test_iterative_job_matches_brute_force(concurrently, open_scenario, scenario, name):
    concurrently(check_iterative_job, open_scenario)


def randomize_vertex_ids(edges) -> list[tuple]:
    """Relabel vertices with random ids so that id order does not reflect graph locality."""
    new_ids = random.Random(0).sample(range(10**9), 10_000)
    return [(new_ids[src], new_ids[dst]) for src, dst in edges]


PATH_GRAPH = randomize_vertex_ids((vertex, vertex + 1) for vertex in range(3000))
# 500 rings of four vertices, joined by triangles. Only edges in the two end rings have too little
# triangle support for a 4-truss.
TUBE_GRAPH = randomize_vertex_ids(
    (4 * ring + position, 4 * (ring + ring_offset) + (position + position_offset) % 4)
    for ring in range(500)
    for position in range(4)
    for ring_offset, position_offset in [(0, 1), (1, 0), (1, 1)]
    if ring + ring_offset < 500
)
CASCADE_CASES = {
    "core_numbers": (PATH_GRAPH, cohesion.core_numbers, 750),
    "truss_numbers": (TUBE_GRAPH, cohesion.truss_numbers, 1500),
    "k_truss": (TUBE_GRAPH, lambda edges: cohesion.k_truss(edges, 4), 1500),
    "component_triangles": (PATH_GRAPH, components.component_triangles, 375),
}


def check_cascade(spark, name: str) -> None:
    edges, operator, partition_rows = CASCADE_CASES[name]
    session = spark.newSession()
    session.conf.set(PIECE_ROWS.key, partition_rows)
    assert_rows(operator(make_edge_df(session, edges)), EXPECTED[name](edges))


def test_long_cascades_over_eight_partitions_converge_in_few_steps(spark, caplog):
    caplog.set_level("INFO", "tritally")
    with ThreadPoolExecutor() as pool:
        list(pool.map(partial(check_cascade, spark), CASCADE_CASES))
    step_counts = [
        int(count) for count in re.findall(r"peeling took (\d+) steps", caplog.text)
    ]
    assert len(step_counts) == 3 and all(1 < count <= 30 for count in step_counts)


@pytest.mark.parametrize("k", [3, 9, 40])
def test_k_truss_matches_brute_force_for_other_k(spark, k):
    expected = edge_rows(brute_force.k_truss(make_adversarial_graph(), k))
    assert_rows(
        cohesion.k_truss(make_edge_df(spark, make_adversarial_graph()), k), expected
    )


@pytest.mark.parametrize("min_common", [1, 3, 5, 12])
def test_suggestions_include_pairs_that_share_only_hubs(spark, min_common):
    hub_edges = [
        (hub, follower)
        for hub in range(100, 112)
        for follower in range(200, 240)
        if (hub * follower) % 17
    ]
    edges = make_adversarial_graph() + hub_edges
    adjacency = brute_force.neighbors(edges)
    expected = [
        (u, v, len(adjacency[u] & adjacency[v]))
        for u, v in combinations(sorted(adjacency), 2)
        if v not in adjacency[u] and len(adjacency[u] & adjacency[v]) >= min_common
    ]
    assert_rows(
        neighbors.suggest_triadic_closures(make_edge_df(spark, edges), min_common),
        expected,
    )


def test_suggestions_prune_follower_pairs_below_min_common(spark):
    # 5 billion follower pairs are one common neighbor short; only the 36 hub pairs qualify.
    edges_df = spark.range(100_000).selectExpr(
        "id AS src", "explode(sequence(-9L, -1L)) AS dst"
    )
    expected = [(*hubs, 100_000) for hubs in combinations(range(-9, 0), 2)]
    assert_rows(neighbors.suggest_triadic_closures(edges_df, 10), expected)


def test_candidate_pairs_exclude_followers_with_partial_hub_overlap(spark):
    rng, hubs = random.Random(1), range(-20, 0)
    hubs_by_follower = {
        follower: tuple(sorted(rng.sample(hubs, 10))) for follower in range(20_000)
    }
    followers_by_hubs = defaultdict(list)
    for follower, hub_set in hubs_by_follower.items():
        followers_by_hubs[hub_set].append(follower)
    expected = [
        (*pair, 10)
        for followers in followers_by_hubs.values()
        for pair in combinations(followers, 2)
    ]
    edges_df = make_edge_df(
        spark,
        (
            (follower, hub)
            for follower in hubs_by_follower
            for hub in hubs_by_follower[follower]
        ),
    )
    candidates_df, _ = neighbors.generate_candidate_pairs(
        RankedGraph(edges_df).lists.toDF("one", "higher"), 10
    )
    assert candidates_df.count() < len(expected) + 1000

    hub_pair_counts = Counter(
        pair
        for hub_set in hubs_by_follower.values()
        for pair in combinations(hub_set, 2)
    )
    assert_rows(
        neighbors.suggest_triadic_closures(edges_df, 10),
        expected + edge_rows(hub_pair_counts),
    )


def test_counts_motifs_per_graph_key(spark, both_plans):
    graphs = {
        "awkward": [
            e
            for e in brute_force.simple(make_adversarial_graph())
            if max(e) % 2**62 < 22
        ]
    }
    graphs |= {
        "k6": list(combinations(range(6), 2)),
        "loop": [(1, 1)],
        "tube": TUBE_GRAPH[:60],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "name string, src long, dst long")
    counts = {name: brute_force.count_motifs(edges) for name, edges in graphs.items()}
    expected = [
        (name, m, counts[name][m])
        for name in graphs
        for m in motifs.SUBGRAPH_MULTIPLICITIES
    ]
    assert_rows(motifs.count_four_vertex_motifs(edges_df, ["name"]), expected)


def test_counts_hub_motifs_without_enumerating_follower_pairs(spark):
    num_followers = 200_000
    edges_df = spark.range(num_followers).selectExpr(
        "id AS src", "explode(array(-1L, -2L)) AS dst"
    )
    motifs_df = motifs.count_four_vertex_motifs(edges_df).filter("occurrences > 0")
    assert_rows(
        motifs_df,
        [
            ("star", 2 * math.comb(num_followers, 3)),
            ("cycle", math.comb(num_followers, 2)),
        ],
    )
    beyond_int64_df = spark.range(1).select(binomial_coefficient(F.lit(10**10), 3))
    assert_rows(beyond_int64_df, [(math.comb(10**10, 3),)])


@pytest.mark.parametrize("tables", ["medium_dir", "hostile_dir"])
def test_sampled_clustering_is_accurate_and_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(
        f"""SELECT 1::BIGINT << floor(log2(degree))::INT, count(*), avg(clustering)
        FROM ({VERTEX_CLUSTERING}) WHERE degree > 1 GROUP BY 1 ORDER BY 1"""
    )
    estimates = collect_sorted_rows(jobs.approx_clustering_by_degree(spark, data_dir))
    for actual_row, expected_row in zip(estimates, expected.fetchall(), strict=True):
        assert (
            actual_row[:2] == expected_row[:2]
            and abs(actual_row[2] - expected_row[2]) <= 0.02
        )
    repartitioned_df = spark.read.parquet(
        f"{data_dir}/graph_edges.parquet"
    ).repartition(3)
    assert (
        collect_sorted_rows(clustering.estimate_clustering_by_degree(repartitioned_df))
        == estimates
    )


def test_outlier_regression_has_zero_slope_on_regular_graph(spark, tmp_path, caplog):
    caplog.set_level("INFO", "tritally")
    edges_df = make_edge_df(spark, combinations(range(4), 2))
    fit_path = str(tmp_path / "line")
    scores_df = clustering.score_degree_triangle_outliers(edges_df, fit_path)
    assert_rows(scores_df, [(vertex, 3, 3, 4.0, 1.0) for vertex in range(4)])
    assert_rows(spark.read.parquet(fit_path), [(math.log(4), 0.0)])
    assert "B = 0.0" in caplog.text


@given(small_graphs)
@settings(deadline=None)
def test_single_partition_labels_match_connected_components(edges):
    src, dst = zip(*edges)
    edge_batch = pa.record_batch(
        {"src": src, "dst": dst, "src_draw": src, "dst_draw": dst}
    )
    (labels,) = (
        batch.to_pydict() for batch in pick_in_pieces([edge_batch], piece_rows=1000)
    )
    assert dict(
        zip(labels["vertex"], labels["label"])
    ) == brute_force.connected_components(edges)


@given(small_graphs)
@settings(deadline=None)
def test_single_partition_converges_to_core_numbers(edges):
    degrees = {
        vertex: len(adjacent)
        for vertex, adjacent in brute_force.neighbors(edges).items()
    }
    columns = {
        "level": [min(map(degrees.get, edge)) for edge in edges],
        "count": [1] * len(edges),
    }
    for endpoint, ids in zip(("src", "dst"), zip(*edges)):
        columns |= {
            endpoint: ids,
            f"{endpoint}_value": [degrees[vertex] for vertex in ids],
        }
    (updates,) = settle_piece([pa.record_batch(columns)], ["src", "dst"], floor=0)
    assert degrees | dict(
        zip(*updates.to_pydict().values())
    ) == brute_force.core_numbers(edges)


@pytest.mark.parametrize(("hub_degree", "listings"), [(1000, 0), (6, 1)])
def test_enumerates_triangles_only_for_hub_pairs(
    spark, configure, monkeypatch, hub_degree, listings
):
    configure({TILE_ROWS.key: hub_degree})
    calls, original_corners = [], RankedGraph.corners
    monkeypatch.setattr(
        RankedGraph, "corners", lambda graph: calls.append(1) or original_corners(graph)
    )
    adjacency = brute_force.neighbors(make_adversarial_graph())
    pairs = list(combinations(sorted([*adjacency, 12345]), 2))
    expected = [
        (u, v, neighbor) for u, v in pairs for neighbor in adjacency[u] & adjacency[v]
    ]
    input_dfs = make_edge_df(spark, make_adversarial_graph()), make_edge_df(
        spark, pairs
    )
    assert_rows(neighbors.PairNeighborhoods(*input_dfs).shared(), expected)
    assert len(calls) == listings


def test_suggestions_shuffle_adjacency_lists_instead_of_pairs(spark, both_plans):
    adjacency = brute_force.neighbors(make_adversarial_graph())
    suggestions_df = neighbors.suggest_triadic_closures(
        make_edge_df(spark, make_adversarial_graph()), 3
    )
    assert not re.search(
        r"hashpartitioning\(src#\w+, dst#", executed_plan(suggestions_df)
    )
    non_edges = [
        (u, v) for u, v in combinations(sorted(adjacency), 2) if v not in adjacency[u]
    ]
    common_counts = [(u, v, len(adjacency[u] & adjacency[v])) for u, v in non_edges]
    assert_rows(suggestions_df, [row for row in common_counts if row[2] >= 3])


def test_edge_support_enumerates_triangles_once(spark, cluster_plans, monkeypatch):
    triangle_counter = spark.sparkContext.accumulator(0)
    original_corners = RankedGraph.corners

    def count_rows(batches):
        for batch in batches:
            triangle_counter.add(len(batch))
            yield batch

    monkeypatch.setattr(
        RankedGraph,
        "corners",
        lambda graph: original_corners(graph).mapInArrow(count_rows, CORNER_SCHEMA),
    )
    support_rows = clustering.edge_triangle_support(
        make_edge_df(spark, make_adversarial_graph())
    ).collect()
    assert triangle_counter.value == len(
        brute_force.triangles(make_adversarial_graph())
    )
    assert Counter({row[:2]: row[2] for row in support_rows}) == brute_force.support(
        make_adversarial_graph()
    )
