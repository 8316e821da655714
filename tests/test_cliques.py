"""Tests for maximal clique enumeration against a brute-force reference."""

import math
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.made_up_tables import make_adversarial_graph
from tests.support import assert_rows, connect_duckdb, make_edge_df
from tritally.operators.cliques import find_local_cliques, find_maximal_cliques
from tritally.operators.motifs import count_four_vertex_motifs
from tritally.plans import structure as jobs


@given(st.lists(st.tuples(st.integers(-6, 6), st.integers(-6, 6)), max_size=120))
@settings(deadline=None)
def test_local_cliques_match_brute_force(edges):
    edges = brute_force.simple([*edges, (20, 21)])
    assert sorted(find_local_cliques(edges)) == sorted(
        brute_force.maximal_cliques(edges)
    )


def test_handles_hubs_and_overlapping_cliques(spark, both_plans):
    expected = [
        (c, len(c))
        for c in brute_force.maximal_cliques(make_adversarial_graph())
        if len(c) > 2
    ]
    assert_rows(
        find_maximal_cliques(make_edge_df(spark, make_adversarial_graph())), expected
    )


def test_finds_each_clique_once_in_complete_and_moon_moser_graphs(spark):
    complete_edges = combinations(range(-120, 0), 2)
    moon_moser_edges = (
        pair for pair in combinations(range(21), 2) if pair[0] // 3 != pair[1] // 3
    )
    size_counts_df = (
        find_maximal_cliques(make_edge_df(spark, [*complete_edges, *moon_moser_edges]))
        .groupBy("clique_size")
        .count()
    )
    assert_rows(size_counts_df, [(7, 3**7), (120, 1)])


def test_hub_triangle_with_common_neighbors_is_not_maximal(spark):
    follower_edges_df = spark.range(50_000).selectExpr(
        "id AS src", "explode(array(-3L, -2L, -1L)) AS dst"
    )
    cliques_df = find_maximal_cliques(
        follower_edges_df.union(make_edge_df(spark, combinations((-3, -2, -1), 2)))
    )
    assert_rows(cliques_df.groupBy("clique_size").count(), [(4, 50_000)])


def test_job_returns_distinct_maximal_cliques_covering_all_triangles(spark, medium_dir):
    edges = connect_duckdb(medium_dir).sql("FROM graph_edges").fetchall()
    adjacency = brute_force.neighbors(edges)
    cliques = [
        tuple(row.members) for row in jobs.maximal_cliques(spark, medium_dir).collect()
    ]
    assert len(set(cliques)) == len(cliques)
    assert not any(
        set.intersection(*map(adjacency.get, members)) for members in cliques
    )
    covered_triangles = {
        triangle for members in cliques for triangle in combinations(members, 3)
    }
    assert covered_triangles == brute_force.triangles(edges)


@pytest.mark.parametrize("size", [4, 150])
def test_counts_four_cliques_in_complete_graph(spark, size):
    motifs_df = count_four_vertex_motifs(
        make_edge_df(spark, combinations(range(size), 2))
    )
    assert_rows(motifs_df.filter("occurrences > 0"), [("clique", math.comb(size, 4))])
