"""Test exact triangle counts, coloring and bucketing on graphs with known results."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.made_up_tables import make_adversarial_graph, wheel
from tests.support import (
    HASHES,
    assert_rows,
    connect_duckdb,
    make_edge_df,
    collect_sorted_rows,
)
from tritally.functions.hashing import LinearHashes, MixedHashes
from tritally.operators import bucketing, coloring, export, graph
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.triangle_experiments import run_adaptive_triangle_trials
from tritally.operators.triangles import list_triangles, triangle_count
from tritally.plans import triangles as jobs
from tritally.sources.tables import read_hashes

K10 = list(combinations(range(1, 11), 2))

# Graph name -> (edges, raw edge count, distinct edge count, triangle count).
KNOWN_GRAPHS = {
    "single": ([(1, 2)], 1, 1, 0),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 4, 4, 0),
    "bowtie": ([(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (3, 5)], 6, 6, 2),
    "k4": (list(combinations(range(1, 5), 2)), 6, 6, 4),
    "k10": (K10, 45, 45, 120),
    "dirty": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (None, 1)], 6, 3, 1),
    "large ids": (list(combinations((2000000, 3000000, 2147483647), 2)), 3, 3, 1),
    "negative": ([(-1, 2), (2, 3), (-1, 3)], 3, 3, 1),
    "wheel": (wheel(100), 200, 200, 100),
}


@pytest.fixture(scope="module")
def medium_edges(medium_dir):
    return connect_duckdb(medium_dir).sql("FROM graph_edges").fetchall()


def test_counts_edges_and_triangles_per_graph_key(spark, both_plans):
    rows = [
        (name, *edge) for name, (edges, *_) in KNOWN_GRAPHS.items() for edge in edges
    ]
    edges_df = spark.createDataFrame(rows, "name string, src bigint, dst bigint")
    results = [
        graph.count_edges(edges_df, ["name"]),
        graph.canonical_edges(edges_df, ["name"]).groupBy("name").count(),
        triangle_count(edges_df, ["name"]),
    ]
    for index, result_df in enumerate(results, start=1):
        assert_rows(
            result_df, [(name, case[index]) for name, case in KNOWN_GRAPHS.items()]
        )


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(5)
    graphs = [
        [
            (rng.randrange(size), int(size * rng.random() ** 3))
            for _ in range(size * density)
        ]
        for size in (4, 20, 60)
        for density in (1, 4, 30)
    ]
    rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(graphs) for edge in edges
    ]
    triangles_df = list_triangles(
        spark.createDataFrame(rows, "g int, src int, dst int"), ["g"]
    )
    expected = enumerate(map(brute_force.triangles, graphs))
    assert_rows(
        triangles_df,
        [
            (graph_id, *triangle)
            for graph_id, triangles in expected
            for triangle in triangles
        ],
    )


def test_forward_adjacency_lists_stay_short_for_hubs(spark):
    adjacency_df = RankedGraph(make_edge_df(spark, wheel(5000))).lists
    assert adjacency_df.agg(F.max(F.size("forward"))).first()[0] <= 3


def test_trials_support_more_runs_than_are_compiled(spark):
    hashes = LinearHashes.draw(70)
    triangles = brute_force.triangles(make_adversarial_graph())
    expected = [
        (j, brute_force.color_estimate(triangles, a, b, hashes.prime, 3))
        for j, a, b, *_ in hashes.rows
    ]
    assert_rows(
        coloring.triangle_trials(
            make_edge_df(spark, make_adversarial_graph()), 3, hashes
        ),
        expected,
    )


def test_timed_runs_report_partition_statistics(spark, hostile_dir, tmp_path):
    timings_df = jobs.timed_triangle_runs(
        spark, hostile_dir, colors=[3], runs=2, output=f"{tmp_path}/t"
    )
    edges = brute_force.simple(make_adversarial_graph())
    triangles = brute_force.triangles(make_adversarial_graph())
    expected = []
    for j, a, b, *_ in read_hashes(spark, hostile_dir, 2).rows:
        pairs, triples = (
            brute_force.color_signatures(rows, a, b, 8191, 3)
            for rows in (edges, triangles)
        )
        edge_counts = Counter(
            tuple(sorted([*pair, third])) for pair in pairs for third in range(3)
        )
        triangle_counts = Counter(triples)
        mono_edges, mono_triangles = (
            [counts[c, c, c] for c in range(3)]
            for counts in (edge_counts, triangle_counts)
        )
        expected.append(
            (
                "exact",
                3,
                j,
                max(edge_counts.values()),
                max(triangle_counts.values()),
                len(triangles),
            )
        )
        expected.append(
            (
                "approx",
                3,
                j,
                max(mono_edges),
                max(mono_triangles),
                9 * sum(mono_triangles),
            )
        )
    assert_rows(timings_df.filter("elapsed_ms > 0").drop("elapsed_ms"), expected)
    mean_timings = timings_df.groupBy("method", "colors").avg("elapsed_ms").collect()
    assert_rows(spark.read.parquet(f"{tmp_path}/t"), mean_timings)
    for options in ({"colors": [0]}, {"runs": 0}, {"methods": ["guess"]}):
        with pytest.raises(ValueError):
            jobs.timed_triangle_runs(spark, hostile_dir, **options)


def test_export_writes_plain_text_with_contiguous_ids(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges_df = make_edge_df(spark, make_adversarial_graph())
    simple_edges = brute_force.simple(make_adversarial_graph())
    new_ids = {
        vertex: n
        for n, vertex in enumerate(sorted(brute_force.neighbors(simple_edges)))
    }
    export.export_compact_edges(edges_df, str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("edges/*.txt")
        for line in file.read_text().split()
    ]
    assert sorted(lines) == sorted(
        f"{new_ids[src]},{new_ids[dst]}" for src, dst in simple_edges
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/dictionary"), new_ids.items())
    monkeypatch.setattr(export, "MAX_VERTICES", len(new_ids) - 1)
    with pytest.raises(ValueError, match="do not fit"):
        export.export_compact_edges(edges_df, f"{tmp_path}/too-many")


def test_adjacency_pages_split_hubs_and_preserve_all_neighbors(spark, both_plans):
    pages_df = graph.build_adjacency_pages(
        make_edge_df(spark, make_adversarial_graph()), page_size=8
    )
    expected = brute_force.neighbors(make_adversarial_graph())
    exploded_df = pages_df.withColumn("neighbor", F.explode("neighbors"))
    assert exploded_df.filter("page != pmod(xxhash64(neighbor), pages)").isEmpty()
    assert_rows(
        exploded_df.select("vertex", "pages", "neighbor"),
        [
            (v, math.ceil(len(neighbors) / 8), w)
            for v, neighbors in expected.items()
            for w in neighbors
        ],
    )
    assert all(
        row.neighbors == sorted(row.neighbors)[:24] for row in pages_df.collect()
    )


@pytest.mark.parametrize(
    ("colors", "palette", "estimate"),
    [(2, [0, 1, 0, 1, 0, 1, 1, 0, 1, 0], 80), (4, [2, 3, 0, 1, 2, 3, 1, 2, 3, 0], 32)],
)
def test_coloring_of_complete_graph(spark, colors, palette, estimate):
    edges_df = make_edge_df(spark, K10)
    assert_rows(
        coloring.color_vertices(edges_df, colors, HASHES), enumerate(palette, start=1)
    )
    assert_rows(
        coloring.approx_triangles_by_color(edges_df, colors, HASHES[:1]), [(estimate,)]
    )


def test_color_triple_counts_of_complete_graph(spark):
    assert_rows(
        coloring.count_triangles_per_color_triple(make_edge_df(spark, K10), 2, HASHES),
        [(0, 0, 0, 10), (0, 0, 1, 50), (0, 1, 1, 50), (1, 1, 1, 10)],
    )


def test_each_triangle_is_contained_in_its_color_triple_partition(spark):
    edges_df = make_edge_df(spark, make_adversarial_graph())
    color_by_vertex = dict(coloring.color_vertices(edges_df, 3, HASHES).collect())
    replicated_df = coloring.replicate_edges(edges_df, 3, HASHES)
    matching_triangles = [
        row[3:]
        for row in collect_sorted_rows(
            list_triangles(replicated_df, coloring.COLOR_TRIPLE_COLUMNS)
        )
        if list(row[:3]) == sorted(color_by_vertex[vertex] for vertex in row[3:])
    ]
    assert sorted(matching_triangles) == sorted(
        brute_force.triangles(make_adversarial_graph())
    )


@pytest.mark.parametrize("hashes", [LinearHashes.draw(1), MixedHashes.draw(1)])
def test_sum_over_color_triples_is_exact(spark, hashes):
    count_df = coloring.count_exact_triangles_by_color(
        make_edge_df(spark, make_adversarial_graph()), 7, hashes
    )
    assert_rows(count_df, [(len(brute_force.triangles(make_adversarial_graph())),)])


def test_estimate_is_exact_with_one_color_or_bucket(spark):
    edges_df = make_edge_df(spark, K10 * 2)
    assert_rows(
        coloring.approx_triangles_by_color(edges_df, 1, MixedHashes.draw(2)), [(120,)]
    )
    assert_rows(bucketing.approx_triangles_by_bucket(edges_df, 1), [(120,)])


def test_exact_trials_return_same_count(spark):
    trials_df = coloring.triangle_trials(
        make_edge_df(spark, K10), 4, HASHES[:2], method="exact"
    )
    assert_rows(trials_df, [(0, 120), (1, 120)])


def test_trials_without_triangles_return_zero(spark):
    trials_df = coloring.triangle_trials(make_edge_df(spark, [(1, 2)]), 2, HASHES)
    assert_rows(trials_df, [(run, 0) for run in range(5)])


def test_median_of_even_number_of_runs(spark):
    trials_df = spark.createDataFrame([(0,), (1,), (2,), (9,)], "estimate bigint")
    assert_rows(coloring.summarize_trials(trials_df, "estimate"), [(1.5, 3.0)])


def test_congruent_ids_bias_only_linear_hashes(spark):
    triangles = [(base, base + 8191, base + 2 * 8191) for base in range(800)]
    edges_df = make_edge_df(
        spark, (edge for triangle in triangles for edge in combinations(triangle, 2))
    )
    assert_rows(coloring.approx_triangles_by_color(edges_df, 4, HASHES), [(16 * 800,)])
    (estimate,) = coloring.approx_triangles_by_color(
        edges_df, 4, MixedHashes.draw(9)
    ).first()
    assert abs(estimate - 800) <= 3 * math.sqrt(15 * 800)


def test_adaptive_trials_stop_on_convergence(spark):
    result_df = run_adaptive_triangle_trials(
        make_edge_df(spark, K10), 1, MixedHashes.draw(12)
    )
    assert_rows(result_df, [(5, 120, 120.0, 0.0, True)])


def test_adaptive_trials_stop_mid_batch(spark):
    edges_df = make_edge_df(spark, make_adversarial_graph())
    hashes = MixedHashes.draw(40)
    estimates = [
        estimate
        for _, estimate in collect_sorted_rows(
            coloring.triangle_trials(edges_df, 2, hashes)
        )
    ]

    def has_converged(num_runs: int) -> bool:
        mean = sum(estimates[:num_runs]) / num_runs
        variance = sum((estimate - mean) ** 2 for estimate in estimates[:num_runs]) / (
            num_runs - 1
        )
        return math.sqrt(variance / num_runs) <= 0.04 * mean

    expected_runs = next(
        num_runs for num_runs in range(5, 41) if has_converged(num_runs)
    )
    result = run_adaptive_triangle_trials(edges_df, 2, hashes, tolerance=0.04).first()
    assert 5 < expected_runs < 40 and (result.runs, result.converged) == (
        expected_runs,
        True,
    )


def test_buckets_are_balanced_and_bucket_counts_are_exact(
    spark, medium_dir, medium_edges
):
    bucketed_rows = collect_sorted_rows(jobs.bucket_edges(spark, medium_dir))
    assert sorted(row[1:] for row in bucketed_rows) == sorted(
        brute_force.simple(medium_edges)
    )
    buckets = [
        [row[1:] for row in bucketed_rows if row[0] == bucket] for bucket in range(4)
    ]
    assert all(
        abs(len(edges) - len(bucketed_rows) / 4) <= 3 * math.sqrt(len(bucketed_rows))
        for edges in buckets
    )

    counts = [len(brute_force.triangles(edges)) for edges in buckets]
    assert_rows(jobs.triangles_per_bucket(spark, medium_dir), enumerate(counts))
    assert_rows(
        jobs.approx_triangles_by_bucket(spark, medium_dir), [(16 * sum(counts),)]
    )
    exact = len(brute_force.triangles(medium_edges))
    assert abs(16 * sum(counts) - exact) <= 25 * math.sqrt(exact)

    grid = collect_sorted_rows(jobs.bucket_accuracy_grid(spark, medium_dir))
    assert {(1, exact, exact), (4, exact, 16 * sum(counts))} <= set(grid)
    assert all(
        abs(estimate - exact) <= 7 * n * math.sqrt(exact) + n**2
        for n, _, estimate in grid
    )


def test_buckets_depend_on_seed_but_not_on_input_layout(spark):
    edges_df = make_edge_df(spark, make_adversarial_graph())
    repartitioned_df = edges_df.union(edges_df.select("dst", "src")).repartition(5)
    bucketed_rows = collect_sorted_rows(bucketing.bucket_edges(edges_df, 4, seed=1))
    assert (
        collect_sorted_rows(bucketing.bucket_edges(repartitioned_df, 4, seed=1))
        == bucketed_rows
    )
    assert (
        collect_sorted_rows(bucketing.bucket_edges(edges_df, 4, seed=2))
        != bucketed_rows
    )


def test_rejected_settings_are_logged(spark, hostile_dir, tmp_path, caplog):
    grid_df = jobs.triangle_accuracy_grid(
        spark, hostile_dir, output=str(tmp_path / "grid")
    )
    assert sorted(message for message in caplog.messages if "rejected" in message) == [
        "setting -1 is rejected: exact_flag must be 0 or 1",
        "setting 11 is rejected: colors must be from 1 to 8191",
        "setting 7 is rejected: colors must be from 1 to 8191",
        "setting 8 is rejected: runs must be from 1 to 32",
        "setting 9 is rejected: colors must be from 1 to 8191",
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "grid")), grid_df.collect())


@pytest.mark.parametrize("count", [0, -1, None, 2.0, True])
def test_invalid_color_and_bucket_counts_fail_fast(spark, count):
    edges_df = make_edge_df(spark, K10)
    for operator in (
        coloring.color_vertices,
        coloring.replicate_edges,
        coloring.triangle_trials,
    ):
        with pytest.raises(ValueError, match="colors must be a positive integer"):
            operator(edges_df, count, HASHES)
    with pytest.raises(ValueError, match="buckets must be a positive integer"):
        bucketing.count_triangles_per_bucket(edges_df, count)
