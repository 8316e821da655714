"""Edge cleaning, vertex coloring and triangle counting jobs on the ``graph_edges`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tritally.functions.hashing import DEFAULT_SEED
from tritally.operators import (
    baskets,
    bucketing,
    coloring,
    export,
    graph,
    timed_runs,
    triangles,
)
from tritally.operators import triangle_experiments as experiments
from tritally.plans.defaults import COLORS, RUNS
from tritally.sources.scratch import new_scratch_path, write_table
from tritally.sources.tables import read_graph, read_hashes, read_table


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input edges, including duplicates and self-loops."""
    return graph.count_edges(read_graph(spark, data_dir))


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the edge list to the simple undirected graph used for all triangle counts."""
    return graph.canonical_edges(read_graph(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full sorted adjacency list of each vertex."""
    return graph.build_adjacency_lists(read_graph(spark, data_dir))


def adjacency_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 1024
) -> DataFrame:
    """Build paginated adjacency lists to bound the row size for high-degree vertices."""
    return graph.build_adjacency_pages(read_graph(spark, data_dir), page_size)


def compact_edge_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the graph as text with contiguous 32-bit IDs and a mapping to the original IDs."""
    path = output or new_scratch_path(spark, "compact-edges")
    return export.export_compact_edges(read_graph(spark, data_dir), path)


def color_vertices(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS
) -> DataFrame:
    """Assign each vertex a color using the first row of hash coefficients."""
    hashes = read_hashes(spark, data_dir, 1)
    return coloring.color_vertices(read_graph(spark, data_dir), colors, hashes)


def monochrome_edges(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS
) -> DataFrame:
    """Return edges whose endpoints share a color, the sample used by the coloring estimator."""
    hashes = read_hashes(spark, data_dir, 1)
    return coloring.monochrome_edges(read_graph(spark, data_dir), colors, hashes)


def replicate_edges(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS
) -> DataFrame:
    """Replicate edges into one subgraph per color triple so each can be counted independently."""
    hashes = read_hashes(spark, data_dir, 1)
    return coloring.replicate_edges(read_graph(spark, data_dir), colors, hashes)


def bucket_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = COLORS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the distinct edges to random buckets, deterministically for a given seed."""
    return bucketing.bucket_edges(read_graph(spark, data_dir), buckets, seed)


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the graph's triangles exactly."""
    return triangles.triangle_count(read_graph(spark, data_dir))


def triangle_listing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all triangles to a new table for downstream analysis."""
    triangles_df = triangles.list_triangles(read_graph(spark, data_dir))
    return write_table(triangles_df, output or new_scratch_path(spark, "triangles"))


def triangles_per_color(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS
) -> DataFrame:
    """Count the monochromatic triangles of each color."""
    hashes = read_hashes(spark, data_dir, 1)
    return coloring.count_triangles_per_color(
        read_graph(spark, data_dir), colors, hashes
    )


def triangles_per_color_class(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS, runs: int = RUNS
) -> DataFrame:
    """Count edges and triangles per run and color, the inputs to the coloring estimates."""
    hashes = read_hashes(spark, data_dir, runs)
    return coloring.count_triangles_per_class(
        read_graph(spark, data_dir), colors, hashes
    )


def triangles_per_bucket(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = COLORS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count the triangles within each random edge bucket."""
    return bucketing.count_triangles_per_bucket(
        read_graph(spark, data_dir), buckets, seed
    )


def triangles_per_color_triple(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS
) -> DataFrame:
    """Count triangles exactly, grouped by the color triple of their vertices."""
    hashes = read_hashes(spark, data_dir, 1)
    return coloring.count_triangles_per_color_triple(
        read_graph(spark, data_dir), colors, hashes
    )


def exact_triangles_by_color(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS
) -> DataFrame:
    """Sum the triangle counts of all color triples. The total is exact for any coloring."""
    hashes = read_hashes(spark, data_dir, 1)
    return coloring.count_exact_triangles_by_color(
        read_graph(spark, data_dir), colors, hashes
    )


def approx_triangles_by_color(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS, runs: int = 1
) -> DataFrame:
    """Estimate the triangle count using only monochromatic edges."""
    hashes = read_hashes(spark, data_dir, runs)
    return coloring.approx_triangles_by_color(
        read_graph(spark, data_dir), colors, hashes
    )


def approx_triangles_by_bucket(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = COLORS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the triangle count from triangles whose edges all share a random bucket."""
    return bucketing.approx_triangles_by_bucket(
        read_graph(spark, data_dir), buckets, seed
    )


def triangle_trials(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS, runs: int = 9
) -> DataFrame:
    """Return one coloring estimate per run to show the variation between runs."""
    hashes = read_hashes(spark, data_dir, runs)
    return coloring.triangle_trials(read_graph(spark, data_dir), colors, hashes)


def summarize_trials(
    spark: SparkSession, data_dir: str, *, colors: int = 8, runs: int = 8
) -> DataFrame:
    """Return the median and mean of repeated coloring estimates."""
    trials = triangle_trials(spark, data_dir, colors=colors, runs=runs)
    return coloring.summarize_trials(trials, "estimate")


def approx_vertex_triangles(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS, runs: int = RUNS
) -> DataFrame:
    """Estimate per-vertex triangle counts to rank vertices without an exact count."""
    hashes = read_hashes(spark, data_dir, runs)
    return coloring.estimate_vertex_triangles(
        read_graph(spark, data_dir), colors, hashes
    )


def adaptive_triangle_trials(
    spark: SparkSession, data_dir: str, *, colors: int = 8, tolerance: float = 0.01
) -> DataFrame:
    """Run coloring trials, stopping early once the estimate converges."""
    edges = read_graph(spark, data_dir)
    hashes = read_hashes(spark, data_dir)
    return experiments.run_adaptive_triangle_trials(edges, colors, hashes, tolerance)


def triangle_accuracy_grid(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Evaluate each ``triangle_settings`` row against the exact count and save the results."""
    grid = experiments.triangle_accuracy_grid(
        read_graph(spark, data_dir),
        read_table(spark, data_dir, "triangle_settings"),
        read_hashes(spark, data_dir),
    )
    return write_table(grid, output or new_scratch_path(spark, "triangle-accuracy"))


def bucket_accuracy_grid(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate bucket estimator accuracy, using each configured color count as a bucket count."""
    bucket_counts = experiments.collect_color_counts(
        read_table(spark, data_dir, "triangle_settings")
    )
    return experiments.evaluate_bucket_accuracy(
        read_graph(spark, data_dir), bucket_counts, seed
    )


def color_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sampled edge count and largest subgraph sizes for each color count."""
    color_counts = experiments.collect_color_counts(
        read_table(spark, data_dir, "triangle_settings")
    )
    hashes = read_hashes(spark, data_dir, 1)
    return experiments.color_group_sizes(
        read_graph(spark, data_dir), color_counts, hashes
    )


def timed_triangle_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    colors: Sequence[int] = (4, 8),
    runs: int = 3,
    methods: Sequence[str] = coloring.METHODS,
    output: str | None = None,
) -> DataFrame:
    """Time each approximate and exact counting run and save the mean runtimes to ``output``."""
    hashes = read_hashes(spark, data_dir, runs)
    timings = timed_runs.timed_triangle_runs(
        read_graph(spark, data_dir), colors, hashes, methods
    )
    write_table(
        timed_runs.mean_times(timings), output or new_scratch_path(spark, "mean-times")
    )
    return timings


def triangle_shuffle_profile(
    spark: SparkSession, data_dir: str, *, colors: Sequence[int] = (4, 8, 16)
) -> DataFrame:
    """Profile subgraph size versus shuffle volume for exact counting at each color count."""
    return timed_runs.shuffle_profile(read_graph(spark, data_dir), colors)


def copurchase_triangles(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS, runs: int = RUNS
) -> DataFrame:
    """Count triangles in the co-purchase graph of parts ordered together in ``lineitem``."""
    line_items = read_table(spark, data_dir, "lineitem")
    hashes = read_hashes(spark, data_dir, runs)
    return baskets.basket_triangles(
        line_items, "l_orderkey", "l_partkey", colors, hashes
    )
