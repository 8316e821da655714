"""Triangle-based graph analysis and machine learning jobs on the ``graph_edges`` table."""

from pyspark.sql import DataFrame, SparkSession

from tritally.operators import (
    cliques,
    clustering,
    cohesion,
    components,
    distances,
    learning,
    neighbors,
)
from tritally.operators.stored import EdgeTable, PurgeableGraph, VertexTriangleTable
from tritally.plans.defaults import COLORS, DEPTH, WIDTH
from tritally.sources.scratch import new_scratch_path
from tritally.sources.tables import read_graph, read_hashes, read_table


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of the edge table, useful before running heavier jobs."""
    return clustering.graph_profile(read_graph(spark, data_dir))


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree, triangle count and local clustering coefficient of each vertex."""
    return clustering.compute_local_clustering(read_graph(spark, data_dir))


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle support and neighborhood overlap of each edge."""
    return clustering.edge_triangle_support(read_graph(spark, data_dir))


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree histogram, with triangle counts and mean clustering per degree."""
    return clustering.clustering_by_degree(read_graph(spark, data_dir))


def approx_clustering_by_degree(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.02
) -> DataFrame:
    """Estimate the mean clustering coefficient per degree bin without counting triangles."""
    return clustering.estimate_clustering_by_degree(
        read_graph(spark, data_dir), tolerance
    )


def sketched_transitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    colors: int = COLORS,
    depth: int = DEPTH,
    width: int = WIDTH,
) -> DataFrame:
    """Estimate transitivity using vertex colorings and a Count Sketch of the edge endpoints."""
    hashes = read_hashes(spark, data_dir, depth)
    return clustering.estimate_transitivity(
        read_graph(spark, data_dir), colors, hashes, width
    )


def degree_triangle_outliers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score vertex outliers by regressing triangle count on degree; save the fit to ``output``."""
    model_path = output or new_scratch_path(spark, "fitted-line")
    return clustering.score_degree_triangle_outliers(
        read_graph(spark, data_dir), model_path
    )


def pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each vertex pair in ``link_labels``."""
    pairs = read_table(spark, data_dir, "link_labels")
    return neighbors.pair_common_neighbors(read_graph(spark, data_dir), pairs)


def triangle_closing_suggestions(
    spark: SparkSession, data_dir: str, *, min_common: int = 10
) -> DataFrame:
    """Suggest all missing edges that would close at least ``min_common`` triangles."""
    return neighbors.suggest_triadic_closures(read_graph(spark, data_dir), min_common)


def k_truss(spark: SparkSession, data_dir: str, *, k: int = 4) -> DataFrame:
    """Extract the maximal subgraph in which every edge is in at least ``k - 2`` triangles."""
    return cohesion.k_truss(read_graph(spark, data_dir), k)


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's truss number: the largest k whose k-truss contains it."""
    return cohesion.truss_numbers(read_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's core number, for pruning sparsely connected vertices."""
    return cohesion.core_numbers(read_graph(spark, data_dir))


def component_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles of each connected component."""
    return components.component_triangles(read_graph(spark, data_dir))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping communities of triangles connected by shared edges."""
    return components.triangle_communities(read_graph(spark, data_dir))


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the maximal cliques, which cannot be extended by another vertex."""
    return cliques.find_maximal_cliques(read_graph(spark, data_dir))


def degrees_of_separation(
    spark: SparkSession, data_dir: str, *, sources: int = distances.DEFAULT_NUM_SOURCES
) -> DataFrame:
    """Estimate the cumulative distribution of hop distances between connected vertex pairs."""
    return distances.estimate_distance_distribution(
        read_graph(spark, data_dir), sources
    )


def edge_table_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the batches in ``edge_arrivals`` into a deduplicated edge table."""
    table = EdgeTable(spark, output or new_scratch_path(spark, "edge-table"))
    table.start(read_graph(spark, data_dir))
    table.merge(read_table(spark, data_dir, "edge_arrivals"))
    return table.read()


def vertex_triangles_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert stored per-vertex triangle counts using the edges in ``edge_arrivals``."""
    table = VertexTriangleTable(
        spark, output or new_scratch_path(spark, "vertex-triangles")
    )
    table.start(read_graph(spark, data_dir))
    table.add(read_table(spark, data_dir, "edge_arrivals"))
    return table.read()


def fake_vertex_purge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Delete vertices labeled fake at least once from a stored graph and update its counts."""
    graph = PurgeableGraph(spark, output or new_scratch_path(spark, "purged-graph"))
    graph.start(read_graph(spark, data_dir))
    labels = read_table(spark, data_dir, "vertex_labels")
    graph.purge(labels.filter("is_fake").selectExpr("vertex_id AS vertex"))
    return graph.vertices()


def link_prediction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict links with a model trained on ``link_labels`` and saved to ``output``."""
    pairs = read_table(spark, data_dir, "link_labels")
    model_path = output or new_scratch_path(spark, "link-model")
    return learning.predict_links(read_graph(spark, data_dir), pairs, model_path)


def fake_vertex_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Detect fake accounts with a model trained on ``vertex_labels`` and saved to ``output``."""
    labels = read_table(spark, data_dir, "vertex_labels")
    model_path = output or new_scratch_path(spark, "fake-vertex-model")
    return learning.score_fake_vertices(read_graph(spark, data_dir), labels, model_path)
