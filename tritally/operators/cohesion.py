"""K-core and k-truss decomposition, which find dense subgraphs by iterative peeling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.operators.aggregation import union_by_name
from tritally.operators.graph import canonicalize_edges
from tritally.operators.peeling import UNREACHABLE, peeling_numbers
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.zones import LinkBlocks
from tritally.sources.scratch import result_only

# Each edge starts at its lower-ranked endpoint, which spreads a hub's edges across its neighbors.
RANKED_EDGE_COLUMNS = (("src", "dst"), ("src", "apex"), ("dst", "apex"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, core)``: the largest minimum degree of any subgraph with that vertex."""
    with result_only(edges.sparkSession) as keep_result:
        graph = RankedGraph(edges)
        ranked_edges = graph.ranked_rows().toDF("src", "dst")
        links = LinkBlocks.of(ranked_edges, graph.edge_rows, has_repeats=True)
        with peeling_numbers(links, (("src",), ("dst",))) as levels:
            return keep_result(levels.selectExpr("src AS vertex", "value AS core"))


def truss_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, truss)``: the largest ``k >= 2`` whose k-truss contains the edge."""
    with (
        result_only(edges.sparkSession) as keep_result,
        peeling_numbers(_build_triangle_blocks(edges), RANKED_EDGE_COLUMNS) as levels,
    ):
        return keep_result(
            union_by_name(
                [canonicalize_edges(edges), canonicalize_edges(levels, ["value"])]
            )
            .repartition("src", "dst")
            .groupBy("src", "dst")
            .agg(F.expr("coalesce(max(value), 0) + 2 AS truss"))
        )


def k_truss(edges: DataFrame, k: int) -> DataFrame:
    """Find the largest subgraph in which every edge belongs to at least ``k - 2`` triangles.

    Returns ``(src, dst, support)``. Uses the same peeling as ``truss_numbers``, restricted to two
    levels: sufficient and insufficient support.
    """
    if k < 3:
        raise ValueError(f"k must be at least 3, got {k}")
    min_support = min(k - 2, UNREACHABLE)
    with (
        result_only(edges.sparkSession) as keep_result,
        peeling_numbers(
            _build_triangle_blocks(edges),
            RANKED_EDGE_COLUMNS,
            (min_support - 1, min_support),
        ) as levels,
    ):
        truss_edges = canonicalize_edges(
            levels.filter(F.col("value") == min_support), ["backing"]
        )
        return keep_result(truss_edges.selectExpr("src", "dst", "backing AS support"))


def _build_triangle_blocks(edges: DataFrame) -> LinkBlocks:
    """Return the triangles ``(src, dst, apex)`` as links between the two lowest-ranked vertices."""
    graph = RankedGraph(edges)
    return LinkBlocks.of(
        graph.ranked_corners().toDF("src", "dst", "apex"), graph.edge_rows
    )
