"""Exact triangle counting and enumeration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.operators.aggregation import get_distinct_groups, join_summaries
from tritally.operators.graph import explode_endpoints
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.ranked_graph import RankedGraph
from tritally.sources.scratch import checkpoint, materialize

TRIANGLE_VERTEX_COLUMNS = ("v1", "v2", "v3")

# The three canonical edges of a triangle v1 < v2 < v3.
TRIANGLE_EDGE_COLUMNS = {
    "side1": ("v2", "v3"),
    "side2": ("v1", "v3"),
    "side3": ("v1", "v2"),
}


def triangle_count(
    edges: DataFrame, by: Sequence[str] = (), min_colors: int = 1
) -> DataFrame:
    """Return the exact triangle count of each graph, 0 if none: ``(by..., triangles)``."""
    totals = RankedGraph(edges, by, min_colors).triangle_totals()
    if not by:
        return totals
    return join_summaries([get_distinct_groups(edges, by), totals], by).fillna(
        {"triangles": 0}
    )


def list_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List each triangle once: ``(by..., v1, v2, v3)`` with ``v1 < v2 < v3``."""
    return RankedGraph(edges, by).triangles()


class EdgeNeighborhood:
    """The subgraph of edges incident to an endpoint of ``focus_edges``.

    It contains every triangle that includes a focus edge. Only this subgraph is ranked and joined,
    so the cost scales with the neighborhood rather than the whole graph.
    """

    def __init__(self, focus_edges: DataFrame):
        endpoints = (
            explode_endpoints(focus_edges)
            .distinct()
            .withColumn("in_focus", F.lit(True))
        )
        self._ends = SkewAwareLookup(checkpoint(endpoints), "vertex")

    def edges(self, edges: DataFrame) -> DataFrame:
        """Filter ``edges`` to the rows in the neighborhood."""
        flagged = self._ends.attach(edges, src="src", dst="dst")
        return flagged.filter("src_in_focus OR dst_in_focus").select(*edges.columns)

    def triangles(self, edges: DataFrame) -> DataFrame:
        """List the triangles ``(v1, v2, v3)`` in the neighborhood."""
        return list_triangles(self.edges(edges))


def join_edge_values(triangles: DataFrame, edge_values: SkewAwareLookup) -> DataFrame:
    """Join a table keyed by ``(src, dst, by...)`` to each edge in ``TRIANGLE_EDGE_COLUMNS``."""
    by = edge_values.keys[2:]
    return edge_values.attach(
        triangles,
        **{edge: [*cols, *by] for edge, cols in TRIANGLE_EDGE_COLUMNS.items()},
    )


def compute_edge_support(triangles: DataFrame) -> DataFrame:
    """Count how many of the given triangles contain each edge: ``(src, dst, support)``."""
    return (
        explode_triangle_edges(triangles)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("support"))
    )


def explode_triangle_edges(triangles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each triangle into three rows ``(by..., src, dst)``, with ``src < dst``."""
    return triangles.selectExpr("*", "explode(array(1, 2, 3)) AS opposite").select(
        *by,
        F.expr("if(opposite = 1, v2, v1) AS src"),
        F.expr("if(opposite = 3, v2, v3) AS dst"),
    )


def assign_triangle_edge_ids(graph: RankedGraph) -> tuple[DataFrame, DataFrame]:
    """Assign an id to each edge in a triangle, for jobs that treat edges as vertices.

    Returns those edges ``(src, dst, support, id)`` and the triangles ``(side1, side2, side3)``.
    """
    triangles = materialize(graph.triangles())
    # Materialize the nondeterministic ids before use, so that a task retry cannot change them.
    edges = materialize(
        compute_edge_support(triangles).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    with_edge_ids = join_edge_values(
        triangles, SkewAwareLookup(edges.drop("support"), "src", "dst")
    )
    return edges, materialize(
        with_edge_ids.select(
            *(F.col(f"{c}_id").alias(c) for c in TRIANGLE_EDGE_COLUMNS)
        )
    )
