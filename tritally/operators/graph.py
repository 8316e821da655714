"""Operations on edge lists ``(src, dst)`` and the simple undirected graphs they represent.

Throughout the graph operators, ``by`` names non-null grouping columns that split one table into
separate graphs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import checkpoint, materialize


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint."""
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def count_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count complete edges, including duplicates and self-loops, as ``(by..., edges)``."""
    is_complete = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return edges.groupBy(*by).agg(F.count_if(is_complete).alias("edges"))


def canonicalize_edges(edges: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Orient edges as ``src < dst``, dropping self-loops and null endpoints but not duplicates."""
    return edges.filter("src != dst").select(
        *keep_cols,
        F.expr("bigint(least(src, dst)) AS src"),
        F.expr("bigint(greatest(src, dst)) AS dst"),
    )


def canonical_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the simple undirected graph as deduplicated edges with ``src < dst``."""
    return canonicalize_edges(edges, by).distinct()


def explode_endpoints(edges: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each edge into two rows ``(keep_cols..., vertex)``, one per endpoint."""
    return edges.select(*keep_cols, F.expr("explode(array(src, dst)) AS vertex"))


def arcs(edges: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return each edge in both directions as ``(keep_cols..., vertex, neighbor)``."""
    return explode_endpoints(edges, [*keep_cols, "src", "dst"]).select(
        *keep_cols, "vertex", F.expr("if(vertex = src, dst, src) AS neighbor")
    )


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the edge rows incident to each vertex, which is its degree for canonical edges."""
    return (
        explode_endpoints(edges, by)
        .groupBy(*by, "vertex")
        .agg(F.count("*").alias("degree"))
    )


def build_adjacency_lists(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build each vertex's ascending adjacency list as ``(by..., vertex, degree, neighbors)``.

    Each list is a single array and must fit in one task. ``build_adjacency_pages`` has no such
    limit.
    """
    return (
        arcs(canonical_edges(edges, by), by)
        .groupBy(*by, "vertex")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
        .select(
            *by,
            "vertex",
            F.size("neighbors").cast("bigint").alias("degree"),
            "neighbors",
        )
    )


def build_adjacency_pages(edges: DataFrame, page_size: int) -> DataFrame:
    """Split adjacency lists into pages of about ``page_size`` neighbors.

    Returns ``(vertex, page, pages, neighbors)``. Each neighbor is assigned to page
    ``pmod(xxhash64(neighbor), pages)``, so a hub of any degree is spread across tasks and a
    membership test reads only one page. Empty pages are omitted.
    """
    require_positive(page_size=page_size)
    simple_edges = materialize(canonical_edges(edges))
    page_counts = degrees(simple_edges).select(
        "vertex", F.ceil(F.col("degree") / page_size).alias("pages")
    )
    return (
        SkewAwareLookup(checkpoint(page_counts.filter("pages > 1")), "vertex")
        .join(arcs(simple_edges), "left")
        .fillna({"pages": 1})
        .groupBy(
            "vertex", F.expr("pmod(xxhash64(neighbor), pages)").alias("page"), "pages"
        )
        .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
    )
