"""Connected components of vertices and of triangles that share edges."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import seeded_hash
from tritally.functions.kernels import pick_in_pieces
from tritally.operators.graph import canonical_edges
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.triangles import assign_triangle_edge_ids
from tritally.settings import PIECE_ROWS
from tritally.sources.scratch import IterationStateTable, materialize


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, label)`` with one label per component. Expects no self-loops.

    Each iteration assigns every vertex a random priority and merges it into the lowest-priority
    vertex reachable within any chunk of about ``PIECE_ROWS`` edges. Regardless of partitioning,
    this includes its neighbors, so any graph, even a long path, shrinks by a constant factor.
    The number of iterations is therefore logarithmic, and the first few do nearly all the work.

    See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    piece_rows = PIECE_ROWS.of(edges.sparkSession)
    state_table = IterationStateTable(edges.sparkSession)
    levels = []
    while num_edges := edges.count():
        coalesced = edges.coalesce(-(-num_edges // piece_rows))
        levels.append(
            SkewAwareLookup(
                materialize(_select_merge_targets(coalesced, piece_rows, len(levels))),
                "vertex",
            )
        )
        edges = state_table.advance(_contract_edges(edges, levels[-1]))
    return (
        resolve_labels(levels)
        if levels
        else edges.selectExpr("src AS vertex", "dst AS label")
    )


def _contract_edges(edges: DataFrame, labels: SkewAwareLookup) -> DataFrame:
    """Replace endpoints with their labels, dropping self-loops and edges of unlabeled vertices."""
    labeled = labels.attach(edges, src="src", dst="dst")
    return canonical_edges(labeled.selectExpr("src_label AS src", "dst_label AS dst"))


def resolve_labels(levels: list[SkewAwareLookup]) -> DataFrame:
    """Resolve each first-level vertex to its final label through the ``(vertex, label)`` tables."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        resolved = labels.attach(level.table, final="label").select(
            "vertex", F.coalesce("final_label", "label").alias("label")
        )
        labels = SkewAwareLookup(materialize(resolved), "vertex", size=level.size)
    return labels.table


def _select_merge_targets(edges: DataFrame, piece_rows: int, seed: int) -> DataFrame:
    priorities = (
        seeded_hash(seed, endpoint).alias(f"{endpoint}_draw")
        for endpoint in ("src", "dst")
    )
    return (
        edges.select("src", "dst", *priorities)
        .mapInArrow(
            partial(pick_in_pieces, piece_rows=piece_rows),
            "vertex long, label long, draw long",
        )
        .groupBy("vertex")
        .agg(F.min_by("label", "draw").alias("label"))
    )


def component_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(component, vertices, edges, triangles)``, using the smallest vertex as the id."""
    graph = RankedGraph(edges)
    return (
        graph.vertex_triangles()
        .join(label_connected_components(graph.edges()), "vertex")
        .groupBy("label")
        .agg(
            F.min("vertex").alias("component"),
            F.count("*").alias("vertices"),
            F.expr("sum(degree) DIV 2 AS edges"),
            F.expr("sum(triangles) DIV 3 AS triangles"),
        )
        .drop("label")
    )


def triangle_communities(edges: DataFrame) -> DataFrame:
    """Find overlapping communities of edges connected by chains of edge-sharing triangles.

    Returns ``(src, dst, community_src, community_dst)`` for every edge in a triangle. Each
    community is identified by its smallest edge.
    """
    indexed_edges, triangles = assign_triangle_edge_ids(RankedGraph(edges))
    edge_adjacency = triangles.selectExpr(
        "side1 AS src", "explode(array(side2, side3)) AS dst"
    )
    labeled = materialize(
        indexed_edges.join(
            label_connected_components(edge_adjacency).toDF("id", "label"), "id"
        )
    )
    min_edges = labeled.groupBy("label").agg(
        F.min(F.struct("src", "dst")).alias("edge")
    )
    return (
        SkewAwareLookup(materialize(min_edges.select("label", "edge.*")), "label")
        .attach(labeled, community="label")
        .select("src", "dst", "community_src", "community_dst")
    )
