"""Counting of connected four-vertex motifs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.numeric import (
    binomial_coefficient,
    sort_three,
    total,
    wide_product,
)
from tritally.operators.aggregation import get_distinct_groups, union_by_name
from tritally.operators.graph import degrees
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.subgraphs import count_subgraph_triangles
from tritally.operators.triangles import TRIANGLE_VERTEX_COLUMNS, explode_triangle_edges
from tritally.sources.scratch import materialize

# For each motif, densest first, the number of copies of it that each denser motif contains.
SUBGRAPH_MULTIPLICITIES = {
    "clique": {},
    "diamond": {"clique": 6},
    "cycle": {"diamond": 1, "clique": 3},
    "tailed_triangle": {"diamond": 4, "clique": 12},
    "path": {"tailed_triangle": 2, "cycle": 4, "diamond": 6, "clique": 12},
    "star": {"tailed_triangle": 1, "diamond": 2, "clique": 4},
}


def count_four_vertex_motifs(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count induced occurrences of each four-vertex motif as ``(by..., motif, occurrences)``.

    Non-induced counts are derived from degrees and per-edge triangle counts. Only cycles and
    cliques need enumeration, which runs in rank order so that a hub's neighbors are never paired.
    Copies contained in denser motifs are then subtracted to get the induced counts.

    See Pinar, Seshadhri and Vishal, "ESCAPE: efficiently counting all 5-vertex subgraphs" (2017).
    """
    graph = RankedGraph(edges, by)
    vertex_degrees = materialize(degrees(graph.edges(), by))
    ranked_triangles = materialize(graph.corners())
    triangles = ranked_triangles.select(
        *by, *sort_three(["low", "one", "other"], TRIANGLE_VERTEX_COLUMNS)
    )
    triangle_edges = explode_triangle_edges(triangles, by).withColumn(
        "support", F.lit(1)
    )
    edge_support = union_by_name([graph.edges(), triangle_edges]).groupBy(
        *by, "src", "dst"
    )
    edge_support = SkewAwareLookup(vertex_degrees, "vertex", *by).attach(
        materialize(edge_support.agg(total("support").alias("support"))),
        src=["src", *by],
        dst=["dst", *by],
    )
    support = F.col("support")
    src_excess_degree = F.col("src_degree") - 1
    dst_excess_degree = F.col("dst_degree") - 1
    wedge_counts = graph.low_wedges().groupBy(*by, "src", "dst").count()
    partial_counts = [
        get_distinct_groups(edges, by),
        vertex_degrees.select(
            *by, binomial_coefficient(F.col("degree"), 3).alias("star")
        ),
        edge_support.select(
            *by,
            (wide_product(src_excess_degree, dst_excess_degree) - support).alias(
                "path"
            ),
            # Each tail is counted twice, once per adjacent triangle edge.
            wide_product(support, src_excess_degree + dst_excess_degree - 2).alias(
                "tailed_triangle"
            ),
            binomial_coefficient(support, 2).alias("diamond"),
        ),
        wedge_counts.filter("count > 1").select(
            *by, binomial_coefficient(F.col("count"), 2).alias("cycle")
        ),
        _count_four_cliques(ranked_triangles, by),
    ]
    totals = (
        union_by_name(partial_counts)
        .groupBy(*by)
        .agg(*(total(m).alias(m) for m in SUBGRAPH_MULTIPLICITIES))
    )
    counts = totals.withColumn("tailed_triangle", F.col("tailed_triangle") / 2)
    for motif, multiplicities in SUBGRAPH_MULTIPLICITIES.items():
        overcount = sum(
            copies * F.col(denser_motif)
            for denser_motif, copies in multiplicities.items()
        )
        counts = counts.withColumn(
            motif, (F.col(motif) - overcount).cast("decimal(38, 0)")
        )
    return counts.unpivot(
        list(by), list(SUBGRAPH_MULTIPLICITIES), "motif", "occurrences"
    )


def _count_four_cliques(ranked_triangles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return partial ``clique`` counts.

    A four-clique is a triangle among the forward neighbors of its lowest-ranked vertex. Edges
    between those neighbors correspond to that vertex's triangles, so only triangles are shuffled.
    """
    neighborhood_edges = ranked_triangles.withColumnsRenamed(
        {"one": "src", "other": "dst"}
    )
    triangle_counts = count_subgraph_triangles(neighborhood_edges, [*by, "low"])
    return triangle_counts.select(*by, F.col("triangles").alias("clique"))
