"""Graph clustering metrics: per vertex, per edge, per degree and global."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import (
    DEFAULT_SEED,
    HashFamily,
    seeded_fraction,
    seeded_hash,
)
from tritally.functions.numeric import total, wide_product
from tritally.operators.aggregation import join_summaries, union_by_name
from tritally.operators.coloring import approx_triangles_by_color
from tritally.operators.count_sketch import CountSketch
from tritally.operators.graph import (
    arcs,
    canonical_edges,
    degrees,
    explode_endpoints,
    canonicalize_edges,
)
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.triangles import explode_triangle_edges
from tritally.sources.scratch import checkpoint, materialize, write_metrics

log = logging.getLogger(__name__)

# Samples are sized so that the tolerance spans this many standard errors of a degree band's mean.
SAFETY_MARGIN = 6


def compute_local_clustering(edges: DataFrame) -> DataFrame:
    """Compute local clustering coefficients: ``(vertex, degree, triangles, clustering)``.

    The coefficient is the fraction of neighbor pairs that are adjacent, or 0 for degree 1.
    """
    coefficient = F.expr(
        "if(degree > 1, 2 * triangles / (double(degree) * (degree - 1)), 0)"
    )
    return RankedGraph(edges).vertex_triangles().withColumn("clustering", coefficient)


def clustering_by_degree(edges: DataFrame) -> DataFrame:
    """Return the degree histogram: ``(degree, vertices, triangle_corners, mean_clustering)``."""
    return (
        compute_local_clustering(edges)
        .groupBy("degree")
        .agg(
            F.count("*").alias("vertices"),
            F.sum("triangles").alias("triangle_corners"),
            F.avg("clustering").alias("mean_clustering"),
        )
    )


def edge_triangle_support(edges: DataFrame) -> DataFrame:
    """Compute triangle support and neighborhood overlap per edge: ``(src, dst, support, overlap)``.

    ``support`` counts the common neighbors of the endpoints, and ``overlap`` is their fraction of
    all other vertices adjacent to either endpoint.
    """
    triangle_edges = explode_triangle_edges(RankedGraph(edges).triangles()).withColumn(
        "support", F.lit(1)
    )
    # Materialize the counts, because a join above the broadcast limit scans its input twice.
    edge_support = materialize(
        union_by_name([canonicalize_edges(edges), triangle_edges])
        .groupBy("src", "dst")
        .agg(total("support").alias("support"))
    )
    overlap = F.expr(
        "if(support > 0, support / (src_degree + dst_degree - 2 - support), 0)"
    )
    return (
        SkewAwareLookup(materialize(degrees(edge_support)), "vertex")
        .attach(edge_support, src="src", dst="dst")
        .select("src", "dst", "support", overlap.alias("overlap"))
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return a one-row profile of data quality, size, max degree, triangles and transitivity."""
    graph = RankedGraph(edges)
    quality_stats = edges.agg(
        F.count("*").alias("input_rows"),
        F.expr("count_if(src IS NULL OR dst IS NULL) AS null_rows"),
        F.expr("count_if(src = dst) AS loop_rows"),
    )
    degree = F.col("degree")
    degree_stats = degrees(graph.edges()).agg(
        total(degree).alias("ends"),
        F.count("*").alias("vertices"),
        F.coalesce(F.max(degree), F.lit(0)).alias("max_degree"),
        total(wide_product(degree, degree - 1)).alias("ordered_wedges"),
    )
    return join_summaries(
        [quality_stats, degree_stats, graph.triangle_totals()]
    ).selectExpr(
        "input_rows",
        "null_rows",
        "loop_rows",
        "input_rows - null_rows - loop_rows - ends DIV 2 AS repeat_rows",
        "ends DIV 2 AS simple_edges",
        "vertices",
        "max_degree",
        "ordered_wedges DIV 2 AS wedges",
        "triangles",
        "try_divide(3 * triangles, ordered_wedges DIV 2) AS transitivity",
    )


def estimate_transitivity(
    edges: DataFrame, colors: int, hashes: HashFamily, width: int
) -> DataFrame:
    """Estimate the global clustering coefficient from approximate triangle and wedge counts.

    The wedge count is half the endpoints' second frequency moment minus the edge count, and a
    Count Sketch estimates that moment. Returns ``(edges, wedge_estimate, triangle_estimate,
    transitivity_estimate)``; the last is null unless the wedge estimate is positive.
    """
    simple_edges = materialize(canonical_edges(edges))
    moment = CountSketch.of_items(
        explode_endpoints(simple_edges).toDF("item"), hashes, width
    ).second_moment()
    triangles = approx_triangles_by_color(simple_edges, colors, hashes).toDF(
        "triangle_estimate"
    )
    transitivity = F.expr(
        "if(wedge_estimate > 0, 3 * triangle_estimate / wedge_estimate, NULL)"
    )
    return (
        join_summaries([moment, triangles])
        .selectExpr(
            "item_count DIV 2 AS edges",
            "(f2_estimate - item_count) / 2 AS wedge_estimate",
            "triangle_estimate",
        )
        .withColumn("transitivity_estimate", transitivity)
    )


def estimate_clustering_by_degree(
    edges: DataFrame, tolerance: float = 0.02, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate mean clustering per power-of-two degree band from a fixed-size wedge sample.

    Returns ``(degree_band, vertices, mean_clustering)`` for degrees of at least 2. Apart from
    computing the degrees, shuffle volume depends only on ``tolerance``, not on the graph's size.

    See Seshadhri, Pinar and Kolda, "Triadic measures on graphs: the power of wedge sampling"
    (2013).
    """
    if not 0 < tolerance < 1:
        raise ValueError(f"tolerance must be between 0 and 1, got {tolerance}")
    simple_edges = materialize(canonical_edges(edges))
    band = F.expr("shiftleft(1L, length(bin(degree)) - 1)")
    vertices = materialize(
        degrees(simple_edges).filter("degree > 1").withColumn("degree_band", band)
    )
    bands = checkpoint(
        vertices.groupBy("degree_band").agg(F.count("*").alias("vertices"))
    )
    # A wedge's closure indicator has variance at most 1/4; neighbor subsampling adds half of that.
    samples_per_band = math.ceil(1.5 * (SAFETY_MARGIN / (2 * tolerance)) ** 2)
    with_band_size = SkewAwareLookup(bands, "degree_band", size=64).join(vertices)
    wedges = checkpoint(
        _sample_wedges(simple_edges, with_band_size, samples_per_band, seed)
    )
    closed_wedges = SkewAwareLookup(wedges, "src", "dst").join(simple_edges)
    counts = [
        df.groupBy("degree_band").agg(F.sum("draws").alias(name))
        for name, df in {"drawn": wedges, "closed": closed_wedges}.items()
    ]
    return join_summaries([bands, *counts], ["degree_band"]).selectExpr(
        "degree_band", "vertices", "coalesce(closed / drawn, 0) AS mean_clustering"
    )


def _sample_wedges(
    edges: DataFrame, vertices: DataFrame, samples_per_band: int, seed: int
) -> DataFrame:
    """Sample neighbor pairs evenly over a band's vertices: ``(degree_band, src, dst, draws)``."""
    quota = samples_per_band / F.col("vertices")
    centers = vertices.filter(seeded_fraction(seed, "vertex") < quota).select(
        "vertex", "degree", "degree_band", F.ceil(quota).alias("quota")
    )
    # Subsample neighbors to keep hub adjacency lists short; the sampled pairs remain uniform.
    in_pool = seeded_fraction(seed + 1, "vertex", "neighbor") < F.expr(
        "(4 * quota + 64) / degree"
    )
    neighbor_pools = (
        SkewAwareLookup(checkpoint(centers), "vertex")
        .join(arcs(edges))
        .filter(in_pool)
        .groupBy("vertex", "degree_band", "quota")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("pool"))
        .filter("size(pool) > 1")
    )
    size = F.size("pool")
    first_idx = F.pmod(seeded_hash(seed + 2, "vertex", "draw"), size)
    second_idx = (
        first_idx + 1 + F.pmod(seeded_hash(seed + 3, "vertex", "draw"), size - 1)
    ) % size
    u, v = (F.get("pool", index.cast("int")) for index in (first_idx, second_idx))
    return (
        neighbor_pools.withColumn("draw", F.expr("explode(sequence(1, quota))"))
        .select("degree_band", u.alias("one"), v.alias("other"))
        .selectExpr(
            "degree_band", "least(one, other) AS src", "greatest(one, other) AS dst"
        )
        .groupBy("degree_band", "src", "dst")
        .agg(F.count("*").alias("draws"))
    )


def score_degree_triangle_outliers(
    edges: DataFrame, fit_path: str | None = None
) -> DataFrame:
    """Score vertices against the least-squares fit ``ln(triangles + 1) = A + B ln(degree)``.

    Returns ``(vertex, degree, triangles, expected, ratio)``. A ratio far below 1 indicates a star
    and one far above 1 a clique. The fit is logged, and saved to ``fit_path`` if given as one row
    ``(intercept, slope)``.
    """
    vertices = materialize(RankedGraph(edges).vertex_triangles())
    slope, mean_x, mean_y = vertices.selectExpr(
        "if(min(degree) < max(degree), regr_slope(ln(triangles + 1), ln(degree)), 0D)",
        "coalesce(avg(ln(degree)), 0D)",
        "coalesce(avg(ln(triangles + 1)), 0D)",
    ).first()
    intercept = mean_y - slope * mean_x
    log.info(
        "fitted ln(triangles + 1) = A + B ln(degree) with A = %r, B = %r",
        intercept,
        slope,
    )
    if fit_path:
        write_metrics(
            edges.sparkSession, {"intercept": intercept, "slope": slope}, fit_path
        )
    return vertices.withColumn(
        "expected", F.exp(intercept + slope * F.ln("degree"))
    ).withColumn("ratio", F.expr("(triangles + 1) / expected"))
