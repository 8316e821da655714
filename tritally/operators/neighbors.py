"""Common neighbors of vertex pairs, i.e. the triangles that an edge between them would close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.numeric import square, total
from tritally.operators.aggregation import union_by_name
from tritally.operators.graph import arcs, canonical_edges, degrees, canonicalize_edges
from tritally.operators.joins import (
    SkewAwareLookup,
    generate_member_pairs,
    find_large_groups,
)
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.triangles import EdgeNeighborhood, join_edge_values
from tritally.settings import TILE_ROWS, require_positive
from tritally.sources.scratch import materialize

# Upper bound on the neighbor matches a pair needs before its full adjacency lists are compared.
MAX_REQUIRED_MATCHES = 4


class PairNeighborhoods:
    """Finds the common neighbors of given vertex pairs, whether or not they are adjacent.

    Each neighbor of a pair's lower-degree endpoint is checked for an edge to the other endpoint.
    Pairs of two hubs, with more than ``TILE_ROWS`` neighbors each, are instead added to the graph
    as temporary edges whose triangles are enumerated. This finds their common neighbors from those
    neighbors' adjacency lists, so no hub's list is ever expanded.

    Attributes:
        pairs: the distinct pairs ``(src, dst, is_edge)`` with ``src < dst``.
        degrees: a lookup of the ``degree`` of each ``vertex``.
    """

    def __init__(self, edges: DataFrame, pairs: DataFrame):
        self._edges = materialize(canonical_edges(edges))
        self.degrees = SkewAwareLookup(materialize(degrees(self._edges)), "vertex")
        query_pairs = SkewAwareLookup(materialize(canonical_edges(pairs)), "src", "dst")
        adjacent_pairs = query_pairs.join(self._edges, "left_semi").withColumn(
            "seen", F.lit(True)
        )
        self.pairs = materialize(
            union_by_name([query_pairs.table, adjacent_pairs])
            .groupBy("src", "dst")
            .agg((F.count("seen") > 0).alias("is_edge"))
        )
        self._size = query_pairs.size

    def shared(self) -> DataFrame:
        """Return a materialized ``(src, dst, neighbor)`` row per common neighbor of each pair."""
        pairs = materialize(
            self.degrees.attach(self.pairs, src="src", dst="dst").dropna()
        )
        is_hub_pair = F.least("src_degree", "dst_degree") > TILE_ROWS.of(
            pairs.sparkSession
        )
        results = [self._looked_up(pairs.filter(~is_hub_pair))]
        hub_pairs = SkewAwareLookup(
            pairs.filter(is_hub_pair).select(*self.pairs.columns), "src", "dst"
        )
        if hub_pairs.size:
            results.append(self._in_triangles(hub_pairs))
        return materialize(union_by_name(results))

    def _looked_up(self, pairs: DataFrame) -> DataFrame:
        probes = pairs.selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS vertex",
            "if(src_degree <= dst_degree, dst, src) AS other",
        )
        wedges = SkewAwareLookup(probes, "vertex", size=self._size).join(
            arcs(self._edges)
        )
        closing_edges = materialize(wedges.filter("neighbor != other")).withColumns(
            {
                "src": F.least("neighbor", "other"),
                "dst": F.greatest("neighbor", "other"),
            }
        )
        closed_wedges = SkewAwareLookup(self._edges, "src", "dst").join(
            closing_edges, "left_semi"
        )
        return closed_wedges.selectExpr(
            "least(vertex, other) AS src", "greatest(vertex, other) AS dst", "neighbor"
        )

    def _in_triangles(self, pairs: SkewAwareLookup) -> DataFrame:
        augmented_edges = self._edges.union(
            pairs.table.filter("NOT is_edge").drop("is_edge")
        )
        triangles = join_edge_values(
            EdgeNeighborhood(pairs.table).triangles(augmented_edges), pairs
        )
        # A null flag means that the side is not a queried pair, so it must be a real edge.
        return (
            triangles.selectExpr("""stack(3,
                    v2, v3, v1, side1_is_edge, side2_is_edge AND side3_is_edge,
                    v1, v3, v2, side2_is_edge, side1_is_edge AND side3_is_edge,
                    v1, v2, v3, side3_is_edge, side1_is_edge AND side2_is_edge
                ) AS (src, dst, neighbor, is_edge, others_are_edges)""")
            .filter("is_edge IS NOT NULL AND others_are_edges IS NOT FALSE")
            .select("src", "dst", "neighbor")
        )

    def onto(self, rows: DataFrame, pair_metrics: DataFrame) -> DataFrame:
        """Join ``pair_metrics``, with one row per distinct pair, onto rows with ``src < dst``."""
        return SkewAwareLookup(pair_metrics, "src", "dst", size=self._size).join(rows)


def pair_common_neighbors(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(pair_id, common_neighbors, is_edge)`` for each given pair of distinct vertices."""
    neighborhoods = PairNeighborhoods(edges, pairs)
    counts = (
        union_by_name([neighborhoods.pairs, neighborhoods.shared()])
        .groupBy("src", "dst")
        .agg(
            F.count("neighbor").alias("common_neighbors"),
            F.max("is_edge").alias("is_edge"),
        )
    )
    pairs_with_counts = neighborhoods.onto(
        canonicalize_edges(pairs, ["pair_id"]), counts
    )
    return pairs_with_counts.select("pair_id", "common_neighbors", "is_edge")


def suggest_triadic_closures(edges: DataFrame, min_common: int) -> DataFrame:
    """Find all non-adjacent pairs with at least ``min_common`` common neighbors.

    Returns ``(src, dst, common_neighbors)``.

    Pairing all neighbors of a hub would be quadratic in its degree, so a pair's common neighbors
    are split by rank. Those that do not outrank both endpoints are enumerated, which costs no more
    than counting triangles. Those that do are the intersection of the two forward adjacency lists,
    and need enumerating only to generate candidates. That step uses prefix filtering to skip the
    last few entries of each list, the largest hubs. A qualifying pair still has enough matches
    elsewhere, so the result is exact.

    See Bayardo, Ma and Srikant, "Scaling up all pairs similarity search" (2007).
    """
    require_positive(min_common=min_common)
    graph = RankedGraph(edges)
    eligible = degrees(graph.edges()).filter(f"degree >= {min_common}").select("vertex")
    eligible = SkewAwareLookup(materialize(eligible), "vertex")
    forward_lists = eligible.join(graph.lists, "left_semi").toDF("one", "higher")

    prefix_pairs, required_matches = generate_candidate_pairs(forward_lists, min_common)
    prefix_pairs = graph.in_rank_order(prefix_pairs, "src", "dst")
    candidate_lists = [
        graph.low_fans(eligible).selectExpr("*", "1L AS lower", "0L AS higher"),
        prefix_pairs.selectExpr(
            "src AS one", "array(dst) AS forward", "0L AS lower", "1L AS higher"
        ),
    ]
    # Pairs are generated, counted and checked for an edge in their lower-ranked endpoint's task.
    candidates = (
        graph.gathered(union_by_name(candidate_lists), "lower", "higher")
        .groupBy("one", "other")
        .agg(F.sum("lower").alias("lower"), F.expr("sum(lower + higher) AS sightings"))
        .filter(f"sightings >= {required_matches}")
        .join(eligible.table.toDF("one").hint("merge"), "one", "left_semi")
        .join(graph.lists.toDF("one", "own").hint("merge"), "one", "left")
        .selectExpr("one", "other AS vertex", "lower", "coalesce(own, array()) AS own")
        .filter(
            f"lower + size(own) >= {min_common} AND NOT array_contains(own, vertex)"
        )
    )
    return (
        graph.with_lists(candidates, "left")
        .selectExpr(
            "least(one, vertex) AS src",
            "greatest(one, vertex) AS dst",
            "lower + size(array_intersect(own, coalesce(forward, array()))) AS common_neighbors",
        )
        .filter(f"common_neighbors >= {min_common}")
    )


def generate_candidate_pairs(
    forward_lists: DataFrame, min_common: int
) -> tuple[DataFrame, int]:
    """Return candidate pairs ``(src, dst)`` and the number of matches a qualifying pair must have.

    The lists ``(one, higher)`` are paired on each ``center`` that could be the first of
    ``min_common`` shared entries. If that would cost much more than the baseline work, a hot
    center's join key is extended with every combination of later entries, provided there are fewer
    combinations than pairs. Lists then match on that key only if their overlap is large enough.
    See Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018).

    Otherwise, each extra prefix entry raises the required match count by one, which saves
    comparisons. The prefix is extended while the pairs it adds stay within the baseline work.
    """
    entries = forward_lists.selectExpr(
        "*", "posexplode(reverse(higher)) AS (above, center)"
    )
    thresholds = range(1, min(min_common, MAX_REQUIRED_MATCHES) + 1)
    prefix_filters = {
        required_matches: F.col("above") >= min_common - required_matches
        for required_matches in thresholds
    }
    num_combinations = F.expr(
        f"aggregate(sequence(1, {min_common}), 1D,"
        f" (ways, n) -> if(n < {min_common}, ways * (above - n + 1) / n, ways))"
    )
    center_costs = materialize(
        entries.groupBy("center").agg(
            F.sum(F.size("higher")).alias("work"),
            total(F.when(prefix_filters[1], num_combinations * min_common)).alias(
                "extended"
            ),
            *(
                square(F.count_if(in_prefix)).alias(f"pairs_{n}")
                for n, in_prefix in prefix_filters.items()
            ),
        )
    )
    is_hot_center = F.expr("pairs_1 > 2 * extended")
    baseline_cost, avoidable_cost, *pair_costs = center_costs.agg(
        total("work"),
        total(F.when(is_hot_center, F.col("pairs_1"))),
        *(total(f"pairs_{required_matches}") for required_matches in thresholds),
    ).first()
    if avoidable_cost <= baseline_cost:
        required_matches = max(
            threshold
            for threshold, cost in zip(thresholds, pair_costs)
            if cost <= pair_costs[0] + baseline_cost
        )
        signatures = entries.filter(prefix_filters[required_matches]).select(
            "one", "center"
        )
    else:
        required_matches, prefix_entries = 1, entries.filter(prefix_filters[1])
        hot_centers = SkewAwareLookup(
            center_costs.filter(is_hot_center).select("center"), "center"
        )
        unexpanded = hot_centers.join(prefix_entries, "left_anti").select(
            "one", "center"
        )
        signatures = materialize(
            unexpanded.union(
                _expand_prefix_signatures(
                    hot_centers.join(prefix_entries), min_common - 1
                )
            )
        )
    return (
        generate_member_pairs(
            signatures, "one", find_large_groups(signatures, "center")
        ),
        required_matches,
    )


def _expand_prefix_signatures(entries: DataFrame, num_extra: int) -> DataFrame:
    """Hash each center with every combination of ``num_extra`` later entries: ``(one, center)``."""
    for remaining in reversed(range(num_extra)):
        entries = entries.selectExpr(
            "one",
            "higher",
            "center",
            f"explode(sequence({remaining}, above - 1)) AS above",
        ).withColumn(
            "center", F.expr("xxhash64(center, element_at(higher, -1 - above))")
        )
    return entries.select("one", "center")
