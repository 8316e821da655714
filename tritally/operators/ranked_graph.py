"""Degree-ordered graph representation shared by all triangle operators.

Vertices are ranked by degree, and each edge is stored once, at its lower-ranked endpoint. These
*forward adjacency lists* are short even for hubs: a vertex has at most about ``sqrt(2m)``
higher-ranked neighbors. Each triangle is found exactly once, as two adjacent vertices in the list
of its lowest-ranked vertex. See ``routing`` for how lists are co-located with closing edges.

A *giant* is a vertex with more edges than fit in a partition, which would skew the partitions of
its color. Its triangles are found separately, by intersecting the giant neighbors of each edge's
endpoints.

See Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer" (2011).
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.numeric import sort_three, total
from tritally.operators.aggregation import union_by_name
from tritally.operators.graph import explode_endpoints, canonicalize_edges
from tritally.operators.joins import HotKeys, SkewAwareLookup, explode_with_tails
from tritally.operators.routing import Routing
from tritally.settings import BROADCAST_ROWS, HOT_KEY_ROWS, get_shuffle_partitions
from tritally.sources.scratch import materialize

# Any vertex ordering yields the same triangles, and an approximate degree ordering is as fast as
# the exact one, so ranking uses degrees estimated from this fraction of the rows. The adjacency
# lists are still built from all rows.
RANKING_SAMPLE_FRACTION = 1 / 16

# Vertices up to a degree threshold are ranked by id alone, since their lists are short in any order.
# Use the first of these thresholds that leaves few enough hubs to broadcast.
HUB_DEGREE_THRESHOLDS = (32, 64, 128, 256)


class RankedGraph:
    """A simple undirected graph with vertices ranked by estimated degree.

    Construction triggers Spark jobs, and each use rereads the edges, so they should be materialized
    or cheap to compute. Null endpoints, self-loops, direction and duplicate edges are ignored.

    Attributes:
        by: the grouping columns that identify each graph.
        edge_rows: the estimated row count, including duplicates.
        routing: the partitioning plan for the graph.
    """

    def __init__(self, edges: DataFrame, by: Sequence[str] = (), min_colors: int = 1):
        """Rank the vertices. Extra colors give smaller partitions at the cost of more shuffling."""
        self.by = list(by)
        self._keys = ["vertex", *by]
        self._pairs = pairs_df = canonicalize_edges(edges, by)
        self._hubs = _Hubs(pairs_df, by)
        if self._hubs.hot_count > 1:
            # Only an edge between two hot vertices can have too many duplicates for one task.
            hot_edges_df, other_edges_df = self._hubs.hot.separate(
                pairs_df, "src", "dst"
            )
            pairs_df = hot_edges_df.distinct().union(other_edges_df)
        with_degrees_df = self._hubs.degrees.attach(pairs_df, src="src", dst="dst")
        self._oriented = with_degrees_df.fillna(0, ["src_degree", "dst_degree"]).select(
            *by,
            F.expr("if(src_degree <= dst_degree, src, dst) AS vertex"),
            F.expr("if(src_degree <= dst_degree, dst, src) AS neighbor"),
            F.least("src_degree", "dst_degree").alias("vertex_weight"),
            F.greatest("src_degree", "dst_degree").alias("neighbor_weight"),
        )
        self.edge_rows = self._hubs.edge_rows
        row_counts = self.edge_rows, self._hubs.largest_graph
        self.routing = Routing.plan(edges.sparkSession, *row_counts, min_colors)
        self._has_giants = self._hubs.highest > self.routing.task_edges

    @cached_property
    def lists(self) -> DataFrame:
        """Materialized forward adjacency lists ``(vertex, by..., forward)``, each sorted by rank."""
        forward_expr = "sort_array(collect_set(struct(neighbor_weight, neighbor))).neighbor AS forward"
        # A scan task sees few edges per vertex, so map-side aggregation would not help.
        by_vertex = self._oriented.repartition(*self._keys).groupBy(*self._keys)
        return materialize(by_vertex.agg(F.expr(forward_expr)))

    @cached_property
    def _simple(self) -> DataFrame:
        return materialize(self._pairs.distinct())

    def edges(self) -> DataFrame:
        """Return the materialized, deduplicated edges ``(by..., src, dst)`` with ``src < dst``."""
        return self._simple

    def ranked_rows(self) -> DataFrame:
        """Return edges ``(by..., low, high)`` with endpoints in rank order. Duplicates may remain."""
        return self._oriented.select(
            *self.by, F.expr("vertex AS low"), F.expr("neighbor AS high")
        )

    def with_lists(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row's ``vertex`` to its ``forward`` list, splitting hot keys to avoid skew."""
        if self._hubs.hot_count:
            return self._hubs.hot.join(
                df, self.lists, self._keys, how, hot_on=["vertex"]
            )
        return df.join(self.lists.hint("merge"), self._keys, how)

    def low_fans(self, vertex_filter: SkewAwareLookup | None = None) -> DataFrame:
        """Return the ``low_wedges`` pairs as ``(by..., one, forward)``, where ``one`` ranks lower.

        If ``vertex_filter`` is given, a pair may be omitted unless both of its vertices are in it.
        """
        neighbor_pairs_df = explode_with_tails(
            self.lists.drop("vertex"), "forward", "one", "forward", *self.by
        )
        sources_df = (
            self.lists
            if vertex_filter is None
            else vertex_filter.join(self.lists, "left_semi")
        )
        first_hop_df = sources_df.select(
            *self.by, F.expr("vertex AS one"), F.expr("explode(forward) vertex")
        )
        return neighbor_pairs_df.union(
            self.with_lists(first_hop_df).select(*neighbor_pairs_df.columns)
        )

    def low_wedges(self, vertex_filter: SkewAwareLookup | None = None) -> DataFrame:
        """Return ``(by..., src, dst)`` once per common neighbor that does not outrank both vertices.

        The row count is comparable to the number of wedges used to find triangles. If
        ``vertex_filter`` is given, a pair may be omitted unless both of its vertices are in it.
        """
        endpoints_df = self.low_fans(vertex_filter).select(
            *self.by, "one", F.explode("forward").alias("other")
        )
        return canonicalize_edges(
            endpoints_df.withColumnsRenamed({"one": "src", "other": "dst"}), self.by
        )

    def gathered(self, adjacency_df: DataFrame, *count_cols: str) -> DataFrame:
        """Repartition ``(by..., one, forward, count_cols...)`` by ``one``, then explode ``forward``.

        The resulting ``other`` vertex outranks ``one``. A hub has many rows but few distinct pairs,
        so its counts are pre-aggregated.
        """
        pair_keys = [*self.by, "one", "other"]
        other_col = F.explode("forward")
        if self._hubs.hot_count:
            hot_df, adjacency_df = self._hubs.hot.separate(adjacency_df, "one")
            sum_exprs = (F.sum(name).alias(name) for name in count_cols)
            totals_df = (
                hot_df.withColumn("other", other_col)
                .groupBy(*pair_keys)
                .agg(*sum_exprs)
            )
            adjacency_df = union_by_name(
                [
                    adjacency_df,
                    totals_df.withColumn("forward", F.array("other")).drop("other"),
                ]
            )
        # An explicit partition count stops AQE from coalescing partitions that grow when exploded.
        shuffled_df = adjacency_df.repartition(
            get_shuffle_partitions(adjacency_df.sparkSession), *self.by, "one"
        )
        return shuffled_df.withColumn("other", other_col).select(
            *pair_keys, *count_cols
        )

    def parcels(self) -> list[DataFrame]:
        """Return the rows shuffled at each routing level of a triangle count."""
        return self.routing.levels(self._without_giants(), self.by, listed=False)

    def piece_counts(self) -> DataFrame:
        """Return partial counts ``(by..., left_color, right_color, edges, triangles)``.

        Triangles are not enumerated. Counts involving giants have null colors.
        """
        counts_df = self.routing.counts(self._without_giants(), self.by)
        if not self._has_giants:
            return counts_df
        edge_counts_df = self._giants.table.select(
            *self.by, F.size("giants").alias("edges")
        )
        triangle_counts_df = self._shared_giants().select(
            *self.by, F.size("shared").alias("triangles")
        )
        return union_by_name([counts_df, edge_counts_df, triangle_counts_df]).fillna(
            0, ["edges", "triangles"]
        )

    def corners(self) -> DataFrame:
        """Return each triangle once as ``(by..., low, one, other)``, where ``low`` ranks lowest."""
        return self._with_giants(self.routing.corners(self._without_giants(), self.by))

    def loaded(self) -> Callable[[int, Callable[[Column], Column]], DataFrame]:
        """Materialize a single graph's adjacency lists for reuse across colorings.

        Returns a function that takes a color count and a vertex coloring function, and computes
        ``corners`` with the graph partitioned by that coloring.
        """
        partitioned_df = self._without_giants().repartition(
            self.routing.senders, "vertex"
        )
        forward_col = F.sort_array(F.collect_set("neighbor")).alias("forward")
        adjacency_df = materialize(partitioned_df.groupBy("vertex").agg(forward_col))

        def find_triangles(
            num_colors: int, color_fn: Callable[[Column], Column]
        ) -> DataFrame:
            colored_df = adjacency_df.withColumns(
                {
                    "color": color_fn(F.col("vertex")),
                    "colors": F.transform("forward", color_fn),
                }
            )
            return self._with_giants(
                self.routing.colored_corners(colored_df, num_colors)
            )

        return find_triangles

    def _with_giants(self, triangles_df: DataFrame) -> DataFrame:
        if not self._has_giants:
            return triangles_df
        return triangles_df.union(
            self._shared_giants().withColumn("shared", F.explode("shared"))
        )

    def ranked_corners(self) -> DataFrame:
        """Return each triangle once as ``(by..., low, middle, high)``, in vertex rank order."""
        ranked_df = self.in_rank_order(self.corners(), "one", "other")
        return ranked_df.withColumnsRenamed({"one": "middle", "other": "high"})

    def in_rank_order(self, df: DataFrame, low_col: str, high_col: str) -> DataFrame:
        """Swap the two vertex columns in rows where ``low_col`` outranks ``high_col``."""
        degrees = self._hubs.degrees
        input_df = df if degrees.is_broadcast else materialize(df)
        is_ordered = f"one_degree < other_degree OR one_degree = other_degree AND {low_col} < {high_col}"
        ordered_cols = {
            a: F.expr(f"if({is_ordered}, {a}, {b})")
            for a, b in ((low_col, high_col), (high_col, low_col))
        }
        return (
            degrees.attach(input_df, one=low_col, other=high_col)
            .fillna(0, ["one_degree", "other_degree"])
            .withColumns(ordered_cols)
            .select(*df.columns)
        )

    def _without_giants(self) -> DataFrame:
        if not self._has_giants:
            return self._oriented
        return self._oriented.filter(
            F.col("neighbor_weight") <= self.routing.task_edges
        )

    @cached_property
    def _giants(self) -> SkewAwareLookup:
        """Lookup of the ``giants`` in each forward adjacency list, omitting lists with none."""
        giant_edges_df = self._oriented.filter(
            F.col("neighbor_weight") > self.routing.task_edges
        )
        adjacency_df = giant_edges_df.groupBy(*self._keys).agg(
            F.collect_set("neighbor").alias("giants")
        )
        return SkewAwareLookup(materialize(adjacency_df), *self._keys)

    def _shared_giants(self) -> DataFrame:
        """Return edges ``(by..., low, one, shared)`` with the giants in both endpoints' lists."""
        edges = (
            self._oriented.select(*self._keys, "neighbor")
            .repartition(*self._keys)
            .distinct()
        )
        joined_df = edges.join(
            self._giants.table.hint("merge"), self._keys
        ).withColumnsRenamed({"vertex": "low", "neighbor": "vertex", "giants": "own"})
        return self._giants.join(joined_df).select(
            *self.by,
            "low",
            F.expr("vertex AS one"),
            F.expr("array_intersect(own, giants) shared"),
        )

    def triangles(self) -> DataFrame:
        """Return each triangle once as ``(by..., v1, v2, v3)`` with ``v1 < v2 < v3``."""
        sorted_cols = sort_three(["low", "one", "other"], ["v1", "v2", "v3"])
        return self.corners().select(*self.by, *sorted_cols)

    def triangle_totals(self) -> DataFrame:
        """Return triangle counts as ``(by..., triangles)``, omitting groups with no edges."""
        return (
            self.piece_counts()
            .groupBy(*self.by)
            .agg(total("triangles").alias("triangles"))
        )

    def vertex_triangles(self) -> DataFrame:
        """Return ``(by..., vertex, degree, triangles)`` for every vertex."""
        endpoints_df = explode_endpoints(self._pairs.distinct(), self.by).withColumn(
            "is_corner", F.lit(False)
        )
        vertex_col = F.explode(F.array("low", "one", "other"))
        return (
            endpoints_df.union(self.corners().select(*self.by, vertex_col, F.lit(True)))
            .groupBy(*self.by, "vertex")
            .agg(
                F.expr("count_if(NOT is_corner) degree"),
                F.expr("count_if(is_corner) triangles"),
            )
        )


class _Hubs:
    """Sampled statistics for high-degree vertices. Duplicate edges count toward the degree.

    Attributes:
        degrees: the estimated ``degree`` of each ``vertex`` above the threshold.
        hot_count: the number of hubs with too many rows for one task.
        highest: the maximum estimated hub degree.
        edge_rows: the estimated total row count.
        largest_graph: the estimated row count of the largest graph.
    """

    def __init__(self, pairs_df: DataFrame, by: Sequence[str]):
        spark = pairs_df.sparkSession
        # Add a pseudo-vertex per graph, whose degree is that graph's row count.
        exploded_col = F.posexplode(F.array("src", "dst", F.xxhash64(F.lit(0), *by)))
        estimates_df = materialize(
            pairs_df.sample(RANKING_SAMPLE_FRACTION, 0)
            .select(exploded_col.alias("place", "vertex"))
            .groupBy("vertex", F.expr("place < 2 AS is_end"))
            .agg(F.ceil(F.count("*") / RANKING_SAMPLE_FRACTION).alias("degree"))
            .filter(f"degree > {HUB_DEGREE_THRESHOLDS[0]} OR NOT is_end")
        )
        thresholds = (*HUB_DEGREE_THRESHOLDS, HOT_KEY_ROWS.of(spark))
        stats_df = estimates_df.selectExpr(
            "zeroifnull(max(degree) FILTER (WHERE is_end))",
            *(
                f"zeroifnull({agg_fn}(degree) FILTER (WHERE NOT is_end))"
                for agg_fn in ("sum", "max")
            ),
            *(f"count_if(is_end AND degree > {limit})" for limit in thresholds),
        )
        (
            self.highest,
            self.edge_rows,
            self.largest_graph,
            *hub_counts,
            self.hot_count,
        ) = stats_df.first()
        self._table = estimates_df.filter("is_end").drop("is_end")
        candidates = list(zip(HUB_DEGREE_THRESHOLDS, hub_counts))
        limit = BROADCAST_ROWS.of(spark)
        threshold, num_hubs = next(
            (candidate for candidate in candidates if candidate[1] <= limit),
            candidates[0],
        )
        self.degrees = SkewAwareLookup(
            self._table.filter(f"degree > {threshold}"), "vertex", size=num_hubs
        )

    @cached_property
    def hot(self) -> HotKeys:
        return HotKeys(self._table, F.xxhash64("vertex"), F.col("degree"))
