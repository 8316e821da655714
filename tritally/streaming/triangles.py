"""Incremental triangle counting over a stream of edges ``(batch_id, src, dst)``.

A triangle is assigned to the batch that added its last edge. The jobs store edge and triangle
count deltas per batch, and each micro-batch updates them from the triangles containing its edges.
If a known edge arrives with an earlier batch ID, its triangles are reassigned as needed,
so rows may arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.hashing import HashFamily
from tritally.functions.numeric import total
from tritally.operators.aggregation import compute_running_totals, union_by_name
from tritally.operators.coloring import (
    filter_monochromatic_edges,
    explode_runs,
    explode_monochromatic_runs,
    summarize_trials,
)
from tritally.operators.graph import canonicalize_edges
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.neighbor_index import NeighborIndex
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.triangles import join_edge_values, explode_triangle_edges
from tritally.settings import require_positive
from tritally.sources.scratch import materialize, scratch_scope
from tritally.sources.store import TableSpec
from tritally.streaming.job import StreamJob


def _sum_batch_deltas(steps: DataFrame) -> DataFrame:
    sum_exprs = (total(col_name).alias(col_name) for col_name in ("edges", "triangles"))
    return steps.groupBy("run", "batch_id").agg(*sum_exprs)


def _compute_reassignment_deltas(df: DataFrame, count_col: str) -> DataFrame:
    """Emit +1 for each row's new batch (``since``) and -1 for its old batch (``was``), if any."""
    stack_expr = f"stack(2, since, 1, was, -1) AS (batch_id, {count_col})"
    return df.selectExpr("run", stack_expr).filter("batch_id IS NOT NULL")


class _IncrementalTriangleJob(StreamJob):
    """Base job that incrementally counts triangles per ``run``, using a single run by default."""

    # Rows with a null batch_id hold the counts for the initial graph.
    STEPS = TableSpec(
        "steps",
        "run bigint, batch_id bigint, edges bigint, triangles bigint",
        _sum_batch_deltas,
    )
    PUBLISHED: TableSpec

    def __init__(self, spark: SparkSession, path: str, **parameters: object):
        super().__init__(spark, path, layout=3, **parameters)
        self._index = NeighborIndex(self.store)

    def start(self, edges: DataFrame) -> None:
        """Index and count the initial graph, unless the job already has committed state."""
        if self.store.version:
            return
        with scratch_scope(self.spark), self.store.transaction():
            graph = RankedGraph(self._remembered(edges))
            counts = [
                self._in_every_run(graph.edges().selectExpr("count(*) AS edges")),
                self._in_their_runs(graph.triangles()).selectExpr(
                    "run", "1 AS triangles"
                ),
            ]
            initial_counts = union_by_name(counts).withColumn(
                "batch_id", F.lit(None).cast("bigint")
            )
            self._index.add(graph.edges())
            self.store.append(self.STEPS, _sum_batch_deltas(initial_counts))

    def absorb(self, batch: DataFrame) -> None:
        deltas = [
            self._in_every_run(
                batch.selectExpr("batch_id", "0 AS edges", "0 AS triangles")
            )
        ]
        edge_updates = materialize(self._news(batch))
        if not edge_updates.isEmpty():
            self._index.add_dated(edge_updates)
            deltas.append(
                _compute_reassignment_deltas(self._in_every_run(edge_updates), "edges")
            )
            deltas.append(
                _compute_reassignment_deltas(
                    self._in_their_runs(self._moved_triangles(edge_updates)),
                    "triangles",
                )
            )
        self.store.append(self.STEPS, _sum_batch_deltas(union_by_name(deltas)))
        history = self.store.read(self.STEPS).withColumn(
            "new_triangles", F.col("triangles")
        )
        totals = compute_running_totals(
            history, "batch_id", ["edges", "triangles"], by=["run"]
        )
        self.store.replace(
            self.PUBLISHED, self._summary(totals.filter("batch_id IS NOT NULL"))
        )

    def _remembered(self, edges: DataFrame) -> DataFrame:
        """Return the edges to retain in the job's state."""
        return edges

    def _in_every_run(self, df: DataFrame) -> DataFrame:
        """Replicate the rows for each ``run``."""
        return df.withColumn("run", F.lit(0))

    def _in_their_runs(self, triangles: DataFrame) -> DataFrame:
        """Replicate each triangle for every ``run`` that counts it."""
        return self._in_every_run(triangles)

    def _summary(self, totals: DataFrame) -> DataFrame:
        """Build the published output from ``(run, batch_id, edges, triangles, new_triangles)``."""
        return totals

    def _news(self, batch: DataFrame) -> DataFrame:
        """Return new or backdated edges with their new (``since``) and old (``was``) batch IDs."""
        edges = canonicalize_edges(self._remembered(batch), ["batch_id"])
        incoming = materialize(
            edges.groupBy("src", "dst").agg(F.min("batch_id").alias("since"))
        )
        existing = self._index.known(incoming).selectExpr(
            "src", "dst", "since was", "true is_known"
        )
        joined = incoming.join(existing, ["src", "dst"], "left")
        return joined.filter("is_known IS NULL OR since < was").drop("is_known")

    def _moved_triangles(self, edge_updates: DataFrame) -> DataFrame:
        """Return new or reassigned triangles with their ``since`` and ``was`` batch IDs."""
        triangles = materialize(self._index.triangles_through(edge_updates))
        edge_batches = materialize(
            self._index.known(
                materialize(explode_triangle_edges(triangles).distinct()), dated=True
            )
            .join(
                edge_updates.selectExpr("src", "dst", "was", "was IS NULL new"),
                ["src", "dst"],
                "left",
            )
            .withColumn("was", F.coalesce("was", "since"))
        )
        enriched_triangles = join_edge_values(
            triangles, SkewAwareLookup(edge_batches, "src", "dst")
        )
        # Edges from the initial graph have null since, was and new values; greatest() skips nulls.
        return enriched_triangles.selectExpr(
            "v1",
            "v2",
            "v3",
            "greatest(side1_since, side2_since, side3_since) AS since",
            "if(side1_new OR side2_new OR side3_new, NULL,"
            " greatest(side1_was, side2_was, side3_was)) AS was",
        ).filter("since IS DISTINCT FROM was")


class RunningTriangleCount(_IncrementalTriangleJob):
    """Maintain the exact triangle count after each batch."""

    PUBLISHED = TableSpec(
        "counts",
        "batch_id bigint, edges bigint, triangles bigint, new_triangles bigint",
    )

    def counts(self) -> DataFrame:
        """Return ``(batch_id, edges, triangles, new_triangles)`` as of the last micro-batch."""
        return self.store.read(self.PUBLISHED)


class RunningTriangleEstimate(_IncrementalTriangleJob):
    """Maintain the median coloring estimate after each batch, storing only monochromatic edges."""

    PUBLISHED = TableSpec("estimates", "batch_id bigint, estimate bigint")

    def __init__(self, spark: SparkSession, path: str, colors: int, hashes: HashFamily):
        require_positive(colors=colors)
        super().__init__(spark, path, colors=colors, hashes=hashes.describe())
        self.colors, self.hashes = colors, hashes

    def estimates(self) -> DataFrame:
        """Return ``(batch_id, estimate)`` as of the last micro-batch."""
        return self.store.read(self.PUBLISHED)

    def _summary(self, totals: DataFrame) -> DataFrame:
        run_estimates = totals.withColumn(
            "estimate", F.col("triangles") * self.colors**2
        )
        medians = summarize_trials(run_estimates, "estimate", ["batch_id"])
        return medians.select("batch_id", F.floor("median").alias("estimate"))

    def _remembered(self, edges: DataFrame) -> DataFrame:
        return filter_monochromatic_edges(edges, self.colors, self.hashes)

    def _in_every_run(self, df: DataFrame) -> DataFrame:
        return df.select("*", explode_runs(self.hashes))

    def _in_their_runs(self, triangles: DataFrame) -> DataFrame:
        return explode_monochromatic_runs(triangles, self.colors, self.hashes)
