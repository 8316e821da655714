"""Persistent tables that are updated incrementally rather than recomputed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.hashing import restore_family
from tritally.functions.numeric import total
from tritally.operators.aggregation import union_by_name
from tritally.operators.count_sketch import CountSketch
from tritally.operators.graph import (
    canonical_edges,
    degrees,
    explode_endpoints,
    canonicalize_edges,
)
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.neighbor_index import NeighborIndex
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.triangles import TRIANGLE_VERTEX_COLUMNS, list_triangles
from tritally.sources.scratch import materialize, scratch_scope
from tritally.sources.store import TableStore, TableSpec


def _merge_edges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src", "dst").agg(
        F.sum("copies").alias("copies"),
        F.min("is_new").alias("is_new"),
        F.max("last_batch").alias("last_batch"),
    )


class EdgeTable:
    """The distinct edges of a growing graph, each with its occurrence count and latest batch.

    A merge appends only deltas, which are combined with the existing rows on read and during
    compaction.
    """

    EDGES = TableSpec(
        "edges",
        "src bigint, dst bigint, copies bigint, is_new boolean, last_batch bigint",
        _merge_edges,
    )
    APPLIED = TableSpec(
        "applied", "batch_id bigint, src bigint, dst bigint, copies bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, {"kind": "EdgeTable", "layout": 2})

    def start(self, edges: DataFrame) -> None:
        """Write the initial graph, unless the table already exists."""
        if not self._store.version:
            initial_edges = canonicalize_edges(edges).selectExpr(
                "*", "1 AS copies", "false AS is_new", "NULL AS last_batch"
            )
            with self._store.transaction():
                self._store.append(self.EDGES, _merge_edges(initial_edges))

    def merge(self, batches: DataFrame) -> None:
        """Upsert batches ``(batch_id, src, dst)``; each must include all of its rows so far.

        Only occurrences of an edge beyond those already applied for the batch are added.
        Replaying a batch is therefore idempotent, while late-arriving rows are still ingested.
        """
        keys = ["batch_id", "src", "dst"]
        with scratch_scope(self._store.spark):
            incoming = materialize(
                canonicalize_edges(batches, ["batch_id"]).groupBy(*keys).count()
            )
            size, *batch_range = incoming.selectExpr(
                "count(*)", "min(batch_id)", "max(batch_id)"
            ).first()
            applied_in_range = self._store.read(self.APPLIED).filter(
                F.col("batch_id").between(*batch_range)
            )
            applied = SkewAwareLookup(incoming.select(*keys), *keys, size=size).join(
                applied_in_range, "left_semi"
            )
            copies_delta = (total("count") - total("copies")).alias("copies")
            deltas = union_by_name([incoming, applied]).groupBy(*keys).agg(copies_delta)
            pending = materialize(deltas.filter("copies > 0"))
            if not pending.isEmpty():
                changes = pending.selectExpr(
                    "*", "true AS is_new", "batch_id AS last_batch"
                )
                with self._store.transaction():
                    self._store.append(self.EDGES, _merge_edges(changes))
                    self._store.append(self.APPLIED, pending)

    def read(self) -> DataFrame:
        """Return ``(src, dst, copies, is_new, last_batch)``; ``is_new`` if not in the initial graph."""
        return self._store.read(self.EDGES)


def _merge_vertex_counts(rows: DataFrame) -> DataFrame:
    sums = (total(name).alias(name) for name in ("triangles_before", "triangles_after"))
    return rows.groupBy("vertex").agg(*sums)


class VertexTriangleTable:
    """Initial and current triangle counts per vertex. Updates compute and append only deltas."""

    COUNTS = TableSpec(
        "counts",
        "vertex bigint, triangles_before bigint, triangles_after bigint",
        _merge_vertex_counts,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(
            spark, path, {"kind": "VertexTriangleTable", "layout": 3}
        )
        self._index = NeighborIndex(self._store)

    def start(self, edges: DataFrame) -> None:
        """Count the triangles of the initial graph, unless the table already exists."""
        if self._store.version:
            return
        with scratch_scope(self._store.spark), self._store.transaction():
            graph = RankedGraph(edges)
            counts = graph.vertex_triangles().selectExpr(
                "vertex",
                "triangles AS triangles_before",
                "triangles AS triangles_after",
            )
            self._index.add(graph.edges())
            self._store.append(self.COUNTS, counts)

    def add(self, edges: DataFrame) -> None:
        """Add edges, ignoring those already in the graph."""
        with scratch_scope(self._store.spark):
            incoming = materialize(canonical_edges(edges))
            new_edges = materialize(
                incoming.join(self._index.known(incoming), ["src", "dst"], "anti")
            )
            if new_edges.isEmpty():
                return
            with self._store.transaction():
                self._index.add(new_edges)
                increments = self._index.triangles_through(new_edges).selectExpr(
                    "explode(array(v1, v2, v3)) AS vertex", "1 AS triangles_after"
                )
                endpoints = explode_endpoints(new_edges).withColumn(
                    "triangles_before", F.lit(0)
                )
                self._store.append(
                    self.COUNTS,
                    _merge_vertex_counts(union_by_name([endpoints, increments])),
                )

    def read(self) -> DataFrame:
        """Return ``(vertex, triangles_before, triangles_after)``."""
        return self._store.read(self.COUNTS)


class PurgeableGraph:
    """A stored graph that supports vertex deletion and updates its counts incrementally.

    Only the triangles among the deleted vertices and their neighbors are searched. Both tables
    are updated in one atomic commit, so an interrupted purge leaves the previous state intact.
    """

    EDGES = TableSpec("edges", "src bigint, dst bigint")
    VERTICES = TableSpec(
        "vertices",
        "vertex bigint, degree bigint, triangles bigint, lost_edges bigint, lost_triangles bigint",
    )

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, {"kind": "PurgeableGraph"})

    def start(self, edges: DataFrame) -> None:
        """Write the initial graph and its per-vertex counts, unless the tables already exist."""
        if self._store.version:
            return
        with scratch_scope(self._store.spark), self._store.transaction():
            stored_edges = self._store.append(self.EDGES, canonical_edges(edges))
            counts = RankedGraph(stored_edges).vertex_triangles()
            initial_vertices = counts.selectExpr(
                "*", "0 AS lost_edges", "0 AS lost_triangles"
            )
            self._store.append(self.VERTICES, initial_vertices)

    def purge(self, vertices: DataFrame) -> None:
        """Delete each ``vertex`` and its incident edges. Duplicate and unknown ids are ignored."""
        with scratch_scope(self._store.spark):
            requested = SkewAwareLookup(
                materialize(vertices.select("vertex").distinct()), "vertex"
            )
            matched = requested.join(self.vertices(), "left_semi").selectExpr(
                "vertex", "true AS gone"
            )
            deleted = SkewAwareLookup(materialize(matched), "vertex")
            if not deleted.size:
                return
            edges = deleted.attach(self.edges(), src="src", dst="dst")
            affected = SkewAwareLookup(
                materialize(degrees(edges.filter("src_gone OR dst_gone"))), "vertex"
            )
            decrements = SkewAwareLookup(
                materialize(self._losses(deleted, affected)),
                "vertex",
                size=affected.size,
            )
            updated_vertices = (
                decrements.join(deleted.join(self.vertices(), "left_anti"), "left")
                .fillna(0, ["cut", "broken"])
                .selectExpr(
                    "vertex",
                    "degree - cut AS degree",
                    "triangles - broken AS triangles",
                    "lost_edges + cut AS lost_edges",
                    "lost_triangles + broken AS lost_triangles",
                )
            )
            with self._store.transaction():
                self._store.replace(self.VERTICES, updated_vertices)
                self._store.replace(
                    self.EDGES, edges.filter("(src_gone OR dst_gone) IS NULL")
                )

    def edges(self) -> DataFrame:
        """Return the remaining edges ``(src, dst)``, with ``src < dst``."""
        return self._store.read(self.EDGES)

    def vertices(self) -> DataFrame:
        """Return ``(vertex, degree, triangles, lost_edges, lost_triangles)``; losses are cumulative."""
        return self._store.read(self.VERTICES)

    def _losses(self, deleted: SkewAwareLookup, affected: SkewAwareLookup) -> DataFrame:
        """Count the edges and triangles that each vertex loses: ``(vertex, cut, broken)``."""
        flagged = affected.attach(self.edges(), src="src", dst="dst")
        induced_edges = materialize(flagged.dropna().select("src", "dst"))
        triangles = deleted.attach(
            list_triangles(induced_edges),
            **{name: name for name in TRIANGLE_VERTEX_COLUMNS},
        )
        triangle_decrements = triangles.filter(
            "v1_gone OR v2_gone OR v3_gone"
        ).selectExpr("explode(array(v1, v2, v3)) AS vertex", "1 AS broken")
        sums = total("degree").alias("cut"), total("broken").alias("broken")
        return (
            union_by_name([affected.table, triangle_decrements])
            .groupBy("vertex")
            .agg(*sums)
        )


def save_sketches(
    sketch: CountSketch, path: str, replace_by: Sequence[str] = ()
) -> None:
    """Save sketches with their width and coefficients, which must match any already at ``path``.

    Overwrites the saved sketches that match a new one on the ``replace_by`` columns, or all
    saved sketches if no column is given.
    """
    fields = sketch.cells.schema.fields
    metadata = {
        "kind": "CountSketch",
        "hashes": sketch.hashes.describe(),
        "width": sketch.width,
        "depth": sketch.depth,
        "by": list(sketch.by),
        "schema": ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in fields
        ),
    }
    store = TableStore(sketch.cells.sparkSession, path, metadata)
    table = TableSpec("cells", metadata["schema"])
    with store.transaction():
        if replace_by and store.has(table):
            cells = materialize(sketch.cells)
            store.replace_groups(table, cells.select(*replace_by).distinct(), cells)
        else:
            store.replace(table, sketch.cells)


def load_sketches(spark: SparkSession, path: str) -> CountSketch:
    """Load sketches written by ``save_sketches``, ready for lookups and merges."""
    store = TableStore(spark, path)
    metadata = store.parameters
    if not metadata or metadata["kind"] != "CountSketch":
        raise ValueError(f"{path} holds no saved sketches")
    cells = store.read(TableSpec("cells", metadata["schema"]))
    hashes = restore_family(metadata["hashes"])
    return CountSketch(
        cells, hashes, metadata["width"], metadata["by"], metadata["depth"]
    )
