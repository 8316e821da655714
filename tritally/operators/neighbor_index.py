"""A persistent, append-only graph index for finding the triangles that contain given edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.numeric import sort_three
from tritally.operators.aggregation import union_by_name
from tritally.operators.graph import arcs, degrees, explode_endpoints
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.triangles import TRIANGLE_VERTEX_COLUMNS
from tritally.settings import PIECE_EDGES, session_options
from tritally.sources.scratch import materialize
from tritally.sources.store import TableStore, TableSpec

# Maximum number of vertex ranges pushed down to a scan for Parquet page skipping.
MAX_SCAN_RANGES = 32

FILE_NAME_COLUMN = "_metadata.file_name"
MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


def _sum_degrees(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vertex").agg(F.sum("degree").alias("degree"))


class NeighborIndex:
    """Stores each vertex's neighbors and degree in two append-only tables.

    Each file holds one vertex range and at most ``PIECE_EDGES`` rows, and each commit records
    those ranges. A lookup that is small enough to broadcast reads only the files whose ranges
    cover its vertices, so its cost scales with the size of the update rather than the graph.
    """

    ARCS = TableSpec(
        "arcs",
        "vertex bigint, neighbor bigint, since bigint",
        sort_by=("vertex", "neighbor"),
    )
    DEGREES = TableSpec(
        "degrees", "vertex bigint, degree bigint", _sum_degrees, ("vertex",)
    )

    def __init__(self, store: TableStore):
        self._store = store

    def add(self, edges: DataFrame) -> None:
        """Append new, distinct, undated edges ``(src, dst)``. Call within a transaction."""
        self.add_dated(edges.selectExpr("*", "NULL AS since", "NULL AS was"))

    def add_dated(self, edges: DataFrame) -> None:
        """Append edges dated ``since``, backdating any already stored with a later date ``was``."""
        spark = self._store.spark
        recorded_ranges = self._store.marks.get("ranges", {})
        rows_by_table = {
            self.ARCS: arcs(edges, ["since"]),
            self.DEGREES: degrees(edges.filter("was IS NULL")),
        }
        ranges, new_file_vertices = {}, []
        for table, rows in rows_by_table.items():
            with session_options(
                spark, {MAX_RECORDS_PER_FILE_KEY: PIECE_EDGES.of(spark)}
            ):
                self._store.append(table, rows)
            stored_rows = self._store.read_unmerged(table)
            file_names = _files(stored_rows)
            ranges |= {
                name: recorded_ranges[name]
                for name in file_names
                if name in recorded_ranges
            }
            new_rows = _filter_by_file_names(
                stored_rows,
                [name for name in file_names if name not in recorded_ranges],
            )
            new_file_vertices.append(
                new_rows.select(F.col(FILE_NAME_COLUMN).alias("file"), "vertex")
            )
        new_ranges = (
            union_by_name(new_file_vertices)
            .groupBy("file")
            .agg(F.array(F.min("vertex"), F.max("vertex")))
        )
        # Safe to collect: one row per file, like the file listing Spark already keeps on the driver.
        self._store.marks["ranges"] = ranges | dict(new_ranges.collect())

    def known(self, pairs: DataFrame, dated: bool = False) -> DataFrame:
        """Return ``(src, dst, since)`` for the materialized ``pairs`` that are indexed edges.

        If ``dated`` is true, only edges with a date are matched.
        """
        probes = pairs.selectExpr("src AS vertex", "dst AS neighbor")
        matches = self._rows(
            self.ARCS, probes, "since IS NOT NULL" if dated else "true"
        )
        return (
            matches.groupBy("vertex", "neighbor")
            .agg(F.min("since"))
            .toDF("src", "dst", "since")
        )

    def wedges(self, query_edges: DataFrame) -> DataFrame:
        """Return wedges ``(vertex, neighbor, other)`` centered on each edge's lower-degree endpoint.

        The cost of a new edge at a hub therefore depends on the degree of its other endpoint.
        """
        endpoints = materialize(explode_endpoints(query_edges).distinct())
        degree_lookup = SkewAwareLookup(
            materialize(_sum_degrees(self._rows(self.DEGREES, endpoints))), "vertex"
        )
        probes = degree_lookup.attach(query_edges, src="src", dst="dst").selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS vertex",
            "if(src_degree <= dst_degree, dst, src) AS other",
        )
        matches = self._rows(self.ARCS, materialize(probes))
        return matches.filter("neighbor != other").select("vertex", "neighbor", "other")

    def triangles_through(self, query_edges: DataFrame) -> DataFrame:
        """Return the distinct triangles ``(v1, v2, v3)`` containing any of these indexed edges."""
        wedges = materialize(
            self.wedges(query_edges).toDF("corner", "neighbor", "vertex")
        )
        closed_wedges = self._rows(self.ARCS, wedges)
        return closed_wedges.select(
            *sort_three(wedges.columns, TRIANGLE_VERTEX_COLUMNS)
        ).distinct()

    def _rows(
        self, table: TableSpec, probes: DataFrame, condition: str = "true"
    ) -> DataFrame:
        """Filter the table by ``condition`` and join it with ``probes`` on their shared columns."""
        rows = self._store.read_unmerged(table)
        lookup = SkewAwareLookup(
            probes, *(name for name in probes.columns if name in rows.columns)
        )
        if lookup.is_broadcast and self._store.has(table):
            vertices = np.unique(probes.select("vertex").toArrow()["vertex"])
            ranges = self._store.marks["ranges"]
            # Files with no recorded range are empty.
            file_names = [name for name in _files(rows) if name in ranges]
            min_ids, max_ids = (
                np.array([ranges[name] for name in file_names], np.int64)
                .reshape(-1, 2)
                .T
            )
            file_mask = np.searchsorted(vertices, min_ids) < np.searchsorted(
                vertices, max_ids, "right"
            )
            rows = _filter_by_file_names(
                rows, np.compress(file_mask, file_names)
            ).filter(_build_range_predicate(vertices))
        rows = rows.filter(condition)
        if lookup.is_broadcast or "neighbor" not in lookup.keys:
            return lookup.join(rows)
        # Each edge is stored in both directions, but only one needs to be shuffled.
        edges = rows.filter("vertex <= neighbor").selectExpr(
            "vertex src", "neighbor dst", "since"
        )
        join_keys = {
            "src": F.least("vertex", "neighbor"),
            "dst": F.greatest("vertex", "neighbor"),
        }
        return (
            SkewAwareLookup(probes.withColumns(join_keys), *join_keys, size=lookup.size)
            .join(edges)
            .drop(*join_keys)
        )


def _files(rows: DataFrame) -> list[str]:
    return [path.rpartition("/")[2] for path in rows.inputFiles()]


def _filter_by_file_names(rows: DataFrame, file_names: list[str]) -> DataFrame:
    return rows.filter(f"""{FILE_NAME_COLUMN} IN ('{"', '".join(file_names)}')""")


def _build_range_predicate(vertices: np.ndarray) -> str:
    """Build a SQL predicate that covers the ascending ``vertices`` and skips their widest gaps."""
    gaps = np.diff(vertices).view(np.uint64)
    segments = np.split(vertices, np.sort(np.argsort(gaps)[1 - MAX_SCAN_RANGES :]) + 1)
    predicates = (
        f"vertex BETWEEN {segment[0]}L AND {segment[-1]}L"
        for segment in segments
        if segment.size
    )
    return " OR ".join(predicates) or "false"
