"""Graph export for tools that require compact, contiguous vertex ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.operators.aggregation import compute_running_totals
from tritally.operators.graph import canonical_edges, explode_endpoints
from tritally.operators.joins import SkewAwareLookup
from tritally.sources.edge_files import read_edges
from tritally.sources.scratch import materialize, scratch_scope, write_table

MAX_VERTICES = 2**31

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
ROW_BITS = 33


def export_compact_edges(edges: DataFrame, path: str) -> DataFrame:
    """Renumber the vertices from 0 in id order and write the graph under ``path``.

    ``dictionary`` is a Parquet table ``(vertex, new_id)``, and ``edges`` holds text files with one
    line ``smaller,larger`` per distinct edge. Reads the edges back and returns them with their
    original ids: ``(src, dst, new_src, new_dst)``. Raises ``ValueError`` before writing if the
    new ids do not fit in a signed 32-bit integer.
    """
    spark = edges.sparkSession
    with scratch_scope(spark):
        simple_edges = materialize(canonical_edges(edges))
        indexed_vertices, num_vertices = _assign_sequential_ids(
            materialize(explode_endpoints(simple_edges).distinct())
        )
        if num_vertices > MAX_VERTICES:
            raise ValueError(f"{num_vertices} vertices do not fit signed 32-bit ids")
        id_mapping = write_table(
            indexed_vertices.selectExpr("vertex", "int(new_id)"), f"{path}/dictionary"
        )
        encoded_edges = SkewAwareLookup(id_mapping, "vertex", size=num_vertices).attach(
            simple_edges, src="src", dst="dst"
        )
        encoded_edges.select(F.concat_ws(",", "src_new_id", "dst_new_id")).write.text(
            f"{path}/edges"
        )
    exported_edges = read_edges(spark, f"{path}/edges").selectExpr(
        "int(src) new_src", "int(dst) new_dst"
    )
    decoded_edges = SkewAwareLookup(id_mapping, "new_id", size=num_vertices).attach(
        exported_edges, src="new_src", dst="new_dst"
    )
    return decoded_edges.selectExpr(
        "src_vertex AS src", "dst_vertex AS dst", "new_src", "new_dst"
    )


def _assign_sequential_ids(vertices: DataFrame) -> tuple[DataFrame, int]:
    """Return the vertices with their zero-based rank as ``new_id``, and the vertex count.

    Each range partition is sorted independently and offset by the sizes of earlier partitions.
    """
    sorted_vertices = vertices.repartitionByRange("vertex").sortWithinPartitions(
        "vertex"
    )
    indexed = materialize(
        sorted_vertices.withColumn("place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("range", F.shiftright("place", ROW_BITS))
    partition_sizes = indexed.groupBy("range").count().withColumn("end", F.col("count"))
    end_offsets = SkewAwareLookup(
        materialize(compute_running_totals(partition_sizes, "range", ["end"])), "range"
    )
    new_id = F.expr(f"end - count + place % {2**ROW_BITS}")
    return end_offsets.join(indexed).withColumn("new_id", new_id), indexed.count()
