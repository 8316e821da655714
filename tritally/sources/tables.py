"""Schemas and readers for input tables, each stored as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tritally.functions.hashing import LinearHashes

SCHEMAS = {
    "edge_lines": "line_id bigint, dataset string, raw_line string",
    "graph_edges": "src bigint, dst bigint",
    "edge_arrivals": "batch_id bigint, src bigint, dst bigint",
    "stream_lines": "line_id bigint, batch_id bigint, raw_line string",
    "stream_items": (
        "record_id bigint, port bigint, item bigint, sent_at timestamp, received_at timestamp"
    ),
    "link_labels": "pair_id bigint, src bigint, dst bigint, linked boolean",
    "vertex_labels": "vertex_id bigint, is_fake boolean",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "hash_coefficients": "j bigint, a bigint, b bigint, c bigint, d bigint",
    "triangle_settings": "setting_id bigint, colors int, runs int, exact_flag int",
    "sketch_settings": (
        "setting_id bigint, sketch_depth int, sketch_width int, range_left bigint,"
        " range_right bigint, top_k int, port bigint"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_hashes(
    spark: SparkSession, data_dir: str, count: int | None = None
) -> LinearHashes:
    """Load a linear hash family from the first ``count`` coefficient rows (all by default)."""
    return LinearHashes.from_table(
        read_table(spark, data_dir, "hash_coefficients"), count
    )


def read_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw edge list ``(src, dst)``."""
    return read_table(spark, data_dir, "graph_edges")


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of parsed stream items."""
    return read_table(spark, data_dir, "stream_items")
