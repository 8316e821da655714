"""Jobs that process edge text files archived line by line in the ``edge_lines`` table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tritally.functions.hashing import DEFAULT_SEED, MixedHashes
from tritally.operators import coloring, motifs, reports
from tritally.plans.defaults import COLORS, RUNS
from tritally.sources import edge_files
from tritally.sources.scratch import materialize, new_scratch_path, scratch_scope
from tritally.sources.tables import read_hashes, read_table


@contextmanager
def _restore_edge_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write the archived lines to temporary text files, yield their path and clean up on exit."""
    with scratch_scope(spark):
        path = new_scratch_path(spark, "edge-files")
        edge_files.write_edge_lines(read_table(spark, data_dir, "edge_lines"), path)
        yield path


def _read_parsed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into ``(dataset, src, dst)``; malformed lines have a null endpoint."""
    lines_df = read_table(spark, data_dir, "edge_lines")
    parsed_df = edge_files.parse_edge_lines(lines_df, skip_bad_lines=True)
    return materialize(parsed_df.select("dataset", "src", "dst"))


def triangle_estimates_report(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS, runs: int = RUNS
) -> DataFrame:
    """Compare the coloring-based and bucket-based triangle count estimates for each file."""
    hashes = read_hashes(spark, data_dir, runs)
    with _restore_edge_files(spark, data_dir) as path:
        return reports.build_triangle_estimates_report(
            spark, path, colors, runs, hashes=hashes, skip_bad_lines=True
        )


def triangle_count_report_approx(
    spark: SparkSession, data_dir: str, *, colors: int = 7, runs: int = 6
) -> DataFrame:
    """Estimate each file's triangle count as the median over several coloring runs."""
    hashes = read_hashes(spark, data_dir, runs)
    with _restore_edge_files(spark, data_dir) as path:
        return reports.build_triangle_count_report(
            spark, path, colors, runs, exact_flag=0, hashes=hashes, skip_bad_lines=True
        )


def triangle_count_report_exact(
    spark: SparkSession, data_dir: str, *, colors: int = COLORS, runs: int = 3
) -> DataFrame:
    """Count each file's triangles exactly."""
    with _restore_edge_files(spark, data_dir) as path:
        return reports.build_triangle_count_report(
            spark, path, colors, runs, exact_flag=1, skip_bad_lines=True
        )


def edge_file_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the files into a typed edge table for downstream jobs and quarantine malformed lines."""
    archive = edge_files.EdgeArchive(
        spark, output or new_scratch_path(spark, "edge-archive")
    )
    with _restore_edge_files(spark, data_dir) as path:
        archive.load(path, skip_bad_lines=True, restored=True)
    return archive.edges()


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by validation status to check data quality before processing."""
    return edge_files.validate_edge_lines(read_table(spark, data_dir, "edge_lines"))


def unbiased_triangle_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    colors: int = COLORS,
    runs: int = 9,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate triangles per file, using mixed hashes to avoid bias from patterns in vertex IDs."""
    edges_df = _read_parsed_edges(spark, data_dir)
    hashes = MixedHashes.draw(runs, seed)
    return coloring.approx_triangles_by_color(edges_df, colors, hashes, ["dataset"])


def four_vertex_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connected four-vertex motifs per file to compare graphs with few triangles."""
    return motifs.count_four_vertex_motifs(
        _read_parsed_edges(spark, data_dir), ["dataset"]
    )
