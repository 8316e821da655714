"""End-to-end reports: triangle counts for edge files and frequency statistics for item tables."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.hashing import DEFAULT_SEED, HashFamily, MixedHashes
from tritally.operators.aggregation import join_summaries
from tritally.operators.bucketing import approx_triangles_by_bucket
from tritally.operators.coloring import approx_triangles_by_color
from tritally.operators.count_sketch import estimate_f2
from tritally.operators.frequencies import mask_out_of_range, build_histogram
from tritally.operators.triangles import triangle_count
from tritally.settings import require_positive
from tritally.sources.edge_files import is_edge, parse_edge_lines, read_edge_lines
from tritally.sources.scratch import checkpoint, materialize, scratch_scope

log = logging.getLogger(__name__)

FREQUENCY_REPORT_COLUMNS = (
    "items_seen",
    "items_in_range",
    "distinct_items",
    "largest_item",
    "f2_normalized",
    "f2_estimate_normalized",
)


def build_triangle_estimates_report(
    spark: SparkSession,
    path: str,
    colors: int,
    runs: int,
    *,
    hashes: HashFamily | None = None,
    seed: int = DEFAULT_SEED,
    skip_bad_lines: bool = False,
) -> DataFrame:
    """Estimate each edge file's triangle count by coloring and by bucketing, logging both runtimes.

    Returns ``(dataset, edges, bad_lines, colors, runs, color_estimate, bucket_estimate)``, with the
    median of ``runs`` colorings and a single estimate from ``colors`` edge buckets. If ``hashes``
    is omitted, the colorings are generated from ``seed``.
    """
    hashes = _resolve_hash_family(colors, runs, hashes, seed)
    estimate_by_color = partial(approx_triangles_by_color, colors=colors, hashes=hashes)
    estimate_by_bucket = partial(approx_triangles_by_bucket, buckets=colors, seed=seed)
    with scratch_scope(spark):
        files = _EdgeFiles(spark, path, skip_bad_lines)
        return files.report(
            {"colors": colors, "runs": runs},
            color_estimate=files.measure(estimate_by_color, "vertex coloring", runs),
            bucket_estimate=files.measure(estimate_by_bucket, "edge buckets"),
        )


def build_triangle_count_report(
    spark: SparkSession,
    path: str,
    colors: int,
    runs: int,
    exact_flag: int,
    *,
    hashes: HashFamily | None = None,
    seed: int = DEFAULT_SEED,
    skip_bad_lines: bool = False,
) -> DataFrame:
    """Count the triangles in each edge file and log the mean time per run.

    Returns ``(dataset, edges, bad_lines, colors, runs, method, triangles)``. With ``exact_flag=0``,
    the count is the median of ``runs`` colorings. With ``exact_flag=1``, it is exact and computed
    only once, since it is deterministic. The exact count uses one partition per pair of ``colors``,
    adding colors as needed to fit in memory or use idle cores. Each edge is shuffled at most once
    per color.
    """
    if exact_flag not in (0, 1):
        raise ValueError(f"exact_flag must be 0 or 1, got {exact_flag!r}")
    hashes = _resolve_hash_family(colors, runs, hashes, seed)
    with scratch_scope(spark):
        files = _EdgeFiles(spark, path, skip_bad_lines)
        if exact_flag:
            count_exact = partial(triangle_count, min_colors=colors)
            method, counts_df = "exact", files.measure(count_exact, "exact count")
        else:
            estimate_by_color = partial(
                approx_triangles_by_color, colors=colors, hashes=hashes
            )
            method, counts_df = "approx", files.measure(
                estimate_by_color, "vertex coloring", runs
            )
    return files.report(
        {"colors": colors, "runs": runs, "method": method}, triangles=counts_df
    )


def frequency_report(
    items: DataFrame,
    hashes: HashFamily,
    width: int,
    left: int,
    right: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``FREQUENCY_REPORT_COLUMNS`` for each stream in a table, in a single scan.

    ``items_seen`` counts every row; the other columns cover only items from ``left`` to ``right``.
    """
    freqs_df = build_histogram(mask_out_of_range(items, left, right), by)
    return estimate_f2(freqs_df, hashes, width, by).select(
        *by, *FREQUENCY_REPORT_COLUMNS
    )


def _resolve_hash_family(
    colors: int, runs: int, hashes: HashFamily | None, seed: int
) -> HashFamily:
    require_positive(colors=colors, runs=runs)
    if hashes is None:
        return MixedHashes.draw(runs, seed)
    if len(hashes) < runs:
        raise ValueError(f"{runs} runs need as many hash functions, got {len(hashes)}")
    return hashes[:runs]


class _EdgeFiles:
    """Edge files parsed once and reused for all metrics. Reports depend only on small checkpoints."""

    def __init__(self, spark: SparkSession, path: str, skip_bad_lines: bool):
        # Skipped lines remain as rows with a null endpoint so they can be counted.
        parsed_df = parse_edge_lines(read_edge_lines(spark, path), skip_bad_lines)
        self._edges = materialize(parsed_df.select("dataset", "src", "dst"))
        self._sizes = checkpoint(
            self._edges.groupBy("dataset").agg(
                F.count_if(is_edge()).alias("edges"),
                F.count_if(~is_edge()).alias("bad_lines"),
            )
        )
        dataset_rows = self._sizes.take(2)
        self._only_name = dataset_rows[0].dataset if len(dataset_rows) == 1 else None

    def measure(
        self, count_fn: Callable[..., DataFrame], label: str, runs: int = 1
    ) -> DataFrame:
        """Compute ``(dataset, triangles)`` with ``count_fn`` and log the elapsed time."""
        start_time = time.perf_counter()
        if self._only_name is None:
            counts_df = count_fn(self._edges, by=["dataset"])
        else:
            # Omitting the dataset name from the keys makes every sort a radix sort on the vertex.
            counts_df = count_fn(self._edges).select(F.lit(self._only_name), "*")
        counts_df = checkpoint(counts_df.toDF("dataset", "triangles"))
        elapsed = time.perf_counter() - start_time
        log.info(
            "%s: %d run(s) in %.3f s, %.3f s per run",
            label,
            runs,
            elapsed,
            elapsed / runs,
        )
        return counts_df

    def report(self, params: dict[str, object], **metrics: DataFrame) -> DataFrame:
        """Return each dataset's edge and bad-line counts, followed by ``params`` and ``metrics``."""
        base_df = self._sizes.withColumns(
            {name: F.lit(value) for name, value in params.items()}
        )
        metric_dfs = (
            counts_df.toDF("dataset", name) for name, counts_df in metrics.items()
        )
        return join_summaries([base_df, *metric_dfs], ["dataset"])
