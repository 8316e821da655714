"""Experiments that show how many colors, runs or buckets a graph needs."""

import logging
import math
import statistics
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import DEFAULT_SEED, TABLE_PRIME, HashFamily
from tritally.functions.numeric import total
from tritally.operators.aggregation import union_by_name, get_top_n_per_group
from tritally.operators.bucketing import count_same_bucket_triangles
from tritally.operators.coloring import count_monochromatic_triangles, triangle_trials
from tritally.operators.graph import arcs, canonical_edges
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.triangles import join_edge_values, list_triangles
from tritally.sources.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

# Maximum number of colors in an experiment. Also bounds the list of distinct color counts.
MAX_COLORS = TABLE_PRIME


def filter_valid_settings(settings: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return the settings that pass every rule, and log the rest with their first failed rule."""
    reason = F.coalesce(
        *(
            F.when(condition, None).otherwise(message)
            for message, condition in rules.items()
        )
    )
    rejected = settings.select("setting_id", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
    for setting in rejected.toLocalIterator():
        log.warning("setting %s is rejected: %s", setting.setting_id, setting.reason)
    return settings.filter(reason.isNull())


def collect_color_counts(settings: DataFrame) -> list[int]:
    """Collect the sorted, distinct valid values of a settings table's ``colors`` column."""
    color_counts = (
        settings.select("colors")
        .filter(F.col("colors").between(1, MAX_COLORS))
        .distinct()
    )
    return sorted(row.colors for row in color_counts.collect())


def _explode_choices(choices: Sequence[int], name: str) -> Column:
    return F.expr(
        f"explode(cast(array({', '.join(map(str, choices))}) AS array<int>)) AS {name}"
    )


def triangle_accuracy_grid(
    edges: DataFrame, settings: DataFrame, hashes: HashFamily
) -> DataFrame:
    """Evaluate settings ``(setting_id, colors, runs, exact_flag)`` against the exact count.

    Returns ``(setting_id, exact_triangles, median_estimate, mean_estimate, relative_error)``.
    Triangles are enumerated once, and every coloring is evaluated in that same pass.
    """
    settings = filter_valid_settings(
        settings,
        {
            f"colors must be from 1 to {MAX_COLORS}": F.col("colors").between(
                1, MAX_COLORS
            ),
            f"runs must be from 1 to {len(hashes)}": F.col("runs").between(
                1, len(hashes)
            ),
            "exact_flag must be 0 or 1": F.col("exact_flag").isin(0, 1),
        },
    ).withColumn("colors", F.expr("if(exact_flag = 1, 1, colors)"))
    # A run with one color is exact.
    runs_by_colors = {1: 1} | dict(
        settings.groupBy("colors").agg(F.max("runs")).collect()
    )
    counts = checkpoint(
        count_monochromatic_triangles(list_triangles(edges), hashes, runs_by_colors)
    )
    (exact_count,) = (
        counts.filter("colors = 1 AND position = 0").agg(total("triangles")).first()
    )
    estimate = F.expr("coalesce(triangles, 0) * colors * colors")
    return (
        settings.withColumn("position", F.expr("explode(sequence(0, runs - 1))"))
        .join(counts, ["colors", "position"], "left")
        .groupBy(
            "setting_id", F.lit(exact_count).cast("bigint").alias("exact_triangles")
        )
        .agg(
            F.floor(F.median(estimate)).alias("median_estimate"),
            F.avg(estimate).alias("mean_estimate"),
        )
        .withColumn(
            "relative_error",
            F.expr(
                "try_divide(abs(median_estimate - exact_triangles), exact_triangles)"
            ),
        )
    )


def evaluate_bucket_accuracy(
    edges: DataFrame, bucket_counts: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the estimate for each bucket count: ``(buckets, exact_triangles, estimate)``."""
    counts = checkpoint(
        count_same_bucket_triangles(
            list_triangles(edges), sorted({1, *bucket_counts}), seed
        )
    )
    (exact_count,) = counts.filter("buckets = 1").agg(total("triangles")).first()
    return (
        edges.sparkSession.range(0, 1, 1, 1)
        .select(
            _explode_choices(bucket_counts, "buckets"),
            F.lit(exact_count).cast("bigint").alias("exact_triangles"),
        )
        .join(counts, "buckets", "left")
        .selectExpr(
            "buckets",
            "exact_triangles",
            "coalesce(triangles, 0) * buckets * buckets AS estimate",
        )
    )


def color_group_sizes(
    edges: DataFrame, color_counts: Sequence[int], hashes: HashFamily
) -> DataFrame:
    """Compute a graph's partition sizes for each number of colors.

    Returns ``(colors, sampled_edges, largest_color_edges, largest_triple_edges)``. No edge is
    replicated: a triple's size is the sum over its color pairs, so the largest one is a
    maximum-weight path or triangle in the small weighted graph of colors.
    """
    src_color, dst_color = (
        hashes.slot(hashes.first(), F.col(name), F.col("colors"))
        for name in ("src", "dst")
    )
    pair_sizes = materialize(
        canonical_edges(edges)
        .select("*", _explode_choices(color_counts, "colors"))
        .groupBy(
            "colors",
            F.least(src_color, dst_color).alias("src"),
            F.greatest(src_color, dst_color).alias("dst"),
        )
        .agg(F.count("*").alias("size"))
    )
    same_color = pair_sizes.filter("src = dst")
    cross_color = pair_sizes.filter("src != dst")

    # For a given color, a triple holds two cross-color pairs, or one plus the same-color pair.
    incident_pairs = arcs(cross_color, ["colors", "size"]).unionByName(
        same_color.toDF("colors", "vertex", "neighbor", "size")
    )
    paths = (
        get_top_n_per_group(incident_pairs, ["colors", "vertex"], [F.desc("size")], 2)
        .groupBy("colors", "vertex")
        .agg(F.sum("size").alias("triple"))
    )
    triangles = join_edge_values(
        list_triangles(cross_color, ["colors"]),
        SkewAwareLookup(cross_color, "src", "dst", "colors"),
    ).selectExpr("colors", "side1_size + side2_size + side3_size AS triple")
    all_color_counts = edges.sparkSession.range(0, 1, 1, 1).select(
        _explode_choices(color_counts, "colors")
    )
    return (
        union_by_name([all_color_counts, same_color, paths, triangles])
        .groupBy("colors")
        .agg(
            F.sum("size").alias("sampled_edges"),
            F.max("size").alias("largest_color_edges"),
            F.max("triple").alias("largest_triple_edges"),
        )
        .fillna(0)
    )


def run_adaptive_triangle_trials(
    edges: DataFrame,
    colors: int,
    hashes: HashFamily,
    tolerance: float = 0.01,
    min_runs: int = 5,
) -> DataFrame:
    """Repeat the coloring estimate until its relative standard error is at most ``tolerance``.

    Returns one row ``(runs, median_estimate, mean_estimate, standard_error, converged)``. Runs
    are batched to share shuffles, with each batch sized from the variance so far. The result is
    the same as running them sequentially.
    """
    if not 2 <= min_runs <= len(hashes) or tolerance <= 0:
        raise ValueError(
            f"min_runs must be from 2 to {len(hashes)}, and tolerance positive"
        )
    estimates: list[int] = []
    runs = target_runs = min_runs
    while True:
        if runs > len(estimates):
            batch_hashes = hashes[len(estimates) : target_runs]
            estimates_by_run = dict(
                triangle_trials(edges, colors, batch_hashes).collect()
            )
            estimates += [estimates_by_run[run] for run in batch_hashes.ids]
        samples = [Fraction(estimate) for estimate in estimates[:runs]]
        mean = statistics.mean(samples)
        variance = statistics.variance(samples)
        max_squared_error = (Fraction(str(tolerance)) * mean) ** 2
        converged = variance <= runs * max_squared_error
        if converged or runs == len(hashes):
            break
        target_runs = max(2 * runs, math.ceil(1.25 * variance / max_squared_error))
        runs += 1
    return edges.sparkSession.range(0, 1, 1, 1).select(
        F.lit(runs).alias("runs"),
        F.lit(math.floor(statistics.median(samples)))
        .cast("bigint")
        .alias("median_estimate"),
        F.lit(float(mean)).alias("mean_estimate"),
        F.lit(math.sqrt(variance / runs)).alias("standard_error"),
        F.lit(converged).alias("converged"),
    )
