"""Experiments that measure how depth, width, item range and hash prime affect Count Sketch accuracy.

``items`` has the columns ``port`` and ``item``. ``settings`` has ``setting_id``, ``port``,
``range_left``, ``range_right``, ``sketch_depth``, ``sketch_width`` and ``top_k``. Items are scanned
and counted once, regardless of the number of settings.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import HashFamily, LinearHashes
from tritally.functions.numeric import total
from tritally.operators.aggregation import (
    join_summaries,
    union_by_name,
    get_top_n_per_group,
)
from tritally.operators.count_sketch import (
    CountSketch,
    estimate_f2,
    compute_class_moments,
    sketch_classes,
)
from tritally.operators.frequencies import (
    compute_frequency_moments,
    item_frequencies,
    mask_out_of_range,
    build_histogram,
    top_items,
)
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.triangle_experiments import filter_valid_settings
from tritally.settings import require_positive
from tritally.sources.scratch import materialize

SKETCH_SHAPE_COLUMNS = ("setting_id", "sketch_depth", "sketch_width")


def _build_shape_rules(hashes: HashFamily) -> dict[str, Column]:
    depth = F.col("sketch_depth")
    return {
        f"sketch_depth must be from 1 to {len(hashes)}": depth.between(1, len(hashes)),
        "sketch_width must be positive": F.col("sketch_width") >= 1,
    }


def _build_setting_histograms(items: DataFrame, settings: DataFrame) -> DataFrame:
    """Join each setting to its port's histogram, replacing out-of-range items with null."""
    settings_lookup = SkewAwareLookup(settings, "port")
    # Collapse items outside their port's overall range into one null key before the shuffle.
    bounds_df = settings.groupBy("port").agg(
        F.min("range_left").alias("lowest"), F.max("range_right").alias("highest")
    )
    joined_df = SkewAwareLookup(bounds_df, "port", size=settings_lookup.size).join(
        items.select("port", "item")
    )
    freqs_df = build_histogram(
        mask_out_of_range(joined_df, F.col("lowest"), F.col("highest")), ["port"]
    )
    return mask_out_of_range(
        settings_lookup.join(freqs_df), F.col("range_left"), F.col("range_right")
    )


def compute_moments_by_range(items: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute frequency moments for each setting's port and range, even if no items match."""
    freqs_df = union_by_name(
        [settings.select("setting_id"), _build_setting_histograms(items, settings)]
    )
    return compute_frequency_moments(freqs_df, ["setting_id"])


def evaluate_sketch_accuracy(
    items: DataFrame, settings: DataFrame, hashes: HashFamily
) -> DataFrame:
    """Compare exact and estimated F2 for each valid setting.

    Returns ``(setting_id, items_in_range, f2_normalized, f2_estimate, f2_estimate_normalized)``.
    """
    settings = filter_valid_settings(settings, _build_shape_rules(hashes))
    (max_depth,) = settings.agg(F.max("sketch_depth")).first()
    freqs_df = _build_setting_histograms(items, settings)
    estimates_df = estimate_f2(
        freqs_df,
        hashes[:max_depth],
        "sketch_width",
        SKETCH_SHAPE_COLUMNS,
        "sketch_depth",
    ).select(
        "setting_id",
        "items_in_range",
        "f2_normalized",
        "f2_estimate",
        "f2_estimate_normalized",
    )
    result_df = join_summaries(
        [settings.select("setting_id"), estimates_df], ["setting_id"]
    )
    return result_df.fillna(0, ["items_in_range", "f2_estimate"])


def top_k_sketch_error(
    items: DataFrame, settings: DataFrame, hashes: HashFamily
) -> DataFrame:
    """Compute the sketch error on the ``top_k`` most frequent items for each valid setting.

    Returns ``(setting_id, item, freq, freq_estimate, relative_error)``.
    """
    rules = _build_shape_rules(hashes) | {"top_k must be positive": F.col("top_k") >= 1}
    settings = filter_valid_settings(settings, rules)
    max_top_k, max_depth = settings.agg(F.max("top_k"), F.max("sketch_depth")).first()
    hashes = hashes[:max_depth]
    freqs_df = materialize(
        _build_setting_histograms(items, settings)
        .filter("item IS NOT NULL")
        .select(*SKETCH_SHAPE_COLUMNS, "top_k", "item", "freq")
    )
    top_items_df = top_items(freqs_df, max_top_k or 1, ["setting_id"]).filter(
        "place <= top_k"
    )
    sketch = CountSketch.of_frequencies(
        freqs_df, hashes, "sketch_width", SKETCH_SHAPE_COLUMNS, "sketch_depth"
    )
    return sketch.frequencies(top_items_df).selectExpr(
        "setting_id",
        "item",
        "freq",
        "freq_estimate",
        "abs(freq_estimate - freq) / freq AS relative_error",
    )


def compare_hash_primes(
    items: DataFrame, hashes: LinearHashes, width: int, primes: Sequence[int]
) -> DataFrame:
    """Compare aliasing and F2 estimates across primes for each port, with fixed hash coefficients.

    Returns ``(port, prime, distinct_items, aliased_items, f2, f2_estimate)``. An item is aliased
    if it equals another modulo the prime; such items collide at any depth or width.
    """
    freqs_df = item_frequencies(items, ["port"]).withColumn(
        "prime", F.explode(F.lit(list(primes)))
    )
    keys = ["port", "prime"]
    residues_df = freqs_df.withColumn("residue", F.pmod("item", "prime"))
    class_moments_df = materialize(
        compute_frequency_moments(residues_df, [*keys, "residue"])
        .drop("f2_normalized")
        .withColumnRenamed("residue", "item")
    )
    aliased_count = total(F.expr("if(distinct_items > 1, distinct_items, 0)")).alias(
        "aliased_items"
    )
    summary_dfs = [class_moments_df.groupBy(*keys).agg(aliased_count)]
    for prime in primes:
        prime_moments_df = class_moments_df.filter(F.col("prime") == prime)
        sketch = sketch_classes(
            prime_moments_df, replace(hashes, prime=prime), width, keys
        )
        summary_dfs.append(sketch.beside_exact(prime_moments_df))
    return join_summaries(summary_dfs, keys).select(
        *keys, "distinct_items", "aliased_items", "f2", "f2_estimate"
    )


def search_sketch_width(
    items: DataFrame, hashes: HashFamily, widths: Sequence[int], tolerance_percent: int
) -> DataFrame:
    """Find each port's smallest width with F2 error within tolerance, falling back to the largest.

    Returns ``(port, sketch_width, target_met, f2, f2_estimate)``. The error is not necessarily
    monotonic in the width, so all widths are evaluated together.
    """
    require_positive(width=min(widths, default=0))
    class_moments_df = materialize(
        compute_class_moments(item_frequencies(items, ["port"]), hashes, ["port"])
    )
    trials_df = class_moments_df.withColumn(
        "sketch_width", F.explode(F.lit(list(widths)))
    )
    within_tolerance = F.expr(
        "100 * abs(f2_estimate - f2)"
    ) <= tolerance_percent * F.col("f2")
    result_df = (
        sketch_classes(trials_df, hashes, "sketch_width", ["port", "sketch_width"])
        .beside_exact(trials_df)
        .select(
            "port",
            "sketch_width",
            within_tolerance.alias("target_met"),
            "f2",
            "f2_estimate",
        )
    )
    sort_order = [
        F.desc("target_met"),
        F.expr("if(target_met, sketch_width, -sketch_width)"),
    ]
    return get_top_n_per_group(result_df, ["port"], sort_order, 1).drop("place")
