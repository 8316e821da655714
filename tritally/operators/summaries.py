"""Approximate statistics from Spark's built-in mergeable sketches, without building a histogram.

Every scan task produces one sketch per group. These are merged in two stages, first within salt
buckets and then across them, so that no single task has to merge the sketches of all the others.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGE_SALT_BUCKETS = 256

# HyperLogLog with 2^14 registers has a relative standard error below 1%.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error of about 0.02%.
QUANTILE_SUMMARY_SIZE = 16384

# A frequent-items sketch tracks this many items divided by the share threshold. Its count error is
# at most 3.5 * rows / tracked items.
TRACKED_ITEMS_PER_SHARE = 20


def _aggregate_with_salt(
    items: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    salt = F.spark_partition_id() % MERGE_SALT_BUCKETS
    salted_items = items.filter("item IS NOT NULL").select(
        *by, "item", salt.alias("_lane")
    )
    return salted_items.groupBy(*by, "_lane").agg(*aggregates)


def estimate_distinct_items(
    items: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate daily and cumulative distinct item counts.

    Returns ``(by..., date_col, distinct_on_date, distinct_to_date)``. The cumulative window holds
    only one sketch per date.
    """
    sketch = F.hll_sketch_agg("item", HLL_LG_CONFIG_K).alias("summary")
    daily_sketches = (
        _aggregate_with_salt(items, [*by, date_col], sketch)
        .groupBy(*by, date_col)
        .agg(F.hll_union_agg("summary").alias("summary"))
    )
    cumulative_sketch = F.hll_union_agg("summary").over(
        Window.partitionBy(*by).orderBy(date_col)
    )
    return daily_sketches.select(
        *by,
        date_col,
        F.hll_sketch_estimate("summary").alias("distinct_on_date"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def find_heavy_hitters(
    items: DataFrame, share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find items with at least ``share`` of a stream: ``(by..., item, freq_estimate, item_count)``.

    Runs in a single pass. The error is at most ``share / 4`` of the stream length, so every heavy
    hitter is returned and no item below ``share / 2`` is.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"share must be from 0.0001 to 1, got {share}")
    max_tracked = math.ceil(TRACKED_ITEMS_PER_SHARE / share)
    sketch = F.expr(f"approx_top_k_accumulate(item, {max_tracked}) AS summary")
    return (
        _aggregate_with_salt(items, by, sketch, F.count("*").alias("item_count"))
        .groupBy(*by)
        .agg(
            F.expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
            F.sum("item_count").alias("item_count"),
        )
        .select(
            *by,
            "item_count",
            F.expr(f"inline(approx_top_k_estimate(summary, {max_tracked}))"),
        )
        .filter(F.col("count") >= 0.75 * share * F.col("item_count"))
        .select(*by, "item", F.col("count").alias("freq_estimate"), "item_count")
    )


def estimate_item_quantiles(
    items: DataFrame, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the items at the given percentiles: ``(by..., pct, item)``.

    Unlike ``percentile_approx``, the sketch keeps full 64-bit precision, so every returned item
    occurs in the input.
    """
    if not percents or not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(f"percents must be from 0 to 100, got {percents}")
    sketch = F.kll_sketch_agg_bigint("item", QUANTILE_SUMMARY_SIZE).alias("summary")
    ranks = F.lit([percent / 100 for percent in percents])
    quantiles = F.map_from_arrays(
        F.lit(list(percents)), F.kll_sketch_get_quantile_bigint("summary", ranks)
    )
    return (
        _aggregate_with_salt(items, by, sketch)
        .groupBy(*by)
        .agg(F.kll_merge_agg_bigint("summary", QUANTILE_SUMMARY_SIZE).alias("summary"))
        .filter(F.kll_sketch_get_n_bigint("summary") > 0)
        .select(*by, F.explode(quantiles).alias("pct", "item"))
    )
