"""Aggregation helpers that avoid processing a large group in a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Running totals are computed within blocks of 2^16 consecutive keys, then across blocks.
BLOCK_BITS = 16

# Spark applies its per-partition window group limit before the shuffle only up to this rank.
MAX_PRUNED_RANK = 1000
RANKING_SALT_BUCKETS = 1024


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge the columns of summaries with one row per group, or a single row if ungrouped."""
    combined = union_by_name(dfs)
    return combined.groupBy(*by).agg(
        *(F.max(c).alias(c) for c in combined.columns if c not in by)
    )


def get_distinct_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group; without grouping columns, one row even if ``df`` is empty."""
    return (
        df.select(*by).distinct() if by else df.sparkSession.range(0, 1, 1, 1).select()
    )


def compute_running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sums or maxima, ordered by a unique integer key.

    A row with a null key sorts first, so it can hold an opening balance.
    """
    aggs = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(max_cols, F.max)
    # Wrap the block id in a struct to make the join null-safe.
    with_block = df.withColumn("_block", F.struct(F.shiftright(order_col, BLOCK_BITS)))
    block_window = Window.partitionBy(*by, "_block").orderBy(order_col)
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        with_block.groupBy(*by, "_block")
        .agg(*(agg(name).alias(name) for name, agg in aggs.items()))
        .select(
            *by,
            "_block",
            *(agg(c).over(preceding).alias(f"_{c}") for c, agg in aggs.items()),
        )
    )
    return (
        with_block.withColumns(
            {name: agg(name).over(block_window) for name, agg in aggs.items()}
        )
        .join(prefix_totals, [*by, "_block"])
        .withColumns(
            {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sum_cols}
        )
        .withColumns({name: F.greatest(name, f"_{name}") for name in max_cols})
        .select(*df.columns)
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``."""

    def take_top_n(candidates: DataFrame, *partition_cols: str | Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= n)

    if n > MAX_PRUNED_RANK:
        df = take_top_n(df, *by, F.pmod(F.xxhash64(*df.columns), RANKING_SALT_BUCKETS))
    return take_top_n(df, *by)
