"""Exact statistics of a stream of integer items.

``items`` is a table with an ``item`` column, and ``freqs`` its histogram ``(by..., item, freq)``.
``by`` lists non-null grouping columns that split one table into separate streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally.functions.numeric import normalize_second_moment, square, total
from tritally.operators.aggregation import get_top_n_per_group
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import checkpoint, materialize


def filter_range(items: DataFrame, lower: int, upper: int) -> DataFrame:
    """Keep the rows with ``lower <= item <= upper`` in a batch or streaming DataFrame."""
    return items.filter(F.col("item").between(lower, upper))


def mask_out_of_range(
    items: DataFrame, lower: int | Column, upper: int | Column
) -> DataFrame:
    """Set items outside the inclusive range to null, so that their rows still count as seen."""
    item = F.col("item")
    return items.withColumn("item", F.when(item.between(lower, upper), item))


def count_stream_items(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all rows, including those with a null item: ``(by..., items_seen)``."""
    return items.groupBy(*by).agg(F.count("*").alias("items_seen"))


def build_histogram(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows per item, treating null items as their own group."""
    return items.groupBy(*by, "item").agg(F.count("*").alias("freq"))


def item_frequencies(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the histogram of non-null items in a batch or streaming DataFrame."""
    return build_histogram(items.filter("item IS NOT NULL"), by)


def compute_frequency_moments(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all exact statistics of a histogram in one pass.

    Returns ``(by..., items_seen, items_in_range, distinct_items, largest_item, f2,
    f2_normalized)``. Null items count towards ``items_seen`` only. If there are no non-null items,
    ``largest_item`` and ``f2_normalized`` are null.
    """
    valid_freq = F.when(F.col("item").isNotNull(), F.col("freq"))
    moments = freqs.groupBy(*by).agg(
        total("freq").alias("items_seen"),
        total(valid_freq).alias("items_in_range"),
        F.count("item").alias("distinct_items"),
        F.max("item").alias("largest_item"),
        total(square(valid_freq)).alias("f2"),
    )
    return moments.withColumn(
        "f2_normalized", normalize_second_moment(F.col("f2"), F.col("items_in_range"))
    )


def distinct_items(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the zeroth frequency moment: ``(by..., distinct_items)``."""
    return compute_frequency_moments(freqs, by).select(*by, "distinct_items")


def items_in_range(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first moment: ``(by..., items_in_range)``. An item may have several input rows."""
    return compute_frequency_moments(freqs, by).select(*by, "items_in_range")


def largest_item(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum item by value, not by frequency: ``(by..., largest_item)``."""
    return items.groupBy(*by).agg(F.max("item").alias("largest_item"))


def exact_f2(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the sum of squared frequencies: ``(by..., f2, f2_normalized)``."""
    return compute_frequency_moments(freqs, by).select(*by, "f2", "f2_normalized")


def frequency_spectrum(freqs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count items per frequency, with their F2 share: ``(by..., freq, distinct_items, f2_share)``.

    ``N`` rows have fewer than ``sqrt(2N)`` distinct frequencies, which bounds the window size.
    """
    spectrum = freqs.groupBy(*by, "freq").agg(F.count("*").alias("distinct_items"))
    f2_contribution = F.col("distinct_items") * square(F.col("freq"))
    return spectrum.withColumn(
        "f2_share",
        f2_contribution / F.sum(f2_contribution).over(Window.partitionBy(*by)),
    )


def top_items(freqs: DataFrame, count: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent items with their rank as ``place``; ties go to the smaller item."""
    require_positive(count=count)
    return get_top_n_per_group(freqs, by, [F.desc("freq"), F.asc("item")], count)


def heavy_changers(items: DataFrame, date_col: str, share: float) -> DataFrame:
    """Find the items with the largest day-over-day frequency changes: ``(date_col, item, change)``.

    An item is included if its absolute change is at least ``share`` of the L2 norm of that date's
    changes. A date is considered only if both it and the previous date have items.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    # Emit each row for its own date and the next, so the changes need only one shuffle.
    changes = materialize(
        items.filter("item IS NOT NULL")
        .withColumn("lag", F.expr("explode(array(0, 1))"))
        .groupBy(F.date_add(date_col, "lag").alias(date_col), "item")
        .agg(
            F.expr("count_if(lag = 0) AS today"),
            F.expr("count_if(lag = 1) AS yesterday"),
        )
    ).withColumn("change", F.expr("today - yesterday"))
    squared_change = square(F.col("change"))
    squared_norms = (
        changes.groupBy(date_col)
        .agg(
            F.sum(squared_change).alias("squares"),
            F.expr("least(max(today), max(yesterday)) AS both"),
        )
        .filter("both > 0 AND squares > 0")
    )
    # The tolerance prevents rounding errors from dropping items exactly at the threshold.
    meets_threshold = squared_change >= F.col("squares") * share**2 * (1 - 1e-12)
    changes_with_norms = SkewAwareLookup(checkpoint(squared_norms), date_col).join(
        changes
    )
    return changes_with_norms.filter(meets_threshold).select(date_col, "item", "change")
