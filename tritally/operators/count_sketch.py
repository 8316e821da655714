"""The Count Sketch: a fixed-size, mergeable summary of item frequencies.

Each member of a hash family is one row of ``width`` counters, and every occurrence of an item
adds the item's sign to its counter in each row.

See Charikar, Chen and Farach-Colton, "Finding frequent items in data streams" (2002), and Alon,
Matias and Szegedy, "The space complexity of approximating the frequency moments" (1996).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import HashFamily
from tritally.functions.numeric import (
    median_of_sorted,
    normalize_second_moment,
    square,
    total,
    wide_product,
)
from tritally.operators.aggregation import union_by_name
from tritally.operators.frequencies import compute_frequency_moments
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import checkpoint, materialize

CELL_KEY_COLUMNS = ("row_id", "col_id")
CELL_SCHEMA = "row_id bigint, col_id int, counter bigint, occurrences bigint"

# A hash family with at most this many equivalence classes is applied once per class rather than
# once per row, since pre-aggregating by class gives a small result for any input size.
MAX_PREAGGREGATED_CLASSES = 2**16


def _validate_width(width: int | str) -> None:
    if not isinstance(width, str):
        require_positive(width=width)


def sketch_coordinates(
    items: DataFrame, hashes: HashFamily, width: int | str, depth: str | None = None
) -> DataFrame:
    """Emit each input row once per sketch row, with its item's ``row_id``, ``col_id`` and ``sign``.

    To build sketches of several shapes at once, pass column names as ``width`` and ``depth``.
    """
    _validate_width(width)
    num_buckets = F.col(width) if isinstance(width, str) else width
    member, item = F.col("_member"), F.col("item")
    members = hashes.members() if depth is None else F.slice(hashes.members(), 1, depth)
    return items.withColumn("_member", F.explode(members)).select(
        *items.columns,
        member["j"].alias("row_id"),
        hashes.slot(member, item, num_buckets).alias("col_id"),
        hashes.sign(member, item).alias("sign"),
    )


def add_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``counter`` and ``occurrences`` for each sketch cell."""
    sums = (F.sum(name).alias(name) for name in ("counter", "occurrences"))
    return cells.groupBy(*by, *CELL_KEY_COLUMNS).agg(*sums)


@dataclass(frozen=True)
class CountSketch:
    """One sketch per ``by`` group, with the hash family and dimensions used to build it.

    Attributes:
        cells: ``(by..., row_id, col_id, counter, occurrences)``. Only updated counters are
            stored, including those that sum to 0. ``occurrences`` counts the updates.
        width: the counters per row, or the name of a ``by`` column that holds that number.
        depth: the name of a ``by`` column with the number of rows; None for the whole family.
    """

    cells: DataFrame
    hashes: HashFamily
    width: int | str
    by: Sequence[str] = ()
    depth: str | None = None

    @classmethod
    def of_frequencies(
        cls,
        freqs: DataFrame,
        hashes: HashFamily,
        width: int | str,
        by: Sequence[str] = (),
        depth: str | None = None,
    ) -> CountSketch:
        """Build a sketch from weighted items ``(by..., item, freq)``. Null items are ignored."""
        coordinates = sketch_coordinates(
            freqs.filter("item IS NOT NULL"), hashes, width, depth
        )
        updates = coordinates.withColumns(
            {"counter": F.expr("sign * freq"), "occurrences": F.col("freq")}
        )
        return cls(add_cells(updates, by), hashes, width, by, depth)

    @classmethod
    def of_items(
        cls, items: DataFrame, hashes: HashFamily, width: int, by: Sequence[str] = ()
    ) -> CountSketch:
        """Build a sketch from raw batch or streaming items. No histogram is built or shuffled."""
        if items.isStreaming or hashes.classes > MAX_PREAGGREGATED_CLASSES:
            freqs = items.withColumn("freq", F.lit(1))
        else:
            class_groups = items.groupBy(*by, hashes.fold(F.col("item")).alias("item"))
            freqs = class_groups.agg(F.count("*").alias("freq"))
        return cls.of_frequencies(freqs, hashes, width, by)

    def counters(self) -> DataFrame:
        """Return the counters as ``(by..., row_id, col_id, counter)``."""
        return self.cells.select(*self.by, *CELL_KEY_COLUMNS, "counter")

    def merge(self, *others: CountSketch, by: Sequence[str] = ()) -> CountSketch:
        """Merge sketches into one per ``by`` group, equivalent to sketching the combined input."""
        for other in others:
            if (other.hashes, other.width, other.depth) != (
                self.hashes,
                self.width,
                self.depth,
            ):
                raise ValueError(
                    "cannot merge sketches whose width or coefficients differ"
                )
        if any(
            isinstance(dim, str) and dim not in by for dim in (self.width, self.depth)
        ):
            raise ValueError("cannot merge sketches whose width or depth may differ")
        cells = union_by_name([sketch.cells for sketch in (self, *others)])
        return replace(self, cells=add_cells(cells, by), by=by)

    def rolling(self, date_col: str, days: int) -> CountSketch:
        """Merge daily sketches into one per ``end_date`` over a trailing window of ``days`` days.

        Only dates that have a daily sketch are used as end dates.
        """
        require_positive(days=days)
        day_offset = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        end_dates = self.cells.select(F.col(date_col).alias("end_date")).distinct()
        window_cells = (
            self.cells.withColumn("_reach", day_offset)
            .withColumn("end_date", F.date_add(date_col, "_reach"))
            .join(end_dates, "end_date", "left_semi")
        )
        return replace(self, cells=window_cells).merge(by=["end_date"])

    def frequencies(self, items: DataFrame) -> DataFrame:
        """Add ``freq_estimate`` to distinct rows ``(by..., item)``: the median signed counter."""
        estimate = F.expr("sign * counter")
        return self._median_reading(items, estimate, "freq_estimate", self._lookup())

    def squared_frequencies(self, items: DataFrame) -> DataFrame:
        """Add ``freq_sq_estimate`` to distinct rows ``(by..., item)``: the median squared counter.

        At an even depth this is not the square of the median.
        """
        estimate = square(F.col("counter"))
        return self._median_reading(items, estimate, "freq_sq_estimate", self._lookup())

    def second_moment(self) -> DataFrame:
        """Estimate F2 from the counters alone, as the median of the per-row sums of squares.

        Returns ``(by..., item_count, f2_estimate, f2_estimate_normalized)``.
        """
        counter = F.col("counter")
        return (
            self.cells.groupBy(*self.by, "row_id")
            .agg(
                F.sum("occurrences").alias("item_count"),
                F.sum(wide_product(counter, counter)).cast("double").alias("squares"),
            )
            .groupBy(*self.by)
            .agg(
                F.max("item_count").alias("item_count"),
                F.median("squares").alias("f2_estimate"),
            )
            .fillna(0, ["item_count", "f2_estimate"])
            .withColumn(
                "f2_estimate_normalized",
                normalize_second_moment(F.col("f2_estimate"), F.col("item_count")),
            )
        )

    def inner_products(self) -> DataFrame:
        """Estimate the inner product of the frequency vectors for every pair of sketches.

        With one ``by`` column ``g``, returns ``(g_a, g_b, matches_estimate)`` for ``g_a < g_b``.
        The join key is the cell, so the work is distributed over ``depth * width`` keys.
        """
        (group_col,) = self.by
        cells = materialize(self.counters())
        # Add a sentinel zero counter so every pair joins in every row, even with no cell in common.
        sentinels = cells.select(group_col, "row_id", F.lit(-1), F.lit(0)).distinct()
        left, right = (
            cells.union(sentinels).toDF(f"{group_col}_{side}", *CELL_KEY_COLUMNS, side)
            for side in ("a", "b")
        )
        pair_cols = [f"{group_col}_a", f"{group_col}_b"]
        return (
            left.join(right, list(CELL_KEY_COLUMNS))
            .filter(F.col(pair_cols[0]) < F.col(pair_cols[1]))
            .groupBy(*pair_cols, "row_id")
            .agg(
                F.sum(wide_product(F.col("a"), F.col("b")))
                .cast("double")
                .alias("product")
            )
            .groupBy(*pair_cols)
            .agg(F.greatest(F.median("product"), F.lit(0.0)).alias("matches_estimate"))
        )

    def beside_exact(self, class_moments: DataFrame) -> DataFrame:
        """Aggregate the sketched items' ``compute_class_moments`` output and add an F2 estimate.

        This estimate sums ``squared_frequencies`` over the distinct items. Unlike
        ``second_moment``, it overestimates when many items collide. Returns the columns of
        ``compute_frequency_moments``, plus ``f2_estimate`` and ``f2_estimate_normalized``.
        """
        class_estimates = self._median_reading(
            class_moments, square(F.col("counter")), "squared"
        )
        item_count = F.col("items_in_range")
        return (
            class_estimates.groupBy(*self.by)
            .agg(
                *(
                    total(c).alias(c)
                    for c in ("items_seen", "items_in_range", "distinct_items")
                ),
                F.max("largest_item").alias("largest_item"),
                total("f2").alias("f2"),
                total(F.expr("distinct_items * squared")).alias("f2_estimate"),
            )
            .withColumn(
                "f2_normalized", normalize_second_moment(F.col("f2"), item_count)
            )
            .withColumn(
                "f2_estimate_normalized",
                normalize_second_moment(F.col("f2_estimate"), item_count),
            )
        )

    def _lookup(self) -> SkewAwareLookup:
        return SkewAwareLookup(checkpoint(self.counters()), *self.by, *CELL_KEY_COLUMNS)

    def _median_reading(
        self,
        items: DataFrame,
        estimate: Column,
        output_col: str,
        lookup: SkewAwareLookup | None = None,
    ) -> DataFrame:
        """Add each item's median ``estimate`` across sketch rows as ``output_col``.

        Raw items can skew the join and need a ``lookup``; classes are evenly distributed by design.
        """
        coordinates = sketch_coordinates(items, self.hashes, self.width, self.depth)
        if lookup is None:
            joined = coordinates.join(
                self.counters(), [*self.by, *CELL_KEY_COLUMNS], "left"
            )
        else:
            joined = lookup.join(coordinates, "left")
        # One fixed-width aggregate per sketch row keeps this a hash aggregation, whereas median()
        # or collect_list() would sort all rows.
        row_aggs_sql = ", ".join(
            f"max(if(row_id = {j}L, reading, NULL))" for j in self.hashes.ids
        )
        return (
            joined.fillna({"counter": 0})
            .withColumn("reading", estimate)
            .groupBy(*items.columns)
            .agg(
                F.expr(
                    f"slice(sort_array(array({row_aggs_sql}), false), 1, int(count(*))) AS readings"
                )
            )
            .select(
                *items.columns, median_of_sorted(F.col("readings")).alias(output_col)
            )
        )


def compute_class_moments(
    freqs: DataFrame, hashes: HashFamily, by: Sequence[str] = ()
) -> DataFrame:
    """Compute frequency moments for each equivalence class of items that hash identically.

    The ``item`` column holds the class. With a small prime the result is small for any number of
    items, and it is sufficient to build the sketch and its per-item estimate of F2.
    """
    with_class = freqs.withColumn("_class", hashes.fold(F.col("item")))
    moments = compute_frequency_moments(with_class, [*by, "_class"]).drop(
        "f2_normalized"
    )
    return moments.withColumnRenamed("_class", "item")


def sketch_classes(
    class_moments: DataFrame,
    hashes: HashFamily,
    width: int | str,
    by: Sequence[str] = (),
    depth: str | None = None,
) -> CountSketch:
    """Build a sketch of the original items from the output of ``compute_class_moments``."""
    freqs = class_moments.withColumnRenamed("items_in_range", "freq")
    return CountSketch.of_frequencies(freqs, hashes, width, by, depth)


def estimate_f2(
    freqs: DataFrame,
    hashes: HashFamily,
    width: int | str,
    by: Sequence[str] = (),
    depth: str | None = None,
) -> DataFrame:
    """Sketch a histogram and return ``CountSketch.beside_exact``, scanning the histogram once."""
    _validate_width(width)
    class_moments = materialize(compute_class_moments(freqs, hashes, by))
    return sketch_classes(class_moments, hashes, width, by, depth).beside_exact(
        class_moments
    )
