"""Jobs that build Count Sketches from ``stream_items`` and evaluate their accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.calendar import utc_date
from tritally.functions.hashing import TABLE_PRIME, MixedHashes
from tritally.operators import count_sketch as sketching
from tritally.operators import reports
from tritally.operators import sketch_experiments as experiments
from tritally.operators.count_sketch import CountSketch
from tritally.operators.frequencies import filter_range, item_frequencies
from tritally.operators.stored import load_sketches, save_sketches
from tritally.plans.defaults import DEPTH, RANGE_MIN, RANGE_MAX, WIDTH
from tritally.sources.scratch import new_scratch_path, write_table
from tritally.sources.tables import read_hashes, read_items, read_table


def _read_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir).select("item").dropna().distinct()


def frequency_report(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = 4,
    width: int = WIDTH,
    left: int = RANGE_MIN,
    right: int = RANGE_MAX,
) -> DataFrame:
    """Report item counts and the exact and estimated second moment (F2) per port."""
    items_df = read_items(spark, data_dir)
    hashes = read_hashes(spark, data_dir, depth)
    return reports.frequency_report(items_df, hashes, width, left, right, ["port"])


def sketch_coordinates(
    spark: SparkSession, data_dir: str, *, depth: int = DEPTH, width: int = WIDTH
) -> DataFrame:
    """Return each distinct item's column and sign in every sketch row to trace hash collisions."""
    hashes = read_hashes(spark, data_dir, depth)
    return sketching.sketch_coordinates(
        _read_distinct_items(spark, data_dir), hashes, width
    )


def count_sketch(
    spark: SparkSession, data_dir: str, *, depth: int = DEPTH, width: int = WIDTH
) -> DataFrame:
    """Build a single Count Sketch across all ports and return its counters."""
    hashes = read_hashes(spark, data_dir, depth)
    return CountSketch.of_items(read_items(spark, data_dir), hashes, width).counters()


def squared_frequency_estimates(
    spark: SparkSession, data_dir: str, *, depth: int = 4, width: int = WIDTH
) -> DataFrame:
    """Estimate each item's squared frequency from the sketch; reports sum these to estimate F2."""
    hashes = read_hashes(spark, data_dir, depth)
    sketch = CountSketch.of_items(read_items(spark, data_dir), hashes, width)
    return sketch.squared_frequencies(_read_distinct_items(spark, data_dir))


def approx_f2(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = DEPTH,
    width: int = WIDTH,
    left: int = RANGE_MIN,
    right: int = RANGE_MAX,
) -> DataFrame:
    """Estimate F2 across all ports by summing the squared frequency estimates of in-range items."""
    freqs_df = item_frequencies(filter_range(read_items(spark, data_dir), left, right))
    moments_df = sketching.estimate_f2(
        freqs_df, read_hashes(spark, data_dir, depth), width
    )
    return moments_df.select("f2_estimate", "f2_estimate_normalized")


def signed_frequency_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = DEPTH,
    width: int = WIDTH,
    output: str | None = None,
) -> DataFrame:
    """Save a sketch per port, then return each item's estimated and exact frequency."""
    items_df = read_items(spark, data_dir)
    hashes = read_hashes(spark, data_dir, depth)
    path = output or new_scratch_path(spark, "port-sketches")
    save_sketches(CountSketch.of_items(items_df, hashes, width, ["port"]), path)
    estimates_df = load_sketches(spark, path).frequencies(
        item_frequencies(items_df, ["port"])
    )
    return estimates_df.withColumn(
        "freq_estimate", F.col("freq_estimate").cast("bigint")
    )


def sketch_only_f2(
    spark: SparkSession, data_dir: str, *, depth: int = DEPTH, width: int = WIDTH
) -> DataFrame:
    """Estimate F2 per port from the sketch counters alone, without per-item lookups."""
    items_df = read_items(spark, data_dir)
    hashes = read_hashes(spark, data_dir, depth)
    return CountSketch.of_items(items_df, hashes, width, ["port"]).second_moment()


def bounded_f2_estimate(
    spark: SparkSession, data_dir: str, *, depth: int = DEPTH, width: int = 8192
) -> DataFrame:
    """Estimate F2 per port to within 5%, regardless of the item values.

    The relative standard error of one sketch row is at most ``sqrt(2 / width)``, or 1.6% at the
    default width. Taking the median across rows reduces it further.
    """
    items_df = read_items(spark, data_dir)
    hashes = MixedHashes.draw(depth)
    moments_df = CountSketch.of_items(items_df, hashes, width, ["port"]).second_moment()
    return moments_df.drop("f2_estimate_normalized")


def stream_join_size(
    spark: SparkSession, data_dir: str, *, depth: int = DEPTH, width: int = 32768
) -> DataFrame:
    """Estimate the join cardinality for each pair of ports, with ``item`` as the join key.

    The standard error of one sketch row is at most ``sqrt(2 / width)`` times the geometric mean
    of the two ports' F2 values.
    """
    items_df = read_items(spark, data_dir)
    hashes = MixedHashes.draw(depth)
    return CountSketch.of_items(items_df, hashes, width, ["port"]).inner_products()


def daily_sketch_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = DEPTH,
    width: int = WIDTH,
    days: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Save a sketch per port and UTC day, then merge the saved sketches over a rolling window."""
    items_df = read_items(spark, data_dir).withColumn(
        "received_date", utc_date(F.col("received_at"))
    )
    hashes = read_hashes(spark, data_dir, depth)
    path = output or new_scratch_path(spark, "daily-sketches")
    daily_sketches = CountSketch.of_items(
        items_df, hashes, width, ["port", "received_date"]
    )
    save_sketches(daily_sketches, path, replace_by=["received_date"])
    return load_sketches(spark, path).rolling("received_date", days).counters()


def sketch_accuracy_grid(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compare estimated and exact F2 for each ``sketch_settings`` row and save the results."""
    accuracy_df = experiments.evaluate_sketch_accuracy(
        read_items(spark, data_dir),
        read_table(spark, data_dir, "sketch_settings"),
        read_hashes(spark, data_dir),
    )
    return write_table(
        accuracy_df, output or new_scratch_path(spark, "sketch-accuracy")
    )


def top_k_sketch_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency estimation error for the top-k items in each experiment."""
    return experiments.top_k_sketch_error(
        read_items(spark, data_dir),
        read_table(spark, data_dir, "sketch_settings"),
        read_hashes(spark, data_dir),
    )


def sketch_prime_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = DEPTH,
    width: int = WIDTH,
    primes: Sequence[int] = (TABLE_PRIME, 22091),
) -> DataFrame:
    """Compare each port's F2 estimates across hash primes to detect bias from a small modulus."""
    items_df = read_items(spark, data_dir)
    hashes = read_hashes(spark, data_dir, depth)
    return experiments.compare_hash_primes(items_df, hashes, width, primes)


def sketch_width_search(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = DEPTH,
    widths: Sequence[int] = (16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192),
    tolerance_percent: int = 10,
) -> DataFrame:
    """Find the smallest sketch width per port that estimates F2 within ``tolerance_percent``."""
    items_df = read_items(spark, data_dir)
    hashes = read_hashes(spark, data_dir, depth)
    return experiments.search_sketch_width(items_df, hashes, widths, tolerance_percent)
