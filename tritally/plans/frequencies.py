"""Frequency jobs on the ``stream_items`` archive, using exact or built-in approximate methods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.calendar import SECONDS_PER_HOUR, utc_date
from tritally.operators import delivery, frequencies, sketch_experiments, summaries
from tritally.plans.defaults import RANGE_MIN, RANGE_MAX
from tritally.sources.tables import read_items, read_table


def _read_items_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir).withColumn(
        "received_date", utc_date(F.col("received_at"))
    )


def _build_port_histograms(
    spark: SparkSession, data_dir: str, left: int, right: int
) -> DataFrame:
    in_range_df = frequencies.filter_range(read_items(spark, data_dir), left, right)
    return frequencies.item_frequencies(in_range_df, ["port"])


def filter_range(
    spark: SparkSession, data_dir: str, *, left: int = RANGE_MIN, right: int = RANGE_MAX
) -> DataFrame:
    """Return the records whose item is between ``left`` and ``right``, inclusive."""
    in_range_df = frequencies.filter_range(read_items(spark, data_dir), left, right)
    return in_range_df.select("record_id", "port", "item")


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact item histogram across all ports."""
    return frequencies.item_frequencies(read_items(spark, data_dir))


def stream_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per port before filtering."""
    return frequencies.count_stream_items(read_items(spark, data_dir), ["port"])


def items_in_range(
    spark: SparkSession, data_dir: str, *, left: int = RANGE_MIN, right: int = RANGE_MAX
) -> DataFrame:
    """Count the in-range records per port, omitting ports with none."""
    in_range_df = frequencies.filter_range(read_items(spark, data_dir), left, right)
    return frequencies.items_in_range(
        in_range_df.withColumn("freq", F.lit(1)), ["port"]
    )


def distinct_items(
    spark: SparkSession, data_dir: str, *, left: int = RANGE_MIN, right: int = RANGE_MAX
) -> DataFrame:
    """Compute the exact distinct count of in-range items per port, omitting ports with none."""
    return frequencies.distinct_items(
        _build_port_histograms(spark, data_dir, left, right), ["port"]
    )


def largest_item(
    spark: SparkSession, data_dir: str, *, left: int = RANGE_MIN, right: int = RANGE_MAX
) -> DataFrame:
    """Return the maximum in-range item per port, omitting ports with none."""
    in_range_df = frequencies.filter_range(read_items(spark, data_dir), left, right)
    return frequencies.largest_item(in_range_df, ["port"])


def exact_f2(
    spark: SparkSession, data_dir: str, *, left: int = RANGE_MIN, right: int = RANGE_MAX
) -> DataFrame:
    """Compute the exact second moment (F2) of in-range items per port, omitting ports with none."""
    return frequencies.exact_f2(
        _build_port_histograms(spark, data_dir, left, right), ["port"]
    )


def frequency_moments_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each port and range in ``sketch_settings`` in a single scan."""
    settings_df = read_table(spark, data_dir, "sketch_settings")
    return sketch_experiments.compute_moments_by_range(
        read_items(spark, data_dir), settings_df
    )


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct items at each frequency to measure skew per port."""
    freqs_df = frequencies.item_frequencies(read_items(spark, data_dir), ["port"])
    return frequencies.frequency_spectrum(freqs_df, ["port"])


def heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find items that reach a given share of their port's records, without building a histogram."""
    return summaries.find_heavy_hitters(read_items(spark, data_dir), share, ["port"])


def heavy_changers(
    spark: SparkSession, data_dir: str, *, share: float = 0.1
) -> DataFrame:
    """Find the items with the largest frequency changes between consecutive UTC days."""
    changers_df = frequencies.heavy_changers(
        _read_items_with_date(spark, data_dir), "received_date", share
    )
    return changers_df.withColumnRenamed("change", "change_estimate")


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily (UTC) and cumulative distinct item counts per port, without a histogram."""
    return summaries.estimate_distinct_items(
        _read_items_with_date(spark, data_dir), "received_date", ["port"]
    )


def item_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate item percentiles per port to help choose a filter range."""
    return summaries.estimate_item_quantiles(
        read_items(spark, data_dir), percents, ["port"]
    )


def stream_delivery_audit(
    spark: SparkSession, data_dir: str, *, max_delay_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Report each port's daily redeliveries, late records and outages, which can distort counts."""
    return delivery.audit_deliveries(read_items(spark, data_dir), max_delay_seconds)
