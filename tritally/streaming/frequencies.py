"""Streaming jobs that incrementally maintain exact frequency statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tritally.functions.calendar import SECONDS_PER_HOUR
from tritally.functions.numeric import normalize_second_moment, total, wide_product
from tritally.functions.parsing import parse_item
from tritally.operators.aggregation import compute_running_totals, union_by_name
from tritally.operators.frequencies import (
    filter_range,
    compute_frequency_moments,
    item_frequencies,
    mask_out_of_range,
    build_histogram,
    top_items,
)
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import checkpoint, materialize
from tritally.sources.store import TableSpec
from tritally.sources.streams import read_item_stream
from tritally.streaming.job import StreamJob, deduplicate_batch, get_large_state_conf


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Return the latest count per key. Counts never decrease, so the maximum is the latest."""
    keys = [name for name in rows.columns if name != "freq"]
    return rows.groupBy(*keys).agg(F.max("freq").alias("freq"))


def _sum_counts(rows: DataFrame) -> DataFrame:
    keys = [name for name in rows.columns if name != "freq"]
    return rows.groupBy(*keys).agg(F.sum("freq").alias("freq"))


class RunningFrequencies(StreamJob):
    """Maintain a histogram of the items in ``[left, right]`` from a ``raw_line`` stream."""

    output_mode = "update"
    COUNTS = TableSpec("counts", "item bigint, freq bigint", _get_latest_counts)

    def __init__(self, spark: SparkSession, path: str, left: int, right: int):
        super().__init__(spark, path, left=left, right=right)
        self.left, self.right = left, right

    def query_options(self) -> dict[str, str]:
        return get_large_state_conf(self.spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        items_df = read_item_stream(stream_df, skip_bad_lines=True)
        return item_frequencies(filter_range(items_df, self.left, self.right))

    def absorb(self, batch_df: DataFrame) -> None:
        self.store.append(self.COUNTS, batch_df)

    def histogram(self) -> DataFrame:
        """Return ``(item, freq)`` as of the latest micro-batch."""
        return self.store.read(self.COUNTS)


class TopItems(StreamJob):
    """Track the top-k most frequent items per port in a ``(port, item)`` stream.

    An item can enter the top k only when its own count changes, so each ranking is computed from
    the previous ranking and the micro-batch's updates, without scanning the full histogram.
    """

    output_mode = "update"
    # The row with place 0 has a null item and holds the port's total count.
    LEADERS = TableSpec(
        "leaders", "port bigint, place int, item bigint, freq bigint, share double"
    )

    def __init__(self, spark: SparkSession, path: str, count: int):
        require_positive(count=count)
        super().__init__(spark, path, count=count)
        self.count = count

    def query_options(self) -> dict[str, str]:
        return get_large_state_conf(self.spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        items_df = stream_df.filter("item IS NOT NULL")
        return build_histogram(
            items_df.selectExpr("port", "explode(array(item, NULL)) AS item"), ["port"]
        )

    def absorb(self, batch_df: DataFrame) -> None:
        # The total row always ranks first, even on ties, so select one extra row.
        batch_top_df = top_items(batch_df, self.count + 1, ["port"]).drop("place")
        candidates_df = batch_top_df.union(
            self.store.read(self.LEADERS).select(*batch_top_df.columns)
        )
        share = F.col("freq") / F.max("freq").over(Window.partitionBy("port"))
        ranked_df = top_items(
            _get_latest_counts(candidates_df), self.count + 1, ["port"]
        )
        self.store.replace(
            self.LEADERS,
            ranked_df.withColumns({"place": F.col("place") - 1, "share": share}),
        )

    def leaders(self) -> DataFrame:
        """Return ``(port, place, item, freq, share)`` as of the latest micro-batch."""
        return self.store.read(self.LEADERS).filter("place > 0")


_ADDITIVE_COLUMNS = ("items_seen", "items_in_range", "distinct_items", "f2")


def _merge_batch_deltas(steps: DataFrame) -> DataFrame:
    sum_exprs = (total(name).alias(name) for name in _ADDITIVE_COLUMNS)
    return steps.groupBy("batch_id").agg(
        *sum_exprs, F.max("largest_item").alias("largest_item")
    )


class RunningMoments(StreamJob):
    """Maintain cumulative statistics per ``batch_id`` for a ``(batch_id, raw_line)`` stream.

    The job stores a per-batch delta for each statistic. A micro-batch adjusts the deltas only for
    the items it contains, which also accounts for rows that arrive out of order.
    """

    COUNTS = TableSpec(
        "counts", "batch_id bigint, item bigint, freq bigint", _sum_counts
    )
    STEPS = TableSpec(
        "steps",
        "batch_id bigint, items_seen bigint, items_in_range bigint, distinct_items bigint,"
        " f2 decimal(38,0), largest_item bigint",
        _merge_batch_deltas,
    )
    MOMENTS = TableSpec(
        "moments",
        "batch_id bigint, items_seen bigint, items_in_range bigint, distinct_items bigint,"
        " largest_item bigint, f2_normalized double",
    )

    def __init__(self, spark: SparkSession, path: str, left: int, right: int):
        super().__init__(spark, path, left=left, right=right)
        self.left, self.right = left, right

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        items_df = stream_df.select(
            "batch_id", parse_item(F.col("raw_line")).alias("item")
        )
        return mask_out_of_range(items_df, self.left, self.right)

    def absorb(self, batch_df: DataFrame) -> None:
        existing_df = self.store.read_unmerged(self.COUNTS)
        counts_df = self.store.append(
            self.COUNTS, build_histogram(batch_df, ["batch_id"])
        )
        in_range_df = counts_df.filter("item IS NOT NULL")
        history_df = in_range_df.selectExpr(
            "item", "batch_id", "0L AS before", "freq AS after"
        )
        if self.store.version:
            matched_df = SkewAwareLookup(
                materialize(in_range_df.select("item").distinct()), "item"
            ).join(existing_df)
            # Deltas before the minimum incoming batch_id are unchanged, so one total per item suffices.
            (min_batch_id,) = counts_df.agg(F.min("batch_id")).first()
            affected_batch_id = F.when(
                F.col("batch_id") >= min_batch_id, F.col("batch_id")
            )
            history_df = (
                history_df.union(
                    matched_df.select("item", affected_batch_id, "freq", "freq")
                )
                .groupBy("item", "batch_id")
                .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
            )
        seen_df = counts_df.selectExpr("batch_id", "freq AS items_seen")
        self.store.append(
            self.STEPS,
            _merge_batch_deltas(union_by_name([seen_df, self._revisions(history_df)])),
        )
        totals_df = compute_running_totals(
            self.store.read(self.STEPS), "batch_id", _ADDITIVE_COLUMNS, ["largest_item"]
        )
        f2_normalized = normalize_second_moment(F.col("f2"), F.col("items_in_range"))
        self.store.replace(
            self.MOMENTS, totals_df.withColumn("f2_normalized", f2_normalized)
        )

    @staticmethod
    def _revisions(history_df: DataFrame) -> DataFrame:
        """Compute delta adjustments from per-batch item counts before and after the update."""
        # The input is pre-aggregated to one row per item and batch, regardless of item frequency.
        item_window = Window.partitionBy("item").orderBy("batch_id")
        first_seen_flags, f2_deltas = [], []
        for name in ("before", "after"):
            count = F.col(name)
            running_count = F.col(f"{name}_so_far")
            history_df = history_df.withColumn(
                f"{name}_so_far", F.sum(count).over(item_window)
            )
            first_seen_flags.append(
                ((count > 0) & (count == running_count)).cast("int")
            )
            f2_deltas.append(wide_product(count, 2 * running_count - count))
        return history_df.filter("batch_id IS NOT NULL").select(
            "batch_id",
            F.expr("after - before AS items_in_range"),
            (first_seen_flags[1] - first_seen_flags[0]).alias("distinct_items"),
            (f2_deltas[1] - f2_deltas[0]).alias("f2"),
            F.col("item").alias("largest_item"),
        )

    def moments(self) -> DataFrame:
        """Return one ``MOMENTS`` row per batch, as of the latest micro-batch."""
        return self.store.read(self.MOMENTS)


def _get_latest_hourly_stats(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("item_count", "distinct_items", "f2_normalized")).alias(
        "latest"
    )
    return (
        rows.groupBy("port", "hour_start")
        .agg(latest)
        .select("port", "hour_start", "latest.*")
    )


class HourlyMoments(StreamJob):
    """Maintain item count, distinct count and normalized F2 per port and UTC hour of ``sent_at``.

    Reads ``(record_id, port, item, sent_at, received_at)`` and deduplicates on ``record_id``.
    Lateness is based on ``received_at - sent_at`` rather than a watermark, so the result does not
    depend on arrival order. Only the hours affected by a micro-batch are recomputed.
    """

    SEEN = TableSpec("seen", "record_id bigint")
    LATE = TableSpec(
        "late",
        "record_id bigint, port bigint, item bigint, sent_at timestamp, received_at timestamp",
    )
    # Store hours since the epoch so that scans can use Parquet statistics to skip old data.
    COUNTS = TableSpec(
        "counts", "port bigint, hour bigint, item bigint, freq bigint", _sum_counts
    )
    HOURS = TableSpec(
        "hours",
        "port bigint, hour_start timestamp, item_count bigint, distinct_items bigint,"
        " f2_normalized double",
        _get_latest_hourly_stats,
    )

    def __init__(
        self, spark: SparkSession, path: str, max_delay_seconds: int = SECONDS_PER_HOUR
    ):
        super().__init__(spark, path, max_delay_seconds=max_delay_seconds)
        self.max_delay_seconds = max_delay_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("item IS NOT NULL AND sent_at IS NOT NULL")

    def absorb(self, batch_df: DataFrame) -> None:
        seen_keys_df = self.store.read(self.SEEN) if self.store.version else None
        records_df = deduplicate_batch(batch_df, "record_id", seen_keys_df)
        delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
        is_late = delay_micros > self.max_delay_seconds * 10**6
        self.store.append(self.SEEN, records_df)
        self.store.append(self.LATE, records_df.filter(is_late))

        keys = ["port", "hour"]
        hourly_df = records_df.withColumn(
            "hour", F.floor(F.unix_seconds("sent_at") / SECONDS_PER_HOUR)
        )
        freqs_df = self.store.append(
            self.COUNTS, build_histogram(hourly_df.filter(~is_late), keys)
        )
        if self.store.version:
            affected_keys_df = checkpoint(freqs_df.select(*keys).distinct())
            key_count, min_hour = affected_keys_df.agg(
                F.count("*"), F.min("hour")
            ).first()
            recent_df = self.store.read_unmerged(self.COUNTS).filter(
                F.col("hour") >= min_hour
            )
            freqs_df = _sum_counts(
                SkewAwareLookup(affected_keys_df, *keys, size=key_count).join(
                    recent_df, "left_semi"
                )
            )
        hourly_stats_df = compute_frequency_moments(freqs_df, keys).selectExpr(
            "*",
            f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS hour_start",
            "items_in_range AS item_count",
        )
        self.store.append(self.HOURS, hourly_stats_df)

    def hours(self) -> DataFrame:
        """Return ``(port, hour_start, item_count, distinct_items, f2_normalized)``."""
        return self.store.read(self.HOURS)

    def late_records(self) -> DataFrame:
        """Return the deduplicated records excluded for exceeding ``max_delay_seconds``."""
        return self.store.read(self.LATE)
