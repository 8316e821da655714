"""Consume whole batches of streamed lines up to a row threshold and report their statistics."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.hashing import HashFamily
from tritally.functions.numeric import total
from tritally.functions.parsing import parse_item
from tritally.operators.aggregation import compute_running_totals
from tritally.operators.count_sketch import (
    CELL_SCHEMA,
    CountSketch,
    add_cells,
    compute_class_moments,
)
from tritally.operators.frequencies import mask_out_of_range, build_histogram
from tritally.operators.reports import FREQUENCY_REPORT_COLUMNS
from tritally.settings import require_positive
from tritally.sources.scratch import materialize, scratch_scope
from tritally.sources.store import TableSpec
from tritally.sources.streams import ParquetSource, socket_lines
from tritally.streaming.job import StreamJob, generate_source_id

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 10_000_000


def _sum_frequencies(freqs: DataFrame) -> DataFrame:
    return freqs.groupBy("item").agg(F.sum("freq").alias("freq"))


class BatchAdmission(StreamJob):
    """Admit whole batches until the cumulative row count reaches ``threshold``.

    A batch consists of all rows with the same ``batch_id`` and must arrive complete and in order.
    If the stream has no such column, each micro-batch is one batch. The batch that crosses the
    threshold is admitted in full, after which the job stops permanently.
    """

    LOG = TableSpec(
        "batches",
        "batch_id bigint, batch_size bigint, items_seen bigint, delivery bigint",
    )

    # Read schema used when replaying an archive.
    ARCHIVE_COLUMNS = "batch_id bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = DEFAULT_THRESHOLD,
        **parameters,
    ):
        require_positive(threshold=threshold)
        super().__init__(spark, path, threshold=threshold, **parameters)
        self.threshold = threshold

    @property
    def items_seen(self) -> int:
        """The number of rows admitted so far."""
        return self.store.marks.get("items_seen", 0)

    def rows_wanted(self) -> int:
        return self.threshold - self.items_seen

    def absorb(self, batch_df: DataFrame) -> None:
        self._admit(self._numbered(batch_df).groupBy("batch_id").count())

    def batches(self) -> DataFrame:
        """Return ``(batch_id, batch_size, items_seen)`` for each admitted batch."""
        return self.store.read(self.LOG).drop("delivery")

    def deliveries(self) -> DataFrame:
        """Summarize admitted batches per commit, numbered from 0. Each commit is a recovery point.

        Returns ``(delivery, first_batch, last_batch, batches, lines, items_seen)``.
        """
        return (
            self.store.read(self.LOG)
            .groupBy("delivery")
            .agg(
                F.min("batch_id").alias("first_batch"),
                F.max("batch_id").alias("last_batch"),
                F.count("*").alias("batches"),
                F.sum("batch_size").alias("lines"),
                F.max("items_seen").alias("items_seen"),
            )
        )

    def replay(self, path: str, deliveries: int) -> None:
        """Replay a Parquet archive as a stream of whole batches in ascending ``batch_id`` order.

        Files are read in place. Each delivery pushes a ``batch_id`` range predicate down to the
        scan, so large batches stay distributed across tasks, and row groups outside the range or
        beyond the threshold are skipped. A subsequent replay resumes after the last admitted
        batch. It raises ``ValueError`` if rows have since been added to that batch or an earlier
        one, because they would have changed what was admitted.
        """
        require_positive(deliveries=deliveries)
        archive = ParquetSource(self.spark, str(path), self.ARCHIVE_COLUMNS)
        with scratch_scope(self.spark):
            batch_size = F.count("*").alias("batch_size")
            sizes_df = materialize(archive.table().groupBy("batch_id").agg(batch_size))
            if (last_id := self.store.marks.get("batch_id")) is not None:
                processed_df = sizes_df.filter(F.col("batch_id") <= last_id)
                if late := processed_df.join(
                    self.batches(), sizes_df.columns, "left_anti"
                ).first():
                    raise ValueError(
                        f"rows of batch {late.batch_id} arrived after batch {last_id}"
                    )
                sizes_df = sizes_df.filter(F.col("batch_id") > last_id)
            batch_ranges = _compute_batch_ranges(
                sizes_df, deliveries, self.rows_wanted()
            )
        for first_id, last_id in batch_ranges:
            stream_df = archive.stream().filter(
                F.col("batch_id").between(first_id, last_id)
            )
            self.run(stream_df, source=generate_source_id())

    def _numbered(self, batch_df: DataFrame) -> DataFrame:
        if "batch_id" in batch_df.columns:
            return batch_df
        return batch_df.withColumn("batch_id", F.lit(self.store.version).cast("bigint"))

    def _admit(self, sizes_df: DataFrame) -> int | None:
        """Record batches ``(batch_id, size)`` up to the threshold; return the last ID, if any."""
        sizes_df = sizes_df.toDF("batch_id", "batch_size").selectExpr(
            "*", "batch_size AS so_far"
        )
        totals_df = compute_running_totals(sizes_df, "batch_id", ["so_far"])
        totals_df = totals_df.withColumns(
            {
                "items_seen": self.items_seen + F.col("so_far"),
                "delivery": F.lit(self.store.version),
            }
        )
        admitted_df = self.store.append(
            self.LOG, totals_df.filter(f"items_seen - batch_size < {self.threshold}")
        )
        first_id, last_id, items_seen = admitted_df.selectExpr(
            "min(batch_id)", "max(batch_id)", "max(items_seen)"
        ).first()
        if last_id is not None:
            if first_id <= (previous_id := self.store.marks.get("batch_id", -math.inf)):
                raise ValueError(f"batch {first_id} arrived after batch {previous_id}")
            prefix = (
                f"batch {first_id} has"
                if first_id == last_id
                else f"batches {first_id} to {last_id} have"
            )
            log.info("%s %d lines", prefix, items_seen - self.items_seen)
            self.store.marks.update(batch_id=last_id, items_seen=items_seen)
        return last_id


def _compute_batch_ranges(
    sizes_df: DataFrame, max_ranges: int, target_rows: int
) -> list[tuple[int, int]]:
    """Split the target rows about evenly into up to ``max_ranges`` ascending batch ID ranges."""
    (available_rows,) = sizes_df.agg(total("batch_size")).first()
    rows_per_range = math.ceil(min(available_rows, target_rows) / max_ranges)
    if rows_per_range <= 0:
        return []
    ranges_df = (
        compute_running_totals(
            sizes_df.selectExpr("*", "batch_size AS so_far"), "batch_id", ["so_far"]
        )
        .withColumn("number", F.expr(f"(so_far - batch_size) DIV {rows_per_range}"))
        .filter(f"number < {max_ranges}")
        .groupBy("number")
        .agg(F.min("batch_id"), F.max("batch_id"))
    )
    return sorted((first_id, last_id) for _, first_id, last_id in ranges_df.collect())


class StreamFrequencyReport(BatchAdmission):
    """Maintain a histogram and a Count Sketch of the admitted items in ``[left, right]``.

    Both are committed atomically with the batch log, so all statistics cover the same batches.
    """

    HISTOGRAM = TableSpec("histogram", "item bigint, freq bigint", _sum_frequencies)
    SKETCH = TableSpec("sketch", CELL_SCHEMA, add_cells)
    ARCHIVE_COLUMNS = "batch_id bigint, raw_line string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hashes: HashFamily,
        width: int,
        left: int,
        right: int,
        threshold: int = DEFAULT_THRESHOLD,
        skip_bad_lines: bool = False,
    ):
        require_positive(width=width)
        if left is None or right is None:
            raise ValueError("both bounds of the range are required")
        super().__init__(
            spark,
            path,
            threshold,
            hashes=hashes.describe(),
            width=width,
            left=left,
            right=right,
        )
        self.hashes = hashes
        self.width = width
        self.left = left
        self.right = right
        self.skip_bad_lines = skip_bad_lines

    def absorb(self, batch_df: DataFrame) -> None:
        items_df = self._numbered(batch_df).withColumn(
            "item", parse_item(F.col("raw_line"))
        )
        flagged_df = items_df.withColumn("bad", F.col("item").isNull())
        counts_df = materialize(
            build_histogram(
                mask_out_of_range(flagged_df, self.left, self.right),
                ["batch_id", "bad"],
            )
        )
        last_id = self._admit(counts_df.groupBy("batch_id").sum("freq"))
        if last_id is None:
            return
        admitted_df = counts_df.filter(F.col("batch_id") <= last_id)
        if not self.skip_bad_lines and (bad_batch := admitted_df.filter("bad").first()):
            raise ValueError(
                f"batch {bad_batch.batch_id} has {bad_batch.freq} bad item line(s)"
            )
        appended_df = self.store.append(self.HISTOGRAM, _sum_frequencies(admitted_df))
        sketch = CountSketch.of_frequencies(appended_df, self.hashes, self.width)
        self.store.append(self.SKETCH, sketch.cells)

    def report(self) -> DataFrame:
        """Return a single-row report with the columns in ``FREQUENCY_REPORT_COLUMNS``."""
        sketch = CountSketch(self.store.read(self.SKETCH), self.hashes, self.width)
        class_moments_df = compute_class_moments(
            self.store.read(self.HISTOGRAM), self.hashes
        )
        return sketch.beside_exact(class_moments_df).select(*FREQUENCY_REPORT_COLUMNS)

    def run_socket(self, host: str, port: int, idle_seconds: float = math.inf) -> None:
        """Consume lines from a TCP server in 100 ms micro-batches until the threshold is reached.

        Spark does not report server disconnects; ``idle_seconds`` sets a timeout for that case.
        """
        lines_df = socket_lines(self.spark, host, port)
        self.run(
            lines_df, live=True, idle_seconds=idle_seconds, source=generate_source_id()
        )
