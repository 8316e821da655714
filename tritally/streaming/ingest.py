"""Ingest an at-least-once stream of ``(line_id, batch_id, raw_line)`` into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.parsing import parse_item
from tritally.operators.frequencies import item_frequencies
from tritally.sources.store import TableSpec
from tritally.sources.streams import read_item_stream
from tritally.streaming.job import StreamJob, deduplicate_batch


class ItemIngest(StreamJob):
    """Store parsed items and quarantine malformed lines, deduplicating with no time limit."""

    ITEMS = TableSpec("items", "line_id bigint, batch_id bigint, item bigint")
    QUARANTINE = TableSpec(
        "quarantine", "line_id bigint, batch_id bigint, raw_line string"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = stream_df.withColumn("item", parse_item(F.col("raw_line")))
        # Keep the raw text only for malformed lines to reduce shuffle size.
        return parsed_df.withColumn(
            "raw_line", F.expr("if(item IS NULL, raw_line, NULL)")
        )

    def absorb(self, batch_df: DataFrame) -> None:
        seen_keys_df = (
            self.items().select("line_id").union(self.quarantine().select("line_id"))
        )
        lines_df = deduplicate_batch(
            batch_df, "line_id", seen_keys_df if self.store.version else None
        )
        self.store.append(self.ITEMS, lines_df.filter("item IS NOT NULL"))
        self.store.append(self.QUARANTINE, lines_df.filter("item IS NULL"))

    def items(self) -> DataFrame:
        """Return ``(line_id, batch_id, item)`` for successfully parsed lines."""
        return self.store.read(self.ITEMS)

    def quarantine(self) -> DataFrame:
        """Return ``(line_id, batch_id, raw_line)`` for lines that failed to parse."""
        return self.store.read(self.QUARANTINE)


def _merge_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item").agg(
        F.sum("freq").alias("freq"), F.max("last_batch").alias("last_batch")
    )


class StoredHistogram(StreamJob):
    """Maintain a histogram bootstrapped from an archive, counting each streamed line exactly once.

    Each micro-batch writes deltas only for the items it changes. These are merged with the
    existing counts on read and during compaction.
    """

    HISTOGRAM = TableSpec(
        "histogram", "item bigint, freq bigint, last_batch bigint", _merge_counts
    )
    COUNTED = TableSpec("counted", "line_id bigint")

    def start(self, archive_df: DataFrame) -> None:
        """Bootstrap the histogram from distinct ``(record_id, item)`` rows, unless it exists."""
        if not self.store.version:
            freqs_df = item_frequencies(
                archive_df.select("record_id", "item").distinct()
            )
            with self.store.transaction():
                self.store.append(
                    self.HISTOGRAM, freqs_df.withColumn("last_batch", F.lit(None))
                )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return read_item_stream(stream_df, skip_bad_lines=True)

    def absorb(self, batch_df: DataFrame) -> None:
        seen_keys_df = (
            self.store.read(self.COUNTED) if self.store.has(self.COUNTED) else None
        )
        lines_df = deduplicate_batch(batch_df, "line_id", seen_keys_df)
        deltas_df = _merge_counts(
            lines_df.selectExpr("item", "1 AS freq", "batch_id AS last_batch")
        )
        self.store.append(self.HISTOGRAM, deltas_df)
        self.store.append(self.COUNTED, lines_df)

    def histogram(self) -> DataFrame:
        """Return ``(item, freq, last_batch)``; ``last_batch`` is null for archive-only items."""
        return self.store.read(self.HISTOGRAM)
