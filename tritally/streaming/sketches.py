"""Streaming jobs that incrementally maintain Count Sketches without storing individual items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.calendar import period_start
from tritally.functions.hashing import HashFamily
from tritally.operators.count_sketch import CELL_KEY_COLUMNS, CELL_SCHEMA, CountSketch
from tritally.operators.frequencies import filter_range
from tritally.settings import require_positive
from tritally.sources.store import TableSpec
from tritally.sources.streams import read_item_stream
from tritally.streaming.job import StreamJob, get_small_state_conf


class RunningCountSketch(StreamJob):
    """Maintain a Count Sketch of the items in ``[left, right]`` from a ``raw_line`` stream.

    The state store holds one row per counter.
    """

    output_mode = "complete"
    CELLS = TableSpec("cells", CELL_SCHEMA)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hashes: HashFamily,
        width: int,
        left: int,
        right: int,
    ):
        require_positive(width=width)
        super().__init__(
            spark, path, hashes=hashes.describe(), width=width, left=left, right=right
        )
        self.hashes = hashes
        self.width = width
        self.left = left
        self.right = right

    def query_options(self) -> dict[str, str]:
        return get_small_state_conf(self.spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        items_df = filter_range(
            read_item_stream(stream_df, skip_bad_lines=True), self.left, self.right
        )
        return CountSketch.of_items(items_df, self.hashes, self.width).cells

    def absorb(self, batch_df: DataFrame) -> None:
        self.store.replace(self.CELLS, batch_df)

    def sketch(self) -> CountSketch:
        """Return the sketch as of the latest micro-batch."""
        return CountSketch(self.store.read(self.CELLS), self.hashes, self.width)


def _get_latest_counters(cells: DataFrame) -> DataFrame:
    """Return the latest counter per pane and cell, using ``occurrences``, which never decreases."""
    return cells.groupBy("pane_start", *CELL_KEY_COLUMNS).agg(
        F.max_by("counter", "occurrences").alias("counter"),
        F.max("occurrences").alias("occurrences"),
    )


class SlidingSecondMoment(StreamJob):
    """Estimate the second moment over sliding windows of an ``(item, received_at)`` stream.

    Each row updates the sketch of one pane, which spans one slide interval. A window's sketch is
    the sum of its pane sketches. There is no watermark, so late rows are never dropped and state
    grows by one sketch per pane regardless of input volume.
    """

    output_mode = "update"
    PANES = TableSpec(
        "panes", f"pane_start timestamp, {CELL_SCHEMA}", _get_latest_counters
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hashes: HashFamily,
        width: int,
        window_seconds: int,
        slide_seconds: int,
    ):
        require_positive(
            width=width, window_seconds=window_seconds, slide_seconds=slide_seconds
        )
        if window_seconds % slide_seconds:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(
            spark,
            path,
            hashes=hashes.describe(),
            width=width,
            window_seconds=window_seconds,
            slide_seconds=slide_seconds,
        )
        self.hashes, self.width = hashes, width
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds

    def query_options(self) -> dict[str, str]:
        return get_small_state_conf(self.spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pane_start = period_start(F.col("received_at"), self.slide_seconds).alias(
            "pane_start"
        )
        items_df = stream_df.select(pane_start, "item")
        return CountSketch.of_items(
            items_df, self.hashes, self.width, ["pane_start"]
        ).cells

    def absorb(self, batch_df: DataFrame) -> None:
        self.store.append(self.PANES, batch_df)

    def windows(self) -> DataFrame:
        """Return ``(window_start, item_count, f2_estimate_normalized)`` per non-empty window."""
        window = F.window(
            "pane_start",
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        cells = self.store.read(self.PANES).withColumn("window_start", window["start"])
        merged_sketch = CountSketch(cells, self.hashes, self.width).merge(
            by=["window_start"]
        )
        return merged_sketch.second_moment().drop("f2_estimate")
