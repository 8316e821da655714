"""Jobs that consume a table as a stream and return their final state.

Rerunning a job with the same ``output`` resumes from its checkpoint and reads only new data.
``trigger_bytes`` sets how many bytes of the table's files are read per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from tritally.functions.calendar import SECONDS_PER_HOUR
from tritally.plans.defaults import DELIVERIES, DEPTH, RANGE_MIN, RANGE_MAX, WIDTH
from tritally.settings import require_positive
from tritally.sources.scratch import new_scratch_path
from tritally.sources.streams import read_table_stream
from tritally.sources.tables import (
    read_graph,
    read_hashes,
    read_items,
    read_table,
    get_table_path,
)
from tritally.streaming.admission import (
    DEFAULT_THRESHOLD,
    BatchAdmission,
    StreamFrequencyReport,
)
from tritally.streaming.frequencies import (
    HourlyMoments,
    RunningFrequencies,
    RunningMoments,
    TopItems,
)
from tritally.streaming.ingest import ItemIngest, StoredHistogram
from tritally.streaming.sketches import RunningCountSketch, SlidingSecondMoment
from tritally.streaming.triangles import RunningTriangleCount, RunningTriangleEstimate


def stream_frequency_report(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = DEPTH,
    width: int = WIDTH,
    left: int = RANGE_MIN,
    right: int = RANGE_MAX,
    threshold: int = DEFAULT_THRESHOLD,
    deliveries: int = DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Consume ``stream_lines`` up to a threshold and report counts, exact F2 and estimated F2."""
    path = output or new_scratch_path(spark, "frequency-report")
    hashes = read_hashes(spark, data_dir, depth)
    job = StreamFrequencyReport(
        spark, path, hashes, width, left, right, threshold, skip_bad_lines=True
    )
    job.replay(get_table_path(data_dir, "stream_lines"), deliveries)
    return job.report()


def live_socket_frequency_report(
    spark: SparkSession,
    data_dir: str,
    *,
    host: str,
    port: int,
    depth: int = DEPTH,
    width: int = WIDTH,
    left: int = RANGE_MIN,
    right: int = RANGE_MAX,
    threshold: int = DEFAULT_THRESHOLD,
    skip_bad_lines: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build the stream frequency report from a live text socket in 100 ms micro-batches."""
    path = output or new_scratch_path(spark, "frequency-report")
    hashes = read_hashes(spark, data_dir, depth)
    job = StreamFrequencyReport(
        spark, path, hashes, width, left, right, threshold, skip_bad_lines
    )
    job.run_socket(host, port)
    return job.report()


def stream_batch_admission(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int | None = None,
    deliveries: int = DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Log ``stream_lines`` batches until ``threshold`` is reached (default: half the row count)."""
    return _run_batch_admission(
        spark, data_dir, threshold, deliveries, output
    ).batches()


def stream_replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int | None = None,
    deliveries: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Replay ``stream_lines`` in place up to a threshold and report admitted batches per commit."""
    return _run_batch_admission(
        spark, data_dir, threshold, deliveries, output
    ).deliveries()


def _run_batch_admission(
    spark: SparkSession,
    data_dir: str,
    threshold: int | None,
    deliveries: int,
    output: str | None,
) -> BatchAdmission:
    if threshold is None:
        threshold = max(
            (read_table(spark, data_dir, "stream_lines").count() + 1) // 2, 1
        )
    job = BatchAdmission(
        spark, output or new_scratch_path(spark, "batch-log"), threshold
    )
    job.replay(get_table_path(data_dir, "stream_lines"), deliveries)
    return job


def item_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse ``stream_lines`` into a typed table, deduplicating redelivered lines."""
    job = ItemIngest(spark, output or new_scratch_path(spark, "items"))
    job.run(read_table_stream(spark, data_dir, "stream_lines", trigger_bytes))
    return job.items()


def running_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    left: int = RANGE_MIN,
    right: int = RANGE_MAX,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the exact histogram of ``stream_lines``."""
    job = RunningFrequencies(
        spark, output or new_scratch_path(spark, "histogram"), left, right
    )
    job.run(read_table_stream(spark, data_dir, "stream_lines", trigger_bytes))
    return job.histogram()


def running_count_sketch(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = DEPTH,
    width: int = WIDTH,
    left: int = RANGE_MIN,
    right: int = RANGE_MAX,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update a fixed-size Count Sketch of ``stream_lines``."""
    path = output or new_scratch_path(spark, "sketch")
    hashes = read_hashes(spark, data_dir, depth)
    job = RunningCountSketch(spark, path, hashes, width, left, right)
    job.run(read_table_stream(spark, data_dir, "stream_lines", trigger_bytes))
    return job.sketch().counters()


def running_moments(
    spark: SparkSession,
    data_dir: str,
    *,
    left: int = RANGE_MIN,
    right: int = RANGE_MAX,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute cumulative frequency statistics for ``stream_lines`` after each batch."""
    job = RunningMoments(
        spark, output or new_scratch_path(spark, "moments"), left, right
    )
    job.run(read_table_stream(spark, data_dir, "stream_lines", trigger_bytes))
    return job.moments()


def histogram_upsert_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DELIVERIES,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Initialize a histogram from ``stream_items`` and upsert ``stream_lines`` counts exactly once.

    The lines of every file are hash-partitioned into ``deliveries`` streams, and the job restarts
    from its checkpoint between streams. Progress is tracked by file offset, so a later run ingests
    all new files, regardless of which batches their lines belong to.
    """
    require_positive(deliveries=deliveries)
    path = output or new_scratch_path(spark, "stored-histogram")
    lines_stream = read_table_stream(spark, data_dir, "stream_lines", trigger_bytes)
    for delivery in range(deliveries):
        job = StoredHistogram(spark, path)
        job.start(read_items(spark, data_dir))
        shard_stream = lines_stream.filter(
            f"pmod(hash(line_id), {deliveries}) = {delivery}"
        )
        job.run(shard_stream, source=f"share-{delivery}-of-{deliveries}")
    return job.histogram()


def stream_top_items(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 20,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Track the ``count`` most frequent items per port in ``stream_items``."""
    job = TopItems(spark, output or new_scratch_path(spark, "top-items"), count)
    job.run(read_table_stream(spark, data_dir, "stream_items", trigger_bytes))
    return job.leaders()


def hourly_stream_moments(
    spark: SparkSession,
    data_dir: str,
    *,
    max_delay_seconds: int = SECONDS_PER_HOUR,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Aggregate ``stream_items`` by port and event-time hour, handling duplicates and late data."""
    job = HourlyMoments(
        spark, output or new_scratch_path(spark, "hourly"), max_delay_seconds
    )
    job.run(read_table_stream(spark, data_dir, "stream_items", trigger_bytes))
    return job.hours()


def sliding_sketch_f2(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = DEPTH,
    width: int = 256,
    window_seconds: int = 6 * SECONDS_PER_HOUR,
    slide_seconds: int = 3 * SECONDS_PER_HOUR,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate F2 over sliding windows of ``stream_items`` to detect spikes in repeated items."""
    path = output or new_scratch_path(spark, "sliding")
    hashes = read_hashes(spark, data_dir, depth)
    job = SlidingSecondMoment(spark, path, hashes, width, window_seconds, slide_seconds)
    job.run(read_table_stream(spark, data_dir, "stream_items", trigger_bytes))
    return job.windows()


def stream_triangle_count(
    spark: SparkSession,
    data_dir: str,
    *,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the exact triangle count of ``graph_edges`` from ``edge_arrivals``."""
    job = RunningTriangleCount(
        spark, output or new_scratch_path(spark, "triangle-count")
    )
    job.start(read_graph(spark, data_dir))
    job.run(read_table_stream(spark, data_dir, "edge_arrivals", trigger_bytes))
    return job.counts()


def stream_triangle_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    colors: int = 8,
    runs: int = 3,
    trigger_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update a triangle count estimate, storing only monochromatic edges."""
    path = output or new_scratch_path(spark, "triangle-estimate")
    job = RunningTriangleEstimate(
        spark, path, colors, read_hashes(spark, data_dir, runs)
    )
    job.start(read_graph(spark, data_dir))
    job.run(read_table_stream(spark, data_dir, "edge_arrivals", trigger_bytes))
    return job.estimates()
