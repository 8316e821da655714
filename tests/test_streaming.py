"""Streaming results match batch results regardless of row order, batching, crashes and restarts."""

import os
import random
import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from tests.support import HASHES, assert_matches_sql, assert_rows, collect_sorted_rows
from tritally.functions.calendar import SECONDS_PER_HOUR
from tritally.plans import streams as jobs
from tritally.plans import streams_sql, structure_sql
from tritally.plans.catalog import JOBS
from tritally.plans.defaults import RANGE_MIN, RANGE_MAX
from tritally.sources.store import TableStore
from tritally.sources.streams import (
    ParquetSource,
    read_item_stream,
    socket_lines,
    read_table_stream,
    read_text_stream,
)
from tritally.sources.tables import (
    SCHEMAS,
    read_graph,
    read_hashes,
    read_items,
    get_table_path,
)
from tritally.streaming.admission import BatchAdmission, StreamFrequencyReport
from tritally.streaming.frequencies import (
    HourlyMoments,
    RunningFrequencies,
    RunningMoments,
    TopItems,
)
from tritally.streaming.ingest import ItemIngest, StoredHistogram
from tritally.streaming.job import StreamJob
from tritally.streaming.sketches import RunningCountSketch, SlidingSecondMoment
from tritally.streaming.triangles import RunningTriangleCount, RunningTriangleEstimate

TINY_BATCHES = ["1\n2\n2\n3\n", "3\n3\n0\n9\n", "5\n5\n5\n5\n"]


@dataclass
class StreamingCase:
    table: str
    job: type[StreamJob]
    result: Callable
    arguments: Callable = lambda hashes: ()
    start: Callable | None = None


CASES = {
    "item_stream_ingest": StreamingCase("stream_lines", ItemIngest, ItemIngest.items),
    "histogram_upsert_restart": StreamingCase(
        "stream_lines", StoredHistogram, StoredHistogram.histogram, start=read_items
    ),
    "running_frequencies": StreamingCase(
        "stream_lines",
        RunningFrequencies,
        RunningFrequencies.histogram,
        lambda _: (RANGE_MIN, RANGE_MAX),
    ),
    "running_count_sketch": StreamingCase(
        "stream_lines",
        RunningCountSketch,
        lambda job: job.sketch().counters(),
        lambda hashes: (hashes, 1024, RANGE_MIN, RANGE_MAX),
    ),
    "running_moments": StreamingCase(
        "stream_lines",
        RunningMoments,
        RunningMoments.moments,
        lambda _: (RANGE_MIN, RANGE_MAX),
    ),
    "stream_top_items": StreamingCase(
        "stream_items", TopItems, TopItems.leaders, lambda _: (20,)
    ),
    "hourly_stream_moments": StreamingCase(
        "stream_items", HourlyMoments, HourlyMoments.hours
    ),
    "sliding_sketch_f2": StreamingCase(
        "stream_items",
        SlidingSecondMoment,
        SlidingSecondMoment.windows,
        lambda hashes: (hashes, 256, 6 * SECONDS_PER_HOUR, 3 * SECONDS_PER_HOUR),
    ),
    "stream_triangle_count": StreamingCase(
        "edge_arrivals",
        RunningTriangleCount,
        RunningTriangleCount.counts,
        start=read_graph,
    ),
    "stream_triangle_estimate": StreamingCase(
        "edge_arrivals",
        RunningTriangleEstimate,
        RunningTriangleEstimate.estimates,
        lambda hashes: (8, hashes[:3]),
        read_graph,
    ),
}


def deliver_texts(inbox: Path, batches: list[str], first: int = 0) -> None:
    """Atomically write each batch to its own file, with increasing modification times."""
    inbox.mkdir(exist_ok=True)
    for batch_id, text in enumerate(batches, start=first):
        temp_file = inbox / f".{batch_id}"
        temp_file.write_text(text)
        os.utime(temp_file, (1_700_000_000 + batch_id,) * 2)
        temp_file.rename(inbox / f"{batch_id}.txt")


def fail() -> None:
    raise RuntimeError("made-up crash")


def crash_before_the_commit(job: StreamJob, batch) -> None:
    type(job).absorb(job, batch)
    fail()


def crash_after_the_commit(job: StreamJob, batch) -> None:
    type(job).absorb(job, batch)
    # rows_wanted is the first call after the commit, before Spark checkpoints its own progress.
    job.rows_wanted = fail


def check_shuffled_deliveries(open_scenario, scratch: Path, name: str) -> None:
    session, data_dir = open_scenario("hostile")
    case = CASES[name]
    inbox = scratch / name / "inbox"
    rows = pq.read_table(get_table_path(data_dir, case.table))
    shuffled_indices = random.Random(7).sample(range(len(rows)), len(rows))
    job_args = case.arguments(read_hashes(session, data_dir, 5))
    inbox.mkdir(parents=True)

    def run_job(crash_hook: Callable | None = None) -> StreamJob:
        job = case.job(session, str(scratch / name / "state"), *job_args)
        if crash_hook:
            job.absorb = partial(crash_hook, job)
        if case.start:
            job.start(case.start(session, data_dir))
        job.run(session.readStream.schema(SCHEMAS[case.table]).parquet(str(inbox)))
        return job

    for part, crash_hook in enumerate(
        [None, crash_after_the_commit, crash_before_the_commit]
    ):
        pq.write_table(rows.take(shuffled_indices[part::3]), inbox / f"{part}.parquet")
        if crash_hook:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run_job(crash_hook)
        job = run_job()
        assert job.store.version == part + 1 + bool(case.start)
    assert_matches_sql(case.result(job), data_dir, getattr(streams_sql, name.upper()))


@pytest.mark.parametrize("name", CASES)
def test_shuffled_input_with_crashes_matches_batch(
    concurrently, open_scenario, tmp_path, name
):
    concurrently(check_shuffled_deliveries, open_scenario, tmp_path)


# Source table of each job that accepts out-of-order rows.
SOURCE_TABLE_BY_JOB = {name: case.table for name, case in CASES.items()} | {
    "edge_table_merge": "edge_arrivals",
    "vertex_triangles_upsert": "edge_arrivals",
}


def make_incremental_source(
    source_dir: str, target_dir: Path, table: str
) -> Callable[[int], None]:
    """Symlink all other tables and return a function that writes the n-th third of ``table``."""
    table_dir = Path(get_table_path(str(target_dir), table))
    table_dir.mkdir(parents=True)
    for other in SCHEMAS.keys() - {table}:
        Path(get_table_path(str(target_dir), other)).symlink_to(
            get_table_path(source_dir, other)
        )
    rows = pq.read_table(get_table_path(source_dir, table))
    return lambda n: pq.write_table(
        rows.take(list(range(n, len(rows), 3))), table_dir / f"{n}.parquet"
    )


def check_resumed_job(open_scenario, scratch: Path, name: str) -> None:
    session, source_dir = open_scenario("hostile")
    data_dir = scratch / name
    output = str(scratch / name / "state")
    write_part = make_incremental_source(
        source_dir, data_dir, SOURCE_TABLE_BY_JOB[name]
    )
    options = {"trigger_bytes": 1} if name in CASES else {}
    for parts in ([0, 1], [2]):
        for part in parts:
            write_part(part)
        result_df = JOBS[name](session, str(data_dir), output=output, **options)
    expected_sql = getattr(
        streams_sql if name in CASES else structure_sql, name.upper()
    )
    assert_matches_sql(result_df, source_dir, expected_sql)
    assert TableStore(session, output).version >= 3


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_job_processes_files_incrementally_and_ingests_late_rows_on_rerun(
    concurrently, open_scenario, tmp_path, name
):
    concurrently(check_resumed_job, open_scenario, tmp_path)


@pytest.mark.parametrize("name", ["stream_frequency_report", "stream_batch_admission"])
def test_threshold_job_rejects_late_rows_of_admitted_batches(
    spark, hostile_dir, tmp_path, name
):
    write_part = make_incremental_source(hostile_dir, tmp_path, "stream_lines")
    job = partial(
        JOBS[name], spark, str(tmp_path), threshold=1000, output=f"{tmp_path}/state"
    )
    write_part(0)
    job()
    write_part(1)
    with pytest.raises(ValueError, match="arrived after batch"):
        job()


def test_every_line_is_ingested_or_quarantined(spark, hostile_dir, tmp_path):
    items_df = jobs.item_stream_ingest(spark, hostile_dir, output=str(tmp_path))
    quarantine_df = ItemIngest(spark, str(tmp_path)).quarantine()
    line_ids_df = items_df.select("line_id").union(quarantine_df.select("line_id"))
    assert_matches_sql(
        line_ids_df, hostile_dir, "SELECT DISTINCT line_id FROM stream_lines"
    )
    assert {"ten", "11.0", None} <= {row.raw_line for row in quarantine_df.collect()}


def test_late_records_are_stored_without_duplicates(spark, hostile_dir, tmp_path):
    jobs.hourly_stream_moments(spark, hostile_dir, output=str(tmp_path))
    assert_matches_sql(
        HourlyMoments(spark, str(tmp_path)).late_records().select("record_id"),
        hostile_dir,
        """SELECT DISTINCT record_id FROM stream_items
        WHERE item IS NOT NULL AND received_at > sent_at + INTERVAL 1 HOUR""",
    )


@pytest.mark.parametrize(
    "name",
    ["stream_frequency_report", "stream_batch_admission", "histogram_upsert_restart"],
)
def test_interrupted_replay_resumes(spark, small_dir, tmp_path, monkeypatch, name):
    job = getattr(jobs, name)
    original_consume = StreamJob._consume

    def consume_then_interrupt(*args) -> None:
        original_consume(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamJob, "_consume", consume_then_interrupt)
        job(spark, small_dir, deliveries=5, output=str(tmp_path))
    for _ in range(2):
        resumed_df = job(spark, small_dir, output=str(tmp_path))
        assert_matches_sql(resumed_df, small_dir, getattr(streams_sql, name.upper()))


def test_report_stops_at_threshold(spark, small_dir, tmp_path):
    expected_sql = streams_sql.STREAM_FREQUENCY_REPORT.replace("< 10000000)", "< 700)")
    replayed_df = jobs.stream_frequency_report(spark, small_dir, threshold=700)
    assert_matches_sql(replayed_df, small_dir, expected_sql)
    assert 700 <= replayed_df.first().items_seen < 1000

    hashes = read_hashes(spark, small_dir, 5)
    single_batch_job = StreamFrequencyReport(
        spark, str(tmp_path), hashes, 1024, RANGE_MIN, RANGE_MAX, 700, True
    )
    single_batch_job.run(read_table_stream(spark, small_dir, "stream_lines"))
    assert_matches_sql(single_batch_job.report(), small_dir, expected_sql)


def test_replay_reads_row_groups_in_place_without_writing_raw_lines(
    spark, tmp_path, monkeypatch, caplog
):
    caplog.set_level("INFO", "tritally")
    lines = {
        "batch_id": [n // 100 for n in range(4000)],
        "raw_line": list(map(str, range(4000))),
    }
    pq.write_table(
        pa.table(lines), archive := tmp_path / "a,b.parquet", row_group_size=100
    )
    written_columns, queries = [], []
    original_parquet = DataFrameWriter.parquet
    original_start = DataStreamWriter.start

    def spy_parquet(writer, path):
        written_columns.extend(writer._df.columns)
        original_parquet(writer, path)

    def spy_start(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    job = StreamFrequencyReport(
        spark, str(tmp_path / "state"), HASHES, 4, 0, 9, threshold=1450
    )
    job.replay(archive, deliveries=3)

    assert_rows(
        job.deliveries(),
        [(n, 5 * n, 5 * n + 4, 5, 500, 500 * n + 500) for n in range(3)],
    )
    assert "item" in written_columns and "raw_line" not in written_columns
    assert (
        len([message for message in caplog.messages if message.startswith("commit")])
        == 3
    )
    # Skip the last query: it is stopped at the threshold, possibly before it reports progress.
    for query in queries[:-1]:
        (source,) = query.recentProgress[0].sources
        assert (
            archive.stem[-1] + ".parquet" in source.description
            and source.numInputRows <= 500
        )


@pytest.mark.parametrize(("threshold", "admitted"), [(4, 1), (5, 2), (100, 3)])
def test_batch_crossing_threshold_is_fully_admitted(
    spark, tmp_path, caplog, threshold, admitted
):
    caplog.set_level("INFO", "tritally")
    deliver_texts(tmp_path / "inbox", TINY_BATCHES)
    for _ in range(2):
        job = BatchAdmission(spark, str(tmp_path / "state"), threshold)
        job.run(read_text_stream(spark, tmp_path / "inbox", maxFilesPerTrigger=1))
        assert_rows(job.batches(), [(n, 4, 4 * (n + 1)) for n in range(admitted)])
    batch_logs = [message for message in caplog.messages if "lines" in message]
    assert batch_logs == [f"batch {n} has 4 lines" for n in range(admitted)]


def test_live_stream_waits_for_input_and_stops_at_threshold(spark, tmp_path):
    inbox = tmp_path / "inbox"
    deliver_texts(inbox, TINY_BATCHES[:1])
    job = StreamFrequencyReport(
        spark, str(tmp_path / "state"), HASHES[:2], 4, 1, 5, threshold=9
    )
    delayed_writer = threading.Timer(
        4, deliver_texts, (inbox, ["", *TINY_BATCHES[1:], "1\n"], 1)
    )
    delayed_writer.start()
    job.run(read_text_stream(spark, inbox, maxFilesPerTrigger=1), live=True)
    delayed_writer.join()
    assert_rows(job.report(), [(12, 10, 4, 5, 0.3, 0.405)])
    assert not spark.streams.active


def test_live_stream_stops_below_threshold_on_idle_timeout(spark, tmp_path):
    deliver_texts(tmp_path / "inbox", TINY_BATCHES)
    job = BatchAdmission(spark, str(tmp_path / "state"))
    job.run(read_text_stream(spark, tmp_path / "inbox"), live=True, idle_seconds=4)
    assert_rows(job.batches(), [(0, 12, 12)])


def test_socket_report_reads_live_source(spark, small_dir, tmp_path, monkeypatch):
    # Stub the socket server with text files so that the test does not open a port.
    lines_df = socket_lines(spark, "localhost", 9)
    assert lines_df.isStreaming and lines_df.dtypes == [("raw_line", "string")]
    deliver_texts(tmp_path / "inbox", TINY_BATCHES)
    stub_streams = {
        ("example.invalid", 8886): read_text_stream(spark, tmp_path / "inbox")
    }
    monkeypatch.setattr(
        "tritally.streaming.admission.socket_lines",
        lambda _, *address: stub_streams[address],
    )
    report_df = jobs.live_socket_frequency_report(
        spark,
        small_dir,
        host="example.invalid",
        port=8886,
        left=1,
        right=5,
        threshold=12,
    )
    assert_rows(report_df, [(12, 10, 4, 5, 0.3, 0.3)])


def test_strict_report_fails_only_on_admitted_malformed_lines(spark, tmp_path):
    lines_df = spark.createDataFrame(
        [(1, "3"), (1, "4"), (2, "x")], "batch_id long, raw_line string"
    )
    lines_df.write.parquet(archive := str(tmp_path / "archive"))
    passing_job = StreamFrequencyReport(
        spark, str(tmp_path / "early"), HASHES, 4, 1, 5, threshold=2
    )
    passing_job.run(ParquetSource(spark, archive, passing_job.ARCHIVE_COLUMNS).stream())
    assert collect_sorted_rows(passing_job.report())[0][:4] == (2, 2, 2, 4)
    failing_job = StreamFrequencyReport(
        spark, str(tmp_path / "late"), HASHES, 4, 1, 5, threshold=3
    )
    with pytest.raises(StreamingQueryException, match="batch 2 has 1 bad item line"):
        failing_job.replay(archive, deliveries=1)
    assert failing_job.items_seen == 0
    with pytest.raises(PySparkException, match="bad item line: 'x'"):
        read_item_stream(lines_df).count()


def test_rejects_out_of_order_batches(spark, tmp_path):
    deliver_texts(tmp_path / "inbox", ["5\n", "4\n"])
    lines_df = read_text_stream(spark, tmp_path / "inbox", maxFilesPerTrigger=1)
    batches_df = lines_df.selectExpr("bigint(raw_line) AS batch_id")
    with pytest.raises(StreamingQueryException, match="batch 4 arrived after batch 5"):
        BatchAdmission(spark, str(tmp_path / "state")).run(batches_df)


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        ("running_count_sketch", [{"width": 512}, {"depth": 4}, {"left": 0}]),
        ("sliding_sketch_f2", [{"width": 512}, {"slide_seconds": SECONDS_PER_HOUR}]),
        ("stream_triangle_estimate", [{"colors": 4}, {"runs": 2}]),
        ("stream_frequency_report", [{"right": 99}, {"threshold": 5}]),
    ],
)
def test_rejects_restart_with_different_parameters(
    spark, small_dir, hostile_dir, tmp_path, name, changes
):
    job = getattr(jobs, name)
    job(spark, hostile_dir, output=str(tmp_path))
    changed_coefficients_case = (small_dir, {})
    for data_dir, options in [
        changed_coefficients_case,
        *((hostile_dir, c) for c in changes),
    ]:
        with pytest.raises(ValueError, match="different parameters"):
            job(spark, data_dir, output=str(tmp_path), **options)


def test_state_store_layout_depends_on_state_size_and_preserves_session_conf(
    spark, configure, hostile_dir, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 12})
    original_conf = dict(spark.conf.getAll)
    jobs.running_frequencies(spark, hostile_dir, output=str(tmp_path / "large"))
    jobs.running_count_sketch(spark, hostile_dir, output=str(tmp_path / "small"))
    assert dict(spark.conf.getAll) == original_conf
    assert len(list((tmp_path / "large").rglob("1.changelog"))) == 12
    assert len(list((tmp_path / "small").rglob("1.delta"))) == 8


def test_job_with_spark_managed_state_rejects_another_source(spark, tmp_path):
    lines_df = read_text_stream(spark, tmp_path)
    with pytest.raises(ValueError, match="a single stream only"):
        RunningFrequencies(spark, str(tmp_path), RANGE_MIN, RANGE_MAX).run(
            lines_df, source="other"
        )
