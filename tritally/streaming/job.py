"""Base class and helpers for streaming jobs: exactly-once commits, recovery and termination."""

import logging
import math
import time
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.operators.joins import SkewAwareLookup
from tritally.settings import session_options
from tritally.sources.scratch import materialize, scratch_scope
from tritally.sources.store import TableStore

log = logging.getLogger(__name__)

MAIN_SOURCE = "main"
LIVE_TRIGGER = "100 milliseconds"
AVAILABLE_NOW_TRIGGER = {"availableNow": True}
POLL_SECONDS = 0.05

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SMALL_STATE_PARTITIONS = 8


def get_large_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return config for high-cardinality state, defaulting to the off-heap RocksDB state store."""
    return {
        key: spark.conf.get(key, None) or value
        for key, value in ROCKSDB_STATE_CONF.items()
    }


def get_small_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return config that caps shuffle partitions for state of a few thousand rows.

    Spark commits one state store per shuffle partition in every micro-batch, and a session tuned
    for large shuffles has more partitions than a sketch has counters.
    """
    key = "spark.sql.shuffle.partitions"
    return {key: str(min(int(spark.conf.get(key)), SMALL_STATE_PARTITIONS))}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints in one directory.

    Each micro-batch's writes are committed atomically with its ID, so replays after a failure are
    idempotent. Creating a job on an existing directory resumes it, or raises ``ValueError`` if the
    parameters differ from those it was started with.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, **parameters: object):
        self.spark = spark
        self.store = TableStore(
            spark, path, {"kind": type(self).__name__, **parameters}
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    def query_options(self) -> dict[str, str]:
        """Return session config overrides that apply only to this job's query."""
        return {}

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Write one micro-batch of the prepared stream to the store."""

    def rows_wanted(self) -> float:
        """Return the number of rows remaining before the job stops permanently."""
        return math.inf

    def run(
        self,
        stream_df: DataFrame,
        live: bool = False,
        idle_seconds: float = math.inf,
        source: str = MAIN_SOURCE,
    ) -> None:
        """Consume a stream until the job needs no more rows or the source is drained.

        A ``live`` source is considered drained only after ``idle_seconds`` without input. Progress
        is checkpointed per ``source`` name, so one job can consume multiple streams sequentially.
        """
        if live:
            self._consume(
                stream_df, source, {"processingTime": LIVE_TRIGGER}, idle_seconds
            )
        else:
            self._consume(stream_df, source, AVAILABLE_NOW_TRIGGER, math.inf)

    def _consume(
        self, stream_df: DataFrame, source: str, trigger: dict, idle_seconds: float
    ) -> None:
        if self.output_mode != "append" and source != MAIN_SOURCE:
            raise ValueError(
                "a job whose state Spark keeps can follow a single stream only"
            )
        done = self.rows_wanted() <= 0
        if done:
            return
        progress_key = f"micro_batch/{source}"
        idle_deadline = time.monotonic() + idle_seconds

        def commit_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
            nonlocal done, idle_deadline
            if done:
                return
            idle_deadline = math.inf
            if micro_batch_id <= self.store.marks.get(progress_key, -1):
                # A replayed micro-batch must still be evaluated to update Spark's state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                start_time = time.monotonic()
                with scratch_scope(self.spark), self.store.transaction():
                    self.absorb(batch_df)
                    self.store.marks[progress_key] = micro_batch_id
                log.info(
                    "commit %d took %.2f s",
                    self.store.version,
                    time.monotonic() - start_time,
                )
            done, idle_deadline = (
                self.rows_wanted() <= 0,
                time.monotonic() + idle_seconds,
            )

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/progress/{source}")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        # The query copies the session config at startup, so the overrides can be reverted after.
        with session_options(stream_df.sparkSession, self.query_options()):
            query = writer.start()
        try:
            while not query.awaitTermination(POLL_SECONDS):
                if done or time.monotonic() > idle_deadline:
                    break
        finally:
            query.stop()


def generate_source_id() -> str:
    """Generate a unique ID for a non-replayable source, which has no offset to resume from."""
    return uuid.uuid4().hex


def deduplicate_batch(
    batch_df: DataFrame, key: str, seen_keys_df: DataFrame | None
) -> DataFrame:
    """Deduplicate a micro-batch and drop rows whose key is already in ``seen_keys_df``.

    Rows with the same key must be identical. A streaming ``dropDuplicates`` would shuffle all
    duplicates of a row to one task. This function deduplicates map-side before the shuffle and
    reads only the history within the batch's key range.
    """
    deduped_df = materialize(batch_df.distinct())
    if seen_keys_df is None:
        return deduped_df
    row_count, min_key, max_key = deduped_df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    in_range_df = seen_keys_df.filter(F.col(key).between(min_key, max_key))
    return materialize(
        SkewAwareLookup(deduped_df, key, size=row_count).absent_from(in_range_df)
    )
