"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.settings import session_options
from tritally.sources.files import ManagedPaths

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session may leave that unset, and gets a new folder that goes when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tritally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_scratch_root(spark: SparkSession) -> str:
    return _scratch_scope.get() or f"{get_checkpoint_dir(spark)}/tritally"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread wrote inside the block.

    DataFrames read those tables lazily, so write or show results inside the block.
    """
    managed_paths = ManagedPaths(spark)
    scratch_dir = managed_paths.new_folder(get_checkpoint_dir(spark), "tritally")
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        managed_paths.discard(scratch_dir)


@contextmanager
def result_only(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` and yield a writer for one result table that survives cleanup."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        yield partial(write_table, path=path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    spark = rows.sparkSession
    # Shuffle files are not needed after the write, so free their disk space immediately.
    with session_options(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_metrics(
    spark: SparkSession, metrics: dict[str, object], path: str
) -> DataFrame:
    """Write a new single-row table with one column per metric."""
    columns = (F.lit(value).alias(name) for name, value in metrics.items())
    return write_table(spark.range(0, 1, 1, 1).select(*columns), path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table, for large or frequently reused results."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create an eager, reliable checkpoint; cheaper than ``materialize`` for small results."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class IterationStateTable:
    """State table for an iterative job that retains only the latest version on disk."""

    def __init__(self, spark: SparkSession):
        self._files = ManagedPaths(spark)
        self._root = _get_scratch_root(spark)
        self._current = ""

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next version, then delete the previous one."""
        path = self._files.new_folder(self._root, "state")
        state_df = write_table(rows, path)
        self._files.discard(self._current)
        self._current = path
        return state_df
