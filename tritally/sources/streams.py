"""Streaming sources for sockets, text file directories and archived tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.parsing import (
    with_optimizer_barrier,
    value_or_raise,
    parse_item,
)
from tritally.settings import require_positive
from tritally.sources.files import FileSystemPath
from tritally.sources.tables import SCHEMAS, get_table_path

# Default to about one scan task per core in each micro-batch to limit the work lost on failure.
TRIGGER_BYTES_PER_CORE = 128 * 2**20


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``(raw_line)`` rows from a TCP server. In-flight lines are lost on failure."""
    if not host:
        raise ValueError("a host is required")
    require_positive(port=port)
    return spark.readStream.format("socket").load(host=host, port=port).toDF("raw_line")


def read_text_stream(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream ``(raw_line)`` rows from text files as they arrive in a directory."""
    return spark.readStream.schema("raw_line string").options(**options).text(str(path))


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory that is read in place, in batch or streaming mode."""

    spark: SparkSession
    path: str
    schema: str

    def table(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, **options: object) -> DataFrame:
        """Read the source as a stream. By default, all files are read in one micro-batch."""
        path = self.path
        if FileSystemPath(self.spark, path).is_file():
            # The file source requires a directory or glob, so convert a single file path to a glob.
            path = re.sub(
                "[^/]+$", lambda match: "{" + match[0].replace(",", r"\,") + "}", path
            )
        return (
            self.spark.readStream.schema(self.schema).options(**options).parquet(path)
        )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream. Row order is not guaranteed.

    Each micro-batch reads up to ``trigger_bytes`` in total, but always at least one file.
    """
    if trigger_bytes is None:
        trigger_bytes = TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    require_positive(trigger_bytes=trigger_bytes)
    source = ParquetSource(spark, get_table_path(data_dir, name), SCHEMAS[name])
    return source.stream(maxBytesPerTrigger=trigger_bytes)


def read_item_stream(lines_df: DataFrame, skip_bad_lines: bool = False) -> DataFrame:
    """Parse ``raw_line`` into ``item``. Malformed lines fail the job unless ``skip_bad_lines``."""
    line, item = F.col("raw_line"), F.col("item")
    parsed_df = lines_df.withColumn("item", with_optimizer_barrier(parse_item(line)))
    if not skip_bad_lines:
        validated_item = value_or_raise(item, item.isNotNull(), "bad item line", line)
        parsed_df = parsed_df.withColumn("item", with_optimizer_barrier(validated_item))
    return parsed_df.filter(item.isNotNull()).drop("raw_line")
