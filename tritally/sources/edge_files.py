"""Read and write plain-text edge lists with one ``u,v`` pair per line.

Each file is a dataset named after the file. A dataset that spans multiple files is instead stored
in a ``dataset=NAME`` partition directory under the input path.
"""

from collections.abc import Callable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.parsing import (
    edge_error_reason,
    with_optimizer_barrier,
    value_or_raise,
    parse_edge,
)
from tritally.sources.files import FileSystemPath
from tritally.sources.store import TableStore, TableSpec

BYTE_ORDER_MARK = "\ufeff"

# The partition value Spark writes for an empty dataset name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_edge_lines(
    spark: SparkSession, path: str, restored: bool = False
) -> DataFrame:
    """Read raw lines from a file, directory or glob pattern as ``(dataset, raw_line)``.

    Set ``restored`` for files written by ``write_edge_lines`` to unescape leading byte order marks.
    """
    if not path:
        raise ValueError("an input path is required")
    if FileSystemPath(spark, f"{path}/dataset=*").names():
        lines = spark.read.schema("raw_line string, dataset string").text(str(path))
        dataset = F.coalesce("dataset", F.lit(""))
    else:
        lines = spark.read.schema("raw_line string").text(str(path))
        file_name = F.col("_metadata.file_name")
        decoded_name = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
        dataset = F.when(file_name.contains("%"), decoded_name).otherwise(file_name)
    line = F.col("raw_line")
    if restored:
        line = _adjust_leading_boms(line, lambda bom_count: F.ceil(bom_count / 2))
    return lines.select(dataset.alias("dataset"), line.alias("raw_line"))


def list_dataset_names(spark: SparkSession, path: str) -> list[str]:
    """Return sorted dataset names from the file listing of ``path``, including empty datasets."""
    if partition_dirs := FileSystemPath(spark, f"{path}/dataset=*").names():
        names = {
            name.removeprefix("dataset=").replace(HIVE_DEFAULT_PARTITION, "")
            for name in partition_dirs
        }
    else:
        names = {
            file.rpartition("/")[2]
            for file in read_edge_lines(spark, path).inputFiles()
        }
    return sorted(map(unquote, names))


def write_edge_lines(lines: DataFrame, path: str) -> None:
    """Write ``(dataset, raw_line)`` rows as text partitioned by dataset. Null lines become blank."""
    # Readers strip one byte order mark (BOM) at the start of a file. Doubling a line's leading BOMs
    # keeps it malformed at any position in the file and makes the original count recoverable.
    line = _adjust_leading_boms(
        F.coalesce("raw_line", F.lit("")), lambda bom_count: 2 * bom_count
    )
    lines.select("dataset", line.alias("raw_line")).write.partitionBy("dataset").text(
        path
    )


def _adjust_leading_boms(
    line: Column, adjust_count: Callable[[Column], Column]
) -> Column:
    stripped = F.ltrim(line, F.lit(BYTE_ORDER_MARK))
    boms = F.repeat(
        F.lit(BYTE_ORDER_MARK),
        adjust_count(F.length(line) - F.length(stripped)).cast("int"),
    )
    return F.when(line.startswith(BYTE_ORDER_MARK), F.concat(boms, stripped)).otherwise(
        line
    )


def is_edge() -> Column:
    """Return a predicate matching ``parse_edge_lines`` rows with both endpoints non-null."""
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def parse_edge_lines(lines: DataFrame, skip_bad_lines: bool = False) -> DataFrame:
    """Add ``src`` and ``dst`` columns parsed from ``raw_line``.

    Malformed lines fail the job. With ``skip_bad_lines``, they are kept with a null endpoint.
    """
    line, edge = F.col("raw_line"), F.col("_edge")
    parsed = lines.withColumn("_edge", with_optimizer_barrier(parse_edge(line)))
    if not skip_bad_lines:
        is_valid = edge["src"].isNotNull() & edge["dst"].isNotNull()
        error_message = F.concat(F.lit("bad edge line in "), "dataset")
        parsed = parsed.withColumn(
            "_edge",
            with_optimizer_barrier(value_or_raise(edge, is_valid, error_message, line)),
        )
    return parsed.select(*lines.columns, "_edge.*")


def read_edges(
    spark: SparkSession, path: str, skip_bad_lines: bool = False
) -> DataFrame:
    """Read text files as ``(dataset, src, dst)`` edges, keeping duplicates and self-loops."""
    parsed = parse_edge_lines(read_edge_lines(spark, path), skip_bad_lines)
    return parsed.filter(is_edge()).select("dataset", "src", "dst")


def validate_edge_lines(lines: DataFrame) -> DataFrame:
    """Count lines per dataset and validation status: ``(dataset, verdict, line_count)``.

    Invalid lines are classified as ``blank``, ``one_field``, ``not_integer``, ``overflow`` or
    ``loop``. Of the rest, one line per undirected edge is ``ok`` and its duplicates are ``repeat``.
    """
    src, dst = F.col("src"), F.col("dst")
    error_reason = F.when(~is_edge(), edge_error_reason(F.col("raw_line"))).when(
        src == dst, "loop"
    )
    line_counts = (
        parse_edge_lines(lines, skip_bad_lines=True)
        .groupBy(
            "dataset",
            error_reason.alias("fault"),
            F.when(src != dst, F.least(src, dst)).alias("low"),
            F.when(src != dst, F.greatest(src, dst)).alias("high"),
        )
        .agg(F.count("*").alias("lines"))
    )
    totals = line_counts.groupBy("dataset", "fault").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("edges")
    )
    valid_counts = F.create_map(
        F.lit("ok"), "edges", F.lit("repeat"), F.col("lines") - F.col("edges")
    )
    status_counts = F.when(F.col("fault").isNull(), valid_counts).otherwise(
        F.create_map("fault", "lines")
    )
    return totals.select(
        "dataset", F.explode(status_counts).alias("verdict", "line_count")
    ).filter("line_count > 0")


class EdgeArchive:
    """A store of edges parsed from text files, with a quarantine table for malformed lines."""

    EDGES = TableSpec("edges", "dataset string, src bigint, dst bigint")
    QUARANTINE = TableSpec(
        "quarantine", "dataset string, raw_line string, fault string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, {"kind": "EdgeArchive"})

    def load(
        self, input_path: str, skip_bad_lines: bool = False, restored: bool = False
    ) -> None:
        """Load each dataset under ``input_path``, overwriting its previous load even if now empty."""
        spark = self._store.spark
        parsed = parse_edge_lines(
            read_edge_lines(spark, input_path, restored), skip_bad_lines
        )
        malformed = parsed.filter(~is_edge()).withColumn(
            "fault", edge_error_reason(F.col("raw_line"))
        )
        names = pa.array(list_dataset_names(spark, input_path), pa.string())
        datasets = spark.createDataFrame(pa.table({"dataset": names}))
        with self._store.transaction():
            self._store.replace_groups(self.EDGES, datasets, parsed.filter(is_edge()))
            self._store.replace_groups(
                self.QUARANTINE,
                datasets,
                malformed if skip_bad_lines else malformed.limit(0),
            )

    def edges(self) -> DataFrame:
        """Return ``(dataset, src, dst)`` for every valid line."""
        return self._store.read(self.EDGES)

    def quarantine(self) -> DataFrame:
        """Return ``(dataset, raw_line, fault)`` for every malformed line."""
        return self._store.read(self.QUARANTINE)
