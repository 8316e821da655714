"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tritally.sources.tables import get_table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table, such as ``documents``."""
    return spark.read.parquet(get_table_path(data_dir, name))
