"""Helpers to build small inputs and compare results."""

import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tritally import settings
from tritally.functions.hashing import Coefficients, LinearHashes
from tritally.sources.tables import SCHEMAS, get_table_path

# Low size thresholds that force small test inputs onto the cluster-scale query plans.
CLUSTER_PLAN_CONF = {
    settings.BROADCAST_ROWS.key: 1,
    settings.BROADCAST_BYTES.key: 1,
    settings.HOT_KEY_ROWS.key: 8,
    settings.TILE_ROWS.key: 4,
    settings.PIECE_ROWS.key: 300,
    settings.PIECE_EDGES.key: 300,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Fixed hash coefficients; the expected values in the tests depend on them.
HASHES = LinearHashes(
    (
        Coefficients(0, 1237, 89, 4099, 17),
        Coefficients(1, 2741, 1543, 353, 6007),
        Coefficients(2, 5171, 4021, 7333, 911),
        Coefficients(3, 6763, 7001, 1871, 3299),
        Coefficients(4, 3511, 577, 5987, 2203),
    )
)


def make_edge_df(spark: SparkSession, edges) -> DataFrame:
    return spark.createDataFrame(list(edges), "src bigint, dst bigint")


def make_item_df(spark: SparkSession, items) -> DataFrame:
    return spark.createDataFrame([(item,) for item in items], "item bigint")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def sorted_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, ignoring floats so that rounding cannot affect the order."""

    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None else (1, value)
            for value in row
            if type(value) is not float
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return sorted_rows(map(to_naive_utc, row) for row in df.collect())


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual = collect_sorted_rows(df)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for x, y in zip(actual_row, expected_row, strict=True):
            use_tolerance = isinstance(x, float) and y is not None
            assert math.isclose(x, y, abs_tol=1e-12) if use_tolerance else x == y, (
                actual_row,
                expected_row,
            )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = connect_duckdb(data_dir).sql(query)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
