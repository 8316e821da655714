"""Argument validation and size thresholds configurable through the Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from numbers import Integral

from pyspark.sql import SparkSession


def require_positive(**arguments: object) -> None:
    """Raise ``ValueError`` unless every keyword argument is a positive integer."""
    for name, value in arguments.items():
        if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
            raise ValueError(f"{name} must be a positive integer, got {value!r}")


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class PlanThreshold:
    """A size threshold at which an operator switches plans. Thresholds never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the threshold configured for this session, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        require_positive(**{self.key: value})
        return value


# Maximum row count of a broadcast table; larger tables use a shuffle join.
BROADCAST_ROWS = PlanThreshold("spark.tritally.broadcastRows", 1_000_000)

# Maximum size in bytes of a broadcast table or filter.
BROADCAST_BYTES = PlanThreshold("spark.tritally.broadcastBytes", 64 << 20)

# Row count above which a skewed join key is split across multiple tasks.
HOT_KEY_ROWS = PlanThreshold("spark.tritally.hotKeyRows", 50_000)

# Group size above which pairs are generated in tiles.
TILE_ROWS = PlanThreshold("spark.tritally.tileRows", 1_000)

# Rows per graph partition that an iterative job processes within a single task.
PIECE_ROWS = PlanThreshold("spark.tritally.pieceRows", 2_000_000)

# Total edges in the graph partitions that a single task searches for triangles.
PIECE_EDGES = PlanThreshold("spark.tritally.pieceEdges", 16_000_000)
