"""Shuffle routing that co-locates each wedge of a graph with its potential closing edge.

Vertices are hashed into ``C`` colors, and each pair of colors is a logical partition (a *piece*).
A partition holds the roughly ``2m / C^2`` edges between its two colors in memory and probes them
with a stream of forward adjacency lists filtered to those colors. Each edge is therefore shuffled
once as an edge and at most ``C`` times within its list. Shuffle volume grows with the square root
of the partition count, and wedges are never shuffled.

With many partitions, a single shuffle would produce tiny blocks, so colors are refined over
multiple levels. Each sender writes to a few coarse partitions; *relay* tasks merge the output of
many senders for one coarse partition and route it to finer ones. Data is replicated at each level,
so the early levels stay small.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tritally.functions import parcels
from tritally.llm.batches import limit_arrow_batch_size
from tritally.settings import PIECE_EDGES

# Each level splits a color into at most this many subcolors, capping a task's fan-out at 100.
# Two levels support 5,000 partitions, and three support half a million.
MAX_COLORS_PER_LEVEL = 10

# Small graphs are still spread across cores, unless each would get fewer than this many edges.
MIN_PARTITION_SIZE = 40_000

# A task processes its partitions sequentially and buffers only about this many edges at a time.
# Partitions exceed this size only to avoid a fourth routing level.
MAX_BUFFERED_EDGES = 1 << 20

# Sorting edges into adjacency lists takes several times the memory of the packed shuffle payloads.
SENDERS_PER_PARTITION = 4

CORNER_SCHEMA = "low long, one long, other long"


@dataclass(frozen=True)
class Routing:
    """A shuffle plan: subcolors per level (``shades``) and first- and final-stage task counts.

    ``task_edges`` is the target edge count per final-stage task. No vertex degree should exceed it.
    """

    shades: tuple[int, ...]
    senders: int
    closers: int
    task_edges: int

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        total_rows: int,
        max_graph_rows: int,
        min_colors: int = 1,
    ) -> "Routing":
        """Build a plan from the total row count and the row count of the largest graph.

        ``min_colors`` is honored as long as there are more rows than partitions.
        """
        max_edges = PIECE_EDGES.of(spark)
        num_cores = spark.sparkContext.defaultParallelism
        task_edges = min(
            max_edges, max(MIN_PARTITION_SIZE, math.ceil(total_rows / num_cores))
        )
        task_colors = (
            math.ceil(math.sqrt(2 * max_graph_rows / task_edges))
            if max_graph_rows > task_edges
            else 1
        )
        buffer_colors = (
            math.ceil(math.sqrt(2 * max_graph_rows / MAX_BUFFERED_EDGES))
            if max_graph_rows > MAX_BUFFERED_EDGES
            else 1
        )
        colors = max(
            task_colors,
            min(buffer_colors, MAX_COLORS_PER_LEVEL**3),
            min(min_colors, math.isqrt(max_graph_rows)),
        )
        colors_per_level = _get_colors_per_level(colors)
        max_useful_tasks = max(
            _count_load_units(task_colors),
            math.ceil(total_rows / min(max_edges, MIN_PARTITION_SIZE)),
        )
        min_tasks = math.ceil(total_rows / task_edges)
        num_reducers = max(
            min(
                _count_load_units(math.prod(colors_per_level)),
                max_useful_tasks,
                2 * num_cores,
            ),
            min_tasks,
        )
        num_senders = math.ceil(
            total_rows / min(task_edges, math.ceil(max_edges / SENDERS_PER_PARTITION))
        )
        return cls(colors_per_level, max(num_senders, 1), num_reducers, task_edges)

    @property
    def colors(self) -> int:
        return math.prod(self.shades)

    @property
    def pieces(self) -> int:
        return self.colors * (self.colors + 1) // 2

    def levels(
        self, oriented_df: DataFrame, by: Sequence[str], listed: bool
    ) -> list[DataFrame]:
        """Return each level's shuffle payloads for the edges ``(by..., vertex, neighbor)``."""
        edges_df = oriented_df.select(*by, "vertex", "neighbor").repartition(
            self.senders, "vertex", *by
        )
        edges_df = edges_df.sortWithinPartitions("vertex")
        send_fn = partial(parcels.send, shades=self.shades[0], listed=listed)
        return self._relayed(
            map_per_graph(edges_df, send_fn, by, parcels.PARCEL_SCHEMA), by
        )

    def _relayed(self, first_level_df: DataFrame, by: Sequence[str]) -> list[DataFrame]:
        level_dfs = [first_level_df]
        for level, num_subcolors in enumerate(self.shades[1:], start=1):
            colors = math.prod(self.shades[:level])
            num_salts = math.ceil(self.senders / _count_load_units(colors))
            shuffled_df = _shuffle_to_tasks(
                level_dfs[-1],
                by,
                colors,
                num_salts * _count_load_units(colors),
                num_salts,
            )
            relay_fn = partial(parcels.relay, shades=num_subcolors, level=level)
            level_dfs.append(
                map_per_graph(shuffled_df, relay_fn, by, parcels.PARCEL_SCHEMA)
            )
        return level_dfs

    def counts(self, oriented_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return partial counts ``(by..., left_color, right_color, edges, triangles)`` by partition."""
        shuffled_df = _shuffle_to_tasks(
            self.levels(oriented_df, by, False)[-1], by, self.colors, self.closers
        )
        output_ddl = "left_color int, right_color int, edges long, triangles long"
        return map_per_graph(shuffled_df, parcels.count_pieces, by, output_ddl)

    def corners(self, oriented_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return each triangle once as ``(by..., low, one, other)``, where ``low`` ranks lowest."""
        shuffled_df = _shuffle_to_tasks(
            self.levels(oriented_df, by, True)[-1], by, self.colors, self.closers
        )
        return map_per_graph(shuffled_df, parcels.list_pieces, by, CORNER_SCHEMA)

    def colored_corners(self, adjacency_df: DataFrame, colors: int) -> DataFrame:
        """Compute ``corners`` from precolored adjacency lists ``(vertex, color, forward, colors)``.

        Partitions follow the given colors. If this plan uses more, relays subdivide them to match.
        """
        extra_levels = (
            _get_colors_per_level(math.ceil(self.colors / colors))
            if self.colors > colors
            else ()
        )
        routing = replace(self, shades=(colors, *extra_levels))
        send_fn = partial(parcels.send_colored, colors=colors)
        payloads_df = routing._relayed(
            adjacency_df.mapInArrow(send_fn, parcels.PARCEL_SCHEMA), ()
        )[-1]
        shuffled_df = _shuffle_to_tasks(payloads_df, (), routing.colors, self.closers)
        return map_per_graph(shuffled_df, parcels.list_pieces, (), CORNER_SCHEMA)


def _get_colors_per_level(colors: int) -> tuple[int, ...]:
    """Return per-level subcolor counts that yield at least ``colors`` colors in the fewest levels."""
    num_levels, colors_per_level = 1, []
    while MAX_COLORS_PER_LEVEL**num_levels < colors:
        num_levels += 1
    for levels_left in range(num_levels, 0, -1):
        required_factor = math.ceil(colors / math.prod(colors_per_level))
        colors_per_level.insert(
            0,
            next(
                n
                for n in range(1, MAX_COLORS_PER_LEVEL + 1)
                if n**levels_left >= required_factor
            ),
        )
    return tuple(colors_per_level)


def _count_load_units(colors: int) -> int:
    """Count equal-sized load units: one per two-color partition, half per single-color partition."""
    return math.ceil(colors**2 / 2)


def _shuffle_to_tasks(
    payloads_df: DataFrame,
    by: Sequence[str],
    colors: int,
    num_tasks: int,
    num_salts: int = 1,
) -> DataFrame:
    """Assign salted partitions to tasks round-robin, sorting edges before adjacency lists."""
    limit_arrow_batch_size(payloads_df.sparkSession)
    left, right = (F.col(name).cast("long") for name in ("left_color", "right_color"))
    doubled_index = F.when(left == right, colors * (colors - 1) + left)
    load_index = F.shiftright(
        doubled_index.otherwise(right * (right - 1) + 2 * left), 1
    )
    task_offset = F.hash(*by) if by else F.lit(0)
    task_id = F.pmod(
        task_offset + load_index * num_salts + F.spark_partition_id() % num_salts,
        num_tasks,
    )
    shuffled_df = payloads_df.withColumn("_task", task_id.cast("int")).repartitionById(
        num_tasks, "_task"
    )
    return shuffled_df.sortWithinPartitions(*by, *parcels.ROUTING_COLUMNS)


def map_per_graph(
    df: DataFrame, function: Callable, by: Sequence[str], output_ddl: str
) -> DataFrame:
    """Apply ``function(batches, by)`` to Arrow batches, producing rows ``(by..., output_ddl...)``."""
    schema = StructType(
        [*(df.schema[name] for name in by), *StructType.fromDDL(output_ddl)]
    )
    return df.mapInArrow(partial(function, by=list(by)), schema)
