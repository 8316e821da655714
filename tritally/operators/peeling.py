"""Distributed peeling for k-core and k-truss decomposition.

*Elements* (vertices or edges) belong to *cells* (edges or triangles, respectively). An element's
peeling number is the largest ``k`` such that it belongs to ``k`` cells whose members all have a
value of at least ``k``. Each value starts at the element's cell count and decreases until
convergence. The result does not depend on the update order.

Elements are grouped by graph zone into logical partitions (the ``piece`` column) of up to about
``PIECE_ROWS`` cells. Cells are shuffled to their partitions once and cached. Each iteration runs
every partition to local convergence and shuffles only the values that changed.

A *giant* is a skewed element with too many cells for one partition, and is not assigned to any.
Its value is derived from the per-level cell counts that the partitions report.

See Sariyüce, Seshadhri and Pinar, "Local algorithms for hierarchical dense subgraph discovery"
(2018).
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import count

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tritally.functions import pieces
from tritally.functions.kernels import settle_piece
from tritally.functions.numeric import total
from tritally.functions.pieces import Members
from tritally.operators.aggregation import compute_running_totals, union_by_name
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.zones import LinkBlocks, assign_zone_labels
from tritally.settings import PIECE_ROWS
from tritally.sources.scratch import materialize

log = logging.getLogger(__name__)

# A core number this high would require more than 10^18 edges.
UNREACHABLE = 2**31 - 1

# Task startup costs more than an iteration on most partitions, so each task processes several.
PARTITIONS_PER_TASK = 8

REPORT = from_arrow_schema(pieces.REPORT_SCHEMA)
PLACEMENT_COLUMNS = ("first", "spread")


@contextmanager
def peeling_numbers(
    links: LinkBlocks, members: Members, limits: tuple[int, int] = (0, UNREACHABLE)
) -> Iterator[DataFrame]:
    """Yield each element's peeling number (``value``) and supporting cell count (``backing``).

    Each entry in ``members`` lists the one or two vertex columns that identify an element of a
    cell in ``links``, starting with ``src`` or ``dst``. Values are clamped to ``limits``. The
    result is keyed by the first member's columns and reads caches that are released on exit.
    """
    assigned_df, num_partitions, giants = _assign_partitions(links, members)
    spark = assigned_df.sparkSession
    keys = list(members[0])
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        num_partitions,
        num_cores * -(-num_partitions // (num_cores * PARTITIONS_PER_TASK)),
    )
    shuffled_df = _replicate_to_partitions(
        assigned_df, members, giants
    ).repartitionById(num_partitions, "piece")
    partitions_df = shuffled_df.mapInArrow(
        partial(pieces.build_piece, members=members), pieces.PIECE_SCHEMA
    )

    def repartition_and_cache(df: DataFrame, cache_stack: ExitStack) -> DataFrame:
        df = df.repartitionById(num_tasks, "piece").persist(StorageLevel.DISK_ONLY)
        cache_stack.callback(df.unpersist)
        df.count()
        return df

    def apply_per_partition(
        func: Callable, schema: StructType | str, *drop_cols: str
    ) -> DataFrame:
        updates = report_df.where("gaps IS NOT NULL").select(
            "piece", "sender", "count", "gaps", "values"
        )
        updates = updates.repartitionById(num_tasks, "piece").groupBy("piece")
        cogrouped = state_df.drop(*drop_cols).groupBy("piece").cogroup(updates)
        return cogrouped.applyInArrow(
            lambda state, changes: func(state, changes), schema
        )

    with ExitStack() as cell_cache, ExitStack() as value_cache:
        state_df = static_df = repartition_and_cache(partitions_df, cell_cache)
        (num_slots,) = static_df.agg(total("slots")).first()
        # Materialize the empty report: if Spark knew it was empty, it would reshuffle the partitions.
        report_df, num_unsaved = (
            materialize(spark.createDataFrame(pieces.REPORT_SCHEMA.empty_table())),
            0,
        )
        for iteration in count(1):
            # Snapshot the values once carrying updates forward has cost as much as a snapshot.
            should_save = num_unsaved > num_slots / 2
            advance_fn = partial(
                pieces.advance_piece,
                giant_values=(
                    giants.values.clip(*limits) if giants else np.empty(0, np.int32)
                ),
                limits=limits,
                is_first=iteration == 1,
                save=should_save,
            )
            report_df = materialize(apply_per_partition(advance_fn, REPORT, "ids"))
            num_sent, num_carried = report_df.selectExpr(
                *(
                    f"zeroifnull(sum(count) FILTER (WHERE piece {op} sender))"
                    for op in ("!=", "=")
                )
            ).first()
            log.debug(
                "step %d sent %d changes and carried %d of %d",
                iteration,
                num_sent,
                num_carried,
                num_slots,
            )
            num_unsaved = 0 if should_save else num_unsaved + num_carried
            if should_save:
                value_cache.close()
                snapshot_df = report_df.where("saved IS NOT NULL").select(
                    "piece", "saved"
                )
                state_df = static_df.join(
                    repartition_and_cache(snapshot_df, value_cache).hint("merge"),
                    "piece",
                )
            if not (giants and giants.lower(report_df, limits)) and not num_sent:
                break
        log.info("peeling took %d steps", iteration)
        schema = ", ".join(
            [*(f"{key} long" for key in keys), "value int", "backing long"]
        )
        result_df = apply_per_partition(
            partial(pieces.final_values, keys=keys, cap=limits[1]), schema
        )
        yield result_df.union(giants.numbers(report_df)) if giants else result_df


def _assign_partitions(
    links: LinkBlocks, members: Members
) -> tuple[DataFrame, int, "_Giants | None"]:
    """Return the cells with each endpoint's partition range, the partition count, and any giants.

    Elements whose key starts with a given vertex span ``spread`` partitions, starting at ``first``.
    """
    cells = links.cells()
    num_rows = links.cell_count * len(members)
    rows_per_partition = PIECE_ROWS.of(cells.sparkSession)
    if num_rows <= rows_per_partition:
        placement_exprs = (
            f"{i} {end}_{c}"
            for end in ("src", "dst")
            for i, c in enumerate(PLACEMENT_COLUMNS)
        )
        return cells.selectExpr("*", *placement_exprs), 1, None
    # Pack zones by cumulative size. Target half the limit, as a partition's last zone can double it.
    target_size = -(-rows_per_partition // 2)
    num_src_members = sum(member[0] == "src" for member in members)
    weights_df = materialize(
        links.weights(num_src_members, len(members) - num_src_members)
    )
    labeled_df = materialize(
        assign_zone_labels(links, weights_df, target_size).join(weights_df, "vertex")
    )
    zones_df = labeled_df.groupBy("label").agg(F.sum("weight").alias("size"))
    zones_df = materialize(
        zones_df.withColumn("number", F.monotonically_increasing_id())
    )
    placements_df = compute_running_totals(
        zones_df.withColumn("end", F.col("size")), "number", ["end"]
    ).selectExpr(
        "label",
        f"int((end - size) DIV {target_size}) AS first",
        f"int(ceil(size / {target_size})) AS spread",
    )
    placements_df = (
        SkewAwareLookup(materialize(placements_df), "label")
        .join(labeled_df)
        .select("vertex", *PLACEMENT_COLUMNS)
    )
    hot_vertices = SkewAwareLookup(
        weights_df.where(f"weight > {target_size}").select("vertex"), "vertex"
    )
    giants = None
    if hot_vertices.size:
        keys = members[0]
        elements_df = union_by_name(
            [cells.select(*member).toDF(*keys) for member in members]
        )
        candidates_df = hot_vertices.join(
            elements_df.withColumn("vertex", F.col(keys[0])), "left_semi"
        )
        # Safe to collect: there are at most as many giants as partitions.
        if (
            giant_rows := candidates_df.groupBy(*keys)
            .count()
            .where(f"count > {target_size}")
            .collect()
        ):
            giants = _Giants(cells, members, giant_rows)
    return links.cells_with(placements_df), -(-num_rows // target_size), giants


def _replicate_to_partitions(
    cells: DataFrame, members: Members, giants: "_Giants | None"
) -> DataFrame:
    """Emit each cell once per distinct ``piece`` among its members' home partitions (``homeN``)."""
    cells = giants.mark(cells) if giants else cells
    home_cols = {}
    for index, member in enumerate(members):
        home_expr = f"{member[0]}_first + pmod(hash({member[-1]}), {member[0]}_spread)"
        home_cols[f"home{index}"] = F.expr(
            f"nvl(-1 - m{index}_giant, {home_expr})" if giants else home_expr
        )
    col_names = list(home_cols)
    target_exprs = (
        f"if({c} IN ({', '.join(['-1', *col_names[:i]])}), -1, {c})"
        for i, c in enumerate(col_names)
    )
    vertex_cols = sorted({name for member in members for name in member})
    return (
        cells.withColumns(home_cols)
        .selectExpr(
            f"explode(array({', '.join(target_exprs)})) AS piece",
            *vertex_cols,
            *home_cols,
        )
        .where("piece >= 0")
    )


class _Giants:
    """Skewed elements with no home partition, indexed from 0, and their current ``values``."""

    def __init__(self, cells: DataFrame, members: Members, giant_rows: list[tuple]):
        """Initialize from ``giant_rows``, which holds each giant's key and cell count."""
        keys = members[0]
        self._roles = {f"m{i}": member for i, member in enumerate(members)}
        self.values = np.minimum([row[-1] for row in giant_rows], UNREACHABLE).astype(
            np.int32
        )
        schema = ", ".join([*(f"{key} long" for key in keys), "giant int"])
        indexed_rows = [
            (*row[:-1], giant_id) for giant_id, row in enumerate(giant_rows)
        ]
        lookup_df = materialize(
            cells.sparkSession.createDataFrame(indexed_rows, schema).coalesce(1)
        )
        self._table = SkewAwareLookup(lookup_df, *keys, size=len(giant_rows))
        giant_ids_df = self.mark(cells).selectExpr(
            *(f"{role}_giant AS {role}" for role in self._roles)
        )
        self._among = materialize(giant_ids_df.dropna())

    def mark(self, cells: DataFrame) -> DataFrame:
        """Add ``mN_giant`` columns holding the index of each member that is a giant."""
        return self._table.attach(cells, **self._roles)

    def lower(self, report_df: DataFrame, limits: tuple[int, int]) -> bool:
        """Update the values from an iteration's reported counts and return whether any decreased."""
        self.values = self.values.clip(*limits)
        converge_fn = partial(settle_piece, members=list(self._roles), floor=limits[0])
        counts_df = self._cells(report_df).repartition(1)
        updates = counts_df.mapInArrow(converge_fn, "id int, value int").collect()
        for giant_id, value in updates:
            self.values[giant_id] = value
        return bool(updates)

    def numbers(self, report_df: DataFrame) -> DataFrame:
        """Return ``(keys..., value, backing)`` for each giant from the final iteration's report."""
        value_cols = [f"{role}_value" for role in self._roles]
        struct_exprs = (
            f"struct({role} AS giant, {role}_value AS value)" for role in self._roles
        )
        return (
            self._cells(report_df)
            .selectExpr(
                "*", f"inline(array_distinct(array({', '.join(struct_exprs)})))"
            )
            .groupBy("giant", "value")
            .agg(
                F.expr(
                    f"sum(if(least(level, {', '.join(value_cols)}) < value, 0, count)) AS backing"
                )
            )
            .join(self._table.table, "giant")
            .select(*self._table.keys, "value", "backing")
        )

    def _cells(self, report_df: DataFrame) -> DataFrame:
        """Aggregate the giants' cell counts into the input schema of ``settle_piece``."""
        first_role, *other_roles = self._roles
        # Every non-giant member reports the cell. Round up to avoid undercounting while those
        # members still disagree on its level.
        reporter_count_expr = f"{len(other_roles)} - int(one != other)"
        counts_df = (
            report_df.where("level IS NOT NULL")
            .groupBy("one", "other", "level")
            .agg(F.expr(f"ceil(sum(count) / ({reporter_count_expr})) AS count"))
            .selectExpr(
                f"one {first_role}",
                *(f"other {role}" for role in other_roles),
                "level",
                "count",
            )
        )
        values = F.expr(f"array({', '.join(map(str, self.values))})")
        cells = counts_df.union(
            self._among.selectExpr("*", f"{UNREACHABLE} level", "1L count")
        )
        return cells.withColumns(
            {f"{role}_value": values[F.col(role)] for role in self._roles}
        )
