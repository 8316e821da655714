"""Graph partitioning into zones: vertex clusters of bounded weight.

Computing and using zones takes several passes that look up a value for both endpoints of every
link. A join would shuffle and sort each link twice per pass, so links are instead stored in blocks,
which fetch the values of their distinct vertices as arrays.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tritally.functions import blocks
from tritally.functions.kernels import merge_zones
from tritally.functions.numeric import total
from tritally.operators.components import resolve_labels
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import PIECE_ROWS
from tritally.sources.scratch import materialize, new_scratch_path, write_table

# A link in a block uses a few times the memory of a row in a graph partition.
BLOCKS_PER_PARTITION = 4


class LinkBlocks:
    """Links ``(src, dst, strength)`` stored in blocks; ``strength`` counts input rows (cells).

    Attributes:
        link_count: the number of links. A link that spans several blocks is counted once per block.
        cell_count: the sum of the link strengths.
        shards: the number of tasks that the vertices are partitioned across.
    """

    def __init__(self, packed: DataFrame):
        with_block_ids = packed.withColumn("block", F.monotonically_increasing_id())
        # Parquet buffers and reads hundreds or thousands of rows at once, too many for rows this wide.
        path = new_scratch_path(packed.sparkSession, "blocks")
        self._rows = write_table(with_block_ids, path, maxRecordsPerFile=1)
        self._links = self._rows.drop("apex")
        self._corners = [
            f"{c} long" for c in ("src", "dst", "apex") if c in packed.columns
        ]
        counts = self._rows.agg(
            total("links"), total("cells"), F.expr("greatest(count(*), 1)")
        )
        self.link_count, self.cell_count, self._block_count = counts.first()
        self.shards = _estimate_num_tasks(packed, self.link_count)

    @classmethod
    def of(
        cls, cells: DataFrame, max_links: int, has_repeats: bool = False
    ) -> "LinkBlocks":
        """Build blocks from ``(src, dst)`` or ``(src, dst, apex)`` rows. No ``src`` may be a hub.

        ``max_links`` determines the number of tasks and may be an estimate.
        """
        by_src = cells.repartition(_estimate_num_tasks(cells, max_links), "src")
        by_src = by_src.distinct() if has_repeats else by_src
        pack = partial(blocks.pack, size=-(-PIECE_ROWS.of(cells.sparkSession) // 2))
        packed = by_src.mapInArrow(pack, blocks.BLOCK_SCHEMA)
        return cls(packed if "apex" in cells.columns else packed.drop("apex"))

    def links(self) -> DataFrame:
        """Unpack the blocks into ``(src, dst, strength)`` rows."""
        return _map_blocks(
            self._links, blocks.links, "src long, dst long, strength long"
        )

    def cells(self) -> DataFrame:
        """Return the original cells, without duplicates."""
        return _map_blocks(self._rows, blocks.cells, ", ".join(self._corners))

    def cells_with(self, vertex_values: DataFrame) -> DataFrame:
        """Return the cells with ``src_value`` and ``dst_value`` from rows ``(vertex, values...)``."""
        value_types = dict(vertex_values.drop("vertex").dtypes)
        value_fields = (
            f"{prefix}_{name} {dtype}"
            for name, dtype in value_types.items()
            for prefix in ("src", "dst")
        )
        unpack_cells = partial(blocks.cells, values=list(value_types))
        return self._with_values(
            self._rows,
            vertex_values,
            unpack_cells,
            ", ".join([*self._corners, *value_fields]),
        )

    def weights(self, at_src: int, at_dst: int) -> DataFrame:
        """Return ``(vertex, weight)``; each cell adds ``at_src`` to its src and ``at_dst`` to its dst."""
        compute_weights = partial(
            blocks.end_weights, at_src=at_src, at_dst=at_dst, shards=self.shards
        )
        partial_weights = _map_blocks(
            self._links,
            compute_weights,
            _build_block_schema(vertex="long", weight="long"),
        )
        return self._per_shard(
            partial_weights, blocks.total_weights, "vertex long, weight long"
        )

    def picks(self, barred: np.ndarray, seed: int) -> DataFrame:
        """Label each vertex with a random endpoint of its strongest links: ``(vertex, label)``.

        Links incident to a ``barred`` vertex are excluded.
        """
        find_candidates = partial(
            blocks.offers, barred=barred, seed=seed, shards=self.shards
        )
        schema = _build_block_schema(vertex="long", label="long", magnitude="byte")
        candidates = _map_blocks(self._links, find_candidates, schema)
        return self._per_shard(
            candidates, partial(blocks.picks, seed=seed), "vertex long, label long"
        )

    def between(self, labels: DataFrame) -> "LinkBlocks":
        """Return the strongest links between different labels, given rows ``(vertex, label)``."""
        relabel = partial(blocks.between_labels, shards=self.shards)
        schema = _build_block_schema(src="long", dst="long", strength="long")
        relabeled = self._with_values(self._links, labels, relabel, schema)
        packed = self._per_shard(relabeled, blocks.strongest, blocks.BLOCK_SCHEMA)
        return LinkBlocks(packed.drop("apex"))

    def _by_shard(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.shards, "shard").groupBy("shard")

    def _by_block(self, df: DataFrame) -> GroupedData:
        """Group by block, partitioning by writer task. Hashing would leave a third of the tasks idle."""
        df = df.withColumn("writer", F.shiftright("block", 33).cast("int"))
        return df.repartitionById(self._block_count, "writer").groupBy(
            "writer", "block"
        )

    def _per_shard(self, df: DataFrame, function: Callable, schema: str) -> DataFrame:
        return self._by_shard(df).applyInArrow(
            lambda t: function(blocks.flatten_list_columns(t)), schema
        )

    def _with_values(
        self, df: DataFrame, vertex_values: DataFrame, function: Callable, schema: str
    ) -> DataFrame:
        shards = self.shards
        size = -(-PIECE_ROWS.of(df.sparkSession) // BLOCKS_PER_PARTITION)
        build_requests = partial(blocks.ask, shards=shards)
        ddl = f"{_build_block_schema(vertices='long')}, block long"
        requests = self._by_shard(
            df.select("block", "vertices").mapInArrow(build_requests, ddl)
        )
        shard_values = partial(blocks.shard_values, size=size, shards=shards)
        values = self._by_shard(
            vertex_values.mapInArrow(
                shard_values, _build_block_schema(**dict(vertex_values.dtypes))
            )
        )
        ddl = "block long, " + _build_block_schema(
            known="byte", **dict(vertex_values.drop("vertex").dtypes)
        )
        responses = requests.cogroup(values).applyInArrow(blocks.answer, ddl)
        cogrouped = self._by_block(df).cogroup(self._by_block(responses))
        return cogrouped.applyInArrow(
            lambda block, block_values: function(
                blocks.attach_vertex_values(block, block_values, shards)
            ),
            schema,
        )


def _estimate_num_tasks(df: DataFrame, num_links: int) -> int:
    return max(
        -(-num_links * BLOCKS_PER_PARTITION // PIECE_ROWS.of(df.sparkSession)), 1
    )


def _build_block_schema(**element_types: str) -> str:
    return ", ".join(
        [
            "shard int",
            *(f"{name} array<{dtype}>" for name, dtype in element_types.items()),
        ]
    )


def _map_blocks(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    return df.mapInArrow(partial(blocks.each_block, function=function), schema)


def assign_zone_labels(links: LinkBlocks, weights: DataFrame, limit: int) -> DataFrame:
    """Cluster materialized ``(vertex, weight)`` rows into zones of up to ``limit`` weight.

    Returns ``(vertex, label)``. Vertices merge at random along their strongest links. A merge that
    exceeds the limit is rejected, and a zone stops growing at half the limit. This keeps dense
    clusters together and splits a long path into a few contiguous segments, regardless of its ids.
    Once the links between zones fit in one partition, a single task performs the remaining merges.
    """
    levels = []
    identity_labels = weights.selectExpr("vertex", "vertex AS label")
    size = weights.count()
    # Safe to collect: there are at most twice as many heavy vertices as partitions.
    heavy_vertices = np.int64(
        [row.vertex for row in weights.filter(F.col("weight") > limit / 2).collect()]
    )
    while links.link_count:
        if links.link_count <= PIECE_ROWS.of(weights.sparkSession):
            remaining_links = SkewAwareLookup(weights, "vertex", size=size).attach(
                links.links(), src="src", dst="dst"
            )
            remaining_links = remaining_links.filter(
                F.greatest("src_weight", "dst_weight") <= limit / 2
            )
            merge = partial(merge_zones, limit=limit)
            merged = materialize(
                remaining_links.repartition(1).mapInArrow(
                    merge, "vertex long, label long"
                )
            )
            prior_levels = levels or [
                SkewAwareLookup(identity_labels, "vertex", size=size)
            ]
            return resolve_labels(
                [*prior_levels, SkewAwareLookup(merged, "vertex", size=size)]
            )
        # The first level includes every vertex; later levels only include those that have a link.
        proposed_labels = links.picks(heavy_vertices, seed=len(levels) + 1)
        proposals = weights.join(
            proposed_labels, "vertex", "inner" if levels else "left"
        )
        proposals = materialize(
            proposals.withColumn("label", F.coalesce("label", "vertex"))
        )
        totals = proposals.groupBy("label").agg(
            F.sum("weight").alias("total"), F.min("vertex")
        )
        totals = SkewAwareLookup(
            materialize(totals.toDF("label", "total", "least")), "label"
        )
        can_grow = F.col("total") <= limit / 2
        label = F.expr(f"if(total <= {limit}, least, vertex) AS label")
        merged = materialize(
            totals.join(proposals).select("vertex", label, can_grow.alias("grows"))
        )
        levels.append(SkewAwareLookup(merged.drop("grows"), "vertex", size=size))
        weights = totals.table.filter(can_grow).selectExpr(
            "least AS vertex", "total AS weight"
        )
        links = links.between(merged.filter("grows").drop("grows"))
        size = totals.size
    return resolve_labels(levels) if levels else identity_labels
