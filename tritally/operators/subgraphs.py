"""Triangle counts for many subgraphs, most of which are small enough for a single task.

The color classes and buckets used by the estimators are such subgraphs. Counting one in a single
task needs one shuffle of bundled edges, no edge replication and no degree table, so sampling is
worthwhile even with few colors. Oversized subgraphs are partitioned like any other graph.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.arrays import (
    CompactIdEncoder,
    sizes_to_offsets,
    group_codes,
    argsort_codes,
    pack_pairs,
    run_offsets,
    chunk_slices,
    sorted_distinct,
    unpack_pairs,
)
from tritally.functions.bundles import BUNDLE_SCHEMA, bundle, bundle_sizes, unbundle
from tritally.functions.closing import EdgeSet, Wedges
from tritally.functions.numeric import total
from tritally.functions.parcels import CLOSING_BATCH_IDS
from tritally.operators.graph import canonicalize_edges
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.routing import (
    MAX_BUFFERED_EDGES,
    MIN_PARTITION_SIZE,
    map_per_graph,
)
from tritally.settings import PIECE_EDGES, session_options
from tritally.sources.scratch import checkpoint

# Sizes are estimated by sampling; a subgraph at the size limit should yield at least this many rows.
TARGET_SAMPLE_COUNT = 200

# With any other limit, Spark checks the size of an Arrow batch after every row. For rows as narrow
# as edges, that takes longer than the rest of the task's JVM work.
UNLIMITED_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


def count_subgraph_triangles(
    edges: DataFrame,
    by: Sequence[str],
    assign_subgraphs: Callable[[DataFrame], DataFrame] = lambda edges: edges,
    subgraph_index: Column | None = None,
) -> DataFrame:
    """Return partial counts ``(by..., edges, triangles)`` for the non-empty subgraphs.

    ``assign_subgraphs`` maps ``edges`` to subgraph rows ``(by..., src, dst)``. If a consecutive
    ``subgraph_index`` is given, subgraphs are partitioned round-robin instead of by hash.
    """
    spark = edges.sparkSession
    max_edges = min(math.ceil(PIECE_EDGES.of(spark) / 2), MAX_BUFFERED_EDGES)
    cores = spark.sparkContext.defaultParallelism
    sample_fraction = min(1.0, TARGET_SAMPLE_COUNT / min(max_edges, MIN_PARTITION_SIZE))
    sample = canonicalize_edges(assign_subgraphs(edges.sample(sample_fraction, 0)), by)
    sizes = sample.groupBy(*by).agg(
        F.ceil(F.count("*") / sample_fraction).alias("_rows")
    )
    total_rows, largest_size = (
        size or 0 for size in sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    )
    # To avoid stragglers, cap each task at a few times the average load per core.
    size_limit = min(max_edges, max(MIN_PARTITION_SIZE, 3 * total_rows / cores))

    def count_small_subgraphs(subgraphs: DataFrame, num_rows: int) -> DataFrame:
        num_waves = math.ceil(2 * num_rows / max_edges / cores)
        num_tasks = max(
            min(num_waves * cores, 4 * num_rows // min(max_edges, MIN_PARTITION_SIZE)),
            1,
        )
        partition_id = F.pmod(
            F.hash(*by) if subgraph_index is None else subgraph_index, num_tasks
        ).cast("int")
        bundles = map_per_graph(subgraphs, bundle, by, BUNDLE_SCHEMA).repartitionById(
            num_tasks, partition_id
        )
        with session_options(spark, UNLIMITED_ARROW_BATCH_CONF):
            return checkpoint(
                map_per_graph(bundles, count_whole, by, "edges long, triangles long")
            )

    subgraph_edges = canonicalize_edges(assign_subgraphs(edges), by)
    if largest_size <= size_limit:
        return count_small_subgraphs(subgraph_edges, total_rows)
    oversized = checkpoint(sizes.where(F.col("_rows") > size_limit))
    num_large, large_rows = oversized.agg(F.count("*"), total("_rows")).first()
    large_keys = SkewAwareLookup(oversized.select(*by), *by, size=num_large)
    large_counts = RankedGraph(
        large_keys.join(subgraph_edges, "left_semi"), by
    ).piece_counts()
    small_counts = count_small_subgraphs(
        large_keys.join(subgraph_edges, "left_anti"), total_rows - large_rows
    )
    return small_counts.union(large_counts.select(*small_counts.columns))


def count_whole(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(by..., edges, triangles)`` per graph from a partition's bundles, with ``src < dst``."""
    if not (batches := list(batches)):
        return
    bundles = pa.Table.from_batches(batches)
    order = argsort_codes(codes := group_codes(bundles, by))
    bundles = bundles.take(order)
    codes = codes.take(order)
    chunk_counts = []
    offsets = run_offsets(codes)
    for graph_slice, _ in chunk_slices(
        np.diff(sizes_to_offsets(bundle_sizes(bundles))[offsets]), CLOSING_BATCH_IDS
    ):
        rows = slice(offsets[graph_slice.start], offsets[graph_slice.stop])
        chunk_counts.append(
            _count_disjoint_union(
                *unbundle(bundles[rows], codes[rows] - int(graph_slice.start))
            )
        )
    edges, triangles = np.concatenate(chunk_counts, axis=1)
    group_keys = bundles.select(by).take(offsets[:-1])
    counts = group_keys.append_column("edges", [edges]).append_column(
        "triangles", [triangles]
    )
    yield from counts.to_batches()


def _count_disjoint_union(
    graph_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Count edges and triangles per graph, treating the graphs (ids from 0) as one disjoint union."""
    encoder = CompactIdEncoder(src, dst)
    num_graphs = graph_ids.max() + 1
    endpoints, vertices = pd.factorize(
        np.hstack([pack_pairs(graph_ids, encoder.encode(ids)) for ids in (src, dst)])
    )
    _, by_degree = unpack_pairs(
        np.sort(pack_pairs(np.bincount(endpoints), np.arange(len(vertices))))
    )
    rank = np.empty(len(vertices), np.uint32)
    rank[by_degree] = np.arange(len(vertices))
    graph_by_rank = unpack_pairs(vertices.take(by_degree))[0].copy()
    endpoints = rank.take(endpoints).reshape(2, -1)
    low_ranks, high_ranks = unpack_pairs(
        sorted_distinct(pack_pairs(endpoints.min(axis=0), endpoints.max(axis=0)))
    )
    edges = EdgeSet(low_ranks, high_ranks)
    out_degrees = np.diff(run_offsets(low_ranks))
    triangles = np.zeros(num_graphs, np.int64)
    for vertex_slice, edge_slice in chunk_slices(out_degrees, CLOSING_BATCH_IDS):
        wedges = Wedges.within(out_degrees[vertex_slice], high_ranks[edge_slice].copy())
        for left, _ in edges.closing(wedges):
            triangles += np.bincount(
                graph_by_rank.take(wedges.lefts.take(left)), minlength=num_graphs
            )
    return np.array(
        [np.bincount(graph_by_rank.take(low_ranks), minlength=num_graphs), triangles]
    )
