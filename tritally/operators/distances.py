"""Distribution of shortest-path distances between the connected vertices of a graph.

Runs a breadth-first search (BFS) from multiple sources per component, by default up to
``DEFAULT_NUM_SOURCES``. Each source is one bit in a per-vertex bitset of 64-bit words. All
components reuse the same bits, so small components are measured exactly.

See Then et al., "The more the merrier: efficient multi-source graph traversal" (2014).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.arrays import sizes_to_offsets, dense_codes, ranges, run_offsets
from tritally.functions.hashing import DEFAULT_SEED, seeded_hash
from tritally.functions.numeric import binomial_coefficient, total, wide_product
from tritally.operators.aggregation import (
    compute_running_totals,
    union_by_name,
    get_top_n_per_group,
)
from tritally.operators.components import label_connected_components
from tritally.operators.graph import arcs, canonical_edges
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import PIECE_ROWS, require_positive
from tritally.sources.scratch import IterationStateTable, materialize

DEFAULT_NUM_SOURCES = 2048

# Stop the search once at most this fraction of connected pairs remains unreached.
RESIDUAL_FRACTION = 0.01

# Small-world components finish within this many hops. Any that remain contain long paths.
SHALLOW_HOPS = 12

HOP_COUNTS_SCHEMA = "hops int, found decimal(38)"


def estimate_distance_distribution(
    edges: DataFrame, sources: int = DEFAULT_NUM_SOURCES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the cumulative distance distribution: ``(hops, share_within, connected_pairs)``.

    The number of pairs is exact. A share has a standard error of at most ``0.5 / sqrt(sources)``,
    and far less on most graphs. The last row has share 1 and includes the few more distant pairs.

    Each hop requires a shuffle. Components still active after ``SHALLOW_HOPS`` are finished with
    a task-local BFS, unless they have more than ``PIECE_ROWS`` edges.
    """
    require_positive(sources=sources)
    spark = edges.sparkSession
    simple_edges = materialize(canonical_edges(edges))
    labels = label_connected_components(simple_edges)
    component_sizes = materialize(
        labels.groupBy("label").agg(F.count("*").alias("size"))
    )
    (num_pairs,) = component_sizes.agg(
        total(binomial_coefficient(F.col("size"), 2))
    ).first()
    # Each reached (source, vertex) pair represents max(size / sources, 1) ordered pairs.
    weights = component_sizes.select(
        "label", F.greatest("size", F.lit(sources)).alias("weight")
    )
    vertices = SkewAwareLookup(weights, "label").join(labels)
    total_weight = 2 * sources * int(num_pairs)
    sample_order = [seeded_hash(seed, "vertex"), F.col("vertex")]
    starts = materialize(
        get_top_n_per_group(vertices, ["label"], sample_order, sources).selectExpr(
            "*", "(place - 1) DIV 64 AS word", "shiftleft(1L, place - 1) AS bit"
        )
    )
    bfs = _MultiSourceBfs(
        simple_edges,
        vertices,
        starts,
        -(-sources // 64),
        RESIDUAL_FRACTION * total_weight,
        total_weight,
    )
    hop_rows = list(islice(bfs.hops(), SHALLOW_HOPS))
    local_results = []
    if not bfs.is_over:
        local_results.append(bfs.finish_small_components())
        hop_rows += bfs.hops()
    hop_counts = union_by_name(
        [spark.createDataFrame(hop_rows, HOP_COUNTS_SCHEMA), *local_results]
    )
    hop_counts = materialize(
        hop_counts.groupBy("hops").agg(F.sum("found").alias("found"))
    )
    (max_hops,) = hop_counts.agg(F.max("hops")).first()
    share = F.try_divide(F.col("found").cast("double"), F.lit(float(total_weight)))
    return compute_running_totals(hop_counts, "hops", ["found"]).select(
        "hops",
        F.when(F.col("hops") == max_hops, 1.0).otherwise(share).alias("share_within"),
        F.lit(num_pairs).cast("decimal(38)").alias("connected_pairs"),
    )


class _MultiSourceBfs:
    """BFS state: a per-vertex bitset of the sources that reached it, rewritten on every hop."""

    def __init__(
        self,
        edges: DataFrame,
        vertices: DataFrame,
        starts: DataFrame,
        words: int,
        max_residual_weight: float,
        remaining_weight: int,
    ):
        self._edges = edges
        self._starts = starts
        self._table = IterationStateTable(edges.sparkSession)
        self._left_over = max_residual_weight
        self._missing = remaining_weight
        self._hops = 0
        self._words = [f"word{index}" for index in range(words)]
        word_exprs = (
            f"if(word = {index}, bit, 0) AS {name}"
            for index, name in enumerate(self._words)
        )
        state = vertices.join(starts.select("vertex", "word", "bit"), "vertex", "left")
        self._state = self._table.advance(
            state.selectExpr(
                "vertex",
                "label",
                "weight",
                "int(bit IS NOT NULL) AS gained",
                *word_exprs,
            )
        )
        self._front = None

    @property
    def is_over(self) -> bool:
        return self._missing <= self._left_over

    def hops(self) -> Iterator[tuple]:
        """Expand the frontier, yielding each hop number and the weight of newly reached pairs."""
        reached_count = reduce(add, map(F.bit_count, self._words))
        while not self.is_over:
            frontier = self._state.where("gained > 0").selectExpr(
                "vertex AS neighbor", *self._words
            )
            messages = SkewAwareLookup(frontier, "neighbor", size=self._front).join(
                arcs(self._edges)
            )
            self._state = self._table.advance(
                union_by_name(
                    [self._state.withColumn("before", reached_count), messages]
                )
                .groupBy("vertex")
                .agg(
                    *(
                        F.max(name).alias(name)
                        for name in ("label", "weight", "before")
                    ),
                    *(F.bit_or(name).alias(name) for name in self._words),
                )
                .withColumn("gained", reached_count - F.col("before"))
                .drop("before")
            )
            reached_weight, self._front = self._state.agg(
                _sum_reached_pairs(), F.expr("count_if(gained > 0)")
            ).first()
            self._hops, self._missing = self._hops + 1, self._missing - int(
                reached_weight
            )
            yield self._hops, reached_weight

    def finish_small_components(self) -> DataFrame:
        """Finish components that fit in one task with a local BFS and drop them from the state.

        Returns ``(hops, found)`` for their remaining hops.
        """
        piece_rows = PIECE_ROWS.of(self._edges.sparkSession)
        active_components = SkewAwareLookup(
            self._state.where("gained > 0").select("label").distinct(), "label"
        )
        active_vertices = SkewAwareLookup(
            active_components.join(self._state).selectExpr("vertex AS src", "label"),
            "src",
        )
        edges = materialize(active_vertices.join(self._edges))
        small_components = (
            edges.groupBy("label").count().where(F.col("count") <= piece_rows)
        )
        num_buckets = small_components.agg(total("count")).first()[0] // piece_rows + 1
        bucket = F.pmod(F.xxhash64("label"), num_buckets).alias("piece")
        small_components = SkewAwareLookup(
            materialize(small_components.select("label", bucket)), "label"
        )
        word_index = F.expr(f"explode(sequence(0L, {len(self._words) - 1}))")
        edge_groups = (
            small_components.join(edges)
            .withColumn("word", word_index)
            .groupBy("piece", "word")
        )
        hop_counts = materialize(
            edge_groups.cogroup(
                materialize(small_components.join(self._starts)).groupBy(
                    "piece", "word"
                )
            )
            .applyInArrow(_run_local_bfs, "hops int, weight long, gained long")
            .where(F.col("hops") > self._hops)
            .groupBy("hops")
            .agg(_sum_reached_pairs())
        )
        self._missing -= int(hop_counts.agg(total("found")).first()[0])
        self._state = small_components.join(self._state, "left_anti")
        return hop_counts


def _sum_reached_pairs() -> Column:
    return total(wide_product(F.col("weight"), F.col("gained"))).alias("found")


def _run_local_bfs(edges: pa.Table, starts: pa.Table) -> pa.Table:
    """Run BFS over whole components for one 64-bit word of sources: ``(hops, weight, gained)``."""
    vertex_ids, endpoints = dense_codes(edges, "src", "dst")
    neighbors = endpoints[::-1].ravel().take(np.argsort(endpoints.ravel()))
    offsets = sizes_to_offsets(np.bincount(endpoints.ravel()))
    frontier = pd.Index(vertex_ids).get_indexer(starts["vertex"].to_numpy())
    bits = starts["bit"].to_numpy()
    weight = starts["weight"].to_numpy()
    weight_codes, unique_weights = pd.factorize(weight)
    visited = np.zeros(len(vertex_ids), np.int64)
    results = [np.empty((3, 0), np.int64)]
    for hops in count(1):
        visited[frontier] |= bits
        degree = offsets[frontier + 1] - offsets[frontier]
        candidates = neighbors.take(ranges(offsets[frontier], degree))
        bits = np.repeat(bits, degree) & ~visited.take(candidates)
        weight_codes = np.repeat(weight_codes, degree)
        if not (new_indices := np.flatnonzero(bits)).size:
            break
        new_indices = new_indices.take(np.argsort(candidates.take(new_indices)))
        run_starts = run_offsets(candidates.take(new_indices))[:-1]
        frontier = candidates[new_indices[run_starts]]
        weight_codes = weight_codes[new_indices[run_starts]]
        bits = np.bitwise_or.reduceat(bits.take(new_indices), run_starts)
        reached_counts = np.bincount(
            weight_codes, np.bitwise_count(bits.view(np.uint64))
        ).astype(np.int64)
        active_codes = np.flatnonzero(reached_counts)
        results.append(
            [
                np.full(len(active_codes), hops),
                unique_weights[active_codes],
                reached_counts[active_codes],
            ]
        )
    hops, weight, reached_counts = np.concatenate(results, axis=1)
    return pa.table(
        {"hops": hops.astype(np.int32), "weight": weight, "gained": reached_counts}
    )
