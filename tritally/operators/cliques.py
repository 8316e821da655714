"""Enumeration of maximal cliques: sets of mutually adjacent vertices that cannot be extended."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.operators.ranked_graph import RankedGraph
from tritally.sources.scratch import materialize

CLIQUES_PER_BATCH = 10_000


def find_maximal_cliques(edges: DataFrame) -> DataFrame:
    """Return one ``(members, clique_size)`` row per maximal clique of size 3+, members ascending.

    A clique lies in the forward adjacency list of its lowest-ranked member, whose triangles give
    the edges within that list. Each list is searched independently and is short even for a hub.

    A locally maximal clique may still be extendable by a lower-ranked vertex. The highest-ranked
    such vertex finds the same clique in its own list, so an anti join filters it out.

    See Eppstein, Löffler and Strash, "Listing all maximal cliques in sparse graphs in near-optimal
    time" (2010).
    """
    local_cliques = materialize(
        RankedGraph(edges)
        .corners()
        .repartition("low")
        .sortWithinPartitions("low")
        .mapInArrow(_search_adjacency_lists, "low long, others array<long>")
    )
    candidates = local_cliques.selectExpr(
        "sort_array(array_append(others, low)) AS members"
    )
    extendable = (
        local_cliques.filter("size(others) >= 3")
        .selectExpr("others AS members")
        .distinct()
    )
    maximal = candidates.join(extendable.hint("merge"), "members", "left_anti")
    return maximal.withColumn("clique_size", F.size("members"))


def _search_adjacency_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for row in zip(*(c.to_numpy().tolist() for c in batch))
    )
    cliques = (
        {"low": low, "others": others}
        for low, triangles in groupby(rows, itemgetter(0))
        for others in find_local_cliques(map(itemgetter(1, 2), triangles))
    )
    while chunk := list(islice(cliques, CLIQUES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def find_local_cliques(edges: Iterable[tuple[int, int]]) -> Iterator[list[int]]:
    """Yield the maximal cliques of a small graph, using Bron-Kerbosch with pivoting on bitsets."""
    vertex_index, adj = {}, defaultdict(int)
    for u, v in edges:
        u = vertex_index.setdefault(u, len(vertex_index))
        v = vertex_index.setdefault(v, len(vertex_index))
        adj[u] |= 1 << v
        adj[v] |= 1 << u
    ids = list(vertex_index)
    stack = [(0, (1 << len(vertex_index)) - 1, 0)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if not candidates | excluded:
            yield sorted(ids[member] for member in _iter_set_bits(clique))
            continue
        pivot = max(
            _iter_set_bits(candidates | excluded),
            key=lambda i: (adj[i] & candidates).bit_count(),
        )
        for vertex in _iter_set_bits(candidates & ~adj[pivot]):
            neighbors, bit = adj[vertex], 1 << vertex
            stack.append((clique | bit, candidates & neighbors, excluded & neighbors))
            candidates, excluded = candidates ^ bit, excluded | bit


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit
