"""Arrow batch processing for the map and reduce sides of the triangle shuffles.

A *piece* is a logical partition keyed by a pair of vertex colors. A *parcel* is one shuffle row,
holding one task's data for one piece: either the edges between the two colors, or forward
adjacency lists filtered to them. Splitting a parcel divides each color into ``shades`` subcolors,
which routes its contents to finer-grained pieces.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, combinations_with_replacement, groupby, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tritally.functions.arrays import (
    CompactIdEncoder,
    sizes_to_offsets,
    group_codes,
    argsort_codes,
    coalesce_arrays,
    downcast_ids,
    offsets_to_parent_indices,
    pack_pairs,
    run_offsets,
    mix_bits,
    chunk_slices,
    sorted_distinct,
    coalesce_to_tables,
    unpack_pairs,
)
from tritally.functions.closing import EdgeSet, Wedges

Batches = Iterable[pa.RecordBatch]
GraphKey = dict[str, pa.Scalar]

ROUTING_COLUMNS = ("left_color", "right_color", "is_lists")

# Vertex IDs (left, then right) go in ``ids`` if they all fit in 32 bits, otherwise in ``wide_ids``.
PARCEL_SCHEMA = (
    "left_color int, right_color int, is_lists boolean, lows array<long>,"
    " left_sizes array<int>, right_sizes array<int>, ids array<int>, wide_ids array<long>"
)

# Approximate number of IDs per batch when splitting adjacency lists and when closing wedges.
SPLIT_BATCH_IDS = 1 << 18
CLOSING_BATCH_IDS = 1 << 17

# Number of stored adjacency lists to read at a time.
LISTS_PER_READ = 1 << 15

EMPTY_IDS = np.empty(0, np.int32)


class Parcel(NamedTuple):
    """Either edges ``(lefts, rights)`` or adjacency lists, flattened into one array per color.

    When both colors are equal, lists use only ``lefts``, and the IDs within each list and each edge
    are in unsigned order. ``lows`` holds each list's source vertex when listing triangles.
    """

    left_color: int
    right_color: int
    is_lists: bool
    lows: np.ndarray = EMPTY_IDS
    left_sizes: np.ndarray = EMPTY_IDS
    lefts: np.ndarray = EMPTY_IDS
    right_sizes: np.ndarray = EMPTY_IDS
    rights: np.ndarray = EMPTY_IDS

    def split(self, shades: int, level: int) -> Iterator["Parcel"]:
        """Hash the vertices into subcolors and yield one parcel per non-empty subcolor pair."""
        return self.split_by(
            shades,
            *(_assign_subcolor(v, shades, level) for v in (self.lefts, self.rights)),
        )

    def split_by(self, shades: int, *subcolors: np.ndarray) -> Iterator["Parcel"]:
        """Like ``split``, but with precomputed subcolors for ``lefts`` and ``rights``."""
        split_fn = self._split_lists if self.is_lists else self._split_edges
        for (left, right), payload in split_fn(shades, *subcolors):
            colors = self.left_color * shades + left, self.right_color * shades + right
            yield Parcel(*colors, self.is_lists, *payload)

    def _split_edges(
        self, shades: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple]:
        lefts, rights = self.lefts, self.rights
        if self.left_color == self.right_color:
            swap_mask = (lefts ^ rights) * (left > right)
            lefts = lefts ^ swap_mask
            rights = rights ^ swap_mask
            left, right = np.minimum(left, right), np.maximum(left, right)
        order = argsort_codes(pair_codes := left * shades + right)
        for start, stop in pairwise(run_offsets(pair_codes.take(order))):
            indices = order[start:stop]
            payload = (
                EMPTY_IDS,
                EMPTY_IDS,
                lefts.take(indices),
                EMPTY_IDS,
                rights.take(indices),
            )
            yield divmod(int(pair_codes[indices[0]]), shades), payload

    def _split_lists(self, shades: int, *subcolors: np.ndarray) -> Iterator[tuple]:
        """Route each adjacency list only to the pieces in which it forms a wedge."""
        lefts = _split_by_subcolor(self.left_sizes, self.lefts, shades, subcolors[0])
        if same_color := self.left_color == self.right_color:
            rights = lefts
            pairs = combinations_with_replacement(range(shades), 2)
        else:
            rights = _split_by_subcolor(
                self.right_sizes, self.rights, shades, subcolors[1]
            )
            pairs = product(range(shades), repeat=2)
        for left, right in pairs:
            if same_color and left == right:
                has_wedge = lefts[left].sizes > 1
                right_lists = None
            else:
                has_wedge = (lefts[left].sizes > 0) & (rights[right].sizes > 0)
                right_lists = rights[right]
            if has_wedge.any():
                lows = self.lows[has_wedge] if self.lows.size else EMPTY_IDS
                right_fields = (
                    right_lists.only(has_wedge)
                    if right_lists
                    else (EMPTY_IDS, EMPTY_IDS)
                )
                yield (left, right), (lows, *lefts[left].only(has_wedge), *right_fields)


class _Lists(NamedTuple):
    sizes: np.ndarray
    members: np.ndarray

    def only(self, mask: np.ndarray) -> "_Lists":
        return _Lists(self.sizes[mask], self.members[np.repeat(mask, self.sizes)])


def _assign_subcolor(ids: np.ndarray, shades: int, level: int) -> np.ndarray:
    hashes = ids.astype(np.uint64)
    for _ in range(level + 2):
        hashes = mix_bits(hashes)
    return (hashes >> 32).view(np.int64) * shades >> 32


def _split_by_subcolor(
    sizes: np.ndarray, members: np.ndarray, shades: int, subcolors: np.ndarray
) -> list[_Lists]:
    bins = subcolors * len(sizes) + offsets_to_parent_indices(sizes_to_offsets(sizes))
    counts = np.bincount(bins, minlength=shades * len(sizes)).reshape(shades, -1)
    parts = np.split(
        members.take(argsort_codes(subcolors)), np.cumsum(counts.sum(axis=1))[:-1]
    )
    return list(map(_Lists, counts, parts))


def send(batches: Batches, by: Sequence[str], shades: int, listed: bool) -> Batches:
    """Build the initial parcels from oriented edges ``(by..., vertex, neighbor)``.

    ``vertex`` is the lower-ranked endpoint. The input must contain all rows for each of its
    vertices and be sorted by ``vertex``, so only a few adjacency lists are in memory at a time.
    """
    chunks = (_split_by_graph(edges, by) for edges in _rebatch_by_vertex(batches))
    for graph_key, lows, highs in chain.from_iterable(chunks):
        encoder = CompactIdEncoder(lows, highs)
        lows, highs = unpack_pairs(
            sorted_distinct(pack_pairs(encoder.encode(lows), encoder.encode(highs)))
        )
        sizes = np.diff(run_offsets(lows))
        for list_slice, edge_slice in chunk_slices(sizes, 2 * SPLIT_BATCH_IDS):
            low, high = lows[edge_slice], highs[edge_slice]
            smaller = encoder.decode(np.minimum(low, high))
            larger = encoder.decode(np.maximum(low, high))
            source_ids = (
                encoder.decode(low[sizes_to_offsets(sizes[list_slice])[:-1]])
                if listed
                else EMPTY_IDS
            )
            edges = Parcel(0, 0, False, lefts=smaller, rights=larger)
            forward = Parcel(
                0, 0, True, source_ids, sizes[list_slice], encoder.decode(high)
            )
            yield _parcels_to_batch(
                graph_key, [*edges.split(shades, 0), *forward.split(shades, 0)]
            )


def send_colored(batches: Batches, colors: int) -> Batches:
    """Build the initial parcels from one graph's lists ``(vertex, color, forward, colors)``."""
    for table in coalesce_to_tables(batches, LISTS_PER_READ):
        sizes = pc.list_value_length(table["forward"]).to_numpy()
        for list_slice, _ in chunk_slices(sizes, SPLIT_BATCH_IDS):
            lows = table["vertex"][list_slice].to_numpy()
            parents = offsets_to_parent_indices(sizes_to_offsets(sizes[list_slice]))
            high, high_color = (
                pc.list_flatten(table[name][list_slice]).to_numpy()
                for name in ("forward", "colors")
            )
            order = np.argsort(pack_pairs(parents, CompactIdEncoder(high).encode(high)))
            high = high.take(order)
            high_color = high_color.take(order).astype(np.int64)
            low = lows.take(parents)
            low_color = table["color"][list_slice].to_numpy().take(parents)
            in_order = low.view(np.uint64) < high.view(np.uint64)
            smaller, larger = np.where(in_order, [low, high], [high, low])
            edges = Parcel(0, 0, False, lefts=smaller, rights=larger)
            edges = edges.split_by(
                colors,
                *np.where(in_order, [low_color, high_color], [high_color, low_color]),
            )
            forward = Parcel(0, 0, True, lows, sizes[list_slice], high).split_by(
                colors, high_color
            )
            yield _parcels_to_batch({}, [*edges, *forward])


def relay(batches: Batches, by: Sequence[str], shades: int, level: int) -> Batches:
    """Merge sorted parcels from upstream tasks and split them for the next shuffle level."""
    for graph_key, parcel in _merged(batches, by, SPLIT_BATCH_IDS, SPLIT_BATCH_IDS):
        yield _parcels_to_batch(graph_key, list(parcel.split(shades, level)))


def count_pieces(batches: Batches, by: Sequence[str]) -> Batches:
    """Aggregate sorted parcels to partial ``(by..., left_color, right_color, edges, triangles)``."""
    for graph_key, parcel, closed_wedges in _find_closed_wedges(batches, by):
        stats = {
            "left_color": pa.scalar(parcel.left_color, pa.int32()),
            "right_color": pa.scalar(parcel.right_color, pa.int32()),
            "edges": 0 if parcel.is_lists else len(parcel.lefts),
            "triangles": sum(len(left) for left, _ in closed_wedges),
        }
        yield pa.record_batch(_constant_columns(graph_key | stats, 1))


def list_pieces(batches: Batches, by: Sequence[str]) -> Batches:
    """Yield the triangles ``(by..., low, one, other)`` in sorted parcels. ``low`` ranks lowest."""
    for graph_key, parcel, closed_wedges in _find_closed_wedges(batches, by):
        lows = np.repeat(parcel.lows, parcel.left_sizes)
        right_ids = (
            parcel.lefts if parcel.left_color == parcel.right_color else parcel.rights
        )
        for left, right in closed_wedges:
            vertices = {
                "low": lows[left],
                "one": parcel.lefts[left],
                "other": right_ids[right],
            }
            vertices = {name: ids.astype(np.int64) for name, ids in vertices.items()}
            yield pa.record_batch(_constant_columns(graph_key, len(left)) | vertices)


def _find_closed_wedges(
    batches: Batches, by: Sequence[str]
) -> Iterator[tuple[GraphKey, Parcel, Iterable]]:
    """Index each piece's edges, then stream its adjacency lists and yield the closed wedges."""
    indexed_piece = None
    for graph_key, parcel in _merged(batches, by, np.inf, CLOSING_BATCH_IDS):
        piece = (graph_key, parcel.left_color, parcel.right_color)
        closed_wedges = ()
        if not parcel.is_lists:
            # Release the previous piece's edges before indexing the next ones.
            indexed_piece = piece
            encoder = CompactIdEncoder(parcel.lefts, parcel.rights)
            edges = None
            edges = EdgeSet(encoder.encode(parcel.lefts), encoder.encode(parcel.rights))
        elif piece == indexed_piece:
            left_lists = parcel.left_sizes, encoder.encode(parcel.lefts)
            if parcel.left_color == parcel.right_color:
                wedges = Wedges.within(*left_lists)
            else:
                wedges = Wedges.across(
                    *left_lists, parcel.right_sizes, encoder.encode(parcel.rights)
                )
            closed_wedges = edges.closing(wedges)
        yield graph_key, parcel, closed_wedges


def _rebatch_by_vertex(batches: Batches) -> Iterator[pa.Table]:
    """Yield tables of about ``SPLIT_BATCH_IDS`` sorted rows, never splitting a ``vertex``."""
    pending = []
    for table in coalesce_to_tables(batches, SPLIT_BATCH_IDS):
        pending.append(table)
        vertices = table["vertex"].to_numpy()
        if len(table) >= SPLIT_BATCH_IDS and (
            last_start := np.searchsorted(vertices, vertices[-1])
        ):
            yield pa.concat_tables([*pending[:-1], table[:last_start]])
            pending = [table[last_start:]]
    if pending:
        yield pa.concat_tables(pending)


def _split_by_graph(edges: pa.Table, by: Sequence[str]) -> Iterator[tuple]:
    endpoints = edges["vertex"].to_numpy(), edges["neighbor"].to_numpy()
    if not by:
        yield {}, *endpoints
        return
    order = argsort_codes(codes := group_codes(edges, by))
    for rows in np.split(order, run_offsets(codes.take(order))[1:-1]):
        yield {name: edges[name][rows[0]] for name in by}, *(
            ids.take(rows) for ids in endpoints
        )


def _constant_columns(values: dict, num_rows: int) -> dict[str, pa.Array]:
    return {name: pa.repeat(value, num_rows) for name, value in values.items()}


def _parcels_to_batch(graph_key: GraphKey, parcels: list[Parcel]) -> pa.RecordBatch:
    def to_list_array(values: Sequence[np.ndarray], dtype: type) -> pa.Array:
        offsets = sizes_to_offsets([len(arr) for arr in values])
        return pa.ListArray.from_arrays(offsets, np.concatenate(values, dtype=dtype))

    fields = Parcel(*zip(*parcels))
    ids = [
        downcast_ids(np.concatenate(sides))
        for sides in zip(fields.lefts, fields.rights)
    ]
    columns = {
        "left_color": pa.array(fields.left_color, pa.int32()),
        "right_color": pa.array(fields.right_color, pa.int32()),
        "is_lists": pa.array(fields.is_lists),
        "lows": to_list_array(fields.lows, np.int64),
        "left_sizes": to_list_array(fields.left_sizes, np.int32),
        "right_sizes": to_list_array(fields.right_sizes, np.int32),
        "ids": to_list_array(
            [arr if arr.dtype == np.int32 else EMPTY_IDS for arr in ids], np.int32
        ),
        "wide_ids": to_list_array(
            [arr if arr.dtype == np.int64 else EMPTY_IDS for arr in ids], np.int64
        ),
    }
    return pa.record_batch(_constant_columns(graph_key, len(parcels)) | columns)


def _parcels_from_batches(
    batches: Batches, by: Sequence[str]
) -> Iterator[tuple[tuple, tuple]]:
    """Deserialize each row into its graph and routing key, and the remaining parcel fields."""
    for batch in batches:
        for row in batch.to_struct_array():
            routing_key = [row[name].as_py() for name in ROUTING_COLUMNS]
            lows, left_sizes, right_sizes, *ids = (
                row[name].values.to_numpy()
                for name in ("lows", "left_sizes", "right_sizes", "ids", "wide_ids")
            )
            ids = max(ids, key=len)
            lefts, rights = np.split(ids, [left_sizes.sum() or len(ids) // 2])
            graph_key = {name: row[name] for name in by}
            yield (graph_key, *routing_key), (
                lows,
                left_sizes,
                lefts,
                right_sizes,
                rights,
            )


def _merged(
    batches: Batches, by: Sequence[str], target_edge_ids: float, target_list_ids: int
) -> Iterator[tuple[GraphKey, Parcel]]:
    """Coalesce sorted parcels with the same key until they reach the target number of IDs."""
    for (graph_key, *colors, is_lists), rows in groupby(
        _parcels_from_batches(batches, by), itemgetter(0)
    ):
        for payload in coalesce_arrays(
            map(itemgetter(1), rows), target_list_ids if is_lists else target_edge_ids
        ):
            yield graph_key, Parcel(*colors, is_lists, *payload)
