"""Task-local h-index iteration over one *piece*, a size-bounded partition of the elements.

A piece assigns a *slot* (local index) to every element in its cells. Local elements come first,
then remote ones ordered by home (owning) piece and by key. Any two pieces both store the cells that
span them, so an update is addressed by its position among their shared elements and needs no key.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tritally.functions.arrays import (
    sizes_to_offsets,
    dense_codes,
    argsort_codes,
    pack_pairs,
    ranges,
    run_offsets,
    sorted_distinct,
    unpack_pairs,
)

Members = Sequence[Sequence[str]]

# Each row holds one of: updates from ``sender`` to ``piece``, a piece's ``saved`` checkpoint, or
# the ``count`` of the sender's memberships in cells with the same ``level`` and the same hubs.
REPORT_SCHEMA = pa.schema(
    dict.fromkeys(["piece", "sender", "one", "other", "level"], pa.int32())
    | dict.fromkeys(["gaps", "values"], pa.list_(pa.int32()))
    | {"count": pa.int64(), "saved": pa.binary()}
)


class Piece(NamedTuple):
    """The immutable structure of a piece.

    Attributes:
        bounds: start offset of each local element's cells in ``mates``.
        mates: slots of the other members of those cells, with one row per additional member.
        homes: home pieces of the remote elements, ascending. Hub ``n`` has home ``-1 - n``.
        home_starts: first slot of each home.
        receivers: the other pieces that reference local elements.
        shared: slots of those elements, grouped by receiver.
        shared_bounds: start offset of each receiver in ``shared``.
    """

    bounds: np.ndarray
    mates: np.ndarray
    homes: np.ndarray
    home_starts: np.ndarray
    receivers: np.ndarray
    shared: np.ndarray
    shared_bounds: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> "Piece":
        piece = cls(*(_decode_array(row, name) for name in cls._fields))
        return piece._replace(mates=piece.mates.reshape(-1, piece.bounds[-1]))

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    @property
    def giants(self) -> np.ndarray:
        """IDs of the hubs in this piece. Their slots directly follow the local elements."""
        return -1 - self.homes[self.homes < 0]

    def cells_with(self, slot_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the local element and neighbors of each cell with a neighbor in ``slot_mask``."""
        rows = np.flatnonzero(slot_mask[self.mates].any(axis=0)).astype(np.int32)
        return np.searchsorted(self.bounds, rows, "right") - 1, self.mates[:, rows]

    def places_to_tell(self, lowered: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the positions in ``shared`` where a lowered element has a higher-valued neighbor.

        Values only decrease, so it still supports its other neighbors, whose pieces need no update.
        """
        sizes = self.bounds[lowered + 1] - self.bounds[lowered]
        neighbors = self.mates.take(ranges(self.bounds[lowered], sizes), axis=1)
        local = np.broadcast_to(np.repeat(lowered, sizes), neighbors.shape)
        is_higher = (neighbors >= self.size + len(self.giants)) & (
            values[neighbors] > values[local[0]]
        )
        home = self.homes[
            np.searchsorted(self.home_starts, neighbors[is_higher], "right") - 1
        ]
        shared_keys = pack_pairs(
            np.repeat(self.receivers, np.diff(self.shared_bounds)), self.shared
        )
        return np.searchsorted(
            shared_keys, sorted_distinct(pack_pairs(home, local[is_higher]))
        )


PIECE_SCHEMA = "piece int, slots int, " + ", ".join(
    f"{n} binary" for n in (*Piece._fields, "ids")
)


def build_piece(
    batches: Iterable[pa.RecordBatch], members: Members
) -> Iterator[pa.RecordBatch]:
    """Build one ``PIECE_SCHEMA`` row from all cells of a ``piece``, given ``homeN`` per member."""
    if not (batches := list(batches)):
        return
    cells = pa.Table.from_batches(batches)
    piece_id = cells["piece"][0].as_py()
    ids, codes = _index_elements(cells, members)
    home = np.empty(ids.shape[1], np.int32)
    for i, member_codes in enumerate(codes):
        home[member_codes] = cells[f"home{i}"].to_numpy()
    num_local = np.count_nonzero(home == piece_id)
    order = argsort_codes(np.where(home == piece_id, 0, home - home.min() + 1))
    slots = np.empty(len(order), np.int32)
    slots[order] = np.arange(len(order))
    codes, home = slots[codes], home.take(order)

    rotations = (np.roll(codes, -i, axis=0) for i in range(len(members)))
    memberships = np.hstack(
        [rotated[:, rotated[0] < num_local] for rotated in rotations]
    )
    local, rows = unpack_pairs(
        np.sort(pack_pairs(memberships[0], np.arange(memberships.shape[1])))
    )
    neighbors = memberships[1:].take(rows, axis=1)
    is_remote = ((home >= 0) & (home != piece_id))[neighbors]
    shared_keys = pack_pairs(
        home[neighbors[is_remote]], np.broadcast_to(local, neighbors.shape)[is_remote]
    )
    receivers, shared = unpack_pairs(sorted_distinct(shared_keys))
    starts = run_offsets(home)[1:-1]
    offsets = run_offsets(receivers)
    piece = Piece(
        run_offsets(local),
        neighbors,
        home[starts],
        starts,
        receivers[offsets[:-1]],
        shared,
        offsets,
    )
    row = {"piece": np.int32([piece_id]), "slots": np.int32([len(home)])}
    row |= {
        name: [array.astype(np.int32).tobytes()]
        for name, array in piece._asdict().items()
    }
    yield pa.record_batch(row | {"ids": [ids[:, order[:num_local]].tobytes()]})


def _index_elements(cells: pa.Table, members: Members) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys (one or two vertices) and each member's index into them."""
    columns = sorted({name for member in members for name in member})
    ids, codes = dense_codes(cells, *columns)
    codes = dict(zip(columns, codes))
    if len(members[0]) == 1:
        return ids[None], np.stack([codes[name] for (name,) in members])
    keys = np.concatenate([pack_pairs(codes[src], codes[dst]) for src, dst in members])
    codes, keys = pd.factorize(keys, sort=True)
    return ids.take(unpack_pairs(keys)), codes.astype(np.int32).reshape(
        len(members), -1
    )


def advance_piece(
    row: pa.Table,
    news: pa.Table,
    giant_values: np.ndarray,
    limits: tuple[int, int],
    is_first: bool,
    save: bool,
) -> pa.Table:
    """Apply incoming updates, iterate to local convergence, and return ``REPORT_SCHEMA`` rows.

    With ``save``, the piece checkpoints its values. Otherwise it sends itself the values that
    changed since the last checkpoint.
    """
    piece = Piece.of(row)
    piece_id = row["piece"][0].as_py()
    is_from_self = pc.field("sender") == piece_id
    checkpoint = _load_values(row, limits[1])
    previous = _apply_deltas(checkpoint, news.filter(is_from_self), 0)
    news = news.filter(~is_from_self)
    starts = piece.home_starts[np.searchsorted(piece.homes, news["sender"].to_numpy())]
    values = _apply_deltas(previous, news, starts)
    values[piece.size :][: len(piece.giants)] = giant_values[piece.giants]
    if is_first:
        pending = np.arange(piece.size)
        values[pending] = np.diff(piece.bounds).clip(*limits)
    else:
        local, neighbors = piece.cells_with(values < previous)
        pending = sorted_distinct(local[values[neighbors].min(axis=0) < values[local]])
    _lower_until_converged(piece, values, pending, limits[0])

    positions = piece.places_to_tell(
        np.flatnonzero((values < previous)[: piece.size]), values
    )
    updates = values[piece.shared[positions]]
    reports = [_encode_deltas(piece.receivers, piece.shared_bounds, positions, updates)]
    if save:
        # Byte-shuffle the values so the high bytes of small values compress to almost nothing.
        byte_planes = values.view(np.uint8).reshape(-1, 4).T
        reports.append(
            pa.table({"piece": [piece_id], "saved": [byte_planes.tobytes()]})
        )
    else:
        positions = np.flatnonzero(values < checkpoint)
        reports.append(
            _encode_deltas(
                [piece_id], np.array([0, len(values)]), positions, values[positions]
            )
        )
    if piece.giants.size:
        reports.append(_count_hub_cells(piece, values))
    report = pa.concat_tables(
        [REPORT_SCHEMA.empty_table(), *reports], promote_options="permissive"
    )
    return report.set_column(1, "sender", pa.repeat(piece_id, len(report))).cast(
        REPORT_SCHEMA
    )


def final_values(
    row: pa.Table, news: pa.Table, keys: Sequence[str], cap: int
) -> pa.Table:
    """Return ``(keys..., value, backing)`` for the local elements.

    ``news`` must no longer contain updates from other pieces.
    """
    piece = Piece.of(row)
    values = _apply_deltas(_load_values(row, cap), news, 0)
    local_values = values[: piece.size]
    is_supporting = values[piece.mates].min(axis=0) >= np.repeat(
        local_values, np.diff(piece.bounds)
    )
    support = np.add.reduceat(is_supporting, piece.bounds[:-1], dtype=np.int64)
    ids = _decode_array(row, "ids", np.int64).reshape(len(keys), -1)
    return pa.table([*ids, local_values, support], [*keys, "value", "backing"])


def _decode_array(row: pa.Table, column: str, dtype: type = np.int32) -> np.ndarray:
    return np.frombuffer(row[column][0].as_buffer(), dtype)


def _load_values(row: pa.Table, cap: int) -> np.ndarray:
    if "saved" in row.column_names:
        return (
            _decode_array(row, "saved", np.uint8)
            .reshape(4, -1)
            .T.ravel()
            .view(np.int32)
        )
    return np.full(row["slots"][0].as_py(), cap, np.int32)


def _encode_deltas(
    receivers: Sequence[int],
    bounds: np.ndarray,
    positions: np.ndarray,
    values: np.ndarray,
) -> pa.Table:
    """Build a row per receiver with updates, delta-encoding the sorted positions to compress well."""
    offsets = np.searchsorted(positions, bounds)
    non_empty = np.flatnonzero(np.diff(offsets))
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[non_empty]] = positions[offsets[non_empty]] - bounds[non_empty]
    lists = (
        pa.ListArray.from_arrays(offsets, arr.astype(np.int32))
        for arr in (gaps, values)
    )
    names = ["piece", "count", "gaps", "values"]
    return pa.table([receivers, np.diff(offsets), *lists], names).take(non_empty)


def _apply_deltas(
    values: np.ndarray, deltas: pa.Table, starts: np.ndarray | int
) -> np.ndarray:
    """Return an updated copy of ``values``. Each row's positions are offset by its ``starts``."""
    values = values.copy()
    sizes = deltas["count"].to_numpy()
    gap_sums = sizes_to_offsets(pc.list_flatten(deltas["gaps"]).to_numpy())
    slots = gap_sums[1:] + np.repeat(
        starts - gap_sums[sizes_to_offsets(sizes)[:-1]], sizes
    )
    values[slots] = pc.list_flatten(deltas["values"]).to_numpy()
    return values


def _lower_until_converged(
    piece: Piece, values: np.ndarray, pending: np.ndarray, floor: int
) -> None:
    """Lower local values in place to their h-index until convergence, but not below ``floor``."""
    # Rescan an element's cells only after it loses more supporting cells than its surplus.
    surplus = np.zeros(piece.size, np.int64)
    while pending.size:
        sizes = piece.bounds[pending + 1] - piece.bounds[pending]
        neighbors = piece.mates.take(ranges(piece.bounds[pending], sizes), axis=1)
        level = np.minimum(
            values.take(neighbors).min(axis=0), np.repeat(values[pending], sizes)
        )
        new_values, surplus[pending] = _h_index(level, sizes)
        values[pending] = np.maximum(new_values, floor)
        # A cell whose level dropped no longer supports members that were at its previous level.
        new_values = np.repeat(values[pending], sizes)
        lowered = np.flatnonzero(level > new_values)
        neighbor_values = values.take(neighbors := neighbors.take(lowered, axis=1))
        affected = neighbors[
            (neighbor_values <= level[lowered])
            & (neighbor_values > new_values[lowered])
            & (neighbors < piece.size)
        ]
        np.subtract.at(surplus, affected, 1)
        pending = sorted_distinct(affected[surplus[affected] < 0])


def _h_index(level: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's h-index and surplus.

    The h-index is the largest ``k`` such that at least ``k`` cells have level ``k`` or higher. The
    surplus is the number of such cells beyond ``k``.
    """
    offsets = sizes_to_offsets(sizes)
    # Each element gets one histogram bin per level, from its cell count down to 0.
    zero_bin = offsets[1:] + np.arange(len(sizes))
    bins = np.repeat(zero_bin, sizes) - np.minimum(level, np.repeat(sizes, sizes))
    surplus = np.cumsum(np.bincount(bins, minlength=zero_bin[-1] + 1) + 1)
    surplus -= np.repeat(offsets[:-1] + zero_bin + 1, sizes + 1)
    h_index = np.add.reduceat(surplus >= 0, zero_bin - sizes, dtype=np.int32) - 1
    return h_index, surplus[zero_bin - h_index]


def _count_hub_cells(piece: Piece, values: np.ndarray) -> pa.Table:
    """Count hub cells as ``(one, other, level, count)``, taking the level from non-hub members."""
    hub_by_slot = np.full(len(values), -1, np.int32)
    hub_by_slot[piece.size :][: len(piece.giants)] = piece.giants
    local, neighbors = piece.cells_with(hub_by_slot >= 0)
    hubs = hub_by_slot[neighbors]
    level = np.minimum(
        values[np.where(hubs < 0, neighbors, local)].min(axis=0), values[local]
    )
    max_hub = hubs.max(axis=0)
    min_hub = np.where(hubs < 0, max_hub, hubs).min(axis=0)
    cells = pa.table({"one": max_hub, "other": min_hub, "level": level})
    counts = cells.group_by(cells.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "count"})
