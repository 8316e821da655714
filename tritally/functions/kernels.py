"""Small array routines that work through bounded pieces of iterative jobs inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tritally.functions.arrays import (
    sizes_to_offsets,
    dense_codes,
    coalesce_arrays,
    pack_pairs,
    ranges,
    run_offsets,
    unpack_pairs,
)

LINK_COLUMNS = ("src", "dst", "src_draw", "dst_draw")
REPRESENTATIVES_PER_BATCH = 1 << 16


def component_roots(ends: np.ndarray, size: int) -> np.ndarray:
    """The smallest index in the component of each of ``size`` indexes; ``ends`` has two rows."""
    root = np.arange(size, dtype=np.int32)
    while ends.size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(root, above := root[root]):
            root = above
        ends = root[ends]
        ends = ends[:, ends[0] != ends[1]]
    return root


def pick_in_pieces(
    links: Iterable[pa.RecordBatch], piece_rows: int
) -> Iterator[pa.RecordBatch]:
    """``(vertex, label, draw)``: the lowest draw that each vertex reaches within a piece of links.

    A link is ``(src, dst, src_draw, dst_draw)``, and a piece is about ``piece_rows`` of them.
    """
    # Copies let each batch go at once; Arrow's allocator would keep a whole piece's worth.
    copies = (
        [batch[name].to_numpy().copy() for name in LINK_COLUMNS] for batch in links
    )
    for piece in coalesce_arrays(copies, piece_rows):
        yield from _select_representatives(*_numbered(piece))


def _numbered(piece: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, their draws, and the links as indexes. Takes the columns out of ``piece``."""
    ids, ends = dense_codes(
        pa.table({"src": piece.pop(0), "dst": piece.pop(0)}), "src", "dst"
    )
    draws = np.empty(len(ids), np.int64)
    for end in ends:
        draws[end] = piece.pop(0)
    return ids, draws, ends


def _select_representatives(
    ids: np.ndarray, draws: np.ndarray, ends: np.ndarray
) -> Iterator[pa.RecordBatch]:
    roots = component_roots(ends, len(ids))
    lowest = draws.copy()
    winner = np.empty(len(ids), np.int32)
    np.minimum.at(lowest, roots, draws)
    winners = np.flatnonzero(draws == lowest[roots])
    winner[roots[winners]] = winners
    for first in range(0, len(ids), REPRESENTATIVES_PER_BATCH):
        some = slice(first, first + REPRESENTATIVES_PER_BATCH)
        picks = winner[roots[some]]
        yield pa.record_batch(
            {"vertex": ids[some], "label": ids[picks], "draw": draws[picks]}
        )


def merge_zones(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """``(vertex, label)``: the outcome of ``zone_labels`` for links that fit one piece.

    A link is ``(src, dst, strength, src_weight, dst_weight)``.
    """
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    ids, ends = dense_codes(links, "src", "dst")
    strength = links["strength"].to_numpy()
    weight = np.empty(len(ids))
    weight[ends] = [links["src_weight"].to_numpy(), links["dst_weight"].to_numpy()]
    zone = np.arange(len(ids))
    draws = np.random.default_rng(0)
    while ends.size:
        size = len(weight)
        pick = draws.permutation(size)
        preference = (np.log(strength) / np.log(3)).astype(int) * size + pick[ends].max(
            axis=0
        )
        for end in ends:
            np.maximum.at(pick, end, preference)
        pick %= size
        total = np.bincount(pick, weight)[pick]
        merged, _ = pd.factorize(np.where(total <= limit, pick, size + np.arange(size)))
        growing = (total <= limit / 2)[ends].all(axis=0)
        zone = merged[zone]
        weight = np.bincount(merged, weight)
        ends = merged[ends]
        growing &= ends[0] != ends[1]
        link, pairs = pd.factorize(
            pack_pairs(ends.min(axis=0), ends.max(axis=0))[growing]
        )
        strength = np.bincount(link, strength[growing])
        ends = np.stack(unpack_pairs(pairs))
    labels = np.empty(len(weight), np.int64)
    labels[zone] = ids
    yield pa.record_batch({"vertex": ids, "label": labels[zone]})


def settle_piece(
    batches: Iterable[pa.RecordBatch], members: Sequence[str], floor: int
) -> Iterator[pa.RecordBatch]:
    """Lower values, but not below ``floor``, until each is backed by as many cells that high.

    The batches hold every cell of a piece's elements: the id and ``_value`` of each member, the
    cell's ``level`` so far, and the ``count`` of such cells. A member outside the piece appears as
    a repeat of one inside. Yields ``(id, value)`` for the elements that changed.
    """
    if not (batches := list(batches)):
        return
    cells = pa.Table.from_batches(batches)
    ids, codes = dense_codes(cells, *members)
    value = np.zeros(len(ids), np.int32)
    memberships = []
    for place, (code, member) in enumerate(zip(codes, members)):
        value[code] = cells[f"{member}_value"].to_numpy()
        rows = np.flatnonzero((codes[:place] != code).all(axis=0))
        # Sorting one integer that packs two is several times faster than sorting by two keys.
        memberships.append(code[rows].astype(np.int64) << 32 | rows)
    memberships = np.sort(np.concatenate(memberships))
    cell_of = memberships & 0xFFFFFFFF
    first_cell = run_offsets(memberships >> 32)
    cell_members = np.ascontiguousarray(codes.T).take(cell_of, axis=0)
    ceiling, weight = (
        cells[name].to_numpy().take(cell_of) for name in ("level", "count")
    )

    initial = value.copy()
    pending = np.arange(len(ids))
    while pending.size:
        sizes = first_cell[pending + 1] - first_cell[pending]
        rows = ranges(first_cell[pending], sizes)
        mates = cell_members.take(rows, axis=0)
        level = np.minimum.reduce([ceiling.take(rows), *value.take(mates).T])
        value[pending] = backed = _bisect_h_index(
            level, weight.take(rows), sizes, floor, value[pending]
        )
        # A cell that sank has stopped backing those members that stood at its former level.
        backed = np.repeat(backed, sizes)
        sunk = np.flatnonzero(level > backed)
        mates, standing = mates[sunk], value.take(mates[sunk])
        shaken = np.sort(
            mates[(standing <= level[sunk, None]) & (standing > backed[sunk, None])]
        )
        pending = shaken[run_offsets(shaken)[:-1]]
    changed = value < initial
    yield pa.record_batch({"id": ids[changed], "value": value[changed]})


def _bisect_h_index(
    level: np.ndarray,
    weight: np.ndarray,
    sizes: np.ndarray,
    floor: int,
    value: np.ndarray,
) -> np.ndarray:
    """Bisect for each element's largest ``k`` with ``k`` cells of level ``k`` or more."""
    low = np.full_like(value, floor)
    high = value
    starts = sizes_to_offsets(sizes)[:-1]
    while (low < high).any():
        middle = high - (high - low) // 2
        enough = (
            np.add.reduceat(weight * (level >= np.repeat(middle, sizes)), starts)
            >= middle
        )
        low = np.where(enough, middle, low)
        high = np.where(enough, high, np.maximum(middle - 1, low))
    return low
