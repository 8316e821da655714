"""Index arithmetic on flat numpy arrays, for the routines that run inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each stretch of equal keys starts, followed by the number of keys."""
    starts = np.ones(len(keys[0]) + 1, bool)
    starts[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(starts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each position, the number of the item that covers it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ``sizes`` consecutive integers from each of ``starts``, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[slice, slice]]:
    """Consecutive items of about ``limit`` positions together, and those positions."""
    bounds = sizes_to_offsets(sizes)
    cuts = np.searchsorted(bounds[:-1], np.arange(0, bounds[-1], limit))
    for first, stop in pairwise(np.unique([*cuts, len(sizes)])):
        yield slice(first, stop), slice(bounds[first], bounds[stop])


def coalesce_arrays(
    parts: Iterable[Sequence[np.ndarray]], limit: float
) -> Iterator[list[np.ndarray]]:
    """Tuples of arrays, concatenated field by field until a field has ``limit`` values."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        if (size := size + max(map(len, part))) >= limit:
            yield _flush_buffer(held)
            size = 0
    if size:
        yield _flush_buffer(held)


def _flush_buffer(held: list) -> list[np.ndarray]:
    fields = [np.concatenate(field) for field in zip(*held)]
    held.clear()
    return fields


def coalesce_to_tables(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Consecutive batches, joined until they hold so many rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but several times faster on many integers."""
    values = np.sort(values)
    return values.take(run_offsets(values)[:-1])


def argsort_codes(codes: np.ndarray) -> np.ndarray:
    """The stable order of numbers from 0 up; a radix sort if they are small."""
    return np.argsort(
        codes.astype(np.min_scalar_type(codes.max(initial=0))), kind="stable"
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the others, one to one."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def dense_codes(table: pa.Table, *columns: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in some columns, ascending, and each column as a row of indexes into them.

    Sorting takes a fraction of the memory of a hash table.
    """
    chunks = [chunk.to_numpy() for name in columns for chunk in table[name].chunks]
    ids = np.concatenate(chunks) if chunks else np.empty(0, np.int64)
    order = np.argsort(ids).astype(np.int32)
    ids.sort()
    is_new = np.ones(len(ids), bool)
    is_new[1:] = ids[1:] != ids[:-1]
    ids = ids[is_new]
    codes = np.empty(len(order), np.int32)
    codes[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ids, codes.reshape(len(columns), -1)


def group_codes(table: pa.Table, by: Sequence[str]) -> np.ndarray:
    """For each row, the number from 0 up of its combination of values in non-null columns."""
    codes = np.zeros(len(table), np.int32)
    for place, name in enumerate(by):
        own = table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        codes = pd.factorize(codes.astype(np.int64) << 32 | own)[0] if place else own
    return codes


class CompactIdEncoder:
    """32-bit names for 64-bit ids in their unsigned order, so that a pair sorts as one number.

    An id from 0 to below ``2^31`` names itself, and only the others are looked up.
    """

    UNKNOWN = 1 << 31

    def __init__(self, *known: np.ndarray):
        wide = np.concatenate(
            [ids.take(_wide_id_positions(ids)) for ids in known], dtype=np.int64
        )
        self._wide = pd.Index(sorted_distinct(wide.view(np.uint64)).view(np.int64))

    def encode(self, ids: np.ndarray) -> np.ndarray:
        """The names of ids. Those that need a lookup and are not found are all ``UNKNOWN``."""
        names = ids.astype(np.uint32)
        wide = _wide_id_positions(ids)
        if wide.size:
            places = self._wide.get_indexer(ids.take(wide).astype(np.int64))
            names[wide] = places + self.UNKNOWN + 1
        return names

    def decode(self, names: np.ndarray) -> np.ndarray:
        """The ids again, in 32 bits if none was looked up."""
        if self._wide.empty:
            return names.astype(np.int32)
        ids = names.astype(np.int64)
        wide = np.flatnonzero(names > self.UNKNOWN)
        ids[wide] = self._wide.to_numpy().take(ids.take(wide) - self.UNKNOWN - 1)
        return ids


def _wide_id_positions(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(ids.view(f"u{ids.itemsize}") >= CompactIdEncoder.UNKNOWN)


def downcast_ids(ids: np.ndarray) -> np.ndarray:
    """Integers in 32 bits if they all fit."""
    narrow = ids.astype(np.int32, copy=False)
    return narrow if narrow is ids or np.array_equal(narrow, ids) else ids


def pack_pairs(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Two numbers below ``2^32`` as the halves of one unsigned 64-bit number."""
    halves = np.empty((len(upper), 2), "<u4")
    halves[:, 1], halves[:, 0] = upper, lower
    return halves.view("<u8").ravel()


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Views of the upper and the lower halves."""
    halves = pairs.view("<u4")
    return halves[1::2], halves[::2]
