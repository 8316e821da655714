"""Pack edges into a few wide rows to reduce shuffle overhead.

Spark's per-row shuffle overhead is high for rows as small as an edge. A *bundle* holds many edges
of one graph, so the graph key is sent once and an edge with 32-bit ids takes 8 bytes. All
operations are vectorized across bundles, so small graphs add no per-graph Python overhead.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tritally.functions.arrays import (
    sizes_to_offsets,
    group_codes,
    argsort_codes,
    coalesce_to_tables,
)

# Endpoints are interleaved: in ``ids`` if both fit in 32 bits, otherwise in ``wide_ids``.
ID_COLUMNS = ("ids", "wide_ids")
BUNDLE_SCHEMA = "ids array<int>, wide_ids array<long>"

# A task flushes its buffer once it holds this many edges.
MAX_BUNDLE_EDGES = 1 << 17


def bundle(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack non-null ``(by..., src, dst)`` rows into ``(by..., ids, wide_ids)`` bundles."""
    for edges in coalesce_to_tables(batches, MAX_BUNDLE_EDGES):
        order = argsort_codes(codes := group_codes(edges, by))
        src, dst = (edges[side].to_numpy().take(order) for side in ("src", "dst"))
        fits_int32 = (src.astype(np.int32) == src) & (dst.astype(np.int32) == dst)
        group_offsets = sizes_to_offsets(np.bincount(codes))
        bundles = edges.select(by).take(order[group_offsets[:-1]])
        for name, dtype, mask in zip(
            ID_COLUMNS, (np.int32, np.int64), (fits_int32, ~fits_int32)
        ):
            ids = np.stack([src[mask], dst[mask]], axis=1, dtype=dtype).ravel()
            list_offsets = 2 * np.searchsorted(np.flatnonzero(mask), group_offsets)
            bundles = bundles.append_column(
                name, pa.ListArray.from_arrays(list_offsets, ids)
            )
        yield from bundles.to_batches()


def bundle_sizes(bundles: pa.Table) -> np.ndarray:
    """Return the number of edges in each bundle."""
    return sum(_edge_counts(bundles[name]) for name in ID_COLUMNS)


def unbundle(bundles: pa.Table, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unpack bundles into unordered ``(label, src, dst)`` arrays, given one label per bundle."""
    edge_labels = np.concatenate(
        [labels.repeat(_edge_counts(bundles[name])) for name in ID_COLUMNS]
    )
    ids = np.concatenate(
        [pc.list_flatten(bundles[name]).to_numpy() for name in ID_COLUMNS]
    )
    return edge_labels, ids[::2], ids[1::2]


def _edge_counts(ids: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(ids).to_numpy() // 2
