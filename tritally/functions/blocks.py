"""Task-side operations on *blocks*: bounded batches of weighted edges, each packed into one row.

A block stores its distinct ``vertices`` once, and its edges index into that list. Per-vertex data
is hash-partitioned into *shards*, so a hub vertex costs one entry per block regardless of degree.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tritally.functions.arrays import (
    dense_codes,
    argsort_codes,
    pack_pairs,
    ranges,
    run_offsets,
    mix_bits,
    coalesce_to_tables,
    unpack_pairs,
)

Arrays = dict[str, np.ndarray]

BLOCK_SCHEMA = (
    "links long, cells long, vertices array<long>, src array<int>, dst array<int>,"
    " strength array<long>, apex array<long>"
)

# Maximum number of edges per zone considered for its next merge. Zones only control partitioning,
# so ignoring the other edges does not affect results.
LINKS_PER_ZONE = 8


def pack(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Pack ``(src, dst)`` or ``(src, dst, apex)`` rows (cells) into blocks of about ``size`` rows.

    Rows with the same endpoints are aggregated into one edge, with the row count as ``strength``.
    """
    for table in coalesce_to_tables(batches, size):
        vertices, endpoints = dense_codes(table, "src", "dst")
        order = np.argsort(edge_keys := pack_pairs(*endpoints))
        offsets = run_offsets(edge_keys.take(order))
        apex = (
            table["apex"].to_numpy().take(order)
            if "apex" in table.column_names
            else order[:0]
        )
        yield from _block(
            vertices, endpoints[:, order[offsets[:-1]]], np.diff(offsets), apex
        ).to_batches()


def _block(
    vertices: np.ndarray, endpoints: np.ndarray, strength: np.ndarray, apex: np.ndarray
) -> pa.Table:
    arrays = dict(
        vertices=vertices,
        src=endpoints[0],
        dst=endpoints[1],
        strength=strength,
        apex=apex,
    )
    row = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table({"links": [len(strength)], "cells": [strength.sum()]} | row)


def flatten_list_columns(rows: pa.Table | pa.RecordBatch) -> Arrays:
    """Flatten each list column into a NumPy array, keyed by column name."""
    names = (field.name for field in rows.schema if pa.types.is_list(field.type))
    return {name: pc.list_flatten(rows[name]).to_numpy() for name in names}


def each_block(
    batches: Iterable[pa.RecordBatch], function: Callable[[Arrays], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Apply ``function`` to each block and yield the resulting batches."""
    for batch in batches:
        for i in range(len(batch)):
            yield from function(flatten_list_columns(batch[i : i + 1])).to_batches()


def to_shards(rows: Arrays, shards: int) -> pa.Table:
    """Hash-partition rows by the vertex in their first column, returning ``(shard, lists...)``."""
    order = argsort_codes(shard_ids := _shard(next(iter(rows.values())), shards))
    offsets = run_offsets(shard_ids := shard_ids.take(order))
    list_columns = (
        pa.ListArray.from_arrays(offsets, array.take(order)) for array in rows.values()
    )
    return pa.table([shard_ids[offsets[:-1]], *list_columns], ["shard", *rows])


def _shard(vertices: np.ndarray, shards: int) -> np.ndarray:
    return (_random_priorities(vertices, 0) % shards).astype(np.int32)


def _random_priorities(vertices: np.ndarray, seed: int) -> np.ndarray:
    mixed = mix_bits(mix_bits(mix_bits(vertices.view(np.uint64)) + np.uint64(seed)))
    return (mixed >> 32).view(np.int64)


def shard_values(
    batches: Iterable[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition ``(vertex, values...)`` rows into shards, about ``size`` rows at a time."""
    for table in coalesce_to_tables(batches, size):
        columns = {name: table[name].to_numpy() for name in table.column_names}
        yield from to_shards(columns, shards).to_batches()


def ask(batches: Iterable[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Yield ``(shard, vertices, block)`` lookup requests for the vertex values of each block."""
    for batch in batches:
        for i, block_id in enumerate(batch["block"]):
            requests = to_shards(flatten_list_columns(batch[i : i + 1]), shards)
            yield from requests.append_column(
                "block", pa.repeat(block_id, len(requests))
            ).to_batches()


def answer(asked: pa.Table, values: pa.Table) -> pa.Table:
    """Look up the requested vertices and return ``(block, shard, known, values...)``.

    ``known`` flags the vertices that were found, and the value lists cover only those.
    """
    requested = asked["vertices"].combine_chunks()
    values = flatten_list_columns(values)
    lookup_idx = pd.Index(values.pop("vertex")).get_indexer(
        requested.flatten().to_numpy()
    )
    matched_idx = np.flatnonzero(lookup_idx >= 0)
    offsets = np.cumsum([0, *pc.list_value_length(requested).to_numpy()])
    list_columns = {
        "known": pa.ListArray.from_arrays(offsets, (lookup_idx >= 0).view(np.int8))
    }
    for name, array in values.items():
        list_columns[name] = pa.ListArray.from_arrays(
            matched_idx.searchsorted(offsets), array[lookup_idx[matched_idx]]
        )
    return pa.table({"block": asked["block"], "shard": asked["shard"]} | list_columns)


def attach_vertex_values(
    block_row: pa.Table, responses: pa.Table, shards: int
) -> Arrays:
    """Add the looked-up vertex values and a ``known`` mask to a block; missing values are 0."""
    block = flatten_list_columns(block_row)
    values = flatten_list_columns(responses.sort_by("shard"))
    order = argsort_codes(_shard(block["vertices"], shards))
    matched_idx = order[values["known"].view(bool)]
    for name, array in (values | {"known": np.ones(len(matched_idx), bool)}).items():
        block[name] = np.zeros(len(order), array.dtype)
        block[name][matched_idx] = array
    return block


def links(block: Arrays) -> pa.Table:
    """Unpack a block into ``(src, dst, strength)`` edges."""
    endpoints = {side: block["vertices"].take(block[side]) for side in ("src", "dst")}
    return pa.table(endpoints | {"strength": block["strength"]})


def cells(block: Arrays, values: Iterable[str] = ()) -> pa.Table:
    """Unpack a block's input rows, adding ``src_<name>`` and ``dst_<name>`` for each value."""
    endpoints = {
        side: np.repeat(block[side], block["strength"]) for side in ("src", "dst")
    }
    columns = {
        side: block["vertices"].take(indices) for side, indices in endpoints.items()
    }
    if "apex" in block:
        columns["apex"] = block["apex"]
    columns |= {
        f"{side}_{name}": block[name].take(endpoints[side])
        for name in values
        for side in endpoints
    }
    return pa.Table.from_batches(pa.table(columns).to_batches(1 << 16))


def end_weights(block: Arrays, at_src: int, at_dst: int, shards: int) -> pa.Table:
    """Compute a block's partial ``weight`` per ``vertex``, partitioned by shard.

    Each input row contributes ``at_src`` to its source and ``at_dst`` to its destination.
    """
    num_vertices = len(block["vertices"])
    src_counts, dst_counts = (
        np.bincount(block[side], block["strength"], num_vertices)
        for side in ("src", "dst")
    )
    weight = (at_src * src_counts + at_dst * dst_counts).astype(np.int64)
    return to_shards({"vertex": block["vertices"], "weight": weight}, shards)


def total_weights(rows: Arrays) -> pa.Table:
    """Sum a shard's partial weights from ``end_weights`` into ``(vertex, weight)``."""
    codes, vertices = pd.factorize(rows["vertex"], sort=True)
    weight = np.bincount(codes, rows["weight"]).astype(np.int64)
    return pa.table({"vertex": vertices, "weight": weight})


def offers(block: Arrays, barred: np.ndarray, seed: int, shards: int) -> pa.Table:
    """Select a block's best candidate ``label`` per ``vertex``, skipping edges at ``barred`` ones.

    Each edge proposes its endpoint with the higher random priority to both endpoints. Strengths are
    compared only by log-scale ``magnitude``, so that many vertices select the same label.
    """
    vertices = block["vertices"]
    endpoints = np.stack([block["src"], block["dst"]])
    is_eligible = ~np.isin(vertices, barred)[endpoints].any(axis=0)
    endpoints = endpoints[:, is_eligible]
    priorities = _random_priorities(vertices, seed)
    label = np.tile(
        vertices[
            np.where(priorities[endpoints[0]] > priorities[endpoints[1]], *endpoints)
        ],
        2,
    )
    magnitude = np.tile(
        (np.log(block["strength"][is_eligible]) / np.log(3)).astype(np.int8), 2
    )
    best_idx = _argmax_by_code(
        endpoints := endpoints.ravel(),
        len(vertices),
        magnitude,
        _random_priorities(label, seed),
    )
    candidates = {
        "vertex": vertices[endpoints[best_idx]],
        "label": label[best_idx],
        "magnitude": magnitude[best_idx],
    }
    return to_shards(candidates, shards)


def picks(rows: Arrays, seed: int) -> pa.Table:
    """Reduce a shard's candidates from ``offers`` to one ``(vertex, label)`` row per vertex."""
    codes, vertices = pd.factorize(rows["vertex"])
    best_idx = _argmax_by_code(
        codes, len(vertices), rows["magnitude"], _random_priorities(rows["label"], seed)
    )
    return pa.table({name: rows[name][best_idx] for name in ("vertex", "label")})


def _argmax_by_code(
    codes: np.ndarray, size: int, magnitude: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Return the index of the highest-magnitude row per code present, breaking ties by priority."""
    scores = pack_pairs(magnitude, priorities)
    max_scores = np.zeros(size, "u8")
    best_idx = np.full(size, -1)
    np.maximum.at(max_scores, codes, scores)
    rows = np.flatnonzero(scores == max_scores[codes])
    best_idx[codes[rows]] = rows
    return best_idx[best_idx >= 0]


def between_labels(block: Arrays, shards: int) -> pa.Table:
    """Contract edges to their endpoints' labels, dropping self-loops and unlabeled endpoints."""
    src, dst = (block["label"].take(block[side]) for side in ("src", "dst"))
    is_cut_edge = (
        block["known"][block["src"]] & block["known"][block["dst"]] & (src != dst)
    )
    rows = {
        "src": src[is_cut_edge],
        "dst": dst[is_cut_edge],
        "strength": block["strength"][is_cut_edge],
    }
    return to_shards(rows, shards)


def strongest(rows: Arrays) -> pa.Table:
    """Sum a shard's edge strengths and pack the top ``LINKS_PER_ZONE`` per ``src`` into a block."""
    ids, endpoints = dense_codes(pa.table(rows), "src", "dst")
    codes, edge_keys = pd.factorize(pack_pairs(*endpoints))
    strength, (src, dst) = np.bincount(codes, rows["strength"]).astype(
        np.int64
    ), unpack_pairs(edge_keys)
    sort_key = (
        0xFFFF - np.minimum(strength, 0xFFFF) << 16
        | _random_priorities(edge_keys, 0) >> 16
    )
    order = np.argsort(pack_pairs(src, sort_key))
    offsets = run_offsets(src.take(order))
    top_idx = order[ranges(offsets[:-1], np.minimum(np.diff(offsets), LINKS_PER_ZONE))]
    top_edges = pa.table({"src": ids[src[top_idx]], "dst": ids[dst[top_idx]]})
    return _block(*dense_codes(top_edges, "src", "dst"), strength[top_idx], ids[:0])
