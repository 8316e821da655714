"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. The corpus is split into shards, and each shard's
suffix array and longest common prefix (LCP) array identify the duplicate windows within it.

Merging full suffix arrays would shuffle a window's worth of bytes for every byte of text, so only
*anchored* suffixes are merged. A window's anchor is its minimizer: the substring of
``ANCHOR_BYTES`` with the lowest hash. Equal windows have equal anchors at equal offsets, and
adjacent windows usually share one. An anchor that is unique in the corpus cannot be part of a
duplicate. The suffixes of all other anchors are emitted as sorted runs, partitioned by anchor, and
merged by binary search. Hashes only group the candidates; every match is verified on the bytes.

An anchor within a very common line becomes a hot key. To handle this skew, its windows are grouped
by their offset from the anchor. The windows of a group share a longer substring, which becomes
their new anchor. This repeats until every anchor is rare enough for a single final merge.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    mix_bits,
)
from tritally.llm import suffix_arrays
from tritally.llm.batches import (
    Batches,
    chunks,
    flatten_strings,
    split_bytes,
    rebatch_by_key,
)
from tritally.llm.frames import document_key, salted_join_groups, text_or_empty
from tritally.operators.aggregation import union_by_name
from tritally.settings import TILE_ROWS
from tritally.sources.scratch import materialize, result_only

ANCHOR_BYTES = 32

# Number of groups that a skewed anchor's windows are split into per refinement pass.
REFINEMENT = 4

# Half-open byte ranges ``[start, stop)``.
SPANS = "array<struct<start: int, stop: int>>"
# The suffix at position ``at`` anchors the windows starting ``near`` to ``far`` bytes before it.
ANCHORS = "array<struct<anchor: bigint, rank: int, at: int, near: int, far: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    shard_bytes: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross documents. Returns ``(id, n_bytes, spans, kept)`` for every row, where
    ``spans`` holds the maximal removed byte ranges in order and ``kept`` holds the remaining bytes,
    which may begin or end mid-character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. A text
    longer than ``shard_bytes`` is split across overlapping shards. Null is a valid id. Duplicate
    rows count as separate occurrences of their text and are all returned. Other columns are
    ignored, and empty input returns no rows.
    """
    if not ANCHOR_BYTES <= min_bytes <= shard_bytes <= suffix_arrays.MAX_BYTES // 3:
        max_shard_bytes = suffix_arrays.MAX_BYTES // 3
        raise ValueError(
            f"need {ANCHOR_BYTES} <= min_bytes <= shard_bytes <= {max_shard_bytes}"
        )
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    doc_ddl = texts.select("doc").schema.toDDL()
    index_fn = partial(_index_shards, window=min_bytes, size=shard_bytes)
    with result_only(docs.sparkSession) as keep_result:
        schema = f"{doc_ddl}, shard int, spans {SPANS}, anchors {ANCHORS}"
        indexed = materialize(texts.mapInArrow(index_fn, schema))
        spans = keep_result(
            indexed.select("doc", F.inline("spans"))
            .union(_find_cross_shard_duplicates(texts, indexed, min_bytes))
            .groupBy("doc")
            .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        )
    return (
        texts.join(spans.hint("merge"), "doc", "left")
        .mapInArrow(
            _remove_spans, f"{doc_ddl}, n_bytes bigint, spans {SPANS}, kept binary"
        )
        .select(F.col("doc.id").alias(id_column), "n_bytes", "spans", "kept")
    )


def _find_cross_shard_duplicates(
    texts: DataFrame, indexed: DataFrame, window: int
) -> DataFrame:
    """Return ``(doc, start, stop)`` spans covering the anchored windows that have a duplicate."""
    anchors = indexed.select("doc", "shard", F.inline("anchors"))
    counts = _shared(anchors, "anchor")
    suffixes = _attach_window_bytes(
        salted_join_groups(anchors, counts, ["anchor"], "count"), texts, window
    )
    is_skewed = F.col("count") > TILE_ROWS.of(texts.sparkSession)
    width = REFINEMENT ** math.ceil(math.log(window - ANCHOR_BYTES + 2, REFINEMENT))
    unskewed_dfs, span_dfs = [], []
    while width > 1 and not counts.filter(is_skewed).isEmpty():
        suffixes = materialize(suffixes)
        width = width // REFINEMENT
        unskewed_dfs.append(suffixes.filter(~is_skewed))
        refined, duplicates = _deduplicate_suffixes(
            _refine_anchors(suffixes.filter(is_skewed), window, width)
        )
        span_dfs.append(
            duplicates.selectExpr(
                "doc", "at - far AS start", f"at - near + {window} AS stop"
            )
        )
        counts = _shared(refined, "anchor")
        suffixes = salted_join_groups(refined, counts, ["anchor"], "count")
    doc_ddl = texts.select("doc").schema.toDDL()
    return union_by_name(
        [
            _merged(
                union_by_name([*unskewed_dfs, suffixes]).drop("count"), doc_ddl, window
            ),
            *span_dfs,
        ]
    )


def _shared(rows: DataFrame, key: str) -> DataFrame:
    return materialize(rows.groupBy(key).count().filter("count > 1"))


def _attach_window_bytes(
    anchors: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Add a ``text`` column with the bytes covered by each anchor's windows.

    A row duplicated across many shards is fetched once. At most two copies of each of its suffixes
    are emitted, which is enough to detect the duplicate.
    """
    origin = F.struct("shard", "rank")
    suffix_columns = [
        name for name in anchors.columns if name not in ("doc", "shard", "rank")
    ]
    capped_origins = F.array_repeat(
        F.min(origin), F.least(F.count("*"), F.lit(2)).cast("int")
    )
    requests = materialize(
        anchors.groupBy("doc", *suffix_columns)
        .agg(capped_origins.alias("origins"))
        .select("*", F.inline("origins"))
        .groupBy("doc")
        .agg(
            F.collect_list(F.struct("shard", "rank", *suffix_columns)).alias("requests")
        )
    )
    return (
        texts.dropDuplicates(["doc"])
        .join(requests.hint("merge"), "doc")
        .select("doc", "text", F.inline("requests"))
        .withColumn("text", F.expr(f"substring(text, at - far + 1, far + {window})"))
    )


def _refine_anchors(suffixes: DataFrame, window: int, width: int) -> DataFrame:
    """Split windows into groups of ``width`` offsets and re-anchor each on its shared bytes."""
    min_offset = F.col("group") * width
    max_offset = F.least(min_offset + width - 1, F.lit(window - ANCHOR_BYTES))
    near = F.greatest("near", min_offset)
    far = F.least("far", max_offset)

    def slice_around_anchor(before: Column, after: Column) -> Column:
        return F.substring("text", F.col("far") - before + 1, before + after)

    groups = F.expr(
        f"explode(sequence(int(near DIV {width}), int(far DIV {width}))) AS group"
    )
    return suffixes.select("*", groups).select(
        "doc",
        "shard",
        "rank",
        "at",
        F.xxhash64(
            F.lit(width), "group", slice_around_anchor(min_offset, window - max_offset)
        ).alias("anchor"),
        near.alias("near"),
        far.alias("far"),
        slice_around_anchor(far, window - near).alias("text"),
    )


def _deduplicate_suffixes(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the suffixes deduplicated by their windows, and all suffixes that have a duplicate."""
    # Materialize the row ids before use so that a task retry cannot change them mid-read.
    with_ids = materialize(
        suffixes.withColumn("number", F.monotonically_increasing_id())
    )
    dedup_keys = ["anchor", "near", "far", "text"]
    counts = with_ids.groupBy(*dedup_keys).agg(
        F.min("number").alias("first"), F.count("*").alias("twins")
    )
    with_counts = materialize(
        salted_join_groups(
            with_ids,
            materialize(counts.filter("twins > 1")),
            dedup_keys,
            "twins",
            "left",
        )
    )
    deduplicated = with_counts.filter("(number > first) IS NOT TRUE").select(
        *suffixes.columns
    )
    return deduplicated, with_counts.filter("twins > 1")


def _merged(suffixes: DataFrame, doc: str, window: int) -> DataFrame:
    return (
        suffixes.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_merge_shards, window=window), f"{doc}, start int, stop int"
        )
    )


def _index_shards(batches: Batches, window: int, size: int) -> Iterator[pa.RecordBatch]:
    """Yield the within-shard duplicate spans and the anchors of each text or text segment."""
    for chunk in chunks(batches, "text", size):
        data, bounds = flatten_strings(chunk["text"])
        # Only the last text in a chunk can extend past the shard size.
        shard_starts = [0, *range(2 * size, len(data) - window + 1, size)]
        for start, stop in zip(shard_starts, [*shard_starts[1:], len(data)]):
            shard = data[start : stop + window - 1]
            if len(shard) >= window:
                rows = slice(len(chunk) - 1 if start else 0, None)
                yield _index_shard(
                    chunk["doc"][rows], shard, bounds[rows] - start, window
                )


def _index_shard(
    docs: pa.Array, data: np.ndarray, bounds: np.ndarray, window: int
) -> pa.RecordBatch:
    """Index one shard. ``bounds`` are text offsets into ``data``; either end may be out of range."""
    words = suffix_arrays.read_uint64_words(data)
    suffix_array = suffix_arrays.build_suffix_array(data, window)
    rank = suffix_arrays.invert_permutation(suffix_array)
    matches_previous = (
        suffix_arrays.compute_lcp_array(words, suffix_array, rank, window) >= window
    )
    within_text = np.ones(len(data), bool)
    for end in np.minimum(bounds[1:], len(data)).tolist():
        within_text[max(end - window + 1, 0) : end] = False
    is_duplicate, is_first_occurrence = _flag_duplicate_windows(
        suffix_array, matches_previous, within_text
    )

    def group_by_text(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.searchsorted(positions, bounds)
        return offsets, positions - bounds[offsets_to_parent_indices(offsets)]

    run_start, run_stop = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    offsets, start = group_by_text(run_start)
    spans = _build_struct_list_array(
        offsets,
        _cast_to_int32(start=start, stop=start + run_stop - run_start + window - 1),
    )
    # One occurrence of each window per shard is enough to find cross-shard duplicates.
    anchor, position, first_window, last_window = _select_anchors(
        words, is_first_occurrence, window
    )
    offsets, text_position = group_by_text(position)
    fields = _cast_to_int32(
        rank=rank[position],
        at=text_position,
        near=position - last_window,
        far=position - first_window,
    )
    anchors = _build_struct_list_array(offsets, {"anchor": anchor, **fields})
    shard_ids = np.full(len(docs), zlib.crc32(data) >> 1, np.int32)
    return pa.record_batch(
        {"doc": docs, "shard": shard_ids, "spans": spans, "anchors": anchors}
    )


def _flag_duplicate_windows(
    suffix_array: np.ndarray, matches_previous: np.ndarray, within_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position masks for duplicate windows and for each window's first occurrence."""
    tied = np.flatnonzero(matches_previous | np.append(matches_previous[1:], False))
    is_valid = within_text[suffix_array[tied]]
    starts = suffix_array[tied][is_valid]
    group_offsets = run_offsets(np.cumsum(~matches_previous[tied])[is_valid])
    is_duplicate = np.zeros(len(suffix_array), bool)
    is_first_occurrence = within_text.copy()
    is_duplicate[starts] = (np.diff(group_offsets) > 1)[
        offsets_to_parent_indices(group_offsets)
    ]
    is_first_occurrence[starts] = False
    is_first_occurrence[np.minimum.reduceat(starts, group_offsets[:-1])] = True
    return is_duplicate, is_first_occurrence


def _cast_to_int32(**columns: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in columns.items()}


def _build_struct_list_array(
    offsets: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _select_anchors(
    words: np.ndarray, wanted: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash and position, and the first and last ``wanted`` window using it."""
    hashes, width = mix_bits(words), 8
    while width < ANCHOR_BYTES:
        hashes = mix_bits(hashes[:-width] * np.uint64(3) + hashes[width:])
        width *= 2
    position_mask = np.uint64(suffix_arrays.MAX_BYTES)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    num_covered = 1
    num_candidates = window - ANCHOR_BYTES + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    runs = run_offsets(minimizers, wanted[: len(minimizers)])
    is_selected = wanted[runs[:-1]]
    first_window = runs[:-1][is_selected]
    last_window = runs[1:][is_selected] - 1
    positions = (minimizers[first_window] & position_mask).astype(np.int64)
    return hashes[positions].view(np.int64), positions, first_window, last_window


def _merge_shards(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Merge the shards' sorted runs of anchored suffixes and yield the spans of duplicate windows.

    Two windows that start ``offset`` bytes before their anchors are equal if their suffixes match
    on the first ``window - offset`` bytes and the preceding ``offset`` bytes also match.
    """
    for batch in rebatch_by_key(batches, "anchor"):
        batch = batch.sort_by([("shard", "ascending"), ("rank", "ascending")])
        data, bounds = flatten_strings(batch["text"])
        contexts = sliding_window_view(np.pad(data, window), window)
        near = batch["near"].to_numpy()
        far = batch["far"].to_numpy()
        anchor_starts = bounds[:-1] + far
        right_context = contexts[anchor_starts + window] * (
            np.arange(window) < (bounds[1:] - anchor_starts)[:, None]
        )
        left_context = contexts[anchor_starts][:, ::-1] * (
            np.arange(window) < far[:, None]
        )

        right_order = suffix_arrays.merge_sorted_runs(right_context)
        right_lcp = suffix_arrays.compute_adjacent_lcp(right_context[right_order])
        left_context = left_context[right_order]
        near = near[right_order]
        far = far[right_order]
        left_order = np.argsort(suffix_arrays.to_byte_strings(left_context))
        left_lcp = suffix_arrays.compute_adjacent_lcp(left_context[left_order])
        near, far = near[left_order], far[left_order]

        is_duplicate = np.zeros((window, len(batch)), bool)
        for offset in range(far.max() + 1):
            in_range = (near <= offset) & (offset <= far)
            keys = np.sort((np.cumsum(left_lcp < offset) << 32 | left_order)[in_range])
            ranks = keys & 0xFFFFFFFF
            group_ids = keys - ranks + np.cumsum(right_lcp < window - offset)[ranks]
            is_match = group_ids[1:] == group_ids[:-1]
            is_duplicate[offset, ranks[1:][is_match]] = is_duplicate[
                offset, ranks[:-1][is_match]
            ] = True

        edge_ranks, edge_offsets = np.nonzero(
            np.diff(is_duplicate.T, prepend=False, append=False)
        )
        row_indices = right_order[edge_ranks[::2]]
        positions = batch["at"].to_numpy()[row_indices]
        spans = _cast_to_int32(
            start=positions - edge_offsets[1::2] + 1,
            stop=positions - edge_offsets[::2] + window,
        )
        yield pa.record_batch({"doc": batch["doc"].take(row_indices), **spans})


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    for chunk in chunks(batches, "text"):
        data, bounds = flatten_strings(chunk["text"])
        span_counts = pc.list_value_length(chunk["spans"]).fill_null(0).to_numpy()
        # Pad each text by one position so that spans of adjacent texts are never merged.
        padded_bounds = bounds + np.arange(len(bounds))
        spans, base_offsets = chunk["spans"].flatten(), np.repeat(
            padded_bounds[:-1], span_counts
        )
        start, stop = (
            np.sort(spans.field(name).to_numpy() + base_offsets)
            for name in ("start", "stop")
        )
        has_gap = np.ones(len(start) + 1, bool)
        has_gap[1:-1] = start[1:] > stop[:-1]
        start = start[has_gap[:-1]]
        stop = stop[has_gap[1:]]
        offsets = np.searchsorted(start, padded_bounds)
        row_indices = offsets_to_parent_indices(offsets)

        edges = np.column_stack([start - row_indices, stop - row_indices]).ravel()
        segment_lengths = np.diff(edges, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        retained_bounds = bounds - sizes_to_offsets(stop - start)[offsets]
        spans = _cast_to_int32(
            start=start - padded_bounds[row_indices],
            stop=stop - padded_bounds[row_indices],
        )
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_bytes": np.diff(bounds),
                "spans": _build_struct_list_array(offsets, spans),
                "kept": split_bytes(retained_bytes, retained_bounds),
            }
        )
