"""Build per-shard suffix arrays and merge sorted suffixes across shards."""

import math

import numpy as np

# Two ranks and a position must fit into one 64-bit sort key.
POSITION_BITS = 21
MAX_BYTES = 2**POSITION_BITS - 1

# Kasai's algorithm is vectorized over lanes of this many consecutive positions.
LANE_BYTES = 16


def read_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of non-empty ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are first sorted by as many leading bytes as fit into a key. Each prefix-doubling pass
    then doubles the sorted depth within the groups that are still tied, skipping sorted suffixes.
    See Larsson and Sadakane, "Faster suffix sorting" (2007).
    """
    size = len(data)
    bits = size.bit_length()
    keys, sorted_depth = _encode_prefix_keys(data, 63 - bits)
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while True:
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & (2**bits - 1)
        keys >>= bits
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if sorted_depth >= depth or not tied.size:
            return suffix_array
        rank[suffixes] = group_ids = (
            np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        )
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_ids.take(tied) << bits | rank.take(
            suffixes + sorted_depth, mode="clip"
        )
        sorted_depth *= 2


def _encode_prefix_keys(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Return each suffix's prefix radix-encoded over the alphabet in use, and the prefix length."""
    digits = np.cumsum(np.bincount(data, minlength=256) > 0)
    base = int(digits[-1]) + 1
    prefix_length = int(bits / math.log2(base))
    symbols = np.concatenate([digits.take(data), np.zeros(prefix_length, np.int64)])
    keys = symbols[: len(data)].copy()
    for offset in range(1, prefix_length):
        keys *= base
        keys += symbols[offset : offset + len(data)]
    return keys, prefix_length


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse of a permutation."""
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order), dtype=order.dtype)
    return rank


def compute_lcp_array(
    words: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, cap: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``cap``.

    In text order the LCP decreases by at most one per position, so each comparison resumes where
    the previous one stopped. See Kasai et al., "Linear-time longest-common-prefix computation in
    suffix arrays" (2001).
    """
    size = len(suffix_array)
    lcp = np.zeros(size, np.int32)
    carried_lcp = np.zeros(-(-size // LANE_BYTES), np.int64)
    for step in range(min(LANE_BYTES, size)):
        positions = np.arange(step, size, LANE_BYTES)
        lane_ranks = rank[step::LANE_BYTES].astype(np.int64)
        predecessors = suffix_array.take(lane_ranks - 1).astype(np.int64)
        limit = np.minimum(size - np.maximum(positions, predecessors), cap) * (
            lane_ranks > 0
        )
        length = np.minimum(carried_lcp[: len(positions)], limit)
        lanes = np.arange(len(positions))
        while lanes.size:
            matched_bytes = length.take(lanes)
            difference = words.take(positions.take(lanes) + matched_bytes)
            difference ^= words.take(predecessors.take(lanes) + matched_bytes)
            matched_bytes += (
                np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
            )
            length[lanes] = matched_bytes
            lanes = lanes.compress(
                (difference == 0) & (matched_bytes < limit.take(lanes))
            )
        lcp[lane_ranks] = length = np.minimum(length, limit)
        # Suffixes tied at the sorted depth may swap order at the next byte; if so, reset the carry.
        in_order = rank.take(predecessors + 1, mode="clip") < rank.take(
            positions + 1, mode="clip"
        )
        carried_lcp = np.maximum(length - 1, 0) * in_order
    return lcp


def to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that compare lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def merge_sorted_runs(suffixes: np.ndarray) -> np.ndarray:
    """Return the row indices that sort a byte matrix made up of sorted runs.

    Adjacent runs are merged pairwise, using binary search to find each row's insertion point. Rows
    are prefixed with their pair index so that a single search handles all pairs.
    """
    strings = to_byte_strings(suffixes)
    run_ids = np.concatenate([[0], np.cumsum(strings[1:] < strings[:-1])])
    tagged = np.empty(len(strings), [("pair", ">u4"), ("suffix", strings.dtype)])
    tagged["suffix"] = strings
    keys = tagged.view(f"S{tagged.itemsize}")
    order = np.arange(len(strings))
    while run_ids[-1]:
        left = order[run_ids % 2 == 0]
        right = order[run_ids % 2 == 1]
        tagged["pair"] = run_ids = run_ids // 2
        insertion_points = np.searchsorted(
            keys.take(left), keys.take(right), side="right"
        )
        order = np.insert(left, insertion_points, right)
    return order


def compute_adjacent_lcp(rows: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the previous row, or -1 for the first row."""
    mismatches = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :-1])
    return np.concatenate([[-1], mismatches.argmax(axis=1)])
