"""Closing wedges against the edges of one bounded piece of a graph, inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tritally.functions.arrays import (
    sizes_to_offsets,
    argsort_codes,
    coalesce_arrays,
    pack_pairs,
    run_offsets,
    unpack_pairs,
)

# Wedges are formed this many at a time, which keeps their arrays in the CPU's cache.
WEDGE_BATCH_SIZE = 1 << 13

# Those that pass the filter are searched for this many at a time, in sorted order.
SEARCH_BATCH_SIZE = 1 << 19


class Wedges(NamedTuple):
    """Each of ``lefts``, paired with as many ``rights`` from its start on as its size says."""

    lefts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    rights: np.ndarray

    @classmethod
    def within(cls, sizes: np.ndarray, members: np.ndarray) -> "Wedges":
        """Every member of some lists with those after it."""
        starts = np.arange(1, len(members) + 1)
        return cls(
            members,
            starts,
            np.repeat(sizes_to_offsets(sizes)[1:], sizes) - starts,
            members,
        )

    @classmethod
    def across(
        cls,
        left_sizes: np.ndarray,
        lefts: np.ndarray,
        right_sizes: np.ndarray,
        rights: np.ndarray,
    ) -> "Wedges":
        """Every member of a left list with all of the right list of the same number."""
        starts = sizes_to_offsets(right_sizes)[:-1]
        return cls(
            lefts,
            np.repeat(starts, left_sizes),
            np.repeat(right_sizes, left_sizes),
            rights,
        )


class EdgeSet:
    """Sorted edges between unsigned 32-bit names, behind a Bloom filter that spares most searches.

    All filter words of one left end are adjacent, so its wedges share a cache line or two.
    """

    def __init__(self, lefts: np.ndarray, rights: np.ndarray):
        self._edges = pack_pairs(_multiplicative_hash(lefts), rights)
        self._edges.sort()
        self._shift = 32 - len(lefts).bit_length()
        self._filter = np.zeros((1 << 32 - self._shift) + 16, np.uint32)
        for first in range(0, len(lefts), WEDGE_BATCH_SIZE):
            spread, some_rights = unpack_pairs(
                self._edges[first : first + WEDGE_BATCH_SIZE]
            )
            bits = _bloom_mask(some_rights)
            words = self._blocks(spread) + _word_in_block(bits)
            # Of several edges in one word, an assignment takes only one.
            while words.size:
                self._filter[words] |= bits
                lost = np.flatnonzero(self._filter.take(words) & bits != bits)
                words, bits = words.take(lost), bits.take(lost)

    def closing(self, wedges: Wedges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The places in ``lefts`` and in ``rights`` of the wedges whose ends an edge joins."""
        for left, right in coalesce_arrays(self._likely(wedges), SEARCH_BATCH_SIZE):
            wanted = pack_pairs(
                _multiplicative_hash(wedges.lefts.take(left)), wedges.rights.take(right)
            )
            order = np.argsort(wanted)
            wanted = wanted.take(order)
            nearest = self._edges.take(
                np.searchsorted(self._edges, wanted), mode="clip"
            )
            closed = order[nearest == wanted]
            yield left.take(closed), right.take(closed)

    def _likely(self, wedges: Wedges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Left ends with equally many partners are filtered together, as a matrix."""
        order = argsort_codes(wedges.sizes)
        starts = wedges.starts.take(order)
        sizes = wedges.sizes.take(order)
        blocks = self._blocks(_multiplicative_hash(wedges.lefts.take(order)))
        right_bits = _bloom_mask(wedges.rights)
        for first, stop in pairwise(run_offsets(sizes)):
            if not (size := sizes[first]):
                continue
            steps = np.arange(size)[:, None]
            width = -(-WEDGE_BATCH_SIZE // size)
            for start in range(first, stop, width):
                some = slice(start, min(start + width, stop))
                right = starts[some] + steps
                bits = right_bits.take(right, mode="wrap")
                words = self._filter.take(
                    blocks[some] + _word_in_block(bits), mode="wrap"
                )
                likely = np.flatnonzero(words & bits == bits)
                yield order[some].take(likely % right.shape[1]), right.take(likely)

    def _blocks(self, spread_lefts: np.ndarray) -> np.ndarray:
        return spread_lefts.astype(np.int64) >> self._shift & -16


def _multiplicative_hash(names: np.ndarray) -> np.ndarray:
    return names * np.uint32(0x9E3779B1)


def _bloom_mask(rights: np.ndarray) -> np.ndarray:
    mixed = rights * np.uint32(0x85EBCA6B)
    mixed = _multiplicative_hash(mixed ^ mixed >> 15)
    return np.bitwise_or.reduce(
        [1 << (mixed >> shift & 31) for shift in (27, 22, 17, 12)]
    )


def _word_in_block(bits: np.ndarray) -> np.ndarray:
    return _multiplicative_hash(bits) >> 28
