"""Vectorized search for the minimum-cost edits that make a conversation's roles alternate.

The role initials of a valid conversation match ``s(ua)+`` or ``(ua)*``. A *node* is a position
between two turns together with a *state*, the role expected next, and an *arc* is an edit. Dynamic
programming computes the cost from each node to the end. Prefix doubling then ranks the nodes by
the audit strings (edit sequences) of their optimal paths, over 1, 2, 4, ... edits. The ranks break
ties between equal-cost start states, and the doubled pointers reconstruct the path.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tritally.functions.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)

# A conversation is OPEN until a turn determines whether its start state is SYSTEM or USER.
SYSTEM, FIRST_USER, ASSISTANT, USER, OPEN = range(5)
NUM_STATES = 4
EXPECTED_ROLE = np.frombuffer(b"suau", np.uint8)
NEXT_STATE = np.array([FIRST_USER, ASSISTANT, USER, ASSISTANT])

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# Edit codes in ASCII order. STOP marks the end of an audit string and sorts first.
STOP, DELETE, INSERT, KEEP, REROLE = range(5)
EDIT_LETTERS = ["", "D", "I", "K", "R"]

INFINITE_COST = 2**60
REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATION_COST = 5
INSERT_COSTS = np.array([INFINITE_COST, INSERT_COST, INSERT_COST, INSERT_COST])

# Terminal cost of ending a conversation in each state.
FINAL_COSTS = [INFINITE_COST, INFINITE_COST, INFINITE_COST, 0]

# Segments are solved in chunks of about this many turns.
TURNS_PER_CHUNK = 1 << 16

PATH_TYPE = (
    "cost long, exit int, steps array<struct<edit: string, row: int, state: int>>"
)


class _Trellis(NamedTuple):
    """Concatenated segment positions, with the cost of keeping each turn or reassigning its role.

    A segment of ``n`` turns has ``n + 1`` positions.
    """

    starts: np.ndarray
    sizes: np.ndarray
    keep: np.ndarray
    rerole: np.ndarray

    @classmethod
    def of(cls, marks: pa.Array) -> "_Trellis":
        """Build from one list of ``(initial, fault)`` per segment; ``initial`` is a code point."""
        sizes = pc.list_value_length(marks).to_numpy()
        offsets = sizes_to_offsets(sizes + 1)
        initial, fault = (
            field.to_numpy()[:, None] for field in marks.flatten().flatten()
        )
        retain_costs = np.select(
            [fault == SOUND, fault == TRUNCATED], [0, TRUNCATION_COST], INFINITE_COST
        )
        keep, rerole = np.full((2, offsets[-1], NUM_STATES), INFINITE_COST)
        turn_positions = ranges(offsets[:-1], sizes)
        keep[turn_positions] = np.where(
            initial == EXPECTED_ROLE, retain_costs, INFINITE_COST
        )
        rerole[turn_positions, FIRST_USER:] = retain_costs + REROLE_COST
        return cls(offsets[:-1], sizes, keep, rerole)

    def costs(self, exit_costs: np.ndarray) -> np.ndarray:
        """Compute the minimum cost from every node, given each segment's exit cost per state."""
        costs = np.empty_like(self.keep)
        retain_costs = np.minimum(self.keep, self.rerole)
        positions = self.starts + self.sizes
        remaining = self.sizes
        best = exit_costs
        while positions.size:
            # Two consecutive inserts are enough: a third would only revisit a state.
            for _ in range(2):
                best = np.minimum(best, INSERT_COSTS + best[:, NEXT_STATE])
            costs[positions] = best = np.minimum(best, INFINITE_COST)
            positions = positions[remaining > 0] - 1
            next_costs = best[remaining > 0]
            remaining = remaining[remaining > 0] - 1
            best = np.minimum(
                DELETE_COST + next_costs,
                retain_costs[positions] + next_costs[:, NEXT_STATE],
            )
        return costs

    def least_arcs(
        self, costs: np.ndarray, exit_costs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's optimal edit and successor node, breaking ties in ASCII order."""
        ends = self.starts + self.sizes
        next_costs = np.roll(costs, -1, axis=0)
        next_costs[ends] = INFINITE_COST
        stop_costs = np.full_like(costs, INFINITE_COST)
        stop_costs[ends] = exit_costs
        costs_by_edit = [
            stop_costs,
            DELETE_COST + next_costs,
            INSERT_COSTS + costs[:, NEXT_STATE],
            self.keep + next_costs[:, NEXT_STATE],
            self.rerole + next_costs[:, NEXT_STATE],
        ]
        edits = np.argmax(np.array(costs_by_edit) == costs, axis=0)
        positions, states = np.indices(costs.shape)
        positions += (edits != STOP) & (edits != INSERT)
        states = np.where(edits <= DELETE, states, NEXT_STATE)
        return edits.ravel(), (positions * NUM_STATES + states).ravel()


def rank_paths(
    edits: np.ndarray, successors: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trace and rank the paths from ``starts`` by pointer doubling, in O(log(max length)) passes.

    Returns the rank of each path's full audit string, its terminal node, the non-terminal nodes
    grouped by path, and the offsets of those groups.
    """
    ranks = edits
    path_ids = np.flatnonzero(edits[starts] != STOP)
    nodes = starts[path_ids]
    while (edits[successors[starts]] != STOP).any():
        next_nodes = successors[nodes]
        is_active = edits[next_nodes] != STOP
        path_ids = np.concatenate([path_ids, path_ids[is_active]])
        nodes = np.concatenate([nodes, next_nodes[is_active]])
        ranks = np.unique(ranks << 32 | ranks[successors], return_inverse=True)[1]
        successors = successors[successors]
    offsets = sizes_to_offsets(np.bincount(path_ids, minlength=len(starts)))
    return (
        ranks[starts],
        successors[starts],
        nodes[np.argsort(path_ids, kind="stable")],
        offsets,
    )


def least_paths(marks: pa.Array, exit_costs: pa.Array, entry: pa.Array) -> pa.Array:
    """Find each segment's minimum-cost path from its ``entry`` state, breaking ties in ASCII order.

    Each ``PATH_TYPE`` result holds the cost within the segment, the exit state and the edits. Each
    edit records the state before it and the turn that it applies to or is inserted before.
    """
    exit_cost_matrix, entry = (
        exit_costs.flatten().to_numpy().reshape(-1, NUM_STATES),
        entry.to_numpy(),
    )
    return pa.concat_arrays(
        [
            _compute_paths(marks[s], exit_cost_matrix[s], entry[s])
            for s in _chunk_segments(marks)
        ]
    )


def crossing_costs(marks: pa.Array) -> pa.Array:
    """Compute each segment's minimum traversal costs, indexed by exit state, then entry state."""
    cost_matrices = []
    for chunk in _chunk_segments(marks):
        trellis = _Trellis.of(marks[chunk])
        forced_exits = np.where(np.eye(NUM_STATES), 0, INFINITE_COST)[:, None].repeat(
            len(trellis.sizes), axis=1
        )
        cost_matrices.extend(
            np.hstack(
                [
                    trellis.costs(exit_costs)[trellis.starts]
                    for exit_costs in forced_exits
                ]
            )
        )
    return pa.array(cost_matrices, pa.list_(pa.int64()))


def _chunk_segments(marks: pa.Array) -> Iterator[slice]:
    turn_offsets = sizes_to_offsets(pc.list_value_length(marks).to_numpy())[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(turn_offsets // TURNS_PER_CHUNK))
    )


def _compute_paths(
    marks: pa.Array, exit_costs: np.ndarray, entry: np.ndarray
) -> pa.Array:
    trellis = _Trellis.of(marks)
    costs = trellis.costs(exit_costs)
    edits, successors = trellis.least_arcs(costs, exit_costs)
    start_states = np.where(entry[:, None] == OPEN, [SYSTEM, USER], entry[:, None])
    starts = (trellis.starts[:, None] * NUM_STATES + start_states).ravel()
    ranks, end_nodes, nodes, offsets = rank_paths(edits, successors, starts)
    path_costs = costs.flat[starts]
    best, second_best = (
        np.lexsort((ranks, path_costs, np.arange(len(starts)) // 2)).reshape(-1, 2).T
    )
    is_tied = (
        (entry == OPEN)
        & (path_costs[best] == path_costs[second_best])
        & (ranks[best] == ranks[second_best])
    )

    sizes = np.diff(offsets)[best]
    nodes = nodes[ranges(offsets[best], sizes)]
    offsets = sizes_to_offsets(sizes)
    steps = {
        "edit": pa.array(EDIT_LETTERS).take(edits[nodes]),
        "row": (
            nodes // NUM_STATES - trellis.starts[offsets_to_parent_indices(offsets)]
        ).astype(np.int32),
        "state": (nodes % NUM_STATES).astype(np.int32),
    }
    paths = {
        "cost": path_costs[best] - costs.flat[end_nodes[best]],
        "exit": np.where(is_tied, OPEN, end_nodes[best] % NUM_STATES).astype(np.int32),
        "steps": pa.ListArray.from_arrays(
            offsets, pa.record_batch(steps).to_struct_array()
        ),
    }
    return pa.record_batch(paths).to_struct_array()
