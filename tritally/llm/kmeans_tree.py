"""Hierarchical spherical k-means tree with best-bin-first search."""

import heapq
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

LLOYD_STEPS = 10
MIN_SAMPLED_LEAF = 48


class KMeansTree(NamedTuple):
    """A k-means tree rooted at node 0; node ``i`` has children ``children[i, 0]:children[i, 1]``.

    Leaves are numbered depth-first in ``leaf``, so nearby ids cover nearby regions. See Muja and
    Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014).
    """

    centers: np.ndarray
    children: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        branching: int,
        leaf_rows: int,
        seed: int,
        total: int = 0,
    ) -> "KMeansTree":
        """Split nodes until each holds at most ``leaf_rows`` unit vectors, or only identical ones.

        If the input is a sample from ``total`` vectors, ``leaf_rows`` is scaled by the sampling
        fraction, with a lower bound that keeps the centroids meaningful.
        """
        if total:
            leaf_rows = max(
                leaf_rows * len(unit_vectors) // total, min(leaf_rows, MIN_SAMPLED_LEAF)
            )
        rng = np.random.default_rng(seed)
        centers = [np.zeros(unit_vectors.shape[1])]
        children = {}
        stack = [(0, unit_vectors)]
        while stack:
            node, vectors = stack.pop()
            clusters = _fit_clusters(
                vectors, min(branching, -(-len(vectors) // leaf_rows)), rng
            )
            if len(clusters) < 2:
                continue
            children[node] = len(centers), len(centers) + len(clusters)
            for center, members in clusters:
                stack.append((len(centers), members))
                centers.append(center)
        child_ranges = [children.get(node, (0, 0)) for node in range(len(centers))]
        return cls.numbered(np.array(centers), np.array(child_ranges))

    def grafted(self, subtrees: dict[int, "KMeansTree"]) -> "KMeansTree":
        """Return a new tree with the given leaves replaced by their subtrees."""
        centers = [self.centers]
        children = [self.children.copy()]
        num_nodes = len(self.centers)
        leaf_to_node = np.argsort(self.leaf)[-self.leaf_count() :]
        for leaf_id, subtree in sorted(subtrees.items()):
            children[0][leaf_to_node[leaf_id]] = subtree.children[0] + num_nodes - 1
            children.append(subtree.children[1:] + num_nodes - 1)
            centers.append(subtree.centers[1:])
            num_nodes += len(subtree.centers) - 1
        return self.numbered(np.concatenate(centers), np.concatenate(children))

    @classmethod
    def numbered(cls, centers: np.ndarray, children: np.ndarray) -> "KMeansTree":
        """Build a tree from the given nodes, assigning leaf ids in depth-first order."""
        leaf_ids = np.full(len(centers), -1)
        stack = [0]
        leaf_counter = count()
        while stack:
            child_nodes = range(*children[node := stack.pop()])
            stack += child_nodes
            if not child_nodes:
                leaf_ids[node] = next(leaf_counter)
        return cls(centers, children, leaf_ids)

    def leaf_count(self) -> int:
        return int(self.leaf.max()) + 1

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(unit_vectors), np.int32)
        stack = [(0, np.arange(len(unit_vectors)))]
        while stack:
            node, row_idx = stack.pop()
            start, stop = self.children[node]
            if start == stop:
                leaf_ids[row_idx] = self.leaf[node]
                continue
            nearest = (unit_vectors[row_idx] @ self.centers[start:stop].T).argmax(
                axis=1
            )
            stack += [
                (start + child, row_idx[nearest == child])
                for child in np.unique(nearest)
            ]
        return leaf_ids

    def best_bins(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-bin-first, starting each descent at the nearest unvisited branch."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.leaf[node] < 0:
                start, stop = self.children[node]
                distances = (1 - self.centers[start:stop] @ unit_vector).tolist()
                (_, node), *siblings = sorted(zip(distances, range(start, stop)))
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield int(self.leaf[node])


def _fit_clusters(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run spherical k-means and return the center and members of each non-empty cluster."""
    if num_clusters < 2:
        return []
    # Initialize from distinct vectors so a heavily duplicated one cannot supply every center.
    distinct_idx = np.unique(
        (vectors * rng.normal(size=vectors.shape[1])).sum(1), return_index=True
    )[1]
    centers = vectors[rng.permutation(distinct_idx)[:num_clusters]]
    for _ in range(LLOYD_STEPS):
        sums = np.eye(len(centers))[(vectors @ centers.T).argmax(axis=1)].T @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.divide(sums, norms, out=centers, where=norms > 0)
    nearest = (vectors @ centers.T).argmax(axis=1)
    return [
        (centers[cluster], vectors[nearest == cluster])
        for cluster in np.unique(nearest)
    ]
