"""Brute-force reference implementations of the graph metrics."""

from collections import Counter, defaultdict
from itertools import combinations


def simple(edges) -> set[tuple]:
    return {
        (min(edge), max(edge))
        for edge in edges
        if None not in edge and edge[0] != edge[1]
    }


def neighbors(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in simple(edges):
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def triangles(edges) -> set[tuple]:
    adjacency = neighbors(edges)
    return {
        (u, v, w)
        for u, v in simple(edges)
        for w in adjacency[u] & adjacency[v]
        if w > v
    }


def color_signatures(groups, a: int, b: int, prime: int, colors: int) -> list[tuple]:
    """Return the sorted vertex colors of each edge or triangle."""
    return [
        tuple(sorted((a * v + b) % prime % colors for v in group)) for group in groups
    ]


def color_estimate(listed, a: int, b: int, prime: int, colors: int) -> int:
    return colors**2 * sum(
        len(set(sig)) == 1 for sig in color_signatures(listed, a, b, prime, colors)
    )


def support(edges) -> Counter:
    return Counter(
        edge for triangle in triangles(edges) for edge in combinations(triangle, 2)
    )


def count_triangle_pairs_sharing_edge(edges) -> int:
    return sum(count * (count - 1) // 2 for count in support(edges).values())


def k_truss(edges, k: int) -> dict:
    edges = simple(edges)
    while True:
        supported_edges = {
            edge: count for edge, count in support(edges).items() if count >= k - 2
        }
        if len(supported_edges) == len(edges):
            return supported_edges
        edges = set(supported_edges)


def truss_numbers(edges) -> dict:
    trussness, k = dict.fromkeys(simple(edges), 2), 3
    while edges := k_truss(edges, k):
        trussness.update(dict.fromkeys(edges, k))
        k += 1
    return trussness


def core_numbers(edges) -> dict:
    adjacency, coreness, k = neighbors(edges), {}, 0
    while adjacency:
        min_degree_vertex = min(adjacency, key=lambda vertex: len(adjacency[vertex]))
        coreness[min_degree_vertex] = k = max(k, len(adjacency[min_degree_vertex]))
        for neighbor in adjacency.pop(min_degree_vertex):
            adjacency[neighbor].remove(min_degree_vertex)
    return coreness


def count_motifs(edges) -> Counter:
    """Count 4-vertex motifs, classifying each induced subgraph by its degree sequence."""
    motif_by_degrees = {
        (1, 1, 1, 3): "star",
        (1, 1, 2, 2): "path",
        (2, 2, 2, 2): "cycle",
        (1, 2, 2, 3): "tailed_triangle",
        (2, 2, 3, 3): "diamond",
        (3, 3, 3, 3): "clique",
    }
    adjacency = neighbors(edges)
    return Counter(
        motif_by_degrees.get(
            tuple(sorted(len(adjacency[v].intersection(subset)) for v in subset))
        )
        for subset in combinations(adjacency, 4)
    )


def connected_components(edges) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    adjacency, component_ids = neighbors(edges), {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in component_ids:
                component_ids[vertex] = start
                stack.extend(adjacency[vertex])
    return component_ids


def maximal_cliques(edges) -> list[list]:
    """Return the maximal cliques, i.e. those whose vertices have no common neighbor.

    Cliques are enumerated by extending each one with its higher-id common neighbors.
    """
    adjacency, cliques = neighbors(edges), []
    stack = [([vertex], neighbor_set) for vertex, neighbor_set in adjacency.items()]
    while stack:
        clique, common = stack.pop()
        if not common:
            cliques.append(clique)
        stack += [
            ([*clique, v], common & adjacency[v]) for v in common if v > clique[-1]
        ]
    return cliques


def distance_histogram(edges) -> Counter:
    """Count the unordered vertex pairs at each shortest-path distance."""
    adjacency = neighbors(edges)
    ordered_pair_counts = Counter()
    for start in adjacency:
        visited, frontier, hops = {start}, {start}, 0
        while frontier := set().union(*map(adjacency.get, frontier)) - visited:
            visited, hops = visited | frontier, hops + 1
            ordered_pair_counts[hops] += len(frontier)
    return Counter({hops: count // 2 for hops, count in ordered_pair_counts.items()})
