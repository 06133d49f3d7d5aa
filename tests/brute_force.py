"""Brute-force reference implementations of the graph algorithms. Edges are node pairs, listed in both directions."""

from __future__ import annotations

import numpy as np


def shortest_path_lengths(
    edges: list[tuple[int, int]], *sources: int
) -> dict[int, int]:
    """Return the hop count from the nearest node in `sources` to every reachable node."""
    distances = dict.fromkeys(sources, 0)
    while frontier := {
        dst: distances[src] + 1
        for src, dst in edges
        if src in distances and dst not in distances
    }:
        distances |= frontier
    return distances


def solve_harmonic_values(
    edges: list[tuple[int, int]], known_values: dict[int, float]
) -> dict[int, float]:
    """Solve a dense linear system for the harmonic values of unknown nodes reachable from a known node."""
    node_index = {
        node: row
        for row, node in enumerate(
            set(shortest_path_lengths(edges, *known_values)) - set(known_values)
        )
    }
    laplacian = np.zeros((len(node_index), len(node_index)))
    rhs = np.zeros(len(node_index))
    for node, neighbor in edges:
        if node in node_index:
            laplacian[node_index[node], node_index[node]] += 1
            if neighbor in known_values:
                rhs[node_index[node]] += known_values[neighbor]
            else:
                laplacian[node_index[node], node_index[neighbor]] -= 1
    return dict(zip(node_index, np.linalg.solve(laplacian, rhs)))
