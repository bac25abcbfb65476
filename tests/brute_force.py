"""Brute-force reference implementations of the graph operators."""

from collections import defaultdict

import numpy as np


def find_connected_components(
    memberships: list[tuple[str, str | None]],
) -> list[tuple[str, str, int]]:
    """Return each member with its component's smallest member and size, using breadth-first search."""
    elements_by_member = defaultdict(set)
    members_by_element = defaultdict(set)
    for member, element in memberships:
        elements_by_member[member].add(element)
        members_by_element[element].add(member)
    members_by_element.pop(None, None)
    rows, unvisited = [], set(elements_by_member)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                neighbor
                for element in elements_by_member[member]
                for neighbor in members_by_element.pop(element, ())
            } & unvisited
            unvisited -= neighbors
            component += neighbors
        component_id = min(component)
        rows += [(member, component_id, len(component)) for member in component]
    return rows


def solve_stationary_distribution(
    edges: list[tuple[str, str, int]], damping: float
) -> list[tuple[str, int, int, float]]:
    """Return each node with its out-weight, in-weight and stationary probability, using a dense linear solve."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes), dtype=int)
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in weights
        ]
    )
    probabilities = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return list(
        zip(
            nodes,
            weights.sum(axis=1).tolist(),
            weights.sum(axis=0).tolist(),
            probabilities.tolist(),
            strict=True,
        )
    )
