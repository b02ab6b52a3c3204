"""Graph algorithms that run on the edges within a single task."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each node to the smallest node in its partition-local connected component, omitting self-links."""
    edges = np.concatenate(
        [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
    )
    nodes, (source, target) = _index_nodes(edges)
    parent = np.arange(len(nodes))
    while (parent[source] != parent[target]).any():
        low, high = np.sort([parent[source], parent[target]], axis=0)
        np.minimum.at(parent, high, low)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pd.DataFrame({"node": nodes, "parent": nodes[parent]}).query("node != parent")


def chain_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Assign each edge from ``source`` to ``target`` a ``chain`` id and its position (``place``) in that chain.

    If ``goes_on`` is true, the edge's successor is the only outgoing edge of its target other than the reverse edge.
    """
    edges = edges.sort_values(["source", "target"], ignore_index=True)
    endpoints = edges[["source", "target"]].reset_index()
    transitions = (
        endpoints[edges["goes_on"]]
        .merge(endpoints, left_on="target", right_on="source")
        .query("source_x != target_y")
    )
    successors = dict(zip(transitions["index_x"], transitions["index_y"], strict=True))
    assignments = {}
    # Start from edges with no predecessor. Any edges left over form cycles, which can start anywhere.
    for head in [*endpoints.index.difference(successors.values()), *successors]:
        edge, position = head, 0
        while edge is not None and edge not in assignments:
            assignments[edge] = head, position
            edge = successors.get(edge)
            position = position + 1
    return edges.join(
        pd.DataFrame.from_dict(assignments, "index", columns=["chain", "place"])
    )


def _index_nodes(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique nodes, and the edges' sources and targets as indices into them."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    return nodes, endpoints.reshape(-1, 2).T
