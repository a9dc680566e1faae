"""Graph algorithms that run on one block of edges per task. `loadproof.operators.graph` bounds the block size."""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd


def _build_adjacency(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> tuple[list[int], list[int]]:
    """Build a CSR adjacency list in which the neighbours of node n are ``targets[offsets[n]:offsets[n + 1]]``."""
    order = np.argsort(src, kind="stable")
    return (
        np.searchsorted(src[order], np.arange(node_count + 1)).tolist(),
        dst[order].tolist(),
    )


def connect_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the nodes in depth-first order, each with the lowest-ranked ``root`` it can reach and that ``rank``."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]))
    ranks = np.empty(len(nodes), dtype=np.int64)
    ranks[endpoints] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    offsets, targets = _build_adjacency(
        endpoints, np.roll(endpoints, len(edges)), len(nodes)
    )

    root_by_node: dict[int, int] = {}
    for root in np.argsort(ranks).tolist():
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = root
                stack += targets[offsets[node] : offsets[node + 1]]
    roots = list(root_by_node.values())
    yield pd.DataFrame(
        {"node": nodes[list(root_by_node)], "root": nodes[roots], "rank": ranks[roots]}
    )


def relax_block(
    key: tuple[int], arcs: pd.DataFrame, labels: pd.DataFrame
) -> pd.DataFrame:
    """Run Dijkstra's algorithm from the ``(hops, source)`` labels flagged ``news`` and return the improved labels.

    ``labels`` holds the full label history of the block's nodes.
    """
    labels = labels.sort_values(["hops", "source", "news"]).drop_duplicates("node")
    codes, nodes = pd.factorize(pd.concat([arcs["src"], arcs["dst"], labels["node"]]))
    src, dst, labelled_nodes = np.split(codes, [len(arcs), 2 * len(arcs)])
    offsets, targets = _build_adjacency(src, dst, len(nodes))

    best_labels = dict(
        zip(
            labelled_nodes.tolist(),
            zip(labels["hops"].tolist(), labels["source"].tolist()),
        )
    )
    queue = sorted(
        (best_labels[node], node) for node in labelled_nodes[labels["news"]].tolist()
    )
    improved: dict[int, tuple[int, int]] = {}
    while queue:
        label, node = heapq.heappop(queue)
        if label == best_labels[node]:
            candidate = (label[0] + 1, label[1])
            for target in targets[offsets[node] : offsets[node + 1]]:
                if target not in best_labels or candidate < best_labels[target]:
                    best_labels[target] = improved[target] = candidate
                    heapq.heappush(queue, (candidate, target))
    updates = pd.DataFrame(
        list(improved.values()), columns=["hops", "source"], dtype="int64"
    )
    return updates.assign(node=nodes[list(improved)], found_in=key[0])
