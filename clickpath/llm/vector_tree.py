"""A hierarchical k-means tree over vectors, and best-bin-first search through it."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np


def _split(vectors: np.ndarray, branches: int, rounds: int, pick: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres of at most ``branches`` clusters by Lloyd's method, and each vector's cluster."""
    centres = np.unique(vectors[pick.choice(len(vectors), min(branches, len(vectors)), replace=False)], axis=0)
    for _ in range(rounds):
        cluster = nearest(vectors, centres)
        used = np.unique(cluster)
        centres = np.stack([vectors[cluster == c].mean(axis=0) for c in used])
    return centres, nearest(vectors, centres)


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of the centre nearest to each vector."""
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


class VectorTree:
    """Clusters of clusters of vectors; its leaves are the bins of an index."""

    def __init__(self, sample: np.ndarray, leaf_size: int, *, branches: int = 16, rounds: int = 8) -> None:
        """Split the sample until no leaf has more than ``leaf_size`` distinct vectors of it."""
        pick = np.random.default_rng(0)
        self.centres: list[np.ndarray | None] = [None]
        self.children: list[list[int]] = [[]]
        self.leaf: list[int] = [-1]
        self.leaves = 0
        waiting = [(0, sample)]
        while waiting:
            node, vectors = waiting.pop()
            centres = None
            if len(vectors) > leaf_size:
                centres, cluster = _split(vectors, branches, rounds, pick)
            if centres is None or len(np.unique(cluster)) < 2:
                self.leaf[node] = self.leaves
                self.leaves += 1
                continue
            self.centres[node] = centres
            for c in range(len(centres)):
                child = len(self.centres)
                self.children[node].append(child)
                self.centres.append(None), self.children.append([]), self.leaf.append(-1)
                waiting.append((child, vectors[cluster == c]))

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node the nearest cluster."""
        leaf, waiting = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.centres[node] is None:
                leaf[rows] = self.leaf[node]
                continue
            cluster = nearest(vectors[rows], self.centres[node])
            waiting += [(child, rows[cluster == c]) for c, child in enumerate(self.children[node]) if (cluster == c).any()]
        return leaf

    def visit(self, query: np.ndarray, count: int) -> list[int]:
        """The first ``count`` leaves for a query, most promising first.

        A queue holds all bins seen so far by the inner product of query and centre, so the
        search returns to a bin left aside as soon as it is the best one.
        """
        queue, found = [(0.0, 0)], []
        while queue and len(found) < count:
            _, node = heappop(queue)
            if self.centres[node] is None:
                found.append(self.leaf[node])
                continue
            for score, child in zip((self.centres[node] @ query).tolist(), self.children[node], strict=True):
                heappush(queue, (-score, child))
        return found
