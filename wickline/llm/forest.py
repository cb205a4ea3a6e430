"""Vectorized union-find over the rows of a single task."""

import numpy as np


class UnionFind:
    """Disjoint sets over ``nodes``, addressed by array index. Each set's root is its smallest node id."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._ordered, self._ranks = np.unique(nodes, return_inverse=True)
        self._parents = np.arange(len(self._ordered))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of indices ``left[i]`` and ``right[i]``."""
        left = self._ranks[left]
        right = self._ranks[right]
        parents = self._parents
        while (roots_differ := parents[left] != parents[right]).any():
            left = parents[left[roots_differ]]
            right = parents[right[roots_differ]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
        self._parents = parents

    def roots(self) -> np.ndarray:
        """Return, for each index, the smallest node id in its set."""
        return self._ordered[self._parents[self._ranks]]
