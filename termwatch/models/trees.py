"""Array representation of symmetric (oblivious) decision trees.

All nodes on a level share the same split, which tests whether one feature exceeds a threshold. The split results
form the bits of the row's leaf index, so many trees can be evaluated on a batch in a few vectorized operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def compute_node_indices(
    slots: np.ndarray, thresholds: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return the node index per tree and row after the given levels. ``features`` has shape (slots, rows)."""
    nodes = np.zeros((len(slots), features.shape[1]), np.uint8)
    for level_slots, level_thresholds in zip(slots.T, thresholds.T):
        nodes += nodes + (features[level_slots] > level_thresholds[:, None])
    return nodes


def gather_node_values(values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Look up the value of each row's node in each tree."""
    return values.take(nodes + np.arange(len(values))[:, None] * values.shape[1])


class TreeEnsemble(NamedTuple):
    """One model as arrays indexed by tree: each level's split, and each leaf's log odds and cover (training weight)."""

    slots: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray
    covers: np.ndarray

    def steps(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to each row's log odds."""
        return gather_node_values(
            self.leaves, compute_node_indices(self.slots, self.borders, features)
        )

    def expected(self, level: int) -> np.ndarray:
        """Return the cover-weighted mean of the leaf values under each node at ``level``."""
        leaves, covers = (
            array.astype(float).reshape(len(array), 2**level, -1)
            for array in (self.leaves, self.covers)
        )
        # The epsilon makes nodes with no training rows fall back to the unweighted mean.
        return np.average(leaves, axis=2, weights=covers + 1e-12)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return, per row and feature, the change in expected log odds from its splits on the row's decision paths."""
        depth = self.slots.shape[1]
        leaf_indices = compute_node_indices(self.slots, self.borders, features)
        contributions = np.zeros(features.shape)
        parent_values = self.expected(0)
        for level, slots in enumerate(self.slots.T, 1):
            child_values = gather_node_values(
                self.expected(level), leaf_indices >> (depth - level)
            )
            for slot in np.unique(slots):
                contributions[slot] += (
                    child_values[slots == slot] - parent_values[slots == slot]
                ).sum(axis=0)
            parent_values = child_values
        return contributions.T
