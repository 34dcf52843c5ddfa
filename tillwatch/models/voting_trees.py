"""Batch inference for a random forest, run inside a task.

Sets of rows are stored as bitsets, so each operation applies a split to 64 rows. The trees share a small number of
distinct splits, and each is evaluated once per batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np


class DecisionTree:
    """A decision tree stored in level order. Node 0 is the root, and leaves have negative child indices."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        split: np.ndarray,
        class_probs: np.ndarray,
    ):
        self._levels = []
        nodes = np.zeros(1, np.int64)
        start = 0
        while len(parents := start + np.flatnonzero(left[nodes[start:]] >= 0)):
            start = len(nodes)
            self._levels.append((start, parents, split[nodes[parents]]))
            nodes = np.concatenate([nodes, left[nodes[parents]], right[nodes[parents]]])
        self._leaves = np.flatnonzero(left[nodes] < 0)
        self._shares = class_probs[nodes[self._leaves]]
        self.sets_needed = len(nodes) + len(self._leaves)

    def votes(self, left_masks: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each row's leaf, given the bitset of rows that each split sends left.

        ``buffer`` is scratch space, reused by all trees so that it stays in the CPU cache.
        """
        buffer[0] = ~np.uint64(0)
        for start, parents, splits in self._levels:
            middle = start + len(parents)
            left = left_masks.take(
                splits, axis=0, out=buffer[start:middle], mode="clip"
            )
            right = buffer[:start].take(
                parents, axis=0, out=buffer[middle : middle + len(parents)], mode="clip"
            )
            left &= right
            right ^= left
        num_nodes = self.sets_needed - len(self._leaves)
        leaf_masks = buffer[:num_nodes].take(
            self._leaves, axis=0, out=buffer[num_nodes : self.sets_needed], mode="clip"
        )
        return self._shares.take(_get_set_indices(leaf_masks), axis=0)


def _get_set_indices(bitsets: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the disjoint bitset that contains it.

    The odd-indexed bitsets give the lowest bit of the index. Merging adjacent pairs and repeating gives the next.
    """
    indices = np.zeros(64 * bitsets.shape[1], np.min_scalar_type(len(bitsets)))
    bit = 1
    while len(bitsets) > 1:
        odd, bitsets = bitsets[1::2], bitsets[::2]
        indices += np.unpackbits(
            np.bitwise_or.reduce(odd).view(np.uint8)
        ) * indices.dtype.type(bit)
        bitsets[: len(odd)] |= odd
        bit *= 2
    return indices


class VotingForest:
    """A tree ensemble that predicts by soft voting over the class probabilities of its leaves."""

    def __init__(self, nodes: Mapping[str, np.ndarray]):
        """Build the forest from the ``nodes`` columns tree, id, left, right, feature, threshold, others and frauds."""
        order = np.lexsort((nodes["id"], nodes["tree"]))
        nodes = {name: column[order] for name, column in nodes.items()}
        is_internal = nodes["left"] >= 0
        split = np.zeros(len(order), np.int64)
        conditions = list(
            zip(
                nodes["feature"][is_internal].tolist(),
                nodes["threshold"][is_internal].tolist(),
            )
        )
        self._splits = {
            condition: index
            for index, condition in enumerate(dict.fromkeys(conditions))
        }
        split[is_internal] = [self._splits[condition] for condition in conditions]
        weights = np.stack([nodes["others"], nodes["frauds"]], axis=1)
        totals = weights.sum(axis=1, keepdims=True)
        columns = (
            nodes["left"],
            nodes["right"],
            split,
            weights / np.where(totals == 0, 1, totals),
        )
        offsets = [*np.flatnonzero(nodes["id"] == 0), len(order)]
        self._trees = [
            DecisionTree(*(column[start:stop] for column in columns))
            for start, stop in pairwise(offsets)
        ]

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return the fraud probability of each row, given a matrix of shape (features, rows)."""
        row_count = columns.shape[1]
        columns = np.pad(columns, ((0, 0), (0, -row_count % 64)))
        left_masks = np.zeros((len(self._splits), columns.shape[1] // 64), np.uint64)
        for (feature, threshold), index in self._splits.items():
            left_masks[index] = np.packbits(columns[feature] <= threshold).view(
                np.uint64
            )
        votes = np.zeros((columns.shape[1], 2))
        buffer = np.empty(
            (max(tree.sets_needed for tree in self._trees), left_masks.shape[1]),
            np.uint64,
        )
        for tree in self._trees:
            votes += tree.votes(left_masks, buffer)
        non_fraud_votes, fraud_votes = votes[:row_count].T
        return fraud_votes / (non_fraud_votes + fraud_votes)
