"""Executor-side isolation tree routines: grow a tree from its sample, or score a batch of rows.

Based on Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. The children of node k are 2k and 2k + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

EULER_GAMMA = 0.5772156649


def grow(
    sample: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, int, int, int | None, float | None]]:
    """Yield each node as (id, depth, sample count, feature index, split value); the last two are None for a leaf."""
    max_depth = (len(sample) - 1).bit_length()
    stack = [(1, sample)]
    while stack:
        node_id, rows = stack.pop()
        depth = node_id.bit_length() - 1
        min_values = rows.min(axis=0)
        max_values = rows.max(axis=0)
        splittable_features = np.flatnonzero(min_values < max_values)
        if depth == max_depth or not len(splittable_features):
            yield node_id, depth, len(rows), None, None
            continue
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        low = min_values[feature]
        high = max_values[feature]
        fraction = rng.random()
        # Clamp the split below the maximum, since rounding up to it would leave the right child empty.
        split_value = float(
            min(
                max(low * (1 - fraction) + high * fraction, low),
                np.nextafter(high, low),
            )
        )
        yield node_id, depth, len(rows), feature, split_value
        goes_left = rows[:, feature] <= split_value
        stack += [(2 * node_id + 1, rows[~goes_left]), (2 * node_id, rows[goes_left])]


def average_path_length(sample_count: int) -> float:
    """Return the expected number of further splits needed to isolate one of ``sample_count`` rows."""
    return (
        sample_count - 1.0
        if sample_count <= 2
        else 2 * (math.log(sample_count - 1) + EULER_GAMMA)
        - 2 * (sample_count - 1) / sample_count
    )


class IsolationTree:
    """A single isolation tree, structured for vectorized scoring of columnar batches."""

    def __init__(self, nodes: Mapping[int, tuple[int, int | None, float | None]]):
        """``nodes`` maps each node id to (sample count, feature index, split value)."""
        leaf_path_lengths = []

        def build_subtree(node_id: int) -> tuple | None:
            sample_count, feature, split_value = nodes[node_id]
            if feature is None:
                leaf_path_lengths.append(
                    node_id.bit_length() - 1 + average_path_length(sample_count)
                )
                return None
            leaves_before = len(leaf_path_lengths)
            left = build_subtree(2 * node_id)
            return (
                feature,
                split_value,
                left,
                len(leaf_path_lengths) - leaves_before,
                build_subtree(2 * node_id + 1),
            )

        self._root = build_subtree(1)
        self._path_lengths = np.array(leaf_path_lengths)
        self._leaf_type = np.min_scalar_type(len(leaf_path_lengths) - 1)
        self.sample_size = nodes[1][0]

    def path_lengths(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf depth plus the average path length for that leaf's sample count."""
        if self._root is None:
            return self._path_lengths.repeat(columns.shape[1])
        return self._path_lengths.take(self._leaves(self._root, columns))

    def _leaves(self, node: tuple, columns: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in this subtree, counted from the left.

        Every split is evaluated for every row, because vectorized byte operations are faster than per-row traversal.
        """
        feature, split_value, left, left_leaf_count, right = node
        goes_right = (columns[feature] > split_value).view(np.uint8)
        right_offset = self._leaf_type.type(left_leaf_count)
        leaf_indices = goes_right * (
            self._leaves(right, columns) + right_offset if right else right_offset
        )
        return (
            np.maximum(leaf_indices, self._leaves(left, columns), out=leaf_indices)
            if left
            else leaf_indices
        )


def score(trees: Sequence[IsolationTree], columns: np.ndarray) -> np.ndarray:
    """Compute anomaly scores in (0, 1] for a features-by-rows matrix. Shorter mean path lengths score higher."""
    mean_path_lengths = sum(tree.path_lengths(columns) for tree in trees) / len(trees)
    return np.exp2(
        -mean_path_lengths / (average_path_length(trees[0].sample_size) or 1.0)
    )
