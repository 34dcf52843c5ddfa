"""Groups of shingle sets with their token union, and the Jaccard similarity search between two such groups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums
from tillwatch.llm.components import summarize_edges

TOKEN_GROUP_SCHEMA = (
    "nodes array<long>, copies array<long>, sizes array<long>, lengths array<int>, "
    "columns array<int>, tokens array<long>"
)
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class TokenGroup:
    """A group of shingle sets stored as a sparse member-by-token matrix.

    ``tokens`` is the sorted union of the sets. ``columns`` concatenates each member's indices into ``tokens``,
    and ``lengths`` holds the number of indices per member. ``sizes`` holds the full set sizes, including
    shingles that are unique to one document and therefore not stored.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> TokenGroup:
        shingle_sets = members["shared"].combine_chunks()
        tokens, columns = np.unique(
            shingle_sets.flatten().to_numpy(), return_inverse=True
        )
        nodes, copies, sizes = (
            members[name].to_numpy() for name in ("node", "copies", "n_shingles")
        )
        return cls(
            nodes,
            copies,
            sizes,
            shingle_sets.value_lengths().to_numpy(),
            columns.astype(np.int32),
            tokens,
        )

    @classmethod
    def read(cls, row: pa.StructScalar) -> TokenGroup:
        return cls(**{name: field.values.to_numpy() for name, field in row.items()})

    def inner_links(self, threshold_percent: int) -> pa.RecordBatch:
        """Summarize the edges between members of this group that meet the Jaccard threshold."""
        shared_indices = np.flatnonzero(np.bincount(self.columns) > 1)
        adjacency = _meets_jaccard_threshold(
            self._overlaps(shared_indices, self, shared_indices),
            self.sizes,
            self.sizes,
            threshold_percent,
        )
        return summarize_edges(
            self.nodes, self.copies, *np.nonzero(np.triu(adjacency, 1))
        )

    def links_to(
        self, other: TokenGroup, threshold_percent: int
    ) -> pa.RecordBatch | None:
        """Summarize the edges to another group's members, or return None if all candidates are pruned.

        A member's overlap with the other group's token union is an upper bound on its overlap with any set in
        that group. Exact overlaps are computed only for members whose bound can meet the threshold.
        """
        _, self_indices, other_indices = np.intersect1d(
            self.tokens, other.tokens, assume_unique=True, return_indices=True
        )
        upper_bounds = row_sums(
            np.isin(self.columns, self_indices), lengths_to_offsets(self.lengths)
        )
        is_candidate = 100 * upper_bounds >= threshold_percent * np.maximum(
            self.sizes, other.sizes.min()
        )
        if not is_candidate.any():
            return None
        candidates = self._only(is_candidate)
        left, right = np.nonzero(
            _meets_jaccard_threshold(
                candidates._overlaps(self_indices, other, other_indices),
                candidates.sizes,
                other.sizes,
                threshold_percent,
            )
        )
        nodes = np.append(candidates.nodes, other.nodes)
        copies = np.append(candidates.copies, other.copies)
        return summarize_edges(nodes, copies, left, right + len(candidates.nodes))

    def _only(self, mask: np.ndarray) -> TokenGroup:
        member_arrays = (
            values[mask]
            for values in (self.nodes, self.copies, self.sizes, self.lengths)
        )
        return TokenGroup(
            *member_arrays, self.columns[np.repeat(mask, self.lengths)], self.tokens
        )

    def _overlaps(
        self, self_indices: np.ndarray, other: TokenGroup, other_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact intersection sizes by multiplying indicator matrices over the tokens common to both groups."""
        overlaps = np.zeros((len(self.nodes), len(other.nodes)), np.int64)
        for start in range(0, len(self_indices), _COLUMNS_PER_PRODUCT):
            chunk = slice(start, start + _COLUMNS_PER_PRODUCT)
            overlaps += (
                self._matrix(self_indices[chunk])
                @ other._matrix(other_indices[chunk]).T
            ).astype(np.int64)
        return overlaps

    def _matrix(self, token_indices: np.ndarray) -> np.ndarray:
        token_to_column = np.full(len(self.tokens), len(token_indices))
        token_to_column[token_indices] = np.arange(len(token_indices))
        matrix = np.zeros((len(self.nodes), len(token_indices) + 1), np.float32)
        matrix[
            offsets_to_row_indices(lengths_to_offsets(self.lengths)),
            token_to_column[self.columns],
        ] = 1
        return matrix[:, :-1]


def _meets_jaccard_threshold(
    overlaps: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold_percent: int,
) -> np.ndarray:
    return 100 * overlaps >= threshold_percent * (
        left_sizes[:, None] + right_sizes - overlaps
    )
