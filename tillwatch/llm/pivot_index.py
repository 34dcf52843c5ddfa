"""Detect near-duplicate embeddings with a pivot-permutation index (Tellez, Chávez and Navarro, 2013).

Each vector is represented by its nearest pivots, in order, and added to each pivot's inverted list. Similar vectors
share most of their pivots. Within a list, pairs with enough shared pivots are verified by exact cosine similarity.

The lists store sketches quantized to four bits per component. A full vector is shuffled only to the lists where its
sketch indicates a possible match, so a vector without a close neighbor is not sent to any.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import to_list_array
from tillwatch.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    label_components,
    summarize_edges,
)
from tillwatch.llm.tasks import (
    ship_package,
    persist_and_clean_shuffle,
    pack_row,
    unpack_row,
)
from tillwatch.llm.vector_sketches import dequantize_vectors, quantize_vectors

_MAX_CELLS_PER_BATCH = 2**19
_SIGNATURE_SCHEMA = "permutation array<int>, sketch binary, error float"

# Batches of candidate pairs, each given as two arrays of row indices into an inverted list.
PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PivotIndex:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    There are no false positives and few false negatives. A pair is verified if it shares at least ``min_shared`` of
    its ``nearest`` pivots. Pivots come from a hash-based sample of ``8 * sqrt(n)`` of the ``n`` distinct vectors,
    capped at ``max_pivot_bytes``; every vector is indexed. Inverted lists with more than ``tile_rows`` entries are
    split into tiles, and each pair of tiles is searched in a separate task.
    """

    threshold: float = 0.95
    nearest: int = 8
    min_shared: int = 2
    max_pivot_bytes: int = 64 * 2**20
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.min_shared <= self.nearest < 256):
            raise ValueError(
                "threshold must lie in (0, 1], and 1 <= min_shared <= nearest < 256"
            )

    def near_duplicates(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame with ``vec_id`` and ``embedding`` columns.

        ``n_links`` is the number of other rows linked directly, ``component_id`` is the smallest id in the connected
        component, and ``kept`` is true if that is the row's own id. Vectors that are null, empty or zero, or contain
        a null or non-finite value, are never linked, and vectors of different lengths never link to each other.
        Duplicate rows link to each other. Rows with a null id are linked normally, but ``component_id`` is null only
        if the component has no other id.
        """
        ship_package(vectors_df.sparkSession)
        own_id = col("vec_id").cast("long").alias("own_id")
        rows_df = vectors_df.select(pack_row(), own_id, col("embedding").alias("key"))
        is_valid = _is_finite_nonzero(col("key"))
        distinct_df = (
            rows_df.filter(is_valid)
            .groupBy("key")
            .agg(count("*").alias("copies"), F.min("own_id").alias("leader"))
        )
        nodes_df = persist_and_clean_shuffle(
            distinct_df.withColumn("node", monotonically_increasing_id())
        )
        # From here on, use a 128-bit hash as the join key instead of the full vector.
        digest = struct(
            xxhash64("key").alias("low"), xxhash64(lit(1), "key").alias("high")
        )
        hashed_df = nodes_df.withColumn("digest", digest).drop("key")
        labels_df = persist_and_clean_shuffle(
            label_components(hashed_df, self._links(nodes_df)).select(
                "digest", "n_links", "leader"
            )
        )
        invalid_df = rows_df.filter(~is_valid).withColumns(
            {"n_links": lit(0), "leader": col("own_id")}
        )
        valid_df = (
            rows_df.filter(is_valid)
            .withColumn("digest", digest)
            .join(labels_df, "digest")
            .drop("digest")
        )
        labeled_df = valid_df.unionByName(invalid_df)
        is_kept = col("own_id").eqNullSafe(col("leader"))
        return unpack_row(
            labeled_df.select(
                "row",
                "n_links",
                col("leader").alias("component_id"),
                is_kept.alias("kept"),
            )
        )

    def _pivots(self, nodes_df: DataFrame) -> np.ndarray:
        """Sample unit vectors to use as pivots, separated by at least twice the threshold angle.

        Without this separation, a large cluster of near-duplicates would contribute many pivots, and its members
        would not share the same nearest ones.
        """
        num_nodes, dim = nodes_df.agg(count("*"), F.max(size("key"))).first()
        if not num_nodes:
            return np.ones((1, 1), np.float32)
        sample_size = max(
            1,
            min(math.ceil(8 * math.sqrt(num_nodes)), self.max_pivot_bytes // (8 * dim)),
        )
        key_hash = xxhash64("key")
        sample_df = (
            nodes_df.filter(
                key_hash / 2.0**64 + 0.5 <= (2 * sample_size + 64) / num_nodes
            )
            .orderBy(key_hash)
            .limit(sample_size)
        )
        candidates = _normalize_and_pad(
            sample_df.select("key").toArrow()["key"].combine_chunks(), dim
        ).astype(np.float32)
        is_separated = np.ones(len(candidates), bool)
        for batch in _iter_row_slices(len(candidates), len(candidates) // 16):
            cosines = (
                np.tril(
                    candidates[batch] @ candidates[: batch.stop].T + 1, batch.start - 1
                )
                - 1
            )
            is_separated[batch] = cosines.max(axis=1) <= 2 * self.threshold**2 - 1
        return candidates[is_separated]

    def _links(self, nodes_df: DataFrame) -> DataFrame:
        vectors_df = persist_and_clean_shuffle(
            self._shortlist(nodes_df).join(
                nodes_df.select("node", "copies", "key"), "node"
            )
        )
        entries_df = vectors_df.withColumn("pivot", explode("pivots")).drop("pivots")
        return self._search_lists(entries_df, self._verify, EDGE_SUMMARY_SCHEMA)

    def _shortlist(self, nodes_df: DataFrame) -> DataFrame:
        """Return nodes that may have a match, with their permutation and the ``pivots`` whose lists to search."""
        pivots = self._pivots(nodes_df)

        def compute_signatures(embeddings: pa.Array) -> pa.Array:
            vectors = _normalize_and_pad(embeddings, pivots.shape[1])
            nearest = _find_nearest_pivots(
                vectors, pivots, min(self.nearest, len(pivots))
            )
            permutations = to_list_array(
                nearest.ravel(), np.arange(len(embeddings) + 1) * nearest.shape[1]
            )
            return pa.StructArray.from_arrays(
                [permutations, *quantize_vectors(vectors)],
                ["permutation", "sketch", "error"],
            )

        signature = arrow_udf(compute_signatures, _SIGNATURE_SCHEMA)("key").alias(
            "description"
        )
        signatures_df = persist_and_clean_shuffle(
            nodes_df.select("node", signature).select("node", "description.*")
        )
        entries_df = signatures_df.withColumn("pivot", explode("permutation"))
        candidates_df = self._search_lists(
            entries_df, self._screen, "node long, permutation array<int>, pivot int"
        )
        return persist_and_clean_shuffle(
            candidates_df.groupBy("node", "permutation").agg(
                collect_set("pivot").alias("pivots")
            )
        )

    def _search_lists(
        self,
        entries_df: DataFrame,
        evaluate_pairs: Callable[[pa.Table, PairBatches], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``evaluate_pairs`` to the entries and candidate pairs of each pair of tiles."""

        def search_tile_pair(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
            pivot, low_tile, high_tile = (scalar.as_py() for scalar in key)
            entries = entries.sort_by("node")
            return evaluate_pairs(
                entries, self._candidates(entries, pivot, low_tile != high_tile)
            )

        # At most one row per pivot, so this is small enough to broadcast.
        tile_counts_df = entries_df.groupBy("pivot").agg(
            ceil(count("*") / self.tile_rows).alias("tiles")
        )
        tiled_df = (
            entries_df.join(broadcast(tile_counts_df), "pivot")
            .withColumn("tile", pmod(xxhash64("node"), "tiles"))
            .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
            .withColumns(
                {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
            )
        )
        return (
            tiled_df.drop("tiles", "partner")
            .groupBy("pivot", "low", "high")
            .applyInArrow(search_tile_pair, schema)
        )

    def _candidates(
        self, entries: pa.Table, pivot: int, across_tiles: bool
    ) -> PairBatches:
        """Yield batches of candidate pairs that share enough pivots.

        A pair appears in the list of every pivot it shares. To avoid duplicates, it is emitted only for the first
        shared pivot in the earlier entry's permutation.
        """
        num_entries = len(entries)
        tiles = entries["tile"].to_numpy()
        permutations = (
            entries["permutation"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(num_entries, -1)
        )
        pivots, pivot_idx = np.unique(permutations, return_inverse=True)
        membership = np.zeros((len(pivots), num_entries), np.uint8)
        membership[pivot_idx, np.arange(num_entries)[:, None]] = 1
        for batch in _iter_row_slices(num_entries, num_entries):
            shared_counts = membership[pivot_idx[batch]].sum(axis=1, dtype=np.uint8)
            left, right = np.nonzero(
                np.triu(
                    shared_counts >= min(self.min_shared, pivot_idx.shape[1]),
                    batch.start + 1,
                )
            )
            left += batch.start
            first_shared = permutations[
                left, membership[pivot_idx[left], right[:, None]].argmax(axis=1)
            ]
            should_emit = (first_shared == pivot) & (
                (tiles[left] != tiles[right]) == across_tiles
            )
            yield left[should_emit], right[should_emit]

    def _screen(self, entries: pa.Table, candidates: PairBatches) -> pa.Table:
        """Filter to the entries whose sketches indicate a possible match.

        By the triangle inequality, the distance between the sketches of two matching vectors is at most the distance
        threshold plus both quantization errors.
        """
        directions = dequantize_vectors(entries["sketch"].combine_chunks())
        errors = entries["error"].to_numpy().astype(float)
        max_distance = math.sqrt(2 - 2 * self.threshold)
        keep_mask = np.zeros(len(entries), bool)
        for left, right in candidates:
            needs_check = ~(keep_mask[left] & keep_mask[right])
            left = left[needs_check]
            right = right[needs_check]
            may_match = (
                2 - 2 * _compute_cosine_similarities(directions, left, right)
                <= (max_distance + errors[left] + errors[right]) ** 2
            )
            keep_mask[left[may_match]] = keep_mask[right[may_match]] = True
        return entries.select(["node", "permutation", "pivot"]).filter(keep_mask)

    def _verify(self, entries: pa.Table, candidates: PairBatches) -> pa.Table:
        node_ids = entries["node"].to_numpy()
        copy_counts = entries["copies"].to_numpy()
        embeddings = entries["key"].combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        vectors = _normalize_and_pad(embeddings, lengths.max())
        summaries = []
        for left, right in candidates:
            is_match = (lengths[left] == lengths[right]) & (
                _compute_cosine_similarities(vectors, left, right) >= self.threshold
            )
            summaries.append(
                summarize_edges(node_ids, copy_counts, left[is_match], right[is_match])
            )
        return pa.Table.from_batches(summaries)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _iter_row_slices(num_rows: int, row_width: int) -> Iterator[slice]:
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(row_width, 1))
    return (
        slice(start, min(start + batch_size, num_rows))
        for start in range(0, num_rows, batch_size)
    )


def _normalize_and_pad(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return float64 unit vectors zero-padded to ``dim``. Scaling by the largest component first avoids overflow."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    nearest = np.zeros((len(vectors), k), np.int32)
    for batch in _iter_row_slices(len(vectors), len(pivots) // 16):
        distances = -vectors[batch].astype(np.float32) @ pivots.T
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        nearest[batch] = np.take_along_axis(
            top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
        )
    return nearest


def _compute_cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    cosines = np.zeros(len(left))
    for batch in _iter_row_slices(len(left), 4 * vectors.shape[1]):
        cosines[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return cosines
