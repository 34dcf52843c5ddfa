"""Lattice of all possible segmentations of a batch of texts into the pieces of a SentencePiece model."""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, run_offsets
from tillwatch.llm.texts import TextArray

# The probabilities of a node's edges are stored as fixed-point integers on this scale.
PROBABILITY_SCALE = 2**32
# Few words are longer than this, and on so few a vectorized operation is slower than a plain loop.
_MAX_VECTORIZED_PASSES = 4096
_NODES_PER_CHUNK = 4096
_SPACE_MARKER = "▁"
# The multiplier of Knuth's 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(6364136223846793005)
# Byte length of a UTF-8 character, indexed by lead byte; 0 for continuation bytes.
_UTF8_LENGTH_BY_LEAD_BYTE = np.repeat(np.uint8([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])


class Vocabulary:
    """A model's pieces stored as a byte trie, with their log probabilities and decoded bytes.

    A unigram model provides probabilities directly. A BPE model only ranks its pieces, so their probabilities are
    derived from the ranks using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        piece_strings = [processor.id_to_piece(piece_id) for piece_id in piece_ids]
        bytes_by_id = {
            piece_id: bytes.fromhex(piece_strings[piece_id][3:5])
            for piece_id in piece_ids
            if processor.is_byte(piece_id)
        }
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            piece_id: piece_strings[piece_id].replace(_SPACE_MARKER, " ").encode()
            for piece_id in normal_ids
        }

        probe_text = "A  \tﬁ "
        self.prefix = (
            processor.normalize(probe_text)
            .replace(_SPACE_MARKER, " ")
            .removesuffix(probe_text)
            .encode()
        )
        if self.prefix not in (b"", b" ") or len(bytes_by_id) != 256:
            raise ValueError("the model must have byte fallback and no normalization")

        decoded_by_id = pieces | bytes_by_id
        self.spellings = pa.array(
            [decoded_by_id.get(piece_id, b"") for piece_id in piece_ids],
            pa.large_binary(),
        )
        self.byte_ids = np.array(sorted(bytes_by_id, key=bytes_by_id.get), np.int32)
        self.log_probs = _compute_log_probs(
            np.array([processor.get_score(piece_id) for piece_id in piece_ids]),
            normal_ids,
        )

        prefixes = sorted(
            {
                piece[:length]
                for piece in pieces.values()
                for length in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.next_state = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self.holds_pair = np.zeros(2**16, bool)
        self.holds_pair[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True
        for prefix in prefixes[1:]:
            self.next_state[states[prefix[:-1]], prefix[-1]] = states[prefix]
        self.piece_of_state = np.full(len(states), -1, np.int32)
        self.piece_of_state[[states[piece] for piece in pieces.values()]] = normal_ids

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        piece_ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = TextArray.of(
            self.spellings.take(
                pa.array(
                    piece_ids, mask=(piece_ids < 0) | (piece_ids >= len(self.spellings))
                )
            )
        )
        texts = TextArray(
            pieces.data,
            pieces.offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        ).to_arrow()
        without_prefix = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(
            id_lists.is_valid(),
            pc.if_else(pc.starts_with(texts, self.prefix), without_prefix, texts),
            None,
        )

    def matches(
        self, data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Find the pieces that start at ``positions`` and fit within ``max_lengths``.

        Returns a ``(length, indices into positions, piece ids)`` tuple per length, shortest first. A character that
        is not itself a piece falls back to byte pieces, which are listed first.
        """
        results = []
        has_char_piece = np.zeros(len(positions), bool)
        char_lengths = _UTF8_LENGTH_BY_LEAD_BYTE[data[positions]]
        active = np.arange(len(positions), dtype=np.int32)
        state = np.zeros(len(positions), np.int32)
        while len(active):
            length = len(results) + 1
            state = self.next_state.take(
                state * 256 + data[length - 1 :].take(positions.take(active))
            ).astype(np.int32)
            piece_ids = self.piece_of_state.take(state)
            terminal = np.flatnonzero(piece_ids >= 0)
            matched = active.take(terminal)
            results.append((length, matched, piece_ids.take(terminal)))
            has_char_piece[matched] |= char_lengths.take(matched) == length
            extendable = np.flatnonzero(
                (state > 0) & (max_lengths.take(active) > length)
            )
            active = active.take(extendable)
            state = state.take(extendable)
        return [
            (
                1,
                np.flatnonzero(~has_char_piece),
                self.byte_ids[data[positions[~has_char_piece]]],
            ),
            *results,
        ]


def _compute_log_probs(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    normal_scores = scores[normal_ids]
    if np.array_equal(normal_scores, normal_scores.round()):
        ranks = 1 + np.argsort(np.argsort(-normal_scores, kind="stable"))
        normal_scores = -np.log(ranks * (1 / ranks).sum())
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[normal_ids] = normal_scores
    return log_probs


@lru_cache(maxsize=1)
def vocabulary_for(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """Segmentation lattice in which each byte maps to a node, whose edges are the pieces that can start there.

    An edge has a ``piece``, a ``length``, the exact log probability (``log_chance``) that a path through its node
    takes it, and a cumulative threshold (``limit``) below which a uniform draw selects it or an earlier edge. A
    path's probability is proportional to the product of its pieces' probabilities, raised to ``alpha``.

    Texts are split into *words* between any two bytes that are never adjacent within a piece. Identical words share
    nodes. A word is never split, however long: its sums carry over from one chunk of nodes to the next.
    """

    def __init__(self, vocabulary: Vocabulary, texts: TextArray, alpha: float):
        split_mask = np.ones(len(texts.data), bool)
        split_mask[1:] = ~vocabulary.holds_pair[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        words, self._word_offsets = texts.split_before(split_mask)
        distinct_words, codes = words.distinct()
        self.offsets = texts.offsets
        self._word_bounds = words.offsets
        self._spelled_at = distinct_words.offsets[codes]

        # Number nodes by distance from the end of their word, so that edges always point to earlier nodes.
        distance = np.repeat(
            distinct_words.offsets[1:], distinct_words.lengths
        ) - np.arange(len(distinct_words.data))
        distance = distance.astype(
            np.min_scalar_type(distinct_words.lengths.max(initial=0))
        )
        positions = np.argsort(distance, kind="stable").astype(np.int32)
        self._node_of = np.zeros(len(positions) + 1, np.int32)
        self._word_end = len(positions)
        max_lengths = distance[positions]
        self._node_of[positions] = np.arange(len(positions))

        self._lay_out_edges(
            vocabulary.matches(distinct_words.data, positions, max_lengths),
            len(positions),
        )
        degrees = np.diff(self.first_edge)
        self._target = self._node_of[np.repeat(positions, degrees) + self.length]
        self._target[self.length == np.repeat(max_lengths, degrees)] = self._word_end
        self._weigh_edges(
            (alpha * vocabulary.log_probs)[self.piece], run_offsets(max_lengths)
        )

    def _lay_out_edges(
        self, matches: list[tuple[int, np.ndarray, np.ndarray]], n_nodes: int
    ) -> None:
        """Build the edge arrays in CSR layout, with each node's longest piece first as it is the likeliest to be sampled."""
        self.first_edge = lengths_to_offsets(
            np.bincount(
                np.concatenate([node for _, node, _ in matches]), minlength=n_nodes
            )
        )
        self.piece, self.length = np.zeros((2, self.first_edge[-1]), np.int32)
        write_cursor = self.first_edge[1:].copy()
        for length, node, piece in matches:
            write_cursor[node] = edge = write_cursor[node] - 1
            self.piece[edge], self.length[edge] = piece, length

    def _weigh_edges(self, weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities by summing over all completions in a backward pass. This is the search's exact heuristic."""
        log_sums = np.zeros(len(self.first_edge))
        self.log_chance, self.limit = weights, np.zeros(len(weights), np.int64)
        *vectorized_starts, scalar_start = level_offsets[
            : _MAX_VECTORIZED_PASSES + 1
        ].tolist()
        for start, stop in pairwise(
            [
                *vectorized_starts,
                *range(scalar_start, level_offsets[-1], _NODES_PER_CHUNK),
                level_offsets[-1],
            ]
        ):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            edge_offsets = self.first_edge[start : stop + 1] - edges.start
            edge_starts = edge_offsets[:-1]
            degrees = np.diff(edge_offsets)
            if start >= scalar_start:
                _accumulate_log_sums(
                    log_sums, start, edge_offsets, weights[edges], self._target[edges]
                )
            edge_scores = weights[edges] + log_sums[self._target[edges]]
            if start < scalar_start:
                max_scores = np.maximum.reduceat(edge_scores, edge_starts)
                scaled = np.exp(edge_scores - np.repeat(max_scores, degrees))
                log_sums[start:stop] = max_scores + np.log(
                    np.add.reduceat(scaled, edge_starts)
                )
            self.log_chance[edges] = edge_scores - np.repeat(
                log_sums[start:stop], degrees
            )
            cumulative_probs = lengths_to_offsets(
                (np.exp(self.log_chance[edges]) * PROBABILITY_SCALE).astype(np.int64)
            )
            self.limit[edges] = cumulative_probs[1:] - np.repeat(
                cumulative_probs[edge_starts], degrees
            )
        self.limit[self.first_edge[1:] - 1] = PROBABILITY_SCALE

    def edges_at(self, position: int) -> range:
        word_index = self._word_bounds.searchsorted(position, side="right") - 1
        node = self._node_of.item(
            self._spelled_at.item(word_index)
            + position
            - self._word_bounds.item(word_index)
        )
        return range(self.first_edge.item(node), self.first_edge.item(node + 1))

    def walk(self, seeds: np.ndarray) -> np.ndarray:
        """Sample one path through each text and return the edge taken at each byte, or -1 where no piece starts.

        The samples within a word depend only on its text's seed and on its position within that text.
        """
        sampled_edges = np.full(self.offsets[-1], -1, np.int32)
        position = self._word_bounds[:-1]
        seeds = np.repeat(
            seeds - self.offsets[:-1].astype(np.uint64) * GOLDEN_RATIO_64,
            np.diff(self._word_offsets),
        )
        node = self._node_of.take(self._spelled_at)
        rng_state = mix64(seeds + position.view(np.uint64) * GOLDEN_RATIO_64)
        for _ in range(_MAX_VECTORIZED_PASSES):
            if not len(position):
                break
            edge = self.first_edge.take(node)
            uniform = (rng_state >> 32).view(np.int64)
            over_limit = np.flatnonzero(uniform >= self.limit.take(edge))
            while len(over_limit):
                edge[over_limit] += 1
                over_limit = over_limit[
                    uniform[over_limit] >= self.limit[edge[over_limit]]
                ]
            sampled_edges[position], node = edge, self._target.take(edge)
            active = np.flatnonzero(node != self._word_end)
            position = position.take(active) + self.length.take(edge.take(active))
            node = node.take(active)
            rng_state = rng_state.take(active) * _LCG_MULTIPLIER + GOLDEN_RATIO_64
        for unfinished in zip(
            position.tolist(), node.tolist(), rng_state.tolist(), strict=True
        ):
            self._finish_word(sampled_edges, *unfinished)
        return sampled_edges

    def _finish_word(
        self, sampled_edges: np.ndarray, position: int, node: int, rng_state: int
    ) -> None:
        """Continue :meth:`walk` for one long word in a scalar loop that draws the same samples."""
        multiplier = int(_LCG_MULTIPLIER)
        increment = int(GOLDEN_RATIO_64)
        while node != self._word_end:
            edge = self.first_edge.item(node)
            while rng_state >> 32 >= self.limit.item(edge):
                edge += 1
            sampled_edges[position], node = edge, self._target.item(edge)
            position = position + self.length.item(edge)
            rng_state = (rng_state * multiplier + increment) % 2**64


def _accumulate_log_sums(
    log_sums: np.ndarray,
    first_node: int,
    edge_offsets: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Fill ``log_sums`` sequentially from ``first_node``, since each log-sum-exp may depend on those just before it."""
    edges = list(zip(weights.tolist(), targets.tolist(), strict=True))
    for node, (start, stop) in enumerate(pairwise(edge_offsets.tolist()), first_node):
        edge_scores = [
            weight + log_sums.item(target) for weight, target in edges[start:stop]
        ]
        max_score = max(edge_scores)
        log_sums[node] = max_score + math.log(
            sum([math.exp(score - max_score) for score in edge_scores])
        )
