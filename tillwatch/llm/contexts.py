"""Suffix tree context lookup for a batch of texts. A context is the few tokens preceding a position.

A context and the symbol that follows it form a *transition*, which is also the next position's context, one token
longer. A batch therefore resolves its contexts level by level, by looking up the target node of each transition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import zstandard

from tillwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_byte_planes,
    mix64,
    concat_ranges,
    run_offsets,
    stable_argsort,
    sort_by_key,
)
from tillwatch.llm.texts import TextArray, EncodedWords

END_SYMBOL = np.uint64(1)
# Lookup result for a transition that leads to a node: the ``target`` node and its shard count (``lanes``).
# At the root, every known symbol has a target, which is its id, but has zero shards if it leads no further.
LINK_FIELDS = {
    "depth": np.int16,
    "slot": np.int32,
    "target": np.int64,
    "lanes": np.int32,
}
TOKENS_PER_SHARD = 100_000


@dataclass(frozen=True)
class TokenizedTexts:
    """Each text's lowercased words followed by an end symbol, encoded as indices into the hashed ``symbols``."""

    symbols: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextArray) -> TokenizedTexts:
        words = EncodedWords.of(texts.lower())
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        return cls(
            np.append(words.vocabulary.hashes(), END_SYMBOL),
            codes,
            words.offsets + np.arange(len(texts) + 1),
        )

    def pack(self) -> dict[bytes, bytes]:
        """Serialize the tokens. Frequent symbols get the smallest codes so that the byte planes compress well."""
        counts = np.bincount(self.codes, minlength=len(self.symbols))
        tokens = self._reordered(stable_argsort(counts.max() - counts))
        byte_planes = [
            (tokens.codes >> shift).astype(np.uint8)
            for shift in range(0, len(counts).bit_length(), 8)
        ]
        compressed_codes = zstandard.compress(b"".join(byte_planes), level=1)
        return {
            b"symbols": tokens.symbols.tobytes(),
            b"codes": compressed_codes,
            b"offsets": tokens.offsets.tobytes(),
        }

    @classmethod
    def unpack(cls, packed: Mapping[bytes, bytes]) -> TokenizedTexts:
        """Deserialize the tokens, sorting symbols in shard order so that slots sent to the same shard are adjacent."""
        symbols = np.frombuffer(packed[b"symbols"], np.uint64)
        offsets = np.frombuffer(packed[b"offsets"], np.int64)
        byte_planes = np.frombuffer(
            zstandard.decompress(packed[b"codes"]), np.uint8
        ).reshape(-1, offsets[-1])
        return cls(symbols, combine_byte_planes(byte_planes), offsets)._reordered(
            stable_argsort(mix64(symbols))
        )

    def _reordered(self, order: np.ndarray) -> TokenizedTexts:
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        return TokenizedTexts(
            self.symbols[order], inverse_order.take(self.codes), self.offsets
        )


@dataclass(frozen=True)
class TreeLevel:
    """The ``positions`` preceded by a node of this ``depth``, grouped into ``runs`` of one transition each.

    A run's index is its *slot*. For each position, ``pairs`` packs the node's index into ``reached`` (the links that
    led to this level) with the symbol code in the low ``code_bits`` bits. The root stores no positions, since its
    slots are the symbol codes.
    """

    depth: int
    positions: np.ndarray | None
    runs: np.ndarray
    pairs: np.ndarray
    reached: np.ndarray
    code_bits: int

    def __len__(self) -> int:
        return len(self.runs) - 1

    @cached_property
    def _distinct(self) -> np.ndarray:
        return self.pairs.take(self.runs[:-1])

    @property
    def code(self) -> np.ndarray:
        """The symbol code of each slot."""
        return self._distinct & (1 << self.code_bits) - 1

    @property
    def node_sizes(self) -> np.ndarray:
        """The number of positions for each node in ``reached``. Positions are stored contiguously in that order."""
        return np.diff(
            np.searchsorted(
                self.pairs, np.arange(len(self.reached) + 1) << self.code_bits
            )
        )

    def by_slot(self, link_values: np.ndarray) -> np.ndarray:
        """Return, for each slot, the value of the link that led to its node."""
        return link_values.take(self.reached).take(self._distinct >> self.code_bits)

    def positions_of(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated positions of the given slots and the number of positions in each."""
        starts = self.runs.take(slots)
        lengths = self.runs[1:].take(slots) - starts
        return self.positions.take(concat_ranges(starts, lengths)), lengths

    def nodes(self, links: SimpleNamespace | None) -> np.ndarray:
        return (
            self.by_slot(links.target) if self.depth else np.zeros(len(self), np.int64)
        )

    def transitions(
        self, tokens: TokenizedTexts, links: SimpleNamespace | None, root_shards: int
    ) -> dict[str, np.ndarray]:
        """Return each slot's ``node``, ``symbol`` and shard (``lane``). Symbols are hashes at the root and ids below it.

        A rare node's transitions all go to one shard. A frequent node's are hash-partitioned across shards by symbol.
        """
        symbols = tokens.symbols.view(np.int64)
        shard_counts = root_shards
        codes = self.code
        if self.depth:
            symbols = np.zeros(len(symbols), np.int64)
            root_links = np.flatnonzero(links.depth == 0)
            symbols[links.slot[root_links]] = links.target[root_links]
            shard_counts = self.by_slot(links.lanes)
        shards = (mix64(tokens.symbols) >> 32).view(np.int64).take(
            codes
        ) * shard_counts >> 32
        return {
            "node": self.nodes(links),
            "symbol": symbols.take(codes),
            "lane": shards,
        }

    def slots_in(self, parent_level: TreeLevel, n_tokens: int) -> np.ndarray:
        """Map each slot to the slot of the same symbol under its node's parent. ``n_tokens`` is the batch's token count."""
        if not parent_level.depth:
            return self.code
        slot_by_position = np.zeros(n_tokens, np.int32)
        slot_by_position[parent_level.positions] = np.arange(
            len(parent_level), dtype=np.int32
        ).repeat(np.diff(parent_level.runs))
        return slot_by_position.take(self.positions.take(self.runs[:-1]))


def get_shard_count(n_tokens: np.ndarray | int) -> np.ndarray | int:
    """Return the number of shards for a node that precedes ``n_tokens`` tokens."""
    return -(-n_tokens // TOKENS_PER_SHARD)


def get_shard_address(nodes: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """Hash each (node, shard) pair to a 32-bit address. Addresses are range-partitioned across bins."""
    return ((mix64(nodes) + shards.astype(np.uint64) * GOLDEN_RATIO_64) >> 32).view(
        np.int64
    )


def iter_levels(
    tokens: TokenizedTexts, links: SimpleNamespace | None, max_depth: int
) -> Iterator[TreeLevel]:
    """Yield the levels from the root (node 0) to ``max_depth``, given the :data:`LINK_FIELDS` of all shallower levels.

    Positions stay sorted by slot, so descending a level touches only the positions that continue into it.
    """
    n_tokens = len(tokens.codes)
    codes = np.arange(len(tokens.symbols))
    code_bits = len(codes).bit_length()
    level = TreeLevel(
        0, None, np.arange(len(codes) + 1), codes, np.zeros(0, np.int64), code_bits
    )
    yield level
    for parent_depth in range(max_depth):
        link_indices = np.flatnonzero((links.depth == parent_depth) & (links.lanes > 0))
        # Links arrive in arbitrary order, so sort them to keep slot numbering deterministic across passes.
        link_indices = link_indices[stable_argsort(mix64(links.target[link_indices]))]
        # An end symbol also marks the start of the next text, so the last one wraps around to the first text.
        if parent_depth:
            positions, lengths = level.positions_of(links.slot[link_indices])
            positions += 1
            positions[positions == n_tokens] = 0
            pairs = (np.arange(len(link_indices)) << code_bits).repeat(lengths)
        else:
            node_by_code = np.full(len(codes), -1, np.int32)
            node_by_code[links.slot[link_indices]] = np.arange(len(link_indices))
            preceding_node = node_by_code.take(np.roll(tokens.codes, 1))
            positions = np.flatnonzero(preceding_node >= 0)
            pairs = np.left_shift(
                preceding_node.take(positions), code_bits, dtype=np.int64
            )
        pairs |= tokens.codes.take(positions)
        pairs, positions = sort_by_key(pairs, positions)
        level = TreeLevel(
            parent_depth + 1,
            positions,
            run_offsets(pairs),
            pairs,
            link_indices,
            code_bits,
        )
        yield level
