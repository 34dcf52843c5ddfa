"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the sequence length are split, into full-length pieces plus one remainder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from tillwatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tillwatch.llm.byte_pairs import encoder_for
from tillwatch.llm.tasks import ROW_OVERHEAD_BYTES, rebatch_by_size, ship_package
from tillwatch.llm.texts import TextArray

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACED_PIECE_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, doc_ids array<long>, starts array<long>, lengths array<long>, "
    "input_ids array<int>"
)
_TOKENIZER_BATCH_BYTES = 16 * 2**20


class WindowCapacityIndex:
    """Index of windows by remaining capacity, backed by a segment tree that tracks which subtrees are non-empty."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._windows = [[] for _ in range(self._leaves)]

    def add(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        node = self._leaves + remaining
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting window for ``size`` and return it with its remaining capacity, or None if none fits."""
        occupied = self._occupied
        node = self._leaves + size
        while not occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occupied[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        occupied[node] = bool(self._windows[remaining])
        while node > 1 and not (occupied[node] or occupied[node ^ 1]):
            node //= 2
            occupied[node] = False
        return window, remaining


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based window index and offset in that window. Equal sizes are placed in input order."""
    open_windows = WindowCapacityIndex(capacity)
    num_windows = 0
    windows, offsets = np.zeros((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        window, remaining = open_windows.take_tightest(size) or (num_windows, capacity)
        num_windows = max(num_windows, window + 1)
        windows[item], offsets[item] = window, capacity - remaining
        if remaining > size:
            open_windows.add(window, remaining - size)
    return windows, offsets


@dataclass(frozen=True)
class SequencePacker:
    """Tokenizes documents, appends ``end_id`` to each, and packs them into sequences of ``window`` tokens.

    ``tokenizer_path`` is a local byte-level BPE file in ``tokenizers`` format; its contents are shipped to executors.
    Pieces are hash-partitioned by id and content into pools of about ``pool_bytes`` of text, and each pool is packed
    independently. This needs one shuffle and avoids skew from a dominant source or a large group of duplicates.

    A null or empty text produces only the end token. Rows with a null or duplicate id are packed normally. Columns
    other than ``doc_id`` and ``text`` are dropped.
    """

    tokenizer_path: str
    window: int = 1024
    end_id: int = 0
    pad_id: int = 0
    pool_bytes: int = 16 * 2**20

    def pieces(self, docs_df: DataFrame) -> DataFrame:
        """Return one :data:`PLACED_PIECE_SCHEMA` row per piece. ``ids`` holds little-endian uint32 token ids, and
        ``start`` is the piece's token offset in its document. Sequence ids are not consecutive.
        """
        return self._pack(docs_df, lambda batch: batch, PLACED_PIECE_SCHEMA)

    def sequences(self, docs_df: DataFrame) -> DataFrame:
        """Return one :data:`SEQUENCE_SCHEMA` row per sequence, with ordered pieces and ids padded to ``window``."""
        return self._pack(docs_df, self._assemble, SEQUENCE_SCHEMA)

    def _pack(
        self,
        docs_df: DataFrame,
        finalize: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        if self.window < 1 or self.end_id < 0:
            raise ValueError("window must be positive, and end_id must not be negative")
        ship_package(docs_df.sparkSession)
        tokenizer_bytes = Path(self.tokenizer_path).read_bytes()
        # Use the narrowest dtype that fits the token ids to reduce shuffle size.
        id_dtype = np.promote_types(
            encoder_for(tokenizer_bytes).id_type, np.min_scalar_type(self.end_id)
        )

        def tokenize_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "text", _TOKENIZER_BATCH_BYTES):
                token_ids, offsets = encoder_for(tokenizer_bytes).encode(
                    TextArray.of(batch["text"])
                )
                yield self._cut(
                    batch["doc_id"], token_ids.astype(id_dtype, copy=False), offsets
                )

        def pack_pool(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            next_sequence_id = key[0].as_py() << 32
            # Only exact duplicate rows (same id and text) can skew a pool beyond one batch of this size.
            for pieces in rebatch_by_size(batches, "ids", 4 * self.pool_bytes):
                placed = self._place(pieces.drop_columns("pool"), next_sequence_id)
                next_sequence_id = placed["sequence_id"][-1].as_py() + 1
                compact_ids = TextArray.of(placed["ids"])
                token_ids = _to_binary_array(
                    compact_ids.data.view(id_dtype).astype("<u4"),
                    placed["length"].to_numpy(),
                )
                yield finalize(
                    placed.set_column(
                        placed.column_names.index("ids"), "ids", token_ids
                    )
                )

        text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
        texts_df = docs_df.select(
            col("doc_id").cast("long").alias("doc_id"), text.alias("text")
        )
        total_bytes = (
            texts_df.agg(
                F.sum(octet_length("text").cast("long") + ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 0
        )
        pool_id = pmod(
            xxhash64("doc_id", "start", "ids"), lit(total_bytes // self.pool_bytes + 1)
        )
        return (
            texts_df.mapInArrow(tokenize_and_split, PIECE_SCHEMA)
            .withColumn("pool", pool_id)
            .groupBy("pool")
            .applyInArrow(pack_pool, schema)
        )

    def _cut(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        token_ids = np.insert(token_ids, offsets[1:], self.end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_tokens // self.window))
        doc_idx = offsets_to_row_indices(piece_offsets)
        starts = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * self.window
        lengths = np.minimum(doc_tokens[doc_idx] - starts, self.window)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
        }
        return pa.record_batch({**columns, "ids": _to_binary_array(token_ids, lengths)})

    def _place(self, pieces: pa.RecordBatch, first_sequence_id: int) -> pa.RecordBatch:
        """Assign each piece a sequence id and offset, and sort by both. The result is independent of input order."""
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        windows, offsets = best_fit_decreasing(pieces["length"].to_numpy(), self.window)
        pieces = pieces.append_column(
            "sequence_id", pa.array(first_sequence_id + windows)
        )
        return pieces.append_column("offset", pa.array(offsets)).take(
            np.lexsort([offsets, windows])
        )

    def _assemble(self, placed: pa.RecordBatch) -> pa.RecordBatch:
        sequence_offsets = run_offsets(placed["sequence_id"].to_numpy())
        token_counts = row_sums(placed["length"].to_numpy(), sequence_offsets)
        input_ids = np.full((len(token_counts), self.window), self.pad_id, np.int32)
        input_ids[np.arange(self.window) < token_counts[:, None]] = TextArray.of(
            placed["ids"]
        ).data.view("<u4")
        return pa.record_batch(
            {
                "sequence_id": placed["sequence_id"].take(sequence_offsets[:-1]),
                "n_tokens": token_counts,
                **{
                    f"{name}s": to_list_array(placed[name], sequence_offsets)
                    for name in ("doc_id", "start", "length")
                },
                "input_ids": to_list_array(
                    input_ids.ravel(), np.arange(len(token_counts) + 1) * self.window
                ),
            }
        )


def _to_binary_array(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return TextArray(
        token_ids.view(np.uint8), lengths_to_offsets(token_ids.itemsize * lengths)
    ).to_arrow()
