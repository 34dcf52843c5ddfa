"""Exact substring deduplication using matching statistics on run-length indexes.

A corpus does not fit in a single index, so Spark first co-locates candidate matches. Every window has an anchor,
whose partition key (``home``) is the region of the corpus where it first occurs. All text around a repeated anchor
is shuffled to that partition. A duplicated passage therefore lands intact alongside its original, which keeps each
partition's text small and highly repetitive. Most text has only unique anchors and is never indexed.

A very frequent anchor would skew its partition. Its windows are instead partitioned by their own hashes and
counted, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tillwatch.llm.anchors import MIN_WINDOW, find_anchor_spans
from tillwatch.llm.arrays import (
    slice_by_size,
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    find_true_runs,
)
from tillwatch.llm.blocks import Block, BlockStore, DistributedCounter
from tillwatch.llm.parcels import MESSAGE_SCHEMA, get_bin_count
from tillwatch.llm.run_length_index import RunLengthIndex
from tillwatch.llm.tasks import (
    BATCH_BYTES,
    Columns,
    rebatch_by_size,
    persist_and_clean_shuffle,
)
from tillwatch.llm.texts import TextArray

REPEATS_SCHEMA = "spans array<struct<start: long, stop: long>>, remainder binary"
# A passage contains exactly the windows of block ``bin`` whose start offsets are in ``[start, stop)``.
_WINDOW_SCHEMA = "bin long, start long, stop long"
_PASSAGE_SCHEMA = f"{_WINDOW_SCHEMA}, home long, content binary"
_UNIQUE, _CROWDED = -1, -2
_INDEX_BYTES = 2**19
_CORPUS_BYTES_PER_BIN = 16 * 2**20
_SKEWED_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class RepeatFinder:
    """Finds every byte covered by a ``window``-byte substring that also occurs elsewhere in the corpus.

    Texts are read as UTF-8, and nulls are treated as empty. Matches never cross documents but may overlap within
    one. All occurrences are reported, including the first, and duplicate rows match each other. Each partition key
    covers ``home_bytes`` of the corpus, and anchors with more than ``crowd`` occurrences are treated as skewed.
    These two settings and ``block_bytes`` only affect how the work is partitioned, not the result.
    """

    window: int = 200
    home_bytes: int = 2048
    crowd: int = 512
    block_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        if self.window < MIN_WINDOW:
            raise ValueError(f"window must be at least {MIN_WINDOW} bytes")

    def find(self, docs: DataFrame, whole_characters: bool = False) -> DataFrame:
        """Add ``spans`` (the maximal ranges of duplicated bytes) and ``remainder`` (all other bytes).

        If ``whole_characters`` is set, spans are expanded to UTF-8 character boundaries.
        """
        blocks = BlockStore.of(docs, self.block_bytes)
        passages_df = persist_and_clean_shuffle(self._passages(blocks))
        skewed_df = passages_df.filter(col("home") == _CROWDED)
        num_skewed_windows = (
            skewed_df.agg(F.sum(col("stop") - col("start"))).first()[0] or 0
        )
        counter = DistributedCounter.over(blocks, num_skewed_windows, tag=np.uint64)

        def remove_repeats(block: Block, messages: pa.Table) -> Columns:
            texts = block.texts
            is_repeated = coverage_mask(
                *(messages[name].drop_null().to_numpy() for name in ("start", "stop")),
                len(texts.data),
            )
            is_repeated[counter.answers.open(messages).slot] = False
            starts, stops = find_true_runs(is_repeated)
            stops = stops + self.window - 1
            if whole_characters:
                starts, stops = _align_to_char_boundaries(texts, starts, stops)
            return _remove_spans(texts, coverage_mask(starts, stops, len(texts.data)))

        # Windows with skewed anchors are treated as repeated unless the counter reports them as unique.
        repeated_df = self._matches(passages_df.filter(col("home") >= 0), blocks).union(
            skewed_df.select("bin", "start", "stop")
        )
        messages_df = repeated_df.unionByName(
            self._unique_windows(skewed_df, counter), allowMissingColumns=True
        )
        return blocks.annotate(messages_df, remove_repeats, REPEATS_SCHEMA)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove the duplicated ``spans`` from ``text``, keeping it valid UTF-8. Null texts stay null."""
        remainder = when(col("text").isNotNull(), col("remainder").cast("string"))
        return (
            self.find(docs, whole_characters=True)
            .withColumn("text", remainder)
            .drop("remainder")
        )

    def _passages(self, blocks: BlockStore) -> DataFrame:
        counter = DistributedCounter.over(
            blocks, 4 * blocks.size / self.window, with_first=True
        )

        def count_anchors(block: Block) -> pa.RecordBatch:
            spans = find_anchor_spans(block.texts, self.window)
            anchors, first_idx, counts = np.unique(
                spans.anchor, return_index=True, return_counts=True
            )
            order = np.argsort(first_idx)
            return counter.ask(
                block.number,
                spans.start[first_idx[order]],
                counts[order],
                anchors[order],
            )

        def assign_partitions(block: Block, messages: pa.Table) -> pa.Table:
            texts = block.texts
            responses = counter.answers.open(messages)
            start, stop, anchor = find_anchor_spans(texts, self.window)
            anchors, codes = np.unique(anchor, return_inverse=True)
            anchor_partitions = np.full(len(anchors), _UNIQUE)
            repeated_codes = codes[np.searchsorted(start, responses.slot)]
            anchor_partitions[repeated_codes] = np.where(
                responses.total > self.crowd,
                _CROWDED,
                responses.first // self.home_bytes,
            )
            start, stop, partition = self._join_stretches(
                start, stop, anchor_partitions[codes]
            )
            lengths = stop - start + self.window - 1
            content = TextArray(
                texts.data[concat_ranges(start, lengths)], lengths_to_offsets(lengths)
            ).to_arrow()
            location_cols = {
                "bin": np.full(len(start), block.number),
                "start": start,
                "stop": stop,
            }
            return pa.table({**location_cols, "home": partition, "content": content})

        return blocks.revisit(
            counter.repeated(blocks.scan(count_anchors, MESSAGE_SCHEMA)),
            assign_partitions,
            _PASSAGE_SCHEMA,
        )

    def _join_stretches(
        self, start: np.ndarray, stop: np.ndarray, partition: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge adjacent spans with the same partition key into passages, of bounded length even in periodic text."""
        start, stop, partition = (
            values[partition != _UNIQUE] for values in (start, stop, partition)
        )
        is_group_start = np.ones(len(start), bool)
        is_group_start[1:] = (partition[1:] != partition[:-1]) | (
            start[1:] != stop[:-1]
        )
        group_start = np.maximum.accumulate(start * is_group_start)
        offsets = run_offsets(group_start + (start - group_start) // self.home_bytes)
        return start[offsets[:-1]], stop[offsets[1:] - 1], partition[offsets[:-1]]

    def _matches(self, passages_df: DataFrame, blocks: BlockStore) -> DataFrame:
        """Return the ranges of windows whose matching statistic is at least the window length."""

        def search_partitions(table: pa.Table) -> pa.Table:
            table = table.sort_by("home")
            offsets = run_offsets(table["home"].to_numpy())
            chunks = slice_by_size(
                row_sums(TextArray.of(table["content"]).lengths, offsets), _INDEX_BYTES
            )
            return pa.concat_tables(
                self._search(table[offsets[chunk.start] : offsets[chunk.stop]])
                for chunk in chunks
            )

        num_bins = get_bin_count(
            passages_df.sparkSession, blocks.size, _CORPUS_BYTES_PER_BIN
        )
        return passages_df.groupBy(pmod(xxhash64("home"), lit(num_bins))).applyInArrow(
            search_partitions, _WINDOW_SCHEMA
        )

    def _search(self, passages: pa.Table) -> pa.Table:
        strings = TextArray.of(passages["content"])
        starts, stops = find_true_runs(
            RunLengthIndex(strings).matching_statistics() >= self.window
        )
        passage_idx = np.searchsorted(strings.offsets, starts, side="right") - 1
        block_shift = (
            passages["start"].to_numpy()[passage_idx] - strings.offsets[passage_idx]
        )
        return pa.table(
            {
                "bin": passages["bin"].take(passage_idx),
                "start": starts + block_shift,
                "stop": stops + block_shift,
            }
        )

    def _unique_windows(
        self, passages_df: DataFrame, counter: DistributedCounter
    ) -> DataFrame:
        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "content", _SKEWED_BATCH_BYTES):
                strings, string_codes = TextArray.of(batch["content"]).distinct()
                _, first_row, string_counts = np.unique(
                    string_codes, return_index=True, return_counts=True
                )
                string_idx, offset, digests = _hash_windows(strings, self.window)
                _, first_window, digest_codes = np.unique(
                    digests[:, 0], return_index=True, return_inverse=True
                )
                counts = np.bincount(
                    first_window[digest_codes],
                    string_counts[string_idx],
                    len(digest_codes),
                )
                distinct_idx = np.flatnonzero(counts)
                block_id, start = (
                    batch[name].to_numpy()[first_row[string_idx[distinct_idx]]]
                    for name in ("bin", "start")
                )
                yield counter.ask(
                    block_id,
                    start + offset[distinct_idx],
                    counts[distinct_idx],
                    digests[distinct_idx, 0],
                    digests[distinct_idx, 1],
                )

        return counter.unique(passages_df.mapInArrow(count_windows, MESSAGE_SCHEMA))


def _hash_windows(
    strings: TextArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's string index, its offset in that string, and its 128-bit digest as two 64-bit halves."""
    counts = strings.lengths - window + 1
    data = strings.data.tobytes()
    string_idx = np.repeat(np.arange(len(strings)), counts)
    starts = concat_ranges(strings.offsets[:-1], counts)
    digests = np.fromiter(
        (xxhash.xxh3_128_digest(data[pos : pos + window]) for pos in starts.data),
        "V16",
        len(starts),
    )
    return (
        string_idx,
        starts - strings.offsets[string_idx],
        digests.view(np.uint64).reshape(-1, 2),
    )


def _align_to_char_boundaries(
    texts: TextArray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        stops = stops + is_continuation[stops]
    return starts, stops


def _remove_spans(texts: TextArray, remove_mask: np.ndarray) -> Columns:
    parts, part_offsets = texts.split_before(np.diff(remove_mask, prepend=False))
    is_removed = remove_mask[parts.offsets[:-1]]
    starts = (
        parts.offsets[:-1] - np.repeat(texts.offsets[:-1], np.diff(part_offsets))
    )[is_removed]
    spans = pa.StructArray.from_arrays(
        [starts, starts + parts.lengths[is_removed]], ["start", "stop"]
    )
    return {
        "spans": to_list_array(
            spans, lengths_to_offsets(row_sums(is_removed, part_offsets))
        ),
        "remainder": TextArray(
            texts.data[~remove_mask],
            lengths_to_offsets(row_sums(parts.lengths * ~is_removed, part_offsets)),
        ).to_arrow(),
    }
