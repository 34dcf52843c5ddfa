"""Block storage for multi-pass operators that scan a corpus, compute corpus-wide counts and scan it again.

A block is a few megabytes of documents compressed into one row. Blocks are checkpointed, so positions within a
block are stable across passes and task retries, regardless of document ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import run_offsets, stable_argsort
from tillwatch.llm.parcels import MESSAGE_SCHEMA, ShuffleChannel, get_bin_count
from tillwatch.llm.tasks import (
    BATCH_BYTES,
    Columns,
    ddl_to_arrow_schema,
    rebatch_by_size,
    ship_package,
    persist_and_clean_shuffle,
    text_bytes,
    unpack_row,
)
from tillwatch.llm.texts import TextArray
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources import files
from tillwatch.sources.scratch import Materializer, checkpoint, create_scratch_folder

# By default, Parquet would buffer at least 100 blocks and try to recompress the already compressed payloads.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": BATCH_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# Transforms a block's rows before they are stored.
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class Block:
    """A batch of documents with columns ``text`` (bytes) and ``row`` (a struct of the remaining columns)."""

    number: int
    rows: pa.RecordBatch

    @classmethod
    def unpack(cls, number: pa.Scalar, payload: pa.Scalar) -> Block:
        return cls(
            number.as_py(), pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        )

    @property
    def texts(self) -> TextArray:
        return TextArray.of(self.rows["text"])


@dataclass(frozen=True)
class BlockStore:
    """A corpus stored as blocks. Block numbers are less than ``limit``; ``size`` is the total text size in bytes."""

    table: DataFrame
    row_schema: StructType
    limit: int
    size: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        block_bytes: int = BATCH_BYTES,
        transform: BatchTransform | None = None,
        materializer: Materializer = checkpoint,
    ) -> BlockStore:
        ship_package(docs.sparkSession)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ordinal, batch in enumerate(
                rebatch_by_size(batches, "text", block_bytes)
            ):
                block_key = {
                    "part": [TaskContext.get().partitionId()],
                    "ordinal": [ordinal],
                }
                payload = _compress_batch(transform(batch) if transform else batch)
                yield pa.record_batch(
                    {**block_key, "size": [batch["text"].nbytes], "payload": [payload]}
                )

        row_struct = struct("*").withField("text", lit("")).alias("row")
        rows_df = docs.select(row_struct, text_bytes().alias("text"))
        blocks_df = persist_and_clean_shuffle(
            rows_df.mapInArrow(
                pack_blocks, "part long, ordinal long, size long, payload binary"
            ),
            materializer,
        )
        num_partitions, max_blocks_per_partition, total_bytes = (
            blocks_df.agg(F.max("part") + 1, F.max("ordinal") + 1, F.sum("size"))
            .fillna(1)
            .first()
        )
        numbered_df = blocks_df.select(
            (col("ordinal") * num_partitions + col("part")).alias("bin"), "payload"
        )
        return cls(
            numbered_df,
            rows_df.schema,
            num_partitions * max_blocks_per_partition,
            total_bytes,
        )

    @classmethod
    def bucketed(
        cls,
        docs: DataFrame,
        path: str,
        block_bytes: int,
        transform: BatchTransform | None = None,
    ) -> BlockStore:
        """Store blocks at ``path``, bucketed by block number so that :meth:`revisit` shuffles only the messages."""
        spark = docs.sparkSession
        table_name = f"blocks_{uuid.uuid4().hex}"
        staging_dir = create_scratch_folder(spark, "blocks")

        def write_staging(df: DataFrame) -> DataFrame:
            df.write.options(**_BLOCK_WRITE_OPTIONS).parquet(f"{staging_dir}/rows")
            return spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")

        def write_bucketed(df: DataFrame) -> DataFrame:
            df.write.bucketBy(num_buckets, "bin").saveAsTable(
                table_name, "parquet", path=path, **_BLOCK_WRITE_OPTIONS
            )
            bucketed_df = spark.table(table_name)
            # The table is external, so dropping it removes the catalog entry and keeps the data files.
            spark.sql(f"DROP TABLE {table_name}")
            return bucketed_df

        try:
            blocks = cls.of(docs, block_bytes, transform, write_staging)
            num_buckets = min(get_shuffle_partitions(spark), blocks.limit)
            return replace(
                blocks,
                table=persist_and_clean_shuffle(
                    blocks.table.repartition(num_buckets, "bin"), write_bucketed
                ),
            )
        finally:
            files.remove_own(spark, staging_dir)

    def scan(self, func: Callable[[Block], pa.RecordBatch], ddl: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(func, map(Block.unpack, batch["bin"], batch["payload"]))

        return self.table.mapInArrow(process_batches, ddl)

    def revisit(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages_df`` on ``bin`` (the block number) and apply ``func`` to each group."""

        def process_group(block: pa.Table, messages: pa.Table) -> pa.Table:
            return func(Block.unpack(block["bin"][0], block["payload"][0]), messages)

        return (
            self.table.groupBy("bin")
            .cogroup(messages_df.groupBy("bin"))
            .applyInArrow(process_group, schema)
        )

    def annotate(
        self,
        messages_df: DataFrame,
        compute_columns: Callable[[Block, pa.Table], Columns],
        ddl: str,
    ) -> DataFrame:
        """Return the documents plus the columns that ``compute_columns`` derives from each block and its messages."""
        added_schema = ddl_to_arrow_schema(ddl)

        def append_columns(block: Block, messages: pa.Table) -> pa.Table:
            columns = pa.record_batch(
                compute_columns(block, messages), added_schema
            ).columns
            return pa.table(
                [*block.rows.columns, *columns],
                [*block.rows.column_names, *added_schema.names],
            )

        return _to_documents(
            self.revisit(
                messages_df,
                append_columns,
                StructType([*self.row_schema, *StructType.fromDDL(ddl)]),
            )
        )

    def without(self, dropped_df: DataFrame) -> DataFrame:
        """Return the documents not listed in ``dropped_df`` by block number (``bin``) and row index (``place``)."""

        def drop_rows(block: Block, messages: pa.Table) -> pa.Table:
            is_dropped = np.isin(
                np.arange(len(block.rows)), messages["place"].to_numpy()
            )
            return pa.table(block.rows.filter(~is_dropped))

        return _to_documents(self.revisit(dropped_df, drop_rows, self.row_schema))


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _to_documents(df: DataFrame) -> DataFrame:
    return unpack_row(
        df.withColumn(
            "row", col("row").withField("text", col("text").cast("string"))
        ).drop("text")
    )


@dataclass(frozen=True)
class DistributedCounter:
    """Counts hashed keys across the corpus and sends the totals back to the blocks that contain them.

    Each block sends one request per key with a pre-aggregated count, so even a key in every document costs one record
    per block. A key is identified by its bin and a *tag*. Keys that collide on both are counted together. With 32-bit
    tags this affects about 1 in 2,000 keys at any corpus size, which is acceptable for counts used as upper bounds.
    """

    questions: ShuffleChannel
    answers: ShuffleChannel

    @classmethod
    def over(
        cls,
        blocks: BlockStore,
        estimated_keys: float,
        tag: type = np.uint32,
        with_first: bool = False,
    ) -> DistributedCounter:
        """Create a counter sized for ``estimated_keys`` requests. Responses contain the requester's ``slot``, the
        ``total`` and, if ``with_first`` is set, the key's ``first`` position (``block << 32 | slot``).
        """
        request_dtypes = {
            "tag": tag,
            "block": np.int32,
            "slot": np.int32,
            "count": np.int32,
        }
        response_dtypes = {"slot": np.int32, "total": np.int64} | (
            {"first": np.int64} if with_first else {}
        )
        return cls(
            ShuffleChannel(
                get_bin_count(blocks.table.sparkSession, estimated_keys), request_dtypes
            ),
            ShuffleChannel(blocks.limit, response_dtypes),
        )

    def ask(
        self,
        block_number: int | np.ndarray,
        slots: np.ndarray,
        counts: np.ndarray,
        hashes: np.ndarray,
        tags: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Build count request messages. A hash's high 32 bits select the bin; its low 32 bits are the default tag."""
        target_bins = (hashes >> 32) * np.uint64(self.questions.bins) >> 32
        block_numbers = np.broadcast_to(block_number, len(hashes))
        return self.questions.send(
            target_bins,
            tag=hashes if tags is None else tags,
            block=block_numbers,
            slot=slots,
            count=counts,
        )

    def repeated(self, requests_df: DataFrame) -> DataFrame:
        """Return response messages for the keys that occur more than once."""
        return self._answer(requests_df, np.greater)

    def unique(self, requests_df: DataFrame) -> DataFrame:
        """Return response messages for the keys that occur exactly once."""
        return self._answer(requests_df, np.equal)

    def _answer(self, requests_df: DataFrame, compare_to_one: np.ufunc) -> DataFrame:
        def aggregate_counts(messages: pa.Table) -> pa.Table:
            requests = self.questions.open(messages)
            order = stable_argsort(requests.tag)
            group_offsets = run_offsets(requests.tag[order])
            totals = np.add.reduceat(
                requests.count[order], group_offsets[:-1], dtype=np.int64
            )
            is_selected = compare_to_one(totals, 1)
            order = order[np.repeat(is_selected, np.diff(group_offsets))]
            group_sizes = np.diff(group_offsets)[is_selected]
            positions = (
                requests.block[order].astype(np.int64) << 32 | requests.slot[order]
            )
            first_positions = np.minimum.reduceat(
                positions, np.cumsum(group_sizes) - group_sizes
            )
            position_order = stable_argsort(positions)
            positions = positions[position_order]
            group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)[
                position_order
            ]
            responses = {
                "slot": positions & 0xFFFFFFFF,
                "total": totals[is_selected][group_ids],
                "first": first_positions[group_ids],
            }
            return pa.table(self.answers.send(positions >> 32, **responses))

        return self.answers.deliver(
            self.questions.deliver(requests_df)
            .groupBy("bin")
            .applyInArrow(aggregate_counts, MESSAGE_SCHEMA)
        )
