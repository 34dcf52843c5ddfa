"""Keyed streaming state that persists across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from tillwatch.functions.pruning import build_range_predicate
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.batches import MergeOnReadTable

# Skip page pruning above this many keys, since the lookup would read most Parquet pages anyway.
MAX_LOOKUP_KEYS = 512
_SLOT_BITS = 31


class StateTable:
    """State table keyed by a single ``key`` column and sorted by key hash for Parquet page index pruning.

    A small micro-batch reads only the pages that contain its keys. Only the latest micro-batch can be replayed,
    so directories written by this instance are deleted once they have been compacted into later ones twice.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, schema: StructType | str
    ):
        self.spark, self.key = spark, key
        state_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = StructType(
            [*state_schema, *StructType.fromDDL("_slot int, _gone boolean")]
        )
        self._table = MergeOnReadTable(spark, path, [key], storage_schema)

    def start(self, initial_df: DataFrame) -> None:
        """Write the initial state as the base snapshot, unless one already exists."""
        if not self._table.has_base():
            self._table.replace(
                self._in_slot_order(initial_df.withColumn("_gone", lit(False)))
            )

    def rows(self) -> DataFrame:
        return self._visible(self._table.current())

    def recall(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the state rows for the keys in ``keys_df`` as they were before batch ``batch_id``."""
        return self._visible(
            self._table.current(batch_id, keys_df, self._sought(keys_df))
        )

    def update(
        self, batch_id: int, updates_df: DataFrame, forget: DataFrame | None = None
    ) -> None:
        """Upsert ``updates_df`` and delete the keys in ``forget``, unless the batch has already been applied."""
        changes_df = updates_df.withColumn("_gone", lit(False))
        if forget is not None:
            changes_df = changes_df.unionByName(
                forget.select(self.key, lit(True).alias("_gone")),
                allowMissingColumns=True,
            )
        self._table.upsert(batch_id, self._in_slot_order(changes_df), self._folded)
        self._table.remove_own_superseded()

    def _folded(self, changes_df: DataFrame) -> DataFrame:
        """Prepare compacted changes for writing, keeping tombstones only if there is a base snapshot to mask."""
        return self._in_slot_order(
            changes_df if self._table.has_base() else changes_df.filter("NOT _gone")
        )

    def _with_slot(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_slot", shiftrightunsigned(xxhash64(self.key), 64 - _SLOT_BITS).cast("int")
        )

    def _in_slot_order(self, df: DataFrame) -> DataFrame:
        num_partitions = get_shuffle_partitions(self.spark)
        partition_id = shiftright(
            col("_slot").cast("long") * num_partitions, _SLOT_BITS
        ).cast("int")
        return (
            self._with_slot(df)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("_slot")
        )

    def _sought(self, keys_df: DataFrame) -> str | None:
        """Build a pruning predicate on the keys' hash slots, or return None if there are too many or no stored data."""
        if not (self._table.has_base() or self._table.batches()):
            return None
        slots = [
            slot
            for (slot,) in self._with_slot(keys_df)
            .select("_slot")
            .distinct()
            .take(MAX_LOOKUP_KEYS + 1)
        ]
        return (
            build_range_predicate("_slot", slots)
            if len(slots) <= MAX_LOOKUP_KEYS
            else None
        )

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.filter("NOT _gone").drop("_slot", "_gone")
