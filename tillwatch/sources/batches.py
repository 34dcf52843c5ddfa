"""Incremental Parquet tables with exactly-once batch writes.

Each batch is a regular Spark write to a new folder and is committed once Spark writes the success
marker. Partial writes are invisible to readers, replayed batches are detected by batch ID, and
existing batches are never rewritten. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, rank, substring_index
from pyspark.sql.types import StructType

from tillwatch.sources import files
from tillwatch.sources.scratch import create_local_dataframe

BatchId = int | str

# The change log is compacted when a reader would otherwise have to open more folders than this.
MAX_OPEN_CHANGES = 64
_COMPACTED_PREFIX = "folded"


def _parse_batch_id(folder: str) -> str:
    """Extract the batch ID from a folder name of the form ``<sequence>.<batch_id>.<attempt>``."""
    return folder.partition(".")[2].rpartition(".")[0]


def _find_compaction_indices(folders: Sequence[str]) -> list[int]:
    return [
        index
        for index, name in enumerate(folders)
        if _parse_batch_id(name).startswith(_COMPACTED_PREFIX)
    ]


def is_batch_log(spark: SparkSession, path: str) -> bool:
    return any(
        re.fullmatch(r"\d{9}\..+\.\w{8}", name)
        for name in files.list_completed_folders(spark, path)
    )


def _batch_sequence_column() -> Column:
    """Return the sequence number of each row's batch, parsed from its file path."""
    return substring_index(
        substring_index("_metadata.file_path", "/", -2), ".", 1
    ).cast("int")


class BatchLog:
    """An append-only table. Without a ``schema``, it cannot be read until a batch has been written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own_folders: set[str] = set()

    def folders(self, before: BatchId | None = None) -> list[str]:
        """List the committed folders in write order, optionally only those written before batch ``before``."""
        return list(
            takewhile(
                lambda name: _parse_batch_id(name) != str(before),
                files.list_completed_folders(self.spark, self.path),
            )
        )

    def batches(self) -> list[str]:
        """List the batch IDs in write order."""
        return [_parse_batch_id(name) for name in self.folders()]

    def has(self, batch_id: BatchId) -> bool:
        return str(batch_id) in self.batches()

    def pending(self, feed_df: DataFrame) -> list[int]:
        """Return the feed's ``batch_no`` values that have not been appended yet, in ascending order."""
        committed_df = create_local_dataframe(
            self.spark, [{"done": name} for name in self.batches()], "done string"
        )
        pending_df = (
            feed_df.select("batch_no")
            .distinct()
            .join(committed_df, expr("string(batch_no) = done"), "left_anti")
        )
        return sorted(batch_no for (batch_no,) in pending_df.collect())

    def append(self, batch_id: BatchId, df: DataFrame) -> None:
        """Append a batch, skipping the write if its ID is already committed."""
        folders = self.folders()
        if str(batch_id) not in map(_parse_batch_id, folders):
            sequence = int(folders[-1].partition(".")[0]) + 1 if folders else 0
            name = f"{sequence:09d}.{batch_id}.{uuid.uuid4().hex[:8]}"
            files.write_parquet(df, f"{self.path}/{name}")
            self._own_folders.add(name)
        self.schema = self.schema or df.schema

    def remove_own(self, folders: Collection[str]) -> None:
        """Delete any of ``folders`` written by this instance. Replays of their batches are no longer detected."""
        for name in sorted(self._own_folders.intersection(folders)):
            files.remove_own(self.spark, f"{self.path}/{name}")
            self._own_folders.remove(name)

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the given folders, or all committed folders by default."""
        folders = self.folders() if folders is None else folders
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*(f"{self.path}/{name}" for name in folders))
        if self.schema is None:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        return create_local_dataframe(self.spark, [], self.schema)

    def latest(self, before: BatchId | None = None) -> DataFrame:
        """Read the latest batch. Intended for small tables where each batch is a full snapshot."""
        return self.read(self.folders(before)[-1:])


class MergeOnReadTable:
    """An optional base table plus a change log, merged by key at read time.

    The cost of an upsert depends on the batch size, not the base table size. Changes are resolved by the
    highest ``version`` column, or by write order if none is given. Keys must be non-null but need not be unique.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        version: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._version = version
        self._log = BatchLog(spark, f"{path}/_changes", schema)

    def has_base(self) -> bool:
        return files.is_complete(self.spark, self.path)

    def batches(self) -> list[str]:
        """List the applied batch IDs in write order, excluding compactions."""
        return [
            name
            for name in self._log.batches()
            if not name.startswith(_COMPACTED_PREFIX)
        ]

    def rows_of(self, batch_ids: Collection[str]) -> DataFrame:
        """Read all rows written by the given batches, including superseded ones."""
        return self._log.read(
            [name for name in self._log.folders() if _parse_batch_id(name) in batch_ids]
        )

    def pending(self, feed_df: DataFrame) -> list[int]:
        return self._log.pending(feed_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, using ``df`` as the new base."""
        files.write_parquet(df, self.path, "overwrite")
        self._log.schema = df.schema

    def upsert(
        self,
        batch_id: BatchId,
        df: DataFrame,
        on_compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``df`` by key, unless this batch ID has already been applied.

        If earlier changes are compacted first, ``on_compact`` can transform them before they are written.
        """
        if len(self._open_folders()) >= MAX_OPEN_CHANGES and not self._log.has(
            batch_id
        ):
            self._log.append(
                f"{_COMPACTED_PREFIX}-{batch_id}",
                on_compact(self.changes()) if on_compact else self.changes(),
            )
        self._log.append(batch_id, df)

    def remove_own_superseded(self) -> None:
        """Delete this instance's folders from before the second-to-last compaction; later ones may still be in use."""
        folders = self._log.folders()
        if len(compaction_indices := _find_compaction_indices(folders)) > 1:
            self._log.remove_own(folders[: compaction_indices[-2]])

    def base(self, among: DataFrame | None = None) -> DataFrame:
        """Read the base table without applying any changes."""
        reader = (
            self.spark.read.schema(self._log.schema)
            if self._log.schema
            else self.spark.read
        )
        return self._restrict(reader.parquet(self.path), among)

    def untouched(self) -> DataFrame:
        """Return the base rows whose keys are not in the change log."""
        return self._without(self.base(), self._open_folders())

    def changes(
        self,
        before: BatchId | None = None,
        among: DataFrame | None = None,
        key_filter: str | None = None,
    ) -> DataFrame:
        """Return the latest version of each key in the change log."""
        folders = self._open_folders(before)
        changes_df = self._log.read(folders).filter(key_filter or "true")
        if len(folders) <= 1:
            return self._restrict(changes_df, among)
        version = col(self._version) if self._version else _batch_sequence_column()
        version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        return (
            self._restrict(changes_df.withColumn("_version", version), among)
            .withColumn("_age", rank().over(version_window))
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def current(
        self,
        before: BatchId | None = None,
        among: DataFrame | None = None,
        key_filter: str | None = None,
    ) -> DataFrame:
        """Return the merged table, optionally as it was ``before`` a batch or limited to the keys in ``among``.

        ``key_filter`` is a predicate pushed down to every scan. It must match either all versions of a key or none.
        """
        if not self.has_base():
            return self.changes(before, among, key_filter)
        folders = self._open_folders(before)
        unchanged_df = self._without(
            self.base(among).filter(key_filter or "true"), folders, key_filter
        )
        return (
            unchanged_df.unionByName(self.changes(before, among, key_filter))
            if folders
            else unchanged_df
        )

    def _without(
        self, base_df: DataFrame, folders: Sequence[str], key_filter: str | None = None
    ) -> DataFrame:
        if not folders:
            return base_df
        changes_df = self._log.read(folders).filter(key_filter or "true")
        return base_df.join(changes_df, self.keys, "left_anti").select(*base_df.columns)

    def _open_folders(self, before: BatchId | None = None) -> list[str]:
        folders = self._log.folders(before)
        return folders[max(_find_compaction_indices(folders), default=0) :]

    def _restrict(self, df: DataFrame, among: DataFrame | None) -> DataFrame:
        if among is None:
            return df
        return df.join(
            among.select(*self.keys).distinct(), self.keys, "left_semi"
        ).select(*df.columns)
