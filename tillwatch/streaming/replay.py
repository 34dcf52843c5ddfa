"""Replay stored rows through a streaming job, to backfill it or test it on historical data."""

from __future__ import annotations

from itertools import zip_longest
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, pmod, spark_partition_id, xxhash64

from tillwatch.session import get_shuffle_partitions
from tillwatch.sources import exports, files
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

_BATCH_COLUMN = "increment"


def _hash_bucket(column: str, increments: int) -> Column:
    return pmod(xxhash64(column), increments)


class ReplaySource:
    """Rows staged in numbered batches, with a ``stream`` that reads each batch once it is moved to the landing folder."""

    stream: DataFrame

    def __init__(self, spark: SparkSession):
        folder = create_scratch_folder(spark, "replay")
        self.spark = spark
        self.waiting = f"{folder}/waiting"
        self.landing = f"{folder}/landing"
        files.make_folder(spark, self.landing)

    @classmethod
    def numbered(cls, df: DataFrame, batch_id_expr: Column) -> Self:
        """Stage one batch per value of an integer expression, to be replayed in ascending order."""
        source = cls(df.sparkSession)
        files.write_parquet(
            df.withColumn(_BATCH_COLUMN, batch_id_expr),
            source.waiting,
            partition_by=_BATCH_COLUMN,
        )
        reader = df.sparkSession.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        source.stream = reader.parquet(source.landing)
        return source

    @classmethod
    def shuffled(
        cls,
        df: DataFrame,
        hash_col: str = "row_id",
        increments: int = DEFAULT_NUM_BATCHES,
    ) -> Self:
        """Hash-partition the rows into batches, so that most rows arrive late."""
        return cls.numbered(df, _hash_bucket(hash_col, increments))

    @classmethod
    def ordered(
        cls, df: DataFrame, *order_cols: str, increments: int = DEFAULT_NUM_BATCHES
    ) -> Self:
        """Range-partition the rows by ``order_cols`` into consecutive batches of roughly equal size."""
        partitions_per_batch = get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.repartitionByRange(
            increments * partitions_per_batch, *order_cols
        )
        return cls.numbered(
            partitioned_df, floor(spark_partition_id() / partitions_per_batch)
        )

    @classmethod
    def of_exports(
        cls, archive_df: DataFrame, increments: int = DEFAULT_NUM_BATCHES
    ) -> Self:
        """Restore CSV exports from a line archive, assigning each whole file to a batch by hashing its name."""
        source = cls(archive_df.sparkSession)
        bucketed_df = archive_df.withColumn(
            _BATCH_COLUMN, _hash_bucket("file_name", increments)
        )
        exports.restore_exports(bucketed_df, source.waiting, _BATCH_COLUMN)
        source.stream = exports.scan_text(
            archive_df.sparkSession.readStream, source.landing
        )
        return source

    def remaining(self) -> list[int]:
        """Return the IDs of the batches that are still staged, in ascending order."""
        names = files.list_names(self.spark, self.waiting)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(_BATCH_COLUMN)
        )

    def land(self, batch_id: int) -> None:
        """Move one staged batch to the landing folder."""
        file_system, source_path = files.resolve_hadoop_path(
            self.spark, f"{self.waiting}/{_BATCH_COLUMN}={batch_id}"
        )
        _, target_path = files.resolve_hadoop_path(
            self.spark, f"{self.landing}/{batch_id}"
        )
        if not file_system.rename(source_path, target_path):
            raise OSError(f"increment {batch_id} could not be moved to {self.landing}")


def replay(job: StreamJob, *sources: ReplaySource) -> DataFrame:
    """Feed the job one batch per source at a time, resuming from its checkpoint each time, and return its result."""
    for batch_ids in zip_longest(*(source.remaining() for source in sources)):
        for source, batch_id in zip(sources, batch_ids):
            if batch_id is not None:
                source.land(batch_id)
        job.start(*(source.stream for source in sources)).awaitTermination()
    return job.result()
