"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import configure_session


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one ``folder``.

    After a restart, Spark reruns the unfinished micro-batch with the same batch ID. Jobs key each write
    by that ID and read their own state as it was before that batch, so retries are idempotent: they complete
    any missing writes without duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before :meth:`process`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger at interval ``every`` (e.g. ``"1 minute"``), or stop once caught up if unset."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/_checkpoint").start()
