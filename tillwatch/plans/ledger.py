"""Incremental maintenance of the ledger table and its hourly report from a change feed.

A feed has one row per delivery: ``delivery_id``, ``batch_no``, ``row_id`` and a full version of that
transaction. Batches may be replayed or arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, lit, struct, when

from tillwatch.functions.pruning import build_range_predicate
from tillwatch.operators.corrections import get_latest_deliveries
from tillwatch.operators.periods import aggregate_by_period_and_type
from tillwatch.schema import FIELDS
from tillwatch.sources.batches import MergeOnReadTable
from tillwatch.sources.scratch import settle


class Ledger:
    """Transactions keyed by ``row_id``, keeping the version with the highest delivery ID. Rows are never deleted."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = MergeOnReadTable(
            spark, f"{base_dir}/ledger", ["row_id"], version="last_delivery_id"
        )

    def start(self, transactions: DataFrame) -> None:
        """Write the base snapshot. Does nothing if the ledger is already initialized."""
        if not self.table.has_base():
            null_delivery_id = lit(None).cast("bigint").alias("last_delivery_id")
            # Sort by step to enable data skipping for time filters.
            self.table.replace(
                transactions.select(
                    "row_id", *FIELDS, null_delivery_id
                ).sortWithinPartitions("step")
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the pending batches in ascending ``batch_no`` order."""
        for batch_no in self.table.pending(feed):
            self.table.upsert(
                batch_no,
                get_latest_deliveries(feed.filter(col("batch_no") == batch_no)),
            )

    def rows(self) -> DataFrame:
        """Return the current rows with a ``status`` of ``inserted``, ``updated`` or ``unchanged``.

        The status is relative to the base snapshot, and only delivered IDs are compared. The base snapshot is not
        shuffled as long as those IDs are few enough to broadcast.
        """
        untouched_df = self.table.untouched().withColumn("status", lit("unchanged"))
        if not (batches := self.table.batches()):
            return untouched_df
        base_df = self.table.base(among=self.table.rows_of(batches))
        status = (
            when(isnull("opening"), "inserted")
            .when(equal_null(struct(*FIELDS), "opening"), "unchanged")
            .otherwise("updated")
        )
        base_versions = base_df.select("row_id", struct(*FIELDS).alias("opening"))
        changes_df = self.table.changes().join(base_versions, "row_id", "left")
        return untouched_df.unionByName(
            changes_df.withColumn("status", status).drop("opening")
        )


class IncrementalTypeReport:
    """Hourly report by transaction type, kept in sync with a ledger by recomputing only the affected hours."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.ledger = Ledger(spark, base_dir)
        self._hours = MergeOnReadTable(spark, f"{base_dir}/hours", ["hour"])

    def start(self, transactions: DataFrame) -> None:
        """Initialize the ledger and its report, skipping whichever already exists."""
        self.ledger.start(transactions)
        if not self._hours.has_base():
            self._hours.replace(
                aggregate_by_period_and_type(self.ledger.table.base(), "hour")
            )

    def merge(self, feed: DataFrame) -> None:
        """Merge a feed into the ledger, then recompute the hours that pending batches add rows to or remove rows from.

        The result is upserted under the last pending batch's name, which serves as the report's high-water mark.
        """
        self.ledger.merge(feed)
        ledger_table = self.ledger.table
        applied = self._hours.batches()
        batches = ledger_table.batches()
        pending = batches[batches.index(applied[-1]) + 1 :] if applied else batches
        if not pending:
            return
        incoming_df = ledger_table.rows_of(pending)
        previous_df = ledger_table.current(before=pending[0], among=incoming_df)
        affected_hours = settle(
            incoming_df.unionByName(previous_df)
            .select(col("step").alias("hour"))
            .distinct()
        )
        hour_filter = build_range_predicate(
            "step", [hour for (hour,) in affected_hours.collect()]
        )
        # An hour with no remaining transactions gets a single tombstone row with a null type.
        recomputed_df = affected_hours.join(
            aggregate_by_period_and_type(
                ledger_table.current().filter(hour_filter), "hour"
            ),
            "hour",
            "left",
        )
        self._hours.upsert(pending[-1], recomputed_df)

    def rows(self) -> DataFrame:
        """Return the current report."""
        return self._hours.current().filter("type IS NOT NULL")
