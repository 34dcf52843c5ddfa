"""Hourly aggregates with two strategies for late data: update the affected hour, or finalize it after a cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from tillwatch.functions.arithmetic import is_true, total
from tillwatch.operators.periods import (
    BASELINE_HOURS,
    aggregate_by_period,
    with_rolling_baseline,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.batches import BatchLog, MergeOnReadTable
from tillwatch.sources.scratch import broadcast_if_small, settle
from tillwatch.streaming.job import StreamJob

ALLOWED_LATENESS_HOURS = 24

_REPORT_SCHEMA = (
    "hour int, txn_count bigint, fraud_count bigint, fraud_rate double, total_amount double, fraud_amount double, "
    "fraud_rate_zscore_like double, fraud_count_spike_flag boolean, fraud_rate_spike_flag boolean"
)
_TOTAL_COLUMNS = ("delivery_count", "fraud_count", "total_amount")
_TOTALS_SCHEMA = (
    "hour int, delivery_count bigint, fraud_count bigint, total_amount double"
)


class HourlyMonitoring(StreamJob):
    """Maintains hourly metrics and spike flags. A row updates its hour and subsequent baselines, however late it is.

    Spark's state store holds one row of totals per hour.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, baseline_hours: int = BASELINE_HOURS
    ):
        super().__init__(spark, folder)
        self.baseline_hours = baseline_hours
        self._report = MergeOnReadTable(
            spark, f"{folder}/report", ["hour"], _REPORT_SCHEMA
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return aggregate_by_period(super().prepare(*streams), "hour")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_report_df = self._report.current(before=batch_id)
        report_df = settle(
            with_rolling_baseline(batch_df, "hour", self.baseline_hours).select(
                *previous_report_df.columns
            )
        )
        self._report.upsert(batch_id, report_df.subtract(previous_report_df))

    def result(self) -> DataFrame:
        """Return one row per observed hour."""
        return self._report.current()


class FinalizedHourlyTotals(StreamJob):
    """Publishes an hour's totals exactly once, when it falls more than ``open_hours`` behind the latest step.

    A row is late if its hour was closed before its source batch began. Source batches must arrive complete and in
    ``batch_no`` order, but one micro-batch may contain several. A watermark is unsuitable because it drops
    late rows instead of routing them to a separate output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, open_hours: int = ALLOWED_LATENESS_HOURS
    ):
        super().__init__(spark, folder)
        self.open_hours = open_hours
        self.published = BatchLog(spark, f"{folder}/published", _TOTALS_SCHEMA)
        self.late = BatchLog(spark, f"{folder}/late")
        self._hours = BatchLog(
            spark,
            f"{folder}/hours",
            f"{_TOTALS_SCHEMA}, late_count bigint, is_closed boolean",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = settle(self._judge(batch_df, self._hours.latest(before=batch_id)))
        late_keys_df = (
            broadcast_if_small(flagged_df)
            .filter("is_late")
            .select("batch_no", col("hour").alias("step"))
        )
        late_df = batch_df.join(late_keys_df, ["batch_no", "step"], "left_semi").select(
            *batch_df.columns
        )

        is_late = col("is_late")
        hourly_df = (
            flagged_df.coalesce(1)
            .groupBy("hour")
            .agg(
                *(
                    total(when(~is_late, col(name))).alias(name)
                    for name in _TOTAL_COLUMNS
                ),
                total(
                    when(is_late, col("delivery_count")).otherwise(col("late_count"))
                ).alias("late_count"),
                F.max("closes").alias("is_closed"),
                is_true(F.max("is_closed")).alias("was_closed"),
            )
        )
        newly_closed_df = hourly_df.filter(
            "is_closed AND NOT was_closed AND delivery_count > 0"
        ).select("hour", *_TOTAL_COLUMNS)
        run_concurrently(
            self.spark,
            [
                lambda: self.late.append(batch_id, late_df),
                lambda: self.published.append(batch_id, newly_closed_df),
                lambda: self._hours.append(batch_id, hourly_df.drop("was_closed")),
            ],
        )

    def _judge(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Union the stored hours with new totals per source batch and hour, and add ``is_late`` and ``closes`` flags."""
        new_totals_df = batch_df.groupBy("batch_no", col("step").alias("hour")).agg(
            count("*").alias("delivery_count"),
            count_if(col("isfraud") == 1).alias("fraud_count"),
            total("amount").alias("total_amount"),
        )
        # Stored hours have a null batch_no, so they sort before every source batch.
        batch_window = Window.orderBy(col("batch_no").cast("bigint").asc_nulls_first())

        def is_closed_as_of(frame_end: int) -> Column:
            max_hour = F.max("hour").over(
                batch_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
            return is_true(col("hour") < max_hour.cast("bigint") - self.open_hours)

        return state_df.unionByName(
            new_totals_df, allowMissingColumns=True
        ).withColumns(
            {
                "is_late": isnotnull("batch_no") & is_closed_as_of(-1),
                "closes": is_closed_as_of(Window.unboundedFollowing),
            }
        )

    def result(self) -> DataFrame:
        """Return every hour seen so far, open or closed, with its count of late rows."""
        return self._hours.latest()
