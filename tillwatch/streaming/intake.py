"""Streaming jobs that ingest CSV exports, validate rows and deduplicate transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when

from tillwatch.functions.arithmetic import safe_ratio, total
from tillwatch.operators.audit import aggregate_audit_counters
from tillwatch.operators.reshape import explode_labeled_rows
from tillwatch.operators.validation import VALIDATION_FLAGS, filter_suspicious_rows
from tillwatch.schema import FIELD_TYPES, FIELDS
from tillwatch.session import run_concurrently
from tillwatch.sources import exports
from tillwatch.sources.batches import BatchLog
from tillwatch.sources.scratch import temporary_tables
from tillwatch.streaming.job import StreamJob

_LOAD_SCHEMA = (
    "file_name string, line_count bigint, empty_count bigint, accepted_count bigint, rejected_count bigint, "
    "fraud_count bigint, total_amount double"
)


class ExportIngest(StreamJob):
    """Ingests each CSV export in a landing folder exactly once. Files must appear atomically, e.g. by rename.

    ``read_transactions`` assigns the same row IDs to ``folder/transactions`` as to a batch load of the same exports.
    """

    def __init__(self, spark: SparkSession, folder: str, landing_folder: str):
        super().__init__(spark, folder)
        self.landing = landing_folder
        self.transactions = BatchLog(spark, f"{folder}/transactions")
        self.quarantine = BatchLog(spark, f"{folder}/quarantine")
        self._refused = BatchLog(
            spark, f"{folder}/refused_files", "file_name string, reason string"
        )
        self._loads = BatchLog(spark, f"{folder}/loads", _LOAD_SCHEMA)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the given stream or, if there is none, stream the landing folder with default options."""
        return (
            super().prepare(*streams)
            if streams
            else exports.scan_text(self.spark.readStream, self.landing)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark) as materializer:
            parsed_df = exports.parse_lines(
                exports.ExportLines(batch_df, self.landing), materializer
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.transactions.append(
                        batch_id, exports.get_accepted_records(parsed_df)
                    ),
                    lambda: self.quarantine.append(
                        batch_id, exports.rejected_lines(parsed_df)
                    ),
                    lambda: self._loads.append(
                        batch_id, exports.summarize_load(parsed_df)
                    ),
                    lambda: self._refused.append(
                        batch_id, exports.refused_files(parsed_df)
                    ),
                ],
            )
        exports.log_rejected_files(self._refused.latest())

    def refused_files(self) -> DataFrame:
        """Return all exports with an invalid header, plus any hidden files in the landing folder."""
        return self._refused.read().unionByName(
            exports.find_hidden_files(self.spark, self.landing)
        )

    def result(self) -> DataFrame:
        """Return the load summary of every export."""
        return self._loads.read()


class QualityAudit(StreamJob):
    """Routes suspicious transactions to a review table and maintains running counts for each validation check."""

    _COUNTERS = ("rows", *VALIDATION_FLAGS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.review = BatchLog(spark, f"{folder}/review")
        schema = ", ".join(
            ["isfraud int", *(f"{counter} bigint" for counter in self._COUNTERS)]
        )
        self._counts = BatchLog(spark, f"{folder}/counts", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_counts_df = self._counts.latest(before=batch_id)
        counts_df = (
            previous_counts_df.unionByName(
                aggregate_audit_counters(batch_df, ["isfraud"]).select(
                    *previous_counts_df.columns
                )
            )
            .groupBy("isfraud")
            .agg(*(F.sum(counter).alias(counter) for counter in self._COUNTERS))
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.review.append(batch_id, filter_suspicious_rows(batch_df)),
                lambda: self._counts.append(batch_id, counts_df),
            ],
        )

    def result(self) -> DataFrame:
        """Return each check's count of flagged rows, count of flagged fraud rows and flag rate over all rows seen."""
        is_fraud = col("isfraud") == 1
        metrics_by_flag = {
            flag: {
                "flag_count": total(flag),
                "fraud_count": total(when(is_fraud, col(flag))),
                "rows_seen": total("rows"),
            }
            for flag in VALIDATION_FLAGS
        }
        checks_df = self._counts.latest().agg(
            explode_labeled_rows("flag_name", metrics_by_flag)
        )
        return checks_df.withColumn("flag_rate", safe_ratio("flag_count", "rows_seen"))


class Deduplication(StreamJob):
    """Emits each distinct transaction once. State never expires, so duplicates are dropped however late they arrive.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them before
    the shuffle, and a transaction is new if and only if all its occurrences arrived in the same micro-batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
        )
        self._passed = BatchLog(spark, f"{folder}/transactions", schema)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the micro-batch start time. It is checkpointed, so retries reuse it.
        timestamped_df = (
            super().prepare(*streams).withColumn("arrived", current_timestamp())
        )
        return timestamped_df.groupBy(*FIELDS).agg(
            (F.min("arrived") == F.max("arrived")).alias("is_new")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._passed.has(batch_id):
            # Spark commits a micro-batch's state only after all its rows are consumed.
            batch_df.count()
        self._passed.append(batch_id, batch_df.filter("is_new").select(*FIELDS))

    def result(self) -> DataFrame:
        """Return all deduplicated transactions emitted so far."""
        return self._passed.read()
