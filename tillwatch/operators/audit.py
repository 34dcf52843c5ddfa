"""Data-quality counts over a ledger.

Apart from duplicates, everything an audit reports follows from additive counters. One scan tallies
them, and tallies of separate batches can be added later without reading the batches again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
)

from tillwatch.functions.arithmetic import safe_ratio, total
from tillwatch.operators.cleaning import deduplicate, count_null_columns
from tillwatch.operators.ordering import with_row_number
from tillwatch.operators.reshape import unpivot_metrics
from tillwatch.operators.validation import VALIDATION_FLAGS, with_validation_flags
from tillwatch.schema import FIELDS

CHUNK_ROWS = 250_000
COUNTERS = ("rows", "fraud", *VALIDATION_FLAGS, *(f"missing_{name}" for name in FIELDS))


def aggregate_audit_counters(
    transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """The audit counters and ``amount_sum`` per group. Counters that a report doesn't use are never computed."""
    return (
        with_validation_flags(transactions)
        .groupBy(*by)
        .agg(
            count("*").alias("rows"),
            count_if(col("isfraud") == 1).alias("fraud"),
            *(count_if(flag).alias(flag) for flag in VALIDATION_FLAGS),
            *(count_if(isnull(name)).alias(f"missing_{name}") for name in FIELDS),
            total("amount").alias("amount_sum"),
        )
    )


def missing_values(tallies: DataFrame) -> DataFrame:
    """Nulls per field, the most first."""
    return (
        tallies.agg(*(total(f"missing_{name}").alias(name) for name in FIELDS))
        .unpivot([], list(FIELDS), "column_name", "missing_count")
        .orderBy(desc("missing_count"), "column_name")
    )


def flag_summary(tallies: DataFrame) -> DataFrame:
    """How often each validation check fires, the most frequent first."""
    return (
        tallies.agg(
            *(total(counter).alias(counter) for counter in ("rows", *VALIDATION_FLAGS))
        )
        .unpivot(["rows"], list(VALIDATION_FLAGS), "flag_name", "flag_count")
        .select(
            "flag_name",
            "flag_count",
            safe_ratio("flag_count", "rows").alias("flag_rate"),
        )
        .orderBy(desc("flag_count"), "flag_name")
    )


def summarize_class_balance(tallies: DataFrame) -> DataFrame:
    """Rows and share of each label, from tallies by ``isfraud``."""
    return (
        tallies.groupBy("isfraud")
        .agg(F.sum("rows").alias("count"))
        .withColumn(
            "rate", safe_ratio("count", F.sum("count").over(Window.partitionBy()))
        )
        .orderBy("isfraud")
    )


def summarize_type_risk(tallies: DataFrame) -> DataFrame:
    """Volume and fraud per type, the riskiest first, from tallies by ``type``. Null amounts count as 0."""
    return (
        tallies.filter("type IS NOT NULL")
        .groupBy("type")
        .agg(
            F.sum("rows").alias("txn_count"),
            F.sum("fraud").alias("fraud_count"),
            F.sum("amount_sum").alias("amount_sum"),
        )
        .withColumn("fraud_rate", safe_ratio("fraud_count", "txn_count"))
        .withColumn("avg_amount", safe_ratio("amount_sum", "txn_count"))
        .orderBy(desc("fraud_rate"), "type")
    )


def count_duplicate_rows(transactions: DataFrame) -> DataFrame:
    """One row whose ``value`` is rows minus distinct rows, so three copies count as two."""
    return deduplicate(transactions).agg(total(col("copies") - 1).alias("value"))


def audit_summary(
    tallies: DataFrame, duplicates: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """The five headline figures of an audit, given the result of :func:`duplicate_rows`."""
    rows, fraud = total("rows"), total("fraud")
    figures = tallies.agg(
        rows.alias("row_count"),
        ceil(rows / chunk_rows).alias("chunk_count"),
        fraud.alias("fraud_count"),
        safe_ratio(fraud, rows).alias("fraud_rate"),
    ).withColumn("duplicate_rows", duplicates.scalar())
    return unpivot_metrics(
        figures,
        ["row_count", "chunk_count", "duplicate_rows", "fraud_count", "fraud_rate"],
    )


def unpivot_counters(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tallies as rows of ``(*by, counter, batch_count)``."""
    return tallies.unpivot(list(by), list(COUNTERS), "counter", "batch_count")


def merge_running_counts(totals: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's ``batch_count`` to each counter's ``running_count``. A counter absent on one side is 0."""
    return (
        totals.select("counter", "running_count")
        .join(batch.select("counter", "batch_count"), "counter", "full")
        .fillna(0)
        .select(
            "counter",
            "batch_count",
            expr("running_count + batch_count").alias("running_count"),
        )
    )


def audit_by_chunk(
    transactions: DataFrame, chunk_sizes: Sequence[int] = (CHUNK_ROWS,)
) -> DataFrame:
    """Audit consecutive chunks in arrival order, to show where in the log the trouble lies.

    A row is a duplicate if it equals an earlier row of any chunk.
    """
    slim = transactions.select(
        "row_id", "step", "isfraud", count_null_columns(FIELDS).alias("missing_cells")
    )
    first_copies = deduplicate(transactions).select("row_id", "copies")
    return (
        with_row_number(slim, ["row_id"], "position")
        .join(first_copies, "row_id", "left")
        .withColumn("chunk_size", explode(lit(list(chunk_sizes))))
        .groupBy("chunk_size", expr("position div chunk_size").alias("chunk_no"))
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.min("step").alias("min_step"),
            F.max("step").alias("max_step"),
            count_if(col("isfraud") == 1).alias("fraud_count"),
            F.sum("missing_cells").alias("missing_cells"),
            count_if(isnull("copies")).alias("duplicate_rows"),
        )
    )
