"""Data profiling of raw input before ingestion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.operators import profiling
from tillwatch.operators.quantiles import QUARTILES
from tillwatch.operators.reshape import to_report_section, union_all
from tillwatch.schema import FIELDS, LABEL_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import settle
from tillwatch.sources.tables import read_transactions


@dataclass(frozen=True)
class DataProfile:
    """Profiling result.

    ``figures`` holds the metrics as ``(section, subject, metric, value)``. ``columns`` holds each column's data
    type and most frequent string value.
    """

    figures: DataFrame
    columns: DataFrame


def profile_source(
    spark: SparkSession, source: str, row_limit: int | None = None
) -> DataProfile:
    """Profile CSV exports or a table: shape, missing values, exact statistics, category counts and time range.

    With ``row_limit``, only the first rows are profiled, and CSV input is read only partially.
    """
    transactions = read_transactions(spark, source, FIELDS, row_limit)
    schema_profile, column_stats = run_concurrently(
        spark,
        [
            lambda: settle(profiling.profile_schema(transactions)),
            lambda: settle(profiling.describe_columns(transactions)),
        ],
    )
    column_profile = schema_profile.join(column_stats, "column_name")

    def build_column_section(column_names: tuple[str, ...], *metrics: str) -> DataFrame:
        return to_report_section(
            column_profile.filter(col("column_name").isin(*column_names)),
            "column",
            "column_name",
            metrics,
        )

    shape = schema_profile.agg(
        F.max("row_count").alias("row_count"), count("*").alias("column_count")
    )
    category_counts = profiling.compute_value_counts(
        transactions, ["type", *LABEL_FIELDS]
    ).filter("category IS NOT NULL")
    sections = [
        to_report_section(shape, "shape"),
        build_column_section(FIELDS, "value_count", "missing_count"),
        build_column_section(NUMERIC_FIELDS, "mean", "std", "min", *QUARTILES, "max"),
        build_column_section(TEXT_FIELDS, "unique_count", "top_count").fillna(
            0, ["value"]
        ),
        category_counts.selectExpr(
            "column_name AS section",
            "category AS subject",
            "'txn_count' AS metric",
            "double(txn_count) AS value",
        ),
        to_report_section(
            profiling.compute_time_coverage(transactions).drop(
                "observed_hours", "empty_hours"
            ),
            "time",
        ),
    ]
    return DataProfile(
        union_all(sections),
        column_profile.orderBy("column_no").select(
            "column_name", "data_type", "top_value"
        ),
    )
