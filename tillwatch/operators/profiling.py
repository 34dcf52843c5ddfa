"""Column profiling for any DataFrame: schema, missing and infinite values, ranges and frequencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    element_at,
    expr,
    lit,
    struct,
)

from tillwatch.functions.arithmetic import safe_ratio
from tillwatch.functions.clock import HOURS_PER_DAY
from tillwatch.operators.quantiles import MEDIAN, QUARTILES, compute_exact_quantiles
from tillwatch.operators.reshape import (
    explode_labeled_rows,
    lookup_column_name,
    unpivot_numeric_columns,
)
from tillwatch.sources.scratch import create_local_dataframe


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count total and non-null rows per column in one scan, as ``(column_name, row_count, value_count)``."""
    count_exprs = {
        name: {"row_count": count("*"), "value_count": count(name)} for name in columns
    }
    return df.agg(explode_labeled_rows("column_name", count_exprs))


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, and non-null and null counts."""
    return _with_schema_info(value_counts(df, df.columns), df).selectExpr(
        "column_name",
        "column_no",
        "data_type",
        "row_count",
        "value_count AS non_null_count",
        "row_count - value_count AS missing_count",
    )


def _with_schema_info(profile_df: DataFrame, source_df: DataFrame) -> DataFrame:
    column_no = array_position(lit(source_df.columns), col("column_name")).cast("int")
    data_type = element_at(lit([dtype for _, dtype in source_df.dtypes]), column_no)
    return profile_df.withColumns({"column_no": column_no, "data_type": data_type})


def _fill_missing_columns(profile_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each column that had no values to aggregate."""
    names_df = create_local_dataframe(
        profile_df.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name string",
    )
    count_columns = [name for name in profile_df.columns if name.endswith("_count")]
    return names_df.join(profile_df, "column_name", "left").fillna(0, count_columns)


def describe_numeric_columns(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quantiles of each column's finite values."""
    return finalize_numeric_profile(
        compute_exact_quantiles(df, columns, levels, moments=True), columns
    )


def finalize_numeric_profile(
    profile_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Extend quantiles and moments with the sample standard deviation and a row per column without finite values."""
    return _fill_missing_columns(profile_df, columns).withColumn(
        "std", expr("sqrt(try_divide(squares, value_count - 1))")
    )


def describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count, distinct count and mode (the lowest value on ties)."""
    frequencies_df = compute_value_counts(df, columns).filter("category IS NOT NULL")
    most_frequent = F.min(struct((-col("txn_count")).alias("rarity"), "category"))
    modes_df = frequencies_df.groupBy("column_name").agg(
        count("*").alias("unique_count"),
        most_frequent["category"].alias("top_value"),
        F.max("txn_count").alias("top_count"),
    )
    return (
        value_counts(df, columns)
        .drop("row_count")
        .join(modes_df, "column_name", "left")
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Union the numeric and string profiles of a DataFrame that has columns of both types."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    numeric_profile_df = describe_numeric_columns(
        df, [name for name in df.columns if name not in string_columns]
    )
    return numeric_profile_df.select(
        "column_name", "value_count", "mean", "std", "min", *QUARTILES, "max"
    ).unionByName(describe_string_columns(df, string_columns), allowMissingColumns=True)


def compute_numeric_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's data type, min, max, mean and exact median as a quick sanity check."""
    profile_df = _with_schema_info(describe_numeric_columns(df, columns, MEDIAN), df)
    return profile_df.select("column_name", "data_type", "min", "max", "mean", "median")


def compute_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value in each column, including null, in one scan."""
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    return (
        strings_df.unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("txn_count"))
    )


def compute_time_coverage(transactions: DataFrame) -> DataFrame:
    """Return the time range of the transactions and the number of hours in it that have no rows."""
    hours_covered = F.max("step").cast("bigint") - F.min("step") + 1
    return (
        transactions.select("step")
        .distinct()
        .agg(
            F.min("step").alias("min_step"),
            F.max("step").alias("max_step"),
            hours_covered.alias("hours_covered"),
            (hours_covered / HOURS_PER_DAY).alias("days_covered"),
            count("step").alias("observed_hours"),
            (hours_covered - count("step")).alias("empty_hours"),
        )
    )


def count_non_finite_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each feature's infinite, missing and finite values, and its nulls once infinities are set to null."""
    counts_df = (
        unpivot_numeric_columns(df, features)
        .groupBy("column_no")
        .agg(
            lookup_column_name(features).alias("column_name"),
            expr("count_if(value = double('inf')) AS positive_inf_count"),
            expr("count_if(value = double('-inf')) AS negative_inf_count"),
            expr("count_if(value IS NULL OR isnan(value)) AS missing_count"),
            expr("count_if(abs(value) < double('inf')) AS finite_count"),
        )
    )
    return (
        _fill_missing_columns(counts_df.drop("column_no"), features)
        .withColumnRenamed("column_name", "feature")
        .withColumn(
            "null_count_after",
            expr("positive_inf_count + negative_inf_count + missing_count"),
        )
    )


def feature_health(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's null rate and count of infinite values, ordered by descending null rate."""
    return (
        count_non_finite_values(df, features)
        .select(
            "feature",
            safe_ratio("missing_count", expr("null_count_after + finite_count")).alias(
                "null_rate"
            ),
            expr("positive_inf_count + negative_inf_count").alias("inf_count"),
        )
        .orderBy(desc("null_rate"), "feature")
    )


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's null rate, mean, standard deviation, range and exact quartiles."""
    return describe_numeric_columns(df, features).select(
        col("column_name").alias("feature"),
        "value_count",
        safe_ratio("missing_count", expr("missing_count + value_count"), fill=1).alias(
            "null_rate"
        ),
        "mean",
        "std",
        "min",
        *QUARTILES,
        "max",
    )
