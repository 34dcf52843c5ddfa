"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task, which fails on a few very large groups.
This module first builds a histogram to find the narrow value ranges (brackets) that contain the target ranks.
Oversized brackets are subdivided, and only the values in the final brackets are shuffled and sorted. This
usually takes two scans; a value that repeats a billion times is one histogram row and is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    try_divide,
    var_pop,
    when,
)

from tillwatch.functions.arithmetic import finite_or_null
from tillwatch.operators.reshape import (
    join_null_safe,
    lookup_column_name,
    unpivot_numeric_columns,
)
from tillwatch.sources.scratch import broadcast_if_small, settle

MEDIAN = {"median": 0.5}
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
# ``squares`` is the sum of squared deviations from the mean.
MOMENT_COLUMNS = ("missing_count", "mean", "squares", "min", "max")

# Maximum number of values that a single task sorts for one bracket.
MAX_BRACKET_VALUES = 500_000

# Buckets per factor of e in the initial histogram; fewer than 100,000 buckets cover all doubles.
_BUCKETS_PER_LOG_UNIT = 32
_LOG_MIN_POSITIVE_DOUBLE = math.floor(math.log(math.ulp(0)))
_BUCKETS_PER_SPLIT = 16_384


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    group_by: Sequence[str] = (),
    moments: bool = False,
    max_bracket_values: int = MAX_BRACKET_VALUES,
) -> DataFrame:
    """Return ``(*group_by, column_name, *levels, value_count)`` for each group and column that has finite values.

    Level q is linearly interpolated at zero-based position q * (n - 1) of the n sorted values. With
    ``moments``, the :data:`MOMENT_COLUMNS` are also derived from the histogram, without an extra scan.

    Every scan must see the same values, so materialize ``df`` first if it is derived from sums or sampling.
    """
    keys = [*group_by, "column_no"]
    stat_columns = ["value_count", *(MOMENT_COLUMNS if moments else ())]
    values_df = unpivot_numeric_columns(df, columns, group_by).withColumn(
        "value", finite_or_null("value")
    )

    def get_bracket_values(bracket_filter: Column) -> DataFrame:
        # A key has at most two brackets per level, and they are disjoint, so no value is duplicated in the result.
        joined_df = join_null_safe(
            values_df.filter("value IS NOT NULL"),
            broadcast_if_small(brackets_df).filter(bracket_filter),
            keys,
        )
        return joined_df.filter("value BETWEEN low AND high")

    brackets_df = settle(
        _select_bracket_buckets(
            _build_log_histogram(values_df, keys), keys, stat_columns, levels
        )
    )
    is_multi_valued = col("low") < col("high")
    is_oversized = is_multi_valued & (col("inside") > max_bracket_values)
    while not brackets_df.filter(is_oversized).isEmpty():
        # A bracket's min and max fall into different buckets, so every iteration makes progress.
        bucket = expr(
            f"floor(try_divide(value - low, high - low) * {_BUCKETS_PER_SPLIT})"
        )
        refined_df = _select_bracket_buckets(
            _build_histogram(
                get_bracket_values(is_oversized),
                [*keys, *stat_columns, "below"],
                bucket,
            ),
            keys,
            stat_columns,
            levels,
        )
        brackets_df = settle(brackets_df.filter(~is_oversized).unionByName(refined_df))

    bracket_values_df = (
        get_bracket_values(is_multi_valued)
        .groupBy(*brackets_df.columns)
        .agg(sort_array(collect_list("value")).alias("sorted"))
        .unionByName(brackets_df.filter(~is_multi_valued), allowMissingColumns=True)
    )
    quantiles_df = bracket_values_df.groupBy(*keys, *stat_columns).agg(
        *(_interpolate_quantile(level).alias(name) for name, level in levels.items())
    )
    return quantiles_df.select(
        *group_by,
        lookup_column_name(columns).alias("column_name"),
        *levels,
        *stat_columns,
    )


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    return values_df.groupBy(*keys, bucket.alias("cell")).agg(
        count("value").alias("inside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("cell_rows"),
        F.sum("value").alias("cell_sum"),
        var_pop("value").alias("cell_variance"),
    )


def _build_log_histogram(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a log-scale histogram, which needs no prior knowledge of the range and suits long-tailed data."""
    log_bucket_sql = f"int(sign(value) * (ln(abs(value)) - {_LOG_MIN_POSITIVE_DOUBLE}) * {_BUCKETS_PER_LOG_UNIT})"
    key_window = Window.partitionBy(*keys)
    value_count = F.sum("inside").over(key_window)
    min_value = F.min("low").over(key_window)
    max_value = F.max("high").over(key_window)
    # Special-case constant columns to get an exact mean and zero variance despite floating-point error in the sums.
    mean = when(min_value == max_value, min_value).otherwise(
        try_divide(F.sum("cell_sum").over(key_window), value_count)
    )
    squared_deviations = expr(
        "IF(min = max, 0, inside * (cell_variance + pow(try_divide(cell_sum, inside) - mean, 2)))"
    )
    missing_count = F.sum("cell_rows").over(key_window) - value_count
    return (
        _build_histogram(values_df, keys, expr(f"coalesce({log_bucket_sql}, 0)"))
        .withColumns(
            {
                "value_count": value_count,
                "missing_count": missing_count,
                "min": min_value,
                "max": max_value,
                "mean": mean,
            }
        )
        .withColumns(
            {"squares": F.sum(squared_deviations).over(key_window), "below": lit(0)}
        )
    )


def _quantile_position_expr(level: float) -> str:
    if not 0 <= level <= 1:
        raise ValueError(f"a quantile level must lie between 0 and 1, not {level}")
    return f"((value_count - 1) * {float(level)!r}D)"


def _select_bracket_buckets(
    histogram_df: DataFrame,
    keys: Sequence[str],
    stat_columns: Sequence[str],
    levels: Mapping[str, float],
) -> DataFrame:
    """Count the values below each bucket, and keep the buckets containing the floor or ceiling of a quantile position."""
    bucket_window = Window.partitionBy(*keys, "below").orderBy("cell")
    rank_predicates = (
        f"{position} > below - 1 AND {position} < below + inside"
        for position in map(_quantile_position_expr, levels.values())
    )
    return (
        histogram_df.withColumn(
            "below", col("below") + F.sum("inside").over(bucket_window) - col("inside")
        )
        .filter(f"inside > 0 AND ({' OR '.join(rank_predicates)})")
        .select(*keys, *stat_columns, "below", "inside", "low", "high")
    )


def _interpolate_quantile(level: float) -> Column:
    """Aggregate one key's brackets into a quantile. A bracket with null ``sorted`` holds a single distinct value."""

    def value_at_rank(rank: str) -> Column:
        value_sql = (
            f"IF(sorted IS NULL, low, get(sorted, try_cast({rank} - below AS INT)))"
        )
        return expr(
            f"max(IF({rank} >= below AND {rank} < below + inside, {value_sql}, NULL))"
        )

    position = _quantile_position_expr(level)
    lower = value_at_rank(f"floor({position})")
    upper = value_at_rank(f"ceil({position})")
    weight = expr(f"{position} % 1")
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
