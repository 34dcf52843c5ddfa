"""Union, unpivot and join helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, equal_null, get, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def unpivot_metrics(
    df: DataFrame,
    metrics: Sequence[str] | None = None,
    keys: Sequence[str] = (),
    name: str = "metric",
) -> DataFrame:
    """Unpivot numeric columns (by default all but ``keys``) into rows of ``(*keys, name, value double)``."""
    if metrics is None:
        metrics = [column for column in df.columns if column not in keys]
    doubles_df = df.selectExpr(
        *keys, *(f"CAST(`{metric}` AS DOUBLE) AS `{metric}`" for metric in metrics)
    )
    return doubles_df.unpivot(list(keys), list(metrics), name, "value")


def to_report_section(
    df: DataFrame,
    section: str,
    subject_column: str | None = None,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Convert a report to ``(section, subject, metric, value)`` rows so reports with different schemas can be unioned.

    ``subject_column`` names the report's key column. If it is omitted, the subject is ``all``.
    """
    keyed_df = df.withColumn(
        "subject", col(subject_column).cast("string") if subject_column else lit("all")
    )
    if "metric" not in df.columns:
        keyed_df = unpivot_metrics(
            keyed_df,
            metrics or [name for name in df.columns if name != subject_column],
            ["subject"],
        )
    return keyed_df.select(lit(section).alias("section"), "subject", "metric", "value")


def explode_labeled_rows(
    label_column: str, exprs_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression with one row per entry: its key in ``label_column``, then its named expressions."""
    return inline(
        array(
            *(
                struct(
                    lit(label).alias(label_column),
                    *(expr.alias(name) for name, expr in exprs.items()),
                )
                for label, exprs in exprs_by_label.items()
            )
        )
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``(*keys, column_no, value double)``, with a zero-based ``column_no``.

    A few aggregates grouped by column number run many times faster than the same aggregates repeated for
    dozens of columns, where the generated code is too large for the JIT compiler.
    """
    casts_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return df.selectExpr(*keys, f"posexplode(array({casts_sql})) AS (column_no, value)")


def lookup_column_name(columns: Sequence[str]) -> Column:
    """Map the ``column_no`` from :func:`unpivot_numeric_columns` back to its column name."""
    return get(lit(list(columns)), "column_no")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join on ``keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        (
            equal_null(key, right_key)
            if left.schema[key].nullable
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )
