"""Clean an untyped extract into typed, deduplicated transactions with all required fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, min_by, nullif

from tillwatch.functions.arithmetic import finite_or_null, int_or_null
from tillwatch.functions.parsing import parse_decimal, parse_decimal_or_infinity
from tillwatch.schema import (
    FIELDS,
    MONEY_FIELDS,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    require_columns,
)


def deduplicate(
    transactions: DataFrame, columns: Sequence[str] = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct transaction, with its lowest ``row_id`` and its occurrence count as ``copies``.

    The ``keep`` columns come from the first occurrence. Partial aggregation merges duplicates within each task,
    so heavily duplicated rows do not skew the shuffle.
    """
    return (
        transactions.groupBy(*columns)
        .agg(
            *(min_by(name, "row_id").alias(name) for name in ("row_id", *keep)),
            count("*").alias("copies"),
        )
        .select("row_id", *keep, *columns, "copies")
    )


def coerce_numeric(raw_df: DataFrame) -> DataFrame:
    """Parse numeric fields from strings. Invalid or non-finite values become null and are counted in ``junk_count``."""
    validated_cols = {
        name: finite_or_null(name) if name in MONEY_FIELDS else int_or_null(name)
        for name in NUMERIC_FIELDS
    }
    null_count = count_null_columns(NUMERIC_FIELDS)
    return (
        raw_df.withColumn("_missing_before", null_count)
        .withColumns({name: parse_decimal(name) for name in NUMERIC_FIELDS})
        .withColumns(validated_cols)
        .withColumn("junk_count", null_count - col("_missing_before"))
        .drop("_missing_before")
    )


def count_null_columns(columns: Sequence[str]) -> Column:
    """Return the number of null values among ``columns`` in each row."""
    return sum(isnull(name).cast("int") for name in columns)


def clean_transactions(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop exact duplicates, parse numeric fields, then drop rows missing a value required by the features.

    Deduplication compares the raw strings, so ``7`` and ``7.0`` are distinct. Missing optional fields become null.
    ``keep`` lists additional columns to pass through.
    """
    require_columns(raw_df, ("row_id", *REQUIRED_FIELDS), "the extract")
    input_cols = {name.lower() for name in raw_df.columns}
    string_df = raw_df.selectExpr(
        "row_id",
        *keep,
        *(
            f"CAST({name if name in input_cols else 'NULL'} AS STRING) AS {name}"
            for name in FIELDS
        ),
    )
    return (
        coerce_numeric(deduplicate(string_df, keep=keep))
        .withColumns({name: nullif(name, lit("")) for name in TEXT_FIELDS})
        .dropna(subset=list(REQUIRED_FIELDS))
        .select("row_id", *keep, *FIELDS)
    )


def parse_money_with_infinities(raw_df: DataFrame) -> DataFrame:
    """Parse the money fields from strings, keeping infinities so that they can be audited."""
    return raw_df.withColumns(
        {name: parse_decimal_or_infinity(name) for name in MONEY_FIELDS}
    )


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace infinities and NaN with null in ``columns``, or in all floating-point columns by default."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name in float_cols
            if columns is None or name in columns
        }
    )
