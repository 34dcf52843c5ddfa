"""Helpers for building small inputs and comparing results. All accounts and amounts in the tests are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillwatch.schema import LEDGER_TYPES
from tillwatch.sources.scratch import create_local_dataframe

LEDGER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LEDGER_TYPES.items())
FEED_SCHEMA = f"delivery_id bigint, batch_no int, {LEDGER_SCHEMA}"

_SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
}
_DEFAULT_TRANSACTION = {
    "step": 1,
    "type": "TRANSFER",
    "amount": 10.0,
    "nameorig": "C1",
    "oldbalanceorg": 100.0,
    "newbalanceorig": 90.0,
    "namedest": "C2",
    "oldbalancedest": 5.0,
    "newbalancedest": 15.0,
    "isfraud": 0,
    "isflaggedfraud": 0,
}


def make_transaction(row_id: int, **overrides) -> dict:
    """Return a default transaction record with the given fields overridden."""
    return {"row_id": row_id, **_DEFAULT_TRANSACTION, **overrides}


def ledger(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return create_local_dataframe(spark, list(records), LEDGER_SCHEMA)


def make_messy_transactions(count: int, seed: int = 0, steps: int = 60) -> list[dict]:
    """Generate transactions with nulls, special characters, negative amounts and gaps in IDs and steps.

    The data is skewed: one sender, one receiver and one step each account for about a third of the rows.
    """
    rng = random.Random(seed)

    def sample_account(hot_key: str) -> str | None:
        return rng.choices(
            [hot_key, f"C{rng.randrange(count // 8 + 1)}", None, "", ' É,"x" '],
            [34, 58, 4, 2, 2],
        )[0]

    def sample_amount() -> float | None:
        return rng.choices([rng.randrange(-200, 40_000) / 4, 0.0, None], [88, 7, 5])[0]

    return [
        make_transaction(
            2**33 + 7 * i,
            step=rng.choice([steps // 2, rng.randint(1, steps), rng.randint(1, steps)])
            * 2,
            type=rng.choice(
                ["PAYMENT", "TRANSFER", "CASH_OUT", "transfer", "All", None]
            ),
            amount=sample_amount(),
            nameorig=sample_account("C0"),
            oldbalanceorg=sample_amount(),
            newbalanceorig=sample_amount(),
            namedest=sample_account("M0"),
            oldbalancedest=sample_amount(),
            newbalancedest=sample_amount(),
            isfraud=int(rng.random() < 0.1),
            isflaggedfraud=int(rng.random() < 0.05),
        )
        for i in range(count)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because summation order affects floating-point rounding.
    """
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str | None = None, **tables: DataFrame
) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` over a data directory or the named tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} instead of {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def roc_auc(scored: Iterable[Sequence]) -> float:
    """Compute ROC AUC from ``(score, label)`` rows by comparing every (fraud, non-fraud) pair."""
    scored = list(scored)
    positives, negatives = (
        [score for score, label in scored if label == target] for target in (1, 0)
    )
    concordant_pairs = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the plan's Parquet scans and count their output rows before Spark applies any post-scan filter."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    for scan in scans:
        (scan.executeColumnar() if scan.supportsColumnar() else scan.execute()).count()
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
