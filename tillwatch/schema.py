"""Schema of the transaction table: column names, data types and event ordering."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The eleven source fields of a transaction, in export column order.
FIELD_TYPES = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "nameorig": "string",
    "oldbalanceorg": "double",
    "newbalanceorig": "double",
    "namedest": "string",
    "oldbalancedest": "double",
    "newbalancedest": "double",
    "isfraud": "int",
    "isflaggedfraud": "int",
}
FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "string")
NUMERIC_FIELDS = tuple(name for name in FIELDS if name not in TEXT_FIELDS)
BALANCE_FIELDS = ("oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest")
MONEY_FIELDS = ("amount", *BALANCE_FIELDS)
LABEL_FIELDS = ("isfraud", "isflaggedfraud")

# Fields required to build features for a row.
REQUIRED_FIELDS = (
    "step",
    "type",
    "amount",
    "nameorig",
    "oldbalanceorg",
    "newbalanceorig",
    "namedest",
)

# A ledger row is a transaction plus an ID that increases in arrival order.
LEDGER_TYPES = {"row_id": "bigint", **FIELD_TYPES}
EVENT_ORDER = ("step", "row_id")

ACCOUNT_COLUMN_BY_SIDE = {"sender": "nameorig", "receiver": "namedest"}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the input"
) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` missing from ``df``. The check is case-insensitive."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{description} lacks the required columns: {', '.join(missing_columns)}"
        )
