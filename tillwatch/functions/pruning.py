"""Filters designed for Parquet predicate pushdown and data skipping."""

from __future__ import annotations

from collections.abc import Iterable


def build_range_predicate(column: str, values: Iterable[int]) -> str:
    """Build a SQL membership predicate for an integer column as a binary search tree over contiguous ranges.

    Parquet prunes a long IN list using only its min and max. Range predicates also let it skip pages between ranges.
    """
    sorted_values = sorted(set(values))
    if not sorted_values:
        return "false"
    gap_indices = [
        i
        for i in range(1, len(sorted_values))
        if sorted_values[i] > sorted_values[i - 1] + 1
    ]
    if not gap_indices:
        return f"({column} >= {sorted_values[0]} AND {column} <= {sorted_values[-1]})"
    mid = gap_indices[len(gap_indices) // 2]
    left = build_range_predicate(column, sorted_values[:mid])
    right = build_range_predicate(column, sorted_values[mid:])
    return f"({column} < {sorted_values[mid]} AND {left} OR {column} >= {sorted_values[mid]} AND {right})"
