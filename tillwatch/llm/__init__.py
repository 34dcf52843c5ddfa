"""Operators that turn a text corpus into training data: scoring, filtering, deduplication and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, null text
is treated as empty, each row is a separate document even if its id is null or duplicated, other columns pass through,
an output column overwrites an input column of the same name, and empty input produces empty output.

Nothing else in the library depends on this subpackage.
"""
