"""Assign rows to bins using sorted per-key bin edges, usually without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    sort_array,
    when,
)

from tillwatch.sources.scratch import checkpoint

# Maximum number of edges to broadcast; larger tables use shuffle joins.
MAX_EDGES = 2_000_000

_BITS_PER_JOIN = 7
_EDGES_PER_JOIN = 2**_BITS_PER_JOIN


@dataclass(frozen=True)
class BinEdges:
    """A table of ``(key, edge_no, edge)``, where ``edge_no`` numbers each key's edges in ascending order from 1."""

    table: DataFrame
    key: str
    most_per_key: int
    is_small: bool

    @classmethod
    def measure(cls, table: DataFrame, key: str) -> BinEdges:
        """Create an instance by computing the size of an edge table, which should already be materialized."""
        edge_count, max_edges_per_key = (
            table.coalesce(1).agg(count("*"), F.max("edge_no")).first()
        )
        return cls(table, key, max_edges_per_key or 1, edge_count <= MAX_EDGES)


def with_bin_index(
    df: DataFrame, edges: BinEdges, value: Column, name: str, how: str = "left"
) -> DataFrame:
    """Add column ``name`` with the number of edges for the row's key that are ``<= value``.

    Rows whose key has no edges get null, or are dropped with ``how="inner"``. A join copies the edge array
    into every row, so long edge lists are searched from coarse to fine, with one short array per join.
    """
    levels = range(0, edges.most_per_key.bit_length(), _BITS_PER_JOIN)
    edge_no, bin_index = col("edge_no"), col(name)
    df = df.withColumn(name, lit(0))
    for stride in (2**bit for bit in reversed(levels)):
        span = stride * _EDGES_PER_JOIN
        is_level_edge = (edge_no % stride == 0) & (edge_no % span > 0)
        edge_arrays = (
            (edges.table.coalesce(1) if edges.is_small else edges.table)
            .groupBy(edges.key, (edge_no - edge_no % span).alias(name))
            .agg(
                sort_array(collect_list(when(is_level_edge, col("edge")))).alias(
                    "_edges"
                )
            )
        )
        refined_index = when(
            isnotnull("_edges"),
            bin_index + stride * _search_sorted(col("_edges"), value),
        )
        # Checkpointing a large edge table lets adaptive query execution (AQE) split the join's skewed keys.
        edge_arrays = (
            broadcast(edge_arrays) if edges.is_small else checkpoint(edge_arrays)
        )
        df = (
            df.join(edge_arrays, [edges.key, name], how)
            .withColumn(name, refined_index)
            .drop("_edges")
        )
        how = "left"
    return df


def _search_sorted(sorted_array: Column, value: Column) -> Column:
    """Count the elements ``<= value`` by binary search. The array must be shorter than ``_EDGES_PER_JOIN``."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(
        lit([2**bit for bit in reversed(range(_BITS_PER_JOIN))]), lit(0), advance
    )
