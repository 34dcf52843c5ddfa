"""Connected components over per-task edge summaries, so that a clique is never materialized as a table of pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from tillwatch.llm.tasks import persist_and_clean_shuffle

EDGE_SUMMARY_SCHEMA = "node long, links long, root long"


def summarize_edges(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return one :data:`EDGE_SUMMARY_SCHEMA` row per node with an edge; ``left`` and ``right`` index into ``nodes``.

    ``links`` is the number of rows that the node's neighbors represent. ``root`` is a node in its local component.
    """
    degrees = np.bincount(left, row_counts[right], len(nodes)) + np.bincount(
        right, row_counts[left], len(nodes)
    )
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    min_node = nodes.copy()
    np.minimum.at(min_node, root, nodes)
    return pa.record_batch(
        {"node": nodes, "links": degrees.astype(np.int64), "root": min_node[root]}
    ).filter(degrees > 0)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``root`` to one edge from each node to its component's smallest node.

    Each iteration points every node at its grandparent (pointer jumping) and merges the trees that its other edges
    reach, so even a chain converges in a logarithmic number of iterations. The edge count never grows, and a node's
    edges are never collected into a single group.
    """
    while True:
        parents = persist_and_clean_shuffle(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        grandparents = parents.select(
            col("node").alias("root"), col("parent").alias("above")
        )
        parent = col("parent")
        target = coalesce("above", "root")
        source = when(col("root") == parent, col("node")).otherwise(parent)
        observation = Observation()
        edges = persist_and_clean_shuffle(
            edges.join(parents, "node")
            .join(grandparents, "root", "left")
            .select(
                greatest(source, target).alias("node"),
                least(source, target).alias("root"),
                ((col("root") != parent) | col("above").isNotNull()).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .filter("node != root")
        )
        if edges.isEmpty() or not observation.get["moved"]:
            return edges.drop("moved")


def label_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Label each node with ``n_links`` and its component's ``leader``.

    A node represents ``copies`` identical, mutually linked rows and has its own ``leader``; a component's leader is
    the minimum over its nodes. ``summaries`` must count each edge between two nodes exactly once.
    """
    summaries = persist_and_clean_shuffle(
        summaries.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )
    roots = find_component_roots(
        summaries.filter("node != root").select("node", "root")
    )
    node_stats = summaries.drop("root").unionByName(roots, allowMissingColumns=True)
    node_stats = node_stats.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    members = persist_and_clean_shuffle(
        nodes.join(node_stats, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    # Persist both sides of the join so that AQE can split the skewed partition of a very large component.
    leaders = persist_and_clean_shuffle(
        members.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return (
        members.drop("leader")
        .join(leaders, "root")
        .withColumn("n_links", n_links)
        .drop("root", "links")
    )
