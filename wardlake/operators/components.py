"""Connected components by iterative graph contraction.

Each iteration sorts the edges by node, contracts the components within each chunk of edges to a
randomly chosen root, and links the roots assigned to the same node in different chunks. The graph
of roots shrinks by a constant factor per iteration, so even a long chain converges in O(log n)
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from wardlake.operators.joins import salted_join
from wardlake.runtime.scratch import materialize
from wardlake.runtime.workers import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 500_000


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node ID in its component."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _chunk_batches(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _find_local_roots(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return one (node, root) row for each chunk that contains the node."""

    def contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunk_batches(batches, chunk_size):
            codes, nodes = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
            priority_order = np.argsort(
                pd.util.hash_array(pd.util.hash_array(nodes) + seed)
            )
            nodes = nodes[priority_order]
            ranks = np.argsort(priority_order)[codes]
            roots = min_component_labels(*np.split(ranks, 2), len(nodes))
            yield pd.DataFrame({"node": nodes, "root": nodes[roots]})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInPandas(contract_chunks, f"node {node_type}, root {node_type}")


def _find_roots(edges: DataFrame, depth: int, chunk_size: int) -> DataFrame:
    """Return one (node, root) row per node. All nodes in a component share the same root."""
    edges = materialize(edges.select("a", "b"))
    num_edges = edges.count()
    if num_edges <= chunk_size:
        return materialize(_find_local_roots(edges.coalesce(1), depth, chunk_size))
    # Sorting on both endpoints co-locates a node's edges but still splits a hub across tasks.
    partitioned = edges.union(edges.select("b", "a")).repartitionByRange(
        math.ceil(2 * num_edges / chunk_size), "a", "b"
    )
    local_roots = materialize(
        _find_local_roots(partitioned.sortWithinPartitions("a", "b"), depth, chunk_size)
    )
    leaders = local_roots.groupBy("node").agg(F.min("root").alias("leader"))
    root_edges = (
        local_roots.join(leaders, "node")
        .where(col("root") != col("leader"))
        .select(col("root").alias("a"), col("leader").alias("b"))
    )
    leader_roots = _find_roots(
        root_edges.distinct(), depth + 1, chunk_size
    ).withColumnRenamed("node", "leader")
    resolved = salted_join(leaders, leader_roots, ["leader"], "left")
    return resolved.select("node", coalesce("root", "leader").alias("root"))


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return node, component and component_size for every endpoint of the edges (a, b).

    Nodes must be non-null strings or integers. A component's ID is its smallest node.
    """
    roots = _find_roots(edges, 0, chunk_size)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return salted_join(roots, components, ["root"]).drop("root")


def build_star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Return edges (a, b) that connect each group's nodes as a star graph rather than a clique."""
    hubs = members.groupBy(group_col).agg(F.min(node_col).alias("b"))
    edges = salted_join(
        members.select(group_col, col(node_col).alias("a")), hubs, [group_col]
    )
    return edges.where(col("a") != col("b")).select("a", "b").distinct()
