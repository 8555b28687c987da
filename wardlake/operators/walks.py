"""Iterative algorithms on directed edges (src, dst): PageRank and time-respecting paths."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, posexplode, when

from wardlake.operators.joins import SkewedRows, lookup_join
from wardlake.operators.keys import stack
from wardlake.runtime.scratch import materialize

_RESTART_NODE = ""
_CHECKPOINT_INTERVAL = 7
# Merge the per-hop results after this many hops to keep the query plan of a long search small.
_HOPS_PER_MERGE = 16


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("out_degree"),
        count_if(col("end") == 1).alias("in_degree"),
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the transition probabilities (src, dst, chance), including a virtual restart node.

    The restart node holds the score just returned to the seeds and propagates it as they would.
    This avoids a global sum per iteration and drops nodes with no incoming edges from the loop.
    """
    sources = nodes.withColumnRenamed("node", "src")
    degree = col("out_degree")
    weighted_edges = lookup_join(edges, sources, ["src"]).withColumn(
        "chance", damping / degree
    )
    to_restart = sources.withColumns(
        {
            "dst": lit(_RESTART_NODE),
            "chance": when(degree > 0, 1 - damping).otherwise(1.0),
        }
    )
    transitions = weighted_edges.unionByName(to_restart)
    from_restart = (
        transitions.filter(col("start_share") > 0)
        .groupBy(lit(_RESTART_NODE).alias("src"), "dst")
        .agg(F.sum(col("chance") * col("start_share")).alias("chance"))
    )
    return (
        transitions.filter(col("in_degree") > 0)
        .select("src", "dst", "chance")
        .union(from_restart)
    )


def personalized_pagerank(
    edges: DataFrame, is_seed: Column, steps: int, damping: float = 0.85
) -> DataFrame:
    """Return node, in_degree and score after ``steps`` iterations of personalized PageRank.

    Node IDs must be non-empty strings, and ``is_seed`` is a predicate on the ``node`` column.
    Scores start uniformly distributed over the seeds, and dangling nodes return their score to
    the seeds. The result is empty if there are no seeds.
    """
    if steps < 1:
        raise ValueError("the walk needs at least one step")
    edges = materialize(edges.select("src", "dst").distinct())
    nodes = materialize(_compute_degrees(edges))
    num_seeds = nodes.filter(is_seed).count()
    if not num_seeds:
        return nodes.select("node", "in_degree", lit(0.0).alias("score")).limit(0)
    nodes = nodes.withColumn("start_share", when(is_seed, 1 / num_seeds).otherwise(0.0))

    transitions = materialize(_build_transitions(edges, nodes, damping))
    by_source = SkewedRows(transitions, ["src"])
    is_restart = col("src") == _RESTART_NODE
    next_score = F.sum(col("chance") * col("score")).alias("score")
    scores = transitions.filter(is_restart).select("dst", "chance").toDF("src", "score")
    for step in range(2, steps + 1):
        scores = (
            by_source.join(scores).groupBy("dst").agg(next_score).toDF("src", "score")
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
            scores = materialize(scores)

    restart_score = (
        col("start_share") * scores.filter(is_restart).select("score").scalar()
    )
    return nodes.join(scores.toDF("node", "walked"), "node", "left").select(
        "node",
        "in_degree",
        (coalesce("walked", lit(0.0)) + restart_score).alias("score"),
    )


def _min_arrival_per_node(arrivals: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("second", "min_hops"))
    return arrivals.groupBy("node").agg(*min_exprs)


def find_earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Traverse edges (src, dst, second) from each origin's ``src`` in non-decreasing time order.

    Returns each reachable node with ``min_hops`` and its earliest arrival ``second``, which may
    come from a longer path. Each hop expands only the nodes whose arrival time improved in the
    previous hop, so the search terminates even on cyclic graphs. Only those nodes are materialized.
    """
    by_source = SkewedRows(
        materialize(edges.select("src", "dst", "second").distinct()), ["src"]
    )
    frontier_edges = by_source.join(origins.select("src").distinct(), "left_semi")
    hop_results: list[DataFrame] = []
    for hop in itertools.count(1):
        arrivals = frontier_edges.select("dst", "second", lit(hop)).toDF(
            "node", "second", "min_hops"
        )
        previous_best = F.min(when(col("min_hops") < hop, col("second"))).alias("known")
        frontier = materialize(
            stack([*hop_results, arrivals])
            .groupBy("node")
            .agg(F.min("second").alias("second"), previous_best)
            .filter(~col("second").eqNullSafe(col("known")))
            .select("node", "second", lit(hop).alias("min_hops"))
        )
        hop_results.append(frontier)
        if frontier.isEmpty():
            return _min_arrival_per_node(stack(hop_results))
        if len(hop_results) > _HOPS_PER_MERGE:
            hop_results = [materialize(_min_arrival_per_node(stack(hop_results)))]
        outgoing_edges = by_source.join(
            frontier.select("node", "second").toDF("src", "since")
        )
        frontier_edges = outgoing_edges.filter(col("second") >= col("since"))
