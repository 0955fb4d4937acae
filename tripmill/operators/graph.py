"""Iterative graph algorithms implemented as joins and aggregations.

Each runs until convergence and checkpoints to shared storage to truncate its lineage, so query
plans stay small and a lost executor costs at most one iteration.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripmill.session import cut_lineage, materialize

_RANK_ITERATIONS_PER_CHECK = 4
_EDGES_PER_TASK = 5000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` of each non-isolated `node`, given undirected edges `a`-`b`.

    A component is identified by one of its nodes. Each iteration labels every node with the minimum
    of itself and its neighbours, then contracts the graph. Every second iteration uses a new random
    ordering, which shrinks any graph, including long chains, by a constant factor (randomised
    contraction; Bögeholz, Brand and Todor, 2020). The others use the natural ordering, which
    contracts a star centred on its smallest node in a single iteration.
    """
    label_history = []
    remaining_df = materialize(edges_df.filter("a != b").select("a", "b").distinct())
    while (num_edges := remaining_df.count()) or not label_history:
        # The graph shrinks quickly, so scale the partition count to the remaining edges.
        num_partitions = 1 + num_edges // _EDGES_PER_TASK
        sort_key = (
            f"xxhash64({len(label_history)}, near)"
            if len(label_history) % 2
            else "near"
        )
        labels_df = (
            remaining_df.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(expr(f"min_by(near, {sort_key}) AS component"))
        )
        label_history.append(
            labels_df := materialize(labels_df.coalesce(num_partitions))
        )
        remaining_df = materialize(
            remaining_df.join(labels_df.toDF("a", "new_a"), "a")
            .join(labels_df.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
            .coalesce(num_partitions)
        )

    components_df = label_history.pop()
    for labels_df in reversed(label_history):
        components_df = (
            labels_df.toDF("node", "leader")
            .join(components_df.toDF("leader", "final"), "leader", "left")
            .selectExpr("node", "coalesce(final, leader) AS component")
        )
    return components_df


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute the minimum total `cost` from each `source` to every other reachable `target`.

    `edges_df` must have those three columns, one row per pair and no negative costs. Each iteration
    extends the newly improved paths by all known paths, doubling the number of edges covered.
    """
    num_partitions = edges_df.sparkSession.sparkContext.defaultParallelism
    paths_df = materialize(
        edges_df.filter("source != target").selectExpr("*", "true AS improved")
    )
    while not (frontier_df := paths_df.filter("improved")).isEmpty():
        # Repartition explicitly: the join fans out, and Spark would size tasks by its small input.
        extended_df = (
            frontier_df.repartition(num_partitions, "source")
            .selectExpr("source", "target AS via", "cost AS first_part")
            .join(paths_df.selectExpr("source AS via", "target", "cost"), "via")
            .filter("source != target")
            .selectExpr(
                "source", "target", "first_part + cost AS cost", "NULL AS known_cost"
            )
        )
        paths_df = materialize(
            extended_df.union(paths_df.select("source", "target", "cost", "cost"))
            .groupBy("source", "target")
            .agg(
                expr("min(cost) AS cost"),
                expr("NOT min(cost) <=> min(known_cost) AS improved"),
            )
        )
    return paths_df.drop("improved")


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` to within the relative `tolerance`.

    `edges_df` must have `source`, `target` and a positive `weight`. A walk that reaches a dangling
    node teleports to a random node, which is equivalent to dropping it and normalising at the end.
    """
    out_weights_df = edges_df.groupBy("source").agg(expr("sum(weight) AS total"))
    # A zero-weight self-loop carries each node and its previous score through every iteration.
    transitions_df = materialize(
        edges_df.join(out_weights_df, "source")
        .selectExpr(
            f"stack(3, source, target, {damping}D * weight / total, source, source, 0D,"
            " target, target, 0D) AS (node, target, chance)"
        )
        .groupBy("node", "target")
        .agg(expr("sum(chance) AS chance"))
    )
    scores_df = _iterate_until_converged(transitions_df, damping, tolerance)
    total_score = scores_df.agg(F.sum("score")).scalar()
    return scores_df.select("node", (col("score") / total_score).alias("score"))


def _iterate_until_converged(
    transitions_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration until the scores are provably within half of `tolerance`."""
    reset_prob = 1 - damping
    by_target = expr("target AS node")
    new_score = f"{reset_prob}D + sum(chance * score)"
    update_exprs = (
        expr(new_score),
        expr(f"{new_score} - max(score) FILTER (WHERE node = target)"),
        expr("max(change) FILTER (WHERE node = target)"),
    )
    scores_df = transitions_df.filter("node = target").selectExpr(
        "node", "1D AS score", "0D AS change"
    )
    delta_at_last_extrapolation = math.inf
    while True:
        for _ in range(_RANK_ITERATIONS_PER_CHECK):
            updated_df = (
                transitions_df.join(scores_df, "node")
                .groupBy(by_target)
                .agg(*update_exprs)
            )
            scores_df = updated_df.toDF("node", "score", "change", "earlier_change")
        scores_df = cut_lineage(scores_df)
        max_delta, decay = scores_df.selectExpr(
            "coalesce(max(abs(change)), 0)",
            "try_divide(sum(change * earlier_change), sum(earlier_change * earlier_change))",
        ).first()
        # If no score changes by more than e * reset_prob, each has a relative error of at most e.
        if max_delta <= reset_prob * tolerance / 2:
            return scores_df
        # The deltas decay geometrically, so add the rest of their series (Aitken extrapolation).
        # Waiting until the deltas have halved keeps a bad extrapolation from repeating forever.
        if max_delta <= delta_at_last_extrapolation / 2:
            delta_at_last_extrapolation = max_delta
            decay = min(decay, damping)
            scores_df = scores_df.withColumn(
                "score", expr(f"score + change * {decay / (1 - decay)}D")
            )
