"""Connected components and PageRank on graphs whose nodes are 64-bit ids."""

from __future__ import annotations

from functools import partial
from itertools import count, pairwise
from math import inf, isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    element_at,
    first,
    lit,
    when,
    xxhash64,
)

from footfall.operators.frames import skew_aware_join
from footfall.operators.kernels import contract_edges
from footfall.sinks.scratch import Passes, materialize, staged


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (two id columns) with its ``component``.

    The label is the id of an arbitrary node in the component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every task finds the local
    components of about ``edges_per_task`` edges and contracts each to its lowest-ranked node under a new random
    ranking. Nodes that appear in several partitions link the local components, and those links form the next graph.
    The graph shrinks by a constant factor, so the iteration count is logarithmic even for a long chain, and no task
    needs an entire component or all edges of a high-degree node.
    """
    label_levels, passes = [], Passes()
    edges = passes.store(edges.toDF("a", "b"))
    for seed in count():
        n_tasks = edges.count() // edges_per_task + 1
        ranked = edges.withColumns(
            {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        max_rank_node = when(col("rank_a") > col("rank_b"), col("a")).otherwise(
            col("b")
        )
        partitioned = (
            ranked.withColumn("later_end", max_rank_node)
            .hint("rebalance", "later_end")
            .coalesce(n_tasks)
        )
        contract = partial(contract_edges, edges_at_once=4 * edges_per_task)
        # The result depends on the partitioning, so materialize it to keep task retries from changing it later.
        roots = materialize(partitioned.mapInArrow(contract, "node long, root long"))
        if n_tasks == 1:
            label_levels.append(roots.toDF("node", "component"))
            break
        label_levels.append(
            labels := roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        links = (
            roots.join(labels, "node")
            .filter(col("root") != col("component"))
            .select("root", "component")
        )
        edges = passes.store(links.distinct().toDF("a", "b"))

    labels = label_levels.pop()
    for fine_labels in reversed(label_levels):
        coarse_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        joined = skew_aware_join(fine_labels, coarse_labels, "component")
        labels = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return materialize(labels) if label_levels else labels


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    steps_per_pass: int = 8,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. Dangling nodes distribute their score
    uniformly. Teleportation is also uniform, so the scores are proportional to the solution of
    ``mass = 1 + damping * incoming mass``.

    Uses power iteration: each step joins the masses to the pre-partitioned edges and sums the incoming contributions.
    The masses are materialized every ``steps_per_pass`` steps, and the run has converged if the last step changed them
    by at most ``tolerance`` of their total. Otherwise the next pass starts from an extrapolation of this pass's steps.
    Each plain step is guaranteed to shrink the residual by a factor of ``damping``, so extrapolation is disabled if it
    ever converges more slowly than that.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * col("weight") / col("outgoing")).alias("share")
    weighted = skew_aware_join(edges, out_weights, "source").select(
        col("source").alias("node"), "target", share
    )
    # Self-loops with a null share preserve each node's mass history across steps.
    self_loops = nodes.toDF("node").select("node", "node", lit(None).cast("double"))

    with staged(weighted.union(self_loops)) as staged_links:
        links = staged_links.repartition("node").sortWithinPartitions("node").persist()
        state, passes = (
            nodes.toDF("node").withColumn("masses", array(lit(1 / (1 - damping)))),
            Passes(),
        )
        extrapolate, residual_bound = True, inf
        try:
            while True:
                for _ in range(steps_per_pass):
                    state = _power_iteration_step(links, state)
                state = passes.store(state)
                masses = [col("masses")[step] for step in range(steps_per_pass + 1)]
                deltas = [after - before for before, after in pairwise(masses)]
                inner_products = array(*[F.sum(x * y) for x in deltas for y in deltas])
                total, residual, gram = state.agg(
                    F.sum(masses[-1]), F.sum(F.abs(deltas[-1])), inner_products
                ).first()
                if total is None or residual <= tolerance * total:
                    return state.select(
                        "node", (masses[-1] / lit(total)).alias("score")
                    )
                extrapolate, residual_bound = (
                    extrapolate and residual <= residual_bound,
                    residual * damping**steps_per_pass,
                )
                weights = _extrapolation_weights(gram) if extrapolate else []
                correction = sum(
                    weight * (mass - masses[-1])
                    for weight, mass in zip(weights, masses[1:])
                )
                state = state.select(
                    "node", array(masses[-1] + correction).alias("masses")
                )
        finally:
            links.unpersist()


def _power_iteration_step(links: DataFrame, state: DataFrame) -> DataFrame:
    """Append the next mass to each node's ``masses``."""
    mass_history = first(when(col("share").isNull(), col("masses")), ignorenulls=True)
    incoming_mass = coalesce(F.sum(col("share") * element_at("masses", -1)), lit(0.0))
    joined = links.join(state.hint("merge"), "node")
    return joined.groupBy(col("target").alias("node")).agg(
        array_append(mass_history, 1 + incoming_mass).alias("masses")
    )


def _extrapolation_weights(gram: list[float]) -> list[float]:
    """Compute reduced-rank extrapolation weights, which sum to 1 and minimize the norm of the combined step deltas.

    ``gram`` is the flattened Gram matrix of the deltas. Regularization keeps the weights small. The last step is not
    penalized, so the extrapolation's residual is never larger than that of the last step alone.
    """
    gram_matrix = np.reshape(gram, (isqrt(len(gram)), -1))
    penalty = np.diag([*1e-13 * gram_matrix.diagonal()[:-1], 0])
    weights = np.linalg.solve(gram_matrix + penalty, np.ones(len(gram_matrix)))
    return (weights / weights.sum()).tolist()
