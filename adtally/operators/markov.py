"""Compute the probability of absorption in success from each state of an absorbing Markov chain.

Uses block Jacobi iteration. States are partitioned into blocks of bounded size. In each iteration, Spark
joins and aggregates the cross-block contributions, and each task solves its own block locally. The most
visited (hub) states share one block, because most cycles occur among them.

The success and failure probabilities both increase from zero, so ``1 - success - failure`` bounds the error.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import join_dimension
from adtally.scratch import materialize

TRANSITIONS_PER_BLOCK = 2_000_000
MIN_BLOCKS = 4
HUB_STATES = 32
TOLERANCE = 1e-10
MAX_ITERATIONS = 1_000


def compute_success_probabilities(
    transitions: DataFrame,
    moves_per_block: int = TRANSITIONS_PER_BLOCK,
    hub_states: int = HUB_STATES,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each state's ``visits`` and success ``probability``, which is exactly 0 if success is unreachable.

    ``transitions`` has the columns state, next_state, succeeds and weight. A null next_state marks absorption in
    success or failure. Absorption must be reachable from every state, which holds when the weights count finite
    observed paths. Raises ``ArithmeticError`` if not converged to within ``TOLERANCE`` after ``max_sweeps`` iterations.
    """
    transitions = materialize(transitions)
    block_count = max(MIN_BLOCKS, math.ceil(transitions.count() / moves_per_block))
    # Self-loops do not affect absorption probabilities.
    edges = transitions.filter(F.col("next_state") != F.col("state")).select(
        "state", "next_state", "weight"
    )
    states = _assign_blocks(
        _aggregate_state_weights(transitions), block_count, hub_states
    )
    solution = _iterate_until_converged(states, edges, hub_states, max_sweeps)
    return solution.select(
        "state", "visits", F.least("success", F.lit(1.0)).alias("probability")
    )


def _aggregate_state_weights(transitions: DataFrame) -> DataFrame:
    """Sum each state's total weight, outgoing weight excluding self-loops, and success and failure weights."""

    def sum_weight_if(condition):
        return F.sum(F.when(condition, F.col("weight")).otherwise(0)).cast("double")

    is_terminal = F.isnull("next_state")
    return transitions.groupBy("state").agg(
        F.sum("weight").alias("visits"),
        sum_weight_if(~F.equal_null("next_state", "state")).alias("leaving"),
        sum_weight_if(is_terminal & F.col("succeeds")).alias("success"),
        sum_weight_if(is_terminal & ~F.col("succeeds")).alias("failure"),
    )


def _assign_blocks(states: DataFrame, block_count: int, hub_states: int) -> DataFrame:
    hubs = (
        states.orderBy(F.desc("visits"), "state")
        .limit(hub_states)
        .select("state", F.lit(-1).alias("block"))
    )
    block = F.coalesce("block", F.pmod(F.hash("state"), F.lit(block_count)))
    return materialize(
        states.join(F.broadcast(hubs), "state", "left").withColumn("block", block)
    )


def _iterate_until_converged(
    states: DataFrame, edges: DataFrame, hub_states: int, max_sweeps: int
) -> DataFrame:
    blocks = states.select("state", "block")
    edges = materialize(join_dimension(edges, blocks, ["state"]))
    edges = materialize(
        join_dimension(edges, blocks.toDF("next_state", "next_block"), ["next_state"])
    )
    intra_block_edges = edges.filter(F.col("block") == F.col("next_block")).drop(
        "next_block"
    )
    cross_block_edges = edges.filter(F.col("block") != F.col("next_block"))

    solution = materialize(_solve_blocks(states, intra_block_edges, hub_states))
    iterations = 1
    while not solution.filter(
        1 - F.col("success") - F.col("failure") > TOLERANCE
    ).isEmpty():
        if iterations >= max_sweeps:
            raise ArithmeticError(
                f"the chain is not solved to within {TOLERANCE} after {iterations} sweeps"
            )
        iterations += 1
        next_state_probs = solution.select(
            F.col("state").alias("next_state"), "success", "failure"
        )
        contributions = (
            join_dimension(cross_block_edges, next_state_probs, ["next_state"])
            .groupBy("state")
            .agg(
                *(
                    F.sum(F.col("weight") * F.col(outcome)).alias(f"later_{outcome}")
                    for outcome in ("success", "failure")
                )
            )
        )
        updated_states = states.join(contributions, "state", "left").withColumns(
            {
                outcome: F.col(outcome) + F.zeroifnull(f"later_{outcome}")
                for outcome in ("success", "failure")
            }
        )
        solution = materialize(
            _solve_blocks(
                updated_states.select(*states.columns), intra_block_edges, hub_states
            )
        )
    return solution


def _solve_blocks(
    states: DataFrame, intra_block_edges: DataFrame, hub_states: int
) -> DataFrame:
    """Solve each block independently, treating cross-block contributions as direct absorption weights."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_block(block_states, block_edges):
        import numpy as np
        import pandas as pd

        block_states = block_states.sort_values(["visits", "state"], ascending=False)
        index = pd.Index(block_states["state"])
        state_count = len(block_states)
        hub_count = min(hub_states, len(block_states))
        source, target = index.get_indexer(block_edges["source"]), index.get_indexer(
            block_edges["target"]
        )
        out_weights = block_states["leaving"].to_numpy()
        edge_probs = block_edges["times"].to_numpy() / out_weights[source]
        direct_probs = (
            block_states[["success", "failure"]].to_numpy() / out_weights[:, None]
        )

        # Compute the hubs' fundamental matrix by repeated squaring, which covers paths of any length among them.
        is_hub_edge = (source < hub_count) & (target < hub_count)
        matrix_power = np.zeros((hub_count, hub_count))
        fundamental_matrix = np.eye(hub_count)
        matrix_power[source[is_hub_edge], target[is_hub_edge]] = edge_probs[is_hub_edge]
        while matrix_power.sum() > 1e-18:
            fundamental_matrix = fundamental_matrix + fundamental_matrix @ matrix_power
            matrix_power = matrix_power @ matrix_power
        source, target, edge_probs = (
            source[~is_hub_edge],
            target[~is_hub_edge],
            edge_probs[~is_hub_edge],
        )

        absorption_probs, delta = np.zeros_like(direct_probs), 1.0
        while delta > 1e-16:
            updated_probs = direct_probs + np.column_stack(
                [
                    np.bincount(source, edge_probs * probs[target], state_count)
                    for probs in absorption_probs.T
                ]
            )
            updated_probs[:hub_count] = fundamental_matrix @ updated_probs[:hub_count]
            absorption_probs, delta = (
                updated_probs,
                (updated_probs - absorption_probs).max(),
            )
        return block_states[["state", "visits"]].assign(
            success=absorption_probs[:, 0], failure=absorption_probs[:, 1]
        )

    schema = states.select("state", "visits", "success", "failure").schema
    edges = intra_block_edges.select("block", "state", "next_state", "weight").toDF(
        "block", "source", "target", "times"
    )
    return (
        states.groupBy("block")
        .cogroup(edges.groupBy("block"))
        .applyInPandas(solve_block, schema)
    )
