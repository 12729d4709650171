"""Graph metrics for many graphs at once: Spark builds and distributes the graphs, and NumPy computes the metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINKS_PER_TASK = 4096
_SOURCE_BATCH_SIZE = 64


def betweenness(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unnormalised betweenness centrality of each node, with one directed graph per key.

    ``edges`` contains distinct ``source`` and ``target`` pairs. Returns the keys, ``node`` and
    ``betweenness``. Each task loads one graph at a time and uses memory linear in its edge count.
    For unusually large graphs, the single-source searches are split across several tasks.
    """
    key_schema = ", ".join(
        f"{key} {edges.schema[key].dataType.simpleString()}" for key in keys
    )

    def compute_partial_scores(graph: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [graph["source"].to_numpy(), graph["target"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        sources = np.arange(
            graph["part"][0].as_py(), len(nodes), graph["parts"][0].as_py()
        )
        scores = _compute_partial_betweenness(
            len(nodes), *np.split(node_indices, 2), sources
        )
        key_columns = {key: pa.repeat(graph[key][0], len(nodes)) for key in keys}
        return pa.table({**key_columns, "node": nodes, "share": scores})

    return (
        edges.select(*keys, "source", "target")
        .withColumn(
            "parts",
            F.ceil(F.count("*").over(Window.partitionBy(*keys)) / LINKS_PER_TASK),
        )
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .repartition(*keys, "part")
        .groupBy(*keys, "part")
        .applyInArrow(
            compute_partial_scores, f"{key_schema}, node bigint, share double"
        )
        .groupBy(*keys, "node")
        .agg(F.sum("share").alias("betweenness"))
    )


def _compute_partial_betweenness(
    num_nodes: int, src: np.ndarray, dst: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Run Brandes' algorithm (2001) from ``sources`` in batches, with one matrix column per source node."""

    def propagate(
        values: np.ndarray, from_nodes: np.ndarray, to_nodes: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros_like(values)
        np.add.at(totals, to_nodes, values[from_nodes])
        return totals

    scores = np.zeros(num_nodes)
    for offset in range(0, len(sources), _SOURCE_BATCH_SIZE):
        path_counts = np.equal.outer(
            np.arange(num_nodes), sources[offset : offset + _SOURCE_BATCH_SIZE]
        ).astype(float)
        levels = []
        frontier = path_counts
        while (frontier := propagate(frontier, src, dst) * (path_counts == 0)).any():
            path_counts = path_counts + frontier
            levels.append(frontier > 0)
        dependencies = np.zeros_like(path_counts)
        for level, parent_level in zip(levels[::-1], levels[-2::-1]):
            per_path = np.divide(
                1 + dependencies,
                path_counts,
                out=np.zeros_like(path_counts),
                where=level,
            )
            dependencies += propagate(per_path, dst, src) * path_counts * parent_level
        scores += dependencies.sum(axis=1)
    return scores


def compute_absorption_probabilities(
    transitions: DataFrame, num_states: int
) -> DataFrame:
    """Compute the probability that a walk from each state of a Markov chain ends in success.

    ``transitions`` holds the number of observed ``steps``, and the ``successes`` among them, per
    ``source`` and ``target`` state; a null target marks the end of a walk. It therefore has at most
    ``num_states * (num_states + 1)`` rows, regardless of data volume. Returns one row per ``state``
    with its ``steps``, ``successes``, ``moves`` and ``chance``.
    """

    def solve_chain(counts: pa.Table) -> pa.Table:
        source = counts["source"].to_numpy()
        target = counts["target"].fill_null(num_states).to_numpy()
        transition_counts = np.zeros((num_states, num_states + 1), dtype=np.int64)
        successes = np.zeros(num_states, dtype=np.int64)
        np.add.at(transition_counts, (source, target), counts["steps"].to_numpy())
        np.add.at(successes, source, counts["successes"].to_numpy())
        steps = transition_counts.sum(axis=1)
        moves = transition_counts[:, :num_states]
        # Fix states that cannot reach a success at 0 so that the linear system has a unique solution.
        can_succeed = successes > 0
        for _ in range(num_states):
            can_succeed = can_succeed | moves[:, can_succeed].any(axis=1)
        probabilities = np.zeros(num_states)
        coefficients = (np.diag(steps) - moves)[np.ix_(can_succeed, can_succeed)]
        probabilities[can_succeed] = np.linalg.solve(
            coefficients, successes[can_succeed]
        ).clip(0, 1)
        return pa.table(
            {
                "state": np.arange(num_states, dtype=np.int32),
                "steps": steps,
                "successes": successes,
                "moves": moves.sum(axis=1),
                "chance": probabilities,
            }
        )

    # Add a zero-count row so that every state is returned even when the input is empty.
    placeholder = transitions.sparkSession.sql(
        "SELECT 0 AS source, 0 AS target, 0L AS steps, 0L AS successes"
    )
    chain = transitions.unionByName(placeholder).groupBy()
    return chain.applyInArrow(
        solve_chain,
        "state int, steps bigint, successes bigint, moves bigint, chance double",
    )
