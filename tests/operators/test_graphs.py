import itertools
import random
from collections import Counter

import pytest

from tests.support.comparison import assert_same_rows
from touchline.operators.graphs import betweenness, compute_absorption_probabilities


def compute_betweenness_brute_force(edges):
    """Compute betweenness centrality by enumerating every shortest path."""
    scores = Counter({node: 0.0 for edge in edges for node in edge})
    for source in list(scores):
        visited, paths = {source}, [[source]]
        while paths := [
            [*path, dst]
            for path in paths
            for src, dst in edges
            if src == path[-1] and dst not in visited
        ]:
            path_counts = Counter(path[-1] for path in paths)
            visited.update(path_counts)
            for path in paths:
                scores.update(dict.fromkeys(path[1:-1], 1 / path_counts[path[-1]]))
    return scores


@pytest.mark.parametrize("links_per_task", [5, 1000])
def test_betweenness_matches_brute_force(spark, monkeypatch, links_per_task):
    monkeypatch.setattr("touchline.operators.graphs.LINKS_PER_TASK", links_per_task)
    rng = random.Random(5)
    graphs = [
        rng.sample(list(itertools.permutations(range(9), 2)), num_edges)
        for num_edges in (1, 8, 15, 25, 72)
    ]
    graphs.append([(node, (node + 1) % 70) for node in range(70)])
    edges = [
        (graph_id, *edge) for graph_id, graph in enumerate(graphs) for edge in graph
    ]
    actual_df = betweenness(
        spark.createDataFrame(edges, "graph int, source bigint, target bigint"),
        ["graph"],
    )
    expected = [
        (graph_id, node, score)
        for graph_id, graph in enumerate(graphs)
        for node, score in compute_betweenness_brute_force(graph).items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_closed_cycle_has_zero_absorption_probability(spark):
    transitions = [
        (0, 1, 1, 0),
        (0, None, 1, 0),
        (1, 0, 1, 0),
        (1, None, 1, 1),
        (2, 3, 4, 0),
        (3, 2, 4, 0),
    ]
    transitions_df = spark.createDataFrame(
        transitions, "source int, target int, steps bigint, successes bigint"
    )
    probabilities = dict(
        compute_absorption_probabilities(transitions_df, 5)
        .select("state", "chance")
        .collect()
    )
    assert probabilities == pytest.approx({0: 1 / 3, 1: 2 / 3, 2: 0, 3: 0, 4: 0})
