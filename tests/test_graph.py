"""Validate the graph algorithms against brute-force reference results."""

from itertools import permutations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflife.operators import components, graph
from shelflife.operators.pagerank import pagerank
from tests.comparing import index_by_key, values

# Two linked cycles (the upstream one has the smaller node IDs), a third cycle reached through
# an intermediate node, a self-loop, a diamond and a chain.
EDGES = [
    *[
        (0, 1),
        (1, 0),
        (1, 5),
        (5, 6),
        (6, 7),
        (7, 5),
        (7, 2),
        (2, 8),
        (8, 9),
        (9, 8),
        (9, 10),
    ],
    *[(3, 3), (10, 11), (10, 12), (11, 12), (12, 13), (20, 21), (21, 22)],
]


@pytest.fixture
def edges_of(spark):
    return lambda pairs: spark.createDataFrame(list(pairs), "src int, dst int")


def shortest_distances(edges: list[tuple], start: int) -> dict[int, int]:
    distances, frontier, depth = {}, {start}, 0
    while frontier := {dst for src, dst in edges if src in frontier} - set(distances):
        depth += 1
        distances |= dict.fromkeys(frontier, depth)
    return distances


def test_shortest_paths(edges_of):
    expected = [
        (src, *path)
        for src in range(23)
        for path in shortest_distances(EDGES, src).items()
    ]
    assert values(graph.shortest_paths(edges_of(EDGES))) == sorted(expected)


def test_propagate_replaces_earlier_value_with_larger_one(spark, edges_of):
    seeds_df = spark.createDataFrame([(5, 9), (9, 1), (12, 10)], "node int, value int")
    max_by_node = index_by_key(
        graph.propagate(seeds_df, edges_of(EDGES), F.max), "node", "value"
    )
    assert max_by_node == dict.fromkeys(shortest_distances(EDGES, 5), 9) | {
        12: 10,
        13: 10,
    }


def test_strongly_connected_components(edges_of):
    labels = index_by_key(
        components.strongly_connected_components(edges_of(EDGES)), "node", "label"
    )
    assert labels == {0: 0, 1: 0, 5: 5, 6: 5, 7: 5, 8: 8, 9: 8}


def test_removal_waves_stop_at_cycles_and_retained_nodes(spark, edges_of):
    nodes_df = spark.createDataFrame(
        [(n,) for n in (2, 8, 9, 10, 11, 12, 13, 20, 21, 30)], "node int"
    )
    assert index_by_key(
        components.compute_removal_waves(nodes_df, edges_of(EDGES)), "node", "wave"
    ) == {
        **{13: 1, 30: 1, 12: 2, 11: 3, 10: 4},
        **dict.fromkeys([2, 8, 9, 20, 21]),
    }


def test_removal_waves_order_deep_chain_and_skip_blocked_nodes(spark, edges_of):
    edges = [(n + 1, n) for n in range(80)] + [
        (50, 3),
        (70, 99),
        (81, 82),
        (82, 81),
        (83, 82),
    ]
    nodes_df = spark.range(84).selectExpr("int(id) AS node")
    waves = index_by_key(
        components.compute_removal_waves(nodes_df, edges_of(edges)), "node", "wave"
    )
    assert waves == {n: n + 1 if n < 70 else None for n in range(84)}


def test_shortest_paths_on_deep_chain_are_exact_in_few_iterations(
    edges_of, monkeypatch
):
    edges = [(n, n + 1) for n in range(300)] + [(10, 50), (200, 100)]
    checkpoint_spy = Mock(wraps=graph.checkpoint)
    monkeypatch.setattr(graph, "checkpoint", checkpoint_spy)
    expected = [
        (src, *path)
        for src in range(301)
        for path in shortest_distances(edges, src).items()
    ]
    assert values(graph.shortest_paths(edges_of(edges))) == sorted(expected)
    assert checkpoint_spy.call_count < 25


def test_connected_components_of_long_chain_star_and_isolated_node(spark, edges_of):
    edges = [(n, n + 1) for n in range(999)] + [(1000, n) for n in range(1001, 1500)]
    nodes_df = spark.range(1501).selectExpr("int(id) AS node")
    by_component = components.connected_components(nodes_df, edges_of(edges)).groupBy(
        "label"
    )
    stats_df = by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "label"
    )
    assert values(stats_df) == [(0, 999, 1000), (1000, 1499, 500), (1500, 1500, 1)]


@pytest.mark.parametrize(
    "edges",
    [
        EDGES,
        Random(0).sample(list(permutations(range(30), 2)), 300) + [(1, 40), (2, 41)],
    ],
    ids=["sparse", "dense"],
)
def test_pagerank_matches_exact_solution_within_tolerance(edges_of, edges):
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.array(
        [[float((src, dst) in edges) for src in nodes] for dst in nodes]
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    scores = index_by_key(pagerank(edges_of(edges)), "node", "score")
    assert scores == pytest.approx(dict(zip(nodes, exact_scores)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
