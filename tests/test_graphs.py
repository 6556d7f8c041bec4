"""Check graph algorithms against brute force, using a small lane_size to split high-degree nodes."""

import random

import numpy as np
import pytest

from tallyloom.operators import graphs
from tallyloom.operators.graphs import layout, paths
from tests.compare import assert_rows
from tests.warehouse import table

SCHEMA = "src int, dst int"


def make_hub_graph_edges(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    random_edges = [(rng.randrange(20), rng.randrange(30)) for _ in range(40)]
    return [(0, dst) for dst in range(30)] + random_edges + random_edges[:9]


@pytest.mark.parametrize(
    "edges",
    [make_hub_graph_edges(1), [(0, 1), (1, 2), (2, 0), (2, 1)]],
    ids=["dead ends", "no dead end"],
)
def test_page_rank_matches_power_iteration(spark, edges):
    num_nodes = 1 + max(map(max, edges))
    adjacency = np.zeros((num_nodes, num_nodes))
    np.add.at(adjacency, tuple(zip(*edges)), 1)
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(3):
        scores = 0.15 / num_nodes + 0.85 * scores @ transitions
    ranks_df = graphs.page_rank(table(spark, edges, SCHEMA), iterations=3, lane_size=4)
    assert_rows(
        ranks_df,
        zip(range(num_nodes), map(int, adjacency.sum(axis=0)), map(float, scores)),
    )


def reference_bfs(edges: list[tuple[int, int]], source: int) -> list[tuple]:
    visited, frontier = {source: (0, None)}, {source}
    while frontier:
        out_edges = [
            (src, dst)
            for src, dst in sorted(edges)
            if src in frontier and dst not in visited
        ]
        frontier = {dst for _, dst in out_edges}
        for src, dst in out_edges:
            visited.setdefault(dst, (visited[src][0] + 1, src))
    return [(node, *visited.get(node, (None, None))) for node in set(sum(edges, ()))]


def test_shortest_hops_needs_far_fewer_steps_than_graph_depth(spark, monkeypatch):
    rng = random.Random(2)
    nodes = [0, *rng.sample(range(100, 300), 200)]
    forward_edges = list(zip(nodes, nodes[1:]))
    back_edges = list(zip(nodes[101:], nodes[100:]))
    shortcuts = [
        (nodes[i], nodes[i + rng.randrange(2, 6)]) for i in rng.sample(range(190), 12)
    ]
    leaf_edges = [(rng.choice(nodes), leaf) for leaf in [*range(400, 420)] * 2]
    corner_cases = [
        (nodes[50], nodes[50]),
        (nodes[-1], 0),
        (500, 501),
        (501, 500),
        (501, nodes[150]),
    ]
    edges = (
        make_hub_graph_edges(3)
        + forward_edges
        + back_edges
        + shortcuts
        + leaf_edges
        + corner_cases
    )

    steps = []
    monkeypatch.setattr(paths, "_LEVELS_PER_SWEEP", 2)
    monkeypatch.setattr(
        paths, "follow", lambda *dfs: steps.append(1) or layout.follow(*dfs)
    )
    hops_df = graphs.shortest_hops(table(spark, edges, SCHEMA), 0, lane_size=3)
    expected = reference_bfs(edges, 0)
    assert_rows(hops_df, expected)
    assert len(steps) < max(depth or 0 for _, depth, _ in expected) / 4


def test_all_nodes_are_unreachable_from_unknown_source(spark):
    hops_df = graphs.shortest_hops(table(spark, [(1, 2)], SCHEMA), 7)
    assert_rows(hops_df, [(1, None, None), (2, None, None)])


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = random.Random(5).sample(range(300), 300)
    star = [(2000, leaf) for leaf in range(1000, 1050)]
    edges = [*zip(chain, chain[1:]), *star, *star, (-1, -1)]
    assert_rows(
        graphs.connected_components(table(spark, edges, SCHEMA)),
        [(node, 0, 300) for node in chain]
        + [(node, 1000, 51) for node in [*range(1000, 1050), 2000]]
        + [(-1, -1, 1)],
    )
