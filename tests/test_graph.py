"""Tests for graph algorithms against Python reference implementations."""

import random
from collections import Counter, defaultdict
from graphlib import TopologicalSorter

import pytest

from tests.helpers import collect_multiset, collect_tuples
from vaultmere.operators import graph
from vaultmere.sources.literals import literal_table


def make_chained_cycles():
    """Build a chain of small cycles with self-loops, duplicate edges and side branches."""
    rng = random.Random(2)
    starts = rng.choices(range(60), k=110)
    return [(start, start + rng.randint(-2, 3)) for start in starts]


def chain(length):
    """Return the edges of a path graph with shuffled node IDs."""
    nodes = random.Random(4).sample(range(length + 1), length + 1)
    return list(zip(nodes, nodes[1:]))


def make_cycle(length):
    path = chain(length - 1)
    return [*path, (path[-1][1], path[0][0])]


def create_edges_df(spark, edges):
    return literal_table(spark, edges, "src int, dst int")


def shortest_path_lengths(edges):
    """Return the minimum hop count for each reachable pair, including each node to itself."""
    successors, distances = defaultdict(set), {}
    for source, target in edges:
        successors[source].add(target)
    for start in {node for edge in edges for node in edge}:
        frontier, hops = {start}, 0
        while frontier:
            distances.update(((start, node), hops) for node in frontier)
            neighbors = {target for node in frontier for target in successors[node]}
            frontier, hops = {
                node for node in neighbors if (start, node) not in distances
            }, hops + 1
    return distances


@pytest.mark.parametrize(
    "edges", [make_chained_cycles(), make_cycle(70)], ids=["tangle", "ring"]
)
def test_shortest_paths(spark, edges):
    expected = [
        (*pair, hops) for pair, hops in shortest_path_lengths(edges).items() if hops
    ]
    assert collect_multiset(
        graph.shortest_paths(create_edges_df(spark, edges))
    ) == Counter(expected)

    sources_df = literal_table(spark, [(3,), (3,), (20,), (999,)], "node int")
    paths_df = graph.shortest_paths(create_edges_df(spark, edges), sources_df)
    assert collect_multiset(paths_df) == Counter(
        path for path in expected if path[0] in (3, 20)
    )


@pytest.mark.parametrize(
    "edges",
    [[(a, b) for a, b in make_chained_cycles() if a < b], chain(500)],
    ids=["tangle", "chain"],
)
def test_longest_path_depths(spark, edges):
    predecessors, depths = defaultdict(set), {}
    for source, target in edges:
        predecessors[target].add(source)
    for node in TopologicalSorter(predecessors).static_order():
        if predecessors[node]:
            depths[node] = 1 + max(
                depths.get(source, 0) for source in predecessors[node]
            )

    assert (
        dict(collect_tuples(graph.longest_path_depths(create_edges_df(spark, edges))))
        == depths
    )


@pytest.mark.parametrize(
    "edges", [make_chained_cycles(), chain(200)], ids=["tangle", "chain"]
)
def test_connected_components(spark, edges):
    component_ids = {}
    for node, reachable_node in shortest_path_lengths(
        edges + [(b, a) for a, b in edges]
    ):
        if reachable_node < component_ids.get(node, node):
            component_ids[node] = reachable_node
    assert collect_multiset(
        graph.connected_components(create_edges_df(spark, edges))
    ) == Counter(component_ids.items())


@pytest.mark.parametrize(
    "edges", [make_chained_cycles(), make_cycle(100)], ids=["tangle", "ring"]
)
def test_strongly_connected_components(spark, edges):
    distances = shortest_path_lengths(edges)
    component_ids = dict(
        collect_tuples(
            graph.strongly_connected_components(create_edges_df(spark, edges))
        )
    )
    nodes = {node for edge in edges for node in edge}
    same_component_pairs = {
        (a, b)
        for a in nodes
        for b in nodes
        if component_ids.get(a, a) == component_ids.get(b, b)
    }
    assert same_component_pairs == {(a, b) for a, b in distances if (b, a) in distances}


def test_nearest_source_per_kind(spark):
    edges_df = create_edges_df(spark, [(1, 3), (2, 3), (3, 4), (4, 3), (5, 4), (4, 1)])
    sources_df = literal_table(
        spark, [(1, "a"), (2, "a"), (5, "b")], "node int, kind string"
    )
    assert set(
        collect_tuples(graph.nearest_sources(edges_df, sources_df).filter("hops > 0"))
    ) == {
        (3, "a", 1, 1),
        (4, "a", 1, 2),
        (4, "b", 5, 1),
        (3, "b", 5, 2),
        (1, "b", 5, 2),
    }
