import random
from collections import defaultdict

import pytest

from tests.support import create_df, sorted_tuples
from veilhouse.operators import graph
from veilhouse.sources import scratch


def shuffled_chain(length: int) -> list[tuple]:
    vertices = random.Random(0).sample(range(length), length)
    return list(zip(vertices, vertices[1:]))


def mixed_graph() -> list[tuple]:
    """Build sparse random edges with self-loops and duplicates, two cycles, a star and a comb."""
    rng = random.Random(4)
    sparse = [(rng.randrange(60), rng.randrange(60)) for _ in range(55)]
    cycles = [(base + n, base + (n + 1) % 7) for base in (100, 200) for n in range(7)]
    star = [(300, 301 + n) for n in range(30)]
    comb = [edge for n in range(5) for edge in ((400 + n, 401 + n), (400 + n, 450 + n))]
    return [*sparse, *sparse[:5], (999, 999), *cycles, *star, *comb]


def distances_from(source: int, edges: list[tuple]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in neighbours[vertex] - distances.keys():
            distances[neighbour] = distances[vertex] + 1
            queue.append(neighbour)
    return distances


def assert_nearest_source(spark, edges: list[tuple], labels: dict[int, int]) -> None:
    candidates_by_vertex = defaultdict(list)
    for source, label in labels.items():
        for vertex, distance in distances_from(source, edges).items():
            candidates_by_vertex[vertex].append((distance, label))
    sources_df = create_df(spark, labels.items(), "vertex int, label int")
    result_df = graph.find_nearest_source(
        create_df(spark, edges, "src int, dst int"), sources_df
    )
    expected = sorted(
        (vertex, *min(candidates))
        for vertex, candidates in candidates_by_vertex.items()
    )
    assert sorted_tuples(result_df, "vertex", "distance", "label") == expected


@pytest.fixture
def steps(monkeypatch) -> list:
    """Record every intermediate DataFrame that is materialized."""
    materialized_dfs = []
    materialize = scratch.materialize

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    return materialized_dfs


def test_connected_components_match_bfs(spark):
    edges = mixed_graph()
    vertices = sorted({vertex for a, b in edges if a != b for vertex in (a, b)})
    reachable = {vertex: distances_from(vertex, edges) for vertex in vertices}
    result_df = graph.connected_components(create_df(spark, edges, "src int, dst int"))
    assert sorted_tuples(result_df) == [
        (v, min(reachable[v]), len(reachable[v])) for v in vertices
    ]


def test_nearest_source_distances_match_bfs(spark):
    labels = {3: 9, 17: 2, 100: 5, 102: 4, 305: 1, 450: 3, 7000: 6}
    assert_nearest_source(spark, mixed_graph(), labels)


def test_connected_components_converge_quickly_on_long_chain(spark, steps):
    result_df = graph.connected_components(
        create_df(spark, shuffled_chain(1000), "src int, dst int")
    )
    assert sorted_tuples(result_df) == [(vertex, 0, 1000) for vertex in range(1000)]
    assert 0 < len(steps) < 25


def test_nearest_source_converges_quickly_on_long_chain(spark, steps):
    chain = shuffled_chain(1000)
    assert_nearest_source(spark, chain, {chain[0][0]: 1})
    assert 0 < len(steps) < 25


def test_nearest_source_converges_quickly_with_branches_and_parallel_paths(
    spark, steps
):
    chain = [(n, n + 1) for n in range(500)]
    branches = [
        edge for n in range(500) for edge in ((n, 1000 + n), (1000 + n, 2000 + n))
    ]
    parallel_paths = [
        edge for n in range(0, 500, 2) for edge in ((n, 3000 + n), (3000 + n, n + 1))
    ]
    assert_nearest_source(
        spark, chain + branches + parallel_paths, {2000: 2, 2300: 1, 9000: 3}
    )
    assert 0 < len(steps) < 35


def test_nearest_source_traverses_entire_mesh(spark):
    mesh_edges = [(n, n + offset) for n in range(16) for offset in (1, 2)]
    assert_nearest_source(spark, mesh_edges, {0: 1})
