"""Tests for the graph operators against brute-force reference implementations."""

from random import Random

import numpy as np
import pytest

from aerostrata.operators.graphs import connected_components, page_rank, shortest_hops
from aerostrata.operators.numbering import with_dense_ids
from tests.builders import make_df, collect_sorted


def reference_distances(edges, start):
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {
            target
            for source, target in edges
            if source in frontier and target not in distances
        }
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 0, 1), (2, 3, 2), (4, 3, 1)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[3] = 1
    scores = np.full(5, 0.2)
    for _ in range(6):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    result = collect_sorted(
        page_rank(
            make_df(spark, "source int, target int, weight bigint", edges), iterations=6
        )
    )
    assert [row[1] for row in result] == [4, 5, 3, 0, 1]
    assert [row[2] for row in result] == pytest.approx(scores, rel=1e-12)


def test_shortest_hops_when_sources_exceed_bitmask_width(spark):
    rng = Random(1)
    edges = [(rng.randrange(140), rng.randrange(10, 150)) for _ in range(700)] + [
        (200, 201),
        (200, 201),
    ]
    expected = [
        (start, *entry)
        for start in range(202)
        for entry in reference_distances(edges, start).items()
        if entry[1]
    ]
    assert collect_sorted(
        shortest_hops(make_df(spark, "source int, target int", edges))
    ) == sorted(expected)


def test_connected_components_of_long_paths_and_sparse_graphs(spark):
    rng = Random(2)
    shuffled = rng.sample(range(60), 60)
    graphs = {
        "sorted path": [(node, node + 1) for node in range(60)],
        "shuffled path": list(zip(shuffled, shuffled[1:], strict=False)),
        "sparse": [tuple(rng.sample(range(90), 2)) for _ in range(50)] * 2,
    }
    expected = []
    for name, edges in graphs.items():
        undirected_edges = edges + [edge[::-1] for edge in edges]
        expected += [
            (name, min(reference_distances(undirected_edges, node)), node)
            for node in {edge[0] for edge in undirected_edges}
        ]
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    result = connected_components(
        make_df(spark, "graph string, source int, target int", rows), ["graph"]
    )
    assert collect_sorted(result, "graph", "component", "node") == sorted(expected)


def test_dense_ids_are_contiguous_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted(
            with_dense_ids(spark.range(1000, numPartitions=n), ["id"], "number")
        )
        for n in (1, 7)
    )
    assert sorted(dense_id for _, dense_id in first) == list(range(1, 1001))
    assert first == second
