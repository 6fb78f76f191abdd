"""Tests for graph and string similarity operators against brute-force implementations."""

import random
from itertools import combinations, product

import pytest

from starmart.operators import similarity
from starmart.operators.graphs import (
    build_closure_table,
    connected_components,
    resolve_roots,
)
from tests.support import bag, table


def make_edge_case_graph(seed: int) -> dict[int, int]:
    """Build a graph with a long chain, a hub, a self-loop, a cycle with a tail and random edges."""
    rng = random.Random(seed)
    edges = {node: node + 1 for node in range(100, 121)}
    edges |= {node: 105 for node in range(200, 230)}
    edges |= {300: 300, 301: 302, 302: 303, 303: 301, 304: 301}
    return edges | {node: rng.randrange(25) for node in range(20)}


def walk(edges: dict[int, int], node: int) -> list[int]:
    path = [node]
    while path[-1] in edges and edges[path[-1]] not in path:
        path.append(edges[path[-1]])
    return path


def test_resolve_roots_returns_root_or_null_for_cycles(either):
    edges = make_edge_case_graph(seed=1)
    paths = [walk(edges, node) for node in edges]
    expected = [
        (p[0], None, None) if p[-1] in edges else (p[0], p[-1], len(p) - 1)
        for p in paths
    ]
    assert bag(
        resolve_roots(table(either, "node INT, target INT", edges.items()))
    ) == bag(expected)


def test_closure_table_lists_each_ancestor_once(either):
    parents = {**make_edge_case_graph(seed=2), 400: None}
    edges = {node: parent for node, parent in parents.items() if parent in parents}
    expected = [
        (node, ancestor, depth)
        for node in parents
        for depth, ancestor in enumerate(walk(edges, node))
    ]
    assert bag(
        build_closure_table(table(either, "node INT, parent INT", parents.items()))
    ) == bag(expected)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    shuffled_path = rng.sample(range(100, 130), 30)
    edges = [
        *zip(shuffled_path, shuffled_path[1:]),
        *((299, leaf) for leaf in range(200, 220)),
        (5, 5),
    ]
    edges += [(rng.randrange(40), rng.randrange(40)) for _ in range(25)]
    groups: list[set[int]] = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert bag(connected_components(table(spark, "a INT, b INT", edges))) == bag(
        expected
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, costs = costs, [i]
        for j, y in enumerate(b, start=1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (x != y))
            )
    return costs[-1]


@pytest.mark.parametrize("holders_per_tile", [3, 1000])
def test_similar_pairs_match_brute_force_within_one_edit(
    either, monkeypatch, holders_per_tile
):
    monkeypatch.setattr(similarity, "HOLDERS_PER_TILE", holders_per_tile)
    texts = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("aé🚗", repeat=size)
    ]
    texts += (
        ["aa"] * 10 + ["aé"] * 7 + ["x" * 300, "x" * 200 + "y" + "x" * 99, "x" * 301]
    )
    expected = [
        (a, b, distance)
        for (a, x), (b, y) in combinations(enumerate(texts), 2)
        if abs(len(x) - len(y)) <= 1 and (distance := edit_distance(x, y)) <= 1
    ]
    pairs_df = similarity.find_similar_pairs(
        table(either, "id INT, text STRING", enumerate(texts))
    )
    assert bag(pairs_df) == bag(expected)
