import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hiringlake.operators.graph import connected_components, find_roots, page_rank
from hiringlake.operators.itemsets import frequent_itemsets
from hiringlake.queries.market import tech_centrality
from hiringlake.queries.market_sql import TECH_COOCCURRENCE
from tests.comparison import fetch_sql_rows
from tests.samples import table


def exact_pagerank(edges) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights += weights.T
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def test_find_roots_handles_deep_and_wide_trees_orphans_and_cycles(spark, either_size):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(700)}
    parents |= dict.fromkeys(range(1000, 2000), 5)
    parents |= {
        node: rng.choice([None, *range(1990, 2310)]) for node in range(2000, 2300)
    }
    parents |= {3000: 3000, 3001: 3002, 3002: 3003, 3003: 3001, 3004: 3003}
    roots = {0, 2007, 2008}

    expected = set()
    for start in parents:
        node, depth = start, 0
        while node in parents and node not in roots and depth < 1000:
            node, depth = parents[node], depth + 1
        if node in roots:
            expected.add((start, node, depth))

    nodes = [(node, parent, node in roots) for node, parent in parents.items()]
    actual = find_roots(table(spark, "node int, parent int, is_root boolean", nodes))
    assert sorted(actual.collect()) == sorted(expected)


def test_connected_components_on_long_paths_stars_and_random_edges(spark, either_size):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((node, node + 1) for node in range(300, 600))]
    edges += [(1999, node) for node in range(1000, 2000)] + [(5000, 5000), (5001, None)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if dst is not None:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]

    actual = connected_components(table(spark, "first int, second int", edges * 2))
    assert sorted(actual.collect()) == sorted(expected)


def test_page_rank_meets_tolerance_on_slowly_converging_graph(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 6)] + [(5, 6, 100), (7, 8, 1)]
    actual = page_rank(
        table(spark, "a int, b int, weight bigint", edges), tolerance=1e-5
    ).collect()
    expected = exact_pagerank(edges)
    assert sum(abs(score - expected[node]) for node, _, score in actual) <= 1e-5
    assert {node: degree for node, degree, _ in actual} == Counter(
        n for e in edges for n in e[:2]
    )


def test_tech_centrality_matches_exact_pagerank(spark, data_dir):
    edges = [row[:3] for row in fetch_sql_rows(data_dir / "sf0.01", TECH_COOCCURRENCE)]
    scores = tech_centrality(spark, str(data_dir / "sf0.01")).select("tech", "score")
    assert dict(scores.collect()) == pytest.approx(
        exact_pagerank(edges), abs=1e-11, rel=0
    )


def test_frequent_itemsets_match_brute_force(spark, either_size):
    rng = random.Random(0)
    baskets = [
        (sorted(rng.sample(range(12), rng.randrange(8))), rng.randint(1, 3))
        for _ in range(150)
    ]
    baskets.append((list(range(25)), 1))
    weights = Counter()
    for items, weight in baskets:
        for size in range(1, 5):
            weights.update(dict.fromkeys(combinations(items, size), weight))

    actual = frequent_itemsets(
        table(spark, "items array<int>, weight bigint", baskets), 8, 4
    )
    assert {tuple(items): weight for items, weight in actual.collect()} == {
        items: weight for items, weight in weights.items() if weight >= 8
    }
