"""Test graph algorithms against reference solutions on small graphs."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from facetwire.operators import graph
from facetwire.plans import accounts, accounts_sql
from facetwire.scratch import materialize, get_checkpoint_dir
from tests.compare import to_multiset, run_sql


def exact_page_rank(edges: list[tuple]) -> dict:
    """Compute exact PageRank scores by solving the linear system for the fixed point."""
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge[:2]}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, n in edges:
        weights[node_index[dst], node_index[src]] = n
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damped_transitions,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    return dict(zip(node_index, scores))


def test_page_rank_with_hub_closed_cycles_and_long_chain(spark, either_size):
    hub = [(n, 0, 1) for n in range(1, 40)] + [(0, n, n) for n in range(20, 60)]
    cycles = [
        (100, 101, 1),
        (101, 100, 1),
        (102, 103, 1),
        (103, 104, 1),
        (104, 102, 1),
        (1, 100, 9),
        (2, 102, 9),
    ]
    edges = hub + cycles + [(n, n + 1, 1) for n in range(200, 230)]
    scores = graph.page_rank(spark.createDataFrame(edges, "src int, dst int, n bigint"))
    assert dict(scores.collect()) == pytest.approx(exact_page_rank(edges), rel=1e-3)


def test_mention_pagerank_matches_exact_solution(spark, data_dir):
    edges = run_sql(data_dir, f"SELECT src, dst, n FROM ({accounts_sql.MENTION_EDGES})")
    rows = accounts.mention_pagerank(spark, data_dir).collect()
    assert {row.account: row.score for row in rows} == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )
    assert sum(row.score for row in rows) == pytest.approx(1)
    assert to_multiset((dst,) for _, dst, _ in edges) == {
        (row.account,): row.mentioned_by for row in rows if row.mentioned_by
    }


def test_find_roots_with_long_chain_and_high_fan_out(spark, either_size):
    edges = [(n + 1, n) for n in range(70)] + [(n, 1000) for n in range(1001, 1050)]
    result = graph.find_roots(spark.createDataFrame(edges, "node int, parent int"))
    assert to_multiset(result) == to_multiset(
        [(n, 0, n) for n in range(1, 71)] + [(n, 1000, 1) for n in range(1001, 1050)]
    )


def test_connected_components_with_shuffled_path_star_and_pair(spark, either_size):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, n) for n in range(100, 140)),
        (300, 301),
        (301, 300),
        (400, 400),
        (5, None),
    ]
    result = graph.connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert to_multiset(result) == to_multiset(
        (node, node // 100 * 100) for node in [*path, *range(100, 140), 199, 300, 301]
    )


def test_bfs_has_no_depth_limit_and_breaks_ties_by_smallest_source(spark, either_size):
    edges = [(n, n + 1) for n in range(10, 20)] + [
        (2, 10),
        (1, 10),
        (20, 1),
        (2, 15),
        (99, 1),
    ]
    result = graph.multi_source_bfs(
        spark.createDataFrame(edges, "src int, dst int"),
        spark.createDataFrame([(1,), (2,), (2,), (3,)], "node int"),
    )
    expected = [(n, 0, n) for n in (1, 2, 3)] + [(n, n - 9, 1) for n in range(10, 15)]
    assert to_multiset(result) == to_multiset(
        expected + [(n, n - 14, 2) for n in range(15, 21)]
    )


def test_bfs_on_random_cyclic_graph_across_merged_tables(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_SEARCH_TABLES", 2)
    rng = random.Random(5)
    edges = [
        (n, n + step)
        for n in range(40)
        for step in (1, rng.randint(-4, 3), rng.randint(-4, 3))
    ]
    expected, frontier, hops = {}, {0: 0, 2: 2}, 0
    while frontier:
        expected |= {node: (node, hops, nearest) for node, nearest in frontier.items()}
        candidates = [
            (dst, frontier[src])
            for src, dst in edges
            if src in frontier and dst not in expected
        ]
        frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1
    assert hops > 3 * graph.HOPS_PER_TABLE

    edges_df = spark.createDataFrame(
        [*edges, (0, None), (None, 99)], "src int, dst int"
    )
    result = graph.multi_source_bfs(
        materialize(edges_df), spark.createDataFrame([(0,), (2,)], "node int")
    )
    assert to_multiset(result) == to_multiset(expected.values())


@pytest.mark.parametrize(
    "query",
    [
        accounts.mention_pagerank,
        accounts.mutual_mention_groups,
        accounts.timeline_mention_distance,
    ],
)
def test_graph_query_cleans_up_intermediate_tables(spark, odd_dir, query):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    result = query(spark, odd_dir)
    (result_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert to_multiset(result) == to_multiset(spark.read.parquet(str(result_path)))
