"""Compare product centrality with the exact solution of the PageRank linear system."""

import numpy as np
import pytest

from tests.support import run_duckdb_sql, collect_tuples
from tillwise.analytics.products.jobs import product_centrality

EDGES_SQL = """
    SELECT a.product_key, b.product_key, count(DISTINCT order_id) AS weight
    FROM fact_order_items a JOIN fact_order_items b USING (order_id)
    WHERE a.product_key <> b.product_key GROUP BY ALL HAVING weight >= 2"""


def test_centrality_matches_exact_pagerank_with_skew_and_extreme_keys(
    hostile, extreme_shop
):
    edges = collect_tuples(run_duckdb_sql(EDGES_SQL, extreme_shop))
    products = sorted({product for product, _, _ in edges})
    num_nodes = len(products)
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[products.index(src), products.index(dst)] = weight
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    actual = sorted(collect_tuples(product_centrality(hostile, extreme_shop)))
    assert [row[:2] for row in actual] == list(zip(products, (weights > 0).sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(expected, rel=0.0005)
