"""Jobs without an exact SQL statement, checked on real rows against exact or brute-force versions."""

import math

import numpy as np

from strata.plans import clickstream, commerce, graphs
from tests.compare import duckdb_rows
from tests.test_operators import union_find

LATEST = "(SELECT * FROM raw_customer_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY created_at DESC) = 1)"
VALID = """(SELECT DISTINCT ON (order_id) * FROM raw_orders
            WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND amount > 0)"""


def test_daily_visitors_within_five_percent(spark, sf001):
    got = {r.event_date: (r.unique_visitors_est, r.events) for r in clickstream.approx_daily_unique_visitors_job(spark, sf001).collect()}
    _, exact = duckdb_rows("""SELECT CAST(event_timestamp AS DATE), COUNT(DISTINCT customer_id), COUNT(*) FROM raw_customer_events
                              WHERE event_timestamp IS NOT NULL GROUP BY 1""", sf001)
    assert len(got) == len(exact)
    for day, distinct, rows in exact:
        est, events = got[day]
        assert events == rows
        assert abs(est - distinct) <= 0.05 * distinct


def test_quantiles_are_orders_near_the_exact_position(spark, sf001):
    got = commerce.approx_order_value_quantiles_job(spark, sf001).collect()
    _, amounts = duckdb_rows(f"SELECT date_trunc('month', order_date)::DATE, list(amount ORDER BY amount) FROM {VALID} GROUP BY 1", sf001)
    by_month = dict(amounts)
    for r in got:
        values = by_month[r.month]
        n = len(values)
        assert r.orders == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            window = values[max(0, exact - 1 - slack): exact + slack]
            assert v in window


def test_top_pages_are_the_heavy_hitters(spark, sf001):
    got = {r.page_url: r.events_est for r in clickstream.approx_top_pages_job(spark, sf001).collect()}
    _, counts = duckdb_rows(f"SELECT page_url, COUNT(*) FROM {LATEST} WHERE page_url IS NOT NULL GROUP BY 1", sf001)
    n = sum(c for _, c in counts)
    exact = dict(counts)
    for url, c in exact.items():
        if c >= 0.005 * n:
            assert url in got
    for url, est in got.items():
        assert exact[url] >= 0.004 * n
        assert abs(est - exact[url]) <= 0.001 * n


def test_sample_size_per_month_within_bound(spark, sf001):
    sample = commerce.stratified_order_sample_job(spark, sf001).groupBy("month").count().collect()
    _, months = duckdb_rows(f"SELECT date_trunc('month', order_date)::DATE, COUNT(*) FROM {VALID} GROUP BY 1", sf001)
    drawn = {r.month: r["count"] for r in sample}
    for month, n in months:
        assert abs(drawn.get(month, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def test_identity_clusters_match_union_find(spark, sf001):
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in graphs.customer_identity_clusters_job(spark, sf001).collect()}
    _, nodes = duckdb_rows(f"""SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
                               UNION SELECT DISTINCT customer_id FROM {LATEST} WHERE customer_id IS NOT NULL""", sf001)
    _, emails = duckdb_rows("""SELECT list(DISTINCT customer_id) FROM raw_customers
                               WHERE customer_id IS NOT NULL AND contains(lower(trim(email, ' ')), '@')
                               GROUP BY lower(trim(email, ' '))""", sf001)
    _, sessions = duckdb_rows(f"""SELECT list(DISTINCT customer_id) FROM {LATEST}
                                  WHERE customer_id IS NOT NULL AND session_id IS NOT NULL GROUP BY session_id""", sf001)
    edges = [(ids[0], x) for (ids,) in emails + sessions for x in ids[1:]]
    root = union_find([n for (n,) in nodes], edges)
    size = {}
    for r in root.values():
        size[r] = size.get(r, 0) + 1
    assert got == {n: (r, size[r]) for n, r in root.items()}


def test_pagerank_matches_linear_solve(spark, sf001):
    got = {r.product_id: (r.rank, r.degree, r.weighted_degree) for r in graphs.product_copurchase_pagerank_job(spark, sf001).collect()}
    _, pairs = duckdb_rows(f"""WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM raw_order_items i JOIN {VALID} o USING (order_id)
                                          WHERE i.product_id IS NOT NULL)
                               SELECT x.product_id, y.product_id, COUNT(*) FROM b x JOIN b y
                               ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2""", sf001)
    nodes = sorted({a for a, _, _ in pairs})
    idx = {v: i for i, v in enumerate(nodes)}
    out = np.zeros(len(nodes))
    for a, _, w in pairs:
        out[idx[a]] += w
    m = np.zeros((len(nodes), len(nodes)))
    for a, b, w in pairs:
        m[idx[b], idx[a]] += w / out[idx[a]]
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    for v in nodes:
        rank, _, weighted = got[v]
        assert abs(rank - exact[idx[v]]) <= 1e-6 * exact[idx[v]]
        assert weighted == out[idx[v]]


def test_path_probabilities_match_linear_solve(spark, sf001):
    got = {r.state: (r.transitions_out, r.p_purchase) for r in clickstream.event_path_purchase_probability_job(spark, sf001).collect()}
    _, rows = duckdb_rows(f"""WITH e AS (SELECT session_id, event_timestamp, event_id, lower(trim(event_type, ' ')) AS s FROM {LATEST}
                                         WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL)
                              SELECT s, CASE WHEN LEAD(1) OVER w IS NULL THEN 'end' ELSE LEAD(s) OVER w END AS t
                              FROM e WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id)""", sf001)
    counts = {}
    for s, t in rows:
        counts[(s, t)] = counts.get((s, t), 0) + 1
    expected = clickstream.absorption_probabilities([(s, t, c) for (s, t), c in counts.items()])
    assert set(got) == set(expected)
    for state, (n, p) in expected.items():
        assert got[state][0] == n
        assert abs(got[state][1] - p) <= 1e-6 * max(p, 1e-12)
