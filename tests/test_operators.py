"""Custom operators against brute-force versions on small rows built here."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.graph import connected_components, pagerank, star_edges
from strata.operators.ranking import global_order, sequence_within
from strata.operators.sessions import gap_sessions
from strata.plans.clickstream import absorption_probabilities

T0 = dt.datetime(2024, 6, 1)


def events(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["a", "b", "hot", "hot", "hot", None])
        ts = None if rng.random() < 0.05 else T0 + dt.timedelta(minutes=rng.randint(0, 5000))
        rows.append((i % 350, key, ts))  # repeated ids on purpose
    return spark.createDataFrame(rows, "event_id bigint, k string, ts timestamp_ntz")


def test_sequence_within_matches_window(spark):
    df = events(spark)
    order = [F.col("ts").asc_nulls_last(), F.col("event_id").asc()]
    chunk = F.coalesce(F.hour("ts") + F.dayofyear("ts") * 24, F.lit(10**6))
    got = sequence_within(df, ["k"], order, "n", chunk=chunk)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    key = ["k", "ts", "event_id", "n"]
    assert sorted(map(tuple, got.select(*key).collect()), key=repr) == sorted(map(tuple, want.select(*key).collect()), key=repr)


def test_only_large_groups_are_numbered_in_chunks(spark):
    df = events(spark)
    order = [F.col("ts").asc_nulls_last(), F.col("event_id").asc()]
    chunk = F.coalesce(F.hour("ts") + F.dayofyear("ts") * 24, F.lit(10**6))
    got = sequence_within(df, ["k"], order, "n", chunk, large=100)  # only "hot" is larger
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # Rows are shuffled once, to be numbered, and joined where they are.
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_global_order_matches_single_partition_window(spark):
    df = events(spark).withColumn("v", (F.col("event_id") % 7).cast("decimal(18,2)"))
    order = [F.col("v").desc(), F.col("event_id").asc()]
    got = global_order(df, order, row_number="rn", rank="rk", running_sum=(F.col("v"), "before"), total_rows="n")
    w = Window.orderBy(*order)
    want = df.select("event_id", "v", F.row_number().over(w).alias("rn"), F.rank().over(w).alias("rk"),
                     F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    g = {(r.rn): (r.rk, r.before) for r in got.collect()}
    for r in want.collect():
        assert g[r.rn][0] == r.rk
        assert g[r.rn][1] == r.before
    assert got.select("n").distinct().collect()[0][0] == df.count()


def brute_sessions(rows, gap):
    out = {}
    for key in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        n, prev = 0, None
        for r in mine:
            if prev is None or (r[2] - prev).total_seconds() > gap:
                n += 1
            out[(r[0], r[1], r[2])] = n
            prev = r[2]
    return out


def test_gap_sessions_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        key = rng.choice([1, 2, 17, 17, 17])
        ts = T0 + dt.timedelta(seconds=rng.choice([0, 1800, 1801, 60, 7200]) * rng.randint(0, 40))
        rows.append((i, key, ts))
    rows.append((1000, 1, T0 + dt.timedelta(days=1, seconds=-1)))  # across midnight
    df = spark.createDataFrame(rows, "event_id bigint, customer_id bigint, ts timestamp_ntz").withColumn("session_id", F.lit("s"))
    got = gap_sessions(df, "customer_id", "ts", "event_id", 1800).collect()
    want = brute_sessions(rows, 1800)
    assert {(r.event_id, r.customer_id, r.ts): r.session_number for r in got} == want


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    rng = random.Random(2)
    members = [(rng.randint(0, 30), rng.randint(0, 60)) for _ in range(50)]  # (group, node)
    chain = [(100 + i, i * 3) for i in range(20)] + [(100 + i, i * 3 + 3) for i in range(20)]  # a long chain
    members += chain
    m = spark.createDataFrame(members, "g bigint, node bigint")
    nodes = spark.createDataFrame([(i,) for i in range(70)], "node bigint")
    labels = {r.node: r.label for r in connected_components(nodes, star_edges(m, "g", "node")).collect()}
    groups = {}
    for g, n in members:
        groups.setdefault(g, []).append(n)
    edges = [(ns[0], x) for ns in groups.values() for x in ns[1:]]
    assert labels == union_find(range(70), edges)


def test_pagerank_matches_linear_solve(spark):
    rng = random.Random(9)
    w = {}
    for _ in range(60):
        a, b = rng.sample(range(12), 2)
        w[(a, b)] = w.get((a, b), 0) + 1
        w[(b, a)] = w.get((b, a), 0) + 1
    edges = spark.createDataFrame([(a, b, c) for (a, b), c in w.items()], "src bigint, dst bigint, weight bigint")
    got = {r.node: r.rank for r in pagerank(edges).collect()}
    nodes = sorted({a for a, _ in w})
    idx = {n: i for i, n in enumerate(nodes)}
    out = {n: sum(c for (a, _), c in w.items() if a == n) for n in nodes}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in w.items():
        m[idx[b], idx[a]] += c / out[a]
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    for node in nodes:
        assert abs(got[node] - exact[idx[node]]) <= 1e-6 * exact[idx[node]]


def test_absorption_probabilities():
    trans = [("page_view", "product_view", 3), ("page_view", "end", 1), ("product_view", "purchase", 1),
             ("product_view", "page_view", 1), ("product_view", "end", 2), ("purchase", "end", 5)]
    got = absorption_probabilities(trans)
    # p_pv = 0.75 p_prod; p_prod = 0.25 + 0.25 p_pv  =>  p_prod = 0.25 / (1 - 0.1875)
    p_prod = 0.25 / (1 - 0.1875)
    assert abs(got["product_view"][1] - p_prod) < 1e-12
    assert abs(got["page_view"][1] - 0.75 * p_prod) < 1e-12
    assert got["page_view"][0] == 4 and "purchase" not in got
