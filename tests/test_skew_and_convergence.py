"""Hot keys are split, loops run until they converge, and event jobs read only what they need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.enrich import enrich
from strata.operators.graph import NotConverged, component_roots, pagerank
from strata.plans import clickstream, commerce
from strata.plans.silver import sequence_in_session


@pytest.fixture
def low_skew_limits(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_enrich_splits_a_hot_key(spark, low_skew_limits):
    hot = F.when(F.col("id") % 3 > 0, 17).otherwise(F.col("id"))
    facts = spark.range(0, 200_000, 1, 8).select(hot.alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    dim = spark.range(0, 200_000, 1, 4).select(F.col("id").alias("k"), F.lit("n").alias("name"))
    joined = enrich(facts, dim, "k", {"name": "name"})
    assert joined.filter("name = 'n'").select("k", "payload").count() == 200_000
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    chain = spark.range(3000).select(((F.col("id") * 7919) % 3001).alias("src"), (((F.col("id") + 1) * 7919) % 3001).alias("dst"))
    found = component_roots(chain)
    assert found.count() == 3000 and found.filter("label != 0").count() == 0
    # Every round starts from a stored table, so the plan does not grow with the rounds.
    assert found._jdf.queryExecution().analyzed().collectLeaves().size() == 1


def test_unfinished_loops_raise(spark):
    chain = spark.range(200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(1).alias("weight"))
    with pytest.raises(NotConverged):
        component_roots(chain, max_rounds=1)
    with pytest.raises(NotConverged):
        pagerank(chain.unionByName(chain.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")), max_rounds=2)


def test_a_next_event_without_a_type_is_not_the_end(spark):
    at = dt.datetime(2024, 5, 1, 12)
    events = spark.createDataFrame(
        [(i, "s", kind, at + dt.timedelta(minutes=i)) for i, kind in enumerate(["search", None, "purchase"])],
        "event_id bigint, session_id string, event_type string, event_timestamp timestamp_ntz")
    assert {r.state: r.p_purchase for r in clickstream.event_path_purchase_probability(events).collect()} == {"search": 1.0, None: 1.0}


def test_session_positions_do_not_depend_on_the_input_order(spark):
    at = dt.datetime(2024, 5, 1, 12)
    rows = [(1, "s", at, at + dt.timedelta(days=i % 3), f"copy {i}") for i in range(9)]
    events = spark.createDataFrame(rows, "event_id bigint, session_id string, event_timestamp timestamp_ntz, created_at timestamp_ntz, page string")
    a, b = (sorted(map(tuple, sequence_in_session(e).collect())) for e in (events, events.orderBy(F.desc("page")).repartition(3)))
    assert a == b


def test_gap_sessions_read_no_urls(spark, sf0001):
    plan = clickstream.gap_sessionization_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "session_id" in plan and "page_url" not in plan


def test_scores_of_customers_who_share_a_value(spark):
    orders = spark.createDataFrame([(i, i, dt.date(2024, 6, 1), 5) for i in range(90)] + [(900 + i, 1000 + i // 2, dt.date(2024, 6, 2), 7) for i in range(20)],
                                   "order_id bigint, customer_id bigint, order_date date, amount int")
    worse = commerce.worse_values(orders.groupBy("customer_id").agg(F.count("*").alias("n")), "n", F.asc("n"))
    assert {r.n: r._n_score for r in worse.collect()} == {1: 1, 2: 5}
