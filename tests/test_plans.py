"""Physical plans: no cartesian products, nested-loop joins or Python UDFs; no single-partition
exchange over fact-sized data."""

import contextlib
import io

import pytest
from strata.plans import clickstream, commerce, gold, quality
from strata.plans.graphs import copurchase_edges
from strata.plans.silver import Silver
from strata.sources.raw import read_raw

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def plan_line(df) -> str:
    """The physical plan with the way in which each exchange deals out rows."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def fact_transforms(spark, data_dir):
    s = Silver(spark, data_dir)
    events = read_raw(spark, data_dir, "customer_events")
    return {
        "silver_customer_events": s.customer_events(),
        "silver_order_items": s.order_items(),
        "silver_payments": s.payments(),
        "silver_inventory": s.inventory(),
        "gold_daily_customer_events": gold.gold_daily_customer_events(s.customer_events()),
        "gold_customer_funnel": gold.gold_customer_funnel(s.customer_events(numbered=False)),
        "gold_product_performance": gold.gold_product_performance(s.products(), s.order_items(), s.inventory()),
        "gold_customer_metrics": gold.gold_customer_metrics(s.customers(), s.orders()),
        "session_summary": clickstream.session_summary(clickstream.latest_events(events)),
        "gap_sessionization": clickstream.gap_sessionization(clickstream.latest_events(events)),
        "basket_pair_counts_lines": commerce.valid_order_lines(spark, data_dir),
    }


@pytest.fixture(scope="module")
def plans(spark, sf0001):
    return {name: physical_plan(df) for name, df in fact_transforms(spark, sf0001).items()}


def test_no_forbidden_operators(plans):
    for name, plan in plans.items():
        for op in FORBIDDEN:
            assert op not in plan, f"{name} uses {op}"


def test_no_single_partition_exchange_over_facts(plans):
    for name, plan in plans.items():
        assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


def test_scans_read_only_needed_columns(plans):
    # The funnel never needs an event's page URL: the event scan must not read it.
    schemas = [line for line in plans["gold_customer_funnel"].splitlines() if line.startswith("ReadSchema")]
    event_scans = [line for line in schemas if "event_type" in line]
    assert event_scans and all("page_url" not in line for line in event_scans)


def test_daily_activity_does_not_multiply_rows(plans):
    assert "Expand" not in plans["gold_daily_customer_events"]


def test_daily_activity_adds_events_up_before_it_collects_values(plans):
    # Sets are built from one row per visit; no set is kept for each event.
    grouped = [part for part in plans["gold_daily_customer_events"].split("\n\n") if "collect_set" in part]
    assert grouped and all("event_id" not in part for part in grouped)


def test_unused_columns_are_not_sorted_into_sessions(plans):
    # Page URLs only tell copies of an event apart; daily activity does not return them.
    plan = plans["gold_daily_customer_events"]
    sorts = [part for part in plan.split("\n\n") if ") Sort" in part.splitlines()[0]]
    assert sorts and all("page_url" not in part for part in sorts)


def test_contacts_are_joined_after_sessions_are_numbered(plans):
    plan = plans["silver_customer_events"]
    sorts = [part for part in plan.split("\n\n") if ") Sort" in part.splitlines()[0] and "session_id" in part]
    assert sorts and all("customer_email" not in part for part in sorts)


def test_more_keys_are_compared_in_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr("strata.operators.enrich.ROWS_PER_TASK", 20)
    tables = quality.raw_tables(spark, sf0001)
    orders = tables["raw_orders"].count()
    assert f", {orders // 20 + 1}), REPARTITION_BY_NUM" in plan_line(quality.unique_key_violations(tables))


def test_more_lines_are_paired_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("strata.operators.enrich.ROWS_PER_TASK", 20)
    lines = spark.range(100).selectExpr("id % 30 AS order_id", "id AS product_id")
    assert plan_line(copurchase_edges(lines)).count(", 6), REPARTITION_BY_NUM") == 3


def test_repeated_keys_tell_copies_from_different_rows(spark, sf0001):
    tables = quality.raw_tables(spark, sf0001)
    ddl = tables["raw_stores"].schema
    store = dict.fromkeys(ddl.names)
    rows = [store | {"store_id": 1}, store | {"store_id": 1}, store | {"store_id": 2}, store | {"store_id": 2, "city": "Ulm"}, store | {"store_id": 3}]
    found = quality.unique_key_violations(tables | {"raw_stores": spark.createDataFrame(rows, ddl)}).filter("table_name = 'raw_stores'")
    assert sorted((r.key_value, r.occurrences, r.identical_rows) for r in found.collect()) == [(1, 2, True), (2, 2, False)]
