"""Laws the datasets must keep, checked on the smallest tables and on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import commerce, gold, quality
from strata.plans.silver import Silver
from strata.sources.raw import read_raw


def test_alert_ranks_are_one_to_n_in_urgency_order(spark, sf0001):
    alerts = gold.gold_inventory_alerts_job(spark, sf0001).collect()
    ranks = sorted(r.priority_rank for r in alerts)
    assert ranks == list(range(1, len(alerts) + 1))
    severity = {"High": 0, "Medium": 1, "Low": 2}
    ordered = sorted(alerts, key=lambda r: r.priority_rank)
    assert [severity[r.severity] for r in ordered] == sorted(severity[r.severity] for r in ordered)


def test_quarantine_plus_kept_rows_equal_input(spark, sf0001):
    s = Silver(spark, sf0001)
    rejected = quality.rejected_rows_quarantine_job(spark, sf0001)
    raw_c = read_raw(spark, sf0001, "customers").count()
    raw_o = read_raw(spark, sf0001, "orders").count()
    assert s.customers().count() + rejected.filter(F.col("table_name") == "raw_customers").count() == raw_c
    assert s.orders().count() + rejected.filter(F.col("table_name") == "raw_orders").count() == raw_o


def test_funnel_has_overall_row_without_events(spark, sf0001):
    s = Silver(spark, sf0001)
    empty = s.customer_events(numbered=False).limit(0)
    rows = gold.gold_customer_funnel(empty).collect()
    assert [(r.dimension_type, r.dimension_value, r.page_views, r.overall_conversion_rate) for r in rows] == [
        ("Overall", "All", 0, None)]


def test_quality_reports_have_every_check(spark, sf0001):
    assert quality.quality_report_sources_job(spark, sf0001).count() == 19
    report = quality.quality_report_job(spark, sf0001)
    assert report.count() == 109
    assert report.groupBy("check_type").count().count() == 4


def test_sample_is_reproducible_and_valid(spark, sf0001):
    orders = commerce.valid_orders_of(spark, sf0001)
    a = commerce.stratified_order_sample(orders, 0.2, seed=7).collect()
    b = commerce.stratified_order_sample(orders, 0.2, seed=7).collect()
    assert sorted(a) == sorted(b)
    ids = {r.order_id for r in a}
    assert len(ids) == len(a)
    assert orders.filter(F.col("order_id").isin(list(ids))).count() == len(ids)


def test_daily_activity_minutes_cross_boundaries(spark):
    rows = [(1, 1, "s", "page_view", dt.datetime(2024, 1, 1, 10, 0, 59)),
            (2, 1, "s", "purchase", dt.datetime(2024, 1, 1, 10, 1, 1))]
    ev = spark.createDataFrame(rows, "event_id bigint, customer_id bigint, session_id string, event_type string, "
                                     "event_timestamp timestamp_ntz")
    ev = ev.select("*", F.lit(None).cast("string").alias("device_type"), F.lit("x").alias("browser"),
                   F.lit("Other").alias("device_category"), F.lit(True).alias("is_conversion"),
                   F.lit(1).alias("event_sequence_in_session"), F.lit(None).cast("string").alias("customer_name"),
                   F.lit(None).cast("string").alias("customer_email"))
    r = gold.gold_daily_customer_events(ev).collect()[0]
    assert (r.total_active_minutes, r.made_purchase, r.purchases, r.page_views) == (1, 1, 1, 1)


def test_daily_activity_counts_reused_and_missing_event_ids(spark):
    day = dt.datetime(2024, 1, 1, 10)
    rows = [(1, 1, "a", "page_view", day, "tv", 1), (1, 1, "a", "page_view", day, "tv", 2), (1, 1, "b", "purchase", day, "pc", 1),
            (None, 1, "c", "page_view", day, None, 3), (None, 1, None, "page_view", day, "pc", None)]
    ev = spark.createDataFrame(rows, "event_id bigint, customer_id bigint, session_id string, event_type string, "
                                     "event_timestamp timestamp_ntz, device_type string, event_sequence_in_session int")
    ev = ev.select("*", F.lit("x").alias("browser"), F.lit("Other").alias("device_category"), F.lit(False).alias("is_conversion"),
                   F.lit("n").alias("customer_name"), F.lit("e").alias("customer_email"))
    (r,) = gold.gold_daily_customer_events(ev).collect()
    assert (r.total_events, r.page_views, r.purchases, r.sessions_count, r.unique_devices_used) == (5, 1, 1, 3, 2)
    assert r.avg_events_per_session == 7 / 4
