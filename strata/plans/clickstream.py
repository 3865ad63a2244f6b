"""Clickstream analytics: deduplication, lateness, sessions, funnels and paths.

Raw events repeat (exact copies, and replays of an event id loaded later).
Most jobs first keep one row per event id, the latest loaded copy.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, date_literal
from strata.functions import lookups as L
from strata.functions.numeric import conform, pct_r2, zero_if_null
from strata.operators.sessions import gap_sessions, micros_between, with_neighbours
from strata.plans.commerce import valid_orders
from strata.plans.silver import is_successful, silver_customers
from strata.sources.raw import read_raw
from strata.sources.schemas import columns_of

EVENT_COLUMNS = columns_of("customer_events")


def latest_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per event id: the copy with the greatest created_at.

    Only the named columns (default: all) are read and shuffled; long URLs
    would otherwise make up most of the data.
    """
    latest = events.groupBy("event_id").agg(F.max_by(F.struct(*(columns or EVENT_COLUMNS)), "created_at").alias("_e"))
    return latest.select("_e.*")


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "customer_events")


def event_dedup_latest(events: DataFrame) -> DataFrame:
    """Latest copy of each event id, with its number of copies and first load time."""
    out = events.groupBy("event_id").agg(
        F.max_by(F.struct(*EVENT_COLUMNS), "created_at").alias("_e"),
        F.count(F.lit(1)).alias("copies"),
        F.min("created_at").alias("first_loaded_at"),
    ).select("_e.*", "copies", "first_loaded_at")
    return conform(out, "event_id bigint, customer_id bigint, event_type string, event_category string, page_url string, "
                        "session_id string, device_type string, browser string, event_timestamp timestamp_ntz, "
                        "created_at timestamp_ntz, copies bigint, first_loaded_at timestamp_ntz")


def event_dedup_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_dedup_latest(events_of(spark, data_dir))


def lag_bucket(event_ts: Column, loaded_ts: Column) -> Column:
    lag = micros_between(event_ts, loaded_ts)
    second = 1_000_000
    return (
        F.when(event_ts.isNull(), "no time")
        .when(lag < 0, "early")
        .when(lag < 60 * second, "<1m")
        .when(lag < 3600 * second, "1m-1h")
        .when(lag < 86400 * second, "1h-1d")
        .when(lag < 7 * 86400 * second, "1d-7d")
        .otherwise(">=7d")
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Rows and distinct events per event date and load-lag bucket (every raw row counts)."""
    out = events.groupBy(
        F.to_date("event_timestamp").alias("event_date"), lag_bucket(F.col("event_timestamp"), F.col("created_at")).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("distinct_events"))
    return conform(out, "event_date date, bucket string, rows bigint, distinct_events bigint")


def late_arrival_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_profile(events_of(spark, data_dir))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per recorded session: span, counts, entry and exit pages, bounce and conversion."""
    etype = F.lower(F.col("event_type"))
    order_key = F.struct(F.col("event_timestamp").isNull(), F.col("event_timestamp"), F.col("event_id"))
    out = events.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.min("customer_id").alias("customer_id"),
        F.min("event_timestamp").alias("start_time"),
        F.max("event_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(etype == "page_view", F.lit(1))).alias("page_views"),
        F.count(F.when(etype == "add_to_cart", F.lit(1))).alias("add_to_cart_events"),
        F.max(etype.isin(list(L.CONVERSION_TYPES))).alias("converted"),
        F.min_by("page_url", order_key).alias("entry_url"),
        F.max_by("page_url", order_key).alias("exit_url"),
    )
    out = out.withColumn("duration_seconds", F.coalesce(F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time")), F.lit(0))) \
        .withColumn("bounce", F.col("events") == 1) \
        .withColumn("converted", F.coalesce(F.col("converted"), F.lit(False)))
    return conform(out, "session_id string, customers bigint, customer_id bigint, start_time timestamp_ntz, "
                        "end_time timestamp_ntz, duration_seconds bigint, events bigint, page_views bigint, "
                        "add_to_cart_events bigint, converted boolean, bounce boolean, entry_url string, exit_url string")


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(latest_events(
        events_of(spark, data_dir), "event_id", "customer_id", "session_id", "event_type", "event_timestamp", "page_url"))


ORDERED_STAGES = ("page_view", "product_view", "add_to_cart", "checkout", "purchase")


def ordered_session_funnel(events: DataFrame, stages: tuple[str, ...] = ORDERED_STAGES) -> DataFrame:
    """Sessions reaching each stage at or after reaching the previous one, with step conversion.

    Each stage is a join of that stage's events with the previous stage's
    reach times (one row per session) followed by a min per session, so no
    session's events are ever collected together.
    """
    usable = events.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "session_id", "event_timestamp", F.lower(F.col("event_type")).alias("_type"))
    reach = None
    counts = []
    for i, stage in enumerate(stages, start=1):
        hits = usable.filter(F.col("_type") == stage)
        if reach is not None:
            hits = hits.join(reach, "session_id").filter(F.col("event_timestamp") >= F.col("_reached"))
        reach = hits.groupBy("session_id").agg(F.min("event_timestamp").alias("_reached"))
        counts.append(reach.agg(F.count(F.lit(1)).alias("sessions")).select(
            F.lit(i).alias("stage_number"), F.lit(stage).alias("stage"), "sessions"))
    table = counts[0]
    for c in counts[1:]:
        table = table.unionByName(c)
    # Five rows: the step rate window is over a fixed-size table.
    w = Window.orderBy("stage_number")
    out = table.withColumn("step_rate", pct_r2(F.col("sessions"), F.lag("sessions").over(w)))
    return conform(out, "stage_number int, stage string, sessions bigint, step_rate decimal(38,2)")


def ordered_session_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_session_funnel(latest_events(events_of(spark, data_dir), "session_id", "event_type", "event_timestamp"))


def gap_sessionization(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions rebuilt per customer from event times with an inactivity gap, ignoring recorded ids."""
    usable = events.filter(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
    numbered = gap_sessions(usable, "customer_id", "event_timestamp", "event_id", gap_seconds)
    out = numbered.groupBy("customer_id", "session_number").agg(
        F.min("event_timestamp").alias("start_time"),
        F.max("event_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session_id").alias("source_sessions"),
    )
    return conform(out, "customer_id bigint, session_number int, start_time timestamp_ntz, end_time timestamp_ntz, "
                        "events bigint, source_sessions bigint")


def gap_sessionization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_sessionization(latest_events(
        events_of(spark, data_dir), "event_id", "customer_id", "session_id", "event_timestamp"))


def session_transitions(events: DataFrame) -> DataFrame:
    """(state, next_state, transitions) over consecutive events of each session; the last moves to 'end'."""
    usable = events.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "session_id", "event_timestamp", "event_id", F.lower(F.trim(F.col("event_type"))).alias("state"), F.lit(True).alias("event"))
    paired = with_neighbours(usable, ["session_id"], ["event_timestamp", "event_id"], F.to_date("event_timestamp"),
                             ["state", "event"], previous=False, following=True)
    return paired.groupBy("state", F.when(F.col("_next_event"), F.col("_next_state")).otherwise("end").alias("next_state")).agg(
        F.count(F.lit(1)).alias("transitions"))


def absorption_probabilities(transitions: list[tuple[str, str, int]], target: str = "purchase", stop: str = "end") -> dict[str, tuple[int, float]]:
    """Probability of reaching ``target`` from each transient state of an absorbing chain."""
    sources = sorted({s for s, _, _ in transitions if s not in (target, stop)}, key=lambda s: (s is None, s or ""))
    index = {s: i for i, s in enumerate(sources)}
    out_count = {s: 0 for s in sources}
    for s, _, n in transitions:
        if s in index:
            out_count[s] += n
    a = np.eye(len(sources))
    b = np.zeros(len(sources))
    for s, t, n in transitions:
        if s not in index:
            continue
        p = n / out_count[s]
        if t == target:
            b[index[s]] += p
        elif t in index:
            a[index[s], index[t]] -= p
    solution = np.linalg.solve(a, b) if sources else np.zeros(0)
    return {s: (out_count[s], float(solution[index[s]])) for s in sources}


def event_path_purchase_probability(events: DataFrame) -> DataFrame:
    """Chance that a session in each state eventually purchases, from observed transitions.

    Transition counts are aggregated on the cluster; the resulting matrix has
    one row per event type, so the small linear system is solved locally.
    """
    spark = events.sparkSession
    rows = [(r["state"], r["next_state"], int(r["transitions"])) for r in session_transitions(events).collect()]
    solved = absorption_probabilities(rows)
    data = [(s, n, p) for s, (n, p) in solved.items()]
    return spark.createDataFrame(data, "state string, transitions_out bigint, p_purchase double")


def event_path_purchase_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_path_purchase_probability(latest_events(
        events_of(spark, data_dir), "event_id", "session_id", "event_type", "event_timestamp"))


def approx_daily_unique_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per event date (HyperLogLog++) and exact event rows."""
    out = events.filter(F.col("event_timestamp").isNotNull()).groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("unique_visitors_est"),
        F.count(F.lit(1)).alias("events"),
    )
    return conform(out, "event_date date, unique_visitors_est double, events bigint")


def approx_daily_unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_unique_visitors(events_of(spark, data_dir))


def approx_top_pages(events: DataFrame, share: float = 0.005) -> DataFrame:
    """Page URLs carrying at least ``share`` of all events.

    A frequent-items sketch (one bounded summary per partition) proposes at
    most a few hundred candidates with no false negatives at a lower support;
    only those candidates are then counted.
    """
    with_url = events.filter(F.col("page_url").isNotNull()).select("page_url")
    with_url = with_url.cache()
    total = with_url.count()
    if total == 0:
        with_url.unpersist()
        return events.sparkSession.createDataFrame([], "page_url string, events_est bigint")
    candidates = with_url.stat.freqItems(["page_url"], support=share * 0.8).first()[0] or []
    counted = with_url.filter(F.col("page_url").isin(list(candidates))).groupBy("page_url").agg(
        F.count(F.lit(1)).alias("events_est"))
    out = counted.filter(F.col("events_est") >= F.lit(share * total))
    return conform(out, "page_url string, events_est bigint")


def approx_top_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_pages(latest_events(events_of(spark, data_dir), "page_url"))


def customer_360(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, events: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """One profile per customer id: orders, payments, recent web activity and the cleaned name."""
    ids = customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    names = silver_customers(customers).groupBy("customer_id").agg(F.max("customer_name").alias("customer_name"))
    good = valid_orders(orders)
    order_stats = good.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"), F.max("order_date").alias("last_order_date"))
    status = F.col("payment_status")
    pay = payments.distinct().join(good.select("order_id", "customer_id"), "order_id", "inner").groupBy("customer_id").agg(
        F.sum(F.when(is_successful(status), F.col("transaction_amount"))).alias("paid_volume"),
        F.count(F.when(F.lower(F.trim(status)) == "refunded", F.lit(1))).alias("refunds"),
    )
    since = date_literal(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    recent = F.col("event_timestamp") >= since
    web = events.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.when(recent, F.lit(1))).alias("events_30d"),
        F.countDistinct(F.when(recent, F.col("session_id"))).alias("sessions_30d"),
        F.max("event_timestamp").alias("last_event_time"),
    )
    joined = ids.join(names, "customer_id", "left").join(order_stats, "customer_id", "left") \
        .join(pay, "customer_id", "left").join(web, "customer_id", "left")
    out = joined.select(
        "customer_id", "customer_name",
        zero_if_null(F.col("orders")).alias("orders"), zero_if_null(F.col("revenue")).alias("revenue"), "last_order_date",
        zero_if_null(F.col("paid_volume")).alias("paid_volume"), zero_if_null(F.col("refunds")).alias("refunds"),
        zero_if_null(F.col("events_30d")).alias("events_30d"), zero_if_null(F.col("sessions_30d")).alias("sessions_30d"),
        "last_event_time",
    )
    return conform(out, "customer_id bigint, customer_name string, orders bigint, revenue decimal(28,2), "
                        "last_order_date date, paid_volume decimal(28,2), refunds bigint, events_30d bigint, "
                        "sessions_30d bigint, last_event_time timestamp_ntz")


def customer_360_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_360(
        read_raw(spark, data_dir, "customers"), read_raw(spark, data_dir, "orders"),
        read_raw(spark, data_dir, "payments"),
        latest_events(events_of(spark, data_dir), "customer_id", "session_id", "event_timestamp"), as_of)
