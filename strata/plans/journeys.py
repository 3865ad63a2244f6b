"""What web visits lead to: orders credited to visits, and carts followed to their outcome.

Both questions look for the nearest event of another kind in time. Neither pairs
the events of a customer with each other: activity is first reduced to one row
per customer and day, so the work stays in proportion to the rows even for an
account that causes a tenth of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, ts_literal
from strata.functions.numeric import conform, flag, zero_if_null
from strata.operators.enrich import enrich
from strata.plans.clickstream import latest_events
from strata.plans.commerce import valid_orders_of
from strata.plans.silver import device_category, silver_customers
from strata.sources.raw import read_raw


def visits(events: DataFrame) -> DataFrame:
    """One row per customer and session: customer_id, visit_start, session_id, landing_url, device_category."""
    timed = events.filter("customer_id is not null and session_id is not null and event_timestamp is not null")
    first = F.min(F.struct("event_timestamp", "event_id", "page_url", "device_type"))
    return timed.groupBy("customer_id", "session_id").agg(first.alias("_first")).select(
        "customer_id", F.col("_first.event_timestamp").alias("visit_start"), "session_id",
        F.col("_first.page_url").alias("landing_url"), device_category(F.col("_first.device_type")).alias("device_category"))


def web_order_attribution(orders: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Each valid order with the customer's last visit on its date or up to ``days`` dates before.

    The last visit and the number of visits of a day are passed on to the
    following ``days`` days. What an order needs is then a plain join on
    customer and date. Orders without a visit stay, with 0 visits.
    """
    last = F.struct("visit_start", "session_id", "landing_url", "device_category")
    daily = visits(events).groupBy("customer_id", F.to_date("visit_start").alias("_day")).agg(
        F.count(F.lit(1)).alias("visits"), F.max(last).alias("last"))
    reach = F.explode(F.sequence(F.col("_day"), F.date_add("_day", days)))
    recent = daily.withColumn("order_date", reach).groupBy("customer_id", "order_date").agg(
        F.sum("visits").alias("visits"), F.max("last").alias("last"))
    out = orders.join(recent.hint("rebalance"), ["customer_id", "order_date"], "left").select(
        "order_id", "customer_id", "order_date", "amount", zero_if_null(F.col("visits")).alias("visits"),
        "last.session_id", "last.visit_start", "last.landing_url", "last.device_category")
    return conform(out, "order_id bigint, customer_id bigint, order_date date, amount decimal(18,2), visits bigint, "
                        "session_id string, visit_start timestamp_ntz, landing_url string, device_category string")


def web_order_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders credited to the last web visit in the week before them."""
    events = latest_events(read_raw(spark, data_dir, "customer_events"), "event_id", "customer_id", "session_id", "event_timestamp",
                           "page_url", "device_type")
    return web_order_attribution(valid_orders_of(spark, data_dir), events)


def cart_outcomes(events: DataFrame, customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every cart with its last addition and whether it was bought, abandoned or is still open.

    A purchase settles a cart up to 24 hours after the last addition. On the day
    of the addition, that is any purchase not before it, so the day's last one
    tells; on the next day, any purchase within 24 hours, so the day's first one
    tells. Carts are therefore joined with two purchase times per customer and
    day instead of with all purchases.
    """
    timed = events.filter("customer_id is not null and event_timestamp is not null").withColumn("_type", F.lower("event_type"))
    carts = timed.filter("_type = 'add_to_cart' and session_id is not null").groupBy("customer_id", "session_id").agg(
        F.count(F.lit(1)).alias("cart_adds"), F.max("event_timestamp").alias("cart_time"))
    bought = timed.filter("_type = 'purchase'").groupBy("customer_id", F.to_date("event_timestamp").alias("_day")).agg(
        F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"))
    same_day = bought.select("customer_id", "_day", "_last")
    next_day = bought.select("customer_id", F.date_sub("_day", 1).alias("_day"), "_first")
    known = carts.withColumn("_day", F.to_date("cart_time")).join(
        same_day.hint("rebalance"), ["customer_id", "_day"], "left").join(next_day.hint("rebalance"), ["customer_id", "_day"], "left")
    until = F.col("cart_time") + F.expr("interval 24 hours")
    settled = flag(F.col("_last") >= F.col("cart_time")) | flag(F.col("_first") <= until)
    outcome = F.when(settled, "bought").when(until > ts_literal(as_of), "open").otherwise("abandoned")
    out = enrich(known.withColumn("outcome", outcome), customers, "customer_id", {"customer_email": "email"})
    return conform(out, "customer_id bigint, session_id string, cart_adds bigint, cart_time timestamp_ntz, outcome string, customer_email string")


def cart_outcomes_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Outcome of every web cart, with the address for a reminder."""
    events = latest_events(read_raw(spark, data_dir, "customer_events"), "customer_id", "session_id", "event_timestamp", "event_type")
    return cart_outcomes(events, silver_customers(read_raw(spark, data_dir, "customers")), dt.datetime.combine(as_of, dt.time()))
