"""Gold layer: business marts over the silver tables.

Every mart aggregates before it joins, so fact rows are never multiplied by
a dimension and the shuffles carry partial aggregates rather than raw rows.
The ``*_job`` functions build the silver inputs lazily from the raw sources
(Catalyst prunes what the mart does not need) and write the mart as a new
version of ``gold.<name>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import RunClock
from strata.functions import lookups as L
from strata.functions.numeric import conform, exact_ratio, flag, guarded_ratio, pct_r2, zero_if_null
from strata.operators.ranking import global_row_number
from strata.plans.silver import Silver
from strata.sources.store import TableStore

GOLD_DAILY_REVENUE = (
    "order_date date, total_orders bigint, total_revenue decimal(28,2), avg_order_value decimal(22,6), "
    "unique_customers bigint, aggregated_at timestamp_ntz"
)
GOLD_CUSTOMER_METRICS = (
    "customer_id bigint, customer_name string, email string, email_domain string, total_orders bigint, "
    "total_revenue decimal(28,2), avg_order_value decimal(22,6), first_order_date date, "
    "last_order_date date, customer_lifetime_days int, is_active boolean, aggregated_at timestamp_ntz"
)
GOLD_PRODUCT_PERFORMANCE = (
    "product_id bigint, product_name string, category string, category_group string, price_tier string, "
    "current_catalog_price decimal(18,2), current_cost decimal(18,2), "
    "current_catalog_profit_margin decimal(38,2), supplier string, total_inventory_value decimal(38,2), "
    "stores_carrying_product bigint, stores_needing_reorder bigint, total_revenue decimal(38,2), "
    "total_units_sold bigint, average_selling_price decimal(22,6), total_profit decimal(38,2), "
    "avg_profit_margin_pct decimal(38,6), total_discounts_given decimal(28,2), "
    "avg_discount_pct decimal(38,6), orders_containing_product bigint, unique_customers bigint, "
    "revenue_per_unit decimal(38,2), profit_per_unit decimal(38,2), avg_units_sold_per_day decimal(38,2), "
    "first_sale_date date, last_sale_date date, days_since_last_sale int, never_sold boolean, "
    "inactive_product boolean, calculated_at timestamp_ntz"
)
GOLD_STORE_PERFORMANCE = (
    "store_id bigint, store_name string, store_type string, city string, state string, region string, "
    "store_age_days int, store_age_category string, full_address string, phone string, opened_at date, "
    "total_inventory_value decimal(38,2), unique_products_in_stock bigint, products_needing_reorder bigint, "
    "avg_inventory_value_per_product decimal(38,6), critical_stock_items bigint, overstock_items bigint, "
    "last_restock_date date, avg_days_since_restock decimal(38,1), inventory_value_per_day_open decimal(38,2), "
    "inventory_health_status string, calculated_at timestamp_ntz"
)
GOLD_PAYMENT_ANALYTICS = (
    "payment_method string, total_transactions bigint, successful_transactions bigint, "
    "failed_transactions bigint, refunded_transactions bigint, total_transaction_volume decimal(28,2), "
    "successful_transaction_volume decimal(28,2), total_fees_paid decimal(28,2), "
    "total_net_amount decimal(29,2), avg_transaction_amount decimal(22,6), avg_processing_fee decimal(22,6), "
    "avg_processing_fee_percentage decimal(38,6), success_rate_pct decimal(38,2), "
    "failure_rate_pct decimal(38,2), refund_rate_pct decimal(38,2), suspicious_transaction_count bigint, "
    "suspicious_rate_pct decimal(38,2), first_transaction_date timestamp_ntz, "
    "last_transaction_date timestamp_ntz, pct_of_total_volume decimal(38,2), "
    "pct_of_total_transactions decimal(38,2), calculated_at timestamp_ntz"
)
GOLD_GATEWAY_STATS = (
    "payment_gateway string, total_transactions bigint, total_revenue decimal(28,2), "
    "avg_fee_percentage decimal(38,6), success_rate_pct decimal(38,2)"
)
GOLD_PAYMENT_MONTHLY_TRENDS = (
    "payment_method string, month timestamp_ntz, transactions bigint, revenue decimal(28,2), "
    "success_rate_pct decimal(38,2)"
)
GOLD_CUSTOMER_FUNNEL = (
    "dimension_type string, dimension_value string, page_views bigint, product_views bigint, "
    "add_to_cart bigint, checkout_started bigint, purchases bigint, unique_viewers bigint, "
    "unique_product_viewers bigint, unique_cart_users bigint, unique_checkout_users bigint, "
    "unique_buyers bigint, total_sessions bigint, overall_conversion_rate decimal(38,2), "
    "page_to_product_rate decimal(38,2), product_to_cart_rate decimal(38,2), "
    "cart_to_checkout_rate decimal(38,2), checkout_to_purchase_rate decimal(38,2), "
    "cart_abandonment_rate decimal(38,2), checkout_abandonment_rate decimal(38,2), "
    "user_conversion_rate decimal(38,2), calculated_at timestamp_ntz"
)
GOLD_INVENTORY_ALERTS = (
    "inventory_id bigint, product_id bigint, product_name string, product_category string, store_id bigint, "
    "store_name string, store_city string, store_state string, quantity_on_hand int, reorder_point int, "
    "inventory_value decimal(29,2), days_since_restock int, stock_status string, alert_type string, "
    "severity string, alert_message string, priority_rank bigint, alert_generated_at timestamp_ntz"
)
GOLD_DAILY_CUSTOMER_EVENTS = (
    "customer_id bigint, event_date date, total_events bigint, page_views bigint, product_views bigint, "
    "add_to_cart bigint, checkouts bigint, purchases bigint, sessions_count bigint, "
    "avg_events_per_session double, unique_devices_used bigint, unique_browsers_used bigint, "
    "primary_device_category string, primary_browser string, had_conversion int, made_purchase int, "
    "first_event_time timestamp_ntz, last_event_time timestamp_ntz, total_active_minutes bigint, "
    "customer_name string, customer_email string, calculated_at timestamp_ntz"
)

INACTIVE_AFTER_DAYS = 90
STALE_RESTOCK_DAYS = 60
HIGH_VALUE_STOCK = 1000


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def minutes_crossed(first: Column, last: Column) -> Column:
    """Minute boundaries crossed from ``first`` to ``last`` (10:00:59 -> 10:01:01 is 1)."""
    def minute_of_day(ts: Column) -> Column:
        return F.hour(ts) * 60 + F.minute(ts)

    return (F.datediff(F.to_date(last), F.to_date(first)).cast("long") * 1440
            + minute_of_day(last) - minute_of_day(first))


# ---------------------------------------------------------------- marts


def gold_daily_revenue(orders: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    """Per order_date of valid orders: count, revenue, mean value and distinct customers."""
    out = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").alias("total_revenue"),
        F.avg("amount").alias("avg_order_value"),
        F.countDistinct("customer_id").alias("unique_customers"),
    ).withColumn("aggregated_at", clock.run_ts_col())
    return conform(out, GOLD_DAILY_REVENUE)


def orders_by_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").alias("total_revenue"),
        F.avg("amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def gold_customer_metrics(customers: DataFrame, orders: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    """One row per distinct customer record with its order totals; customers without orders keep zeros."""
    people = customers.select("customer_id", "customer_name", "email", "email_domain", "is_active").distinct()
    joined = people.join(orders_by_customer(orders), "customer_id", "left")
    out = joined.select(
        "customer_id", "customer_name", "email", "email_domain",
        zero_if_null(F.col("total_orders")).alias("total_orders"),
        zero_if_null(F.col("total_revenue")).alias("total_revenue"),
        zero_if_null(F.col("avg_order_value")).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        zero_if_null(F.datediff(clock.as_of_col(), F.col("first_order_date"))).alias("customer_lifetime_days"),
        "is_active",
        clock.run_ts_col().alias("aggregated_at"),
    )
    return conform(out, GOLD_CUSTOMER_METRICS)


def stock_by_product(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("product_id").agg(
        F.sum("inventory_value").alias("total_inventory_value"),
        F.countDistinct("store_id").alias("stores_carrying_product"),
        count_if(F.col("needs_reorder")).alias("stores_needing_reorder"),
    )


def sales_by_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        F.sum("net_line_total").alias("total_revenue"),
        F.sum("quantity").alias("total_units_sold"),
        F.avg("unit_price").alias("average_selling_price"),
        F.sum("line_profit").alias("total_profit"),
        F.avg("line_profit_margin_pct").alias("avg_profit_margin_pct"),
        F.sum("discount").alias("total_discounts_given"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.countDistinct("order_id").alias("orders_containing_product"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )


def gold_product_performance(
    products: DataFrame, items: DataFrame, inventory: DataFrame, clock: RunClock = RunClock()
) -> DataFrame:
    """Per catalog product: stock rollup, sales rollup, unit economics and activity status.

    Sales and stock are aggregated separately and then joined, so neither
    multiplies the other.
    """
    sales = sales_by_product(items)
    stock = stock_by_product(inventory)
    joined = products.join(stock, "product_id", "left").join(sales, "product_id", "left")
    units = F.col("total_units_sold")
    since_first = F.datediff(clock.as_of_col(), F.col("first_sale_date"))
    since_last = F.datediff(clock.as_of_col(), F.col("last_sale_date"))
    out = joined.select(
        "product_id", "product_name", "category", "category_group", "price_tier",
        F.col("price").alias("current_catalog_price"),
        F.col("cost").alias("current_cost"),
        F.col("profit_margin").alias("current_catalog_profit_margin"),
        "supplier",
        zero_if_null(F.col("total_inventory_value")).alias("total_inventory_value"),
        zero_if_null(F.col("stores_carrying_product")).alias("stores_carrying_product"),
        zero_if_null(F.col("stores_needing_reorder")).alias("stores_needing_reorder"),
        zero_if_null(F.col("total_revenue")).alias("total_revenue"),
        zero_if_null(units).alias("total_units_sold"),
        zero_if_null(F.col("average_selling_price")).alias("average_selling_price"),
        zero_if_null(F.col("total_profit")).alias("total_profit"),
        zero_if_null(F.col("avg_profit_margin_pct")).alias("avg_profit_margin_pct"),
        zero_if_null(F.col("total_discounts_given")).alias("total_discounts_given"),
        zero_if_null(F.col("avg_discount_pct")).alias("avg_discount_pct"),
        zero_if_null(F.col("orders_containing_product")).alias("orders_containing_product"),
        zero_if_null(F.col("unique_customers")).alias("unique_customers"),
        guarded_ratio(F.col("total_revenue"), units).alias("revenue_per_unit"),
        guarded_ratio(F.col("total_profit"), units).alias("profit_per_unit"),
        guarded_ratio(units, since_first).alias("avg_units_sold_per_day"),
        "first_sale_date", "last_sale_date",
        since_last.alias("days_since_last_sale"),
        units.isNull().alias("never_sold"),
        flag(since_last > INACTIVE_AFTER_DAYS).alias("inactive_product"),
        clock.run_ts_col().alias("calculated_at"),
    )
    return conform(out, GOLD_PRODUCT_PERFORMANCE)


def stock_by_store(inventory: DataFrame) -> DataFrame:
    days = F.col("days_since_restock")
    return inventory.groupBy("store_id").agg(
        F.sum("inventory_value").alias("total_inventory_value"),
        F.countDistinct("product_id").alias("unique_products_in_stock"),
        count_if(F.col("needs_reorder")).alias("products_needing_reorder"),
        F.avg("inventory_value").alias("avg_inventory_value_per_product"),
        count_if(F.col("stock_status") == "Critical").alias("critical_stock_items"),
        count_if(F.col("stock_status") == "Overstock").alias("overstock_items"),
        F.max("last_restocked_at").alias("last_restock_date"),
        exact_ratio(F.sum(days), F.count(days), 1).alias("avg_days_since_restock"),
    )


def inventory_health(critical: Column, reorder: Column, overstock: Column) -> Column:
    return F.when(critical > 5, "Poor").when((reorder > 10) | (overstock > 5), "Fair").otherwise("Good")


def gold_store_performance(stores: DataFrame, inventory: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    """Per store: stock value, reorder and status counts, restock recency and a health label."""
    joined = stores.join(stock_by_store(inventory), "store_id", "left")
    zero = {c: zero_if_null(F.col(c)) for c in (
        "total_inventory_value", "unique_products_in_stock", "products_needing_reorder",
        "avg_inventory_value_per_product", "critical_stock_items", "overstock_items", "avg_days_since_restock")}
    out = joined.select(
        "store_id", "store_name", "store_type", "city", "state", "region", "store_age_days",
        "store_age_category", "full_address", "phone", "opened_at",
        *[zero[c].alias(c) for c in (
            "total_inventory_value", "unique_products_in_stock", "products_needing_reorder",
            "avg_inventory_value_per_product", "critical_stock_items", "overstock_items")],
        "last_restock_date",
        zero["avg_days_since_restock"].alias("avg_days_since_restock"),
        guarded_ratio(zero["total_inventory_value"], F.col("store_age_days")).alias("inventory_value_per_day_open"),
        inventory_health(zero["critical_stock_items"], zero["products_needing_reorder"], zero["overstock_items"]).alias(
            "inventory_health_status"
        ),
        clock.run_ts_col().alias("calculated_at"),
    )
    return conform(out, GOLD_STORE_PERFORMANCE)


def gold_payment_analytics(payments: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    """Per normalised payment method: counts, rates, volumes, fees and shares of the total."""
    ok = F.col("is_successful")
    status = F.lower(F.col("payment_status"))
    by_method = payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_if(ok).alias("successful_transactions"),
        count_if(~ok).alias("failed_transactions"),
        count_if(status == "refunded").alias("refunded_transactions"),
        F.sum("transaction_amount").alias("total_transaction_volume"),
        F.sum(F.when(ok, F.col("transaction_amount")).otherwise(F.lit(0))).alias("successful_transaction_volume"),
        F.sum("processing_fee").alias("total_fees_paid"),
        F.sum("net_amount").alias("total_net_amount"),
        F.avg("transaction_amount").alias("avg_transaction_amount"),
        F.avg("processing_fee").alias("avg_processing_fee"),
        F.avg("processing_fee_percentage").alias("avg_processing_fee_percentage"),
        count_if(F.col("is_suspicious")).alias("suspicious_transaction_count"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    # One row per method: the grand totals are a window over a small aggregate.
    everything = Window.partitionBy()
    total = F.col("total_transactions")
    out = by_method.select(
        "payment_method", "total_transactions", "successful_transactions", "failed_transactions",
        "refunded_transactions", "total_transaction_volume", "successful_transaction_volume",
        "total_fees_paid", "total_net_amount", "avg_transaction_amount", "avg_processing_fee",
        "avg_processing_fee_percentage",
        pct_r2(F.col("successful_transactions"), total).alias("success_rate_pct"),
        pct_r2(F.col("failed_transactions"), total).alias("failure_rate_pct"),
        pct_r2(F.col("refunded_transactions"), total).alias("refund_rate_pct"),
        "suspicious_transaction_count",
        pct_r2(F.col("suspicious_transaction_count"), total).alias("suspicious_rate_pct"),
        "first_transaction_date", "last_transaction_date",
        pct_r2(F.col("total_transaction_volume"), F.sum("total_transaction_volume").over(everything)).alias(
            "pct_of_total_volume"
        ),
        pct_r2(total, F.sum(total).over(everything)).alias("pct_of_total_transactions"),
        clock.run_ts_col().alias("calculated_at"),
    )
    return conform(out, GOLD_PAYMENT_ANALYTICS)


def gold_gateway_stats(payments: DataFrame) -> DataFrame:
    """Per non-null gateway value: transactions, successful revenue, mean fee percentage, success rate."""
    ok = F.col("is_successful")
    out = payments.filter(F.col("payment_gateway").isNotNull()).groupBy("payment_gateway").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        zero_if_null(F.sum(F.when(ok, F.col("transaction_amount")).otherwise(F.lit(0)))).alias("total_revenue"),
        F.avg("processing_fee_percentage").alias("avg_fee_percentage"),
        pct_r2(count_if(ok), F.count(F.lit(1))).alias("success_rate_pct"),
    )
    return conform(out, GOLD_GATEWAY_STATS)


def gold_payment_monthly_trends(payments: DataFrame) -> DataFrame:
    """Per payment method and calendar month of the transaction: count, successful revenue, success rate."""
    ok = F.col("is_successful")
    month = F.trunc(F.to_date("transaction_date"), "month").cast("timestamp_ntz")
    out = payments.groupBy("payment_method", month.alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        zero_if_null(F.sum(F.when(ok, F.col("transaction_amount")).otherwise(F.lit(0)))).alias("revenue"),
        pct_r2(count_if(ok), F.count(F.lit(1))).alias("success_rate_pct"),
    )
    return conform(out, GOLD_PAYMENT_MONTHLY_TRENDS)


def funnel_stage(event_type: Column, stages=L.FUNNEL_STAGES) -> Column:
    lowered = F.lower(event_type)
    expr = None
    for name, etype in stages:
        expr = F.when(lowered == etype, F.lit(name)) if expr is None else expr.when(lowered == etype, F.lit(name))
    return expr


FUNNEL_USERS = {
    "page_views": "unique_viewers",
    "product_views": "unique_product_viewers",
    "add_to_cart": "unique_cart_users",
    "checkout_started": "unique_checkout_users",
    "purchases": "unique_buyers",
}


def gold_customer_funnel(events: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    """Funnel stage counts and rates overall, by device category and by browser.

    Each event is tagged with its three grains in one pass (``inline``), then
    counted per (grain, stage) with two distinct counts and pivoted on the
    known stages; sessions are counted per grain separately. This avoids the
    eleven-way expansion of counting every stage as its own distinct aggregate.
    """
    spark = events.sparkSession
    grains = F.inline(F.array(
        F.struct(F.lit("Overall").alias("dimension_type"), F.lit("All").alias("dimension_value")),
        F.struct(F.lit("Device").alias("dimension_type"), F.col("device_category").alias("dimension_value")),
        F.struct(F.lit("Browser").alias("dimension_type"), F.col("browser").alias("dimension_value")),
    ))
    tagged = events.select(
        "event_id", "customer_id", "session_id", funnel_stage(F.col("event_type")).alias("stage"), grains
    )
    dims = ["dimension_type", "dimension_value"]
    per_stage = tagged.filter(F.col("stage").isNotNull()).groupBy(*dims, "stage").agg(
        F.countDistinct("event_id").alias("events"), F.countDistinct("customer_id").alias("users")
    )
    stage_names = [name for name, _ in L.FUNNEL_STAGES]
    pivoted = per_stage.groupBy(*dims).agg(
        *[F.max(F.when(F.col("stage") == s, F.col("events"))).alias(s) for s in stage_names],
        *[F.max(F.when(F.col("stage") == s, F.col("users"))).alias(FUNNEL_USERS[s]) for s in stage_names],
    )
    # The Overall row exists even without events: seed it with a row that counts nothing.
    seed = spark.range(1).select(
        F.lit("Overall").alias("dimension_type"), F.lit("All").alias("dimension_value"),
        F.lit(None).cast("string").alias("session_id"),
    )
    sessions = (
        tagged.select(*dims, "session_id").unionByName(seed)
        .groupBy(*dims).agg(F.countDistinct("session_id").alias("total_sessions"))
    )
    cond = [sessions[d].eqNullSafe(pivoted[d]) for d in dims]
    joined = sessions.join(pivoted, cond, "left").select(
        *[sessions[d] for d in dims],
        *[zero_if_null(pivoted[c]).alias(c) for c in stage_names + list(FUNNEL_USERS.values())],
        "total_sessions",
    )
    c = F.col
    out = joined.select(
        "*",
        pct_r2(c("purchases"), c("page_views")).alias("overall_conversion_rate"),
        pct_r2(c("product_views"), c("page_views")).alias("page_to_product_rate"),
        pct_r2(c("add_to_cart"), c("product_views")).alias("product_to_cart_rate"),
        pct_r2(c("checkout_started"), c("add_to_cart")).alias("cart_to_checkout_rate"),
        pct_r2(c("purchases"), c("checkout_started")).alias("checkout_to_purchase_rate"),
        pct_r2(c("add_to_cart") - c("checkout_started"), c("add_to_cart")).alias("cart_abandonment_rate"),
        pct_r2(c("checkout_started") - c("purchases"), c("checkout_started")).alias("checkout_abandonment_rate"),
        pct_r2(c("unique_buyers"), c("unique_viewers")).alias("user_conversion_rate"),
        clock.run_ts_col().alias("calculated_at"),
    )
    return conform(out, GOLD_CUSTOMER_FUNNEL)


def alert_rules(stock: DataFrame) -> Column:
    """Array of (alert_type, severity, alert_message) structs for the rules a stock row meets."""
    status, reorder = F.col("stock_status"), F.col("needs_reorder")
    conditions = {
        "Critical Stock": status == "Critical",
        "Low Stock": (status == "Low") & reorder,
        "Overstock": status == "Overstock",
        "Stale Inventory": F.col("days_since_restock") >= STALE_RESTOCK_DAYS,
        "High-Value Item Alert": (F.col("inventory_value") > HIGH_VALUE_STOCK) & reorder,
    }
    alerts = []
    for alert_type, cond in conditions.items():
        severity, message = L.ALERT_MESSAGES[alert_type]
        alerts.append(F.when(flag(cond), F.struct(
            F.lit(alert_type).alias("alert_type"), F.lit(severity).alias("severity"),
            F.lit(message).alias("alert_message"))))
    return F.array_compact(F.array(*alerts))


ALERT_BASE_COLUMNS = [
    "inventory_id", "product_id", "product_name", "product_category", "store_id", "store_name",
    "store_city", "store_state", "quantity_on_hand", "reorder_point", "inventory_value",
    "days_since_restock", "stock_status",
]


def inventory_alert_rows(inventory: DataFrame) -> DataFrame:
    """One row per stock row and rule met (0 to 3 per row), read in a single scan."""
    return inventory.select(*ALERT_BASE_COLUMNS, F.inline(alert_rules(inventory)))


def gold_inventory_alerts(inventory: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    """One alert per stock row and rule met, ranked 1..N by urgency across the whole table."""
    base = ALERT_BASE_COLUMNS
    alerts = inventory_alert_rows(inventory)
    severity_rank = F.when(F.col("severity") == "High", 1).when(F.col("severity") == "Medium", 2).otherwise(3)
    order = [
        severity_rank.asc(),
        F.col("inventory_value").desc_nulls_first(),
        F.col("days_since_restock").desc_nulls_first(),
        F.col("inventory_id").asc_nulls_last(),
        F.col("alert_type").asc(),
        # Remaining columns only make the order of otherwise-equal rows deterministic.
        *[F.col(c).asc_nulls_last() for c in base if c not in ("inventory_id", "inventory_value", "days_since_restock")],
    ]
    ranked = global_row_number(alerts, order, "priority_rank")
    out = ranked.withColumn("alert_generated_at", clock.run_ts_col())
    return conform(out, GOLD_INVENTORY_ALERTS)


def gold_daily_customer_events(events: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    """Per (customer_id, event_date) activity from silver_customer_events.

    Events are first added up by visit: customer, day, session and device. That
    already happens where they are read and leaves few rows to shuffle and to
    find distinct values in. An event id counts once for each stage of a day, so
    what its copies added is taken off again; only ids are compared for that.
    """
    etype = F.lower(F.col("event_type"))
    keys = ["customer_id", "event_date"]
    stages = {"page_views": "page_view", "product_views": "product_view", "add_to_cart": "add_to_cart",
              "checkouts": "checkout", "purchases": "purchase"}
    dated = events.withColumn("event_date", F.to_date("event_timestamp"))
    visits = dated.groupBy(
        *keys, "session_id", "device_type", "browser", "device_category", "customer_name", "customer_email"
    ).agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count(F.when(etype == kind, F.col("event_id"))).alias(name) for name, kind in stages.items()],
        F.sum("event_sequence_in_session").alias("_positions"),
        F.count("event_sequence_in_session").alias("_numbered"),
        F.max(F.col("is_conversion").cast("int")).alias("had_conversion"),
        F.max((etype == "purchase").cast("int")).alias("made_purchase"),
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
    )
    copies = dated.filter(F.col("event_id").isNotNull()).select(
        *keys, "event_id", funnel_stage(F.col("event_type"), stages.items()).alias("_stage")
    ).filter(F.col("_stage").isNotNull()).groupBy(*keys, "event_id", "_stage").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    surplus = copies.select(
        *keys, F.lit(0).alias("total_events"),
        *[F.when(F.col("_stage") == name, 1 - F.col("_n")).otherwise(0).alias(name) for name in stages],
    )
    out = visits.unionByName(surplus, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("total_events", *stages)],
        F.countDistinct("session_id").alias("sessions_count"),
        F.try_divide(F.sum("_positions").cast("double"), F.sum("_numbered")).alias("avg_events_per_session"),
        F.size(F.collect_set("device_type")).alias("unique_devices_used"),
        F.size(F.collect_set("browser")).alias("unique_browsers_used"),
        F.max("device_category").alias("primary_device_category"),
        F.max("browser").alias("primary_browser"),
        F.max("had_conversion").alias("had_conversion"),
        F.max("made_purchase").alias("made_purchase"),
        F.min("_first").alias("first_event_time"),
        F.max("_last").alias("last_event_time"),
        F.max("customer_name").alias("customer_name"),
        F.max("customer_email").alias("customer_email"),
    )
    out = out.withColumn(
        "had_conversion", F.coalesce(F.col("had_conversion"), F.lit(0))
    ).withColumn(
        "made_purchase", F.coalesce(F.col("made_purchase"), F.lit(0))
    ).withColumn(
        "total_active_minutes", minutes_crossed(F.col("first_event_time"), F.col("last_event_time"))
    ).withColumn("calculated_at", clock.run_ts_col())
    return conform(out, GOLD_DAILY_CUSTOMER_EVENTS)


# ---------------------------------------------------------------- jobs


def _publish(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    return TableStore.for_session(spark).replace(df, "gold", name, partition_by)


def gold_daily_revenue_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    s = Silver(spark, data_dir, clock)
    stored = _publish(spark, gold_daily_revenue(s.orders(), s.clock), "gold_daily_revenue")
    return stored.orderBy(F.col("order_date").desc_nulls_first())


def gold_customer_metrics_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    s = Silver(spark, data_dir, clock)
    return _publish(spark, gold_customer_metrics(s.customers(), s.orders(), s.clock), "gold_customer_metrics")


def gold_product_performance_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    s = Silver(spark, data_dir, clock)
    df = gold_product_performance(s.products(), s.order_items(), s.inventory(), s.clock)
    return _publish(spark, df, "gold_product_performance").orderBy(F.col("total_revenue").desc_nulls_first())


def gold_store_performance_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    s = Silver(spark, data_dir, clock)
    return _publish(spark, gold_store_performance(s.stores(), s.inventory(), s.clock), "gold_store_performance")


def gold_payment_analytics_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    s = Silver(spark, data_dir, clock)
    stored = _publish(spark, gold_payment_analytics(s.payments(), s.clock), "gold_payment_analytics")
    return stored.orderBy(F.col("total_transaction_volume").desc_nulls_first())


def gold_gateway_stats_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return _publish(spark, gold_gateway_stats(Silver(spark, data_dir, clock).payments()), "gold_gateway_stats")


def gold_payment_monthly_trends_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    df = gold_payment_monthly_trends(Silver(spark, data_dir, clock).payments())
    return _publish(spark, df, "gold_payment_monthly_trends")


def gold_customer_funnel_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    s = Silver(spark, data_dir, clock)
    stored = _publish(spark, gold_customer_funnel(s.customer_events(numbered=False), s.clock), "gold_customer_funnel")
    return stored.orderBy(F.col("dimension_type").asc_nulls_last(), F.col("dimension_value").asc_nulls_last())


def gold_inventory_alerts_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    s = Silver(spark, data_dir, clock)
    stored = _publish(spark, gold_inventory_alerts(s.inventory(), s.clock), "gold_inventory_alerts")
    return stored.orderBy("priority_rank")


def gold_daily_customer_events_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    s = Silver(spark, data_dir, clock)
    df = gold_daily_customer_events(s.customer_events(), s.clock)
    return _publish(spark, df, "gold_daily_customer_events")
