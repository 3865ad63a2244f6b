"""Silver layer: validated, cleaned and enriched rows.

Each ``silver_*`` transform takes bronze (or silver) DataFrames and returns
the cleaned DataFrame with a fixed column list and types. The ``*_job``
functions read the raw sources, build the table and write it as a new
version of ``silver.<name>``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import RunClock
from strata.functions import lookups as L
from strata.functions.numeric import conform, flag, guarded_pct
from strata.functions.text import digits_only, label_lookup, title_case, url_domain
from strata.operators.enrich import enrich, key_exists
from strata.operators.ranking import sequence_within
from strata.plans.bronze import bronze
from strata.sources.store import TableStore

log = logging.getLogger(__name__)

SILVER_CUSTOMERS = (
    "customer_id bigint, customer_name string, email string, email_domain string, "
    "created_at date, is_active boolean, processed_at timestamp_ntz"
)
SILVER_ORDERS = (
    "order_id bigint, customer_id bigint, order_date date, amount decimal(18,2), "
    "is_valid_order boolean, processed_at timestamp_ntz"
)
SILVER_PRODUCTS = (
    "product_id bigint, product_name string, category string, subcategory string, "
    "price decimal(18,2), cost decimal(18,2), supplier string, sku string, created_at date, "
    "updated_at date, profit_margin decimal(38,2), category_group string, price_tier string, "
    "processed_at timestamp_ntz"
)
SILVER_STORES = (
    "store_id bigint, store_name string, store_type string, address string, city string, "
    "state string, zip_code string, full_address string, phone string, opened_at date, "
    "store_age_days int, store_age_category string, region string, processed_at timestamp_ntz"
)
SILVER_PAYMENTS = (
    "payment_id bigint, order_id bigint, payment_method string, transaction_amount decimal(18,2), "
    "processing_fee decimal(18,2), payment_gateway string, payment_status string, "
    "transaction_date timestamp_ntz, net_amount decimal(19,2), processing_fee_percentage decimal(38,2), "
    "is_successful boolean, is_suspicious boolean, has_valid_order boolean, processed_at timestamp_ntz"
)
SILVER_INVENTORY = (
    "inventory_id bigint, product_id bigint, store_id bigint, quantity_on_hand int, "
    "reorder_point int, reorder_quantity int, last_restocked_at date, product_name string, "
    "product_category string, product_cost decimal(18,2), product_price decimal(18,2), "
    "store_name string, store_city string, store_state string, inventory_value decimal(29,2), "
    "days_since_restock int, needs_reorder boolean, stock_level_percentage decimal(38,2), "
    "stock_status string, processed_at timestamp_ntz"
)
SILVER_ORDER_ITEMS = (
    "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(18,2), discount decimal(18,2), line_total decimal(18,2), "
    "product_name string, product_category string, category_group string, "
    "product_cost decimal(18,2), customer_id bigint, order_date date, "
    "gross_line_total decimal(29,2), net_line_total decimal(30,2), line_total_is_valid boolean, "
    "line_profit decimal(38,2), line_profit_margin_pct decimal(38,2), discount_pct decimal(38,2), "
    "price_different_from_catalog boolean, processed_at timestamp_ntz"
)
SILVER_CUSTOMER_EVENTS = (
    "event_id bigint, customer_id bigint, session_id string, event_type string, "
    "event_timestamp timestamp_ntz, page_url string, device_type string, browser string, "
    "customer_name string, customer_email string, url_domain string, device_category string, "
    "is_conversion boolean, event_sequence_in_session int, processed_at timestamp_ntz"
)

ACTIVE_SIGNUP_DAYS = 90


# ---------------------------------------------------------------- predicates


def valid_customer(c: DataFrame) -> Column:
    """Id and email present, and the raw email contains '@'."""
    return c.customer_id.isNotNull() & c.email.isNotNull() & c.email.contains("@")


def valid_order(o: DataFrame) -> Column:
    """Id, customer and date present and a positive amount (a null amount fails)."""
    return (
        o.order_id.isNotNull()
        & o.customer_id.isNotNull()
        & o.order_date.isNotNull()
        & F.coalesce(o.amount > 0, F.lit(False))
    )


def category_group(raw_category: Column) -> Column:
    """Category group of the upper-cased, untrimmed raw category."""
    return label_lookup(F.upper(raw_category), L.CATEGORY_GROUPS, L.CATEGORY_GROUP_OTHER)


def price_tier(price: Column) -> Column:
    return (
        F.when(price.isNull(), "Unknown")
        .when(price < 20, "Budget")
        .when(price <= 75, "Mid")
        .otherwise("Premium")
    )


def store_age_category(days: Column) -> Column:
    return (
        F.when(days.isNull(), "Unknown")
        .when(days < 365, "New")
        .when(days <= 1095, "Established")
        .otherwise("Mature")
    )


def payment_method(raw: Column) -> Column:
    """Normalised method: aliases matched on the lower-cased untrimmed value, else trimmed lower case."""
    lowered = F.lower(raw)
    expr = None
    for label, members in L.PAYMENT_METHOD_ALIASES.items():
        cond = lowered.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lower(F.trim(raw)))


def is_successful(status: Column) -> Column:
    return flag(F.lower(status).isin(list(L.SUCCESS_STATUSES)))


def is_suspicious(amount: Column, fee: Column, status: Column, gateway: Column) -> Column:
    """Fee above 10% of the amount, a failed payment above 1000, or no gateway."""
    return (
        flag(fee * 10 > amount)
        | flag((F.lower(status) == "failed") & (amount > 1000))
        | flag(gateway.isNull() | (F.trim(gateway) == ""))
    )


def stock_status(qty: Column, reorder_point: Column, reorder_quantity: Column) -> Column:
    return (
        F.when(qty <= 0, "Critical")
        .when(qty <= reorder_point, "Low")
        .when(qty > reorder_quantity * 2, "Overstock")
        .otherwise("Normal")
    )


def device_category(device_type: Column) -> Column:
    return label_lookup(F.lower(device_type), L.DEVICE_CATEGORIES, L.DEVICE_OTHER)


def is_conversion(event_type: Column) -> Column:
    return flag(F.lower(event_type).isin(list(L.CONVERSION_TYPES)))


# ---------------------------------------------------------------- transforms


def silver_customers(customers: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    email = F.lower(F.trim(F.col("email")))
    out = customers.filter(valid_customer(customers)).select(
        "customer_id",
        title_case(F.trim(F.col("customer_name"))).alias("customer_name"),
        email.alias("email"),
        F.split_part(email, F.lit("@"), F.lit(2)).alias("email_domain"),
        "created_at",
        flag(F.col("created_at") >= F.date_sub(clock.as_of_col(), ACTIVE_SIGNUP_DAYS)).alias("is_active"),
        clock.run_ts_col().alias("processed_at"),
    )
    return conform(out, SILVER_CUSTOMERS)


def silver_orders(orders: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    out = orders.filter(valid_order(orders)).select(
        "order_id",
        "customer_id",
        "order_date",
        "amount",
        F.lit(True).alias("is_valid_order"),
        clock.run_ts_col().alias("processed_at"),
    )
    return conform(out, SILVER_ORDERS)


def silver_products(products: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    price, cost = F.col("price"), F.col("cost")
    out = products.select(
        "product_id",
        title_case(F.trim("product_name")).alias("product_name"),
        F.upper(F.trim("category")).alias("category"),
        title_case(F.trim("subcategory")).alias("subcategory"),
        "price",
        "cost",
        F.coalesce(F.nullif(F.trim("supplier"), F.lit("")), F.lit("Unknown")).alias("supplier"),
        F.upper(F.trim("sku")).alias("sku"),
        "created_at",
        "updated_at",
        guarded_pct(price - cost, price).alias("profit_margin"),
        category_group(F.col("category")).alias("category_group"),
        price_tier(price).alias("price_tier"),
        clock.run_ts_col().alias("processed_at"),
    )
    return conform(out, SILVER_PRODUCTS)


def silver_stores(stores: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    name = title_case(F.trim("store_name"))
    address = title_case(F.trim("address"))
    city = title_case(F.trim("city"))
    state = F.upper(F.trim("state"))
    zip_code = F.col("postal_code")
    age = F.datediff(clock.as_of_col(), F.col("opened_at"))
    out = stores.select(
        "store_id",
        name.alias("store_name"),
        "store_type",
        address.alias("address"),
        city.alias("city"),
        state.alias("state"),
        zip_code.alias("zip_code"),
        F.concat(address, F.lit(", "), city, F.lit(", "), state, F.lit(" "), zip_code).alias("full_address"),
        digits_only(F.col("phone")).alias("phone"),
        "opened_at",
        age.alias("store_age_days"),
        store_age_category(age).alias("store_age_category"),
        label_lookup(state, L.REGIONS, L.REGION_OTHER).alias("region"),
        clock.run_ts_col().alias("processed_at"),
    )
    return conform(out, SILVER_STORES)


def silver_payments(payments: DataFrame, orders: DataFrame, clock: RunClock = RunClock()) -> DataFrame:
    """Payments with method, fee, success and suspicion columns.

    ``orders`` is the bronze order table: a payment counts as having an order
    when the id exists there, whatever that order's validity.
    """
    amount, fee = F.col("transaction_amount"), F.col("processing_fee")
    flagged = key_exists(payments, orders, "order_id", "has_valid_order")
    out = flagged.select(
        "payment_id",
        "order_id",
        payment_method(F.col("payment_method")).alias("payment_method"),
        "transaction_amount",
        "processing_fee",
        F.col("gateway").alias("payment_gateway"),
        "payment_status",
        F.col("processed_at").alias("transaction_date"),
        (amount - F.coalesce(fee, F.lit(0))).alias("net_amount"),
        guarded_pct(fee, amount).alias("processing_fee_percentage"),
        is_successful(F.col("payment_status")).alias("is_successful"),
        is_suspicious(amount, fee, F.col("payment_status"), F.col("gateway")).alias("is_suspicious"),
        "has_valid_order",
        clock.run_ts_col().alias("processed_at"),
    )
    return conform(out, SILVER_PAYMENTS)


def silver_inventory(
    inventory: DataFrame, products: DataFrame, stores: DataFrame, clock: RunClock = RunClock()
) -> DataFrame:
    """Stock rows with product and store attributes, valuation and stock status.

    ``products`` and ``stores`` are the silver tables (cleaned values).
    """
    stock = enrich(
        inventory,
        products,
        "product_id",
        {"product_name": "product_name", "product_category": "category", "product_cost": "cost", "product_price": "price"},
    )
    stock = enrich(stock, stores, "store_id", {"store_name": "store_name", "store_city": "city", "store_state": "state"})
    qty, rp, rq = F.col("quantity_on_hand"), F.col("reorder_point"), F.col("reorder_quantity")
    out = stock.select(
        "inventory_id", "product_id", "store_id", "quantity_on_hand", "reorder_point", "reorder_quantity",
        "last_restocked_at", "product_name", "product_category", "product_cost", "product_price",
        "store_name", "store_city", "store_state",
        (qty * F.coalesce(F.col("product_cost"), F.lit(0))).alias("inventory_value"),
        F.datediff(clock.as_of_col(), F.col("last_restocked_at")).alias("days_since_restock"),
        flag(qty <= rp).alias("needs_reorder"),
        guarded_pct(qty, rq).alias("stock_level_percentage"),
        stock_status(qty, rp, rq).alias("stock_status"),
        clock.run_ts_col().alias("processed_at"),
    )
    return conform(out, SILVER_INVENTORY)


def silver_order_items(
    items: DataFrame, products: DataFrame, orders: DataFrame, clock: RunClock = RunClock()
) -> DataFrame:
    """Order lines with product and order attributes, totals, profit and flags.

    ``products`` and ``orders`` are the silver tables. Lines of rejected or
    unknown orders stay, with a null customer and date.
    """
    lines = enrich(
        items,
        products,
        "product_id",
        {
            "product_name": "product_name",
            "product_category": "category",
            "category_group": "category_group",
            "product_cost": "cost",
            "_catalog_price": "price",
        },
    )
    lines = enrich(lines, orders, "order_id", {"customer_id": "customer_id", "order_date": "order_date"})
    qty, price, discount = F.col("quantity"), F.col("unit_price"), F.col("discount")
    gross = qty * price
    net = gross - discount
    profit = net - qty * F.col("product_cost")
    out = lines.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount", "line_total",
        "product_name", "product_category", "category_group", "product_cost", "customer_id", "order_date",
        gross.alias("gross_line_total"),
        net.alias("net_line_total"),
        flag(F.abs(F.col("line_total") - net) < F.lit(0.01).cast("decimal(3,2)")).alias("line_total_is_valid"),
        profit.alias("line_profit"),
        guarded_pct(profit, net).alias("line_profit_margin_pct"),
        guarded_pct(discount, gross).alias("discount_pct"),
        flag(F.abs(price - F.col("_catalog_price")) > F.lit(0.01).cast("decimal(3,2)")).alias(
            "price_different_from_catalog"
        ),
        clock.run_ts_col().alias("processed_at"),
    )
    return conform(out, SILVER_ORDER_ITEMS)


def session_chunk(ts: Column) -> Column:
    """Hour of the event time (nulls last): splits a huge session across tasks, keeping order."""
    hours = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)
    return F.coalesce(hours, F.lit(2**62))


def sequence_in_session(events: DataFrame, out: str = "event_sequence_in_session") -> DataFrame:
    """1-based position by event time (nulls last), then event id, within each session id.

    Copies of an event follow each other in the order they were loaded; the
    remaining columns decide between copies of one load, so reruns agree.

    All rows without a session form one group; hot sessions are numbered in
    hourly chunks so no single task receives a whole session.
    """
    order = [F.col("event_timestamp").asc_nulls_last(), F.col("event_id").asc_nulls_last()]
    order += [F.col("created_at").asc_nulls_last()] if "created_at" in events.columns else []
    # Hashed before rows are dealt out by session, so columns that a caller does not use stay behind.
    hashed = events.withColumn("_copy", F.xxhash64(*events.columns))
    order.append(F.col("_copy"))
    return sequence_within(hashed, ["session_id"], order, out, session_chunk(F.col("event_timestamp"))).drop("_copy")


def silver_customer_events(
    events: DataFrame, customers: DataFrame, clock: RunClock = RunClock(), numbered: bool = True
) -> DataFrame:
    """Events with customer contact, URL domain, device category, conversion flag and session position.

    ``customers`` is silver_customers; when an id repeats there the greatest
    name and email are used. With ``numbered=False`` the session position is
    left null, which saves the numbering shuffle for consumers that ignore it.
    """
    placed = events.select(
        "event_id", "customer_id", "session_id", "event_type", "event_timestamp", "page_url", "device_type", "browser", "created_at",
    )
    # Numbered before the contacts are joined, which therefore are not dealt out by session with the events.
    if numbered:
        placed = sequence_in_session(placed)
    else:
        placed = placed.withColumn("event_sequence_in_session", F.lit(None).cast("int"))
    enriched = enrich(placed, customers, "customer_id", {"customer_name": "customer_name", "customer_email": "email"})
    out = enriched.select(
        "event_id", "customer_id", "session_id", "event_type", "event_timestamp", "page_url",
        "device_type", "browser", "customer_name", "customer_email",
        url_domain(F.col("page_url")).alias("url_domain"),
        device_category(F.col("device_type")).alias("device_category"),
        is_conversion(F.col("event_type")).alias("is_conversion"),
        "event_sequence_in_session",
        clock.run_ts_col().alias("processed_at"),
    )
    return conform(out, SILVER_CUSTOMER_EVENTS)


# ---------------------------------------------------------------- builders from raw


class Silver:
    """Lazily builds silver DataFrames from the raw sources of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, clock: RunClock = RunClock()):
        self.spark, self.data_dir, self.clock = spark, data_dir, clock

    def bronze(self, entity: str) -> DataFrame:
        return bronze(self.spark, self.data_dir, entity, self.clock)

    def customers(self) -> DataFrame:
        return silver_customers(self.bronze("customers"), self.clock)

    def orders(self) -> DataFrame:
        return silver_orders(self.bronze("orders"), self.clock)

    def products(self) -> DataFrame:
        return silver_products(self.bronze("products"), self.clock)

    def stores(self) -> DataFrame:
        return silver_stores(self.bronze("stores"), self.clock)

    def payments(self) -> DataFrame:
        return silver_payments(self.bronze("payments"), self.bronze("orders"), self.clock)

    def inventory(self) -> DataFrame:
        return silver_inventory(self.bronze("inventory"), self.products(), self.stores(), self.clock)

    def order_items(self) -> DataFrame:
        return silver_order_items(self.bronze("order_items"), self.products(), self.orders(), self.clock)

    def customer_events(self, numbered: bool = True) -> DataFrame:
        return silver_customer_events(self.bronze("customer_events"), self.customers(), self.clock, numbered)


def null_session_rows(events: DataFrame) -> int:
    """Rows without a session id; they are numbered as one group."""
    return events.filter(F.col("session_id").isNull()).count()


def warn_of_null_sessions(events: DataFrame) -> None:
    """Log how many events have no session id, if any."""
    nulls = null_session_rows(events)
    if nulls:
        log.warning("silver_customer_events: %d rows have no session id; numbered as one group", nulls)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return TableStore.for_session(spark).replace(df, "silver", name)


def silver_customers_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return _publish(spark, Silver(spark, data_dir, clock).customers(), "silver_customers")


def silver_orders_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return _publish(spark, Silver(spark, data_dir, clock).orders(), "silver_orders")


def silver_products_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return _publish(spark, Silver(spark, data_dir, clock).products(), "silver_products")


def silver_stores_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return _publish(spark, Silver(spark, data_dir, clock).stores(), "silver_stores")


def silver_payments_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return _publish(spark, Silver(spark, data_dir, clock).payments(), "silver_payments")


def silver_inventory_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return _publish(spark, Silver(spark, data_dir, clock).inventory(), "silver_inventory")


def silver_order_items_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return _publish(spark, Silver(spark, data_dir, clock).order_items(), "silver_order_items")


def silver_customer_events_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    silver = Silver(spark, data_dir, clock)
    warn_of_null_sessions(silver.bronze("customer_events"))
    return _publish(spark, silver.customer_events(), "silver_customer_events")
