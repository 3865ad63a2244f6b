"""Data-quality jobs: the declared assertions, row-level listings and a quarantine.

The assertion catalog mirrors the checks declared for each layer: keys are
unique and not null, required columns are not null, foreign keys resolve to
their parent table, and derived labels stay inside their accepted lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import RunClock
from strata.functions import lookups as L
from strata.functions.numeric import conform
from strata.operators.enrich import spread
from strata.operators.quality import Check, check_accepted_values, run_checks
from strata.plans import gold as G
from strata.plans.build import build_layers, build_summary
from strata.plans.silver import Silver, device_category
from strata.sources.raw import read_raw
from strata.sources.schemas import ENTITY_KEYS
from strata.sources.store import TableStore

CATEGORY_GROUP_LABELS = tuple(L.CATEGORY_GROUPS) + (L.CATEGORY_GROUP_OTHER,)
REGION_LABELS = tuple(L.REGIONS) + (L.REGION_OTHER,)
DEVICE_LABELS = tuple(L.DEVICE_CATEGORIES) + (L.DEVICE_OTHER,)


def _key(layer: str, table: str, column: str) -> list[Check]:
    return [Check(layer, table, column, "unique"), Check(layer, table, column, "not_null")]


def _nn(layer: str, table: str, *columns: str) -> list[Check]:
    return [Check(layer, table, c, "not_null") for c in columns]


def _rel(layer: str, table: str, column: str, parent: str) -> Check:
    return Check(layer, table, column, "relationships", parent=parent, parent_field=column)


def _acc(layer: str, table: str, column: str, values: tuple[str, ...]) -> Check:
    return Check(layer, table, column, "accepted_values", values=tuple(values))


def source_checks() -> list[Check]:
    """The 19 checks on the raw sources."""
    checks = _nn("source", "raw_customers", "customer_id") + _nn("source", "raw_orders", "order_id")
    for entity in ("products", "customer_events", "stores", "payments", "inventory", "order_items"):
        checks += _key("source", f"raw_{entity}", ENTITY_KEYS[entity])
    checks += _nn("source", "raw_payments", "order_id")
    checks += _nn("source", "raw_inventory", "product_id", "store_id")
    checks += _nn("source", "raw_order_items", "order_id", "product_id")
    return checks


def all_checks() -> list[Check]:
    """All 109 checks: sources, bronze, silver and gold."""
    checks = source_checks()
    for entity in ("customers", "orders", "products", "payments", "customer_events", "stores", "inventory"):
        checks += _key("bronze", f"bronze_{entity}", ENTITY_KEYS[entity])
    checks += _key("bronze", "bronze_order_items", "order_item_id")
    checks += _nn("bronze", "bronze_order_items", "order_id", "product_id", "quantity", "unit_price", "line_total")

    checks += _key("silver", "silver_customers", "customer_id") + _nn("silver", "silver_customers", "email")
    checks += _key("silver", "silver_orders", "order_id") + _nn("silver", "silver_orders", "customer_id", "amount")
    checks += [_rel("silver", "silver_orders", "customer_id", "silver_customers")]
    checks += _key("silver", "silver_products", "product_id") + _key("silver", "silver_products", "sku")
    checks += _nn("silver", "silver_products", "product_name", "category", "price", "cost")
    checks += [_acc("silver", "silver_products", "category_group", CATEGORY_GROUP_LABELS),
               _acc("silver", "silver_products", "price_tier", L.PRICE_TIERS)]
    checks += _key("silver", "silver_stores", "store_id") + _nn("silver", "silver_stores", "store_name", "state", "opened_at")
    checks += [_acc("silver", "silver_stores", "store_age_category", L.STORE_AGE_CATEGORIES),
               _acc("silver", "silver_stores", "region", REGION_LABELS)]
    checks += _key("silver", "silver_payments", "payment_id")
    checks += _nn("silver", "silver_payments", "order_id", "payment_method", "transaction_amount")
    checks += _key("silver", "silver_inventory", "inventory_id")
    checks += _nn("silver", "silver_inventory", "product_id", "store_id", "quantity_on_hand")
    checks += [_rel("silver", "silver_inventory", "product_id", "silver_products"),
               _rel("silver", "silver_inventory", "store_id", "silver_stores"),
               _acc("silver", "silver_inventory", "stock_status", L.STOCK_STATUSES)]
    checks += _key("silver", "silver_order_items", "order_item_id")
    checks += _nn("silver", "silver_order_items", "order_id", "product_id", "quantity", "unit_price")
    checks += [_rel("silver", "silver_order_items", "order_id", "silver_orders"),
               _rel("silver", "silver_order_items", "product_id", "silver_products")]
    checks += _key("silver", "silver_customer_events", "event_id")
    checks += _nn("silver", "silver_customer_events", "customer_id", "session_id", "event_type", "event_timestamp")
    checks += [_rel("silver", "silver_customer_events", "customer_id", "silver_customers"),
               _acc("silver", "silver_customer_events", "device_category", DEVICE_LABELS)]

    checks += _key("gold", "gold_daily_revenue", "order_date")
    checks += _key("gold", "gold_customer_metrics", "customer_id")
    checks += _key("gold", "gold_product_performance", "product_id")
    checks += _key("gold", "gold_store_performance", "store_id")
    checks += _nn("gold", "gold_payment_analytics", "payment_method")
    checks += _nn("gold", "gold_customer_funnel", "dimension_type", "dimension_value")
    checks += _nn("gold", "gold_inventory_alerts", "alert_type")
    checks += [_acc("gold", "gold_inventory_alerts", "severity", L.SEVERITIES)]
    checks += _nn("gold", "gold_daily_customer_events", "customer_id", "event_date")
    return checks


def select_checks(layer: str | None = None, table: str | None = None, kind: str | None = None) -> list[Check]:
    """The checks of one layer, table or kind (``not_null``, ``unique``, ...), or of any combination; all by default."""
    found = [c for c in all_checks() if layer in (None, c.layer) and table in (None, c.table) and kind in (None, c.kind)]
    if not found:
        raise ValueError(f"no check matches layer={layer}, table={table}, kind={kind}")
    return found


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {f"raw_{e}": read_raw(spark, data_dir, e) for e in ENTITY_KEYS}


QUALITY_REPORT_SOURCES = (
    "table_name string, column_name string, check_type string, failures bigint, passed boolean"
)


def quality_report_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 source checks; the report is written as a table and failures never stop the run."""
    report = conform(run_checks(raw_tables(spark, data_dir), source_checks()), QUALITY_REPORT_SOURCES)
    return TableStore.for_session(spark).replace(report, "quality", "quality_report_sources")


def quality_report_job(
    spark: SparkSession, data_dir: str, layer: str | None = None, table: str | None = None, kind: str | None = None
) -> DataFrame:
    """Rebuild every layer, then run all 109 checks, or those of one layer, table or kind, and write the report."""
    checks = select_checks(layer, table, kind)
    tables = build_layers(spark, data_dir)
    report = conform(run_checks(tables, checks), "layer string, " + QUALITY_REPORT_SOURCES)
    return TableStore.for_session(spark).replace(report, "quality", "quality_report")


def full_layered_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sources, rebuild every layer, run all checks; one row per table with its size and check results."""
    store = TableStore.for_session(spark)
    tables = build_layers(spark, data_dir, store=store)
    report = store.replace(run_checks(tables, all_checks()), "quality", "quality_report")
    per_table = report.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("checks"), F.count(F.when(~F.col("passed"), F.lit(1))).alias("failed_checks")
    )
    summary = build_summary(tables)
    return summary.join(per_table, "table_name", "left").select(
        "layer", "table_name", "rows",
        F.coalesce("checks", F.lit(0)).alias("checks"), F.coalesce("failed_checks", F.lit(0)).alias("failed_checks"),
    )


# ---------------------------------------------------------------- row-level listings

NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id",),
    "raw_orders": ("order_id",),
    "raw_products": ("product_id",),
    "raw_customer_events": ("event_id",),
    "raw_stores": ("store_id",),
    "raw_payments": ("payment_id", "order_id"),
    "raw_inventory": ("inventory_id", "product_id", "store_id"),
    "raw_order_items": ("order_item_id", "order_id", "product_id"),
}


def null_key_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row and checked column that is null: table_name, column_name, row_id."""
    parts = []
    for table, columns in NOT_NULL_COLUMNS.items():
        df = tables[table]
        first = df.columns[0]
        failing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
        any_null = F.lit(False)
        for c in columns:
            any_null = any_null | F.col(c).isNull()
        parts.append(
            df.filter(any_null).select(
                F.lit(table).alias("table_name"), F.explode(failing).alias("column_name"),
                F.col(first).cast("bigint").alias("row_id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_key_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_key_rows(raw_tables(spark, data_dir))


UNIQUE_KEYS: dict[str, str] = {f"raw_{e}": k for e, k in ENTITY_KEYS.items()}


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null key value held by more than one row, and whether those rows are identical.

    They are if the least of them equals the greatest, so no row has to be kept for comparison.
    """
    parts = []
    for table, key in UNIQUE_KEYS.items():
        df = tables[table]
        whole_row = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            spread(df.filter(F.col(key).isNotNull()), df.count(), key)
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min(whole_row).alias("_least"), F.max(whole_row).alias("_greatest"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "key_value", "occurrences",
                F.col("_least").eqNullSafe(F.col("_greatest")).alias("identical_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, column_name string, key_value bigint, occurrences bigint, identical_rows boolean")


def unique_key_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_key_violations(raw_tables(spark, data_dir))


RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_customer_events", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_inventory", "product_id", "raw_products", "product_id"),
    ("raw_inventory", "store_id", "raw_stores", "store_id"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child key values absent from the parent, with the number of child rows carrying each.

    Child keys are counted first (a partial aggregate), so the anti join sees
    one row per distinct value rather than every child row.
    """
    parts = []
    for child, column, parent, field in RELATIONSHIPS:
        counts = (
            tables[child].filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("missing_value")).agg(F.count(F.lit(1)).alias("child_rows"))
        )
        keys = tables[parent].select(F.col(field).alias("missing_value")).filter(F.col("missing_value").isNotNull()).distinct()
        parts.append(
            counts.join(keys, "missing_value", "left_anti").select(
                F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"), "missing_value", "child_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "child_table string, child_column string, parent_table string, missing_value bigint, child_rows bigint")


def orphan_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_references(raw_tables(spark, data_dir))


def accepted_values_violations(silver: Silver) -> DataFrame:
    """Derived labels outside their accepted lists: table_name, column_name, bad_value, occurrences."""
    products, stores = silver.products(), silver.stores()
    inventory = silver.inventory()
    targets = [
        ("silver_products", products, "category_group", CATEGORY_GROUP_LABELS),
        ("silver_products", products, "price_tier", L.PRICE_TIERS),
        ("silver_stores", stores, "store_age_category", L.STORE_AGE_CATEGORIES),
        ("silver_stores", stores, "region", REGION_LABELS),
        ("silver_inventory", inventory, "stock_status", L.STOCK_STATUSES),
        ("silver_customer_events", silver.bronze("customer_events").select(
            device_category(F.col("device_type")).alias("device_category")), "device_category", DEVICE_LABELS),
        ("gold_inventory_alerts", G.inventory_alert_rows(inventory), "severity", L.SEVERITIES),
    ]
    parts = [
        check_accepted_values(df, column, list(values)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"), "occurrences",
        )
        for table, df, column, values in targets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_values_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_values_violations(Silver(spark, data_dir))


# ---------------------------------------------------------------- quarantine


def rejected_rows(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw customers and orders that fail silver validity, with the first rule they fail."""
    c_reason = (
        F.when(F.col("customer_id").isNull(), "null customer_id")
        .when(F.col("email").isNull(), "null email")
        .when(~F.col("email").contains("@"), "email without @")
    )
    o_reason = (
        F.when(F.col("order_id").isNull(), "null order_id")
        .when(F.col("customer_id").isNull(), "null customer_id")
        .when(F.col("order_date").isNull(), "null order_date")
        .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "amount not positive")
    )
    bad_customers = customers.select(
        F.lit("raw_customers").alias("table_name"), F.col("customer_id").alias("record_id"), c_reason.alias("reason"))
    bad_orders = orders.select(
        F.lit("raw_orders").alias("table_name"), F.col("order_id").alias("record_id"), o_reason.alias("reason"))
    return bad_customers.unionByName(bad_orders).filter(F.col("reason").isNotNull())


def rejected_rows_quarantine_job(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    """Write the quarantine beside the silver tables and return it."""
    out = conform(rejected_rows(read_raw(spark, data_dir, "customers"), read_raw(spark, data_dir, "orders")),
                  "table_name string, record_id bigint, reason string")
    return TableStore.for_session(spark).replace(out, "silver", "quarantine")
