"""The full layered build: bronze views, silver tables, gold marts, in dependency order.

Silver tables are written once and the gold marts read the stored silver
versions, so no silver table is recomputed for each mart that uses it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import RunClock
from strata.plans import gold as G
from strata.plans import silver as S
from strata.plans.bronze import ingest
from strata.sources.raw import read_raw
from strata.sources.schemas import ENTITIES
from strata.sources.store import TableStore, publish_view

DailyBuild = Callable[[DataFrame, RunClock], DataFrame]

SILVER_TABLES = (
    "silver_customers", "silver_orders", "silver_products", "silver_stores",
    "silver_payments", "silver_inventory", "silver_order_items", "silver_customer_events",
)
GOLD_TABLES = (
    "gold_daily_revenue", "gold_customer_metrics", "gold_product_performance", "gold_store_performance",
    "gold_payment_analytics", "gold_gateway_stats", "gold_payment_monthly_trends", "gold_customer_funnel",
    "gold_inventory_alerts", "gold_daily_customer_events",
)


def build_layers(
    spark: SparkSession, data_dir: str, clock: RunClock = RunClock(), store: TableStore | None = None
) -> dict[str, DataFrame]:
    """Publish bronze views and write every silver and gold table from a folder of raw tables; return all of them by name."""
    sources = {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}
    return build_tables(sources, store or TableStore.for_session(spark), clock)


def build_tables(
    sources: dict[str, DataFrame], store: TableStore, clock: RunClock = RunClock(), daily_events: DailyBuild = G.gold_daily_customer_events
) -> dict[str, DataFrame]:
    """Publish bronze views and write every silver and gold table; return all of them by name.

    ``sources``: raw tables by entity. ``daily_events`` builds the daily activity
    from silver events, which are stored by ``event_date``.
    """
    out: dict[str, DataFrame] = {}
    for entity, raw in sources.items():
        out[f"raw_{entity}"] = raw
        out[f"bronze_{entity}"] = publish_view(ingest(raw, entity, clock), f"bronze_{entity}")

    def b(entity: str) -> DataFrame:
        return out[f"bronze_{entity}"]

    def put(name: str, df: DataFrame, layer: str, partition_by: list[str] | None = None) -> None:
        out[name] = store.replace(df, layer, name, partition_by)

    put("silver_customers", S.silver_customers(b("customers"), clock), "silver")
    put("silver_orders", S.silver_orders(b("orders"), clock), "silver")
    put("silver_products", S.silver_products(b("products"), clock), "silver")
    put("silver_stores", S.silver_stores(b("stores"), clock), "silver")
    put("silver_payments", S.silver_payments(b("payments"), b("orders"), clock), "silver")
    put("silver_inventory", S.silver_inventory(b("inventory"), out["silver_products"], out["silver_stores"], clock), "silver")
    put("silver_order_items", S.silver_order_items(b("order_items"), out["silver_products"], out["silver_orders"], clock), "silver")
    S.warn_of_null_sessions(b("customer_events"))
    events = S.silver_customer_events(b("customer_events"), out["silver_customers"], clock)
    events = events.withColumn("event_date", F.to_date("event_timestamp")).hint("rebalance", F.col("event_date"))
    put("silver_customer_events", events, "silver", ["event_date"])

    put("gold_daily_revenue", G.gold_daily_revenue(out["silver_orders"], clock), "gold")
    put("gold_customer_metrics", G.gold_customer_metrics(out["silver_customers"], out["silver_orders"], clock), "gold")
    put("gold_product_performance", G.gold_product_performance(
        out["silver_products"], out["silver_order_items"], out["silver_inventory"], clock), "gold")
    put("gold_store_performance", G.gold_store_performance(out["silver_stores"], out["silver_inventory"], clock), "gold")
    put("gold_payment_analytics", G.gold_payment_analytics(out["silver_payments"], clock), "gold")
    put("gold_gateway_stats", G.gold_gateway_stats(out["silver_payments"]), "gold")
    put("gold_payment_monthly_trends", G.gold_payment_monthly_trends(out["silver_payments"]), "gold")
    put("gold_customer_funnel", G.gold_customer_funnel(out["silver_customer_events"], clock), "gold")
    put("gold_inventory_alerts", G.gold_inventory_alerts(out["silver_inventory"], clock), "gold")
    put("gold_daily_customer_events", daily_events(out["silver_customer_events"], clock), "gold")
    return out


def build_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every built silver and gold table, in one job."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.split("_", 1)[0]).alias("layer"), F.lit(name).alias("table_name"), "rows")
        for name in SILVER_TABLES + GOLD_TABLES
    ]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return summary
