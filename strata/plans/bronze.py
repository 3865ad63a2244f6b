"""Bronze layer: the raw columns exactly as read, plus the load stamp ``loaded_at``.

Bronze tables are views: nothing is stored, every read re-scans the source,
so column pruning and filters of downstream layers reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.config import RunClock
from strata.sources.raw import read_raw
from strata.sources.schemas import columns_of
from strata.sources.store import publish_view


def ingest(raw: DataFrame, entity: str, clock: RunClock = RunClock()) -> DataFrame:
    """Keep the declared columns of ``entity`` and every row; stamp the load time."""
    return raw.select(*columns_of(entity), clock.run_ts_col().alias("loaded_at"))


def bronze(spark: SparkSession, data_dir: str, entity: str, clock: RunClock = RunClock()) -> DataFrame:
    """The bronze DataFrame of ``entity`` read from ``data_dir`` (not published)."""
    return ingest(read_raw(spark, data_dir, entity), entity, clock)


def publish_bronze(spark: SparkSession, data_dir: str, entity: str, clock: RunClock = RunClock()) -> DataFrame:
    """Publish ``bronze_<entity>`` as a view and return it."""
    return publish_view(bronze(spark, data_dir, entity, clock), f"bronze_{entity}")


def bronze_customers(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return publish_bronze(spark, data_dir, "customers", clock)


def bronze_orders(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return publish_bronze(spark, data_dir, "orders", clock)


def bronze_order_items(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return publish_bronze(spark, data_dir, "order_items", clock)


def bronze_products(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return publish_bronze(spark, data_dir, "products", clock)


def bronze_stores(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return publish_bronze(spark, data_dir, "stores", clock)


def bronze_inventory(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return publish_bronze(spark, data_dir, "inventory", clock)


def bronze_payments(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return publish_bronze(spark, data_dir, "payments", clock)


def bronze_customer_events(spark: SparkSession, data_dir: str, clock: RunClock = RunClock()) -> DataFrame:
    return publish_bronze(spark, data_dir, "customer_events", clock)
