"""Moving stock between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import conform
from strata.sources.raw import read_raw


def stock_positions(inventory: DataFrame) -> DataFrame:
    """One row per product and store with ``need`` and ``surplus`` (one of them 0, or both).

    A store at or below its reorder point needs what lifts it one unit above. A
    store can give what it has beyond two reorder quantities, and never so much
    that it falls to its own reorder point. Positions that lack a quantity, a
    reorder point or a reorder quantity are left out; negative stock counts as none.
    """
    keyed = inventory.filter("product_id is not null and store_id is not null").groupBy("product_id", "store_id").agg(
        F.greatest(F.max("quantity_on_hand"), F.lit(0)).cast("long").alias("held"),
        F.max("quantity_on_hand").alias("_known"),
        F.max("reorder_point").cast("long").alias("point"), F.max("reorder_quantity").cast("long").alias("quantity"))
    need = F.greatest(F.col("point") + 1 - F.col("held"), F.lit(0))
    surplus = F.greatest(F.col("held") - F.greatest(2 * F.col("quantity"), F.col("point") + 1), F.lit(0))
    return keyed.dropna(subset=["_known", "point", "quantity"]).select(
        "product_id", "store_id", need.alias("need"), surplus.alias("surplus"))


def stock_transfer_plan(inventory: DataFrame) -> DataFrame:
    """Transfers that serve each product's needs, largest first, from its surpluses, largest first.

    Laid end to end, the needs of a product cover a line, and so do its
    surpluses. A transfer is a stretch that belongs to one need and one surplus,
    so the ends of both, put in order, are all transfers. No store is paired with
    another, and the plan needs nothing but running totals.
    """
    positions = stock_positions(inventory)

    def line(amount: str, store: str) -> DataFrame:
        order = Window.partitionBy("product_id").orderBy(F.col(amount).desc(), "store_id")
        return positions.filter(F.col(amount) > 0).select(
            "product_id", F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"), F.col("store_id").alias(store))

    ends = line("need", "to_store_id").unionByName(line("surplus", "from_store_id"), allowMissingColumns=True)
    ends = ends.groupBy("product_id", "end").agg(F.max("to_store_id").alias("to_store_id"), F.max("from_store_id").alias("from_store_id"))
    order = Window.partitionBy("product_id").orderBy("end")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    # Beyond the end of the shorter line there is no store on one side.
    out = ends.select(
        "product_id", F.first("from_store_id", ignorenulls=True).over(ahead).alias("from_store_id"),
        F.first("to_store_id", ignorenulls=True).over(ahead).alias("to_store_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(order), F.lit(0))).alias("units")).dropna()
    return conform(out, "product_id bigint, from_store_id bigint, to_store_id bigint, units bigint")


def stock_transfer_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers between stores that cover as many needs as the surpluses allow."""
    return stock_transfer_plan(read_raw(spark, data_dir, "inventory"))
