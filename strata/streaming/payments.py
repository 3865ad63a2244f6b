"""Streaming jobs that forget what is settled: payment health by hour, and orders matched with payments.

The feeds arrive in time order, so a watermark tells when an hour or an order
can no longer change. Only then is it written, once, and its state is dropped:
the state holds the open hours or weeks, whatever the length of the feed. Spark's
file sink records each finished micro-batch, so a restart neither loses nor
repeats rows.

What the end of a feed leaves open is written when a later row arrives. To close
a feed for good, send a last row that is later than all others by more than the
open span; it remains open itself and is never reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.numeric import conform, pct_r2
from strata.plans.silver import is_successful, is_suspicious, valid_order
from strata.streaming.events import hour_start

PAYMENT_HOURS = ("window_start timestamp_ntz, transactions bigint, failed bigint, suspicious bigint, "
                 "volume decimal(28,2), failure_rate_pct decimal(38,2)")
ORDER_PAYMENTS = ("order_id bigint, customer_id bigint, order_date date, amount decimal(18,2), "
                  "status string, paid_at timestamp_ntz")


def instant(ts: Column) -> Column:
    """A zone-less time read as UTC, whatever the session's zone: watermarks need an instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts))


def _write(out: DataFrame, checkpoint: str, path: str, name: str, trigger: dict | None) -> StreamingQuery:
    writer = out.writeStream.queryName(name).outputMode("append").format("parquet").option("path", path)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def start_payment_monitor(payments: DataFrame, checkpoint: str, path: str, delay: str = "1 minute",
                          trigger: dict | None = None) -> StreamingQuery:
    """Write the payment health of each hour to ``path`` once payments ``delay`` past its end have arrived.

    Copies of a payment carry the same time, so its id is forgotten with its hour.
    """
    timed = payments.filter(F.col("processed_at").isNotNull()).withColumn("_at", instant(F.col("processed_at")))
    single = timed.withWatermark("_at", delay).dropDuplicates(["payment_id", "_at"])
    status = F.col("payment_status")
    suspicious = is_suspicious(F.col("transaction_amount"), F.col("processing_fee"), status, F.col("gateway"))
    hours = single.groupBy(F.window("_at", "1 hour")).agg(
        F.min(hour_start(F.col("processed_at"))).alias("window_start"),
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(~is_successful(status), F.lit(1))).alias("failed"),
        F.count(F.when(suspicious, F.lit(1))).alias("suspicious"),
        F.sum("transaction_amount").alias("volume"),
    ).withColumn("failure_rate_pct", pct_r2(F.col("failed"), F.col("transactions")))
    return _write(conform(hours, PAYMENT_HOURS), checkpoint, path, "payment_monitor", trigger)


def payment_monitor_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAYMENT_HOURS).parquet(path)


def start_order_payments(orders: DataFrame, payments: DataFrame, checkpoint: str, path: str, days: int = 7,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write each valid order to ``path`` once its ``days`` are over: paid, with the first payment's time, or unpaid.

    A successful payment settles its order from the start of the order date
    up to, not including, the same time ``days`` later, whatever its amount.
    The feeds may run at different speeds: the slower one sets the watermark.
    """
    # Orders carry only a date, so more of the newest day may still come.
    opened = orders.filter(valid_order(orders) & F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", "amount",
        instant(F.col("order_date").cast("timestamp_ntz")).alias("_opened")).withWatermark("_opened", "1 day")
    settled = payments.filter(is_successful(F.col("payment_status")) & F.col("processed_at").isNotNull()).select(
        F.col("order_id").alias("_order"), "processed_at", instant(F.col("processed_at")).alias("_paid")).withWatermark("_paid", "1 minute")
    in_time = (F.col("order_id") == F.col("_order")) & (F.col("_paid") >= F.col("_opened")) & (
        F.col("_paid") < F.col("_opened") + F.expr(f"INTERVAL {24 * days} HOURS"))
    matched = opened.join(settled, in_time, "left_outer")
    # Copies of an order and several payments of it become one row.
    out = matched.groupBy("order_id", "customer_id", "order_date", "amount", "_opened").agg(F.min("processed_at").alias("paid_at"))
    out = out.withColumn("status", F.when(F.col("paid_at").isNull(), "unpaid").otherwise("paid"))
    return _write(conform(out, ORDER_PAYMENTS), checkpoint, path, "order_payments", trigger)


def order_payments_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORDER_PAYMENTS).parquet(path)
