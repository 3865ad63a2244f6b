"""Streaming jobs over the clickstream and the order feed.

Each ``start_*`` function attaches a ``foreachBatch`` handler to a streaming
DataFrame and starts the query with the given checkpoint location.

The newest copy of each event or order is kept in files, not in the memory of
executors (see :mod:`strata.streaming.batched`): a micro-batch stores only rows
that are new or newer than the stored copy, and recomputes only the groups that
they belong to or have left. A micro-batch that is run again after a failure
starts from the same earlier state, so the tables end up the same.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.config import RunClock
from strata.functions.numeric import conform
from strata.operators.sessions import micros_between
from strata.plans.gold import GOLD_DAILY_CUSTOMER_EVENTS, gold_daily_customer_events
from strata.plans.silver import SILVER_CUSTOMER_EVENTS, silver_customer_events, valid_order
from strata.sources.schemas import schema_of
from strata.sources.store import ensure_checkpoint_dir
from strata.streaming.batched import BatchedTable, LatestRows, among, stored
from strata.streaming.bucketed import DEFAULT_BUCKETS, BucketedTable, replace_groups_in
from strata.streaming.state import StreamTables

LATENESS_DAYS = 7


def _clock_now() -> RunClock:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return RunClock(now.date(), now)


def _start(stream: DataFrame, handler, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    ensure_checkpoint_dir(stream.sparkSession)
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _schema(ddl_or_struct) -> StructType:
    return ddl_or_struct if isinstance(ddl_or_struct, StructType) else StructType.fromDDL(ddl_or_struct)


class StreamJobTables:
    """State and output tables of one streaming job under one folder.

    ``buckets`` is for outputs with few rows per period, which are replaced in
    place; it must stay the same for the life of the tables.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def table(self, name: str, group_cols: list[str], schema) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.root}/{name}", group_cols, _schema(schema), self.buckets)

    def batched(self, name: str, keys: list[str], schema) -> BatchedTable:
        return BatchedTable(self.spark, f"{self.root}/{name}", keys, _schema(schema))

    def latest(self, name: str, key: str, newest: str, groups: list[str], schema) -> LatestRows:
        return LatestRows(self.spark, f"{self.root}/{name}", key, newest, groups, _schema(schema))

    def side(self) -> StreamTables:
        from strata.sources.store import TableStore

        return StreamTables(self.spark, "side", TableStore(self.spark, f"{self.root}/side"))


def _events() -> StructType:
    return schema_of("customer_events")


def _events_with(extra: dict[str, str]) -> StructType:
    """The raw event schema plus extra columns given as DDL types."""
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in extra.items())
    return StructType(list(_events().fields) + list(StructType.fromDDL(ddl).fields))


def hour_start(ts) -> F.Column:
    """Start of the hour of a zone-less timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


# ---------------------------------------------------------------- enriched events


def start_customer_events(stream: DataFrame, customers: DataFrame, checkpoint: str, tables: StreamJobTables,
                          trigger: dict | None = None) -> StreamingQuery:
    """Enrich events as they arrive, one row per event id, renumbering every session a batch touches.

    ``customers`` is silver_customers, read as a static table.
    """
    events = tables.latest("events", "event_id", "created_at", ["session_id"], _events())
    output = tables.batched("output", ["session_id"], SILVER_CUSTOMER_EVENTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = events.add(batch, batch_id)
        rows, known = events.of_groups(fresh, events.changed(fresh, "session_id"), batch_id)
        output.write(batch_id, silver_customer_events(rows, customers, _clock_now()), lambda _: known)

    return _start(stream, handle, checkpoint, "stream_customer_events", trigger)


def customer_events_result(tables: StreamJobTables) -> DataFrame:
    return conform(tables.batched("output", ["session_id"], SILVER_CUSTOMER_EVENTS).read(), SILVER_CUSTOMER_EVENTS)


# ---------------------------------------------------------------- daily activity


def counted(events: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    """Events with a time, loaded before midnight starting event_date + days + 1."""
    limit = F.date_add(F.to_date("event_timestamp"), days + 1).cast("timestamp_ntz")
    return events.filter(F.col("event_timestamp").isNotNull() & (F.col("created_at") < limit))


def too_late(events: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    limit = F.date_add(F.to_date("event_timestamp"), days + 1).cast("timestamp_ntz")
    return events.filter(F.col("event_timestamp").isNotNull() & (F.col("created_at") >= limit))


def start_daily_activity(stream: DataFrame, customers: DataFrame, checkpoint: str, tables: StreamJobTables,
                         lateness: int = LATENESS_DAYS, trigger: dict | None = None) -> StreamingQuery:
    """Daily customer activity over events at most ``lateness`` days late; later events go to a side table.

    Events are stored with their position in the session. A batch numbers the
    sessions that it changes and recomputes the customer-days of their events.
    """
    dated = stream.withColumn("event_date", F.to_date("event_timestamp"))
    day = ["customer_id", "event_date"]
    events = tables.latest("events", "event_id", "created_at", ["session_id", *day], _events_with({"event_date": "date"}))
    numbered = tables.batched("numbered", ["session_id"], f"{SILVER_CUSTOMER_EVENTS}, event_date date")
    output = tables.batched("output", day, GOLD_DAILY_CUSTOMER_EVENTS)
    side = tables.side()

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = events.add(batch, batch_id)
        side.write(too_late(fresh).select(*events.columns, F.lit(batch_id).alias("batch_id")), f"late_{batch_id}")
        rows, known = events.of_groups(fresh, events.changed(fresh, "session_id"), batch_id)
        positions = silver_customer_events(counted(rows, lateness), customers, _clock_now())
        renumbered = numbered.write(batch_id, positions.withColumn("event_date", F.to_date("event_timestamp")), lambda _: known)
        days = events.changed(fresh, *day).unionByName(renumbered.select(*day)).distinct()
        days = stored(days, f"{tables.root}/days/{uuid.uuid4().hex}")
        in_days = among(numbered.read(batch_id), days).drop("event_date", "_batch")
        output.write(batch_id, gold_daily_customer_events(in_days, _clock_now()), lambda _: days)

    return _start(dated, handle, checkpoint, "stream_daily_activity", trigger)


def daily_activity_result(tables: StreamJobTables) -> DataFrame:
    table = tables.batched("output", ["customer_id", "event_date"], GOLD_DAILY_CUSTOMER_EVENTS)
    return conform(table.read(), GOLD_DAILY_CUSTOMER_EVENTS)


# ---------------------------------------------------------------- hourly event counts

HOURLY_EVENTS = "window_start timestamp_ntz, events bigint, customers bigint, sessions bigint, purchases bigint"


def hourly_counts(events: DataFrame) -> DataFrame:
    out = events.groupBy(hour_start(F.col("event_timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.when(F.lower(F.col("event_type")) == "purchase", F.lit(1))).alias("purchases"),
    )
    return conform(out, HOURLY_EVENTS)


def within_lateness(events: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    lag = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("created_at"))
    return events.filter(F.col("event_timestamp").isNotNull() & (lag < days * 86400 * 1_000_000))


def start_event_counts_hourly(stream: DataFrame, checkpoint: str, tables: StreamJobTables,
                              days: int = LATENESS_DAYS, trigger: dict | None = None) -> StreamingQuery:
    """Hourly counts over events at most ``days`` late, deduplicated by event id; later rows go aside."""
    hourly = stream.withColumn("window_start", hour_start(F.col("event_timestamp")))
    events = tables.latest("events", "event_id", "created_at", ["window_start"], _events_with({"window_start": "timestamp_ntz"}))
    output = tables.table("output", ["window_start"], HOURLY_EVENTS)
    side = tables.side()

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = events.add(batch, batch_id)
        lag = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("created_at"))
        late = fresh.filter(F.col("event_timestamp").isNotNull() & (lag >= days * 86400 * 1_000_000))
        side.write(late.select(*events.columns, F.lit(batch_id).alias("batch_id")), f"late_{batch_id}")
        hours = events.changed(fresh, "window_start")
        rows, _ = events.of_groups(fresh, hours, batch_id)
        counts = hourly_counts(within_lateness(rows.drop("window_start"), days))
        replace_groups_in(output, counts, hours, output.touched_buckets(hours))

    return _start(hourly, handle, checkpoint, "stream_event_counts_hourly", trigger)


def event_counts_hourly_result(tables: StreamJobTables) -> DataFrame:
    return conform(tables.table("output", ["window_start"], HOURLY_EVENTS).read(), HOURLY_EVENTS)


# ---------------------------------------------------------------- order revenue

ORDER_REVENUE = "order_date date, orders bigint, revenue decimal(28,2), unique_customers bigint"
ORDER_ROWS = "order_id bigint, customer_id bigint, order_date date, amount decimal(18,2)"


def daily_order_revenue(orders: DataFrame) -> DataFrame:
    out = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"),
        F.countDistinct("customer_id").alias("unique_customers"))
    return conform(out, ORDER_REVENUE)


def start_order_revenue_by_day(stream: DataFrame, checkpoint: str, tables: StreamJobTables,
                               trigger: dict | None = None) -> StreamingQuery:
    """Daily revenue of valid orders, each order id counted once across micro-batches."""
    good = stream.filter(valid_order(stream)).select("order_id", "customer_id", "order_date", "amount")
    orders = tables.latest("orders", "order_id", "order_id", ["order_date"], ORDER_ROWS)
    output = tables.table("output", ["order_date"], ORDER_REVENUE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = orders.add(batch, batch_id)
        dates = orders.changed(fresh, "order_date")
        rows, _ = orders.of_groups(fresh, dates, batch_id)
        replace_groups_in(output, daily_order_revenue(rows), dates, output.touched_buckets(dates))

    return _start(good, handle, checkpoint, "stream_order_revenue_by_day", trigger)


def order_revenue_result(tables: StreamJobTables) -> DataFrame:
    return conform(tables.table("output", ["order_date"], ORDER_REVENUE).read(), ORDER_REVENUE)


# ---------------------------------------------------------------- gap sessions

SESSION_WINDOWS = ("customer_id bigint, session_number int, start_time timestamp_ntz, end_time timestamp_ntz, "
                   "events bigint, source_sessions bigint")


#: What one customer did on one day without a longer gap, a row for each recorded session in it.
VISITS = ("customer_id bigint, event_date date, visit int, session_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
          "events bigint, gap_seconds int")


def visits_of(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Events of whole customer-days, cut at every gap above ``gap_seconds``."""
    usable = events.filter(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
    by_time = Window.partitionBy("customer_id", "event_date").orderBy("event_timestamp", "event_id")
    gap = micros_between(F.lag("event_timestamp").over(by_time), F.col("event_timestamp"))
    marked = usable.withColumn("_start", F.coalesce(gap > F.lit(gap_seconds * 1_000_000), F.lit(True)).cast("int"))
    numbered = marked.withColumn("visit", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    out = numbered.groupBy("customer_id", "event_date", "visit", "session_id").agg(
        F.min("event_timestamp").alias("start_time"), F.max("event_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"), F.lit(gap_seconds).alias("gap_seconds"))
    return conform(out, VISITS)


def sessions_of(visits: DataFrame) -> DataFrame:
    """Numbered sessions: visits of a customer that no longer gap separates, such as those around midnight, are one.

    Gaps limit how many visits fit into a day, so one task can number those of a customer.
    """
    key = ["customer_id", "event_date", "visit"]
    spans = visits.groupBy(*key).agg(
        F.min("start_time").alias("_from"), F.max("end_time").alias("_to"), F.max("gap_seconds").alias("_gap"))
    by_time = Window.partitionBy("customer_id").orderBy("event_date", "visit")
    gap = micros_between(F.lag("_to").over(by_time), F.col("_from"))
    marked = spans.withColumn("_start", F.coalesce(gap > F.col("_gap") * F.lit(1_000_000).cast("long"), F.lit(True)).cast("int"))
    numbered = marked.select(*key, F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("session_number"))
    out = visits.join(numbered, key).groupBy("customer_id", "session_number").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("events").alias("events"), F.countDistinct("session_id").alias("source_sessions"))
    return conform(out, SESSION_WINDOWS)


def start_session_windows(stream: DataFrame, checkpoint: str, tables: StreamJobTables,
                          gap_seconds: int = 1800, trigger: dict | None = None) -> StreamingQuery:
    """Gap sessions per customer, late rows included.

    A batch only recomputes the customer-days that it changes, however long
    the history of its customers is; reading the result joins the days.
    """
    dated = stream.withColumn("event_date", F.to_date("event_timestamp"))
    day = ["customer_id", "event_date"]
    events = tables.latest("events", "event_id", "created_at", day, _events_with({"event_date": "date"}))
    visits = tables.batched("visits", day, VISITS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = events.add(batch, batch_id)
        rows, known = events.of_groups(fresh, events.changed(fresh, *day), batch_id)
        visits.write(batch_id, visits_of(rows, gap_seconds), lambda _: known)

    return _start(dated, handle, checkpoint, "stream_session_windows", trigger)


def session_windows_result(tables: StreamJobTables) -> DataFrame:
    return sessions_of(tables.batched("visits", ["customer_id", "event_date"], VISITS).read())
