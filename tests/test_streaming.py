"""Streams: tables that survive a killed write, and state that is forgotten once settled.

All orders, payments and rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans.silver import SILVER_CUSTOMER_EVENTS, silver_customers
from strata.sources.schemas import schema_of
from strata.streaming.batched import BatchedTable
from strata.streaming.bucketed import BucketedTable
from strata.streaming.events import (
    VISITS,
    StreamJobTables,
    _schema,
    customer_events_result,
    daily_activity_result,
    event_counts_hourly_result,
    session_windows_result,
    start_customer_events,
    start_daily_activity,
    start_event_counts_hourly,
    start_session_windows,
)
from strata.streaming.payments import (
    order_payments_result, payment_monitor_result, start_order_payments, start_payment_monitor,
)


@pytest.fixture
def table(spark, tmp_path):
    out = BucketedTable(spark, str(tmp_path / "t"), ["k"], _schema("k bigint, v string"), buckets=4)
    out.replace(spark.createDataFrame([(k, "a") for k in (None, *range(20))], "k bigint, v string"), [0, 1, 2, 3])
    return out


def content(table, buckets=None):
    return sorted((tuple(r) for r in table.read(buckets).collect()), key=repr)


def test_only_the_named_buckets_are_replaced(spark, table):
    touched = table.touched_buckets(spark.createDataFrame([(3,)], "k bigint"))
    others = [b for b in range(4) if b not in touched]
    before = content(table, others)
    table.replace(spark.createDataFrame([(3, "b")], "k bigint, v string"), touched)
    assert content(table, touched) == [(3, "b")] and content(table, others) == before
    table.replace(spark.createDataFrame([], "k bigint, v string"), touched)
    assert content(table) == before


def test_a_killed_write_loses_nothing(spark, table, monkeypatch):
    before = content(table)
    monkeypatch.setattr("strata.streaming.bucketed.time.time_ns", lambda: 1 / 0)  # fails after the rows are written, before the log
    with pytest.raises(ZeroDivisionError):
        table.replace(spark.createDataFrame([], "k bigint, v string"), [0, 1, 2, 3])
    monkeypatch.undo()
    assert content(table) == before


def put(spark, folder, entity, rows):
    """Add one file with the given columns of a raw table; the others are null."""
    schema = schema_of(entity)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(str(folder))
    return spark.readStream.schema(schema).parquet(str(folder))


def payment(i, order, at, status="completed"):
    return {"payment_id": i, "order_id": order, "processed_at": at, "payment_status": status, "gateway": "g",
            "transaction_amount": Decimal("10.00"), "processing_fee": Decimal("0.10")}


def order(i, day):
    return {"order_id": i, "customer_id": 1, "order_date": day, "amount": Decimal("5.00")}


def test_hours_are_written_once_and_payment_ids_forgotten(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, 8)
    first = [payment(i, i, start + dt.timedelta(minutes=20 * i)) for i in range(30)]
    again = [first[-1], payment(30, 1, start + dt.timedelta(minutes=590), "failed"), payment(None, 1, None)]
    end = [payment(-1, -1, start + dt.timedelta(days=1))]
    for rows in (first, again, end):
        query = start_payment_monitor(put(spark, tmp_path / "in", "payments", rows), str(tmp_path / "ck"), str(tmp_path / "out"))
        query.awaitTermination()
    hours = {r.window_start: (r.transactions, r.failed) for r in payment_monitor_result(spark, str(tmp_path / "out")).collect()}
    assert hours == {start + dt.timedelta(hours=h): (4, 1) if h == 9 else (3, 0) for h in range(10)}
    assert all(op.numRowsTotal <= 1 for op in query.lastProgress.stateOperators)


def test_orders_are_settled_within_their_week(spark, tmp_path):
    day = dt.date(2024, 3, 1)
    week = dt.datetime(2024, 3, 8)
    second = dt.timedelta(seconds=1)
    batches = [
        ([order(1, day), order(1, day), order(2, day), order(3, day)],
         [payment(1, 1, dt.datetime(2024, 2, 29, 23, 59)), payment(2, 1, dt.datetime(2024, 3, 1)), payment(3, 3, dt.datetime(2024, 3, 2), "failed")]),
        # More orders of the newest day, and payments one second before and exactly at the end of the week.
        ([order(4, day), order(5, day)], [payment(4, 1, dt.datetime(2024, 3, 3)), payment(5, 4, week - second), payment(6, 2, week), payment(7, None, week)]),
        ([order(-1, dt.date(2024, 5, 1))], [payment(-1, -2, dt.datetime(2024, 5, 1))]),
    ]
    for orders, payments in batches:
        query = start_order_payments(put(spark, tmp_path / "o", "orders", orders), put(spark, tmp_path / "p", "payments", payments),
                                     str(tmp_path / "ck"), str(tmp_path / "out"))
        query.awaitTermination()
    out = sorted((r.order_id, r.status, r.paid_at) for r in order_payments_result(spark, str(tmp_path / "out")).collect())
    assert out == [(1, "paid", dt.datetime(2024, 3, 1)), (2, "unpaid", None), (3, "unpaid", None), (4, "paid", week - second), (5, "unpaid", None)]
    assert all(op.numRowsTotal <= 2 for op in query.lastProgress.stateOperators)


def event(i, at, session="a", customer=1, loaded=None, kind="page_view"):
    return {"event_id": i, "event_timestamp": at, "session_id": session, "customer_id": customer, "event_type": kind, "created_at": loaded or at}


def replay_events(spark, tmp_path, batches, start):
    """Feed made-up events batch by batch; executors must not hold them in memory between batches."""
    tables = StreamJobTables(spark, str(tmp_path / "tables"), buckets=2)
    for rows in batches:
        query = start(put(spark, tmp_path / "in", "customer_events", rows), str(tmp_path / "ck"), tables)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    return tables


NOON = dt.datetime(2024, 3, 1, 12)
MINUTE = dt.timedelta(minutes=1)
#: The second batch repeats event 1, moves event 2 by two hours and into another session, and adds event 4 between 1 and 3.
MOVES = [
    [event(1, NOON), event(2, NOON + 10 * MINUTE), event(3, NOON + 40 * MINUTE)],
    [event(1, NOON), event(2, NOON + 130 * MINUTE, "b"), event(4, NOON + 20 * MINUTE, loaded=NOON + 140 * MINUTE)],
]


def test_hourly_counts_follow_moved_events(spark, tmp_path):
    tables = replay_events(spark, tmp_path, MOVES, start_event_counts_hourly)
    assert {r.window_start: r.events for r in event_counts_hourly_result(tables).collect()} == {NOON: 3, NOON + 120 * MINUTE: 1}


def test_a_late_event_merges_sessions(spark, tmp_path):
    tables = replay_events(spark, tmp_path, MOVES, start_session_windows)
    out = sorted((r.session_number, r.start_time, r.events) for r in session_windows_result(tables).collect())
    assert out == [(1, NOON, 3), (2, NOON + 130 * MINUTE, 1)]


def test_a_batch_recomputes_only_its_days_of_a_customer(spark, tmp_path):
    midnight = dt.datetime(2024, 3, 2)
    batches = [
        [event(1, NOON), event(2, midnight - 10 * MINUTE)],
        [event(3, midnight + 10 * MINUTE, "b"), event(4, midnight + 41 * MINUTE, "b")],
    ]
    tables = replay_events(spark, tmp_path, batches, start_session_windows)
    stored = tables.batched("visits", ["customer_id", "event_date"], VISITS).read()
    assert {(r.event_date, r["_batch"]) for r in stored.collect()} == {(NOON.date(), 0), (midnight.date(), 1)}
    out = sorted((r.session_number, r.start_time, r.events, r.source_sessions) for r in session_windows_result(tables).collect())
    assert out == [(1, NOON, 1, 1), (2, midnight - 10 * MINUTE, 2, 2), (3, midnight + 41 * MINUTE, 1, 1)]


def customers(spark):
    return silver_customers(spark.createDataFrame([], schema_of("customers")))


def test_touched_sessions_are_renumbered(spark, tmp_path):
    tables = replay_events(spark, tmp_path, MOVES, lambda stream, *at: start_customer_events(stream, customers(spark), *at))
    out = {r.event_id: (r.session_id, r.event_sequence_in_session) for r in customer_events_result(tables).collect()}
    assert out == {1: ("a", 1), 4: ("a", 2), 3: ("a", 3), 2: ("b", 1)}


def test_days_that_an_event_left_are_recomputed(spark, tmp_path):
    day = 1440 * MINUTE
    batches = [[event(1, NOON), event(2, NOON), event(3, NOON + day)], [event(2, NOON + day, "b", loaded=NOON + 2 * day), event(4, NOON, loaded=NOON + 9 * day)]]
    tables = replay_events(spark, tmp_path, batches, lambda stream, *at: start_daily_activity(stream, customers(spark), *at))
    assert {r.event_date: r.total_events for r in daily_activity_result(tables).collect()} == {NOON.date(): 1, (NOON + day).date(): 2}


def test_daily_activity_numbers_only_changed_sessions(spark, tmp_path):
    batches = [[event(1, NOON), event(2, NOON, "b")], [event(3, NOON + MINUTE, "b")]]
    tables = replay_events(spark, tmp_path, batches, lambda stream, *at: start_daily_activity(stream, customers(spark), *at))
    numbered = tables.batched("numbered", ["session_id"], f"{SILVER_CUSTOMER_EVENTS}, event_date date").read().collect()
    assert {(r.event_id, r.event_sequence_in_session, r["_batch"]) for r in numbered} == {(1, 1, 0), (2, 1, 1), (3, 2, 1)}
    assert [r.total_events for r in daily_activity_result(tables).collect()] == [3]


def test_many_batches_are_merged_and_can_be_run_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("strata.streaming.batched.MERGE_AFTER", 2)
    table = BatchedTable(spark, str(tmp_path / "t"), ["k"], _schema("k bigint, v bigint"))
    for batch in (0, 1, 2, 2, 3, 3):
        rows = spark.createDataFrame([(None, batch), (batch, batch)], "k bigint, v bigint")
        table.write(batch, rows, lambda stored: stored.filter("k IS NULL"))
    assert sorted((r.k, r.v) for r in table.read().filter("k IS NOT NULL").collect()) == [(b, b) for b in range(4)]
    assert [r.v for r in table.read().filter("k IS NULL").collect()] == [3]
    assert len(list((tmp_path / "t" / "rows" / "_batch=1").iterdir())) > 1
