"""The store of events by date: what a load touches, and what survives one that is killed."""

import datetime as dt
import os

import pytest

from strata.sources.daily import DailyEvents

SCHEMA = "event_id bigint, page_url string, event_timestamp timestamp_ntz, created_at timestamp_ntz"


def event(i, day, loaded, url="/"):
    return (i, url, dt.datetime(2024, 6, day, 9) if day else None, dt.datetime(2024, 6, loaded))


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet") and "_changes" not in d}


@pytest.fixture
def store(spark, tmp_path):
    first = DailyEvents(spark, str(tmp_path), SCHEMA)
    first.apply(spark.createDataFrame([event(1, 1, 2), event(2, 1, 2), event(3, 2, 2), event(4, None, 2), event(4, None, 2)], SCHEMA), "a")
    return first


def rows(store, **options):
    return sorted((r.event_id, r.page_url, r.day and r.day.day) for r in store.read(**options).collect())


def test_a_load_writes_only_the_days_that_change(spark, store, tmp_path):
    before = files(tmp_path)
    # 2 moves to another day, 4 gets a date, 5 is new; the copy of 3 is older than the stored one.
    batch = spark.createDataFrame([event(2, 3, 5, "/new"), event(4, 3, 5), event(5, 3, 4), event(3, 2, 1, "/old")], SCHEMA)
    store.apply(batch, "b")
    assert rows(store) == [(1, "/", 1), (2, "/new", 3), (3, "/", 2), (4, "/", 3), (5, "/", 3)]
    log = {r.day and r.day.day: tuple(r)[2:6] for r in store.changes().filter("load_label = 'b'").collect()}
    assert log == {1: (0, 1, 0, 1), 3: (3, 0, 0, 3), None: (0, 1, 0, 0)}
    assert before <= files(tmp_path) and not any("day=2024-06-02" in f for f in files(tmp_path) - before)
    after = files(tmp_path)
    store.apply(batch, "b again")
    assert files(tmp_path) == after and store.changes().filter("load_label = 'b again'").count() == 0


def test_recent_days_are_read_without_the_others(store):
    recent = store.read(since=dt.date(2024, 6, 2))
    assert [f.split("day=")[1][:10] for f in recent.inputFiles()] == ["2024-06-02"]
    assert rows(store, since=dt.date(2024, 6, 2)) == [(3, "/", 2)]


def test_a_killed_load_leaves_the_earlier_state(spark, store, monkeypatch):
    before = rows(store)
    monkeypatch.setattr("strata.sources.daily.time.time_ns", lambda: 1 / 0)  # fails after the days are written, before the log
    with pytest.raises(ZeroDivisionError):
        store.apply(spark.createDataFrame([event(1, 1, 9, "/lost")], SCHEMA), "killed")
    monkeypatch.undo()
    assert rows(store) == before
    store.apply(spark.createDataFrame([event(1, 1, 9, "/kept")], SCHEMA), "again")
    assert (1, "/kept", 1) in rows(store)
