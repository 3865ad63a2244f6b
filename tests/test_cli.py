"""The command-line runner prints a job's rows."""

import datetime as dt
import subprocess
import sys

import pytest

from strata.__main__ import run_options
from strata.config import RunClock
from strata.plans import commerce, gold, silver


def test_cli_runs_a_job(sf0001):
    result = subprocess.run(
        [sys.executable, "-m", "strata", "plans.commerce:churn_risk_customers_job", sf0001],
        capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert result.stdout.strip().endswith("rows")


def test_run_options_follow_the_job():
    day, stamp = dt.date(2024, 8, 1), dt.datetime(2024, 8, 1, 5)
    assert run_options(silver.silver_stores_job, day, None) == {"clock": RunClock(day, dt.datetime(2024, 8, 1, 3))}
    assert run_options(silver.silver_stores_job, None, stamp) == {"clock": RunClock(day, stamp)}
    assert run_options(commerce.churn_risk_customers_job, day, None) == {"as_of": day}
    assert run_options(commerce.churn_risk_customers_job, None, None) == {}
    with pytest.raises(SystemExit):
        run_options(commerce.basket_pair_counts_job, day, None)


def test_a_mart_for_two_dates_gives_two_ages(spark, sf0001):
    ages = []
    for day in (dt.date(2024, 7, 1), dt.date(2024, 7, 11)):
        clock = RunClock(day, dt.datetime(2024, 7, 11))
        ages.append({r.store_id: r.store_age_days for r in gold.gold_store_performance_job(spark, sf0001, clock).collect()})
    known = [s for s, age in ages[0].items() if age is not None]
    assert known and all(ages[1][s] == ages[0][s] + 10 for s in known)
