"""Run parameters shared by every job.

Results that depend on "today" take an explicit business date (``as_of``) and
an audit timestamp (``run_ts``) instead of reading the clock, so a rerun with
the same parameters reproduces the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 7, 1)
DEFAULT_RUN_TS = dt.datetime(2024, 7, 1, 3, 0, 0)


@dataclass(frozen=True)
class RunClock:
    """The business date and the audit stamp of one run."""

    as_of: dt.date = DEFAULT_AS_OF
    run_ts: dt.datetime = DEFAULT_RUN_TS

    def as_of_col(self) -> Column:
        return F.lit(self.as_of.isoformat()).cast("date")

    def run_ts_col(self) -> Column:
        return ts_literal(self.run_ts)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (the raw tables carry TIMESTAMP_NTZ)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
