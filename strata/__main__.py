"""Run one job from the command line.

    python -m strata plans.gold:gold_daily_revenue_job /data/raw --show 20
    python -m strata plans.build:build_layers /data/raw --as-of 2024-08-01

The job is any ``strata`` function taking ``(spark, data_dir)``. Its result
is printed (``--show``) or written as Parquet (``--out``). ``--as-of`` and
``--run-ts`` set the business date and the audit stamp of jobs that have them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.config import RunClock
from strata.session import apply_settings, scale_settings


def run_options(job: Callable, as_of: dt.date | None, run_ts: dt.datetime | None) -> dict[str, object]:
    """Keyword arguments that give ``job`` the wanted date and stamp; an error if it has no use for them.

    Without a stamp, the run is stamped at 03:00 on its business date.
    """
    if as_of is None and run_ts is None:
        return {}
    accepted = inspect.signature(job).parameters
    if "clock" in accepted:
        day = as_of or run_ts.date()
        return {"clock": RunClock(day, run_ts or dt.datetime.combine(day, dt.time(3)))}
    if "as_of" in accepted and run_ts is None:
        return {"as_of": as_of}
    raise SystemExit(f"{job.__name__} does not depend on {'the run stamp' if run_ts else 'the business date'}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run a strata job.")
    parser.add_argument("job", help="module:function under strata, e.g. plans.gold:gold_daily_revenue_job")
    parser.add_argument("data_dir", help="folder holding raw_<entity>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--input-gb", type=float, default=0, help="input size, to size shuffle partitions")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="business date, e.g. 2024-08-01")
    parser.add_argument("--run-ts", type=dt.datetime.fromisoformat, help="audit stamp, e.g. 2024-08-01T03:00:00")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"strata.{module_name}"), function_name)
    options = run_options(job, args.as_of, args.run_ts)
    spark = SparkSession.builder.appName(f"strata {args.job}").getOrCreate()
    if args.input_gb:
        cores = spark.sparkContext.defaultParallelism
        apply_settings(spark, scale_settings(int(args.input_gb * 1024**3), cores))
    result = job(spark, args.data_dir, **options)
    if isinstance(result, dict):
        for name, df in result.items():
            print(name, df.count())
        return
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count(), "rows")


if __name__ == "__main__":
    main()
