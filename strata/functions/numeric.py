"""Exact decimal arithmetic, guarded ratios and never-null flags.

Rounding follows ``r2``: exact decimal rounding, half away from zero. A
rounded ratio is computed with Spark's exact integral division ``div``:
``(2 * f * 10^p * |n| + |d|) div (2 * |d|)`` is ``f * n / d`` rounded half
away from zero to ``p`` places (times ``10^p``), exact whatever the scale of
the operands. Doubles are never involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(cond: Column) -> Column:
    """A boolean that is false, never null, when the condition is unknown."""
    return F.coalesce(cond, F.lit(False))


def round_ratio(num: Column, den: Column, factor: int = 1, places: int = 2) -> Column:
    """factor * num / den rounded half away from zero to ``places``; null when den is 0 or null."""
    # A zero divisor is replaced by 1 so the division can never raise; that result is discarded below.
    magnitude = F.when(den == 0, F.lit(1)).otherwise(F.abs(den))
    q = F.call_function("div", F.abs(num) * F.lit(2 * factor * 10 ** places) + magnitude, magnitude * F.lit(2))
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q).cast("decimal(38,0)")
    return F.when(den != 0, (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})"))


def exact_ratio(num: Column, den: Column, places: int = 6) -> Column:
    """num / den rounded half away from zero to ``places``; null when den is 0 or null."""
    return round_ratio(num, den, 1, places)


def r2(col: Column) -> Column:
    return F.round(col, 2)


def pct_r2(num: Column, den: Column) -> Column:
    """r2(100 * num / den); null when den is 0 or null (also when num is null)."""
    return round_ratio(num, den, 100, 2)


def ratio_r2(num: Column, den: Column) -> Column:
    """r2(num / den); null when den is 0 or null."""
    return round_ratio(num, den, 1, 2)


def guarded_pct(num: Column, den: Column) -> Column:
    """r2(100 * num / den) when den > 0, else 0; null when only num is null."""
    return F.when(den > 0, pct_r2(num, den)).otherwise(F.lit(0))


def guarded_ratio(num: Column, den: Column) -> Column:
    """r2(num / den) when den > 0, else 0; null when only num is null."""
    return F.when(den > 0, ratio_r2(num, den)).otherwise(F.lit(0))


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def conform(df, ddl: str):
    """Select and cast ``df`` to the column list and types of a DDL string."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(ddl)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
