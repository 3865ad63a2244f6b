"""Data-quality checks.

Each check returns the violating rows (or values) as a DataFrame; a check
passes when that DataFrame is empty. :func:`run_checks` evaluates a list of
checks into one report with a failure count per check, in a single Spark
job: not-null checks of one table share one aggregation, the others are
aggregations of their own, and everything is unioned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` that occurs more than once, with its count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Each non-null value of ``column`` outside ``values`` (case-sensitive), with its count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no ``field_name`` in ``parent``."""
    keys = parent.select(F.col(field_name).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")


@dataclass(frozen=True)
class Check:
    """One assertion: ``kind`` is not_null, unique, accepted_values or relationships."""

    layer: str
    table: str
    column: str
    kind: str
    values: tuple[str, ...] = field(default=())
    parent: str | None = None
    parent_field: str | None = None


REPORT_DDL = (
    "layer string, table_name string, column_name string, check_type string, failures bigint, passed boolean"
)


def _one_row(layer: str, table: str, column: str, kind: str, failures) -> list:
    return [
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(kind).alias("check_type"), failures.cast("bigint").alias("failures"),
    ]


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` against ``tables`` (name -> DataFrame): one row per check."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind == "not_null":
            by_table.setdefault(check.table, []).append(check)
    for table, nn in by_table.items():
        agg = tables[table].agg(*[
            F.count(F.when(F.col(c.column).isNull(), F.lit(1))).alias(f"_nn{i}") for i, c in enumerate(nn)
        ])
        stacked = F.inline(F.array(*[
            F.struct(*_one_row(c.layer, c.table, c.column, "not_null", F.col(f"_nn{i}"))) for i, c in enumerate(nn)
        ]))
        parts.append(agg.select(stacked))
    for c in checks:
        df = tables.get(c.table)
        if c.kind == "not_null":
            continue
        if c.kind == "unique":
            bad = check_unique(df, c.column)
        elif c.kind == "accepted_values":
            bad = check_accepted_values(df, c.column, list(c.values))
        elif c.kind == "relationships":
            bad = check_relationship(df, c.column, tables[c.parent], c.parent_field or c.column)
        else:
            raise ValueError(f"unknown check kind {c.kind!r}")
        parts.append(bad.agg(*_one_row(c.layer, c.table, c.column, c.kind, F.count(F.lit(1)))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)
