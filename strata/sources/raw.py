"""Scanning raw sources with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.sources.schemas import EXTRACT_DDL, RAW_DDL, raw_table_name, schema_of


# Zone-less timestamps keep all six fractional digits in CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def source_path(location: str, table: str) -> str:
    """Path of one Parquet table inside a source folder."""
    return f"{location.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, location: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Scan the raw table of ``entity`` (``customers``, ``orders``, ...) in ``location``.

    The declared schema is applied, so the scan prunes columns and pushes
    filters into the Parquet reader like any other projection.
    """
    table = raw_table_name(entity) if entity in RAW_DDL else entity
    reader = spark.read.schema(schema_of(entity)).format(fmt)
    return reader.load(source_path(location, table) if fmt == "parquet" else f"{location}/{table}")


def read_extracts(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan a table of earlier full extracts (``product_extracts`` or ``inventory_extracts``)."""
    if name not in EXTRACT_DDL:
        raise ValueError(f"unknown extract table {name!r}")
    return spark.read.schema(schema_of(name)).parquet(source_path(location, name))


def read_csv(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Load a headed comma-separated file with the entity's declared types.

    ``NULL`` and empty fields become null, quoted values may hold commas,
    quotes and line breaks, and a malformed row fails the load.
    """
    loaded = (
        spark.read.schema(schema_of(entity))
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "NULL")
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )
    return empty_strings_as_null(loaded)


def empty_strings_as_null(df: DataFrame) -> DataFrame:
    """Empty string fields become null (a CSV field cannot tell empty from missing)."""
    return df.select(*[
        F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write a folder of headed CSV files that :func:`read_csv` reads back losslessly.

    A file whose values may hold line breaks is read by one task, so none gets
    more than ``rows_per_file`` rows.

    Nulls are spelled ``NULL``; every string value is quoted so commas,
    quotes, tabs, line breaks and edge spaces survive the round trip.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("header", True)
        .option("nullValue", "NULL")
        .option("emptyValue", "")
        .option("quoteAll", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
