"""Small side tables of a streaming job, written as versions in a table store.

Side outputs (events past the lateness horizon) are small and written once
per micro-batch under a name that includes the batch id, so re-running a batch
rewrites the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.store import TableStore


class StreamTables:
    """Named side tables of one streaming job."""

    def __init__(self, spark: SparkSession, name: str, store: TableStore | None = None):
        self.spark = spark
        self.name = name
        self.store = store or TableStore.for_session(spark)

    def read(self, table: str) -> DataFrame | None:
        path = self.store.latest_path("stream", f"{self.name}_{table}")
        return None if path is None else self.spark.read.parquet(path)

    def write(self, df: DataFrame, table: str) -> DataFrame:
        return self.store.replace(df, "stream", f"{self.name}_{table}")
