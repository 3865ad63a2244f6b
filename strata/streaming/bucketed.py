"""Tables split into hash buckets of a group key, replaced one touched bucket at a time.

A streaming job that recomputes the groups a micro-batch touches only needs
the buckets holding those groups. A write puts the new content of its buckets
into a folder of its own and then adds a row for each bucket to the table's
log; the newest row tells which folder holds a bucket. A write that is killed
before its log rows appear therefore leaves the table as it was, and a
DataFrame read earlier keeps its files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType
from pyspark.sql.utils import AnalysisException

DEFAULT_BUCKETS = 64
LOG = "bucket int, folder string, stored_rows bigint, written_ns bigint"


def bucket_of(keys: list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class BucketedTable:
    """A Parquet table at ``path`` split into ``buckets`` by a hash of ``group_cols``.

    Choose ``buckets`` for the size that the table will reach; it cannot
    change later. A large bucket is written and read by several tasks.
    """

    def __init__(self, spark: SparkSession, path: str, group_cols: list[str], schema: StructType,
                 buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.group_cols, self.schema, self.buckets = spark, path, group_cols, schema, buckets

    def touched_buckets(self, groups: DataFrame) -> list[int]:
        """Bucket numbers of ``groups`` (at most ``buckets`` small values)."""
        rows = groups.select(bucket_of([F.col(c) for c in self.group_cols], self.buckets).alias("b")).distinct().collect()
        return sorted(r["b"] for r in rows)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Rows of the given buckets (all buckets when None)."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.path}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        # One row per bucket.
        newest = log.groupBy("bucket").agg(F.max_by(F.struct("folder", "stored_rows"), "written_ns").alias("n")).select("bucket", "n.*")
        paths = [f"{self.path}/{r.folder}/_bucket={r.bucket}" for r in newest.collect()
                 if r.stored_rows and (buckets is None or r.bucket in buckets)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, buckets: list[int]) -> None:
        """Make ``rows`` the whole content of ``buckets`` (rows must fall inside them)."""
        if not buckets:
            return
        folder = uuid.uuid4().hex
        body = rows.select(*self.schema.fieldNames(), bucket_of([rows[c] for c in self.group_cols], self.buckets).alias("_bucket"))
        # Rebalancing gives a small bucket one file and splits a large one over tasks.
        body.hint("rebalance", F.col("_bucket")).write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        stored = self.spark.read.schema(StructType(list(self.schema.fields)).add("_bucket", IntegerType())).parquet(f"{self.path}/{folder}")
        sizes = {r["_bucket"]: r["count"] for r in stored.groupBy("_bucket").count().collect()}
        now = time.time_ns()
        self.spark.createDataFrame([(b, folder, sizes.get(b, 0), now) for b in buckets], LOG).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_log")


def replace_groups_in(output: BucketedTable, fresh: DataFrame, groups: DataFrame, buckets: list[int]) -> None:
    """Replace the rows of ``groups`` in ``output`` by ``fresh``, touching only their buckets."""
    old = output.read(buckets)
    renamed = groups.select(*[F.col(c).alias(f"_gk_{c}") for c in output.group_cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_gk_{c}")) for c in output.group_cols]
    output.replace(old.join(renamed, cond, "left_anti").unionByName(fresh.select(*output.schema.fieldNames())), buckets)
