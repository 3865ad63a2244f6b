"""Tables that grow by one folder for each micro-batch.

A batch adds its rows and names the keys whose earlier rows no longer hold, so
its cost follows the rows that it brings and not the size of the table. Both
count only once they are logged under the number of the batch: a batch that is
run again after a failure starts from the same earlier state and takes the place
of its first attempt.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType
from pyspark.sql.utils import AnalysisException

LOG = "batch int, folder string, whole boolean, written_ns bigint"
#: After so many batches all rows that still hold are stored together again.
MERGE_AFTER = 32


def same_keys(keys: list[str], left: DataFrame, right: DataFrame, prefix: str = "_k_"):
    """Join condition between the ``keys`` of ``left`` and the prefixed ones of ``right``; nulls are equal."""
    out = F.lit(True)
    for key in keys:
        out = out & left[key].eqNullSafe(right[f"{prefix}{key}"])
    return out


def among(rows: DataFrame, groups: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose values in the columns of ``groups`` occur there."""
    keys = groups.columns
    return rows.join(marked := groups.select(*[F.col(k).alias(f"_k_{k}") for k in keys]), same_keys(keys, rows, marked), how)


class BatchedTable:
    """Rows under ``path``; a batch can withdraw all earlier rows with given values of ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: StructType):
        self.spark, self.path, self.keys, self.schema = spark, path, keys, schema

    def _parts(self, upto: int | None) -> list[tuple[int, str]]:
        """Batch and folder of each part that makes up the table after batch ``upto``."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.path}/_log").collect()  # one small row per batch
        except AnalysisException:
            return []
        log = sorted((r for r in log if upto is None or r.batch <= upto), key=lambda r: r.written_ns)
        start = max((r.batch for r in log if r.whole and (upto is None or r.batch < upto)), default=-1)
        newest = {r.batch: r.folder for r in log if r.batch > start and not r.whole}
        return sorted((newest | {r.batch: r.folder for r in log if r.whole and r.batch == start}).items())

    def _load(self, kind: str, parts: list[tuple[int, str]], schema: StructType) -> DataFrame:
        full = StructType(list(schema.fields)).add("_batch", IntegerType()).add("_folder", StringType())
        if not parts:
            return self.spark.createDataFrame([], full).drop("_folder")
        root = f"{self.path}/{kind}"
        paths = [f"{root}/_batch={batch}/_folder={folder}" for batch, folder in parts]
        return self.spark.read.schema(full).option("basePath", root).parquet(*paths).drop("_folder")

    def read(self, upto: int | None = None) -> DataFrame:
        """The rows that hold after batch ``upto`` (default: the last one), with the ``_batch`` that brought them."""
        parts = self._parts(upto)
        rows = self._load("rows", parts, self.schema)
        gone = self._load("gone", parts, StructType([self.schema[k] for k in self.keys]))
        gone = gone.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys], F.col("_batch").alias("_since"))
        return rows.join(gone, same_keys(self.keys, rows, gone) & (F.col("_batch") < F.col("_since")), "left_anti")

    def write(self, batch: int, rows: DataFrame, gone: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Store the rows of ``batch``; ``gone`` names, from them as stored, the keys whose earlier rows end. Returns them."""
        if len(self._parts(batch - 1)) >= MERGE_AFTER:
            self._store(batch - 1, self.read(batch - 1), lambda kept: kept.select(*self.keys).limit(0), whole=True)
        return self._store(batch, rows, gone, whole=False)

    def _store(self, batch: int, rows: DataFrame, gone: Callable[[DataFrame], DataFrame], whole: bool) -> DataFrame:
        folder = uuid.uuid4().hex
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/rows/_batch={batch}/_folder={folder}")
        stored = self._load("rows", [(batch, folder)], self.schema)
        gone(stored).select(*self.keys).write.parquet(f"{self.path}/gone/_batch={batch}/_folder={folder}")
        self.spark.createDataFrame([(batch, folder, whole, time.time_ns())], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        return stored


class LatestRows:
    """The newest copy of each ``key`` seen by a stream, and the groups that a micro-batch changes.

    ``newest`` orders the copies of a key. ``groups`` are the columns that jobs
    group by; a copy that moves to another group changes both.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, newest: str, groups: list[str], schema: StructType):
        was = StructType([schema[g] for g in groups])
        self.key, self.newest, self.groups, self.columns = key, newest, groups, schema.fieldNames()
        self.spark, self.path = spark, path
        self.table = BatchedTable(spark, path, [key], StructType(list(schema.fields)).add("_was", was))

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Take in a micro-batch; returns the rows that are new or newer than the stored copy."""
        others = [c for c in self.columns if c != self.key]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), self.newest).alias("_r")).select(self.key, "_r.*")
        known = self.table.read(batch - 1).select(
            F.col(self.key).alias(f"_k_{self.key}"), F.col(self.newest).alias("_known"), F.struct(*self.groups).alias("_was"))
        fresh = latest.join(known, same_keys([self.key], latest, known), "left").filter(
            F.col("_was").isNull() | (F.col(self.newest) > F.col("_known")))
        return self.table.write(batch, fresh, lambda stored: stored.filter(F.col("_was").isNotNull()))

    def changed(self, fresh: DataFrame, *groups: str) -> DataFrame:
        """Distinct values of ``groups`` that the rows from :meth:`add` belong to or have left."""
        left = fresh.filter(F.col("_was").isNotNull()).select(*[F.col(f"_was.{g}").alias(g) for g in groups])
        return fresh.select(*groups).unionByName(left).distinct()

    def of_groups(self, fresh: DataFrame, groups: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
        """All rows of ``groups``, which must include those of ``fresh``, and the groups that had rows before ``batch``.

        Most groups of a batch are new. The others are stored first, so Spark
        knows their size when it looks up their earlier rows.
        """
        keys = groups.columns
        earlier = self.table.read(batch).filter(F.col("_batch") < batch)
        seen = earlier.select(*keys).unionByName(self.changed(fresh.filter(F.col("_was").isNotNull()), *keys)).distinct()
        known = stored(among(groups, seen), f"{self.path}/groups/{uuid.uuid4().hex}")
        return fresh.select(*self.columns).unionByName(among(earlier, known).select(*self.columns)), known


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
