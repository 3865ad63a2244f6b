"""Layer tables: versioned Parquet writes and views.

Parquet tables cannot be updated in place, so every write of a layer table
goes to a fresh version folder and is then recorded in the table's own
append-only version log. Readers pick the newest recorded version, so a reader never sees a
half-written table and a job may read the previous version of the table it
is replacing. The root folder must be shared storage on a cluster; by
default it lives under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

WAREHOUSE_CONF = "strata.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or strata.warehouse.dir) "
        "to storage every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, reusing the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing rows; each read re-evaluates it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class TableStore:
    """Versioned Parquet tables grouped in layers (``bronze``, ``silver``, ``gold``, ...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None) -> "TableStore":
        if root is None:
            root = spark.conf.get(WAREHOUSE_CONF, None) or shared_dir(spark) + "/strata-warehouse"
        return cls(spark, root)

    def log_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/_versions"

    def new_version_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def replace(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new version of ``layer.name`` and return it as stored."""
        path = self.new_version_path(layer, name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._record(layer, name, path)
        return self.spark.read.schema(df.schema).parquet(path) if not partition_by else self.spark.read.parquet(path)

    def _record(self, layer: str, name: str, path: str) -> None:
        entry = self.spark.createDataFrame(
            [(layer, name, path, time.time_ns())],
            "layer string, name string, path string, committed_ns bigint",
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path(layer, name))

    def latest_path(self, layer: str, name: str) -> str | None:
        try:
            log = self.spark.read.parquet(self.log_path(layer, name))
        except AnalysisException:
            return None
        row = (
            log.filter((F.col("layer") == layer) & (F.col("name") == name))
            .orderBy(F.col("committed_ns").desc())
            .select("path")
            .limit(1)
            .collect()
        )
        return row[0][0] if row else None

    def exists(self, layer: str, name: str) -> bool:
        return self.latest_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.latest_path(layer, name)
        if path is None:
            raise LookupError(f"table {layer}.{name} has no version in {self.root}")
        return self.spark.read.parquet(path)
