"""Events stored by date, changed a few days at a time.

A load writes only the days that it changes, into a folder of its own, and then
adds a row for each of them to the table's change log. The newest row of a day
tells which folder holds it. Files of other days stay as they are, a load that is
killed before its log rows are written leaves the table as it was, and a reader
of recent days lists and opens only their folders.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.sources.store import ensure_checkpoint_dir

LOG = ("load_label string, day date, added_events bigint, removed_events bigint, replaced_events bigint, stored_events bigint, "
       "folder string, written_ns bigint")
#: How Spark names the folder of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class DailyEvents:
    """Events under ``root``, one row per event id, filed under the date of ``event_timestamp``.

    ``schema`` names the columns of an event; ``event_id``, ``event_timestamp``
    and ``created_at`` (when it was loaded) must be among them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def changes(self) -> DataFrame:
        """The change log: one row per load and day that it changed."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/_changes")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG)

    def read(self, since: dt.date | None = None) -> DataFrame:
        """All events, or those dated ``since`` or later, with their ``day``."""
        newest = self.changes().groupBy("day").agg(F.max_by(F.struct("folder", "stored_events"), "written_ns").alias("n"))
        if since:
            newest = newest.filter(F.col("day") >= F.lit(since))
        # One row per calendar day.
        paths = [f"{self.root}/load={r.folder}/day={r.day or NO_DATE}" for r in newest.select("day", "n.*").collect() if r.stored_events]
        schema = f"{self.schema}, load string, day date"
        if not paths:
            return self.spark.createDataFrame([], schema).drop("load")
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths).drop("load")

    def apply(self, batch: DataFrame, label: str) -> None:
        """Add the events of ``batch``; a copy that was loaded later than the stored one takes its place.

        Days without a change are neither read, apart from their ids, nor
        written. Applying a batch again changes nothing.
        """
        ensure_checkpoint_dir(self.spark)
        columns = [c for c in batch.columns if c != "event_id"]
        latest = batch.groupBy("event_id").agg(F.max_by(F.struct(*columns), "created_at").alias("e")).select("event_id", "e.*")
        stored = self.read()
        known = stored.select("event_id", F.col("created_at").alias("_known_at"), F.col("day").alias("_old_day"), F.lit(True).alias("_known"))
        fresh = latest.join(known, "event_id", "left").filter(F.col("_known").isNull() | (F.col("created_at") > F.col("_known_at")))
        fresh = fresh.withColumn("day", F.to_date("event_timestamp")).drop("_known_at").checkpoint()
        same = F.col("_known").isNotNull() & F.col("_old_day").eqNullSafe(F.col("day"))
        left = fresh.filter(F.col("_known") & ~same).select(F.col("_old_day").alias("day"), F.lit(0).alias("added"), F.lit(1).alias("removed"), F.lit(0).alias("replaced"))
        moves = fresh.select("day", (~same).cast("int").alias("added"), F.lit(0).alias("removed"), same.cast("int").alias("replaced")).unionByName(left)
        changed = moves.groupBy("day").agg(*[F.sum(c).alias(f"{c}_events") for c in ("added", "removed", "replaced")]).checkpoint()
        days = [r.day for r in changed.select("day").collect()]
        if not days:
            return
        own = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False))
        kept = stored.filter(F.coalesce(own, F.lit(None in days))).join(fresh.select("event_id"), "event_id", "left_anti")
        content = kept.unionByName(fresh.drop("_known", "_old_day"))
        folder = uuid.uuid4().hex
        # Rebalancing gives each day its own files and splits only those of large days.
        content.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{self.root}/load={folder}")
        sizes = self.spark.read.schema(f"{self.schema}, day date").parquet(f"{self.root}/load={folder}").groupBy("day").agg(F.count(F.lit(1)).alias("stored_events"))
        rows = changed.join(sizes.withColumnRenamed("day", "_day"), F.col("day").eqNullSafe(F.col("_day")), "left").select(
            F.lit(label).alias("load_label"), "day", "added_events", "removed_events", "replaced_events",
            F.coalesce("stored_events", F.lit(0)).cast("long").alias("stored_events"), F.lit(folder).alias("folder"), F.lit(time.time_ns()).alias("written_ns"))
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_changes")
