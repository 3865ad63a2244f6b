"""Session settings for running the jobs at scale.

The jobs rely on adaptive query execution: join strategies are re-planned
from measured sizes (a side is broadcast only when it is measured small),
skewed shuffle partitions are split, and small ones coalesced. What remains
is sizing: enough shuffle partitions that each holds a bounded amount of
data, and input splits that fit comfortably in a task's memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_settings(
    input_bytes: int,
    cores: int,
    target_partition_mb: int = 256,
    broadcast_mb: int = 64,
) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``cores`` task slots.

    Shuffle partitions start at about one per ``target_partition_mb`` of
    input (never fewer than the slots), and adaptive execution coalesces
    them down when the data turns out smaller.
    """
    partitions = max(cores, math.ceil(input_bytes / (target_partition_mb * MB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mb * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_mb * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_mb * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_mb * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_mb, 512) * MB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
