"""Left enrichment of a fact table from a dimension.

The dimension is first reduced to one row per key, so a repeated key in the
dimension can never multiply fact rows. The join itself is a plain left
equi-join: Spark broadcasts the reduced dimension when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
that at run time) and falls back to a sort-merge join otherwise. A hot key
on the fact side, including the null key, which hashes every null-keyed row
to one partition, is then split by adaptive skew-join handling. That only
works on a join whose two sides come straight from a shuffle of their own,
which ``splittable`` sees to for a side that was grouped by the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable(keyed: DataFrame) -> DataFrame:
    """``keyed``, ready to be joined on the key it was grouped by to a side with hot keys.

    A grouped side is already partitioned by its key, and joining it as it is
    would tie the other side to the same partitions. Rebalancing its few, small
    rows first lets adaptive execution split the hot partitions of the join.
    """
    return keyed.hint("rebalance")


#: Rows that one task groups or sorts at a time.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over more tasks the more ``rows`` there are, so that the memory of each does not grow."""
    return df.repartition(rows // ROWS_PER_TASK + 1, *keys)


def one_row_per_key(dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``key`` plus the greatest value of each dimension column, renamed as given."""
    aggs = [F.max(F.col(src)).alias(dst) for dst, src in columns.items()]
    return dim.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def enrich(fact: DataFrame, dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Add ``columns`` (output name -> dimension column) to every fact row; unknown keys give nulls."""
    return fact.join(splittable(one_row_per_key(dim, key, columns)), on=key, how="left")


def key_exists(fact: DataFrame, keys: DataFrame, key: str, out: str) -> DataFrame:
    """Add boolean ``out``: the fact's ``key`` occurs in ``keys`` (never null)."""
    present = keys.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(out, F.lit(True))
    return fact.join(splittable(present), on=key, how="left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))
