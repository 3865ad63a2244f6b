"""Row numbering that stays parallel when one group or the whole table is huge.

``Window.partitionBy(k).orderBy(...)`` sends every row of a key to one task,
and an unpartitioned window sends the whole table to one task. Both break
when a key holds a large share of the rows. The two operators below keep the
numbering exact while spreading the work:

* :func:`sequence_within` splits each large key into ordered chunks (for example
  hours of the event time), numbers rows inside each (key, chunk) with a
  window, and adds the row counts of the key's earlier chunks. Only large keys
  are split; the rows of the others are sorted once and joined with nothing.
* :func:`global_row_number` sorts the table into range partitions, stores the
  sorted table in the checkpoint folder so every later read sees the same
  partitions, and adds to each row's position in its partition the sizes of
  all earlier partitions (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import ensure_checkpoint_dir

#: Groups of more rows than this are numbered by several tasks.
LARGE_GROUP = 100_000


def sequence_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    out: str,
    chunk: Column | None = None,
    counted: DataFrame | None = None,
    large: int = LARGE_GROUP,
) -> DataFrame:
    """Number rows 1..n within each ``keys`` group, by ``order``.

    ``chunk`` must be non-decreasing along ``order`` inside a key. Groups of
    more than ``large`` rows are numbered chunk by chunk, in different tasks.
    Null keys form one group, like any other value. ``counted`` may name a
    cheaper source of the same keys and chunks, from which groups are counted.
    """
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(out, F.row_number().over(w))

    named = [F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)]
    renamed = [f"_ok{i}" for i in range(len(keys))]
    sizes = (df if counted is None else counted).groupBy(*named, chunk.alias("_ochunk")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*renamed).orderBy("_ochunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *renamed, "_ochunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*renamed)).alias("_total")).filter(F.col("_total") > large).drop("_total")
    cond = [F.col(k).eqNullSafe(F.col(f"_ok{i}")) for i, k in enumerate(keys)] + [F.col("_chunk") == F.col("_ochunk")]
    # Only chunks of large groups have a row here, so the table is small beside the rows.
    placed = df.withColumn("_chunk", chunk).join(F.broadcast(offsets), on=cond, how="left")
    local = F.row_number().over(Window.partitionBy(*keys, "_ochunk").orderBy(*order))
    return placed.select(*df.columns, (local + F.coalesce("_offset", F.lit(0))).cast("int").alias(out))


def global_order(
    df: DataFrame,
    order: list[Column],
    row_number: str | None = None,
    rank: str | None = None,
    running_sum: tuple[Column, str] | None = None,
    total_rows: str | None = None,
    total_sum: str | None = None,
) -> DataFrame:
    """Whole-table order statistics computed in parallel.

    Rows are range-partitioned on ``order`` (equal keys share a partition)
    and the partitioned table is checkpointed so every later read sees the
    same partitions. Per partition, a window gives the local row number,
    rank and running sum; a table with one row per partition (bounded, so
    broadcast) supplies the counts and sums of all earlier partitions.

    ``row_number``: 1..N; ``rank``: 1 + rows strictly before in ``order``;
    ``running_sum=(col, out)``: sum of ``col`` over rows strictly before;
    ``total_rows``/``total_sum``: table-wide count and sum.
    """
    ensure_checkpoint_dir(df.sparkSession)
    value = running_sum[0] if running_sum else F.lit(0)
    ranged = (
        df.withColumn("_v", value)
        .repartitionByRange(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
        F.sum("_n").over(everything).alias("_n_total"),
        F.sum("_s").over(everything).alias("_s_total"),
    )
    local = Window.partitionBy("_pid").orderBy(*order)
    cols = [F.col(c) for c in df.columns]
    extra = []
    if row_number:
        extra.append((F.col("_n_before") + F.row_number().over(local)).cast("long").alias(row_number))
    if rank:
        extra.append((F.col("_n_before") + F.rank().over(local)).cast("long").alias(rank))
    if running_sum:
        prior = F.sum("_v").over(local.rowsBetween(Window.unboundedPreceding, -1))
        extra.append((F.col("_s_before") + F.coalesce(prior, F.lit(0))).alias(running_sum[1]))
    if total_rows:
        extra.append(F.col("_n_total").alias(total_rows))
    if total_sum:
        extra.append(F.col("_s_total").alias(total_sum))
    # One row per partition: a bounded table, safe to broadcast.
    joined = ranged.join(F.broadcast(offsets), on="_pid", how="inner")
    return joined.select(*cols, *extra)


def global_row_number(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Number all rows 1..N by ``order`` without collecting them into one partition."""
    return global_order(df, order, row_number=out)
