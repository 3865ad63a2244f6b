"""Ordered neighbours and gap-based sessions that stay parallel for huge keys.

A window partitioned by customer sends all of a customer's events to one
task. Here each key is cut into ordered chunks (for example calendar days):
neighbours are found with a window inside each (key, chunk), and the rows at
chunk edges look up the last (or first) row of the adjacent non-empty chunk
in a small per-chunk table. The result equals a window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column,
    values: list[str],
    previous: bool = True,
    following: bool = False,
) -> DataFrame:
    """Add ``_prev_<v>`` / ``_next_<v>`` for each column in ``values``, by ``order`` within ``keys``.

    ``chunk`` must be non-decreasing along ``order`` within a key. Every
    column in ``order`` must be non-null.
    """
    chunked = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    w_desc = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(c).desc() for c in order])
    local = chunked
    for v in values:
        if previous:
            local = local.withColumn(f"_in_prev_{v}", F.lag(v).over(w))
        if following:
            local = local.withColumn(f"_in_next_{v}", F.lead(v).over(w))
    local = local.withColumn("_rn", F.row_number().over(w)).withColumn("_rn_desc", F.row_number().over(w_desc))
    # Each chunk's first and last rows, taken from the windowed rows so the input is shuffled once.
    firsts = local.filter(F.col("_rn") == 1).select(*keys, "_chunk", *[F.col(v).alias(f"_first_{v}") for v in values])
    lasts = local.filter(F.col("_rn_desc") == 1).select(
        *[F.col(k).alias(f"_lk_{k}") for k in keys], F.col("_chunk").alias("_lchunk"),
        *[F.col(v).alias(f"_last_{v}") for v in values])
    same = [firsts[k].eqNullSafe(lasts[f"_lk_{k}"]) for k in keys] + [firsts["_chunk"] == lasts["_lchunk"]]
    per_chunk = firsts.join(lasts, same, "inner").drop(*[f"_lk_{k}" for k in keys], "_lchunk")
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    edges = per_chunk.select(
        *[F.col(k).alias(f"_ek{i}") for i, k in enumerate(keys)], F.col("_chunk").alias("_echunk"),
        *([F.lag(f"_last_{v}").over(cw).alias(f"_edge_prev_{v}") for v in values] if previous else []),
        *([F.lead(f"_first_{v}").over(cw).alias(f"_edge_next_{v}") for v in values] if following else []),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_ek{i}")) for i, k in enumerate(keys)] + [F.col("_chunk") == F.col("_echunk")]
    joined = local.join(edges, cond, "inner")
    out_cols = [F.col(c) for c in df.columns]
    extra = []
    for v in values:
        if previous:
            extra.append(F.when(F.col("_rn") == 1, F.col(f"_edge_prev_{v}")).otherwise(F.col(f"_in_prev_{v}")).alias(f"_prev_{v}"))
        if following:
            extra.append(F.when(F.col("_rn_desc") == 1, F.col(f"_edge_next_{v}")).otherwise(F.col(f"_in_next_{v}")).alias(f"_next_{v}"))
    return joined.select(*out_cols, F.col("_chunk"), *extra)


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def gap_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    gap_seconds: int = 1800,
    chunk: Column | None = None,
) -> DataFrame:
    """Number sessions per ``key``: a new one starts at the first event and after any gap above ``gap_seconds``.

    Adds ``session_number`` (1.. by start within the key). ``ts`` and
    ``tiebreak`` must be non-null.
    """
    chunk = chunk if chunk is not None else F.to_date(F.col(ts))
    marked = with_neighbours(events, [key], [ts, tiebreak], chunk, [ts])
    start = F.col("_prev_" + ts).isNull() | (micros_between(F.col("_prev_" + ts), F.col(ts)) > gap_seconds * 1_000_000)
    marked = marked.withColumn("_start", start.cast("int"))
    w = Window.partitionBy(key, "_chunk").orderBy(ts, tiebreak)
    local = marked.withColumn("_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_chunk = marked.groupBy(key, "_chunk").agg(F.sum("_start").alias("_starts"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(key, "_chunk", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [key, "_chunk"], "inner")
    return joined.select(*events.columns, (F.col("_offset") + F.col("_local")).cast("int").alias("session_number"))
