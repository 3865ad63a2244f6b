"""Mixing sources to target shares of words.

Every source has a weight. Its target is its weighted share of the wanted
total, but never more than ``max_epochs`` times its own size; what a full
source cannot take is shared among the others by weight.

Which documents are taken is decided without gathering a source anywhere: each
document gets a hash as a random but repeatable key, the table is range-sorted
by (source, key), and distributed prefix sums tell every document how many
words of its source come before it. The source is taken whole as often as the
target allows, and the rest of the target is cut off exactly at the prefix sum
that reaches it. A source that holds a third of all rows spreads over as many
range partitions as its rows need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import WORD, free_names, text_or_empty
from strata.operators.ranking import global_order
from strata.sources.store import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)


def _key(seed: int):
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_epochs: float) -> DataFrame:
    """Per source: source_size, target and ``_start``, the words of all sources that sort before it.

    Weights are dealt to the sources in ascending order of their names, null
    last, and repeat when there are more sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_order(totals, [F.col("source").asc_nulls_last()], row_number="_n",
                          running_sum=(F.col("source_size"), "_start"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_n") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("_weight", weight.cast("double")).withColumn(
        "_most", F.col("source_size") * F.lit(float(max_epochs))).checkpoint()
    # Words per unit of weight. It rises while sources fill up and settles when no further one does.
    level = 0.0
    while True:
        full = F.col("_most") <= F.col("_weight") * F.lit(level)
        total, taken, open_weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        if not open_weight:
            break
        raised = ((total or 0) * share - (taken or 0.0)) / open_weight
        if raised <= level:
            break
        level = raised
    return ranked.select("source", "source_size", "_start", F.least("_most", F.col("_weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How much of every document the mix takes: doc_id, size, source_size, target, taken, and the source and key.

    ``size`` counts words; ``taken`` counts the words the mix uses, repeats
    included, and differs from a multiple of ``size`` for at most one document
    of a source. ``share``: the size of the mix relative to all documents.

    Null texts have no words. Null sources form one source, ordered last. Equal
    rows are told apart only by their place, so reruns give the same rows. An
    empty table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
                        _key(seed).alias("key")).checkpoint()
    targets = source_targets(sizes, weights, share, max_epochs)
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id"), F.col("size")]
    placed = global_order(sizes, order, running_sum=(F.col("size"), "_before"))
    named = targets.withColumnRenamed("source", "_source")
    whole = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round(F.col("target") - whole * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_before") - F.col("_start"))))
    taken = F.when(F.col("size") > 0, whole * F.col("size") + part).otherwise(0)
    return placed.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", F.col("size").cast("long"), F.col("source_size").cast("long"), F.col("target").cast("double"),
        taken.cast("long").alias("taken"), "source", "key")


def take_mix(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The documents of the mix with all their columns, whole, each as often as it is taken.

    The one document of a source at which its target is cut is taken again if
    at least half of it lies within the target. Documents without words go.
    """
    mix = mix_sources(docs, seed=seed, **options).filter("size > 0")
    whole = F.floor(F.col("target") / F.col("source_size"))
    again = F.when(F.col("taken") - whole * F.col("size") >= F.col("size") / 2, F.col("key"))
    name, epochs, cut, copy = free_names(docs, "mix_source", "epochs", "cut", "copy")
    cuts = mix.groupBy(F.col("source").alias(name)).agg(
        F.max(whole).cast("int").alias(epochs), F.max(again).alias(cut)).checkpoint()
    words = F.regexp_count(text_or_empty(), F.lit(WORD)) > 0
    copies = F.col(epochs) + F.when(_key(seed) <= F.col(cut), 1).otherwise(0)
    return docs.filter(words).join(cuts, F.col("source").eqNullSafe(F.col(name))).withColumn(
        copy, F.explode(F.array_repeat(F.lit(0), copies))).drop(name, epochs, cut, copy)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("source", "key")
