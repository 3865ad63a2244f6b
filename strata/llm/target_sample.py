"""Drawing the documents that resemble a target text collection.

Every document is scored by how much likelier its word runs are in the target
than in the corpus, plus Gumbel noise, so that taking the highest scores draws
documents in proportion to that likelihood without replacement:

1. Features are all runs of one to three words, hashed into a fixed number of
   buckets. Each task counts the buckets of its texts in one array; Spark adds
   the arrays. This gives a gain for every bucket.
2. With the array of gains at hand, a second pass sums the gains of each text.
3. A quantile sketch brackets the score at which the draw ends. Exact counts of
   the documents above and inside the bracket prove that the end lies within, or
   widen it. Only the bracket is sorted to find the last document drawn.

The CRC-32 of a run follows from those of its words by table look-ups, so numpy
hashes all runs of a batch of texts at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import free_names, lower_bytes, text_chunks, text_or_empty, word_edges
from strata.operators.ranking import global_row_number
from strata.sources.store import ensure_checkpoint_dir

BUCKETS = 10_000
RUN = 3
#: Longest word whose effect on a checksum is looked up; runs with longer ones are hashed one by one.
LOOKED_UP = 63
#: Bytes of words after lower-casing: digits, letters and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of a byte appended to a state, and the effect of up to ``LOOKED_UP`` + 1 zero bytes on each byte of a state.

    A checksum is linear in its state: the one of ``a + b`` is that of ``a``
    moved on by ``len(b)`` zero bytes, exclusive-or that of ``b``.
    """
    step = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
    moved = np.empty((LOOKED_UP + 2, 4, 256), np.uint32)
    moved[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for n in range(1, len(moved)):
        moved[n] = step[moved[n - 1] & 255] ^ (moved[n - 1] >> 8)
    return step, moved


def _move(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The checksums moved on by that many zero bytes."""
    table = _crc_tables()[1].reshape(-1)
    at = lengths * 1024
    out = table[at + (crcs & 255)]
    for k in (1, 2, 3):
        out ^= table[at + (256 * k + ((crcs >> (8 * k)) & 255))]
    return out


def run_hashes(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """CRC-32 of every run of one, two and three words, and the first word of each text.

    Entry i of each array belongs to the run that starts at word i. Runs that
    would reach into the next text are there as well; see ``_inside``.
    """
    data, offsets = lower_bytes(texts)
    starts, ends, first = word_edges(WORD_BYTES[data], offsets)
    lengths = ends - starts
    short = np.minimum(lengths, LOOKED_UP)
    step = _crc_tables()[0]
    # All words at once, byte by byte; those that have ended drop out.
    crcs = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    open_words = np.arange(len(starts))
    for i in range(LOOKED_UP):
        open_words = open_words[lengths[open_words] > i]
        if not len(open_words):
            break
        own = crcs[open_words]
        crcs[open_words] = step[(own ^ data[starts[open_words] + i]) & 255] ^ (own >> 8)
    crcs ^= np.uint32(0xFFFFFFFF)
    # What a word adds to the run before it: a space and itself.
    space = np.full(len(starts), zlib.crc32(b" "), np.uint32)
    added = _move(space, short) ^ crcs
    runs = [crcs]
    for k in range(1, RUN):
        longer = runs[-1].copy()
        if len(crcs) > k:
            longer[:-k] = _move(runs[-1][:-k], short[k:] + 1) ^ added[k:]
        runs.append(longer)
    for i in np.flatnonzero(lengths > LOOKED_UP):
        words = {j: data[starts[j]:ends[j]].tobytes() for j in range(max(i - RUN + 1, 0), min(i + RUN, len(starts)))}
        for k in range(RUN):
            for j in range(max(i - k, 0), min(i, len(starts) - k - 1) + 1):
                runs[k][j] = zlib.crc32(b" ".join(words[m] for m in range(j, j + k + 1)))
    return runs, first


def _inside(first: np.ndarray, k: int) -> np.ndarray:
    """Whether the run of k + 1 words from each word stays within its text."""
    last = np.repeat(first[1:], np.diff(first))
    return np.arange(len(last)) + k < last


def _count_buckets(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for chunk in text_chunks(batches):
            runs, first = run_hashes(chunk.column("text"))
            for k, hashes in enumerate(runs):
                total += np.bincount(hashes[_inside(first, k)] % np.uint32(buckets), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket over all rows of ``texts`` (text, not null)."""
    parts = texts.mapInArrow(_count_buckets(buckets), "bucket int, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            runs, first = run_hashes(chunk.column("text"))
            words = np.diff(first)
            weights = np.zeros(len(words), np.int64)
            for k, hashes in enumerate(runs):
                sums = np.concatenate([[0], np.cumsum(np.where(_inside(first, k), gains[hashes % np.uint32(len(gains))], 0))])
                weights += sums[first[1:]] - sums[first[:-1]]
            features = sum(np.maximum(words - k, 0) for k in range(RUN))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), chunk.column("text_key"), pa.array(words), pa.array(features), pa.array(weights)],
                ["doc_id", "text_key", "n_words", "n_features", "weight"])

    return run


def noise(seed: int) -> Column:
    """A thousand times a Gumbel variable that depends on the seed and the doc_id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def last_drawn(scored: DataFrame, n: int, accuracy: int = 10_000) -> tuple[int, int, int]:
    """``score``, ``id`` and ``text_key`` of the row at place ``n`` by descending score, then ascending id and key."""
    total = scored.count()
    width = 2.0 / accuracy
    while True:
        # The sketch is right to within 1 / accuracy of the rows, but only the exact counts are relied on.
        ends = [max(1 - n / total - width, 0.0), min(1 - n / total + width, 1.0)]
        low, high = scored.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < n <= above + inside:
            break
        width *= 8
    bracket = scored.filter(F.col("score").between(low, high)).select("score", "id", "text_key")
    placed = global_row_number(bracket, [F.col("score").desc(), F.col("id"), F.col("text_key")], "place")
    return tuple(placed.filter(F.col("place") == n - above).drop("place").first())


def draw_scores(docs: DataFrame, target: DataFrame, share: float = 0.05, min_words: int = 20, seed: int = 42,
                buckets: int = BUCKETS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score, rank, and the text_key.

    Of the documents with at least ``min_words`` words, ``share`` are drawn;
    ``rank`` counts them from the highest score and is null for all others.

    Null texts, in ``docs`` or ``target``, have no words and a weight of 0. Null
    doc_ids share their noise and come last among ties. Repeated rows score alike
    and are drawn one by one. With an empty target, rare words weigh most; an
    empty table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"), F.xxhash64(text_or_empty()).alias("text_key"))
    gains = bucket_gains(bucket_counts(texts.select("text"), buckets), bucket_counts(target.select(text_or_empty().alias("text")), buckets))
    weighed = texts.mapInArrow(_weigh(gains), "doc_id bigint, text_key bigint, n_words bigint, n_features bigint, weight bigint")
    scored = weighed.select("doc_id", "text_key", "n_features", "weight", (F.col("weight") + noise(seed)).alias("score"),
                            (F.col("n_words") >= min_words).alias("fit"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id")).checkpoint()
    n = math.floor(Fraction(str(share)) * scored.filter("fit").count())
    drawn = F.lit(False)
    if n:
        score, last, key = last_drawn(scored.filter("fit"), n)
        tied = (F.col("id") < last) | ((F.col("id") == last) & (F.col("text_key") <= key))
        drawn = F.col("fit") & ((F.col("score") > score) | ((F.col("score") == score) & tied))
    order = [F.col("score").desc(), F.col("id"), F.col("text_key")]
    ranked = global_row_number(scored.filter(drawn), order, "rank")
    # Rows that agree with the last one in everything may come after it.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank", "text_key")


def draw_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns. The options are those of ``draw_scores``.

    Of rows with equal doc_id and text, all stay if one is drawn.
    """
    own_id, own_text = free_names(docs, "own_id", "own_text")
    drawn = draw_scores(docs, target, **options).filter("rank is not null").select(
        F.col("doc_id").alias(own_id), F.col("text_key").alias(own_text))
    same = docs["doc_id"].eqNullSafe(F.col(own_id)) & (F.xxhash64(text_or_empty()) == F.col(own_text))
    return docs.join(drawn, same, "left_semi")


def target_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by their likeness to the benchmark texts and draw the best twentieth."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_scores(docs, target).drop("text_key")
