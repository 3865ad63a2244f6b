"""Exact deduplication with counting quotient filters.

Texts count as equal when they are identical after every run of white space is
replaced by one space. The job finds repeated texts in three steps:

1. Each task puts the 64-bit fingerprints of its texts into a counting
   quotient filter: the high bits of a fingerprint (the quotient) are implied
   by position, only the low bits (the remainder) and a count are stored. A
   text that a task sees a thousand times is one entry with a count of 1000.
2. The filters are cut into slices of the fingerprint range. A task merges all
   filters of one slice by their sorted remainders. Nothing is lost: the merged
   filter equals the one built from all texts at once.
3. Only texts whose fingerprint has a count above one are compared byte by
   byte. They are grouped by the text itself, after a partial aggregation in
   each task, so a text with millions of copies moves once per task.

Fingerprint collisions therefore cost a comparison and never a document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import SPACE, free_names, text_or_empty
from strata.sources.store import ensure_checkpoint_dir


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(text_or_empty(text), f"{SPACE}+", " ")


class QuotientFilter:
    """An exact multiset of unsigned 64-bit fingerprints.

    A fingerprint is split into a quotient of ``q`` bits and a remainder. Entries
    are sorted; for every quotient the bitmap holds one 0 for each remainder and
    then a 1, so the quotients need no room of their own. Remainders take whole
    bytes, and only counts above one are stored.
    """

    def __init__(self, fingerprints: np.ndarray, counts: np.ndarray):
        """``fingerprints``: sorted and distinct."""
        self.fingerprints = fingerprints.astype(np.uint64)
        self.counts = counts.astype(np.int64)

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> QuotientFilter:
        return cls(*np.unique(fingerprints.astype(np.uint64), return_counts=True))

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        filters = list(filters)
        entries = np.concatenate([f.fingerprints for f in filters])
        counts = np.concatenate([f.counts for f in filters])
        order = np.argsort(entries, kind="stable")  # sorted inputs: the stable sort merges runs
        entries, counts = entries[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], entries[1:] != entries[:-1]])) if len(entries) else np.empty(0, int)
        return cls(entries[first], np.add.reduceat(counts, first) if len(first) else counts)

    def to_bytes(self) -> bytes:
        n = len(self.fingerprints)
        q = max(1, int(n).bit_length())
        quotients = self.fingerprints >> np.uint64(64 - q)
        bits = np.ones(n + (1 << q), np.uint8)
        bits[quotients.astype(np.int64) + np.arange(n)] = 0
        width = (64 - q + 7) // 8
        low = self.fingerprints & np.uint64((1 << (64 - q)) - 1)
        remainders = low.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
        many = np.flatnonzero(self.counts > 1)
        head = np.array([n, q, len(many)], "<i8")
        return b"".join([head.tobytes(), np.packbits(bits).tobytes(), remainders.tobytes(),
                         many.astype("<i8").tobytes(), self.counts[many].astype("<i8").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        n, q, many = (int(x) for x in np.frombuffer(data, "<i8", 3))
        at = 24
        size = (n + (1 << q) + 7) // 8
        bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n + (1 << q))
        quotients = (np.flatnonzero(bits == 0) - np.arange(n)).astype(np.uint64)
        at += size
        width = (64 - q + 7) // 8
        wide = np.zeros((n, 8), np.uint8)
        wide[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
        at += n * width
        counts = np.ones(n, np.int64)
        counts[np.frombuffer(data, "<i8", many, at)] = np.frombuffer(data, "<i8", many, at + 8 * many)
        return cls((quotients << np.uint64(64 - q)) | wide.view("<u8")[:, 0], counts)


def _build(slices: int, max_entries: int):
    """One filter per slice of the fingerprint range from each task; more when a task has very many texts."""

    def emit(filters: list[QuotientFilter]) -> pa.RecordBatch:
        whole = QuotientFilter.merged(filters)
        edges = [(i << 64) // slices for i in range(1, slices)]
        cuts = np.searchsorted(whole.fingerprints, np.array(edges, np.uint64)) if edges else []
        parts = [(i, f, c) for i, (f, c) in enumerate(zip(
            np.split(whole.fingerprints, cuts), np.split(whole.counts, cuts), strict=True)) if len(f)]
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _, _ in parts], pa.int32()),
             pa.array([QuotientFilter(f, c).to_bytes() for _, f, c in parts], pa.binary())], ["slice", "filter"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(QuotientFilter.of(batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)))
            size += len(held[-1].fingerprints)
            if size > max_entries:
                yield emit(held)
                held, size = [], 0
        if size:
            yield emit(held)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprints with a count above one, from all filters of the slices in this partition."""
    current, held, size = None, [], 0

    def repeated(filters: list[QuotientFilter]) -> pa.RecordBatch:
        whole = QuotientFilter.merged(filters)
        hot = whole.counts > 1
        return pa.RecordBatch.from_arrays([pa.array(whole.fingerprints[hot].view(np.int64))], ["fingerprint"])

    for batch in batches:
        for part, data in zip(batch.column("slice").to_pylist(), batch.column("filter").to_pylist(), strict=True):
            if part != current and held:
                yield repeated(held)
                held = []
            current = part
            held.append(QuotientFilter.from_bytes(data))
            if len(held) >= 64:
                held = [QuotientFilter.merged(held)]
    if held:
        yield repeated(held)


def repeated_fingerprints(fingerprints: DataFrame, max_entries: int = 4_000_000) -> DataFrame:
    """The distinct values of ``fingerprint`` (bigint, not null) that occur more than once."""
    slices = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filters = fingerprints.select("fingerprint").mapInArrow(_build(slices, max_entries), "slice int, filter binary")
    return filters.repartition(slices, "slice").sortWithinPartitions("slice").mapInArrow(_merge, "fingerprint bigint")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest doc_id among the rows with an equal text, and
    that row is ``kept``. Null texts count as empty, so they equal each other
    and empty texts. Null ids rank after all others. A row repeated under the
    same doc_id is marked like the first one; ``drop_exact_duplicates`` leaves
    one of them. An empty table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", normalised().alias("_text"))
    digests = texts.select("doc_id", F.xxhash64("_text").alias("fingerprint"),
                           F.unhex(F.sha2("_text", 256)).alias("sha")).checkpoint()
    hot = repeated_fingerprints(digests).checkpoint()
    candidates = texts.select("doc_id", "_text", F.xxhash64("_text").alias("fingerprint")).join(hot, "fingerprint", "left_semi")
    # Grouping by the text compares bytes; equal texts are merged in each task before they move.
    groups = candidates.groupBy("_text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.filter("group_size > 1").select(F.unhex(F.sha2("_text", 256)).alias("sha"), "keep_id", "group_size")
    return digests.join(groups, "sha", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of rows repeated under one doc_id, one."""
    marked = exact_duplicates(docs).checkpoint()
    own_id, own_sha, text_sha = free_names(docs, "own_id", "own_sha", "text_sha")
    named = [F.col("doc_id").alias(own_id), F.col("text_sha256").alias(own_sha)]
    dropped = marked.filter(~F.col("kept")).select(*named)
    again = marked.filter("kept and group_size > 1").groupBy("doc_id", "text_sha256").count().filter("count > 1").select(*named)
    keyed = docs.withColumn(text_sha, F.sha2(normalised(), 256))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.col(text_sha) == F.col(own_sha))
    kept = keyed.join(dropped.distinct(), same, "left_anti")
    if again.isEmpty():
        return kept.drop(text_sha)
    once = kept.join(again, same, "left_semi").dropDuplicates(["doc_id", text_sha])
    return kept.join(again, same, "left_anti").unionByName(once).drop(text_sha)


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier text, and which one stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
