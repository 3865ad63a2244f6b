"""Finding licences that texts name, quote or put themselves under.

Texts are read as lower-case words. Ordered signature rules (see
``license_rules``) look for identifiers, notices, names and sentences of
licences:

1. Each rule has keywords. Numpy compares all words of a batch with all keywords
   at once; most texts have none and are done.
2. Only rules whose keyword occurs in a text search it.
3. A match inside another one of higher priority, or inside a longer one of the
   same priority, is suppressed: ``gnu general public license version 3`` does
   not count as a mention of the licence without a version as well.

Fixed phrases can be given that always count, whatever else is found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import lower_bytes, run_edges, text_chunks, text_or_empty, word_edges
from strata.llm.license_rules import Rule, license_rules

#: Phrases that always count, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: Bytes of words after lower-casing: digits, letters and everything beyond ASCII.
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
PLACES = "array<struct<label: string, first: bigint, last: bigint, certainty: double, fixed: boolean>>"


def _code(word: bytes) -> int:
    return int.from_bytes(word[:8], "little")


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first eight bytes of each word as one number."""
    codes = np.zeros(len(starts), np.uint64)
    open_words = np.arange(len(starts))
    for i in range(8):
        open_words = open_words[ends[open_words] - starts[open_words] > i]
        codes[open_words] |= data[starts[open_words] + i].astype(np.uint64) << np.uint64(8 * i)
    return codes


@lru_cache(maxsize=4)
def _rules_by_code(phrases: tuple[tuple[str, str], ...]) -> dict[int, list[tuple[int, Rule]]]:
    """Rules under each of their keywords, numbered in order; fixed phrases have priority 0 and overlap freely."""
    fixed = [Rule(label, 0, 1.0, (max(phrase.split(), key=len),), re.compile(f"(?<= )(?=({re.escape(phrase)}) )".encode()))
             for phrase, label in phrases]
    out = defaultdict(list)
    for i, rule in enumerate([*fixed, *license_rules()]):
        for word in rule.keywords:
            out[_code(word.encode())].append((i, rule))
    return out


def outermost(starts: np.ndarray, ends: np.ndarray, priorities: np.ndarray) -> np.ndarray:
    """Which intervals stay when those inside one of higher priority, or inside a longer or earlier one of the same, go."""
    keep = np.zeros(len(starts), bool)
    kept = np.empty(0, int)
    for priority in np.unique(priorities)[::-1]:
        own = np.flatnonzero(priorities == priority)
        if len(kept):
            # The furthest end of all kept intervals that start no later.
            order = kept[np.argsort(starts[kept], kind="stable")]
            reach = np.concatenate([[-1], np.maximum.accumulate(ends[order])])
            own = own[reach[np.searchsorted(starts[order], starts[own], side="right")] < ends[own]]
        own = own[np.lexsort((own, -ends[own], starts[own]))]
        before = np.concatenate([[-1], np.maximum.accumulate(ends[own])[:-1]]) if len(own) else own
        own = own[before < ends[own]]
        keep[own] = True
        kept = np.concatenate([kept, own])
    return keep


def find_places(words: list[bytes], rules: dict[int, Rule]) -> list[dict]:
    """Detections in a text: label, first and last word, certainty, and whether a fixed phrase was found."""
    text = b" " + b" ".join(words) + b" "
    at = np.cumsum([1, *(len(w) + 1 for w in words)])
    found = [(*m.span(m.re.groups), i) for i, rule in sorted(rules.items()) for m in rule.pattern.finditer(text)]
    if not found:
        return []
    starts, ends, which = np.array(found).T
    priorities = np.array([rules[i].priority for i in which.tolist()])
    keep = priorities == 0
    own = np.flatnonzero(~keep)
    keep[own] = outermost(starts[own], ends[own], priorities[own])
    first, last = np.searchsorted(at, starts[keep]), np.searchsorted(at, ends[keep]) - 1
    return [{"label": rules[i].label, "first": a, "last": b, "certainty": rules[i].certainty, "fixed": rules[i].priority == 0}
            for i, a, b in zip(which[keep].tolist(), first.tolist(), last.tolist(), strict=True)]


def _scan(phrases: tuple[tuple[str, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _rules_by_code(phrases)
        codes = np.array(sorted(rules), np.uint64)
        kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                   ("certainty", pa.float64()), ("fixed", pa.bool_())]))
        for chunk in text_chunks(batches):
            data, offsets = lower_bytes(chunk.column("text"))
            starts, ends, first = word_edges(WORD_BYTES[data], offsets)
            words = word_codes(data, starts, ends)
            hits = np.flatnonzero(np.isin(words, codes))
            texts = np.searchsorted(first, hits, side="right") - 1
            places: list[list[dict]] = [[] for _ in range(chunk.num_rows)]
            runs = run_edges(texts)
            for a, b in zip(runs, runs[1:], strict=False):
                i = int(texts[a])
                own = {n: rule for code in np.unique(words[hits[a:b]]).tolist() for n, rule in rules[code]}
                spans = zip(starts[first[i]:first[i + 1]].tolist(), ends[first[i]:first[i + 1]].tolist(), strict=True)
                places[i] = find_places([data[start:end].tobytes() for start, end in spans], own)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(places, kind)], ["doc_id", "n_words", "places"])

    return run


def license_places(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, and ``places`` with every licence found.

    A place has the label, its first and last word (from 0), a certainty from 0
    to 1, and ``fixed`` for the given ``phrases``, which are never suppressed.

    Null texts count as empty; they have no words and no places. Null doc_ids and
    repeated rows pass through. An empty table gives an empty result. Other
    columns are ignored.
    """
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        _scan(phrases), f"doc_id bigint, n_words bigint, places {PLACES}")


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: the places of the fixed phrases, all labels, and the certainty of the surest one."""
    found = license_places(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.withColumn("base", F.filter("places", lambda p: p["fixed"])).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["first"]).alias("first_word"), F.array_max(F.col("base")["first"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places")["certainty"]), F.lit(0.0)).alias("score"))
