"""Phrases of two to four words that occur together more often than their parts suggest.

Every language is mined by itself. A phrase can only be frequent if the two
phrases one word shorter that it consists of are frequent:

1. Tasks count words, Spark sums the counts, and frequent words get numbers.
   The texts are stored once more as runs of those numbers.
2. For each longer length, the frequent phrases so far are packed into
   double-array tries of bounded size and broadcast. Numpy walks all positions
   of a batch through a trie at once, one level after the other. Where it
   accepts at a position and at the next one, both parts of a longer phrase are
   frequent: only these are counted, per task and then over all tasks.
3. The score of a phrase compares its frequency with those of its parts.
   Phrases that nearly always belong to a longer one are left out.

The longer phrases that pass step 2 are too many to be broadcast themselves:
most of them turn out to be rare.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import text_chunks, text_or_empty
from strata.llm.phrase_trie import PhraseTrie
from strata.operators.ranking import global_row_number
from strata.sources.store import ensure_checkpoint_dir

#: Marks the end of a piece of text; no UTF-8 text contains this byte.
BREAK = b"\xff"
_FROM = bytes(range(65, 91)) + b"\t.,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(_FROM, _FROM[:26].lower() + b" " + BREAK * 10)
NO_LANGUAGE = "und"


def _plain_texts(chunk: pa.RecordBatch) -> dict[str, bytes]:
    """All texts of each language in a row: lower case, words apart by spaces, and a ``BREAK`` between pieces."""
    texts = defaultdict(list)
    for lang, text in zip(chunk.column("lang").to_pylist(), chunk.column("text").cast(pa.binary()).to_pylist(), strict=True):
        texts[lang].append(text.translate(PLAIN))
    return {lang: BREAK.join(found).replace(BREAK, b" " + BREAK + b" ") for lang, found in texts.items()}


def _count_words(max_held: int):
    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(BREAK, None)
            # The row without a word is the number of all words.
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(found) + 1), pa.string()), pa.array([None, *found], pa.binary()).cast(pa.string()),
                 pa.array([sum(found.values()), *found.values()], pa.int64())], ["lang", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for chunk in text_chunks(batches):
            for lang, text in _plain_texts(chunk).items():
                counts[lang].update(text.split())
            if sum(map(len, counts.values())) > max_held:
                yield from rows(counts)
                counts = defaultdict(Counter)
        yield from rows(counts)

    return run


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        texts = _plain_texts(chunk)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.binary()), pa.array([b""] * len(texts), pa.binary())],
            ["lang", "words", "ids"])


def _runs(ids: np.ndarray) -> np.ndarray:
    """``ids`` without words that have no neighbour, and with a single 0 before each run."""
    padded = np.concatenate([[0], ids, [0]]) > 0
    inner = padded[1:-1] & (padded[:-2] | padded[2:])
    return np.where(inner, ids, 0)[inner | np.concatenate([inner[1:], [False]])]


def _look_up(known, last: bool):
    """Fill in the numbers of the words in the broadcast table ``known`` (lang, phrase, place)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
        columns = known.value.column("lang"), known.value.column("phrase").cast(pa.binary()), known.value.column("place")
        for lang, word, place in zip(*(c.to_pylist() for c in columns), strict=True):
            numbers[lang][word] = place
        for batch in batches:
            for lang, text, before in zip(*(batch.column(c).to_pylist() for c in ("lang", "words", "ids")), strict=True):
                words = text.split()
                ids = np.fromiter(map(numbers[lang].get, words, repeat(0)), np.int32, len(words))
                if before:
                    ids = np.maximum(ids, np.frombuffer(before, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([None if last else text], pa.binary()), pa.array([(_runs(ids) if last else ids).tobytes()])],
                    ["lang", "words", "ids"])

    return run


def _parts(phrases: DataFrame, size: int) -> Iterator[tuple]:
    """(first place, table) of at most ``size`` phrases each; there is always a first part."""
    rows = phrases.count()
    for start in range(0, max(rows, 1), size):
        yield start, phrases.filter(F.col("place").between(start + 1, start + size))


def numbered_texts(texts: DataFrame, words: DataFrame, max_phrases: int) -> DataFrame:
    """The texts as runs of word numbers (``ids``: 32-bit integers, 0 between runs)."""
    context = texts.sparkSession.sparkContext
    coded = texts.mapInArrow(_prepare, "lang string, words binary, ids binary")
    parts = list(_parts(words, max_phrases))
    for i, (_, part) in enumerate(parts):
        known = context.broadcast(part.select("lang", "phrase", "place").toArrow())
        coded = coded.mapInArrow(_look_up(known, i == len(parts) - 1), "lang string, words binary, ids binary").checkpoint()
    return coded.select("ids")


def _count_longer(find: Callable[[np.ndarray], np.ndarray], length: int, whole: bool, max_held: int):
    """Count phrases one word longer than ``length``: the place of their first part, shifted by 32 bits, plus their last word.

    ``find`` gives the place of the frequent phrase at each position, or 0.
    ``whole``: it knows all of them, so it can tell whether the second part is frequent.
    """

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        phrases, state = np.unique(np.concatenate(held), return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(phrases), pa.array(np.bincount(state, minlength=len(phrases)))], ["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                words = np.frombuffer(ids, np.int32)
                if len(words) <= length:
                    continue
                found = find(words)
                next_word = words[length:].astype(np.int64)
                first, second = found[:-length], found[1:len(found) - length + 1]
                safe = (first > 0) & (next_word > 0) & ((second > 0) | (not whole))
                held.append(first[safe] << 32 | next_word[safe])
                size += len(held[-1])
                if size > max_held:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    return run


def _trie_counter(trie, start: int, length: int, whole: bool, max_held: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find(words: np.ndarray) -> np.ndarray:
            found = trie.value.find(words)
            return np.where(found >= 0, found + start + 1, 0)

        return _count_longer(find, length, whole, max_held)(batches)

    return run


def longer_phrases(coded: DataFrame, words: DataFrame, phrases: DataFrame, length: int, min_count: int, max_phrases: int,
                   max_held: int) -> DataFrame:
    """The frequent phrases of ``length`` + 1 words, given those of ``length`` (lang, phrase, words, a, place)."""
    schema = "key bigint, n bigint"
    if length == 1:
        counts = coded.mapInArrow(_count_longer(lambda ids: ids.astype(np.int64), 1, True, max_held), schema)
    else:
        parts, found = list(_parts(phrases, max_phrases)), []
        for start, part in parts:
            table = part.orderBy("place").select("words").toArrow()
            sequences = np.array(table.column("words").combine_chunks().flatten(), np.int32).reshape(-1, length)
            trie = coded.sparkSession.sparkContext.broadcast(PhraseTrie(sequences))
            found.append(coded.mapInArrow(_trie_counter(trie, start, length, len(parts) == 1, max_held), schema))
        counts = reduce(DataFrame.unionByName, found)
    frequent = counts.groupBy("key").agg(F.sum("n").alias("a")).filter(F.col("a") >= min_count).select(
        F.shiftright("key", 32).alias("place"), F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("_last"), "a")
    last = words.select(F.col("place").alias("_last"), F.col("phrase").alias("_word"))
    out = frequent.join(phrases.drop("a"), "place").join(last, "_last").select(
        "lang", F.concat_ws(" ", "phrase", "_word").alias("phrase"),
        F.concat("words", F.array(F.col("_last").cast("int"))).alias("words"), "a")
    return global_row_number(out, [F.col("words")], "place").checkpoint()


def _cut(at: Column) -> Column:
    """The two parts of ``words`` when cut after ``at`` words."""
    return F.struct(at.alias("cut"), F.slice("words", F.lit(1), at).alias("left"),
                    F.slice("words", at + 1, F.size("words") - at).alias("right"))


def scored_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score of the lowest-scoring cut to ``phrases``; ``counts`` (words, a) holds all parts."""
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), _cut)).alias("c"))
    left = counts.select(F.col("words").alias("_left"), F.col("a").alias("l"))
    right = counts.select(F.col("words").alias("_right"), F.col("a").alias("r"))
    both = cuts.join(left, F.col("c.left") == F.col("_left")).join(right, F.col("c.right") == F.col("_right"))
    score = F.expr("cast(2000000 * cast(a as decimal(25, 0)) div (cast(l as decimal(25, 0)) + r) as bigint)")
    best = both.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "c.cut", "l", "r")).alias("m"))
    return best.select("lang", "phrase", "words", "a", "m.l", "m.r", "m.score")


def mine_collocations(docs: DataFrame, min_count: int = 30, max_length: int = 4, covered: int = 80, top: int = 2000,
                      max_phrases: int = 1_000_000, max_held: int = 4_000_000) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the
    lowest score, ``n`` all words of the language. A phrase is left out if a
    longer frequent phrase holds it in ``covered`` percent of its places or more.
    ``max_phrases``: words or phrases that are broadcast at once; ``max_held``:
    those that a task counts before it passes them on.

    Null languages form one, named ``und``. Null and empty texts have no words.
    Repeated rows count as often as they occur. Empty tables and languages
    without frequent phrases give no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), text_or_empty().alias("text"))
    counted = texts.mapInArrow(_count_words(max_held), "lang string, word string, n bigint").groupBy("lang", "word").agg(
        F.sum("n").alias("a")).filter(F.col("word").isNull() | (F.col("a") >= min_count)).checkpoint()
    totals = counted.filter("word is null").select("lang", F.col("a").alias("n"))
    words = global_row_number(counted.filter("word is not null").withColumnRenamed("word", "phrase"), [F.col("lang"), F.col("phrase")], "place")
    words = words.withColumn("words", F.array(F.col("place").cast("int"))).checkpoint()
    coded = numbered_texts(texts, words, max_phrases)
    levels = [words]
    for length in range(1, max_length):
        levels.append(longer_phrases(coded, words, levels[-1], length, min_count, max_phrases, max_held))
    counts = reduce(DataFrame.unionByName, [level.select("words", "a") for level in levels])
    phrases = reduce(DataFrame.unionByName, [level.drop("place") for level in levels[1:]])
    # Every shorter phrase inside a longer one, with the count of the most frequent such phrase.
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.slice("words", i, k))))
    holders = phrases.filter(F.size("words") > 2).select(F.explode(inner).alias("words"), "a").groupBy("words").agg(F.max("a").alias("_holder"))
    free = phrases.join(holders, "words", "left").filter(
        F.col("_holder").isNull() | (100 * F.col("_holder") < covered * F.col("a"))).drop("_holder")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    best = scored_phrases(free, counts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most strongly bound phrases of each language in all documents."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
