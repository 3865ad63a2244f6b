"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language
a sample of labelled texts becomes a zstandard raw-content dictionary; a text
is compressed with every dictionary, and the smallest result names its language.

Texts are reduced to lower-case letters and single spaces first, so capitals,
numbers and markup do not count. They are compressed in blocks of a few
kilobytes: otherwise a long text would soon find its matches in itself and not
in the dictionary. Where two languages come out nearly equal, the text is
compressed again with several further dictionaries of each and a slower method,
and the sums decide. What is still close is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import text_chunks

OTHER = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
SCHEMA = "doc_id bigint, held_out boolean, lang_pred string, score double, rejected boolean"
DICTIONARY_BYTES = 100_000
#: Dictionaries per language: one for every text and the rest for close calls.
DICTIONARIES = 7


def letters(text: str) -> bytes:
    """Lower-case letters, with one space for everything between them; empty without a letter."""
    kept = OTHER.sub(" ", text.lower())
    return f" {kept.strip()} ".encode() if any(map(str.isalpha, kept)) else b""


def held_out() -> Column:
    """A fifth of the documents, by the checksum of their id, that are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_samples(docs: DataFrame, max_bytes: int = DICTIONARY_BYTES * DICTIONARIES, longest: int = 50_000) -> dict[str, bytes]:
    """Up to ``max_bytes`` of letters per language, the most frequent language first.

    The sample is taken by a hash of the doc_id, at a rate that brings about twice
    the wanted amount to the driver, from labelled documents that are not held out.
    Of a longer text, the ``longest`` characters in its middle count.
    """
    start = F.greatest(F.floor((F.length("text") - longest) / 2), F.lit(0)).cast("int") + 1
    known = docs.filter(F.col("lang").isNotNull() & ~held_out()).select(
        "doc_id", "lang", F.substr("text", start, F.lit(longest)).alias("text"))
    totals = known.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).filter("n > 0").orderBy(F.desc("n"), "lang").collect()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(False)
    for row in totals:
        wanted = wanted | ((F.col("lang") == row.lang) & (place < 2 * max_bytes / row.n))
    texts: dict[str, list[bytes]] = {row.lang: [] for row in totals}
    for row in known.filter(wanted).select("lang", "text", place.alias("place")).sort("place", "text").toLocalIterator():
        texts[row.lang].append(letters(row.text))
    joined = {lang: b"".join(parts)[:max_bytes] for lang, parts in texts.items()}
    return {lang: sample for lang, sample in joined.items() if sample}


class CompressionClassifier:
    """Compares how well a text compresses with dictionaries of several languages."""

    def __init__(self, samples: dict[str, bytes], block: int = 4096, close: float = 0.02):
        self.block, self.close = block, close
        self.quick = {lang: [self._compressor(s[:DICTIONARY_BYTES], 6)] for lang, s in samples.items()}
        self.slow = {lang: [self._compressor(s[i:i + DICTIONARY_BYTES], 12) for i in self._starts(s)] for lang, s in samples.items()}

    @staticmethod
    def _starts(sample: bytes) -> list[int]:
        """Starts of the further dictionaries; a short sample is used several times at other offsets."""
        room = max(len(sample) - DICTIONARY_BYTES, 0)
        return [room * i // (DICTIONARIES - 2) for i in range(DICTIONARIES - 1)]

    @staticmethod
    def _compressor(sample: bytes, level: int) -> zstandard.ZstdCompressor:
        content = zstandard.ZstdCompressionDict(sample.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False)

    def _ranked(self, text: bytes, compressors: dict[str, list[zstandard.ZstdCompressor]]) -> list[tuple[int, str]]:
        blocks = [text[i:i + self.block] for i in range(0, len(text), self.block)]
        sizes = [(sum(len(c.compress(b)) for c in own for b in blocks), lang) for lang, own in compressors.items()]
        return sorted(sizes, key=lambda x: x[0])  # stable: of equal sizes, the more frequent language

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and by which share it compresses better than the next."""
        body = letters(text or "")
        if not body or not self.quick:
            return UNKNOWN, 0.0
        ranked = self._ranked(body, self.quick)
        if len(ranked) > 1 and ranked[1][0] - ranked[0][0] <= self.close * ranked[1][0] + 2:
            ranked = self._ranked(body, self.slow)
        return ranked[0][1], 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0


@lru_cache(maxsize=1)
def _classifier(samples: tuple[tuple[str, bytes], ...]) -> CompressionClassifier:
    return CompressionClassifier(dict(samples))


def identify_languages(docs: DataFrame, min_margin: float = 0.005) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred, score, rejected.

    Learns from ``text`` and ``lang`` of the documents that are not held out and
    predicts all of them from their whole text alone. ``rejected``: the margin
    is below ``min_margin``. Null texts and texts without a letter are ``und``
    with score 0, and so is everything if no text has a language. A null doc_id
    is neither learned from nor held out. Other columns are ignored.
    """
    samples = tuple(language_samples(docs).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _classifier(samples)
        for chunk in text_chunks(batches):
            found = [model.classify(t) for t in chunk.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), chunk.column("held_out"), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64()), pa.array([s < min_margin for _, s in found], pa.bool_())],
                ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text").mapInArrow(run, SCHEMA)


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
