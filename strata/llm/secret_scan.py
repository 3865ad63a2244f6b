"""Credentials found by known shapes and by how random a string looks.

Known shapes are assignments to names such as ``password`` or ``api_key``,
access keys with a fixed prefix, and long hexadecimal strings. Everything else
that is long and unbroken goes through a battery of tests:

1. The encoding is inferred from the characters used (hexadecimal, letters,
   base32, letters and digits, each also in one case only, or base64), which
   fixes the alphabet of a random string.
2. Three tests ask whether the string could be random over that alphabet:
   chi-squared uniformity of the characters, runs above and below the middle of
   the alphabet, and serial correlation of neighbours. Fisher's method combines
   them into one p-value; strings that are clearly not random are dropped.
3. A short word can look random by chance. So each string also gets a p-value
   under the opposite assumption, that it is written like ordinary text. It
   shrinks with every character, which makes the verdict depend on length. The
   Benjamini-Hochberg procedure over the strings of a document keeps the
   expected share of false alarms below ``fdr``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.batches import text_chunks, text_or_empty
from strata.llm.personal_data import digest_columns

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Smaller alphabets first: a long string that never uses half of its alphabet does not look random.
ENCODINGS = (DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, LOWER + "234567", UPPER + "234567",
             LOWER + DIGITS, UPPER + DIGITS, UPPER + LOWER, UPPER + LOWER + DIGITS,
             UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_")
#: Shares of letters in ordinary text in per mille, a to z; in identifiers and paths also other characters.
LETTER_SHARES = (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1)
TEXT_SHARES = {c: 0.82 * n / 1000 for c, n in zip(LOWER, LETTER_SHARES, strict=True)}
TEXT_SHARES |= {c.upper(): 0.08 * n / 1000 for c, n in zip(LOWER, LETTER_SHARES, strict=True)}
TEXT_SHARES |= dict.fromkeys(DIGITS, 0.006) | dict.fromkeys("+/-_", 0.01)


def _normal_tail(z: float) -> float:
    """Two-sided p-value of a standard normal value."""
    from math import erfc, sqrt

    return erfc(abs(z) / sqrt(2))


def randomness(text: str, alphabet: str) -> float:
    """Combined p-value that ``text`` is random over ``alphabet``: near 0 for text that is not."""
    n, k = len(text), len(alphabet)
    codes = np.array([alphabet.index(c) for c in text])
    chi = float(((np.bincount(codes, minlength=k) - n / k) ** 2).sum() * k / n)
    # Wilson and Hilferty: the cube root of a chi-squared value is nearly normal. Only an uneven alphabet counts.
    spread = 2 / (9 * (k - 1))
    z = ((chi / (k - 1)) ** (1 / 3) - 1 + spread) / spread ** 0.5
    uniform = _normal_tail(z) / 2 if z > 0 else 1 - _normal_tail(z) / 2
    high = codes >= k / 2
    up = int(high.sum())
    if 0 < up < n:
        expected = 2 * up * (n - up) / n + 1
        variance = max((expected - 1) * (expected - 2) / (n - 1), 1e-9)
        runs = _normal_tail((1 + int((high[1:] != high[:-1]).sum()) - expected) / variance ** 0.5)
    else:
        runs = 2.0 ** (1 - n)
    centred = codes - codes.mean()
    serial = _normal_tail(float(centred[1:] @ centred[:-1]) / max(float(centred @ centred), 1e-9) * n ** 0.5)
    # Fisher's method for three p-values: the tail of a chi-squared value with six degrees of freedom.
    x = -sum(np.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return float(np.exp(-x) * (1 + x + x * x / 2))


def text_likeness(text: str, alphabet: str) -> float:
    """Upper bound of the p-value that ``text`` is written like ordinary text rather than random.

    Words in capitals are ordinary text too, so a string without lower-case letters is judged as if it had only those.
    """
    evidence = sum(np.log(1 / len(alphabet) / TEXT_SHARES[c]) for c in (text.lower() if text.isupper() else text))
    return float(np.exp(-max(evidence, 0.0)))


def random_strings(candidates: list[str], fdr: float = 0.001, significance: float = 0.001) -> list[bool]:
    """Which candidates pass the battery, with the false discovery rate controlled over the list."""
    values = []
    for candidate in candidates:
        body = candidate.rstrip("=")
        alphabet = next((a for a in ENCODINGS if set(body) <= set(a)), None)
        plain = alphabet is None or body.isdigit() or randomness(body, alphabet) < significance
        values.append(1.0 if plain else text_likeness(body, alphabet))
    ordered = np.sort(values)
    below = np.flatnonzero(ordered <= fdr * np.arange(1, len(values) + 1) / max(len(values), 1))
    limit = ordered[below[-1]] if len(below) else -1.0
    return [v <= limit for v in values]


def _uncovered(spans: list[tuple[int, int]], known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ascending ``spans`` that overlap none of ``known`` (by start), in one pass over both."""
    out, at, reach = [], 0, 0
    for start, end in spans:
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][1])
            at += 1
        if reach <= start:
            out.append((start, end))
    return out


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; offsets count code points.

    An assignment's span covers the name and the value. A string that the
    battery finds is left out where a known shape already covers part of it.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans = _uncovered([m.span() for m in UNBROKEN.finditer(text)], sorted((c, d) for _, c, d in found))
    if spans:
        found += [("random", a, b) for (a, b), hit in zip(spans, random_strings([text[a:b] for a, b in spans]), strict=True) if hit]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * (1 + len(BASE_KINDS)) + [pa.string(), pa.string()]
    names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
    for chunk in text_chunks(batches):
        rows = [digest_columns(i, find_secrets(t), BASE_KINDS) for i, t in zip(
            chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def secrets(docs: DataFrame) -> DataFrame:
    """Counts and spans of credentials for every row of ``docs``.

    Null and empty texts have none. Each row is judged by itself, so repeated
    rows give repeated results and null ids stay null. Other columns are ignored.
    """
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(_scan, SCHEMA)


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
