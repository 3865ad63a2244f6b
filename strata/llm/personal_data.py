"""Personal data found by anchors and expanded to exact boundaries.

One pass of an Aho-Corasick automaton over the text reports anchors: at signs,
plus signs, digits, web schemes that may carry credentials, and cue words for
account numbers. At each anchor a small parser for that kind widens the match
to the left and right by fixed rules and checks it (octet range, Luhn and
mod-97 checksums, digit counts). Text without anchors is never looked at by
a parser, and each parser moves forward only, so the work stays linear.

Kinds: ``email``, ``ip``, ``card``, ``phone``; from cues also ``account``
(international bank account numbers) and ``login`` (user:password in a URL).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.batches import text_chunks, text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
SCHEMA = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"

DIGITS = "0123456789"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ALPHANUMERIC = frozenset(LETTERS + DIGITS)
LOCAL = frozenset(LETTERS + DIGITS + "._%+-")
# Boundaries of a number once its first digit is known.
NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])*")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}")
# Words are cut at 40 characters, so that a cue never looks far ahead.
WORD = re.compile(r"[\W_]*([^\W_]{1,40})")
LOGIN = re.compile(r"([^\s/@:]+:[^\s/@]+)@")
CUES = ("iban", "account", "konto", "compte", "cuenta")
#: An account number starts at one of so many words after its cue.
REACH = 6
#: Characters in the account numbers of each country.
ACCOUNT_SIZES = {c: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for c in countries.split()}


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def octet(digits: str) -> bool:
    """A number of at most 255; leading zeros are allowed."""
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def bank_account(number: str) -> bool:
    """The mod-97 checksum of international bank account numbers."""
    return 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def account_after(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the first valid account number that begins within a few words from ``at``.

    More groups of capitals or digits may follow a number. The country gives its
    length; for other countries the longest run of groups with a right checksum counts.
    """
    for word in islice(WORD.finditer(text, at), REACH):
        if match := ACCOUNT.match(text, word.start(1)):
            start, last = match.span()
            for end in range(last, start + 14, -1):
                if text[end - 1] == " " or text[end:end + 1] in ALPHANUMERIC:
                    continue
                number = text[start:end].replace(" ", "")
                if ACCOUNT_SIZES.get(number[:2], len(number)) == len(number) and bank_account(number):
                    return start, end
    return None


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", "@")
    automaton.add_word("+", "+")
    automaton.add_word("://", "/")
    for digit in DIGITS:
        automaton.add_word(digit, "0")
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, "#")
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything found, by start and then kind; offsets count code points.

    Spans of one kind never overlap. Spans of different kinds may: the digits
    of a phone number can also be a card number.
    """
    found: list[tuple[str, int, int]] = []
    email_from = card_from = address_from = phone_from = account_from = 0
    for at, anchor in _anchors().iter(text):
        if anchor == "0":
            if at >= card_from:
                match = NUMBER.match(text, at)
                card_from = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", at, card_from))
            if at >= address_from:
                match = ADDRESS.match(text, at)
                address_from = match.end()
                parts = match[0].split(".")
                start = at
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i:i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(octet(p) for p in four):
                        found.append(("ip", start, end))
                    start = end + 1
        elif anchor == "@":
            start = at
            while start > email_from and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                email_from = match.end()
                found.append(("email", start, email_from))
        elif anchor == "+":
            if at >= phone_from and (match := PHONE.match(text, at)):
                phone_from = match.end()
                if 10 <= sum(c in DIGITS for c in match[0]) <= 15:
                    found.append(("phone", at, phone_from))
        elif anchor == "/":
            if match := LOGIN.match(text, at + 1):
                found.append(("login", match.start(1), match.end(1)))
        elif at >= account_from and (span := account_after(text, at + 1)):
            # Further cues before the same number add nothing.
            account_from = span[1]
            found.append(("account", *span))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def digest_columns(doc_id: int | None, found: list[tuple[str, int, int]], base: tuple[str, ...]) -> tuple:
    """doc_id, a count per base kind, the SHA-256 of the base spans and all spans as text."""
    joined = ",".join(f"{k}:{a}:{b}" for k, a, b in found if k in base)
    kinds = [k for k, _, _ in found]
    return (doc_id, *(kinds.count(k) for k in base), hashlib.sha256(joined.encode()).hexdigest(),
            ",".join(f"{k}:{a}:{b}" for k, a, b in found))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * (1 + len(BASE_KINDS)) + [pa.string(), pa.string()]
    names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]
    for chunk in text_chunks(batches):
        rows = [digest_columns(i, find_personal_data(t), BASE_KINDS) for i, t in zip(
            chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data for every row of ``docs``.

    Null and empty texts have none. Each row is judged by itself, so repeated
    rows give repeated results and null ids stay null. Other columns are ignored.
    """
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(_scan, SCHEMA)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
