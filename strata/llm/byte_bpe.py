"""Byte-level BPE encoding and decoding in linear time.

The vocabulary is a rank file: every byte sequence has a rank, and encoding
merges the neighbouring pair with the lowest rank until none is left. Instead
of merging, the encoder walks each piece from left to right:

* An Aho-Corasick automaton over the vocabulary, with bytes mapped to Latin-1
  characters, gives the longest token that starts at a position.
* A token may follow another only if merging the bytes of both gives back the
  same two tokens. A sequence whose neighbours are all compatible is exactly
  the one that merging yields, so checking neighbours is enough.
* If the longest token is not compatible, the next shorter one is tried, then
  the walk backs up; positions known to lead nowhere are not tried twice.

Compatibility of token pairs is remembered, and so are whole pieces, since
words repeat. Both memories are bounded.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from strata.llm.batches import text_chunks, text_or_empty

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How text is cut into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOUBLE_SPACE = re.compile(r"\s\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64-coded byte sequence and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


class BytePairCodec:
    """Encodes and decodes text by the ranks of a vocabulary that holds every single byte.

    Tokens are handled by their ids. ``max_known`` bounds each of the memories;
    one that is full starts again.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, max_known: int = 250_000):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.max_known = max_known
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # A token that its own bytes do not merge into can only be a whole piece.
        usable = {token: rank for token, rank in ranks.items() if len(self.merge(token)) == 1}
        self.shorter = [next((usable[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in usable), -1) for t in self.tokens]
        self.automaton = ahocorasick.Automaton()
        for token, rank in usable.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.lengths = [len(t) for t in self.tokens]
        self.known_words: dict[str, bytes] = {}
        self.known_pieces: dict[str, list[int]] = {}
        self.known_pairs: dict[int, bool] = {}
        # For decoding: all tokens in one buffer.
        self.buffer = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.widths = np.array(self.lengths)
        self.places = np.cumsum(self.widths) - self.widths

    def merge(self, piece: bytes) -> list[bytes]:
        """Merge the lowest-ranked neighbours, the leftmost first, until none are in the vocabulary.

        Used on one or two tokens at a time, to decide which tokens can stand side by side.
        """
        rank, none = self.ranks.get, self.size
        cuts = list(range(len(piece) + 1))
        costs = [rank(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while costs and (lowest := min(costs)) < none:
            i = costs.index(lowest)
            del cuts[i + 1], costs[i]
            if i:
                costs[i - 1] = rank(piece[cuts[i - 1]:cuts[i + 1]], none)
            if i < len(costs):
                costs[i] = rank(piece[cuts[i]:cuts[i + 2]], none)
        return [piece[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens."""
        known = self.known_pairs.get(left * self.size + right)
        if known is None:
            if len(self.known_pairs) >= self.max_known * 4:
                self.known_pairs.clear()
            a, b = self.tokens[left], self.tokens[right]
            known = self.known_pairs[left * self.size + right] = a + b not in self.ranks and self.merge(a + b) == [a, b]
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece, as merging would give them."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        # The automaton holds reversed tokens: a match that ends in the reversed piece starts in
        # the piece. It reports the longest first, which is the one that the dictionary keeps.
        last = len(piece) - 1
        longest = dict(reversed(list(self.automaton.iter(piece[::-1].decode("latin-1")))))
        path: list[int] = []
        dead: set[tuple[int, int]] = set()
        at, token = 0, longest[last]
        while True:
            while token >= 0 and (path and not self.compatible(path[-1], token) or dead and (at, token) in dead):
                token = self.shorter[token]
            if token < 0:
                # What can follow depends only on the last token, so a failed (place, token) stays failed.
                token = path.pop()
                at -= self.lengths[token]
                dead.add((at, token))
                continue
            path.append(token)
            at += self.lengths[token]
            if at > last:
                return path
            token = longest[last - at]

    def _ids(self, text: str) -> list[int]:
        known = self.known_pieces
        ids: list[int] = []
        for piece in self.split(text):
            got = known.get(piece)
            if got is None:
                if len(known) >= self.max_known:
                    known.clear()
                got = known[piece] = self.encode_piece(piece.encode())
            ids += got
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        A space between two characters that are not white space always begins a
        piece. Texts without repeated white space are therefore handled word by
        word, and each word with its leading space is remembered.
        """
        if DOUBLE_SPACE.search(text):
            return np.array(self._ids(text), "<u4").tobytes()
        first, *words = text.split(" ")
        known = self.known_words
        new = list(set(words).difference(known))
        if len(known) + len(new) > self.max_known:
            known.clear()
            new = list(set(words))
        ids = [self._ids(" " + word) for word in new]
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [4 * n for n in accumulate(map(len, ids))]
        known.update(zip(new, map(flat.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        return np.array(self._ids(first), "<u4").tobytes() + b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes, step: int = 100_000) -> bytes:
        """The bytes that ``encode`` was given, from its result."""
        tokens, out = np.frombuffer(ids, "<u4"), []
        for i in range(0, len(tokens), step):
            part = tokens[i:i + step]
            widths = self.widths[part]
            ends = np.cumsum(widths)
            out.append(self.buffer[np.repeat(self.places[part] - ends + widths, widths) + np.arange(ends[-1])].tobytes())
        return b"".join(out)


@lru_cache(maxsize=1)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(path))


def encode_texts(docs: DataFrame, ranks: str, keep_ids: bool = False) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded bytes); with ``keep_ids``
    also ``ids`` (binary). ``ranks``: a rank file that every executor can read.
    Null texts count as empty and have no ids. Rows are independent, so repeated
    rows and null doc_ids pass through. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for chunk in text_chunks(batches):
            ids = [own.encode(t) for t in chunk.column("text").to_pylist()]
            columns = [chunk.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                       pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                       pa.array([hashlib.sha256(own.decode(x)).hexdigest() for x in ids], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, schema)


def byte_bpe_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/{RANKS_FILE}")
