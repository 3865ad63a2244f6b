"""Token ids in files of fixed-width packed blocks.

A vocabulary of 49,408 ids needs 16 bits an id, one of 32,000 needs 15, so
every id takes exactly that many bits and the place of any id follows from its
position. The store is a folder of Parquet files written by Spark, whose commit
protocol keeps them whole when executors are lost. One row is one block:

* ``part``, ``block``: order of the blocks; documents ascend with (part, block)
* ``first``: ids of the same part in earlier blocks
* ``bits``: width of an id
* ``n_tokens``: ids in the block
* ``doc_ids``, ``doc_starts``: the documents in the block and the position of
  each one's first id
* ``payload``: the packed ids, least significant bit first

``unpack`` turns any range of positions into numpy arrays without touching the
rest, and ``read_tokens`` gives each document its place in the whole stream.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import text_chunks, text_or_empty
from strata.sources.store import shared_dir

TOKENIZER_FILE = "word_bpe_49k.json"
#: Punctuation that often ends a word.
MARKS = b".,;:!?"
BLOCKS = "part int, block int, first bigint, bits int, n_tokens bigint, doc_ids array<bigint>, doc_starts array<bigint>, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive ``bits``-wide integers, filled up to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a packed block, as unsigned 32-bit integers."""
    if stop <= start:
        return np.empty(0, np.uint32)
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", stop - start, start * bits // 8).astype(np.uint32)
    first, last = start * bits // 8, (stop * bits + 7) // 8
    spread = np.unpackbits(np.frombuffer(payload, np.uint8, last - first, first), bitorder="little")
    at = start * bits - first * 8
    spread = spread[at:at + (stop - start) * bits].reshape(-1, bits)
    return spread.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def id_bits(path: str) -> int:
    """Bits that the largest id of a tokenizer file needs."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    largest = max([*model["model"]["vocab"].values(), *(t["id"] for t in model.get("added_tokens", []))])
    return max(1, int(largest).bit_length())


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    Valid for tokenizers that drop white space and never join across it, which
    gives the same ids as encoding the whole text. About ``max_words`` words and
    parts of words are remembered; all are forgotten when there are more.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.tokenizer = _tokenizer(path)
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text."""
        # bytes.split() cuts at ASCII white space only, which the tokenizer drops as well.
        words = [text.split() for text in texts]
        known = self.known
        new = list(set().union(*words).difference(known))
        if len(known) + len(new) > self.max_words:
            known.clear()
            new = list(set().union(*words))
        known.update(zip(new, self._encode_words(new), strict=True))
        return [b"".join(map(known.__getitem__, w)) for w in words]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words.

        The tokenizer lowers letters and separates them from punctuation, so a word
        that differs from another by capitals or a final comma costs nothing more.
        """
        cores, tails = [], []
        for word in words:
            core = word.rstrip(MARKS)
            if not core[-1:].isalnum():
                core = word
            tails.append(word[len(core):])
            cores.append(core.lower() if core.isalnum() else core)
        known = self.known
        # Plain lower-case letters need no normalising or splitting, only the merges.
        merge = self.tokenizer.model.tokenize
        rest = []
        for piece in set(cores).union(tails).difference(known):
            if piece.isalpha():
                known[piece] = b"".join([token.id.to_bytes(4, "little") for token in merge(piece.decode())])
            else:
                rest.append(piece)
        for i in range(0, len(rest), 8192):
            part = rest[i:i + 8192]
            for piece, got in zip(part, self.tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False), strict=True):
                known[piece] = np.array(got.ids, "<u4").tobytes()
        return [known[core] + known[tail] for core, tail in zip(cores, tails, strict=True)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so a task starts with the words of the tasks before it."""
    return WordEncoder(path)


def _write_blocks(path: str, end_id: int, bits: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, first = TaskContext.get().partitionId(), 0, 0
        encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            starts = np.cumsum([0, *(len(x) // 4 for x in held)])
            ids = np.frombuffer(b"".join(held), "<u4")
            values = [part, block, first, bits, len(ids), doc_ids, starts[:-1], pack(ids, bits)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                ["part", "block", "first", "bits", "n_tokens", "doc_ids", "doc_starts", "payload"])

        for chunk in text_chunks(batches):
            for doc_id, ids in zip(chunk.column("doc_id").to_pylist(), encoder.encode(chunk.column("text").cast(pa.binary()).to_pylist()), strict=True):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= block_tokens:
                    yield close()
                    doc_ids, held, size, block, first = [], [], 0, block + 1, first + size
        if held:
            yield close()

    return run


def write_tokens(docs: DataFrame, out: str, tokenizer: str, end_id: int = 1, block_tokens: int = 262_144) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to ``out`` in ascending doc_id order.

    ``tokenizer``: a file that every executor can read. Null texts count as
    empty and give one id; null doc_ids come first; rows that share a doc_id
    keep an order fixed by their text. A document is never split over blocks.
    """
    ordered = docs.select("doc_id", text_or_empty().alias("text"), F.xxhash64("text").alias("_tie"))
    # The hash is part of the range key, so even one id that holds most rows is spread over tasks.
    ordered = ordered.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").select("doc_id", "text")
    ordered.mapInArrow(_write_blocks(tokenizer, end_id, id_bits(tokenizer), block_tokens), BLOCKS).write.parquet(out)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            starts = [*row["doc_starts"], row["n_tokens"]]
            crcs = [zlib.crc32(unpack(row["payload"], row["bits"], a, b).astype("<u4")) for a, b in zip(starts, starts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(np.array(starts[:-1]) + row["before"], pa.int64()),
                 pa.array(np.diff(starts), pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each task that wrote blocks, whatever the number of documents.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.selectExpr("part", "sum(_n) over (order by part) - _n as _before")
    return blocks.join(F.broadcast(parts), "part").select(
        "bits", "n_tokens", "doc_ids", "doc_starts", "payload", (F.col("_before") + F.col("first")).alias("before")).mapInArrow(
        _read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_store_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token store in the shared folder and list what it holds."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    out = f"{shared_dir(spark)}/token-store/{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), out, f"{folder}/{TOKENIZER_FILE}")
    return read_tokens(spark, out)
