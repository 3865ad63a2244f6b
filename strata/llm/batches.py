"""Helpers for Arrow-batched tasks: bounded chunks of text and runs of equal keys.

Spark partitions and shuffles the rows; these helpers only keep what one task
holds at a time small. ``text_chunks`` cuts incoming batches so that vectorised
work sees a few megabytes of text at once, however long the documents are.
``key_runs`` turns a partition sorted by a key into one table per key without
a separate call per group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words, as a Java and Python character class.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def free_names(table: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores in front until ``table`` has no such column."""
    taken = {c.lower() for c in table.columns}
    free = []
    for name in names:
        while name in taken:
            name = "_" + name
        free.append(name)
    return free


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``max_bytes`` of text each; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        offsets = string_offsets(texts)
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def string_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of each text in the array's data buffer, one more than there are texts."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def string_bytes(texts: pa.Array) -> np.ndarray:
    """The array's whole UTF-8 data buffer, which ``string_offsets`` points into."""
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def lower_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, A-Z as lower case, and where each text starts, with the end of the last."""
    offsets = string_offsets(texts)
    data = string_bytes(texts)[offsets[0]:offsets[-1]]
    return np.where((data >= 65) & (data <= 90), data + 32, data), offsets - offsets[0]


def word_edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each text, with the number of all words.

    ``inside`` tells which bytes belong to words. A word never reaches over the start of a text.
    """
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    padded = np.concatenate([[False], inside, [False]])
    starts = np.flatnonzero(inside & (~padded[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (~padded[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def key_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole runs of equal ``key`` from a partition sorted by it.

    Each table holds one or more complete keys, in order; a key that spans
    several batches is put together first.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, int(cuts[-1]))])
            held = [batch.slice(int(cuts[-1]))]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def run_edges(keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal keys, then the length of the array."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
