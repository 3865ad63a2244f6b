"""Near-duplicate documents by a chosen-path similarity join.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.75. All linked documents form a component, of which the
smallest doc_id stays. The join never lists the pairs of a group:

1. Documents with equal sets become one. Each set gets minwise tokens: for 128
   hash functions, the shingle with the smallest value.
2. Independent trees branch the sets by chosen tokens. A tree picks a few hash
   functions, on average 1 / 0.75; sets whose smallest shingle agrees fall into
   the same node. Nodes with more than ``max_node`` sets branch again by further
   tokens. A similar pair meets in most trees, so the chance to miss it shrinks
   by a constant factor with each tree.
3. In a small node every set is compared with every other by its tokens. Only
   a spanning forest of the sets that look similar leaves the node.
4. Connected forests are candidate clusters. Within a cluster the whole sets of
   shingles are compared, again keeping a spanning forest, now of true links.
   Clusters too large for one task are cut into blocks, and each pair of blocks
   is a task.
5. The components of the true links are the result.

A node that stays large at ``max_depth`` is compared in pairs of blocks as well,
so no set is ever left out because its group is large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import free_names, key_runs, lower_bytes, run_edges, text_chunks, text_or_empty, word_edges
from strata.operators.graph import component_roots
from strata.sources.store import ensure_checkpoint_dir

SHINGLE = 5
TOKENS = 128
TREES = 16
SIMILARITY = 0.75
#: Tokens that must agree for a closer look: 0.75 less almost four standard errors.
LIKELY = 0.6

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Odd multipliers, one per hash function.
SEEDS = np.random.default_rng(7).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1_000_000) -> np.ndarray:
    """Hash of the bytes from each start to each end, for words in ascending order.

    The bytes of a word are the digits of a number in base ``MULTIPLIER`` modulo
    2**64. Prefix sums over about ``step`` bytes at a time give all numbers at once.
    """
    out = np.empty(len(starts), np.uint64)
    inverse = pow(int(MULTIPLIER), -1, 1 << 64)
    i = 0
    while i < len(starts):
        j = max(int(np.searchsorted(ends, starts[i] + step, side="right")), i + 1)
        first, last = starts[i], ends[j - 1]
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum((data[first:last] + np.uint64(1)) * _powers(int(MULTIPLIER), last - first), out=sums[1:])
        number = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * _powers(inverse, last - first)[starts[i:j] - first]
        out[i:j] = mixed(number + (ends[i:j] - starts[i:j]).astype(np.uint64))
        i = j
    return out


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, one after the other, and where each text starts.

    A-Z count as lower case. Words are separated by ASCII white space. A text
    with fewer than five words has one shingle, one without words has none.
    """
    data, offsets = lower_bytes(texts)
    starts, ends, first = word_edges((data != 32) & ((data < 9) | (data > 13)), offsets)
    words = word_hashes(data, starts, ends)
    counts = np.diff(first)
    # Shingle i covers words i to i + 4 of the same text.
    shingles = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE, len(words))):
        shingles[:len(words) - k] = mixed(shingles[:len(words) - k] * MULTIPLIER + words[k:])
    doc = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first[:-1][doc]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        whole = np.full(1, counts[i], np.uint64)
        for word in words[first[i]:first[i + 1]]:
            whole = mixed(whole * MULTIPLIER + word)
        shingles[first[i]] = whole[0]
    keep = place <= np.maximum(counts - SHINGLE, 0)[doc]
    doc, shingles = doc[keep], shingles[keep]
    order = np.lexsort((shingles, doc))
    doc, shingles = doc[order], shingles[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


def set_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit key of every set; 0 for empty ones."""
    sizes = np.diff(starts)
    full = sizes > 0
    keys = np.zeros(len(sizes), np.uint64)
    if full.any():
        keys[full] = mixed(np.add.reduceat(mixed(shingles), starts[:-1][full]) + sizes[full].astype(np.uint64))
    return keys.view(np.int64)


def minwise_tokens(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every set that is not empty, the smallest value of each hash function, as a row."""
    full = np.flatnonzero(np.diff(starts))
    out = np.empty((len(full), TOKENS), np.uint32)
    for k, seed in enumerate(SEEDS if len(full) else ()):
        out[:, k] = np.minimum.reduceat(((shingles * seed) >> np.uint64(32)).astype(np.uint32), starts[full])
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        shingles, starts = shingle_sets(chunk.column("text"))
        sizes = np.diff(starts)
        rows = iter(minwise_tokens(shingles, starts))
        tokens = [next(rows).tobytes() if n else None for n in sizes]
        yield pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), chunk.column("text_key"), pa.array(sizes, pa.int64()), pa.array(set_keys(shingles, starts), mask=sizes == 0), pa.array(tokens, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_key", "tokens"])


def _branch(trees: int):
    """Put each set into the child nodes of its node; at the root, into those of every tree."""
    roots = mixed(np.arange(1, trees + 1).astype(np.uint64))
    odds = np.uint64(int(2.0 ** 64 / (SIMILARITY * TOKENS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                tokens = np.frombuffer(b"".join(part.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
                keys = part.column("set_key").to_numpy()
                given = part.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
                for root in roots if trees else [None]:
                    nodes = given if root is None else np.full(len(keys), root)
                    # Which tokens are chosen depends on the node alone, so all of its sets use the same ones.
                    draws = mixed(nodes[:, None] + SEEDS)
                    chosen = draws < odds
                    chosen[np.arange(len(keys)), draws.argmin(1)] = True
                    row, k = np.nonzero(chosen)
                    child = mixed(draws[row, k] + tokens[row, k].astype(np.uint64) * MULTIPLIER)
                    yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), pa.array(keys[row])], ["node", "set_key"])

    return run


def block_pairs(rows: DataFrame, group: str, size: str, limit: int) -> DataFrame:
    """Split groups over tasks so that any two rows of a group still meet in one of them.

    A group with a ``size`` up to ``limit`` is one task. A larger one of b blocks has b (b + 1) / 2 tasks; a row goes to the b tasks of its block.
    """
    own = F.pmod(F.xxhash64("set_key"), F.col("_blocks")).cast("int")
    paired = rows.withColumn("_blocks", F.when(
        F.col(size) <= limit, 1).otherwise(F.ceil(2 * F.col(size) / limit)).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).withColumn("_own", own)
    return paired.withColumn("task", F.when(F.col("_blocks") == 1, F.col(group)).otherwise(
        F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))).drop("_blocks", "_other", "_own")


def spanning_forest(items: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect everything linked by ``similar(i, others)``, found breadth first.

    Each item is compared once with all that are not yet connected, so there are
    fewer edges than items however many pairs are similar.
    """
    left, edges = items, []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = similar(i, left)
            edges += [(i, j) for j in left[hit]]
            queue += left[hit].tolist()
            left = left[~hit]
    return edges


def _edge_batch(keys: np.ndarray, edges: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(edges, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(keys[ends[:, 0]]), pa.array(keys[ends[:, 1]])], ["src", "dst"])


def _compare_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets of a node whose minwise tokens mostly agree; reads partitions sorted by task."""
    need = int(LIKELY * TOKENS)
    for table in key_runs(batches, "task"):
        keys = table.column("set_key").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
        edges = run_edges(table.column("task").to_numpy())
        sizes = np.diff(edges)
        # Most nodes hold two sets: compare all of those at once.
        two = edges[:-1][sizes == 2]
        hits = []
        for i in range(0, len(two), 10_000):
            part = two[i:i + 10_000]
            hits.append(part[(sketch[part] == sketch[part + 1]).sum(1) >= need])
        found = [(int(i), int(i) + 1) for i in np.concatenate(hits)] if hits else []
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            own = sketch[start:start + size]
            found += [(start + i, start + j) for i, j in spanning_forest(
                np.arange(size), lambda i, others, own=own: (own[others] == own[i]).sum(1) >= need)]
        if found:
            yield _edge_batch(keys, found)


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """True links between documents of a cluster, by their whole sets; reads partitions sorted by task."""
    for table in key_runs(batches, "task"):
        edges = run_edges(table.column("task").to_numpy())
        for start, size in zip(edges[:-1], np.diff(edges), strict=True):
            part = table.slice(int(start), int(size)).combine_chunks()
            keys = part.column("set_key").to_numpy()
            shingles, starts = shingle_sets(part.column("text").chunk(0))
            # Another text under the same doc_id is not the one that was asked for.
            asked = np.flatnonzero(set_keys(shingles, starts) == keys)
            counts = np.diff(starts)
            names, codes = np.unique(shingles, return_inverse=True)
            mark = np.zeros(len(names), bool)

            def similar(i: int, others: np.ndarray, counts=counts, codes=codes, starts=starts, mark=mark) -> np.ndarray:
                # Sets that differ too much in size cannot be similar enough.
                fit = (100 * np.minimum(counts[i], counts[others]) >= 75 * np.maximum(counts[i], counts[others]))
                near = others[fit]
                if not len(near):
                    return fit
                own = codes[starts[i]:starts[i + 1]]
                mark[own] = True
                widths = counts[near]
                ends = np.cumsum(widths)
                at = np.repeat(starts[near] - ends + widths, widths) + np.arange(ends[-1])
                shared = np.add.reduceat(mark[codes[at]].astype(np.int64), ends - widths)
                mark[own] = False
                fit[fit] = 100 * shared >= 75 * (counts[i] + widths - shared)
                return fit

            if found := spanning_forest(asked, similar):
                yield _edge_batch(keys, found)


def _by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task")


def candidate_links(sets: DataFrame, trees: int, max_node: int, max_depth: int) -> DataFrame:
    """Links (src, dst) between sets that look similar, from ``sets`` (set_key, tokens, sketch)."""
    schema = "node bigint, set_key bigint"
    level = sets.select("set_key", "tokens", F.lit(0).cast("bigint").alias("node")).mapInArrow(_branch(trees), schema)
    nodes = None
    for depth in range(max_depth + 1):
        sizes = level.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        shared = level.join(sizes, "node").checkpoint()
        large = shared.filter(F.col("size") > max_node)
        last = depth == max_depth or large.isEmpty()
        small = shared if last else shared.filter(F.col("size") <= max_node)
        nodes = small if nodes is None else nodes.unionByName(small)
        if last:
            break
        level = large.select("node", "set_key").join(sets.select("set_key", "tokens"), "set_key").mapInArrow(_branch(0), schema).distinct()
    tasks = block_pairs(nodes, "node", "size", max_node).select("task", "set_key")
    return _by_task(tasks.join(sets.select("set_key", "sketch"), "set_key")).mapInArrow(_compare_tokens, "src bigint, dst bigint")


def text_key() -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(text_or_empty())


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept. The options are those of ``judged_texts``."""
    return judged_texts(docs, **options).drop("text_key")


def judged_texts(docs: DataFrame, trees: int = TREES, max_node: int = 2000, max_depth: int = 8,
                 max_shingles: int = 2_000_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links lead to, itself included;
    that document is ``kept``. ``max_node``: sets compared in one task by tokens.
    ``max_shingles``: shingles compared in one task.

    Null texts and texts without words have no shingles and link with nothing.
    Texts of fewer than five words are linked only if all words are equal. Null
    ids rank after all others. Rows repeated under one doc_id are marked alike.
    An empty table gives an empty result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    signed = texts.withColumn("text_key", text_key()).mapInArrow(
        _signatures, "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, tokens binary").checkpoint()
    sets = signed.filter("set_key is not null").dropDuplicates(["set_key"]).select(
        "set_key", "doc_id", "text_key", "n_shingles", "tokens", _sketch("tokens").alias("sketch")).checkpoint()
    clusters = component_roots(candidate_links(sets, trees, max_node, max_depth))
    members = clusters.unionByName(clusters.select(F.col("label").alias("node"), "label").distinct())
    members = members.join(sets.select(F.col("set_key").alias("node"), "doc_id", "text_key", "n_shingles"), "node").checkpoint()
    totals = members.groupBy("label").agg(F.sum("n_shingles").alias("total"))
    members = members.join(totals, "label").select(
        "label", F.col("node").alias("set_key"), "total", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    tasks = block_pairs(members, "label", "total", max_shingles)
    # The key of the text keeps rows apart that share a doc_id.
    whole = texts.join(tasks, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))).select(
        "task", "set_key", "text")
    links = _by_task(whole).mapInArrow(_compare_sets, "src bigint, dst bigint")
    roots = component_roots(links)
    # The smallest doc_id of a component, over all documents with any of its sets.
    lowest = signed.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("_lowest"))
    placed = lowest.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", F.coalesce("label", "set_key").alias("label"), "_lowest")
    components = placed.groupBy("label").agg(F.min("_lowest").alias("component_id"))
    named = placed.join(components, "label").select("set_key", "component_id")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _sketch(tokens: str) -> Column:
    """The lowest byte of every token."""
    return F.unhex(F.regexp_replace(F.hex(tokens), "(..)......", "$1"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; each text under a repeated or null doc_id is judged by itself."""
    own_id, own_text = free_names(docs, "own_id", "own_text")
    dropped = judged_texts(docs, **options).filter(~F.col("kept")).select(
        F.col("doc_id").alias(own_id), F.col("text_key").alias(own_text)).distinct()
    same = docs["doc_id"].eqNullSafe(F.col(own_id)) & (text_key() == F.col(own_text))
    return docs.join(dropped, same, "left_anti")


def near_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which one of each stays."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
