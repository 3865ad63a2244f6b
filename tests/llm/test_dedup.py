import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from strata.llm import near_dedup
from strata.llm.exact_dedup import QuotientFilter, drop_exact_duplicates, exact_duplicates
from strata.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.rows import documents

ODD = [(1, "a  b\tc"), (2, "a b c"), (3, None), (4, ""), (5, " "), (6, "x" * 100_000), (7, "x" * 100_000 + "y"),
       (8, "a b c"), (8, "a b c"), (None, "a b c"), (None, "alone"), (9, "a b c")]


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2)
    values = np.concatenate([values, values[:700], values[:50], np.array([0, (1 << 64) - 1], np.uint64)])
    parts = [QuotientFilter.from_bytes(QuotientFilter.of(p).to_bytes()) for p in np.array_split(rng.permutation(values), 7)]
    merged, whole = QuotientFilter.merged(parts), QuotientFilter.of(values)
    assert (merged.fingerprints == whole.fingerprints).all() and (merged.counts == whole.counts).all()


def test_exact_duplicates_match_grouping_by_text(spark):
    rng = random.Random(3)
    rows = ODD + [(100 + i, rng.choice(["hot text"] * 3 + ["t%d" % rng.randrange(80)])) for i in range(400)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_duplicates(documents(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_one_row_of_each_text_stays(spark):
    docs = documents(spark, ODD)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 7, 9]
    assert drop_exact_duplicates(docs.limit(0)).count() == exact_duplicates(docs.limit(0)).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(rows):
    """Smallest linked doc_id by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[b] < label[a] and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a], changed = label[b], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def edited_copies(seed, families=12, copies=9):
    rng = random.Random(seed)
    rows = []
    for _ in range(families):
        words = [rng.choice("lorem ipsum dolor sit amet magna".split()) + str(rng.randrange(50)) for _ in range(rng.randrange(6, 160))]
        for _ in range(copies):
            words = list(words)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "new%d" % rng.randrange(10**6)
            rows.append((len(rows), " ".join(words).upper() if rng.random() < 0.2 else "\n".join(words)))
    return rows


def test_near_duplicates_match_all_pairs(spark):
    rows = edited_copies(5) + [(900, "one two"), (901, "ONE\ttwo"), (902, "two one"), (903, ""), (904, None), (905, " \n"),
                               (906, "Ä b c d e"), (907, "ä b c d e"), (908, "word " * 60_000)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == components(rows)


def test_tasks_with_few_words(spark):
    """Every text alone in its partition, from none to six words."""
    rows = [(i, " ".join("abcdef"[:i])) for i in range(7)] + [(10 + i, " ".join("ABCDEF"[:i])) for i in range(7)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id bigint, text string")
    assert docs.rdd.getNumPartitions() == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == components(rows)


def test_large_groups_are_split_without_losing_links(spark):
    rows = edited_copies(8, families=3, copies=60)
    split = near_duplicates(documents(spark, rows), max_node=16, max_depth=1, max_shingles=1500)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in split.collect()} == components(rows)


def test_near_duplicates_of_odd_tables(spark):
    text = "one two three four five six"
    rows = [(5, text), (5, text), (5, "other words under the same id"), (None, text), (7, text + " " + text), (None, None)]
    docs = documents(spark, rows)
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(5, 5, True), (5, 5, True), (5, 5, True), (None, 5, False), (7, 7, True), (None, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs).columns == docs.columns


def test_only_the_near_copy_under_a_shared_id_is_dropped(spark):
    text = "one two three four five six"
    stay = [(5, text), (5, text), (5, "other words under the same id"), (7, text + " " + text), (None, None),
            (None, "a text of its own without an id"), (8, "a text of its own under a repeated id")]
    docs = documents(spark, [*stay, (None, text), (8, text.upper())])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(stay, key=str)


def test_word_hashes_do_not_depend_on_the_slices():
    data = np.frombuffer(b"some words some words a", np.uint8)
    starts, ends = np.array([0, 5, 11, 16, 22]), np.array([4, 10, 15, 21, 23])
    whole, cut = near_dedup.word_hashes(data, starts, ends), near_dedup.word_hashes(data, starts, ends, step=3)
    assert (whole == cut).all() and len(set(whole.tolist())) == 3
