import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from strata.llm.target_sample import draw_documents, draw_scores, run_hashes
from tests.llm.rows import documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONG = "y" * 70


def features(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def bucket(feature, buckets=10_000):
    return zlib.crc32(feature.encode()) % buckets


def expected(rows, target, share):
    """Scores and ranks, one document after the other."""
    s = Counter(bucket(f) for _, text, *_ in rows for f in features(text)[1])
    t = Counter(bucket(f) for _, text in target for f in features(text)[1])
    total, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in s}
    out, fit = {}, []
    for doc_id, text, *_ in rows:
        words, found = features(text)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if len(words) >= 20:
            fit.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(fit)[:int(share * len(fit))], 1):
        out[doc_id][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def made_up(n):
    rng = np.random.default_rng(4)
    words = ["alpha", "beta", "Gamma", "été", "d4", "x", "omega", "zeta-eta", LONG]
    return [(i, " ".join(rng.choice(words if i % 3 else words[:4], rng.integers(1, 60)))) for i in range(n)]


def test_run_hashes_are_checksums_of_the_joined_words():
    texts = ["One two\tthree-four", "", "z", f"a {LONG} b c {LONG}{LONG}", "é 😀x, 7", "last"]
    runs, first = run_hashes(pa.array(texts))
    for i, text in enumerate(texts):
        words, _ = features(text)
        for k in range(3):
            got = runs[k][first[i]:max(first[i + 1] - k, first[i])]
            assert got.tolist() == [zlib.crc32(" ".join(words[j:j + k + 1]).encode()) for j in range(len(words) - k)]


def test_scores_and_ranks_match_a_plain_count(spark):
    rows = made_up(400) + [(1000, None), (1001, ""), (1002, "-- \x00 --"), (1003, "alpha " * 30_000)]
    target = [(1, "alpha beta gamma"), (2, None), (3, "été été alpha"), (4, "alpha beta gamma")]
    got = draw_scores(documents(spark, rows), documents(spark, target), share=0.3)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got.collect()} == expected(rows, target, 0.3)


def test_repeated_rows_are_drawn_one_by_one(spark):
    text = "word " * 25
    docs = documents(spark, [(7, text)] * 10 + [(None, text)] * 10)
    ranks = [r["rank"] for r in draw_scores(docs, docs, share=0.25).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 20


def test_drawing_prefers_texts_like_the_target(spark):
    rows = made_up(300) + [(1000 + i, "rare topic words " * 10) for i in range(10)]
    docs = documents(spark, rows)
    drawn = draw_documents(docs, documents(spark, [(1, "rare topic words " * 3000)]), share=0.04)
    assert drawn.columns == docs.columns
    ids = [r.doc_id for r in drawn.collect()]
    assert ids and min(ids) >= 1000


def test_empty_tables_and_targets(spark):
    docs = documents(spark, made_up(30))
    assert draw_scores(docs.limit(0), docs).count() == 0
    assert draw_scores(docs, docs.limit(0)).count() == 30
