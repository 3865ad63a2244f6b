import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm.collocations import mine_collocations
from strata.llm.phrase_trie import PhraseTrie
from tests.llm.rows import documents


def mined(rows, min_count, top=2000):
    """The same result, phrase by phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, _, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i:i + k]] = max(held[p[i:i + k]], a)
        ranked = []
        for p, a in found.items():
            if 100 * held[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up():
    rng = np.random.default_rng(2)
    words = np.array(["the", "New", "york", "times", "été", "a b", "x", "\x00", "of"])
    odds = np.array([8, 3, 3, 2, 1, 1, 2, 1, 4]) / 25
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words, rng.integers(0, 60), p=odds)).replace("x", "new york times today")
        text = re.sub("of", lambda m: rng.choice(["of", "of.", "of\n", "of\t", "  of ;", " "]), text)
        rows.append((i, text, None, [None, "en", "en", "de"][i % 4]))
    return rows + [(1000, None, None, "en"), (1001, "", None, "fr"), (1002, "w " * 50_000, None, "en")]


def test_phrases_match_a_plain_count(spark):
    rows = made_up()
    got = mine_collocations(documents(spark, rows), min_count=10)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == mined(rows, 10)


def test_small_parts_and_memory_change_nothing(spark):
    rows = made_up()[:200]
    got = mine_collocations(documents(spark, rows), min_count=6, top=25, max_phrases=7, max_held=100)
    assert sorted(map(tuple, got.collect())) == mined(rows, 6, top=25)


def test_without_phrases(spark):
    docs = documents(spark, [(1, "one two three"), (2, None)])
    assert mine_collocations(docs).count() == mine_collocations(docs.limit(0)).count() == 0


def test_trie_finds_exactly_its_phrases():
    rng = np.random.default_rng(3)
    popular = rng.zipf(1.3, 60_000) % 5000 + 1
    phrases = np.unique(np.stack([popular[:20_000], popular[20_000:40_000], rng.integers(1, 3_000_000, 20_000)], 1), axis=0).astype(np.int32)
    trie = PhraseTrie(phrases)
    text = np.concatenate([phrases[rng.permutation(len(phrases))[:5000]].ravel(), popular, [0, 7, 0]]).astype(np.int32)
    places = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    words = text.tolist()
    assert trie.find(text).tolist() == [places.get(tuple(words[i:i + 3]), -1) for i in range(len(words))]
    assert PhraseTrie(np.empty((0, 2), np.int32)).find(text).max() == -1
