import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.llm.language_id import identify_languages
from strata.llm.quality_rules import MEASURES, judge_quality, keep_quality
from strata.llm.source_mix import mix_sources, take_mix
from strata.llm.url_filter import RULES, judge_urls
from tests.llm.rows import documents

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    """Counts of one text, word by word."""
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def labelled(spark, rng):
    """Made-up documents: clean ones, and low-quality ones with symbols behind most words."""
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(25, 60))]
        if i % 4 == 0:
            words = [w + rng.choice(["###", "", "$$"]) for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 != 0), 0))
    return rows, spark.createDataFrame(labels + [(None, 0, 0), (10**6, 0, 0), (3, None, None)], "doc_id bigint, quality int, toxic int")


def test_quality_measures_and_learned_rules(spark):
    rng = random.Random(1)
    rows, labels = labelled(spark, rng)
    line = "the same line of eight words again now"
    odd = [(1000, None), (1001, ""), (1002, f"{line}\n{line}\n\n{line} x"), (1003, "a " * 30), (1004, "é😀 <b> " * 5), (None, "z"),
           (1005, " ".join(map(str, range(9000)))), (1006, "\x0b\n\x0c"), (1007, "w " * 7 + "w")]
    docs = documents(spark, rows + odd)
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    for doc_id, text in rows + odd:
        assert tuple(got[doc_id][m] for m in MEASURES) == measures(text), doc_id
        n_words, *_, repeated = measures(text)
        assert got[doc_id].base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)
    assert [got[i].kept for i in range(600)] == [i % 4 != 0 for i in range(600)]
    kept = keep_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_quality_without_labels_or_rows(spark):
    docs = documents(spark, [(1, "word " * 5), (2, " ".join(map(str, range(40))))])
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {r.doc_id: r.kept for r in judge_quality(docs, none).collect()} == {1: False, 2: True}
    assert judge_quality(docs.limit(0), none).count() == 0


def expected_targets(sizes):
    """Targets by resharing what full sources cannot take, one step at a time."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["hot"] * 6 + ["a", "B", "é", "z", None, ""])) for i in range(900)]
    rows += [(5, None, "hot"), (None, "x y", "a"), (None, "x y", "a"), (7, "q " * 3000, "huge"), (8, "", "empty")]
    docs = documents(spark, rows)
    got = mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = expected_targets(sizes)
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size and abs(r.target - want[r.source]) < 1e-6 * (1 + r.target)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes) and len(got) == len(rows)

    copies = take_mix(docs)
    assert copies.columns == docs.columns
    words = {r.source: r.n for r in copies.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n")).collect()}
    longest = {s: max(len((t or "").split()) for _, t, o in rows if o == s) for s in sizes}
    assert all(abs(words.get(s, 0) - want[s]) <= longest[s] / 2 + 1 for s in sizes)
    assert mix_sources(docs.limit(0)).count() == take_mix(docs.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    rng = random.Random(2)
    rows = [(None, None), (1, "no scheme"), (2, "HTTP://Www.Example.ORG/es/1?x=/"), (3, "http://example.org"), (4, "http://a.b.org#/"),
            (5, "x://notexample.org/es/"), (6, "http://h.com/de/5"), (7, "http://h.com/fr/5"), (8, "http://h.com/dex"), (9, "http://example.org/en/12"),
            (10, "a://b://c.com/de/"), (10, "a://b://c.com/de/"), (11, "http://com/fr/\n"), (12, "http://É.org/")]
    rows += [(100 + i, f"http://s{i % 9}.com/{rng.choice(['de', 'fr', 'fr'])}/{i}") for i in range(900)]
    rows += [(2000 + i, f"http://t{i % 3}.net/{'de' if i % 2 else 'fr'}/{i}") for i in range(60)]
    pages = spark.createDataFrame([(i, u, "html", "x") for i, u in rows], "page_id bigint, url string, html string, template string")
    got = judge_urls(pages).collect()
    assert len(got) == len(rows)
    by_id = {r.page_id: r for r in got}
    rules = {1: None, 2: "example.org/es/", 3: None, 4: None, 5: "org/", 6: "com/de/", 7: "com/fr/", 8: None, 9: "example.org/en/1", 10: None, 11: "com/fr/", 12: "org/"}
    assert {i: by_id[i].rule for i in rules} == rules
    assert (by_id[2].host, by_id[2].path) == ("www.example.org", "/es/1") and (by_id[None].host, by_id[None].path) == ("", "")
    assert (by_id[10].host, by_id[10].path) == ("b:", "//c.com/de/")
    assert all(by_id[2000 + i].verdict == ("block" if i % 2 else "allow") for i in range(60))
    assert judge_urls(pages.limit(0)).count() == 0


def test_sections_of_small_and_huge_hosts_keep_their_verdict(spark):
    urls = [f"http://s{i % 5}.com/{'de' if i % 3 else 'fr'}/{i}" for i in range(600)]
    small = [f"http://t{i // 2}.net/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)]
    # A host with 40 sections of 50 URLs each and as many titles that occur once.
    huge = [f"http://huge.net/section{i % 40}/{i}" for i in range(2000)] + [f"http://huge.net/title{i}" for i in range(2000)]
    pages = spark.createDataFrame(list(enumerate(urls + small + huge)), "page_id bigint, url string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert all(got[600 + i].verdict == ("block" if i % 2 else "allow") for i in range(60))
    assert all(got[660 + i].template == (f"/section{i % 40}/*" if i < 2000 else "/*") for i in range(4000))


def test_sections_deep_in_a_path_have_verdicts_of_their_own(spark):
    rules = (("com/a/b/c/d/casino/", "block"), ("com/a/b/c/d/", "allow"))
    urls = [f"http://s{i % 5}.com/a/b/c/d/{'casino' if i % 2 else 'news'}/{i}/x" for i in range(400)]
    urls += [f"http://t{i % 3}.net/a/b/c/d/{'casino' if i % 2 else 'news'}/{i}/x" for i in range(60)] + ["http://u.net/" + "z/" * 300]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert all(got[400 + i].verdict == ("block" if i % 2 else "allow") for i in range(60))
    assert got[401].template.startswith("/a/b/c/d/casino/")


def test_rules_match_a_search_of_all_rules(spark):
    rng = random.Random(4)

    def url():
        scheme = rng.choice(["http://", "HTTPS://", "", "://", "x://y://"])
        host = ".".join(rng.choices(["www", "example", "Example", "org", "com", "xorg"], k=rng.randrange(4)))
        return scheme + host + rng.choice(["", "/", "?", "#"]) + "/".join(rng.choices(["de", "fr", "es", "en", "1", "12", "?q", "DE"], k=rng.randrange(4))) + rng.choice(["", "/"])

    def parts(text):
        if text is None or "://" not in text:
            return "", ""
        rest = text.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        return host.lower(), re.split("[?#]", rest[len(host):])[0]

    urls = [url() for _ in range(1500)] + [None]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect()}
    for i, text in enumerate(urls):
        host, path = parts(text)
        fits = []
        for rule, verdict in RULES:
            wanted, start = rule.split("/", 1)
            if ("." + host).endswith("." + wanted) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, max(fits)[1] if fits else None), text
        assert not fits or got[i].verdict == max(fits)[2]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "ru", "sen"], "bb": ["sch", "ung", "ver", "ein", "ö"], "cc": ["eau", "tion", "é", "ou", "ment"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(3, 80))), "s", lang)
            for i in range(400) for lang in [rng.choice(list(syllables))]]
    odd = [(1000, None, "s", "aa"), (1001, "12 ² !", "s", None), (1002, "KATOMI\t" * 20_000, "s", None), (None, "vereinung", "s", "bb")]
    docs = documents(spark, rows + odd)
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    held = [i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i].held_out == (i in held) for i, *_ in rows)
    assert sum(got[i].lang_pred == rows[i][3] for i in held) >= 0.95 * len(held)
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).filter("lang_pred != 'und'").count() == 0
    assert identify_languages(docs.limit(0)).count() == 0


def test_languages_known_only_from_long_texts(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "to", "mi", "ru", "sen"], "bb": ["sch", "ung", "ver", "ein", "ö"]}
    words = {"aa": 40, "bb": 12_000}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(words[lang])), "s", lang)
            for i in range(40) for lang in ["aa" if i % 2 else "bb"]]
    assert all(len(text) > 50_000 for _, text, _, lang in rows if lang == "bb")
    got = {r.doc_id: r.lang_pred for r in identify_languages(documents(spark, rows)).collect()}
    assert got == {i: lang for i, _, _, lang in rows}
