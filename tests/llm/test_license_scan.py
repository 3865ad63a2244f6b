import random
import re

import numpy as np

from strata.llm.license_rules import license_rules
from strata.llm.license_scan import PHRASES, find_places, license_places, licenses_job, outermost
from tests.llm.rows import documents

#: Notices as they stand in source files and on web pages, and what they should give.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
    "either version 2.1 of the GNU Lesser General Public License": {"lgpl"},
    "GNU Lesser General Public License v2.1 or later": {"lgpl-2-1"},
    "SPDX-License-Identifier: Apache-2.0": {"apache-2"},
    "SPDX-License-Identifier: GPL-2.0-only": {"gpl-2"},
    "http://www.apache.org/licenses/LICENSE-2.0": {"apache-2"},
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": {"cc-by-nc-sa"},
    "Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
    "CC-BY-NC-ND": {"cc-by-nc-nd", "cc-by-nc"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy": {"mit"},
    "released under GPLv3": {"gpl-3"},
    "the 3-clause BSD license": {"bsd-3"},
    "Mozilla Public License 2.0": {"mpl-2"},
    "ich fahre mit dem Bus": set(),
    "licensed driver of the apache helicopter": set(),
}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def fixed_places(text):
    own = words(text)
    return sorted((label, i) for phrase, label in PHRASES for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split())


def test_notices(spark):
    rows = list(enumerate(NOTICES))
    got = {r.doc_id: {p.label for p in r.places} for r in license_places(documents(spark, rows)).collect()}
    assert {text: got[i] for i, text in rows} == NOTICES


def test_fixed_phrases_match_a_search_word_by_word(spark):
    rng = random.Random(6)
    parts = "under the mit license apache License version 2 cc BY nc 4.0 é x-y , \n .".split(" ")
    rows = [(i, " ".join(rng.choices(parts, k=rng.randrange(80)))) for i in range(300)]
    rows += [(i + 300, " - ".join(rng.choices([p for p, _ in PHRASES] + ["the"], k=9))) for i in range(50)]
    rows += [(900, None), (901, ""), (902, "cc by nc " * 20_000), (None, "CC/BY/NC"), (903, "cc\0by\tnc")]
    got = {r.doc_id: r for r in license_places(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        assert got[doc_id].n_words == len(words(text))
        assert sorted((p.label, p.first) for p in got[doc_id].places if p.fixed) == fixed_places(text), text


def test_keywords_never_hide_a_match():
    rules = dict(enumerate(license_rules()))
    assert len(rules) > 200
    for text in NOTICES:
        own = [w.encode() for w in words(text)]
        gated = {i: r for i, r in rules.items() if any(k.encode() in own for k in r.keywords)}
        assert find_places(own, gated) == find_places(own, rules)


def test_suppression_matches_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(50):
        starts = rng.integers(0, 30, 40)
        ends, priorities = starts + rng.integers(1, 12, 40), rng.integers(1, 4, 40)
        held = [any(starts[j] <= starts[i] and ends[i] <= ends[j] and (
            priorities[j] > priorities[i] or (priorities[j] == priorities[i] and (ends[j] - starts[j], i) > (ends[i] - starts[i], j)))
            for j in range(40) if j != i) for i in range(40)]
        assert (~np.array(held) == outermost(starts, ends, priorities)).all()


def test_license_columns(spark, tmp_path):
    rows = [(1, "Under the MIT license or under the Apache License, version 2.0"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in licenses_job(spark, str(tmp_path)).collect()}
    assert got == {1: (12, 2, 0, 7, "apache-2,mit", "apache-2,mit", 1.0), 2: (0, 0, None, None, "", "", 0.0)}
    assert license_places(documents(spark, rows).limit(0)).count() == 0
