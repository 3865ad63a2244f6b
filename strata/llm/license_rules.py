"""Signature rules for licences, built from names, versions and the ways in which texts refer to them.

Rules read lower-case words with one space between them: ``CC BY-NC 4.0`` is
``cc by nc 4 0``.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    #: A higher priority suppresses what it contains.
    priority: int
    certainty: float
    #: One of these words occurs in every match.
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]


#: Label: words that give it away, and its name.
NAMES = {
    "mit": ("mit", "mit licen[cs]e"),
    "isc": ("isc", "isc licen[cs]e"),
    "x11": ("x11", "x11 licen[cs]e"),
    "zlib": ("zlib", "zlib(?: libpng)? licen[cs]e"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    "bsd-2": ("bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[cs]e)?"),
    "bsd-3": ("bsd", "(?:bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd)(?: licen[cs]e)?"),
    "bsd-4": ("bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?"),
    "bsd": ("bsd", "bsd(?: style)? licen[cs]e"),
    "postgresql": ("postgresql", "postgresql licen[cs]e"),
    "openssl": ("openssl", "openssl licen[cs]e"),
    "ms-pl": ("microsoft", "microsoft public licen[cs]e"),
    "ms-rl": ("microsoft", "microsoft reciprocal licen[cs]e"),
    "public-domain": ("domain", "(?:dedicated to|released into|placed in|in) the public domain"),
    "all-rights-reserved": ("reserved", "all rights reserved"),
}
#: Label without version: words that give it away, its name, and its versions; a final 0 may be left out.
FAMILIES = {
    "apache": ("apache", "apache(?: software)? licen[cs]e", ("1", "1 1", "2")),
    "gpl": ("gnu", "gnu (?:general public licen[cs]e|gpl)", ("1", "2", "3")),
    "lgpl": ("gnu", "gnu (?:(?:lesser|library) general public licen[cs]e|lgpl)", ("2", "2 1", "3")),
    "agpl": ("gnu", "gnu (?:affero general public licen[cs]e|agpl)", ("1", "3")),
    "gfdl": ("gnu", "gnu free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    "mpl": ("mozilla", "mozilla public licen[cs]e", ("1", "1 1", "2")),
    "epl": ("eclipse", "eclipse public licen[cs]e", ("1", "2")),
    "cddl": ("distribution", "common development and distribution licen[cs]e", ("1", "1 1")),
    "eupl": ("european", "european union public licen[cs]e", ("1", "1 1", "1 2")),
    "cpl": ("common", "common public licen[cs]e", ("1",)),
    "artistic": ("artistic", "artistic licen[cs]e", ("1", "2")),
    "bsl": ("boost", "boost software licen[cs]e", ("1",)),
    "ofl": ("sil", "sil open font licen[cs]e", ("1", "1 1")),
    "psf": ("python", "python software foundation licen[cs]e", ("2",)),
    "php": ("php", "php licen[cs]e", ("3", "3 01")),
    "odbl": ("database", "open database licen[cs]e", ("1",)),
    "odc-by": ("commons", "open data commons attribution licen[cs]e", ("1",)),
}
#: Abbreviations that are used without the full name.
SHORT = ("gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "cddl", "eupl", "odbl")
#: Creative Commons terms in the order in which they are written.
CREATIVE = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
SPELLED = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?", "nc": "non ?commercial"}
#: Sentences from the licences themselves, with a word of each.
TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", "hereby"),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": ("isc", "hereby"),
    "redistribution and use in source and binary forms with or without modification are permitted": ("bsd", "redistribution"),
    "this is free and unencumbered software released into the public domain": ("unlicense", "unencumbered"),
    "everyone is permitted to copy and distribute verbatim copies of this license document": ("gpl", "verbatim"),
    "boost software license version 1 0 august 17th 2003": ("bsl-1", "boost"),
    "this source code form is subject to the terms of the mozilla public license": ("mpl", "mozilla"),
    "do what the fuck you want to public license": ("wtfpl", "license"),
    "the person who associated a work with this deed has dedicated the work to the public domain": ("cc0", "deed"),
}
NOTICE = ("(?:licen[cs]ed|released|distributed|published|available|provided|covered|governed|redistribute it and or modify it)"
          " (?:under|by)(?: the)?(?: terms of)?(?: the)? ")
LATER = "(?: or(?: at your option)?(?: any)? later(?: version)?| only)?"


def _rule(label: str, priority: int, certainty: float, keywords: tuple[str, ...], pattern: str) -> Rule:
    return Rule(label, priority, certainty, keywords, re.compile(f"(?<= )(?:{pattern})(?= )".encode()))


def _named(label: str, keywords: tuple[str, ...], name: str) -> list[Rule]:
    """A notice that puts a work under the licence is surer than its name alone."""
    return [_rule(label, 2, 0.9, keywords, NOTICE + name), _rule(label, 1, 0.6, keywords, name)]


def license_rules() -> list[Rule]:
    """All rules; of two with equal priority that match the same words, the earlier one counts."""
    rules = [_rule(label, 3, 1.0, (word,), text) for text, (label, word) in TEXTS.items()]
    for label, (word, name) in NAMES.items():
        rules += _named(label, (word,), name)
        rules.append(_rule(label, 3, 1.0, ("spdx",), f"spdx licen[cs]e identifier {label.replace('-', ' ')}(?: clause)?"))
    for family, (word, name, versions) in FAMILIES.items():
        short = family.replace("-", " ")
        forms = [((word,), name)]
        if family in SHORT:
            forms.append(((family, *(family + "v" + v[0] for v in versions)), family))
        for version in (*sorted(versions, reverse=True), ""):
            label = "-".join([family, *version.split()[:1], *version.split()[1:]])
            tail = f"(?: version| v)? ?v?{version}(?: 0)?{LATER}" if version else ""
            for keywords, form in forms:
                rules += _named(label, keywords, form + tail)
            if version:
                rules.append(_rule(label, 3, 1.0, ("spdx",), f"spdx licen[cs]e identifier {short} {version}(?: 0)?{LATER}"))
                rules.append(_rule(label, 2, 0.9, ("licenses",), f"licenses (?:licen[cs]e|{short}) {version}(?: 0)?"))
    for terms in CREATIVE:
        label = "cc-" + terms.replace(" ", "-")
        version = "(?: [1-4] [05])?"
        spelled = " ".join(SPELLED[t] for t in terms.split())
        rules += _named(label, ("cc",), f"cc {terms}{version}")
        rules += _named(label, ("creative",), f"creative commons {spelled}(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[cs]e)?")
        rules.append(_rule(label, 2, 0.9, ("licenses",), f"creativecommons org licenses {terms}{version}"))
        rules.append(_rule(label, 3, 1.0, ("spdx",), f"spdx licen[cs]e identifier cc {terms}{version}"))
    rules += _named("cc0", ("cc0",), "cc0(?: 1 0)?(?: universal)?")
    return rules
