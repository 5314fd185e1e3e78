"""Find licence statements in texts by ordered signature rules.

A rule is a pattern over a text's words in lower case with single blanks
between them.  Keywords decide first which rules are tried at all.  Where
places overlap, a place inside another one of at least the same priority is
suppressed, so that a "lesser general public license" is not also a general one.
A version is named beside its licence, as in "gpl,gpl-3".
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# What no word holds, and A-Z, mapped to a blank and to a-z in one step.
_WORD = bytes(c for c in range(256) if c > 127 or chr(c).isalnum())
FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
FOLD = bytes(FOLD[c] if c in _WORD else 32 for c in range(256))

# label, how texts name the licence, words of which one must be there
FAMILIES = [
    ("gpl", r"(?:gnu )?(?:general public licen[sc]e|gpl)", ("public", "gpl")),
    ("lgpl", r"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)", ("lesser", "library", "lgpl")),
    ("agpl", r"(?:gnu )?(?:affero general public licen[sc]e|agpl)", ("affero", "agpl")),
    ("gfdl", r"(?:gnu )?(?:free documentation licen[sc]e|gfdl)", ("documentation", "gfdl")),
    ("mit", r"(?:mit|expat|x11) licen[sc]e", ("mit", "expat", "x11")),
    ("apache", r"apache (?:software )?licen[sc]e", ("apache",)),
    ("bsd-3-clause", r"(?:new|revised|modified|3 clause|three clause) bsd licen[sc]e", ("bsd",)),
    ("bsd-2-clause", r"(?:simplified|freebsd|2 clause|two clause) (?:bsd )?licen[sc]e", ("bsd", "freebsd")),
    ("bsd", r"bsd (?:style )?licen[sc]e", ("bsd",)),
    ("isc", r"isc licen[sc]e", ("isc",)),
    ("zlib", r"zlib(?: libpng)? licen[sc]e", ("zlib",)),
    ("mpl", r"mozilla public licen[sc]e", ("mozilla",)),
    ("epl", r"eclipse public licen[sc]e", ("eclipse",)),
    ("cddl", r"(?:common development and distribution licen[sc]e|cddl)", ("development", "cddl")),
    ("eupl", r"(?:european union public licen[sc]e|eupl)", ("european", "eupl")),
    ("osl", r"open software licen[sc]e", ("open",)),
    ("afl", r"academic free licen[sc]e", ("academic",)),
    ("artistic", r"artistic licen[sc]e", ("artistic",)),
    ("bsl", r"boost software licen[sc]e", ("boost",)),
    ("busl", r"business source licen[sc]e", ("business",)),
    ("psf", r"(?:python software foundation|psf) licen[sc]e", ("python", "psf")),
    ("php", r"php licen[sc]e", ("php",)),
    ("ruby", r"ruby licen[sc]e", ("ruby",)),
    ("postgresql", r"postgresql licen[sc]e", ("postgresql",)),
    ("ofl", r"(?:sil )?open font licen[sc]e", ("font",)),
    ("odbl", r"(?:open database licen[sc]e|odbl)", ("database", "odbl")),
    ("odc-by", r"(?:open data commons attribution licen[sc]e|odc by)", ("commons", "odc")),
    ("pddl", r"(?:public domain dedication and licen[sc]e|pddl)", ("dedication", "pddl")),
    ("ogl", r"open government licen[sc]e", ("government",)),
    ("wtfpl", r"(?:do what the fuck you want to public licen[sc]e|wtfpl)", ("want", "wtfpl")),
    ("unlicense", r"the unlicen[sc]e", ("unlicense", "unlicence")),
    ("cc-by-nc-nd", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative|ativework)?s)", ("nc", "creative")),
    ("cc-by-nc-sa", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)", ("nc", "creative")),
    ("cc-by-nc", r"(?:cc by nc|creative commons attribution non ?commercial)", ("nc", "creative")),
    ("cc-by-nd", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative|ativework)?s)", ("nd", "creative")),
    ("cc-by-sa", r"(?:cc by sa|creative commons attribution share ?alike)", ("sa", "creative")),
    ("cc-by", r"(?:cc by|creative commons attribution)", ("cc", "creative")),
    ("cc0", r"(?:cc0|cc zero|creative commons zero)", ("cc0", "zero")),
]

# label, identifier: names that also mean other things, so that they count only beside the word licence
IDENTIFIERS = [
    ("mit", "mit"),
    ("apache", "apache"),
    ("bsd", "bsd"),
    ("isc", "isc"),
    ("zlib", "zlib"),
    ("mpl", "mpl"),
    ("epl", "epl"),
    ("osl", "osl"),
    ("afl", "afl"),
    ("psf", "psf"),
    ("ofl", "ofl"),
    ("artistic", "artistic"),
    ("unlicense", "unlicense"),
]
BESIDE = r"(?:licen[sc]e(?:d|s)?(?: identifier)?(?: is)?(?: under)?(?: the)? {name}(?: [0-9]{{1,2}}){{0,2}}|{name}(?: [0-9]{{1,2}}){{0,2}} licen[sc]ed?)"

# How a text refers to a licence: name of the form, pattern around the licence's name, priority, certainty
FORMS = [
    ("tag", r"spdx licen[sc]e identifier {name}", 5, 1.0),
    ("version", r"{name}(?: \(?v(?:ersion)? ?| version | v| )(?P<version>[0-9]{{1,2}})(?: (?P<minor>[0-9]))?(?: (?:or|only)(?: any)?(?: later)?(?: version)?)?(?: international| unported)?", 4, 0.95),
    ("grant", r"(?:licen[sc]ed|released|distributed|published|available|made available|redistribute(?: it)?) under (?:the |an? )?(?:terms of (?:the )?)?{name}", 3, 0.9),
    ("terms", r"(?:subject to|terms of|conditions of|governed by|see|copy of) (?:the |an? )?{name}", 2, 0.8),
    ("header", r"{name} (?:copyright|permission is hereby granted|terms and conditions|preamble)", 2, 0.8),
    ("name", r"{name}", 1, 0.6),
]

# label, pattern, words of which one must be there, priority, certainty
STATEMENTS = [
    ("apache", r"apache 2 0", ("apache",), 4, 0.9),
    ("bsd-3-clause", r"bsd 3 clause", ("bsd",), 4, 0.9),
    ("bsd-2-clause", r"bsd 2 clause", ("bsd",), 4, 0.9),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", ("permission",), 5, 0.95),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", ("permission",), 5, 0.95),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", ("redistribution",), 5, 0.95),
    ("gpl", r"this program is free software you can redistribute it and or modify it", ("redistribute",), 5, 0.95),
    ("public-domain", r"(?:released into|dedicated to|is in|placed in) the public domain", ("domain",), 3, 0.9),
    ("public-domain", r"no rights reserved", ("reserved",), 3, 0.9),
    ("reserved", r"(?:no part of this|may not be reproduced|unauthori[sz]ed (?:copying|reproduction))(?: [^ ]+){0,6}", ("reproduced", "part", "unauthorized", "unauthorised"), 2, 0.6),
    ("reserved", r"copyright(?: c)?(?: [0-9]{4})+(?: [^ ]+){0,6} all rights reserved", ("copyright",), 3, 0.8),
    ("proprietary", r"(?:proprietary and confidential|confidential and proprietary)", ("proprietary",), 3, 0.9),
]

# Phrases whose every place is reported, whatever else is found there.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

# A text without any of these holds no statement.
SIGNS = re.compile(r"licen[sc]|reserved|copyright|public domain|spdx|permission|redistribut|proprietary|unauthori|reproduced|no part|apache 2|bsd [23]|cc ?by|cc ?0|cc zero|wtfpl|gpl|gfdl|mpl|epl|cddl|eupl|osl|afl|odbl|odc|pddl|creative commons")


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    keywords: tuple[str, ...]
    priority: int
    certainty: float
    phrase: bool = False


@dataclass(frozen=True)
class Place:
    """A rule's match: words from ``first`` up to ``end``, and the version named there."""

    rule: Rule = field(repr=False)
    first: int
    end: int
    version: str = ""

    @property
    def label(self) -> str:
        return self.rule.label + self.version


def _version(m: re.Match) -> str:
    """The version in a match, as in '-3' or '-2.1'; empty without one."""
    groups = m.groupdict()
    if not groups.get("version"):
        return ""
    minor = groups["minor"] or "0"
    return f"-{groups['version']}" + (f".{minor}" if minor != "0" else "")


def _whole_words(pattern: str) -> re.Pattern:
    return re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])")


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules: phrases, statements, and every form of naming every licence."""
    found = [Rule(label, _whole_words(phrase), (phrase.split()[0],), 1, 0.5, True) for label, phrase in PHRASES]
    found += [Rule(label, _whole_words(pattern), words, priority, certainty) for label, pattern, words, priority, certainty in STATEMENTS]
    found += [Rule(label, _whole_words(form.format(name=name)), words, priority, certainty) for label, name, words in FAMILIES for _, form, priority, certainty in FORMS]
    found += [Rule(label, _whole_words(BESIDE.format(name=name)), (name,), 4, 0.9) for label, name in IDENTIFIERS]
    return tuple(found)


@lru_cache(maxsize=1)
def _by_keyword() -> dict[str, list[Rule]]:
    gates: dict[str, list[Rule]] = {}
    for rule in rules():
        for word in rule.keywords:
            gates.setdefault(word, []).append(rule)
    return gates


def places(words: list[str]) -> Iterator[Place]:
    """Places of all rules in a text's lower-case words."""
    text = " ".join(words)
    if not SIGNS.search(text):
        return
    gates = _by_keyword()
    tried = dict.fromkeys(rule for word in gates.keys() & set(words) for rule in gates[word])
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    for rule in tried:
        for m in rule.pattern.finditer(text):
            yield Place(rule, bisect_left(starts, m.start()), bisect_left(starts, m.end()), _version(m))


def resolved(found: list[Place]) -> list[Place]:
    """``found`` without places inside another of higher priority, or of the same one and longer."""
    order = sorted(found, key=lambda p: (-p.rule.priority, p.first - p.end, p.first))
    stay: list[Place] = []
    # By word, the places that stay and hold it: at most one a rule, however long the text.
    over: dict[int, list[Place]] = {}
    for place in order:
        if not any(place.end <= other.end and other.rule.label != place.rule.label for other in over.get(place.first, ())):
            stay.append(place)
            for word in range(place.first, place.end):
                over.setdefault(word, []).append(place)
    return stay


def scan(text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of phrases with their first and last start, labels of phrases, all labels, and certainty."""
    words = (text or b"").translate(FOLD).decode().split(" ")
    words = [w for w in words if w]
    found = list(places(words))
    phrases = [p for p in found if p.rule.phrase]
    stay = resolved(found)
    starts = [p.first for p in phrases]
    own = {p.rule.label for p in phrases}
    labels = own | {p.label for p in stay}
    certainty: dict[str, float] = {}
    for p in found:
        certainty[p.label] = max(p.rule.certainty, certainty.get(p.label, 0.0))
    doubt = 1.0
    for label in sorted(labels):
        doubt *= 1 - certainty[label]
    return len(words), len(phrases), min(starts, default=None), max(starts, default=None), ",".join(sorted(own)), ",".join(sorted(labels)), 1 - doubt


FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def licence_statements(text: Column) -> Column:
    """struct of what ``scan`` finds in each whole text; NULL counts as empty."""

    @F.pandas_udf(FOUND)
    def statements(texts: pd.Series) -> pd.DataFrame:
        frame = pd.DataFrame([scan(t) for t in texts], columns=[c.split()[0] for c in FOUND.split(", ")])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return statements(text.cast("binary"))
