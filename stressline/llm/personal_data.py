"""Find personal data in texts, disguised forms included.

Plain identifiers are found by their patterns.  Disguised ones are found in a
normalised copy of the text: look-alike and full-width characters become plain
ones, spelled digits become digits, and "[at]" and "dot" become signs.  Each
rewritten stretch remembers where it came from, so that what is found in the
copy is reported at its place in the original.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always takes a run of digits whole, so none begins inside one.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕһԁАВЕКМНОРСТХІЈЅαοντρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijshdABEKMHOPCTXIJSaovtpABEZHIKMNOPTYX"))
# Full-width forms of the printable ASCII characters.
LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
# Characters without width.
LOOKALIKES |= dict.fromkeys("­​‌‍⁠﻿", "")

_word = "|".join(DIGIT_WORDS)
_name = r"[A-Za-z0-9-]"
# Blanks before a bracket are tried from the first one only, so that long runs of them cost no search.
_part = rf"(?:{_word})(?:[\s-]+(?:{_word})){{0,2}}"
_DISGUISE = re.compile(
    rf"(?P<address>\b{_part}(?:\s+dot\s+{_part}){{3}}\b)"
    rf"|(?P<at>(?:(?<!\s)\s+)?[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<={_name})\s+at\s+(?={_name}+(?:\s+dot\s+|\s*[\[({{<]\s*dot)))"
    rf"|(?P<dot>(?:(?<!\s)\s+)?[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s*|(?<={_name})\s+dot\s+(?={_name}))"
    rf"|(?P<digits>\b(?:plus[\s-]+)?(?:{_word})(?:[\s-]+(?:{_word})){{6,}}\b)"
    rf"|(?P<looks>[{re.escape(''.join(LOOKALIKES))}])",
    re.IGNORECASE,
)
# Cheap signs of a disguise; most texts have none.
_BRACKETS = re.compile(r"[\[({<]\s*(?:[aA][tT]|[dD][oO][tT]|[@.])\s*[\])}>]")
_SPELLED = re.compile(rf"(?:{_word})[\s-]+(?:{_word})[\s-]+(?:{_word})")
_LOOKS = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")


def disguised(text: str) -> bool:
    """Whether a text has any sign of a disguise."""
    if _BRACKETS.search(text) or not text.isascii() and _LOOKS.search(text):
        return True
    lower = text.lower()
    return " dot " in lower or _SPELLED.search(lower) is not None


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their signs outwards, so that long runs of letters cost no search."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        m, start = _AT.match(text, at), at
        while m and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if m and start < at:
            done = m.end()
            found.append((start, done))
        at = text.find("@", at + 1)
    return found


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of undisguised identifiers."""
    found = [(start, "email", end) for start, end in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), "ip", m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), "card", m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


class Normalised:
    """A text without disguises that knows where its characters stood."""

    def __init__(self, source: str):
        parts: list[str] = []
        size = done = 0
        # Stretches of the copy: where each begins there and in the source, and its length in the source if rewritten.
        self.begins, self.sources, self.rewritten = [], [], []
        for m in _DISGUISE.finditer(source):
            if m.start() > done:
                size = self._add(parts, size, source[done : m.start()], done, 0)
            size = self._add(parts, size, self._plain(m), m.start(), m.end() - m.start())
            done = m.end()
        self._add(parts, size, source[done:], done, 0)
        self.text = "".join(parts)

    def _add(self, parts: list[str], size: int, text: str, source: int, length: int) -> int:
        if text:
            parts.append(text)
            self.begins.append(size)
            self.sources.append(source)
            self.rewritten.append(length)
        return size + len(text)

    @staticmethod
    def _plain(m: re.Match) -> str:
        if m["at"]:
            return "@"
        if m["dot"]:
            return "."
        if m["digits"] or m["address"]:
            signs = DIGIT_WORDS | {"plus": "+", "dot": "."}
            return "".join(signs[w] for w in re.split(r"[\s-]+", m[0].lower()))
        return LOOKALIKES.get(m[0], m[0])

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Span of the source that the copy's span was made of."""
        a, b = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        first = self.sources[a] + (0 if self.rewritten[a] else start - self.begins[a])
        last = self.sources[b] + (self.rewritten[b] or end - self.begins[b])
        return first, last


def disguised_spans(text: str, plain: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Identifiers that show only in the normalised text and overlap no plain one of their kind."""
    if not disguised(text):
        return []
    copy = Normalised(text)
    # Plain spans of one kind never overlap, so only the first that ends later can overlap a new one.
    known = {kind: [(s, e) for s, k, e in plain if k == kind] for kind in KINDS}
    found = []
    for start, kind, end in plain_spans(copy.text):
        first, last = copy.source(start, end)
        at = bisect_right(known[kind], first, key=lambda span: span[1])
        if at == len(known[kind]) or known[kind][at][0] >= last:
            found.append((first, kind, last))
    return found


def personal_spans(text: Column) -> Column:
    """array<struct(kind, start, end, disguised)> by start, for each whole text; NULL counts as empty.

    Places count code points, and ``end`` is the first after the identifier.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, disguised: boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            both = [(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text or "", plain)]
            both.sort(key=lambda s: (s[0], KINDS.index(s[1])))
            rows.append([{"kind": k, "start": s, "end": e, "disguised": d} for s, k, e, d in both])
        return pd.Series(rows)

    return spans(text)
