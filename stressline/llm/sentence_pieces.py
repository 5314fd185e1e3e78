"""Exact encoding and decoding with merge-type SentencePiece models.

A merge-type model joins the two neighbouring pieces whose union scores best
until none can be joined.  The same pieces come out of a search from left to
right: take the longest piece of the vocabulary, accept it if merging it and
its left neighbour again leaves both as they are, else try the next shorter
one, and step back where none fits.  Positions that failed are marked, so
none is tried twice.
"""

from __future__ import annotations

import codecs
import re
import struct
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
MERGE_TYPE = 2
LOWEST = float("-inf")

# Entries kept per Python worker, some 50 MB when full.  Pairs are forgotten all at once; of the words,
# those not met since the store was last full.
WORDS_KEPT = 50_000
PAIRS_KEPT = 200_000
LONGEST_KEPT = 64

EACH_BYTE = "each-byte"
codecs.register_error(EACH_BYTE, lambda e: ("\ufffd" * (e.end - e.start), e.end))


def _fields(data: bytes):
    """(number, value) of each field of a protocol-buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        kind = key & 7
        if kind == 0:
            value, at = varint(at)
        elif kind == 2:
            size, at = varint(at)
            value, at = data[at : at + size], at + size
        else:
            size = 4 if kind == 5 else 8
            value, at = struct.unpack("<f" if kind == 5 else "<d", data[at : at + size])[0], at + size
        yield key >> 3, value


class PieceModel:
    """Vocabulary and merge rules of one model file."""

    def __init__(self, data: bytes):
        self.pieces: list[str] = []
        self.types: list[int] = []
        scores: list[float] = []
        trainer: dict = {}
        normalizer: dict = {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece[1].decode())
                scores.append(piece.get(2, 0.0))
                self.types.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        if trainer.get(3, 1) != MERGE_TYPE:
            raise ValueError("the model is not of the merge type")
        if normalizer.get(2) or normalizer.get(4, 1) or not normalizer.get(5, 1) or trainer.get(24):
            raise ValueError("the model rewrites its text before encoding, which is not supported")
        if USER_DEFINED in self.types:
            raise ValueError("pieces set by the user are not supported")
        self.prefix = SPACE if normalizer.get(3, 1) else ""
        self.ids = {p: i for i, p in enumerate(self.pieces) if self.types[i] == NORMAL}
        self.score_of = {p: scores[i] for p, i in self.ids.items()}
        self.end_id = self.pieces.index("</s>")
        self.byte_ids = [self.pieces.index(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.shown = ["" if t == CONTROL else " ⁇ " if t == UNKNOWN else p.replace(SPACE, " ") for p, t in zip(self.pieces, self.types)]
        # Texts are encoded part by part, cut where no piece reaches across: before
        # a space if none holds one after another character, and between letters
        # and the rest if none mixes them.  A character that no piece has stands alone.
        letters, others = ("".join(re.escape(p) for p in self.ids if len(p) == 1 and p != SPACE and p.isalpha() == kind) for kind in (True, False))
        bare = [p.lstrip(SPACE) for p in self.ids]
        if any(SPACE in p for p in bare):
            self.parts = re.compile(f"[{SPACE}{letters}{others}]+|.", re.DOTALL)
        elif any(a.isalpha() != b.isalpha() for p in bare for a, b in zip(p, p[1:])):
            self.parts = re.compile(f"{SPACE}*[{letters}{others}]+|{SPACE}+|.", re.DOTALL)
        else:
            runs = [f"{SPACE}*[{kind}]+" for kind in (letters, others) if kind]
            self.parts = re.compile("|".join([*runs, f"{SPACE}+", "."]), re.DOTALL)
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, i)
        self.matches.make_automaton()
        self.sizes = list(map(len, self.pieces))
        self.shorter_of: dict[int, int] = {}
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.older_words: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str, border: int = 0) -> list[str]:
        """Pieces of a short text by joining the best-scoring neighbours, leftmost first.

        None at all if one would reach across ``border``.
        """
        parts, score_of = list(text), self.score_of
        while len(parts) > 1:
            scores = [score_of.get(a + b, LOWEST) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == LOWEST:
                break
            k = scores.index(best)
            if k + 1 == border:
                return []
            if k < border:
                border -= 1
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging two neighbouring pieces again leaves them as they are; left -1: none."""
        pair = [self.pieces[i] for i in (left, right) if i >= 0]
        return self.merge("".join(pair), len(pair[0])) == pair

    def shorter(self, i: int) -> int:
        """Id of the next shorter piece that begins the piece ``i``, or -1."""
        known = self.shorter_of.get(i)
        if known is None:
            piece = self.pieces[i]
            known = next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), -1)
            self.shorter_of[i] = known
        return known

    def search(self, text: str) -> list[int]:
        """Ids of a text whose every character is a piece."""
        size = len(text)
        found: list[int] = []
        failed = bytearray(size + 1)
        sizes, pairs, shorter, matches = self.sizes, self.pairs, self.shorter, self.matches.iter_long
        longest = matches(text)  # longest pieces, each from the end of the one before
        at, left = 0, -1
        first = i = next(longest)[1]
        while True:
            while i >= 0:
                end = at + sizes[i]
                if not failed[end]:
                    key = left << 32 | i
                    fits = pairs.get(key)
                    if fits is None:
                        if len(pairs) >= PAIRS_KEPT:
                            pairs.clear()
                        fits = pairs[key] = self.fits(left, i)
                    if fits:
                        break
                i = shorter(i)
            if i >= 0:
                found.append(i)
                if end == size:
                    return found
                if i != first:
                    longest = matches(text, end)
                at, left = end, i
                first = i = next(longest)[1]
            else:
                failed[at] = 1
                last = found.pop()
                at -= sizes[last]
                left = found[-1] if found else -1
                first, i = -1, shorter(last)

    def encode_part(self, part: str) -> list[int]:
        if len(part) == 1 and part not in self.ids:
            return [self.byte_ids[b] for b in part.encode()]
        return self.search(part)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin and end ids."""
        if not text:
            return []
        out: list[int] = []
        words = self.words
        for part in self.parts.findall(self.prefix + text.replace(" ", SPACE)):
            ids = words.get(part)
            if ids is None:
                ids = self.older_words.get(part) or tuple(self.encode_part(part))
                if len(part) <= LONGEST_KEPT:
                    if len(words) >= WORDS_KEPT:
                        self.older_words = words
                        words = self.words = {}
                    words[part] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD each."""
        shown, byte_of = self.shown, self.byte_of
        if byte_of.keys().isdisjoint(ids):
            text = "".join([shown[i] for i in ids])
        else:
            parts: list[str] = []
            run = bytearray()
            for i in ids:
                if i in byte_of:
                    run.append(byte_of[i])
                    continue
                if run:
                    parts.append(run.decode(errors=EACH_BYTE))
                    run.clear()
                parts.append(shown[i])
            text = "".join(parts) + run.decode(errors=EACH_BYTE)
        first = next((self.pieces[i] for i in ids if self.types[i] != CONTROL), "")
        return text[1:] if self.prefix and first.startswith(SPACE) else text


@lru_cache(maxsize=4)
def load(data: bytes) -> PieceModel:
    """One model per Python worker, with the words it has met."""
    return PieceModel(data)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_text(text: Column, model: bytes, end: bool = True) -> Column:
    """Piece ids of each text, whole; a NULL text counts as empty."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        m = load(model)
        last = [m.end_id] if end else []
        return pd.Series([m.encode(t or "") + last for t in texts])

    # Marked so that Spark works it out once, however many columns use the ids.
    return ids.asNondeterministic()(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of each row of piece ids; NULL gives an empty text."""

    @F.pandas_udf("string")
    def texts(rows: pd.Series) -> pd.Series:
        m = load(model)
        return pd.Series([m.decode([] if r is None else list(map(int, r))) for r in rows])

    return texts(ids)
