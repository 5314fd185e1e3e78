"""Count the pieces of greedy longest-match splitting without building them.

The vocabulary is a trie.  Where no edge fits the next character, the longest
piece found so far must be cut off, and matching goes on in the node of what is
left.  Both that node and the number of pieces cut off depend on the trie only
and are worked out beforehand, so each character is read once.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stressline.llm.sentence_pieces import LONGEST_KEPT, SPACE, WORDS_KEPT, load


class PieceCounter:
    """Automaton over a vocabulary that holds each of its characters as a piece."""

    def __init__(self, pieces: list[str]):
        self.edges: dict[tuple[int, str], int] = {}
        ends = [False]
        from_node: list[tuple[int, str]] = [(0, "")]
        for piece in pieces:
            node = 0
            for c in piece:
                after = self.edges.get((node, c))
                if after is None:
                    after = self.edges[node, c] = len(ends)
                    ends.append(False)
                    from_node.append((node, c))
                node = after
            ends[node] = True
        self.rest, self.cut = [0] * len(ends), [0] * len(ends)
        depth = [0] * len(ends)
        for node in range(1, len(ends)):
            depth[node] = depth[from_node[node][0]] + 1
        for node in sorted(range(1, len(ends)), key=depth.__getitem__):
            if ends[node]:
                self.cut[node] = 1
                continue
            before, c = from_node[node]
            if not before:
                # A character that only longer pieces have stands for its bytes.
                self.cut[node] = len(c.encode())
                continue
            at, cut = self.rest[before], self.cut[before]
            while (at, c) not in self.edges:
                at, cut = self.rest[at], cut + self.cut[at]
            self.rest[node], self.cut[node] = self.edges[at, c], cut

    def count(self, text: str) -> int:
        """Pieces of ``text``; a character that no piece has counts its UTF-8 bytes."""
        edges, rest, cut = self.edges, self.rest, self.cut
        node = total = 0
        for c in text:
            after = edges.get((node, c))
            while after is None and node:
                total += cut[node]
                node = rest[node]
                after = edges.get((node, c))
            if after is None:
                total += len(c.encode())
            else:
                node = after
        while node:
            total += cut[node]
            node = rest[node]
        return total


@lru_cache(maxsize=2)
def counter(model: bytes) -> tuple[PieceCounter, dict[str, int]]:
    """Automaton of a model's vocabulary and the counts of words met, once per Python worker."""
    return PieceCounter(list(load(model).ids)), {}


def count_pieces(text: Column, model: bytes) -> Column:
    """Number of greedy pieces of each whole text; NULL and empty texts have none."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        automaton, known = counter(model)
        vocabulary = load(model)
        out = []
        for text in texts:
            total = 0
            for part in vocabulary.parts.findall(vocabulary.prefix + text.replace(" ", SPACE)) if text else ():
                n = known.get(part)
                if n is None:
                    n = automaton.count(part)
                    if len(part) <= LONGEST_KEPT:
                        if len(known) >= WORDS_KEPT:
                            known.clear()
                        known[part] = n
                total += n
            out.append(total)
        return pd.Series(out, dtype="int64")

    return counts(text)
