"""Find stretches of a text that repeat a phrase over and over, and collapse them.

A run of period q is a stretch in which each word equals the one q words on.
Every factor of 1, 2, 4, ... words gets a name, made of the names of its halves,
and each place looks for the next occurrence of its own factor.  Inside a run a
factor of q to 2q - 1 words comes again after exactly q words, so the places of
one run share their distance: they form progressions that propose the period,
and together with the factor's length they give the run's borders.  Each period
belongs to one factor length, so no run is proposed twice.

Factors that occur once in their text can't lie in a run and are dropped at each
length, which leaves little to do for ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4

# Texts are searched together up to this many words; a longer one goes alone.
BLOCK_WORDS = 1 << 18


def find_runs(words: np.ndarray, text_of: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """(start, length, period) of every run, in order of start, then period.

    ``words`` are numbers of words and ``text_of`` the rising number of the text
    that each lies in; no run reaches across texts.  A run holds its smallest
    period ``min_repeats`` times or more, has ``min_length`` words or more and
    can't be extended.
    """
    if min_repeats < 3:
        raise ValueError("runs are found from three repeats on")
    found = [np.empty((0, 3), np.int64)]
    longest = int(np.bincount(text_of).max()) if len(words) else 0
    places = np.arange(len(words))
    names = text_of.astype(np.int64) * (int(words.max()) + 1 if len(words) else 1) + words
    size = 1
    # A period of over half the factor's length, repeated, has to fit into a text.
    while len(places) and min_repeats * (size // 2 + 1) <= longest:
        order = np.argsort(names, kind="stable")
        ranked = names[order]
        same = ranked[1:] == ranked[:-1]
        distance = np.zeros(len(places), np.int64)
        distance[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]

        near = np.flatnonzero((2 * distance > size) & (distance <= size))
        if len(near):
            at, period = places[near], distance[near]
            first = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(period) != 0)])
            starts = np.flatnonzero(first)
            stretch = np.diff(np.append(starts, len(near)))
            at, period = at[starts], period[starts]
            length = stretch - 1 + size + period
            enough = length >= np.maximum(min_length, min_repeats * period)
            found.append(np.stack([at, length, period], axis=1)[enough])

        # Factors of twice the size: both halves must occur again.
        again = np.zeros(len(places), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        number = np.empty(len(places), np.int64)
        number[order] = np.concatenate([[0], np.cumsum(~same)])
        places, number = places[again], number[again]
        half = np.searchsorted(places, places + size)
        pairs = np.flatnonzero((half < len(places)) & (places[np.minimum(half, len(places) - 1)] == places + size)) if len(places) else half
        names = number[pairs] * (int(number.max(initial=0)) + 1) + number[half[pairs]]
        places = places[pairs]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, in blocks of bounded size."""
    block: list[list[bytes]] = []
    total = 0
    for text in texts:
        words = (text or b"").split()
        if block and total + len(words) > BLOCK_WORDS:
            yield block
            block, total = [], 0
        block.append(words)
        total += len(words)
    if block:
        yield block


def collapse_runs(text: Column, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> Column:
    """Struct of starts, lengths, periods and ``collapsed`` for each text.

    Words are what stands between ASCII blanks, numbered from 0; the three lists
    hold one entry per run, by start, then period.  ``collapsed`` is the text's
    words joined by one space, without those that any run holds after its first
    period.  A NULL, empty or blank text has no runs and collapses to an empty one.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        out = []
        for block in _blocks(texts):
            sizes = np.array([len(words) for words in block])
            begins = np.concatenate([[0], np.cumsum(sizes)])
            everything = np.empty(begins[-1], object)
            everything[:] = [w for words in block for w in words]
            runs = find_runs(pd.factorize(everything)[0], np.repeat(np.arange(len(block)), sizes), min_length, min_repeats)
            borders = np.searchsorted(runs[:, 0], begins)
            for i, words in enumerate(block):
                own = runs[borders[i] : borders[i + 1]] - (begins[i], 0, 0)
                if len(own):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, own[:, 0] + own[:, 2], 1)
                    np.add.at(edges, own[:, 0] + own[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                out.append((own[:, 0], own[:, 1], own[:, 2], b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["starts", "lengths", "periods", "collapsed"])

    return collapse(text.cast("binary"))
