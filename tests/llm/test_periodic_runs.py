"""Periodic runs against a plain search, on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stressline.llm import periodic_runs
from stressline.llm.jobs import repeated_phrases
from stressline.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words, min_length=6, min_repeats=4):
    """Every run by comparing all words for all periods."""
    n, found = len(words), []
    for q in range(1, n // min_repeats + 1):
        start = None
        for i in range(n - q + 1):
            equal = i + q < n and words[i] == words[i + q]
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                run = words[start : i + q]
                smaller = any(run[p:] == run[:-p] for p in range(1, q))
                if len(run) >= max(min_length, min_repeats * q) and not smaller:
                    found.append((start, len(run), q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(70))]
    for _ in range(rng.randrange(3)):
        start, period = rng.randrange(70), rng.randint(1, 12)
        for i in range(start + period, min(len(words), start + period * rng.randint(2, 8))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("least", [(6, 4), (2, 3)])
def test_runs_equal_those_of_a_plain_search(least):
    rng = random.Random(5)
    for _ in range(400):
        texts = [random_words(rng) for _ in range(rng.randint(1, 4))]
        begins = np.cumsum([0, *map(len, texts)])
        got = find_runs(np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), list(map(len, texts))), *least)
        want = [(s + b, length, q) for text, b in zip(texts, begins) for s, length, q in plain_runs(text, *least)]
        assert [tuple(map(int, r)) for r in got] == want


def test_odd_texts_and_collapsed_words(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", 50)
    long = " ".join(["so it goes"] * 30_000)
    texts = [None, "", " \n\t ", "no repeats here", "ha ha  ha\nha ha ha!", "ha ha ha ha ha ha", "x a b a b a b a b a c", long, long]
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, starts string")
    got = {r.doc_id: r.c for r in rows.select("doc_id", collapse_runs(F.col("text")).alias("c")).collect()}
    assert [got[i].collapsed for i in range(9)] == ["", "", "", "no repeats here", "ha ha ha ha ha ha!", "ha", "x a b c", "so it goes", "so it goes"]
    assert (got[6].starts, got[6].lengths, got[6].periods) == ([1], [9], [2])
    assert (got[7].starts, got[7].lengths, got[7].periods) == ([0], [90_000], [3])
    assert repeated_phrases(rows.limit(0)).collect() == []


def test_registered_columns_name_the_longest_run(spark):
    rows = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b c"), (2, "plain")], "doc_id long, text string")
    first, second = repeated_phrases(rows).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 6, 10, 2, 5000)
    assert second[:6] == (2, 0, None, None, None, None)
    # Digest of no text at all.
    assert second.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
