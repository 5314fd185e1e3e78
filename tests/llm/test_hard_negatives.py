"""Hard negatives against scoring every pair, on vectors made up for the test."""

import numpy as np
import pytest

from stressline.llm import hard_negatives as module
from stressline.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, is_anchor):
    ids, vectors, labels = (np.array(c) for c in zip(*rows))
    codes = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    out = set()
    for i in np.flatnonzero(is_anchor(ids)):
        scores = codes @ codes[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            out |= {(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:5])}
    return {tuple(map(int, r)) for r in out}


@pytest.mark.parametrize("same", [0, 150])
def test_equal_to_scoring_all_pairs(spark, monkeypatch, same):
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 15)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    vectors = centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 6)) * 0.2
    vectors[:same] = vectors[0]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 3, 400)))]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = hard_negatives(frame, lambda i: i % 10 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain(rows, lambda ids: ids % 10 == 0)


def test_reading_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-5, 5, (20_000, 4))
    vectors[7] = vectors[8] = 100
    lists = SortedLists(np.arange(20_000), vectors, 100)
    first, scores = lists.best(np.array([100, 100, 100, 100]), np.ones(20_000, bool), np.array([[-(2**63), 2**63 - 1]]), 2)
    assert first.tolist() == [7, 8]
    assert np.count_nonzero(scores) < 1_000


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [0.9, 0.1], 2, "x"), (2, [0.9, 0.1], 2, "x"), (3, [0.9], 3, "x"), (4, [], 2, "x")]
    rows += [(5, [nan, 1.0], 2, "x"), (6, [inf, 1.0], 2, "x"), (7, [None, 1.0], 2, "x"), (8, None, 2, "x"), (9, [1.0, 0.0], None, "x"), (None, [1.0, 0.0], 2, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(frame, lambda i: i == 0).collect())
    assert got == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 3, 65536, 58880)]
    assert hard_negatives(frame, lambda i: i == 3).collect() == []
    assert hard_negatives(frame.limit(0), lambda i: i == 0).collect() == []
