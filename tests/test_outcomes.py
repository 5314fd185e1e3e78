"""Spreading stress and returns after regimes, against loops over made-up series."""

import datetime
import random

from stressline import config
from stressline.operators.outcomes import regime_outcomes, stress_propagation

FRIDAY = datetime.date(2024, 1, 5)
WEEK = datetime.timedelta(7)


def test_propagation_equals_a_loop(spark):
    rng = random.Random(1)
    weeks = [FRIDAY + i * WEEK for i in range(60)]
    score = {(b, w, c): rng.choice([None, 10.0, 69.9, 70.0, 95.0, 20.0, 30.0]) for b in ("a", "b") for w in weeks for c in config.COMPONENTS}
    frame = spark.createDataFrame([(*k, v) for k, v in score.items()], "basket_id string, week date, component string, score double")
    got = {(r.basket_id, r.source, r.target): r[3:] for r in stress_propagation(frame).collect()}
    assert len(got) == 2 * 90

    def starts(b, c):
        high = [(score[b, w, c] or 0) >= 70 for w in weeks]
        return [i for i in range(60) if high[i] and not (i and high[i - 1])]

    for (b, source, target), row in got.items():
        lag = lambda i: next((j - i for j in starts(b, target) if i < j <= i + 13), None)
        lags = [lag(i) for i in starts(b, source)]
        found = [x for x in lags if x]
        want = (len(lags), len(found), len(found) / len(lags), sum(found) / len(found) if found else None, sum(lag(i) is not None for i in range(60)) / 60)
        assert all(x == y or abs(x - y) < 1e-12 for x, y in zip(row, want))


def test_propagation_without_any_stress(spark):
    rows = [("a", FRIDAY + i * WEEK, c, None if i else 50.0) for i in range(3) for c in config.COMPONENTS]
    got = stress_propagation(spark.createDataFrame(rows, "basket_id string, week date, component string, score double")).collect()
    assert len(got) == 90 and {r[3:] for r in got} == {(0, 0, None, None, 0.0)}


def test_outcomes_worked_out_by_hand(spark):
    day = lambda n: FRIDAY + datetime.timedelta(n)
    growth = [("a", day(-1), 2.0), ("a", day(1), 1.0), ("a", day(50), 3.0), ("a", day(91), 4.0), ("a", day(92), 0.5), ("a", day(98), 5.0), ("b", day(0), 0.0), ("b", day(100), 1.0)]
    index = [("a", day(0), "Calm"), ("a", day(7), "Calm"), ("a", day(14), "Calm"), ("b", day(0), "Calm"), ("b", day(7), "Fragile")]
    got = regime_outcomes(
        spark.createDataFrame(index, "basket_id string, week date, regime string"), spark.createDataFrame(growth, "basket_id string, date date, growth double")
    )
    # Day 0 starts from 2: it ends at 4, lowest 1.  Day 7 starts from 1: it ends at 5, lowest 0.5.
    assert sorted(map(tuple, got.collect())) == [("a", "Calm", 3, 2, 2.5, -0.5, -0.5), ("b", "Calm", 1, 0, None, None, None), ("b", "Fragile", 1, 0, None, None, None)]


def test_a_gain_throughout_is_no_loss(spark):
    growth = [("a", FRIDAY + i * WEEK, 1.0 + i) for i in range(14)]
    index = spark.createDataFrame([("a", FRIDAY, "Calm")], "basket_id string, week date, regime string")
    assert regime_outcomes(index, spark.createDataFrame(growth, "basket_id string, date date, growth double")).first()[2:] == (1, 1, 13.0, 0.0, 0.0)
