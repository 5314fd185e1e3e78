"""Crowding against explicit correlations, for baskets that one task holds and larger ones."""

import datetime
import random

import numpy as np
import pytest

from stressline.operators import divergence, panel

START = datetime.date(2024, 1, 1)


@pytest.mark.parametrize("members_per_bucket", [128, 3])
def test_crowding_equals_the_mean_of_the_correlation_matrix(spark, monkeypatch, members_per_bucket):
    monkeypatch.setattr(panel, "MEMBERS_PER_BUCKET", members_per_bucket)
    monkeypatch.setattr(divergence, "MEMBERS_PER_BUCKET", members_per_bucket)
    rng = random.Random(1)
    days, n = 40, 8
    closes = {f"T{i}": [rng.uniform(5, 9) for _ in range(days)] for i in range(7)}
    closes["T5"] = [7.0] * days  # never varies
    closes["T6"][20] = None
    closes["ALL"] = [rng.uniform(5, 9) for _ in range(days)]
    universe = [("x", t, "benchmark" if t == "ALL" else "member", i) for i, t in enumerate(closes)] + [("y", "T5", "member", 0), ("z", "T1", "member", 0)]
    universe = spark.createDataFrame(universe, "basket_id string, ticker string, role string, first_pos int")
    rows = [(t, START + datetime.timedelta(d), v) for t, row in closes.items() for d, v in enumerate(row)]
    returns = panel.returns_panel(universe, spark.createDataFrame(rows, "ticker string, date date, close double"))
    got = {(r.basket_id, (r.date - START).days): r.ai_crowding_corr for r in divergence.crowding(returns, panel.cross_section(returns), n).collect()}

    ret = {t: [None if None in pair else pair[1] / pair[0] - 1 for pair in zip(row, row[1:])] for t, row in closes.items()}
    assert len(got) == 3 * (days - 1)
    for d in range(1, days):
        frames = [ret[f"T{i}"][max(d - n, 0) : d] for i in range(7)]
        valid = [f for f in frames if len(f) == n and None not in f and min(f) < max(f)]
        assert got["x", d] == (pytest.approx(np.corrcoef(valid).mean()) if valid else None)
        assert got["y", d] is None
        assert got["z", d] == (pytest.approx(1.0) if d >= n else None)
