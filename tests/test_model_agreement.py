"""The Spark monitor agrees with a direct pandas model of each stage."""

import math

import numpy as np
import pandas as pd
import pytest

from stressline import config
from stressline.plans.monitor import Monitor
from stressline.sources.tables import Inputs

import model
from helpers import assert_frames_close


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def monitor(request, spark, data_root):
    return Monitor(Inputs(spark, f"{data_root}/{request.param}"))


@pytest.fixture(scope="module")
def frames(monitor):
    closes = monitor.close_panel.toPandas()
    closes["date"] = pd.to_datetime(closes["date"])
    u = model.universe(monitor.inputs.baskets.toPandas())
    return model.basket_frames(u, closes)


def _long(parts, cols):
    rows = []
    for bid, df in parts.items():
        if df is None:
            continue
        d = df.reset_index().rename(columns={"index": "date"})
        d.insert(0, "basket_id", bid)
        rows.append(d)
    out = pd.concat(rows, ignore_index=True)
    out.columns = ["basket_id", "date", *cols]
    return out


def test_market_features(monitor, frames):
    want = _long({b: model.market(*f) for b, f in frames.items()}, list(model.market(*next(iter(frames.values()))).columns))
    got = monitor.market.toPandas()
    assert_frames_close(got, want, ["basket_id", "date"], rel=1e-7)


def test_divergence_features(monitor, frames):
    want = _long({b: model.divergence(w, r) for b, (w, r, _) in frames.items()}, ["ai_dispersion", "ai_crowding_corr"])
    got = monitor.divergence.toPandas()
    assert_frames_close(got, want, ["basket_id", "date"], rel=1e-7)


def test_component_scores_follow_their_inputs(monitor):
    panel = monitor.feature_panel.toPandas().sort_values(["basket_id", "component", "week"])
    rows = []
    for (bid, comp), g in panel.groupby(["basket_id", "component"]):
        vals = [None if pd.isna(v) else float(v) for v in g["value"]]
        for week, s in zip(g["week"], model.score_series(vals)):
            rows.append((bid, week, comp, s))
    want = pd.DataFrame(rows, columns=["basket_id", "week", "component", "score"])
    got = monitor.scores.select("basket_id", "week", "component", "score").toPandas()
    assert_frames_close(got, want, ["basket_id", "week", "component"], rel=1e-7)


def test_index_band_and_regime(monitor):
    scores = monitor.scores.toPandas()
    weights = monitor.inputs.component_weights.toPandas()
    w = {c: x for c, x in zip(weights["component"], weights["weight"]) if c in config.COMPONENTS}
    rows = []
    for (bid, week), g in scores.groupby(["basket_id", "week"]):
        present = [(w[c], s) for c, s in zip(g["component"], g["score"]) if c in w and not pd.isna(s)]
        if not present:
            continue
        tot = sum(x for x, _ in present)
        idx = 0.0 if tot == 0 else sum(x * s for x, s in present) / tot
        sd = float(np.std([s for _, s in present], ddof=1)) if len(present) >= 2 else None
        lo = None if sd is None else max(idx - sd, 0.0)
        hi = None if sd is None else min(idx + sd, 100.0)
        regime = next((lab for a, b, lab in config.REGIMES if a <= idx < b), "Fragile")
        rows.append((bid, week, idx, lo, hi, regime))
    want = pd.DataFrame(rows, columns=["basket_id", "week", "index", "band_lower", "band_upper", "regime"])
    got = monitor.index.toPandas()
    assert_frames_close(got, want, ["basket_id", "week"], rel=1e-9)


def test_backtest_events_and_matches(monitor):
    market = monitor.market.select("basket_id", "date", "ai_returns").toPandas()
    index = monitor.index.toPandas()
    ev_rows, match_rows = [], []
    for bid, g in market.sort_values("date").groupby("basket_id"):
        growth = (1 + g["ai_returns"].fillna(0.0)).cumprod()
        roll = growth.rolling(63, min_periods=10).max()
        dd = growth / roll - 1
        q = np.quantile(dd.dropna(), 0.1) if dd.notna().any() else math.nan
        is_event = (dd <= q).fillna(False)
        ev_rows += list(zip([bid] * len(g), g["date"], dd, is_event))
        ix = index[index["basket_id"] == bid].sort_values("week")
        weeks, vals = list(ix["week"]), list(ix["index"])
        for d, e in zip(g["date"], is_event):
            if not e:
                continue
            upto = [i for i, wk in enumerate(weeks) if wk <= d][-30:]
            sig = [weeks[i] for i in upto if vals[i] >= 70]
            s = sig[-1] if sig else None
            match_rows.append((bid, d, s is not None, s, None if s is None else (d - s).days))
    ev = pd.DataFrame(ev_rows, columns=["basket_id", "date", "drawdown", "is_event"])
    assert_frames_close(monitor.events.toPandas(), ev, ["basket_id", "date"], rel=1e-9)
    from stressline.operators import backtest

    got = backtest.event_signal_match(monitor.index, monitor.events).toPandas()
    want = pd.DataFrame(match_rows, columns=["basket_id", "date", "hit", "signal_week", "lead_days"])
    if len(want):
        want["lead_days"] = want["lead_days"].astype("Int64")
    assert_frames_close(got, want, ["basket_id", "date"])
