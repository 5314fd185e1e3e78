"""Weekly report rules and movers against a row-by-row pandas reading of their definitions."""

import math

import numpy as np
import pandas as pd
import pytest

from stressline import config
from stressline.operators import report
from stressline.plans.monitor import Monitor
from stressline.sources.tables import Inputs

from helpers import assert_frames_close


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    m = Monitor(Inputs(spark, f"{data_root}/{request.param}"))
    return m, m.index.toPandas(), m.scores.toPandas()


def _lt(v, x):
    return v is not None and not pd.isna(v) and v < x


def test_rules(tables):
    m, index, scores = tables
    by = {(r.basket_id, r.week, r.component): r.score for r in scores.itertuples()}
    present = {(b, c) for b, c in zip(scores["basket_id"], scores["component"])}
    cont, call, trig = [], [], []
    for bid, g in index.sort_values("week").groupby("basket_id"):
        weeks = sorted(scores[scores["basket_id"] == bid]["week"].unique())
        idx = list(g["index"])
        for i, (wk, ix) in enumerate(zip(g["week"], idx)):
            s = {c: by.get((bid, wk, c)) for c in config.COMPONENTS}
            vals = [v for v in s.values() if v is not None and not pd.isna(v)]
            fires = ix < 50 and bool(vals) and max(vals) > 90
            calm = [c for c, lim in (("volatility", 35), ("crowding", 35), ("narrative", 20)) if _lt(s[c], lim)] if fires else []
            cont.append((bid, wk, fires, calm))
            have = all((bid, c) in present for c in ("macro_liquidity", "capital_flow", "revenue_reality"))
            hot = _lt(s["macro_liquidity"], 35) and (
                (s["capital_flow"] is not None and not pd.isna(s["capital_flow"]) and s["capital_flow"] > 60)
                or (s["revenue_reality"] is not None and not pd.isna(s["revenue_reality"]) and s["revenue_reality"] > 60)
            )
            call.append((bid, wk, have and hot))
            upto = [w for w in weeks if w <= wk]

            def hist(c, n):
                return [by.get((bid, w, c)) for w in upto[-n:]]

            def absent(c):
                return (bid, c) not in present

            crowd3 = any(v is not None and not pd.isna(v) and v <= 50 for v in hist("crowding", 3))
            cf = hist("capital_flow", 3)
            d = [0.0 if (a is None or b is None or pd.isna(a) or pd.isna(b)) else b - a for a, b in zip(cf, cf[1:])]
            codes = []
            if absent("crowding") or _lt(s["crowding"], 50) or crowd3:
                codes.append(1)
            if absent("volatility") or _lt(s["volatility"], 55):
                codes.append(2)
            if absent("narrative") or _lt(s["narrative"], 30):
                codes.append(3)
            if absent("capital_flow") or _lt(s["capital_flow"], 75) or sum(d[-2:]) <= 0:
                codes.append(4)
            if i >= 3 and idx[i] - idx[i - 3] < 15:
                codes.append(5)
            if absent("revenue_reality") or _lt(s["revenue_reality"], 70):
                codes.append(6)
            trig.append((bid, wk, codes))
    got = report.containment(m.index, m.scores).toPandas()
    got["calm_channels"] = got["calm_channels"].map(list)
    want = pd.DataFrame(cont, columns=["basket_id", "week", "fires", "calm_channels"])
    assert_frames_close(got, want, ["basket_id", "week"])
    assert_frames_close(report.sector_callout(m.index, m.scores).toPandas(), pd.DataFrame(call, columns=["basket_id", "week", "fires"]), ["basket_id", "week"])
    got = report.stress_triggers(m.index, m.scores).toPandas()
    got["triggers"] = got["triggers"].map(list)
    assert_frames_close(got, pd.DataFrame(trig, columns=["basket_id", "week", "triggers"]), ["basket_id", "week"])


def test_top_movers(tables):
    m, _, scores = tables
    rows = []
    for bid, g in scores.groupby("basket_id"):
        wide = g.pivot(index="week", columns="component", values="score").sort_index()
        if len(wide) < 2:
            continue
        delta = wide.diff()
        sd = delta.rolling(104, min_periods=10).std()
        last = []
        for c in config.COMPONENTS:
            if c not in wide.columns or pd.isna(delta[c].iloc[-1]):
                continue
            s = sd[c].iloc[-1]
            sigma = None if pd.isna(s) else (0.0 if s == 0 else delta[c].iloc[-1] / s)
            last.append((config.COMPONENTS.index(c), c, delta[c].iloc[-1], sigma))
        last.sort(key=lambda t: (-abs(t[2]), t[0]))
        for r, (_, c, dv, sg) in enumerate(last[:5], 1):
            rows.append((bid, r, c, config.COMPONENT_LABELS[c], dv, sg, "" if sg is None else f"{sg:+.1f}σ"))
    want = pd.DataFrame(rows, columns=["basket_id", "rank", "component", "name", "delta", "sigma", "sigma_text"])
    assert_frames_close(m.movers.toPandas(), want, ["basket_id", "rank"], rel=1e-9)


def test_trend_profile(tables):
    m, index, scores = tables
    series = [index.assign(series="index", v=index["index"])[["basket_id", "series", "week", "v"]],
              scores.assign(series=scores["component"], v=scores["score"])[["basket_id", "series", "week", "v"]]]
    rows = []
    for (bid, s), g in pd.concat(series).groupby(["basket_id", "series"]):
        vals = g.sort_values("week").tail(60).dropna(subset=["v"])
        n = len(vals)
        if n > 40:
            vals = vals.iloc[:: max(n // 40, 1)]
        lo, hi = vals["v"].min(), vals["v"].max()
        for k, (wk, v) in enumerate(zip(vals["week"], vals["v"]), 1):
            rows.append((bid, s, k, wk, 0 if hi == lo else int(math.floor((v - lo) / (hi - lo) * 9))))
    want = pd.DataFrame(rows, columns=["basket_id", "series", "seq", "week", "level"])
    assert_frames_close(report.trend_profile(m.index, m.scores).toPandas(), want, ["basket_id", "series", "seq"])
