"""Macro features, benchmark drawdown and Friday resampling against pandas."""

from datetime import timedelta

import pandas as pd
import pytest

from stressline.operators import weekly
from stressline.plans.monitor import Monitor
from stressline.sources.tables import Inputs

from helpers import assert_frames_close


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def monitor(request, spark, data_root):
    return Monitor(Inputs(spark, f"{data_root}/{request.param}"))


def test_drawdown_and_macro(monitor):
    panel = monitor.returns.filter("is_bench").select("basket_id", "date", "close").toPandas()
    dd_rows = []
    for bid, g in panel.dropna(subset=["close"]).sort_values("date").groupby("basket_id"):
        mx = g["close"].rolling(63, min_periods=10).max()
        dd = g["close"] / mx.where(mx != 0) - 1
        dd_rows += list(zip([bid] * len(g), g["date"], dd))
    dd = pd.DataFrame(dd_rows, columns=["basket_id", "date", "drawdown"])
    assert_frames_close(monitor.drawdown.toPandas(), dd, ["basket_id", "date"], rel=1e-12)

    macro = monitor.macro_ingest.rows.toPandas()
    cal = monitor.calendar.toPandas()
    has_spread = (macro["series"] == "hy_spread").any()
    rows = []
    for bid, g in cal.sort_values("date").groupby("basket_id"):
        dates = g["date"].tolist()
        if has_spread:
            s = macro[macro["series"] == "hy_spread"].set_index("date")["value"].reindex(dates)
        else:
            s = dd[dd["basket_id"] == bid].set_index("date")["drawdown"].reindex(dates)
        v = macro[macro["series"] == "vix"].set_index("date")["value"].reindex(dates)
        for d, a, b in zip(dates, s.ffill(), v.ffill()):
            rows.append((bid, d, a, b, not has_spread))
    want = pd.DataFrame(rows, columns=["basket_id", "date", "hy_spread", "vix", "used_fallback"])
    assert_frames_close(monitor.macro.toPandas(), want, ["basket_id", "date"], rel=1e-12)


def test_weekly_last(monitor):
    daily = monitor.market.toPandas()
    got = weekly.weekly_last_wide(monitor.market, weekly.MARKET_COLUMNS).toPandas()
    rows = []
    for bid, g in daily.groupby("basket_id"):
        g = g.assign(week=g["date"].map(lambda d: d + timedelta(days=(4 - d.weekday()) % 7))).sort_values("date")
        last = g.groupby("week")[list(weekly.MARKET_COLUMNS)].last()
        weeks = [g["week"].min() + timedelta(days=7 * i) for i in range((g["week"].max() - g["week"].min()).days // 7 + 1)]
        full = last.reindex(weeks).ffill()
        for wk, r in full.iterrows():
            rows.append((bid, wk, *r.tolist()))
    want = pd.DataFrame(rows, columns=["basket_id", "week", *weekly.MARKET_COLUMNS])
    assert_frames_close(got, want, ["basket_id", "week"], rel=1e-12)
