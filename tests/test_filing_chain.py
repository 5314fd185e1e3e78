"""The filing chain, from eligible filings to weekly narrative features, against pandas."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from stressline.plans.monitor import Monitor
from stressline.sources.tables import Inputs

from helpers import assert_frames_close

METRICS = ["ai_density", "efficiency_transform_ratio", "pricing_pressure", "risk_language"]


def friday(d):
    return d + timedelta(days=(4 - d.weekday()) % 7)


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def monitor(request, spark, data_root):
    return Monitor(Inputs(spark, f"{data_root}/{request.param}"))


def test_filing_chain(monitor):
    from stressline.operators import text

    known = monitor.lookup.rows.filter("known").toPandas()
    eligible = monitor.eligible.toPandas()
    usable = set(monitor.document_text.rows.select("doc_url").toPandas()["doc_url"])
    metrics = text.text_metrics(text.with_counts(monitor.document_text.rows, monitor.lexicon)).toPandas().set_index("doc_url")
    sel = []
    for _, k in known.iterrows():
        e = eligible[eligible["cik"] == k["cik"]].sort_values("pos")
        e = e[e["doc_url"].isin(usable)].head(4)
        for slot, (_, r) in enumerate(e.iterrows(), 1):
            sel.append((k["ticker"], r["pos"], slot, r["date"], r["doc_url"]))
    sel = pd.DataFrame(sel, columns=["ticker", "pos", "slot", "date", "doc_url"])
    assert_frames_close(monitor.selected_filings.toPandas(), sel, ["ticker", "pos"])

    sig = sel.join(metrics, on="doc_url")[["ticker", "pos", "date", *METRICS]]
    z = sig.copy()
    for c in ["ai_density", "pricing_pressure", "risk_language"]:
        g = sig.groupby("ticker")[c]
        sd = g.transform(lambda s: s.std(ddof=0))
        z[c] = (sig[c] - g.transform("mean")) / sd.where(sd != 0, 1.0)
    assert_frames_close(monitor.filing_zscores.toPandas(), z, ["ticker", "pos"], rel=1e-9)

    b = monitor.inputs.baskets.toPandas()
    b = b[b["role"] == "member"].assign(ticker=lambda d: d["ticker"].str.strip(" ").str.upper())[["basket_id", "ticker"]].drop_duplicates()
    j = b.merge(z, on="ticker")
    means = j.groupby(["basket_id", "date"], as_index=False).agg(**{c: (c, "mean") for c in METRICS}, n_filings=("pos", "size"))
    assert_frames_close(monitor.filing_means.toPandas(), means, ["basket_id", "date"], rel=1e-9)

    weeks = []
    for bid, g in means.groupby("basket_id"):
        g = g.sort_values("date")
        wk = friday(g["date"].min())
        while wk <= friday(g["date"].max()):
            prior = g[g["date"] <= wk]
            row = prior.iloc[-1] if len(prior) else None
            fresh = row is not None and (wk - row["date"]).days <= 91
            weeks.append((bid, wk, row["date"] if fresh else None, *[(row[c] if fresh else None) for c in METRICS]))
            wk += timedelta(days=7)
    weekly = pd.DataFrame(weeks, columns=["basket_id", "week", "src_date", *METRICS])
    assert_frames_close(monitor.weekly_filings.toPandas(), weekly, ["basket_id", "week"], rel=1e-9)

    feats = []
    for bid, g in weekly.groupby("basket_id"):
        g = g.sort_values("week").reset_index(drop=True)
        ratio = g["efficiency_transform_ratio"].astype(float)
        s = ratio.rolling(4, min_periods=1).mean()
        p = s.ffill()
        trend = p / p.shift(13) - 1
        for i, r in g.iterrows():
            t = trend[i]
            t = 0.0 if (t is None or not math.isfinite(t)) else float(t)

            def zero(v):
                return 0.0 if v is None or not math.isfinite(float(v)) else float(v)

            feats.append((bid, r["week"], zero(r["ai_density"]), t, zero(r["pricing_pressure"]), zero(r["risk_language"])))
    want = pd.DataFrame(feats, columns=["basket_id", "week", "ai_density", "efficiency_transform_trend", "pricing_pressure", "risk_language"])
    assert_frames_close(monitor.narrative.toPandas(), want, ["basket_id", "week"], rel=1e-9)
